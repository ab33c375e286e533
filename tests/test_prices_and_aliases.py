"""Streamed prices, value bets and alias proposals."""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb

from matchcast.operators.aliases import nearest_names, propose_aliases
from matchcast.operators.prices import best_prices, current_quotes, value_bets
from matchcast.plans.reference_sql import LIVE_BEST_PRICES
from matchcast.sources.tables import read_table
from matchcast.streaming.prices import live_best_prices, read_prices, refresh_prices

QUOTES = (
    "quote_id long, league string, match_date date, home_team string, away_team string, bookmaker string, "
    "odds_home double, odds_draw double, odds_away double, quoted_at timestamp"
)
DAY = dt.date(2026, 3, 1)


def _quote(quote_id, hour, prices, bookmaker="b", home="P", day=DAY):
    # Made-up quotes for one fixture.
    return quote_id, "north", day, home, "Q", bookmaker, *prices, dt.datetime(2026, 2, 28, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)


def test_streamed_prices_equal_reference_whatever_the_order(spark, small_tables, scratch_dir):
    quotes, aliases = read_table(spark, small_tables, "fixture_odds"), read_table(spark, small_tables, "team_aliases")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("fixture_odds", "team_aliases"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{small_tables}/{name}.parquet')")
    expected = set(con.execute(LIVE_BEST_PRICES).fetchall())
    full, landing = f"{scratch_dir}/full", f"{scratch_dir}/landing"
    quotes.orderBy("odds_home").repartition(4, "quote_id").write.parquet(full)
    names = sorted(n for n in os.listdir(full) if n.endswith(".parquet"))
    os.makedirs(landing)
    args = (spark, landing, quotes.schema, aliases, f"{scratch_dir}/table", f"{scratch_dir}/ck")
    for some in (names[2:], names[:2]):  # stopped in between, and resumed
        for name in some:
            os.link(f"{full}/{name}", f"{landing}/{name}")
        got = live_best_prices(*args)
    assert {tuple(r) for r in got.collect()} == expected and expected
    refresh_prices(spark.read.parquet(f"{full}/{names[0]}"), aliases, f"{scratch_dir}/table")  # a repeated batch
    assert {tuple(r) for r in read_prices(spark, f"{scratch_dir}/table").collect()} == expected


def test_late_and_missing_prices(spark, scratch_dir):
    nan, inf = float("nan"), float("inf")
    aliases = spark.createDataFrame([("P!", "P")], "alias string, canonical string")
    batches = [
        [_quote(5, 3, (2.0, None, 4.0)), _quote(6, 3, (2.0, 3.0, nan), "a")],
        [_quote(4, 2, (9.0, 9.0, 9.0)), _quote(9, 24, (9.0, 9.0, 9.0)), _quote(7, 1, (1.0, inf, 0.0), "c", "P!")],
        [_quote(8, 4, (None, None, None), "a", "P!")],
    ]
    seen = []
    for batch in batches:
        refresh_prices(spark.createDataFrame(batch, QUOTES), aliases, f"{scratch_dir}/t")
        seen.append({(r.outcome, r.price, r.bookmaker, r.n_bookmakers) for r in read_prices(spark, f"{scratch_dir}/t").collect()})
    assert seen[0] == seen[1] == {("H", 2.0, "a", 2), ("D", 3.0, "a", 1), ("A", 4.0, "b", 1)}
    assert seen[2] == {("H", 2.0, "b", 1), ("A", 4.0, "b", 1)}


def test_value_bets_need_a_positive_return(spark):
    quotes = spark.createDataFrame([_quote(1, 1, (2.1, 3.0, 5.0)), _quote(2, 1, (2.0, 3.0, 5.0), home="R"), _quote(3, 1, (2.1, 9.0, 9.0), home="S")], QUOTES)
    chances = spark.createDataFrame(
        [("north", DAY, home, "Q", 0.5, 0.3, 0.2) for home in "PR"],
        "league string, match_date date, home_team string, away_team string, p_home double, p_draw double, p_away double",
    )
    bets = value_bets(best_prices(current_quotes(quotes)), chances).collect()
    assert [(b.home_team, b.outcome, b.expected_return, b.rank) for b in bets] == [("P", "H", 0.05, 1)]


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_names_equal_comparing_all(spark):
    rng = random.Random(4)
    names = sorted({"".join(rng.choices("abö ", k=rng.randrange(0, 15))) for _ in range(80)})
    spellings = set()
    for _ in range(150):
        word = list(rng.choice(names))
        for _ in range(rng.randrange(8)):
            at = rng.randrange(len(word) + 1)
            word[at : at + rng.randrange(2)] = rng.choice(["", "a", "x"])
        spellings.add("".join(word))
    got = nearest_names(
        spark.createDataFrame([("n", s) for s in spellings], "league string, own string"),
        spark.createDataFrame([("n", n, n) for n in names] + [("other", "xxxxxxx", "xxxxxxx")], "league string, name string, canonical string"),
    ).collect()
    expected = {}
    for own in spellings:
        apart = sorted((_edits(own, n), n) for n in names)
        if apart[0][0] <= 5:
            expected[own] = apart[0][0], apart[0][1] if len(apart) == 1 or apart[1][0] > apart[0][0] else None
    assert {r.own: (r.distance, r.canonical) for r in got} == expected and len(got) == len(expected)


def test_proposals_ignore_case_and_blanks_and_stay_in_the_league(spark):
    results = [("north", "Tordo Wanderers", " tordo \t WANDERERS "), ("north", "Tordo W", "Tordo Wdrs"), ("south", "Tordo Wdrs", "Mel"), ("south", "Mel", None)]
    frame = spark.createDataFrame(results, "league string, home_team string, away_team string")
    aliases = spark.createDataFrame([("Tordo W", "Tordo Wanderers"), ("Mel", "FC Melbrook")], "alias string, canonical string")
    got = {(r.league, r.spelling): (r.canonical, r.distance, r.n_rows) for r in propose_aliases(frame, aliases).collect()}
    assert got == {
        ("north", " tordo \t WANDERERS "): ("Tordo Wanderers", 0, 1),
        ("north", "Tordo Wdrs"): ("Tordo Wanderers", 5, 1),
        ("south", "Tordo Wdrs"): (None, None, 1),
    }
