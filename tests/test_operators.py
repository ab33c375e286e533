"""Hand-sized cases for the operators, with values worked out from their rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchcast.functions import round_half_even
from matchcast.operators import features as FE
from matchcast.operators import forecasts as FC
from matchcast.operators import ratings as R
from matchcast.operators.clean import CLEAN_COLUMNS

CLEAN_SCHEMA = (
    "match_id BIGINT, league STRING, season INT, match_date DATE, home_team STRING, away_team STRING, "
    "home_goals INT, away_goals INT, result STRING, odds_home DOUBLE, odds_draw DOUBLE, odds_away DOUBLE"
)


def four_matches(spark):
    d = dt.date
    rows = [
        (0, "L", 2021, d(2020, 8, 1), "A", "B", 2, 0, "H", None, None, None),
        (1, "L", 2021, d(2020, 8, 8), "B", "C", 1, 1, "D", None, None, None),
        (2, "L", 2021, d(2020, 8, 15), "C", "A", 0, 1, "A", None, None, None),
        (3, "L", 2021, d(2020, 8, 29), "A", "C", 0, 3, "A", None, None, None),
    ]
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def test_elo_four_match_league(spark):
    hist = R.elo_history(four_matches(spark))
    got = {r["match_id"]: (round(r["elo_home"], 4), round(r["elo_away"], 4)) for r in hist.collect()}
    assert got == {
        0: (1500.0, 1500.0),
        1: (1489.4374, 1500.0),
        2: (1502.0331, 1510.5626),
        3: (1520.3368, 1492.2589),
    }
    final = {r["team"]: (round(r["rating"], 4), r["rank"]) for r in R.final_ratings(hist).collect()}
    assert final == {"C": (1513.4696, 1), "A": (1499.1261, 2), "B": (1487.4043, 3)}


def test_elo_skips_missing_goals(spark):
    rows = [
        (0, "L", 2021, dt.date(2020, 8, 1), "A", "B", None, None, "H", None, None, None),
        (1, "L", 2021, dt.date(2020, 8, 2), "A", "B", 1, 0, "H", None, None, None),
    ]
    hist = R.elo_history(spark.createDataFrame(rows, CLEAN_SCHEMA)).orderBy("match_id").collect()
    assert not hist[0]["rated"] and hist[1]["elo_home"] == 1500.0 and hist[1]["rated"]


@pytest.mark.parametrize("block_rows", [3, 50_000])
def test_rolling_form_compat_four_match_league(spark, block_rows):
    rows = FE.add_rest_days(FE.to_team_rows(four_matches(spark)))
    ovr = FE.add_rolling_form_compat(rows, block_rows=block_rows)
    ven = FE.add_rolling_venue_form_compat(rows, block_rows=block_rows)
    got_ovr = {(r["team"], r["match_id"]): r["ovr5_gf"] for r in ovr.collect()}
    got_ven = {(r["team"], r["match_id"]): r["ven5_gf"] for r in ven.collect()}
    expected_ovr = {("A", 0): None, ("A", 2): 2.0, ("A", 3): 1.5, ("B", 0): 1.5, ("B", 1): 1.0,
                    ("C", 1): 1.0, ("C", 2): 0.6667, ("C", 3): 0.3333}
    expected_ven = {("A", 0): None, ("A", 2): None, ("A", 3): 2.0, ("B", 0): 2.0, ("B", 1): 2.0,
                    ("C", 1): 2.0, ("C", 2): 2.0, ("C", 3): 1.0}
    assert {k: (round(v, 4) if v is not None else None) for k, v in got_ovr.items()} == expected_ovr
    assert got_ven == expected_ven


def test_require_history_four_match_league(spark):
    clean = four_matches(spark)
    elo = R.elo_ratings(clean)
    default = {r["match_id"] for r in FE.require_history(FE.build_match_features(clean, elo)).collect()}
    compat = {r["match_id"] for r in FE.require_history(FE.build_match_features(clean, elo, True)).collect()}
    assert default == {2, 3}
    assert compat == {1, 2, 3}


def test_later_result_never_changes_earlier_features(spark):
    clean = four_matches(spark)
    changed = clean.withColumn("home_goals", F.when(F.col("match_id") == 3, 5).otherwise(F.col("home_goals")))

    def rows(c):
        return FE.add_rolling_venue_form(FE.add_rolling_form(FE.to_team_rows(c)))

    before = {(r["team"], r["match_id"]): tuple(r) for r in rows(clean).where("match_id < 3").collect()}
    after = {(r["team"], r["match_id"]): tuple(r) for r in rows(changed).where("match_id < 3").collect()}
    assert before == after


def test_implied_probabilities_cases(spark):
    rows = [(1, 2.0, 4.0, 4.0), (2, 2.0, None, 2.0), (3, 0.0, 3.0, 3.0), (4, None, None, None)]
    df = spark.createDataFrame(rows, "match_id INT, odds_home DOUBLE, odds_draw DOUBLE, odds_away DOUBLE")
    got = {r["match_id"]: (r["odds_p_home"], r["odds_p_draw"], r["odds_p_away"])
           for r in FE.implied_probabilities(df).collect()}
    assert got == {1: (0.5, 0.25, 0.25), 2: (0.5, None, 0.5), 3: (None, None, None), 4: (None, None, None)}


def test_rest_difference_clipped(spark):
    df = spark.createDataFrame([(90, 3), (None, 3), (2, 5)], "h INT, a INT")
    got = [r[0] for r in df.select(FE.clip_difference(F.col("h"), F.col("a"))).collect()]
    assert got == [10, None, -3]


def test_round_half_even_scaled(spark):
    df = spark.createDataFrame([(7265 / 200,), (0.125,)], "x DOUBLE")
    assert [r[0] for r in df.select(round_half_even("x", 2)).collect()] == [36.33, 0.12]


# Made-up schedule page for the test: mixed header styles and dirty lines.
SCHEDULE = "\r\n".join([
    "Fixtures are provisional.",
    "Early vs. Bird",
    "Monday, Sept. 7, 2020",
    "A vs. B (12:30)",
    "* note line",
    "",
    "Monday, Sep 7 2020",
    "\tC vs. D  ",
    "Monday, March 1, 2021",
    "E vs. F",
    "Monday, Smarch 1, 2021",
    "G vs. H",
    "I vs. J",
])


def _season_table(spark, seasons):
    return spark.createDataFrame([(s,) for s in seasons for _ in range(3)], "season INT")


def _fixtures(spark, rows):
    return spark.createDataFrame(
        rows, "forecast_id BIGINT, league STRING, home_team STRING, away_team STRING, "
              "p_home DOUBLE, p_draw DOUBLE, p_away DOUBLE"
    )


def test_expected_points_one_fixture(spark):
    got = {r["team"]: (r["exp_points"], r["rank_exp"])
           for r in FC.expected_points(_fixtures(spark, [(1, "L", "H", "A", 0.5, 0.25, 0.25)])).collect()}
    assert got == {"H": (1.75, 1), "A": (1.0, 2)}


def test_normalize_requires_columns(spark):
    with pytest.raises(ValueError):
        FC.normalize_probabilities(spark.createDataFrame([(1, 0.5)], "forecast_id INT, p_home DOUBLE"))


def test_clean_columns_order():
    assert CLEAN_COLUMNS[0] == "match_id" and CLEAN_COLUMNS[-1] == "odds_away"


def test_market_gaps_against_hand_computed_prices(spark):
    d = dt.date
    # Made-up forecasts and prices for four fixtures of one league season.
    forecasts = spark.createDataFrame(
        [
            (1, "L", d(2024, 9, 1), "A", "B", 0.5, 0.3, 0.2, dt.datetime(2024, 8, 30)),
            (2, "L", d(2024, 9, 2), "C", "D", 0.4, 0.4, 0.2, dt.datetime(2024, 8, 30)),
            (3, "L", d(2024, 9, 2), "C", "D", 0.2, 0.3, 0.5, dt.datetime(2024, 8, 31)),  # later: kept
            (4, "L", d(2024, 9, 3), "E", "F", 0.4, 0.3, 0.3, dt.datetime(2024, 8, 30)),  # a price missing
            (5, "L", d(2024, 9, 4), "G", "H", 0.0, 0.0, 0.0, dt.datetime(2024, 8, 30)),  # unusable forecast
        ],
        "forecast_id BIGINT, league STRING, match_date DATE, home_team STRING, away_team STRING, "
        "p_home DOUBLE, p_draw DOUBLE, p_away DOUBLE, issued_at TIMESTAMP",
    )
    clean = spark.createDataFrame(
        [
            ("L", 2025, d(2024, 9, 1), "A", "B", "H", 2.2, 3.4, 4.0),
            ("L", 2025, d(2024, 9, 2), "C", "D", "A", 2.0, 3.5, 3.0),
            ("L", 2025, d(2024, 9, 3), "E", "F", "D", 2.0, None, 3.0),
            ("L", 2025, d(2024, 9, 4), "G", "H", "H", 2.0, 3.0, 3.0),
        ],
        "league STRING, season INT, match_date DATE, home_team STRING, away_team STRING, result STRING, "
        "odds_home DOUBLE, odds_draw DOUBLE, odds_away DOUBLE",
    )
    got = {r["forecast_id"]: r for r in FC.market_gaps(forecasts, clean).collect()}
    assert set(got) == {1, 3}

    def expect(p, odds, result):
        inv = [1 / o for o in odds]
        implied = [i / sum(inv) for i in inv]
        edges = [pk * o - 1 for pk, o in zip(p, odds)]
        k = max(range(3), key=lambda i: (edges[i], -i))
        pick = "HDA"[k]
        return [pk - q for pk, q in zip(p, implied)], pick, edges[k], (odds[k] - 1 if result == pick else -1.0)

    cases = {1: ((0.5, 0.3, 0.2), (2.2, 3.4, 4.0), "H"), 3: ((0.2, 0.3, 0.5), (2.0, 3.5, 3.0), "A")}
    for fid, (p, odds, result) in cases.items():
        gaps, pick, edge, ret = expect(p, odds, result)
        r = got[fid]
        assert [round(r[c], 12) for c in ("gap_home", "gap_draw", "gap_away")] == [round(g, 12) for g in gaps]
        assert (r["pick"], round(r["expected_return"], 12), r["value_bet"]) == (pick, round(edge, 12), edge > 0)
        assert round(r["bet_return"], 12) == round(ret, 12)
    assert got[3]["pick"] == "A" and round(got[3]["expected_return"], 12) == 0.5
    assert (got[1]["value_rank"], got[3]["value_rank"]) == (2, 1)
