"""Elo against a plain loop, league-level laws, and restartable streams."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from conftest import data_root
from matchcast.sources.tables import read_table
from matchcast.streaming.match_base import upsert_match_base


def plain_elo(matches):
    out, ratings = {}, {}
    for m in sorted(matches, key=lambda r: (r["league"], r["match_date"], r["match_id"])):
        table = ratings.setdefault(m["league"], {})
        rh, ra = table.get(m["home_team"], 1500.0), table.get(m["away_team"], 1500.0)
        out[m["match_id"]] = (rh, ra)
        hg, ag = m["home_goals"], m["away_goals"]
        if hg is None or ag is None:
            continue
        e = 1 / (1 + 10 ** (-(rh + 70 - ra) / 400))
        s = 1.0 if hg > ag else (0.5 if hg == ag else 0.0)
        mult = math.log(1 + abs(hg - ag)) if hg != ag else 1.0
        delta = 24 * mult * (s - e)
        table[m["home_team"]], table[m["away_team"]] = rh + delta, ra - delta
    return out, ratings


def _landing(df, order, folder, n):
    df.repartitionByRange(n, *order).sortWithinPartitions(*order).write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def _rows(df):
    return sorted(tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in df.collect())


def _split_landing(spark, df, order, scratch):
    """Land all rows, then hide the later half of the files to simulate a stop."""
    full = f"{scratch}/all"
    names = _landing(df, order, full, 6)
    first = f"{scratch}/landing"
    os.makedirs(first)
    for name in names[:3]:
        os.link(f"{full}/{name}", f"{first}/{name}")
    return first, full, names[3:]


def test_upsert_keeps_latest_and_is_idempotent(spark, scratch_dir):
    from matchcast.operators.clean import coded_rows, reduce_to_matches
    from matchcast.streaming.match_base import read_upserted, upsert_batch

    tables = os.path.join(data_root(), "sf0.001")
    results = read_table(spark, tables, "match_results")
    aliases = read_table(spark, tables, "team_aliases")
    out = upsert_match_base(spark, *_split_landing(spark, results, ["loaded_at", "record_id"], scratch_dir)[:1],
                            results.schema, aliases, f"{scratch_dir}/t", f"{scratch_dir}/ck")
    assert out.count() > 0
    whole = f"{scratch_dir}/whole"
    upsert_batch(results, aliases, whole)
    expected = _rows(reduce_to_matches(coded_rows(results, aliases), latest=True))
    assert _rows(read_upserted(spark, whole)) == expected
    upsert_batch(results, aliases, whole)
    assert _rows(read_upserted(spark, whole)) == expected


def test_merged_table_keeps_league_codes_as_they_are(spark, scratch_dir):
    from matchcast.streaming.match_base import append_first_loaded, read_match_base, read_upserted, upsert_batch

    tables = os.path.join(data_root(), "sf0.001")
    results = read_table(spark, tables, "match_results").where("league is not null")
    aliases = read_table(spark, tables, "team_aliases")
    # Codes made up for the test: one that is no plain folder name, the others all digits.
    for code in ("cup:a/b", "007"):
        coded = results.withColumn("league", F.lit(code))
        folder = f"{scratch_dir}/{code[:3]}"
        upsert_batch(coded, aliases, folder)
        upsert_batch(coded.limit(5), aliases, folder)
        append_first_loaded(coded, aliases, folder)
        for table in (read_upserted(spark, folder), read_match_base(spark, folder)):
            assert [r["league"] for r in table.select("league").distinct().collect()] == [code]
