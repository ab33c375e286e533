"""Approximate and exact scenario summaries agree where they must."""

from __future__ import annotations

from pyspark.sql import functions as F
from matchcast.plans import forecasts

N_SIMS = 2000
QUANTILES = {"median_points": ("points", 0.5), "rank_5pct": ("rank", 0.05), "rank_95pct": ("rank", 0.95)}
EXACT_COLUMNS = ("rank_mean", "mean_points", "std_points", "avg_rank", "p_title", "p_top4", "p_top6", "p_relegation")


def test_approx_summary_keeps_exact_columns_and_bounds_quantile_rank_error(spark, small_tables):
    exact = {(r["league"], r["team"]): r for r in forecasts.summarize_standings(spark, small_tables, N_SIMS).collect()}
    approx = {
        (r["league"], r["team"]): r for r in forecasts.approx_scenario_summary(spark, small_tables, N_SIMS).collect()
    }
    assert exact and exact.keys() == approx.keys()
    for key, row in approx.items():
        for c in EXACT_COLUMNS:
            assert row[c] == exact[key][c], (key, c)

    standings = forecasts.scenario_standings(spark, small_tables, N_SIMS)
    for name, (col, q) in QUANTILES.items():
        picked = spark.createDataFrame(
            [(league, team, float(r[name])) for (league, team), r in approx.items()],
            "league STRING, team STRING, v DOUBLE",
        )
        shares = (
            standings.join(picked, ["league", "team"])
            .groupBy("league", "team")
            .agg(
                F.avg((F.col(col) < F.col("v")).cast("double")).alias("below"),
                F.avg((F.col(col) <= F.col("v")).cast("double")).alias("upto"),
                F.max((F.col(col) == F.col("v")).cast("int")).alias("taken"),
            )
            .collect()
        )
        assert len(shares) == len(approx)
        for r in shares:
            # v is a value the club takes, and its rank error is within 1%.
            assert r["taken"] == 1, (name, r)
            assert r["below"] <= q + 0.01 and r["upto"] >= q - 0.01, (name, r)
