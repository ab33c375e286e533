"""Jobs over issued outcome forecasts: scoring, calibration and table projection."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions import season_of
from matchcast.operators import forecasts as FC
from matchcast.operators import prices as PR
from matchcast.operators import scenarios as SC
from matchcast.operators import scorelines as SL
from matchcast.plans.history import clean_matches
from matchcast.plans.schedule import canonical_fixtures
from matchcast.session import cut_lineage, fresh_output_dir
from matchcast.sources.tables import read_table, write_parquet_table


def _forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fixture_forecasts")


def normalize_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.normalize_probabilities(_forecasts(spark, tables_dir)).select(
        "forecast_id", "p_home", "p_draw", "p_away", "valid"
    )


def upcoming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable forecasts of the coming season's fixtures."""
    return FC.upcoming_forecasts(_forecasts(spark, tables_dir))


def expected_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.expected_points(upcoming(spark, tables_dir))


def top_expected_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.top_expected_teams(expected_points(spark, tables_dir))


def matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.matched_forecasts(_forecasts(spark, tables_dir), clean_matches(spark, tables_dir))


def log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.forecast_scores(matched(spark, tables_dir)).select("league", "season", "n_matches", "log_loss")


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.forecast_scores(matched(spark, tables_dir)).select("league", "season", "n_matches", "accuracy")


def forecast_calibration_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.calibration_bins(matched(spark, tables_dir))


def market_vs_model_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issued forecasts against bookmaker prices on played fixtures, ranked by expected return."""
    return FC.market_gaps(_forecasts(spark, tables_dir), clean_matches(spark, tables_dir))


def sample_outcomes(spark: SparkSession, tables_dir: str, n_sims: int = SC.N_SIMS) -> DataFrame:
    return SC.sample_outcomes(upcoming(spark, tables_dir), n_sims).select("sim_id", "forecast_id", "outcome")


def scenario_standings(spark: SparkSession, tables_dir: str, n_sims: int = SC.N_SIMS) -> DataFrame:
    standings = SC.scenario_standings(upcoming(spark, tables_dir), n_sims)
    return standings.select("sim_id", "league", "team", "points", "rank")


def summarize_standings(spark: SparkSession, tables_dir: str, n_sims: int = SC.N_SIMS) -> DataFrame:
    return SC.summarize_standings(SC.scenario_standings(upcoming(spark, tables_dir), n_sims, counted=True))


def approx_scenario_summary(spark: SparkSession, tables_dir: str, n_sims: int = SC.N_SIMS) -> DataFrame:
    return SC.summarize_standings(SC.scenario_standings(upcoming(spark, tables_dir), n_sims, counted=True), exact=False)


def project_season_table(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, n_sims: int = SC.N_SIMS
) -> DataFrame:
    """Publish the expected-points table and the scenario summary; return the summary.

    Invalid forecasts are rejected before either table is computed.
    """
    out = out_dir or fresh_output_dir(spark, "project_season_table")
    fixtures = upcoming(spark, tables_dir)
    write_parquet_table(FC.expected_points(fixtures), f"{out}/expected_points")
    summary = SC.summarize_standings(SC.scenario_standings(fixtures, n_sims, counted=True))
    write_parquet_table(summary, f"{out}/scenario_summary")
    return spark.read.parquet(f"{out}/scenario_summary")


def project_remaining_season(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    n_sims: int = SC.N_SIMS,
    season: int = 2025,
    as_of: dt.date = dt.date(2025, 1, 1),
) -> DataFrame:
    """Publish a season's projected tables as of a day in it: points won so far plus scenarios of the rest."""
    out = out_dir or fresh_output_dir(spark, "project_remaining_season")
    in_season = _forecasts(spark, tables_dir).where(season_of("match_date") == season)
    fixtures = cut_lineage(SC.season_as_of(in_season, clean_matches(spark, tables_dir), as_of))
    write_parquet_table(SC.project_remaining_season(fixtures, n_sims), f"{out}/projection")
    return spark.read.parquet(f"{out}/projection")


def backtest_season_projection(
    spark: SparkSession, tables_dir: str, n_sims: int = SC.N_SIMS, seasons: tuple[int, ...] = (2024, 2025)
) -> DataFrame:
    """How well the issued forecasts projected the final tables of finished seasons."""
    played = cut_lineage(matched(spark, tables_dir).where(F.col("season").isin(*seasons)))
    errors = [SC.projection_errors(played.where(F.col("season") == s), n_sims).withColumn("season", F.lit(s)) for s in seasons]
    figures = [c for c in errors[0].columns if c not in ("league", "season")]
    return reduce(DataFrame.unionByName, errors).select("league", "season", *figures)


def rank_value_bets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upcoming bets whose best current price pays more than the forecast warrants, ranked in each league."""
    quotes = PR.quotes_before_match_day(read_table(spark, tables_dir, "fixture_odds"), read_table(spark, tables_dir, "team_aliases"))
    return PR.value_bets(PR.best_prices(PR.current_quotes(quotes)), upcoming(spark, tables_dir))


def predict_scorelines(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, season_start: dt.date = dt.date(2025, 8, 1)
) -> DataFrame:
    """Expected goals and outcome chances of all upcoming fixtures, from matches before the season's start.

    The leagues' levels and the clubs' attack and defence values are published beside the forecasts.
    """
    out = out_dir or fresh_output_dir(spark, "predict_scorelines")
    levels, strengths = SL.fit_strengths(clean_matches(spark, tables_dir), season_start)
    write_parquet_table(levels, f"{out}/levels")
    write_parquet_table(strengths, f"{out}/strengths")
    published = [spark.read.parquet(f"{out}/{name}") for name in ("levels", "strengths")]
    write_parquet_table(SL.predict_scorelines(canonical_fixtures(spark, tables_dir), *published), f"{out}/scorelines")
    return spark.read.parquet(f"{out}/scorelines")
