"""Outcome forecasts: validation, scoring against results, calibration, expected points."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.functions import argmax_class, round_half_even
from matchcast.operators.features import implied_probabilities

FIXTURE_KEY = ["league", "match_date", "home_team", "away_team"]
PROBS = ["p_home", "p_draw", "p_away"]
# Outcome code of each probability column.
OUTCOME_OF = {"p_home": "H", "p_draw": "D", "p_away": "A"}
LOG_LOSS_FLOOR = 1e-15
UPCOMING_FROM = dt.date(2025, 8, 1)


def normalize_probabilities(forecasts: DataFrame) -> DataFrame:
    """Divide the three probabilities by their sum and flag unusable rows.

    A row is valid when all three are present and their sum is positive;
    invalid rows keep NULL probabilities.  Missing columns are an error.
    """
    missing = [c for c in ["forecast_id", *PROBS] if c not in forecasts.columns]
    if missing:
        raise ValueError(f"forecast table lacks required columns: {missing}")
    s = F.col("p_home") + F.col("p_draw") + F.col("p_away")
    valid = F.coalesce(s > 0, F.lit(False))
    extra = [c for c in forecasts.columns if c not in ("forecast_id", *PROBS)]
    return forecasts.select(
        "forecast_id",
        *extra,
        *[F.when(valid, F.col(p) / s).alias(p) for p in PROBS],
        valid.alias("valid"),
    )


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Per fixture, the forecast with the greatest (issued_at, forecast_id)."""
    picked = forecasts.groupBy(*FIXTURE_KEY).agg(
        F.max(F.struct("issued_at", "forecast_id", *PROBS)).alias("__f")
    )
    return picked.select(
        *FIXTURE_KEY,
        F.col("__f.forecast_id").alias("forecast_id"),
        F.col("__f.issued_at").alias("issued_at"),
        *[F.col(f"__f.{p}").alias(p) for p in PROBS],
    )


def usable_forecasts(forecasts: DataFrame) -> DataFrame:
    """Latest forecast per fixture, normalised, invalid rows rejected."""
    return normalize_probabilities(latest_forecasts(forecasts)).where(F.col("valid")).drop("valid")


def upcoming_forecasts(forecasts: DataFrame, start: dt.date = UPCOMING_FROM) -> DataFrame:
    """Usable forecasts of fixtures on or after ``start``."""
    return usable_forecasts(forecasts.where(F.col("match_date") >= F.lit(start)))


def matched_forecasts(forecasts: DataFrame, clean: DataFrame) -> DataFrame:
    """Usable forecasts joined exactly to clean results, with season and result."""
    return usable_forecasts(forecasts).join(
        clean.select(*FIXTURE_KEY, "season", "result"), FIXTURE_KEY
    )


def true_class_probability(p_home="p_home", p_draw="p_draw", p_away="p_away"):
    r = F.col("result")
    return (
        F.when(r == "H", F.col(p_home)).when(r == "D", F.col(p_draw)).when(r == "A", F.col(p_away))
    )


def row_log_loss(p_home="p_home", p_draw="p_draw", p_away="p_away"):
    """-ln(max(p of the true class, 1e-15))."""
    return -F.log(F.greatest(true_class_probability(p_home, p_draw, p_away), F.lit(LOG_LOSS_FLOOR)))


def row_hit(p_home="p_home", p_draw="p_draw", p_away="p_away"):
    """1.0 when the most probable class (ties to A, D, H in that order) happened."""
    return (argmax_class(p_away, p_draw, p_home) == F.col("result")).cast("double")


def forecast_scores(matched: DataFrame) -> DataFrame:
    """Per league and season: matched forecasts, log loss and accuracy."""
    return matched.groupBy("league", "season").agg(
        F.count(F.lit(1)).cast("long").alias("n_matches"),
        F.avg(row_log_loss()).alias("log_loss"),
        F.avg(row_hit()).alias("accuracy"),
    )


def calibration_bins(matched: DataFrame) -> DataFrame:
    """Reliability table: per outcome and probability decile, mean forecast and hit rate."""
    stacked = matched.select(
        "result",
        F.inline(
            F.array(*[F.struct(F.lit(OUTCOME_OF[p]).alias("outcome"), F.col(p).alias("p")) for p in PROBS])
        ),
    )
    binned = stacked.withColumn("bin", F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int"))
    return binned.groupBy("outcome", "bin").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.avg("p").alias("mean_forecast"),
        F.avg((F.col("result") == F.col("outcome")).cast("double")).alias("observed_rate"),
    )


def market_scores(clean_with_odds: DataFrame) -> DataFrame:
    """Log loss and hit rate of odds-implied probabilities per league and season."""
    usable = clean_with_odds.where(
        F.col("odds_p_home").isNotNull() & F.col("odds_p_draw").isNotNull() & F.col("odds_p_away").isNotNull()
    )
    cols = ("odds_p_home", "odds_p_draw", "odds_p_away")
    return usable.groupBy("league", "season").agg(
        F.count(F.lit(1)).cast("long").alias("n_matches"),
        F.avg(row_log_loss(*cols)).alias("log_loss"),
        F.avg(row_hit(*cols)).alias("accuracy"),
    )


def bookmaker_margin(clean: DataFrame) -> DataFrame:
    """Overround of complete, positive, finite price triples per league and season."""
    prices = [F.col("odds_home"), F.col("odds_draw"), F.col("odds_away")]
    ok = None
    for p in prices:
        cond = p.isNotNull() & (p > 0) & ~F.isnan(p) & (p != float("inf"))
        ok = cond if ok is None else ok & cond
    margin = 1.0 / prices[0] + 1.0 / prices[1] + 1.0 / prices[2] - 1.0
    return (
        clean.where(ok)
        .withColumn("__m", margin)
        .groupBy("league", "season")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_matches"),
            F.avg("__m").alias("mean_margin"),
            F.min("__m").alias("min_margin"),
            F.max("__m").alias("max_margin"),
        )
    )


def side_rows(fixtures: DataFrame, value_home, value_away, name: str) -> DataFrame:
    """Unpivot fixtures into (league, team, value) for the home and away side."""
    return fixtures.select(
        "league",
        F.inline(
            F.array(
                F.struct(F.col("home_team").alias("team"), value_home.alias(name)),
                F.struct(F.col("away_team").alias("team"), value_away.alias(name)),
            )
        ),
    )


def expected_points(upcoming: DataFrame) -> DataFrame:
    """Each club's expected points over its fixtures, rounded to 3 decimals, then ranked."""
    home = 3 * F.col("p_home") + F.col("p_draw")
    away = 3 * F.col("p_away") + F.col("p_draw")
    per_team = side_rows(upcoming, home, away, "xp").groupBy("league", "team").agg(
        round_half_even(F.sum("xp"), 3).alias("exp_points")
    )
    rank = F.row_number().over(Window.partitionBy("league").orderBy(F.desc("exp_points"), "team"))
    return per_team.select("league", rank.cast("int").alias("rank_exp"), "team", "exp_points")


def top_expected_teams(expected: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` clubs with the most expected points per league."""
    return expected.where(F.col("rank_exp") <= k)


def market_gaps(forecasts: DataFrame, clean: DataFrame) -> DataFrame:
    """Per played fixture with a usable forecast and all three prices: the
    forecast's gap to the margin-free odds-implied probabilities, the outcome
    with the largest expected return per unit staked (``p * price - 1``),
    that return, whether it is positive, and what a unit bet on it returned.

    ``value_rank`` orders a league season's fixtures by that expected return,
    largest first; the window holds one league season.
    """
    priced = implied_probabilities(
        clean.select(*FIXTURE_KEY, "season", "result", "odds_home", "odds_draw", "odds_away")
    ).where(F.col("odds_p_home").isNotNull() & F.col("odds_p_draw").isNotNull() & F.col("odds_p_away").isNotNull())
    joined = usable_forecasts(forecasts).join(priced, FIXTURE_KEY)
    edges = {k: F.col(f"p_{name}") * F.col(f"odds_{name}") - 1.0 for k, name in (("H", "home"), ("D", "draw"), ("A", "away"))}
    best = F.greatest(*edges.values())
    # Ties go to H, then D, then A.
    pick = F.when(edges["H"] == best, F.lit("H")).when(edges["D"] == best, F.lit("D")).otherwise(F.lit("A"))
    with_pick = joined.select(
        "*",
        *[(F.col(f"p_{n}") - F.col(f"odds_p_{n}")).alias(f"gap_{n}") for n in ("home", "draw", "away")],
        pick.alias("pick"),
        best.alias("expected_return"),
    )
    price = F.when(F.col("pick") == "H", F.col("odds_home")).when(F.col("pick") == "D", F.col("odds_draw")).otherwise(
        F.col("odds_away")
    )
    realised = F.when(F.col("result") == F.col("pick"), price - 1.0).otherwise(F.lit(-1.0))
    rank = F.row_number().over(
        Window.partitionBy("league", "season").orderBy(F.desc("expected_return"), "match_date", "home_team", "away_team")
    )
    return with_pick.select(
        "league",
        "season",
        "match_date",
        "home_team",
        "away_team",
        "forecast_id",
        "p_home",
        "p_draw",
        "p_away",
        "odds_p_home",
        "odds_p_draw",
        "odds_p_away",
        "gap_home",
        "gap_draw",
        "gap_away",
        "pick",
        "expected_return",
        (F.col("expected_return") > 0).alias("value_bet"),
        F.when(F.col("result").isNotNull(), realised).alias("bet_return"),
        rank.cast("int").alias("value_rank"),
    )
