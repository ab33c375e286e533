"""Margin-weighted Elo ratings.

Elo is a sequential fold: each match updates two ratings, and the next match
of either club depends on that update.  It cannot be written as a window.  It
is, however, independent between clubs that are not connected by any chain
of matches, so the fold runs once per connected component of a league's
club graph rather than once per league.  A pooled league of many small groups
(one league may hold a large share of all rows) thus spreads over many tasks.

Components are found with Spark by star contraction over the distinct club pairs; the fold itself streams over sorted partitions in ``mapInPandas``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from matchcast.functions import season_of
from matchcast.operators.components import connected_components
from matchcast.operators.ranks import number_within

# Rating constants: starting rating, update factor and home advantage in points.
START_RATING = 1500.0
K_FACTOR = 24.0
HOME_ADVANTAGE = 70.0

ELO_SCHEMA = StructType(
    [
        StructField("league", StringType()),
        StructField("match_id", LongType()),
        StructField("match_date", DateType()),
        StructField("home_team", StringType()),
        StructField("away_team", StringType()),
        StructField("elo_home", DoubleType()),
        StructField("elo_away", DoubleType()),
        StructField("post_home", DoubleType()),
        StructField("post_away", DoubleType()),
        StructField("rated", BooleanType()),
    ]
)


def team_components(matches: DataFrame) -> DataFrame:
    """``(league, team, component)``: connected components of each league's club graph."""
    club = lambda side: F.struct("league", F.col(side).alias("team"))
    pairs = matches.select(club("home_team").alias("src"), club("away_team").alias("dst")).distinct()
    return connected_components(pairs).select("node.league", "node.team", F.col("component.team").alias("component"))


def _elo_fold(pdf: pd.DataFrame, ratings: dict) -> pd.DataFrame:
    """Fold the matches of ``pdf``, in row order, into ``ratings`` keyed by (league, club)."""
    league = pdf["league"].to_numpy()
    home = pdf["home_team"].to_numpy()
    away = pdf["away_team"].to_numpy()
    hg = pdf["home_goals"].to_numpy(dtype="float64", na_value=np.nan)
    ag = pdf["away_goals"].to_numpy(dtype="float64", na_value=np.nan)
    n = len(pdf)
    pre_h = np.empty(n)
    pre_a = np.empty(n)
    post_h = np.empty(n)
    post_a = np.empty(n)
    rated = np.zeros(n, dtype=bool)
    for i in range(n):
        kh, ka = (league[i], home[i]), (league[i], away[i])
        rh = ratings.get(kh, START_RATING)
        ra = ratings.get(ka, START_RATING)
        pre_h[i], pre_a[i] = rh, ra
        if not (math.isnan(hg[i]) or math.isnan(ag[i])):
            expected = 1.0 / (1.0 + 10.0 ** (-(rh + HOME_ADVANTAGE - ra) / 400.0))
            margin = abs(hg[i] - ag[i])
            score = 1.0 if hg[i] > ag[i] else (0.5 if hg[i] == ag[i] else 0.0)
            mult = math.log1p(margin) if margin > 0 else 1.0
            delta = K_FACTOR * mult * (score - expected)
            rh, ra = rh + delta, ra - delta
            ratings[kh] = rh
            ratings[ka] = ra
            rated[i] = True
        post_h[i], post_a[i] = rh, ra
    return pd.DataFrame(
        {
            "league": league,
            "match_id": pdf["match_id"].to_numpy(),
            "match_date": pdf["match_date"].to_numpy(),
            "home_team": home,
            "away_team": away,
            "elo_home": pre_h,
            "elo_away": pre_a,
            "post_home": post_h,
            "post_away": post_a,
            "rated": rated,
        }
    )


def _elo_stream(batches):
    """Fold a partition's ordered batches; only club ratings live between batches."""
    ratings: dict = {}
    for pdf in batches:
        if len(pdf):
            yield _elo_fold(pdf, ratings)


def _in_playing_order(clean: DataFrame) -> DataFrame:
    """Matches sorted by time, with all matches of connected clubs in one partition.

    Matches are hash-partitioned by (league, component) and sorted within
    partitions by the JVM, which spills; a fold then streams over the
    ordered Arrow batches, so a task holds one batch and the ratings of its
    clubs, never a whole league's history.
    """
    matches = clean.select(
        "league", "match_id", "match_date", "home_team", "away_team", "home_goals", "away_goals"
    )
    comps = team_components(matches)
    keyed = matches.join(
        comps.select("league", F.col("team").alias("home_team"), "component"), ["league", "home_team"]
    )
    ordered = keyed.repartition("league", "component").sortWithinPartitions(
        "league", "component", "match_date", "match_id"
    )
    return ordered.select(*matches.columns)


def elo_history(clean: DataFrame) -> DataFrame:
    """Per clean match: both ratings before it, both after it, and whether it updated them.

    Matches are processed in ``(match_date, match_id)`` order; every club starts
    at 1500 and never regresses; a match with a missing goal does not update.
    """
    return _in_playing_order(clean).mapInPandas(_elo_stream, schema=ELO_SCHEMA)


#: Update speeds and home advantages that are tried out, every one with every other.
TRIED_SPEEDS = (4, 8, 16, 24, 32, 40)
TRIED_ADVANTAGES = (0, 35, 70, 105, 140)


def _tried_errors(batches):
    """Squared errors of each batch, summed by league, under all tried pairs at once.

    A club's ratings under all pairs are one array, so each match is read once.
    """
    speed = np.repeat(np.array(TRIED_SPEEDS, float), len(TRIED_ADVANTAGES))
    advantage = np.tile(np.array(TRIED_ADVANTAGES, float), len(TRIED_SPEEDS))
    start = np.full(len(speed), START_RATING)
    ratings: dict = {}
    for pdf in batches:
        pdf = pdf.dropna(subset=["home_goals", "away_goals"])
        errors: dict = {}
        counts: dict = {}
        for league, home, away, hg, ag in zip(*(pdf[c] for c in ("league", "home_team", "away_team", "home_goals", "away_goals"))):
            rh, ra = ratings.get((league, home), start), ratings.get((league, away), start)
            score = 1.0 if hg > ag else (0.5 if hg == ag else 0.0)
            gap = score - 1.0 / (1.0 + 10.0 ** ((ra - rh - advantage) / 400.0))
            delta = speed * (math.log1p(abs(hg - ag)) if hg != ag else 1.0) * gap
            ratings[league, home] = rh + delta
            ratings[league, away] = ra - delta
            errors[league] = errors.get(league, 0.0) + gap * gap
            counts[league] = counts.get(league, 0) + 1
        yield pd.DataFrame({"league": list(errors), "n": list(counts.values()), "errors": list(errors.values())})


def tune_elo(clean: DataFrame) -> DataFrame:
    """Mean squared error of the expected home score, per league and pair of update speed and home advantage.

    Ratings follow :func:`elo_history` otherwise.  ``rank`` is 1 for the pair that
    predicts a league best; errors that agree in nine decimals tie, and the
    smaller speed, then the smaller advantage, comes first.
    """
    sums = _in_playing_order(clean).mapInPandas(_tried_errors, "league string, n long, errors array<double>")
    pairs = [(k, h) for k in TRIED_SPEEDS for h in TRIED_ADVANTAGES]
    tried = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(h).alias("home_adv"), F.col("errors")[i].alias("error")) for i, (k, h) in enumerate(pairs)])
    per_pair = (
        sums.select("league", "n", F.inline(tried))
        .groupBy("league", "k", "home_adv")
        .agg(F.sum("n").alias("n_matches"), (F.sum("error") / F.sum("n")).alias("mean_error"))
    )
    best_first = Window.partitionBy("league").orderBy(F.round("mean_error", 9), "k", "home_adv")
    return per_pair.withColumn("rank", F.row_number().over(best_first))


def elo_ratings(clean: DataFrame) -> DataFrame:
    """``(league, match_id, elo_home, elo_away)``: ratings before each match."""
    return elo_history(clean).select("league", "match_id", "elo_home", "elo_away")


def final_ratings(history: DataFrame) -> DataFrame:
    """Each club's rating after its league's last match, ranked within the league."""
    sides = history.select(
        "league",
        F.inline(
            F.array(
                F.struct(
                    F.col("home_team").alias("team"),
                    F.col("match_date").alias("match_date"),
                    F.col("match_id").alias("match_id"),
                    F.col("post_home").alias("post"),
                    F.col("rated").alias("rated"),
                ),
                F.struct(
                    F.col("away_team").alias("team"),
                    F.col("match_date").alias("match_date"),
                    F.col("match_id").alias("match_id"),
                    F.col("post_away").alias("post"),
                    F.col("rated").alias("rated"),
                ),
            )
        ),
    )
    per_team = sides.groupBy("league", "team").agg(
        F.max_by("post", F.struct("match_date", "match_id")).alias("rating"),
        F.count(F.when(F.col("rated"), 1)).cast("long").alias("n_rated"),
        F.max("match_date").alias("last_date"),
    )
    ranked = number_within(per_team, ["league"], [F.desc("rating"), "team"], "rank")
    return ranked.withColumn("rank", (F.col("rank") + 1).cast("int"))


def season_snapshots(history: DataFrame) -> DataFrame:
    """Per (league, season, club): its rating before its first and after its last
    match of the season, the change, matches played and rated, and its rank
    within the league season by season-end rating.

    The per-club aggregates combine map-side, and the rank window holds one
    league season's clubs.
    """
    sides = history.select(
        "league",
        season_of("match_date").alias("season"),
        F.inline(
            F.array(
                F.struct(
                    F.col("home_team").alias("team"),
                    F.col("match_date").alias("match_date"),
                    F.col("match_id").alias("match_id"),
                    F.col("elo_home").alias("pre"),
                    F.col("post_home").alias("post"),
                    F.col("rated").alias("rated"),
                ),
                F.struct(
                    F.col("away_team").alias("team"),
                    F.col("match_date").alias("match_date"),
                    F.col("match_id").alias("match_id"),
                    F.col("elo_away").alias("pre"),
                    F.col("post_away").alias("post"),
                    F.col("rated").alias("rated"),
                ),
            )
        ),
    )
    order = F.struct("match_date", "match_id")
    per_club = sides.groupBy("league", "season", "team").agg(
        F.min_by("pre", order).alias("rating_start"),
        F.max_by("post", order).alias("rating_end"),
        F.count(F.lit(1)).cast("long").alias("matches"),
        F.count(F.when(F.col("rated"), 1)).cast("long").alias("n_rated"),
    )
    rank = F.row_number().over(Window.partitionBy("league", "season").orderBy(F.desc("rating_end"), "team"))
    return per_club.select(
        "league",
        "season",
        "team",
        "rating_start",
        "rating_end",
        (F.col("rating_end") - F.col("rating_start")).alias("rating_change"),
        "matches",
        "n_rated",
        rank.cast("int").alias("rank"),
    )
