"""Profiles and data-quality checks over delivered rows and clean matches.

Counts are computed in two aggregation steps (first by the finest key, then by
the report key) so that every shuffle carries partial aggregates, never raw
rows of a hot league.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.functions import round_half_even
from matchcast.operators.clean import canonicalize_columns, coded_rows
from matchcast.operators.ranks import number_within
from matchcast.session import sized_broadcast


def team_names(matches: DataFrame, *keys: str) -> DataFrame:
    """Distinct (keys..., team) over the home and away columns."""
    return (
        matches.select(*keys, F.explode(F.array("home_team", "away_team")).alias("team"))
        .where(F.col("team").isNotNull())
        .distinct()
    )


def profile_matches(match_results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per league: usable rows, distinct matches, duplicates removed and date range."""
    per_key = coded_rows(match_results, aliases).groupBy(
        "league", "match_date", "home_team", "away_team"
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("league").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_matches"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("duplicates_removed"),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
    )


def matches_per_season(clean: DataFrame) -> DataFrame:
    """Number of clean matches per league and season."""
    return clean.groupBy("league", "season").agg(F.count(F.lit(1)).cast("long").alias("n_matches"))


def latest_seasons_per_league(clean: DataFrame, k: int = 15) -> DataFrame:
    """Match counts of each league's ``k`` latest seasons."""
    counts = matches_per_season(clean)
    w = Window.partitionBy("league").orderBy(F.desc("season"))
    return counts.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= k).drop("__r")


def outcome_shares(clean: DataFrame) -> DataFrame:
    """Per league and result code: count and percentage to one decimal (half to even)."""
    counts = clean.groupBy("league", "result").agg(F.count(F.lit(1)).cast("long").alias("n_matches"))
    total = F.sum("n_matches").over(Window.partitionBy("league"))
    return counts.withColumn(
        "share_pct", round_half_even(F.col("n_matches") * 100.0 / total, 1)
    )


def assign_match_ids(clean: DataFrame) -> DataFrame:
    """Number each league's matches from 0 by (date, home, away); no task sorts a whole league."""
    matches = clean.select("league", "match_id", "match_date", "home_team", "away_team")
    return number_within(matches, ["league"], ["match_date", "home_team", "away_team"], "mid").select("league", "match_id", "mid")


def distinct_teams(clean: DataFrame) -> DataFrame:
    """Clubs appearing per league and season."""
    return team_names(clean, "league", "season")


def roster_diff(clean: DataFrame, rosters: DataFrame, aliases: DataFrame) -> DataFrame:
    """Roster clubs versus the clubs of the league's latest played season.

    ``side`` is ``only_in_data`` or ``only_in_roster``; a league without any
    clean match lists all roster clubs as ``only_in_roster``.
    """
    roster = (
        canonicalize_columns(rosters.select("league", "season", "team"), aliases, ("team",))
        .select("league", F.col("season").alias("roster_season"), "team")
        .distinct()
    )
    roster_leagues = roster.select("league", "roster_season").distinct()
    data_season = (
        clean.select("league", "season")
        .distinct()
        .join(roster_leagues, "league")
        .where(F.col("season") < F.col("roster_season"))
        .groupBy("league", "roster_season")
        .agg(F.max("season").alias("season"))
    )
    data = team_names(clean, "league", "season").join(data_season, ["league", "season"]).select(
        "league", "roster_season", "team", F.lit(True).alias("__in_data")
    )
    both = data.join(
        roster.withColumn("__in_roster", F.lit(True)), ["league", "roster_season", "team"], "full"
    )
    return both.where(F.col("__in_data").isNull() | F.col("__in_roster").isNull()).select(
        "league",
        "team",
        F.when(F.col("__in_data").isNull(), F.lit("only_in_roster"))
        .otherwise(F.lit("only_in_data"))
        .alias("side"),
    )


def unknown_team_names(match_results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Delivered spellings that are neither an alias nor a canonical name, with use counts."""
    used = (
        match_results.select("league", F.explode(F.array("home_team", "away_team")).alias("spelling"))
        .where(F.col("spelling").isNotNull())
        .groupBy("league", "spelling")
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    )
    known = (
        aliases.select(F.explode(F.array("alias", "canonical")).alias("spelling"))
        .distinct()
    )
    return used.join(sized_broadcast(known), "spelling", "left_anti").select(
        "league", "spelling", "n_rows"
    )


def conflicting_results(match_results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Match keys delivered with at least two different scores."""
    key = ["league", "match_date", "home_team", "away_team"]
    rows = canonicalize_columns(
        match_results.select(*key, "home_goals", "away_goals"), aliases
    ).where(
        F.col("match_date").isNotNull()
        & F.col("home_team").isNotNull()
        & F.col("away_team").isNotNull()
        & F.col("home_goals").isNotNull()
        & F.col("away_goals").isNotNull()
    )
    per_score = rows.groupBy(*key, "home_goals", "away_goals").agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_score.groupBy(*key)
        .agg(
            F.sum("__n").cast("long").alias("n_rows"),
            F.count(F.lit(1)).cast("long").alias("n_scores"),
        )
        .where(F.col("n_scores") >= 2)
    )


def late_arriving_results(match_results: DataFrame, days: int = 30) -> DataFrame:
    """Rows loaded more than ``days`` days after midnight (UTC) of the match day."""
    midnight = F.unix_date("match_date").cast("long") * 86400
    lag_seconds = F.unix_seconds("loaded_at") - midnight
    return match_results.where(
        F.col("match_date").isNotNull() & (lag_seconds > days * 86400)
    ).select(
        "record_id",
        "league",
        "match_date",
        "loaded_at",
        F.floor(lag_seconds / 86400).cast("int").alias("days_late"),
    )


def season_completeness(clean: DataFrame) -> DataFrame:
    """Each league season against a full double round robin of its clubs."""
    teams = (
        team_names(clean, "league", "season")
        .groupBy("league", "season")
        .agg(F.count(F.lit(1)).cast("long").alias("n_teams"))
    )
    pairs = (
        clean.groupBy("league", "season", "home_team", "away_team")
        .agg(F.count(F.lit(1)).alias("__n"))
        .groupBy("league", "season")
        .agg(
            F.sum("__n").cast("long").alias("n_matches"),
            F.count(F.when(F.col("home_team") != F.col("away_team"), 1)).cast("long").alias("__present"),
            F.count(F.when((F.col("home_team") != F.col("away_team")) & (F.col("__n") > 1), 1))
            .cast("long")
            .alias("repeated_pairs"),
        )
    )
    expected = F.col("n_teams") * (F.col("n_teams") - 1)
    return teams.join(pairs, ["league", "season"]).select(
        "league",
        "season",
        "n_teams",
        "n_matches",
        expected.cast("long").alias("expected"),
        (expected - F.col("__present")).cast("long").alias("missing_pairs"),
        "repeated_pairs",
    )


def league_membership_changes(clean: DataFrame) -> DataFrame:
    """Clubs that joined or left each league between consecutive seasons present."""
    teams = team_names(clean, "league", "season")
    seasons = (
        clean.select("league", "season")
        .distinct()
        .withColumn("prev", F.lag("season").over(Window.partitionBy("league").orderBy("season")))
        .where(F.col("prev").isNotNull())
    )
    current = teams.join(seasons, ["league", "season"])
    previous = teams.select("league", F.col("season").alias("prev"), "team")
    joined = current.join(previous, ["league", "prev", "team"], "left_anti").select(
        "league", "season", "team", F.lit("joined").alias("change")
    )
    left = (
        previous.join(seasons, ["league", "prev"])
        .join(teams, ["league", "season", "team"], "left_anti")
        .select("league", "season", "team", F.lit("left").alias("change"))
    )
    return joined.unionByName(left)
