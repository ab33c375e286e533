"""League tables and history summaries from clean results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.operators.features import to_team_rows
from matchcast.operators.ranks import number_within


def decided(clean: DataFrame) -> DataFrame:
    """Clean matches with both goals known."""
    return clean.where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())


def rank_by_points(df: DataFrame, group: list[str], points: str = "points") -> DataFrame:
    """Ranks 1..n per group by points descending, then team; no shared ranks."""
    ranked = number_within(df, group, [F.desc(points), "team"], "rank")
    return ranked.withColumn("rank", (F.col("rank") + 1).cast("int"))


def season_standings(clean: DataFrame) -> DataFrame:
    """Final table of every league season; goal difference is not a tie-break."""
    rows = to_team_rows(decided(clean))
    table = rows.groupBy("league", "season", "team").agg(
        F.count(F.lit(1)).cast("long").alias("played"),
        F.sum("win").cast("long").alias("won"),
        F.sum("draw").cast("long").alias("drawn"),
        F.sum("loss").cast("long").alias("lost"),
        F.sum("gf").cast("long").alias("goals_for"),
        F.sum("ga").cast("long").alias("goals_against"),
        F.sum("points").cast("long").alias("points"),
    )
    table = table.withColumn("goal_diff", (F.col("goals_for") - F.col("goals_against")).cast("long"))
    return rank_by_points(table, ["league", "season"]).select(
        "league",
        "season",
        "team",
        "played",
        "won",
        "drawn",
        "lost",
        "goals_for",
        "goals_against",
        "goal_diff",
        "points",
        "rank",
    )


def head_to_head_records(clean: DataFrame) -> DataFrame:
    """Meetings of every unordered pair of clubs per league, both venues together."""
    m = decided(clean)
    a = F.least("home_team", "away_team")
    home_is_a = F.col("home_team") == a
    a_goals = F.when(home_is_a, F.col("home_goals")).otherwise(F.col("away_goals"))
    b_goals = F.when(home_is_a, F.col("away_goals")).otherwise(F.col("home_goals"))
    pairs = m.select(
        "league",
        a.alias("team_a"),
        F.greatest("home_team", "away_team").alias("team_b"),
        a_goals.alias("ag"),
        b_goals.alias("bg"),
    )
    return pairs.groupBy("league", "team_a", "team_b").agg(
        F.count(F.lit(1)).cast("long").alias("played"),
        F.count(F.when(F.col("ag") > F.col("bg"), 1)).cast("long").alias("a_wins"),
        F.count(F.when(F.col("ag") < F.col("bg"), 1)).cast("long").alias("b_wins"),
        F.count(F.when(F.col("ag") == F.col("bg"), 1)).cast("long").alias("draws"),
        F.sum("ag").cast("long").alias("a_goals"),
        F.sum("bg").cast("long").alias("b_goals"),
    )


def home_advantage_by_season(clean: DataFrame) -> DataFrame:
    """Outcome shares and mean goals by venue per league season."""
    m = decided(clean)
    hg, ag = F.col("home_goals"), F.col("away_goals")
    return m.groupBy("league", "season").agg(
        F.count(F.lit(1)).cast("long").alias("n_matches"),
        F.avg((hg > ag).cast("double")).alias("home_win_share"),
        F.avg((hg == ag).cast("double")).alias("draw_share"),
        F.avg((hg < ag).cast("double")).alias("away_win_share"),
        F.avg(hg.cast("double")).alias("mean_home_goals"),
        F.avg(ag.cast("double")).alias("mean_away_goals"),
    )


def longest_streaks(clean: DataFrame) -> DataFrame:
    """Each club's longest winning and unbeaten runs; seasons do not break runs.

    A run is an island of consecutive qualifying rows: rows share a run id
    when no non-qualifying row lies between them (a running count).
    """
    rows = to_team_rows(decided(clean))
    w = Window.partitionBy("league", "team").orderBy("match_date", "match_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    runs = rows.select(
        "league",
        "team",
        "win",
        "loss",
        F.sum(1 - F.col("win")).over(w).alias("__win_run"),
        F.sum(F.col("loss")).over(w).alias("__unb_run"),
    )
    win_runs = runs.where(F.col("win") == 1).groupBy("league", "team", "__win_run").agg(
        F.count(F.lit(1)).alias("n")
    ).groupBy("league", "team").agg(F.max("n").alias("longest_winning"))
    unbeaten_runs = runs.where(F.col("loss") == 0).groupBy("league", "team", "__unb_run").agg(
        F.count(F.lit(1)).alias("n")
    ).groupBy("league", "team").agg(F.max("n").alias("longest_unbeaten"))
    teams = rows.select("league", "team").distinct()
    return (
        teams.join(win_runs, ["league", "team"], "left")
        .join(unbeaten_runs, ["league", "team"], "left")
        .select(
            "league",
            "team",
            F.coalesce("longest_winning", F.lit(0)).cast("int").alias("longest_winning"),
            F.coalesce("longest_unbeaten", F.lit(0)).cast("int").alias("longest_unbeaten"),
        )
    )
