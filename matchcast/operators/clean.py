"""Cleaning delivered result rows into a canonical match table.

Delivered rows repeat (mirror feeds, corrections), spell clubs in several ways
and carry missing values.  These operators resolve aliases, label outcomes,
drop incomplete rows and keep one row per match key.  De-duplication is a
grouped ``min`` over a struct, so duplicates collapse in the map-side partial
aggregate before the shuffle and a hot key never has to be sorted whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions import goal_code, month_of_season, nan_to_null, result_code, season_of
from matchcast.session import sized_broadcast

MATCH_KEY = ("league", "match_date", "home_team", "away_team")

# Columns that describe a match, as opposed to where and when it was loaded.
MATCH_COLUMNS = (
    "league",
    "match_date",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
    "result",
    "odds_home",
    "odds_draw",
    "odds_away",
)

CLEAN_COLUMNS = (
    "match_id",
    "league",
    "season",
    "match_date",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
    "result",
    "odds_home",
    "odds_draw",
    "odds_away",
)


def alias_map(aliases: DataFrame) -> DataFrame:
    """One row per alias spelling; repeated alias rows are copies."""
    return aliases.select("alias", "canonical").dropDuplicates(["alias"])


def canonicalize_columns(
    df: DataFrame, aliases: DataFrame, columns: tuple[str, ...] = ("home_team", "away_team")
) -> DataFrame:
    """Replace whole-value, case-sensitive alias spellings by canonical names.

    One hop only; unknown names and NULLs pass unchanged.  The alias table is
    broadcast when its size is proven small, else joined by shuffle.
    """
    amap = sized_broadcast(alias_map(aliases))
    out = df
    for c in columns:
        a, k = f"__alias_{c}", f"__canon_{c}"
        side = amap.select(F.col("alias").alias(a), F.col("canonical").alias(k))
        out = (
            out.join(side, out[c] == side[a], "left")
            .withColumn(c, F.coalesce(F.col(k), F.col(c)))
            .drop(a, k)
        )
    return out


def canonicalize_teams(match_results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every delivered row with both team names resolved to canonical names."""
    return canonicalize_columns(
        match_results.select("record_id", "home_team", "away_team"), aliases
    )


def first_loaded(key: tuple[str, ...], payload: tuple[str, ...], latest: bool = False):
    """Aggregate expression picking, per key, the row with the smallest
    (or, with ``latest``, greatest) ``(loaded_at, record_id)``."""
    packed = F.struct(F.col("loaded_at"), F.col("record_id"), *[F.col(c) for c in payload])
    return (F.max(packed) if latest else F.min(packed)).alias("__pick")


def dedupe_rows(match_results: DataFrame) -> DataFrame:
    """Keep one delivered row per distinct combination of match columns.

    Provenance (source file, line, load time) is ignored; NULLs equal NULLs and
    NaN equals NaN, as in Spark grouping.  The kept row is the first loaded.
    """
    picked = match_results.groupBy(*MATCH_COLUMNS).agg(first_loaded(MATCH_COLUMNS, ()))
    return picked.select(F.col("__pick.record_id").alias("record_id"), *MATCH_COLUMNS)


def dedupe_matches(match_results: DataFrame, aliases: DataFrame) -> DataFrame:
    """First loaded row per match key after alias replacement, with the key's row count."""
    canon = canonicalize_columns(
        match_results.select("record_id", "loaded_at", *MATCH_KEY), aliases
    )
    picked = canon.groupBy(*MATCH_KEY).agg(
        first_loaded(MATCH_KEY, ()), F.count(F.lit(1)).alias("n_rows")
    )
    return picked.select(F.col("__pick.record_id").alias("record_id"), *MATCH_KEY, "n_rows")


def drop_incomplete(match_results: DataFrame) -> DataFrame:
    """Rows with a date, both teams and a non-empty result; goals are not required."""
    r = F.col("result")
    return match_results.where(
        F.col("match_date").isNotNull()
        & F.col("home_team").isNotNull()
        & F.col("away_team").isNotNull()
        & r.isNotNull()
        & (F.length(r) > 0)
    ).select("record_id", "league", "match_date", "home_team", "away_team", "result")


def label_outcomes(match_results: DataFrame) -> DataFrame:
    """Outcome code from the result text and from the goals, and whether they agree."""
    rc = result_code("result")
    gc = goal_code("home_goals", "away_goals")
    return match_results.select(
        "record_id",
        rc.alias("result_code"),
        gc.alias("goal_code"),
        F.when(rc.isNull() | gc.isNull(), F.lit(None).cast("boolean"))
        .otherwise(rc == gc)
        .alias("agrees"),
    )


def add_season_calendar(df: DataFrame, date_col: str = "match_date") -> DataFrame:
    """Attach ``season`` and month-of-season ``mos`` (August = 1 .. July = 12)."""
    return df.withColumn("season", season_of(date_col)).withColumn(
        "mos", month_of_season(date_col)
    )


def coded_rows(
    match_results: DataFrame, aliases: DataFrame, origin: tuple[str, ...] = ("record_id", "loaded_at")
) -> DataFrame:
    """Delivered rows with canonical names and a result code, incomplete rows dropped.

    ``origin`` names the columns that say where a row came from.
    """
    cols = (*origin, *MATCH_COLUMNS)
    canon = canonicalize_columns(match_results.select(*cols), aliases)
    return canon.withColumn("result", result_code("result")).where(
        F.col("match_date").isNotNull()
        & F.col("home_team").isNotNull()
        & F.col("away_team").isNotNull()
        & F.col("result").isNotNull()
    )


def reduce_to_matches(coded: DataFrame, latest: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One clean match per key from coded rows: first (or latest) loaded row wins.

    ``keep`` may name ``loaded_at``, to get the winning row's load time as well.
    """
    payload = ("home_goals", "away_goals", "result", "odds_home", "odds_draw", "odds_away")
    picked = coded.groupBy(*MATCH_KEY).agg(first_loaded(MATCH_KEY, payload, latest=latest))
    return picked.select(
        F.col("__pick.record_id").alias("match_id"),
        "league",
        season_of("match_date").alias("season"),
        "match_date",
        "home_team",
        "away_team",
        F.col("__pick.home_goals").cast("int").alias("home_goals"),
        F.col("__pick.away_goals").cast("int").alias("away_goals"),
        F.col("__pick.result").alias("result"),
        nan_to_null("__pick.odds_home").alias("odds_home"),
        nan_to_null("__pick.odds_draw").alias("odds_draw"),
        nan_to_null("__pick.odds_away").alias("odds_away"),
        *[F.col(f"__pick.{c}").alias(c) for c in keep],
    )


def clean_matches(match_results: DataFrame, aliases: DataFrame) -> DataFrame:
    """The canonical match table: one row per (league, date, home, away).

    Aliases are resolved, the result code is the upper-cased first letter,
    incomplete rows are dropped and the first loaded row per key wins; its
    record id becomes ``match_id``.
    """
    return reduce_to_matches(coded_rows(match_results, aliases))


FILED_COLUMNS = ("record_id", "file_path", "line_no")


def unify_matches(match_results: DataFrame, file_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """One clean match per key from delivered rows and rows of raw result files.

    A delivered row wins over any file row: the first loaded one.  Among file rows
    the one with the smallest ``(file_path, line_no)`` wins.  Values of
    different rows are never mixed.  ``match_id`` is the record id of a delivered
    row; a match known from files only gets a negative id made from its key,
    which stays the same when another file with that match turns up.
    """
    origin = ("loaded_at", "record_id", "file_path", "line_no")
    delivered = match_results.select("record_id", "loaded_at", *MATCH_COLUMNS)
    filed = file_rows.select("file_path", "line_no", *MATCH_COLUMNS)
    coded = coded_rows(delivered.unionByName(filed, allowMissingColumns=True), aliases, origin)
    values = [c for c in MATCH_COLUMNS if c not in MATCH_KEY]
    order = F.struct(F.col("file_path").isNotNull().alias("filed"), *origin, *values)
    won = coded.groupBy(*MATCH_KEY).agg(F.min(order).alias("won"))
    of_key = -F.pmod(F.xxhash64(*MATCH_KEY), F.lit(2**62)) - 1
    return won.select(
        F.coalesce("won.record_id", of_key).alias("match_id"),
        *MATCH_KEY,
        season_of("match_date").alias("season"),
        *[F.col(f"won.{c}").cast("int").alias(c) for c in ("home_goals", "away_goals")],
        "won.result",
        *[nan_to_null(f"won.{c}").alias(c) for c in ("odds_home", "odds_draw", "odds_away")],
        *[f"won.{c}" for c in FILED_COLUMNS],
    )
