"""Incremental maintenance of the clean match table.

Two ways to keep the table current as delivered rows arrive:

* :func:`stream_match_base` reads delivered rows with Structured Streaming
  and appends, per micro-batch, the first loaded row of every key in the
  batch.  No watermark is used: a row arriving months late still counts.  The
  stored rows keep ``loaded_at`` and ``record_id``, and readers reduce per key
  to the smallest pair, so neither out-of-order arrivals nor a replayed batch
  (written, but not yet committed to the checkpoint) can change the table.

* :func:`upsert_match_base` merges batches so that the latest loaded row per
  key wins.  A merge rewrites only the parts of the table that a batch touches
  (see ``parts``), and merging a batch again changes nothing.

Both tables are stored in parts by season and a hash of the match, which a
match's key fixes.  A busy league therefore spreads over all parts of a season,
and readers of one season skip the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchcast.functions import season_of
from matchcast.operators.clean import CLEAN_COLUMNS, MATCH_KEY, coded_rows, reduce_to_matches
from matchcast.streaming.parts import merge_parts, read_parts

# Load time first: struct comparison then picks by (loaded_at, record_id).
STORED_COLUMNS = ("loaded_at", "record_id", "league", "match_date", "home_team", "away_team",
                  "home_goals", "away_goals", "result", "odds_home", "odds_draw", "odds_away")

#: Columns that name a part of the stored table: the season, 0 for a match without a date, and a hash bucket.
PART = ("stored_season", "bucket")
BUCKETS = 8


def _stored(df: DataFrame) -> DataFrame:
    return df.select(*STORED_COLUMNS)


def _in_parts(df: DataFrame) -> DataFrame:
    """``df`` with its part columns, each part in one task so that it is written as one file."""
    placed = df.withColumn("stored_season", F.coalesce(season_of("match_date"), F.lit(0)).cast("int")).withColumn(
        "bucket", F.pmod(F.xxhash64(*MATCH_KEY), F.lit(BUCKETS)).cast("int")
    )
    return placed.repartition(*PART)


def read_match_base(spark: SparkSession, table_dir: str, season: int | None = None) -> DataFrame:
    """The clean match table, or one season of it, from stored rows (first loaded per key wins)."""
    rows = spark.read.parquet(f"{table_dir}/rows")
    if season is not None:
        rows = rows.where(F.col("stored_season") == season)
    return reduce_to_matches(_stored(rows)).select(*CLEAN_COLUMNS)


def append_first_loaded(batch: DataFrame, aliases: DataFrame, table_dir: str) -> None:
    """Append a batch's first loaded row per key.

    Stored rows are never compared with the batch: files may arrive out of
    load order, and readers keep the smallest (loaded_at, record_id) per key,
    so appending is correct whatever the arrival order and costs no read of
    the stored table.
    """
    coded = coded_rows(batch, aliases)
    first = coded.groupBy(*MATCH_KEY).agg(F.min(F.struct(*STORED_COLUMNS)).alias("r")).select("r.*")
    _in_parts(first).write.mode("append").partitionBy(*PART).parquet(f"{table_dir}/rows")


def stream_match_base(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    aliases: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Run the delivered-rows stream over all files available now, then return the table.

    ``source_dir`` receives Parquet files of delivered rows in load order;
    ``checkpoint_dir`` keeps the stream's progress, so calling this again
    resumes after the last committed batch.
    """
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    query = (
        stream.writeStream.foreachBatch(lambda df, _id: append_first_loaded(df, aliases, table_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_match_base(spark, table_dir)


def _latest_loaded(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*MATCH_KEY).agg(F.max(F.struct(*STORED_COLUMNS)).alias("r")).select("r.*")


def read_upserted(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged match table at its newest published version."""
    return reduce_to_matches(_stored(read_parts(spark, table_dir)), latest=True).select(*CLEAN_COLUMNS)


def upsert_batch(batch: DataFrame, aliases: DataFrame, table_dir: str) -> None:
    """Merge one batch of delivered rows: the latest loaded row per key wins."""
    merge_parts(_stored(coded_rows(batch, aliases)), PART, _in_parts, _latest_loaded, table_dir)


def upsert_match_base(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    aliases: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Merge every delivered-row file in ``source_dir`` batch by batch; return the table."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(lambda df, _id: upsert_batch(df, aliases, table_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_upserted(spark, table_dir)
