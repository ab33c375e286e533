"""Current-season league tables kept up to date from streamed result rows.

Each micro-batch first extends the clean match table (first loaded row per
key wins, late rows included), then recomputes the tables of the leagues the
batch touched and stores them under the batch id.  Readers take each
league's table from its newest batch, so untouched leagues are never
recomputed and a replayed batch writes the same tables again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchcast.operators.clean import coded_rows
from matchcast.operators.standings import season_standings
from matchcast.streaming.match_base import append_first_loaded, read_match_base

CURRENT_SEASON = 2025


def refresh_standings(batch: DataFrame, batch_id: int, aliases: DataFrame, table_dir: str, season: int) -> None:
    spark = batch.sparkSession
    append_first_loaded(batch, aliases, table_dir)
    touched = coded_rows(batch, aliases).select("league").distinct()
    base = read_match_base(spark, table_dir, season)
    table = season_standings(base.join(touched, "league", "left_semi"))
    table.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(
        f"{table_dir}/standings"
    )


def read_standings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each league's table from the newest batch that refreshed it."""
    tables = spark.read.parquet(f"{table_dir}/standings")
    newest = F.max("batch_id").over(Window.partitionBy("league"))
    return tables.withColumn("__newest", newest).where(F.col("batch_id") == F.col("__newest")).drop(
        "__newest", "batch_id"
    ).dropDuplicates(["league", "season", "team"])


def live_standings(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    aliases: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    season: int = CURRENT_SEASON,
    files_per_batch: int = 1,
) -> DataFrame:
    """Process every delivered-row file available now and return the current tables."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: refresh_standings(df, batch_id, aliases, table_dir, season)
        )
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_standings(spark, table_dir)
