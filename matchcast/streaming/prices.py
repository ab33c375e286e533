"""The best current prices of upcoming fixtures, kept up to date as quotes stream in.

The state is one current quote for each fixture and bookmaker, stored in parts by
fixture.  A batch merges its quotes into the parts they fall into and then writes
the prices of these parts anew.  The later quote always wins, so neither the order
of arrival nor a repeated batch changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchcast.operators.forecasts import FIXTURE_KEY
from matchcast.operators.prices import best_prices, current_quotes, quotes_before_match_day
from matchcast.session import cut_lineage
from matchcast.streaming.parts import merge_parts, read_parts

BUCKETS = 32


def _in_buckets(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64(*FIXTURE_KEY), F.lit(BUCKETS)).cast("int")).repartition("bucket")


def refresh_prices(batch: DataFrame, aliases: DataFrame, table_dir: str) -> None:
    quotes = cut_lineage(quotes_before_match_day(batch, aliases))
    changed = merge_parts(quotes, ("bucket",), _in_buckets, current_quotes, f"{table_dir}/quotes")
    if changed:
        current = batch.sparkSession.read.parquet(*changed)
        merge_parts(cut_lineage(best_prices(current)), ("bucket",), _in_buckets, None, f"{table_dir}/prices")


def read_prices(spark: SparkSession, table_dir: str) -> DataFrame:
    """The best price of every fixture and outcome that has one."""
    prices = read_parts(spark, f"{table_dir}/prices")
    return prices.where("price is not null").select(*FIXTURE_KEY, "outcome", "price", "bookmaker", "n_bookmakers")


def live_best_prices(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    aliases: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Process every file of quotes available now, resuming after the last committed batch; return the prices."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(lambda df, _id: refresh_prices(df, aliases, table_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_prices(spark, table_dir)
