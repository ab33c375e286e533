"""Ingest raw result files as they arrive, each judged and parsed once.

New archive entries are read as a stream; each micro-batch parses its files
from their whole content, publishes their verdicts and merges the match rows of
admitted files into the stacked table.  Of rows equal in every match column, the
table keeps the one with the smallest (file_path, line_no), so the result does
not depend on how arrivals were batched, and a replayed batch adds nothing new.
Equal rows share a hash bucket; a batch rewrites only the buckets it falls into,
and reading reduces nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchcast.session import cut_lineage
from matchcast.sources import files as RF
from matchcast.streaming.parts import merge_parts, read_parts


#: Parts of the stacked table; a merge rewrites those that its rows fall into.
BUCKETS = 64


def _in_buckets(rows: DataFrame) -> DataFrame:
    bucket = F.pmod(F.xxhash64(*RF.MATCH_ROW_COLUMNS), F.lit(BUCKETS)).cast("int")
    return rows.withColumn("bucket", bucket).repartition("bucket")


def ingest_batch(batch: DataFrame, out_dir: str) -> None:
    files = batch.where(F.col("file_path").endswith(".csv"))
    rows = cut_lineage(RF.parse_result_rows(files))
    verdicts = cut_lineage(RF.admit_files(files, rows))
    verdicts.write.mode("append").parquet(f"{out_dir}/verdicts")
    stacked = RF.stack_admitted(RF.harmonize_layouts(rows), verdicts)
    merge_parts(cut_lineage(stacked), ("bucket",), _in_buckets, RF.first_of_equal_rows, f"{out_dir}/matches")


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stacked match rows of all files ingested so far."""
    return read_parts(spark, f"{out_dir}/matches")


def incremental_file_ingest(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Process every archive file available now, resuming after the last committed batch."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(lambda df, _id: ingest_batch(df, out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_ingested(spark, out_dir)
