"""Session helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "spark.matchcast.output.dir"
BROADCAST_ROWS_CONF = "spark.matchcast.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints and outputs"
        )
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the configured checkpoint folder with the SparkContext."""
    path = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``spark.matchcast.output.dir`` or the checkpoint folder."""
    value = spark.conf.get(OUTPUT_DIR_CONF, None)
    if value:
        return value.rstrip("/")
    return checkpoint_dir(spark) + "/matchcast"


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder for one run of a job."""
    run = time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    return f"{output_root(spark)}/{name}/{run}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    there = jvm.org.apache.hadoop.fs.Path(path)
    return there.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(there)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared checkpoint folder and read it back.

    The plan runs once (an RDD checkpoint runs it a second time to write its
    files unless the rows are also cached), and later readers of the
    columnar copy get column pruning and filter pushdown.  A lost executor
    re-reads the files instead of replaying the plan.
    """
    spark = df.sparkSession
    run = time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex
    path = f"{checkpoint_dir(spark)}/matchcast-lineage/{run}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def sized_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Hint a broadcast only when the dimension table is proven small.

    The row count is one cheap pass over a dimension table.  Above the limit
    the table is returned unhinted and Spark plans a shuffle join.
    """
    limit = broadcast_limit(df.sparkSession) if max_rows is None else max_rows
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df
