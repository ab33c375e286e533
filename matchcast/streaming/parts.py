"""Tables that grow by merging, stored in parts.

A merge reads and rewrites only the parts that its rows fall into.  New files go
to a new folder, and then a new manifest names each part's current folder.
Readers follow the newest complete manifest, so a failed merge leaves the table
as it was, and repeating a merge changes nothing if reducing doesn't.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.session import path_exists

MANIFEST = "version INT, part STRING, path STRING"


def _manifest(spark: SparkSession, table_dir: str) -> tuple[int, dict[str, str]]:
    """The newest version and the folder of each of its parts."""
    if not path_exists(spark, f"{table_dir}/manifest"):
        return 0, {}
    entries = spark.read.schema(MANIFEST).parquet(f"{table_dir}/manifest")
    version = entries.agg(F.max("version")).first()[0] or 0
    return version, {r["part"]: r["path"] for r in entries.where(F.col("version") == version).collect()}


def read_parts(spark: SparkSession, table_dir: str) -> DataFrame:
    """All rows of the table's newest version."""
    _, paths = _manifest(spark, table_dir)
    if not paths:
        raise ValueError(f"no merged version under {table_dir}")
    return spark.read.parquet(*paths.values())


def merge_parts(
    rows: DataFrame,
    parts: tuple[str, ...],
    place: Callable[[DataFrame], DataFrame],
    reduce: Callable[[DataFrame], DataFrame] | None,
    table_dir: str,
) -> list[str]:
    """Merge ``rows`` into the table; returns the folders of the parts it touched.

    ``place`` adds the columns ``parts``, whose values are few.  ``reduce`` turns a
    part's old and new rows into its next ones; without it, new rows replace a part.
    """
    spark = rows.sparkSession
    placed = place(rows)
    touched = {"/".join(f"{c}={v}" for c, v in zip(parts, r)) for r in placed.select(*parts).distinct().collect()}
    if not touched:
        return []
    version, paths = _manifest(spark, table_dir)
    if reduce is not None:
        outdated = [path for part, path in paths.items() if part in touched]
        if outdated:
            rows = spark.read.parquet(*outdated).select(*rows.columns).unionByName(rows)
        placed = place(reduce(rows))
    folder = f"{table_dir}/data/v={version + 1}-{uuid.uuid4().hex[:8]}"
    placed.write.partitionBy(*parts).parquet(folder)
    written = {part: f"{folder}/{part}" for part in touched}
    entries = [(version + 1, part, path) for part, path in (paths | written).items()]
    spark.createDataFrame(entries, MANIFEST).coalesce(1).write.mode("append").parquet(f"{table_dir}/manifest")
    return list(written.values())
