"""Positions within groups of any size.

A window over one group sorts the whole group in one task.  Here rows are
sorted over all tasks by group and order instead, and each task's counts tell
how many rows of a group lie in the tasks before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchcast.session import cut_lineage


def number_within(df: DataFrame, group: list[str], order: list[str | Column], name: str) -> DataFrame:
    """``df`` with each row's position from 0 in its group, as the long column ``name``.

    Rows without a group value form a group of their own.  Rows that are equal in
    ``order`` are numbered in no fixed sequence.
    """
    ordered = cut_lineage(
        df.orderBy(*group, *order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__at", F.monotonically_increasing_id())
    )
    # One row for each group and task that holds some of it.
    parts = ordered.groupBy("__part", *group).agg(F.count(F.lit(1)).alias("__n"), F.min("__at").alias("__first"))
    earlier = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select(
        F.col("__part").alias("__own_part"),
        *[F.col(g).alias(f"__own_{k}") for k, g in enumerate(group)],
        (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first")).alias("__shift"),
    )
    same = F.col("__part") == F.col("__own_part")
    for k, g in enumerate(group):
        same = same & F.col(g).eqNullSafe(F.col(f"__own_{k}"))
    return ordered.join(shifts, same).select(*df.columns, (F.col("__at") + F.col("__shift")).cast("long").alias(name))
