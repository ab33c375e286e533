"""Jobs compute the rows that several of their steps need once, and write no more files than the data needs."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from matchcast.operators import features as FE


def _counted(df, seen):
    """``df``, adding the number of its rows to ``seen`` whenever it is computed."""

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema)


def test_means_over_blocks_compute_their_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)
    rows = _counted(spark.range(50).select(F.lit("L").alias("league"), F.col("id").alias("__pos"), F.col("id").cast("double").alias("x")), seen)
    got = {r["__pos"]: (r.m5_x, r.m10_x) for r in FE._blocked_trailing_means(rows, [("x", "x")], "m", 7).collect()}
    assert got == {k: tuple((max(k - n + 1, 0) + k) / 2 for n in (5, 10)) for k in range(50)}
    assert seen.value == 50
