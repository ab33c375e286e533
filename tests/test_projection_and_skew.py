"""Mid-season projections, feature skew, folder ingest and ranks in large groups."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from matchcast.operators.ranks import number_within

SIMS = 200


def test_positions_in_groups_that_span_tasks(spark):
    rows = [(g, v % 97, v) for g, n in (("large", 900), ("small", 3), (None, 50)) for v in range(n)]
    frame = spark.createDataFrame(rows, "g string, v int, w int").repartition(7)
    got = {(r.g, r.v, r.w): r.at for r in number_within(frame, ["g"], [F.desc("v"), "w"], "at").collect()}
    for g in ("large", "small", None):
        own = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        assert [got[r] for r in own] == list(range(len(own)))
    assert len(got) == len(rows)
