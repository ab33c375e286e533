"""One history from deliveries and files, form as known at the time, tuned ratings and projection errors."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from matchcast.operators import features as FE

KEY = ("league", "match_date", "home_team", "away_team")


def _plain(v):
    return None if isinstance(v, float) and math.isnan(v) else v


def test_late_results_count_once_they_are_known(spark):
    # Seven made-up matches a week apart; the third came in 20 days late, and the last one before it was played.
    days = [dt.date(2020, 9, 1) + dt.timedelta(7 * i) for i in range(7)]
    loaded = [dt.datetime(d.year, d.month, d.day, 23) for d in days]
    loaded[2] += dt.timedelta(20)
    loaded[6] -= dt.timedelta(30)
    rows = [("L", i, d, 2021, "A", "B", i, 0, at) for i, (d, at) in enumerate(zip(days, loaded))]
    clean = spark.createDataFrame(rows, "league string, match_id long, match_date date, season int, home_team string, away_team string, home_goals int, away_goals int, loaded_at timestamp")
    form = FE.point_in_time_form(FE.to_team_rows(clean, keep=("loaded_at",))).where("team = 'A'").orderBy("match_id").collect()
    assert [(r.n_known, r.n_missed, r.known5_gf) for r in form] == [
        (0, 0, None), (1, 0, 0.0), (2, 0, 0.5), (2, 1, 0.5), (3, 1, 4 / 3), (5, 0, 2.0), (5, 0, 3.0)
    ]
