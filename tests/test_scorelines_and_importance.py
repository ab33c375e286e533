"""Club strengths, scoreline forecasts and feature importance against plain versions."""

from __future__ import annotations

import datetime as dt
import functools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from matchcast.operators import scorelines as SL

DAY = dt.date(2025, 8, 1)
MATCHES = "league string, match_date date, home_team string, away_team string, home_goals int, away_goals int"


def _matches():
    """Two groups of clubs that never met in one league, a league without home goals and rows to leave out."""
    draw = random.Random(3)
    rows = []
    for group in ("abcd", "vwxyz"):
        for home in group:
            for away in group:
                if home != away:
                    day = DAY - dt.timedelta(days=draw.randint(1, 900))
                    rows.append(("north", day, home, away, draw.randint(0, 4), draw.randint(0, 2)))
    rows += [("dry", DAY - dt.timedelta(days=9), "k", "l", 0, 2), ("dry", DAY - dt.timedelta(days=2), "l", "k", 0, 1)]
    left_out = [("north", DAY, "a", "b", 9, 9), ("north", dt.date(2025, 1, 1), "a", "b", None, 9), ("north", dt.date(2025, 1, 1), "a", "b", -1, 9)]
    return rows, left_out


def _plain_fit(rows):
    """All parameters of one league at once, by Newton steps with the whole matrix."""
    clubs = sorted({r[2] for r in rows} | {r[3] for r in rows})
    n = len(clubs)
    design, goals, weights = [], [], []
    for _, day, home, away, hg, ag in rows:
        for own, other, at_home, scored in ((home, away, 1, hg), (away, home, 0, ag)):
            line = np.zeros(2 + 2 * n)
            line[0], line[1] = 1, at_home
            line[2 + clubs.index(own)] = 1
            line[2 + n + clubs.index(other)] = -1
            design.append(line)
            goals.append(scored)
            weights.append(0.5 ** ((DAY - day).days / 365))
    design, goals, weights = np.array(design), np.array(goals), np.array(weights)
    ridge = np.diag([0, 0] + [1] * (2 * n))
    fitted = np.zeros(2 + 2 * n)
    for _ in range(60):
        means = np.exp(design @ fitted)
        slope = design.T @ (weights * (means - goals)) + ridge @ fitted
        fitted = fitted - np.linalg.solve(design.T @ (design * (weights * means)[:, None]) + ridge, slope)
    return fitted, {c: (fitted[2 + i], fitted[2 + n + i]) for i, c in enumerate(clubs)}


def test_strengths_equal_a_joint_fit(spark):
    rows, left_out = _matches()
    levels, strengths = SL.fit_strengths(spark.createDataFrame(rows + left_out, MATCHES), DAY)
    fitted, clubs = _plain_fit([r for r in rows if r[0] == "north"])
    level = levels.collect()
    assert [r.league for r in level] == ["north"]
    assert (level[0].level, level[0].edge) == pytest.approx(tuple(fitted[:2]), abs=1e-7)
    got = {r.team: (r.attack, r.defence) for r in strengths.collect()}
    assert got.keys() == clubs.keys()
    for club, values in clubs.items():
        assert got[club] == pytest.approx(values, abs=1e-7)

    fixtures = [("north", DAY, "a", "z"), ("north", DAY, "a", "z"), ("north", DAY, "new", "b"), ("dry", DAY, "k", "l"), ("north", None, "a", "b")]
    frame = spark.createDataFrame(fixtures, "league string, match_date date, home_team string, away_team string")
    out = {(r.league, r.home_team): r for r in SL.predict_scorelines(frame, levels, strengths).collect()}
    assert out.keys() == {("north", "a"), ("north", "new"), ("dry", "k")}
    assert out["north", "a"].exp_home_goals == pytest.approx(math.exp(fitted[0] + fitted[1] + clubs["a"][0] - clubs["z"][1]))
    assert out["north", "new"].exp_away_goals == pytest.approx(math.exp(fitted[0] + clubs["b"][0]))
    assert tuple(out["dry", "k"])[4:] == (None,) * 5


def test_strengths_of_an_empty_table(spark):
    levels, strengths = SL.fit_strengths(spark.createDataFrame([], MATCHES), DAY)
    assert levels.count() == 0 and strengths.count() == 0


def test_chances_equal_a_table_of_scores(spark):
    means = [(1.4, 1.1), (0.01, 6.0), (40.0, 38.0), (800.0, 1.0), (None, 1.0)]
    frame = spark.createDataFrame(means, "x double, y double")
    got = [r.c for r in frame.select(SL.outcome_chances(F.col("x"), F.col("y")).alias("c")).collect()]
    for (x, y), chances in zip(means[:3], got):
        goals = np.arange(200)
        log_factorial = np.array([math.lgamma(k + 1) for k in goals])
        table = np.outer(np.exp(goals * math.log(x) - x - log_factorial), np.exp(goals * math.log(y) - y - log_factorial))
        assert tuple(chances) == pytest.approx((np.tril(table, -1).sum(), np.trace(table), np.triu(table, 1).sum()), abs=1e-12)
        assert sum(chances) == pytest.approx(1, abs=1e-9)
    assert got[3:] == [None, None]
