"""Attack and defence strengths of clubs, and the scorelines that they lead to.

A side is expected to score ``exp(level + home edge + own attack - other's defence)``
goals, the home edge counting at home only.  Level and home edge belong to a league,
attack and defence to a club.  All four minimise the Poisson loss over past matches,
which count half as much for every year that they lie back, plus half the sum of squares
of all strengths.

Matches are first summed by pair of clubs.  For a given level and home edge, groups of
clubs that never met each other are independent, so each connected group is solved in
a task of its own, even where one league holds many of them.  Each group returns how
its lowest loss bends with the level and the edge; summed by league, this gives the
next level and edge.  A few such steps reach the joint minimum.  A task holds one group's
pairs of clubs, however many matches these have played.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.operators.fixtures import FIXTURE_KEY
from matchcast.operators.ratings import team_components
from matchcast.session import cut_lineage

log = logging.getLogger(__name__)

#: A match this many days before the forecast counts half.
HALF_LIFE_DAYS = 365
#: A step smaller than this is the last one: each is about the square of the one before.
SETTLED = 1e-7
MAX_STEPS = 100
#: Chances are summed over single scores, which begin at exp(-mean): it must not vanish.
MOST_EXPECTED_GOALS = 700.0


def scoring_sides(clean: DataFrame, before: dt.date) -> DataFrame:
    """Weight and weighted goals per (league, scoring club, conceding club, at_home) of matches before a day."""
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(before), "match_date") / F.lit(float(HALF_LIFE_DAYS)))
    played = clean.where((F.col("match_date") < F.lit(before)) & (F.col("home_goals") >= 0) & (F.col("away_goals") >= 0))
    sides = [
        F.struct(F.col(own).alias("team"), F.col(other).alias("opponent"), F.lit(home).alias("at_home"), F.col(goals).alias("goals"))
        for own, other, home, goals in (("home_team", "away_team", 1.0, "home_goals"), ("away_team", "home_team", 0.0, "away_goals"))
    ]
    return (
        played.select("league", weight.alias("weight"), F.inline(F.array(*sides)))
        .groupBy("league", "team", "opponent", "at_home")
        .agg(F.sum("weight").alias("weight"), F.sum(F.col("weight") * F.col("goals")).alias("goals"))
    )


def _solve(multiply: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve a symmetric positive system by conjugate gradients, without building its matrix."""
    x = np.zeros_like(target)
    rest = target.copy()
    step = scaled = rest / diagonal
    size = rest @ scaled
    goal = size * 1e-26
    for _ in range(10 * len(target)):
        if size <= goal:
            break
        image = multiply(step)
        length = size / (step @ image)
        x = x + length * step
        rest = rest - length * image
        scaled = rest / diagonal
        before, size = size, rest @ scaled
        step = scaled + size / before * step
    return x


def _damped(step: np.ndarray) -> np.ndarray:
    """Shorten a long Newton step, so that exponential terms can't overshoot; short ones stay."""
    size = np.abs(step).max()
    return step * (np.log1p(size) / size) if size > 0 else step


class _Group:
    """One connected group of clubs, solved for a given level and home edge."""

    def __init__(self, sides: pd.DataFrame):
        codes, self.teams = pd.factorize(pd.concat([sides["team"], sides["opponent"]]), sort=True)
        n = len(self.teams)
        # Strengths are one array: all attacks, then all defences.
        self.attack, self.defence = codes[: len(sides)], codes[len(sides) :] + n
        self.at_home = sides["at_home"].to_numpy()
        self.weight, self.goals = sides["weight"].to_numpy(), sides["goals"].to_numpy()
        self.strengths = np.zeros(2 * n)
        base = sides["level"].to_numpy() + sides["edge"].to_numpy() * self.at_home
        self.expected = self.weight * np.exp(base)
        for _ in range(MAX_STEPS):
            step = self.bend(self._spread(self.goals - self.expected) - self.strengths)
            self.strengths = self.strengths + _damped(step)
            self.expected = self.weight * np.exp(base + self._differences(self.strengths))
            if np.abs(step).max() < SETTLED:
                break

    def _differences(self, strengths: np.ndarray) -> np.ndarray:
        return strengths[self.attack] - strengths[self.defence]

    def _spread(self, values: np.ndarray) -> np.ndarray:
        size = len(self.strengths)
        return np.bincount(self.attack, values, size) - np.bincount(self.defence, values, size)

    def bend(self, target: np.ndarray) -> np.ndarray:
        """Solve with the loss's second derivatives by strength."""
        size = len(self.strengths)
        diagonal = 1.0 + np.bincount(self.attack, self.expected, size) + np.bincount(self.defence, self.expected, size)
        return _solve(lambda s: s + self._spread(self.expected * self._differences(s)), diagonal, target)


def _slopes(sides: pd.DataFrame) -> pd.DataFrame:
    """First and second derivatives of a group's lowest loss by level and home edge."""
    group = _Group(sides)
    miss, home = group.expected - group.goals, group.at_home
    by_level, by_edge = group._spread(group.expected), group._spread(group.expected * home)
    for_level, for_edge = group.bend(by_level), group.bend(by_edge)
    at_home = (group.expected * home).sum()
    return pd.DataFrame(
        {
            "league": sides["league"].iloc[:1],
            "g1": miss.sum(),
            "g2": (miss * home).sum(),
            "h11": group.expected.sum() - by_level @ for_level,
            "h12": at_home - by_level @ for_edge,
            "h22": at_home - by_edge @ for_edge,
        }
    )


def _strengths(sides: pd.DataFrame) -> pd.DataFrame:
    group = _Group(sides)
    n = len(group.teams)
    return pd.DataFrame(
        {"league": sides["league"].iloc[0], "team": group.teams, "attack": group.strengths[:n], "defence": group.strengths[n:]}
    )


def fit_strengths(clean: DataFrame, before: dt.date) -> tuple[DataFrame, DataFrame]:
    """``(league, level, edge)`` and ``(league, team, attack, defence)`` from all matches before a day.

    Matches without goals, or with negative ones, are left out.  So are leagues in which
    no home side or no away side has scored, as they have no best level and edge.
    """
    sides = cut_lineage(scoring_sides(clean, before))
    at_home = F.col("at_home") == 1
    totals = sides.groupBy("league").agg(
        F.sum(F.when(at_home, F.col("goals"))).alias("home"),
        F.sum(F.when(~at_home, F.col("goals"))).alias("away"),
        F.sum(F.when(at_home, F.col("weight"))).alias("weight"),
    )
    # With all strengths at 0, these are the best values.
    levels = cut_lineage(
        totals.where("home > 0 and away > 0").select("league", F.ln(F.col("away") / F.col("weight")).alias("level"), F.ln(F.col("home") / F.col("away")).alias("edge"))
    )
    groups = team_components(sides.select("league", F.col("team").alias("home_team"), F.col("opponent").alias("away_team")))
    sides = cut_lineage(sides.join(groups, ["league", "team"]).repartition("league", "component"))

    def by_group() -> DataFrame:
        return sides.join(levels, "league").groupBy("league", "component")

    for _ in range(MAX_STEPS):
        slopes = by_group().applyInPandas(_slopes, "league string, g1 double, g2 double, h11 double, h12 double, h22 double")
        total = slopes.groupBy("league").agg(*[F.sum(c).alias(c) for c in slopes.columns[1:]])
        det = F.expr("h11 * h22 - h12 * h12")
        steps = total.select("league", (F.expr("h12 * g2 - h22 * g1") / det).alias("s1"), (F.expr("h12 * g1 - h11 * g2") / det).alias("s2"))
        sized = steps.withColumn("size", F.greatest(F.abs("s1"), F.abs("s2")))
        damp = F.when(F.col("size") > 0, F.log1p("size") / F.col("size")).otherwise(1.0)
        levels = cut_lineage(
            levels.join(sized, "league").select("league", (F.col("level") + damp * F.col("s1")).alias("level"), (F.col("edge") + damp * F.col("s2")).alias("edge"), "size")
        )
        largest = levels.agg(F.max("size")).first()[0]
        log.info("largest change of a league's level or edge: %s", largest)
        levels = levels.drop("size")
        if largest is None or largest < SETTLED:
            break
    strengths = by_group().applyInPandas(_strengths, "league string, team string, attack double, defence double")
    return levels, strengths


def outcome_chances(home: Column, away: Column) -> Column:
    """Struct of ``p_home``, ``p_draw``, ``p_away`` for independent Poisson goals with these means.

    Scores are added up until what is left is far below rounding.  NULL for a null mean or one
    of 700 goals or more.
    """
    most = F.greatest(home, away)
    last = F.ceil(most + 10 * F.sqrt(most) + 30).cast("int")
    x, y = F.exp(-home), F.exp(-away)
    start = F.struct(
        x.alias("x"), y.alias("y"), x.alias("x_upto"), y.alias("y_upto"),
        F.lit(0.0).alias("p_home"), (x * y).alias("p_draw"), F.lit(0.0).alias("p_away"),
    )

    def add(s: Column, k: Column) -> Column:
        x, y = s["x"] * home / k, s["y"] * away / k
        return F.struct(
            x.alias("x"), y.alias("y"), (s["x_upto"] + x).alias("x_upto"), (s["y_upto"] + y).alias("y_upto"),
            (s["p_home"] + x * s["y_upto"]).alias("p_home"),
            (s["p_draw"] + x * y).alias("p_draw"),
            (s["p_away"] + y * s["x_upto"]).alias("p_away"),
        )

    summed = F.aggregate(F.sequence(F.lit(1), last), start, add, lambda s: F.struct(s["p_home"].alias("p_home"), s["p_draw"].alias("p_draw"), s["p_away"].alias("p_away")))
    return F.when((home < MOST_EXPECTED_GOALS) & (away < MOST_EXPECTED_GOALS), summed)


def predict_scorelines(fixtures: DataFrame, levels: DataFrame, strengths: DataFrame) -> DataFrame:
    """Expected goals and outcome chances of each distinct dated fixture.

    A club without past matches counts as average.  Fixtures of a league without a level give nulls.
    """
    out = fixtures.where(F.col("match_date").isNotNull()).select(*FIXTURE_KEY).distinct().join(levels, "league", "left")
    for side in ("home", "away"):
        own = strengths.select("league", F.col("team").alias(f"{side}_team"), F.col("attack").alias(f"{side}_attack"), F.col("defence").alias(f"{side}_defence"))
        out = out.join(own, ["league", f"{side}_team"], "left")
    value = lambda name: F.coalesce(name, F.lit(0.0))
    goals = out.select(
        *FIXTURE_KEY,
        F.exp(F.col("level") + F.col("edge") + value("home_attack") - value("away_defence")).alias("exp_home_goals"),
        F.exp(F.col("level") + value("away_attack") - value("home_defence")).alias("exp_away_goals"),
    )
    chances = goals.withColumn("chances", outcome_chances(F.col("exp_home_goals"), F.col("exp_away_goals")))
    return chances.select(*goals.columns, "chances.p_home", "chances.p_draw", "chances.p_away")
