"""Scalar column expressions.

All of these are compositions of built-in Spark functions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seasons start in August: a date from August on belongs to the next year's season.
SEASON_START_MONTH = 8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Turn a floating NaN into NULL; other values pass."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def result_code(c: Column | str) -> Column:
    """Upper-cased first character of a result text; NULL for null or empty."""
    c = _col(c)
    return F.when(c.isNull() | (F.length(c) == 0), F.lit(None).cast("string")).otherwise(
        F.upper(F.substring(c, 1, 1))
    )


def goal_code(home_goals: Column | str, away_goals: Column | str) -> Column:
    """H, D or A judged on goals; NULL when a goal is missing."""
    hg, ag = _col(home_goals), _col(away_goals)
    return (
        F.when(hg.isNull() | ag.isNull(), F.lit(None).cast("string"))
        .when(hg > ag, F.lit("H"))
        .when(hg < ag, F.lit("A"))
        .otherwise(F.lit("D"))
    )


def season_of(date: Column | str, start_month: int = SEASON_START_MONTH) -> Column:
    """Season named by the year it ends: the year, plus one from the start month on."""
    d = _col(date)
    return (F.year(d) + (F.month(d) >= start_month).cast("int")).cast("int")


def month_of_season(date: Column | str, start_month: int = SEASON_START_MONTH) -> Column:
    """1 for the first month of the season up to 12 for the last."""
    d = _col(date)
    return (F.pmod(F.month(d) - start_month, F.lit(12)) + 1).cast("int")


def round_half_even(x: Column | str, digits: int) -> Column:
    """Scale by 10^digits in doubles, round half to even, scale back."""
    scale = float(10**digits)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def keyed_unit_hash(key: Column) -> Column:
    """Deterministic uniform draw in [0, 1) from a string key.

    The first 8 hex digits of the lower-case md5 of the UTF-8 key, read as an
    unsigned integer and divided by 2^32.  It depends only on the key, never
    on partitioning or row order.
    """
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def argmax_class(p_away: Column | str, p_draw: Column | str, p_home: Column | str) -> Column:
    """Most probable class; ties go to the first of A, D, H."""
    a, d, h = _col(p_away), _col(p_draw), _col(p_home)
    return (
        F.when((a >= d) & (a >= h), F.lit("A"))
        .when(d >= h, F.lit("D"))
        .otherwise(F.lit("H"))
    )
