"""Column expressions shared by the operators (all JVM-side built-ins)."""

from matchcast.functions.columns import (
    argmax_class,
    goal_code,
    keyed_unit_hash,
    month_of_season,
    nan_to_null,
    result_code,
    round_half_even,
    season_of,
)

__all__ = [
    "argmax_class",
    "goal_code",
    "keyed_unit_hash",
    "month_of_season",
    "nan_to_null",
    "result_code",
    "round_half_even",
    "season_of",
]
