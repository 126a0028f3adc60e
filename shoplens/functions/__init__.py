"""Column expressions shared by the operators."""

from shoplens.functions.expressions import (
    AS_OF_DEFAULT,
    FUNNEL_STEPS,
    day_of,
    flag,
    money_mean,
    ratio,
    resolve_as_of,
    seconds_between,
)

__all__ = [
    "AS_OF_DEFAULT",
    "FUNNEL_STEPS",
    "day_of",
    "flag",
    "money_mean",
    "ratio",
    "resolve_as_of",
    "seconds_between",
]
