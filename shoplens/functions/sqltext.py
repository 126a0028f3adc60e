"""Builders for reference SQL text used to cross-check the operators.

The reference queries are written for DuckDB, which divides decimals in
floating point. Rates and means are therefore stated on integers, rounded
half away from zero with integer division, so the SQL is exact.
"""

from __future__ import annotations


def rate_sql(n: str, d: str, places: int = 4) -> str:
    """n / d for non-negative integers, rounded half away from zero, as DECIMAL."""
    scale = 10**places
    return (
        f"CAST(CAST(((2 * CAST({n} AS HUGEINT) * {scale} + NULLIF({d}, 0)) // (2 * NULLIF({d}, 0))) AS DOUBLE)"
        f" / {scale} AS DECIMAL({21 + places},{places}))"
    )


def round_div_sql(n: str, d: str, places: int = 0) -> str:
    """n / d for integers of any sign, rounded half away from zero, as DOUBLE-free text."""
    scale = 10**places
    return (
        f"(sign({n}) * ((2 * abs(CAST({n} AS HUGEINT)) * {scale} + NULLIF({d}, 0)) // (2 * NULLIF({d}, 0))))"
    )


def money_mean_sql(cents: str, count: str) -> str:
    """Mean of amounts given their sum in integer cents, rounded to cents, as DECIMAL(20,2)."""
    return f"CAST(CAST({round_div_sql(cents, count)} AS DOUBLE) / 100 AS DECIMAL(20,2))"
