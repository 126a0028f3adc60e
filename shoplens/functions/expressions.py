"""Column expressions with the exact numeric rules the metrics rely on.

Rates and means are exact decimals rounded half away from zero, never
floating point, so that results agree across engines to the last digit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three event names that carry funnel meaning, in funnel order.
FUNNEL_STEPS = ("view_product", "add_to_cart", "purchase")

# The cut time of the shipped tables; jobs that read the clock take it as an
# argument and default to the session's local time.
AS_OF_DEFAULT = dt.datetime(2024, 3, 31, 12, 0, 0)

RATE_TYPE = "decimal(25,4)"
MONEY_TYPE = "decimal(20,2)"
SECONDS_TYPE = "decimal(18,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(n: Column | str, d: Column | str, places: int = 4) -> Column:
    """n / d as an exact decimal rounded half away from zero; NULL when d is 0.

    The numerator is widened to decimal(20,0) so that the division runs in
    decimal(38,18) rather than in a narrow default precision.
    """
    q = F.try_divide(_col(n).cast("decimal(20,0)"), _col(d))
    return F.round(q, places).cast(f"decimal({21 + places},{places})")


def flag(name: str, col: str = "event_name") -> Column:
    """1 when any row of the group has exactly this event name, else 0.

    Written as max over a 0/1 value so it combines map-side like any other
    algebraic aggregate; NULL names give 0.
    """
    return F.max(F.coalesce((F.col(col) == F.lit(name)).cast("int"), F.lit(0)))


def money_mean(total: Column | str, count: Column | str) -> Column:
    """sum / count rounded once to cents; NULL when count is 0.

    Spark's ``avg`` of decimal(10,2) rounds to 6 places first, which can move
    the second rounding, so the mean is formed from the exact sum.
    """
    return F.round(F.try_divide(_col(total), _col(count)), 2).cast(MONEY_TYPE)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact seconds between two zone-less timestamps, keeping microseconds."""
    return (_col(later) - _col(earlier)).cast(SECONDS_TYPE)


def day_of(ts: Column | str = "ts") -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(_col(ts))


def resolve_as_of(as_of: dt.datetime | str | Column | None) -> Column:
    """A TIMESTAMP_NTZ column for the as-of time; the local clock when None."""
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, Column):
        return as_of.cast("timestamp_ntz")
    if isinstance(as_of, dt.datetime):
        as_of = as_of.isoformat(sep=" ")
    # A string literal cast to TIMESTAMP_NTZ does not depend on any time zone.
    return F.lit(str(as_of)).cast("timestamp_ntz")


def time_bucket(ts: Column | str, unit: str = "hour") -> Column:
    """Number of the second, minute, hour or day of a zone-less timestamp since 1970-01-01.

    Built from the date and clock fields, so no session time zone is involved
    and the number never decreases as time increases.
    """
    ts = _col(ts)
    days = F.unix_date(F.to_date(ts)).cast("bigint")
    if unit == "day":
        return days
    if unit == "hour":
        return days * 24 + F.hour(ts)
    if unit == "minute":
        return (days * 24 + F.hour(ts)) * 60 + F.minute(ts)
    if unit == "second":
        return ((days * 24 + F.hour(ts)) * 60 + F.minute(ts)) * 60 + F.second(ts)
    raise ValueError(f"bucket unit must be 'second', 'minute', 'hour' or 'day', not {unit!r}")
