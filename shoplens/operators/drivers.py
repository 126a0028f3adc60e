"""Why revenue changed: more users, more of them buying, or buyers spending more."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import MONEY_TYPE, day_of, resolve_as_of
from shoplens.sources.tables import distinct_orders

WHOLE = "decimal(38,0)"


def _money(cents: Column, parts: Column) -> Column:
    """cents / parts, rounded once, half away from zero; 0 when there are no parts.

    Whole numbers throughout, since a decimal quotient would be rounded before.
    """
    halved = F.call_function("div", F.abs(cents) * 2 + parts, F.nullif(parts * 2, F.lit(0)))
    return F.coalesce(F.sign(cents).cast("int") * halved.cast("decimal(18,0)") / 100, F.lit(0)).cast(MONEY_TYPE)


def revenue_change_drivers(
    users: DataFrame, events: DataFrame, orders: DataFrame, as_of: dt.datetime | str | Column | None = None, days: int = 28
) -> DataFrame:
    """Per channel and country: revenue of the last ``days`` full days and of those before, and what the difference comes from.

    Revenue is users x share of them who buy x revenue per buyer. The three
    parts change one after the other, in this order, and add up to the whole
    difference. A share or mean without a divisor takes the value of the other
    period. Events and orders are reduced to one row per user before they meet
    the users.
    """
    age = F.date_diff(day_of(resolve_as_of(as_of)), day_of())
    period = F.when(age.between(1, days), 1).when(age.between(days + 1, 2 * days), 0)
    cents = (F.coalesce("amount", F.lit(0)) * 100).cast("bigint")
    seen = events.select("user_id", period.alias("period")).where("period IS NOT NULL").distinct()
    paid = distinct_orders(orders).select("user_id", period.alias("period"), cents.alias("cents")).where("period IS NOT NULL")
    both = seen.unionByName(paid, allowMissingColumns=True)

    # u: active users, b: buyers, r: revenue in cents; 0 before, 1 after.
    def of(p: int) -> list[Column]:
        mine = F.col("period") == p
        return [F.bool_or(mine).alias(f"u{p}"), F.bool_or(mine & F.col("cents").isNotNull()).alias(f"b{p}"), F.sum(F.when(mine, F.col("cents"))).alias(f"r{p}")]

    per_user = both.groupBy("user_id").agg(*of(0), *of(1)).join(users.select("user_id", "acquisition_channel", "country"), "user_id")
    totals = [
        *(F.count_if(c).cast(WHOLE).alias(c) for c in ("u0", "b0", "u1", "b1")),
        *(F.coalesce(F.sum(c), F.lit(0)).cast(WHOLE).alias(c) for c in ("r0", "r1")),
    ]
    u0, b0, r0, u1, b1, r1 = (F.col(c) for c in ("u0", "b0", "r0", "u1", "b1", "r1"))
    none = F.lit(0).cast(WHOLE)
    # Without buyers before, revenue per buyer is that of the period after.
    spent, buyers = F.when(b0 > 0, r0).otherwise(r1), F.when(b0 > 0, b0).otherwise(b1)
    from_users = F.when(u0 > 0, _money((u1 - u0) * r0, u0)).otherwise(_money(u1 * r1, u1))
    from_buying = F.when((u0 > 0) & (u1 > 0), _money((b1 * u0 - b0 * u1) * spent, u0 * buyers)).otherwise(_money(none, none))
    from_spending = F.when((b0 > 0) & (b1 > 0), _money(r1 * b0 - b1 * r0, b0)).otherwise(_money(none, none))
    return per_user.groupBy("acquisition_channel", "country").agg(*totals).select(
        "acquisition_channel",
        "country",
        (r0 / 100).cast(MONEY_TYPE).alias("revenue_before"),
        (r1 / 100).cast(MONEY_TYPE).alias("revenue_after"),
        from_users.alias("from_users"),
        from_buying.alias("from_buying"),
        from_spending.alias("from_spending"),
    )
