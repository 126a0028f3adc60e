"""The unordered user funnel: view product, add to cart, purchase.

Each step is an independent per-user flag: order and day do not matter, a
purchase needs no cart, and rates may exceed 1. Names match exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import day_of, flag, ratio
from shoplens.functions.sqltext import rate_sql

VIEW, CART, BUY = "view_product", "add_to_cart", "purchase"


def _user_flags(events: DataFrame, keys: list[str]) -> DataFrame:
    # Flags are maxima, so redelivered copies change nothing and need no dedupe.
    return (
        events.where(F.col("user_id").isNotNull())
        .groupBy(*keys)
        .agg(flag(VIEW).alias("viewed"), flag(CART).alias("added"), flag(BUY).alias("purchased"))
    )


def _funnel_columns() -> list:
    # sum, not count_if: on empty input the global row must be all NULL.
    return [
        F.sum("viewed").cast("bigint").alias("users_viewed"),
        F.sum("added").cast("bigint").alias("users_added"),
        F.sum("purchased").cast("bigint").alias("users_purchased"),
    ]


def _rates(df: DataFrame, keys: list[str], with_view_to_purchase: bool = False) -> DataFrame:
    cols = [
        *keys,
        *[c for c in df.columns if c not in keys],
        ratio("users_added", "users_viewed").alias("view_to_cart"),
        ratio("users_purchased", "users_added").alias("cart_to_purchase"),
    ]
    if with_view_to_purchase:
        cols.append(ratio("users_purchased", "users_viewed").alias("view_to_purchase"))
    return df.select(*cols)


def user_funnel(events: DataFrame) -> DataFrame:
    """One row: users who ever viewed, added and purchased, with step rates."""
    g = _user_flags(events, ["user_id"]).agg(*_funnel_columns())
    return _rates(g, [])


def daily_funnel(events: DataFrame) -> DataFrame:
    """The funnel within each calendar day; steps on different days are not linked."""
    flags = _user_flags(events.withColumn("day", day_of("ts")), ["day", "user_id"])
    return _rates(flags.groupBy("day").agg(*_funnel_columns()), ["day"])


def funnel_by_channel(events: DataFrame, users: DataFrame) -> DataFrame:
    """The funnel per acquisition channel of known users, with view-to-purchase too.

    Flags are formed per user before the join with users, one row per user.
    """
    flags = _user_flags(events, ["user_id"])
    j = flags.join(users.select("user_id", "acquisition_channel"), "user_id")
    g = j.groupBy("acquisition_channel").agg(F.count(F.lit(1)).alias("users_active"), *_funnel_columns())
    return _rates(g, ["acquisition_channel"], with_view_to_purchase=True)


_FLAGS = """MAX(CASE WHEN event_name = 'view_product' THEN 1 ELSE 0 END) AS v,
       MAX(CASE WHEN event_name = 'add_to_cart' THEN 1 ELSE 0 END) AS a,
       MAX(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS p"""

USER_FUNNEL_SQL = f"""
WITH f AS (SELECT user_id, {_FLAGS} FROM app_events WHERE user_id IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(SUM(v) AS BIGINT) AS users_viewed, CAST(SUM(a) AS BIGINT) AS users_added,
             CAST(SUM(p) AS BIGINT) AS users_purchased FROM f)
SELECT users_viewed, users_added, users_purchased,
       {rate_sql('users_added', 'users_viewed')} AS view_to_cart,
       {rate_sql('users_purchased', 'users_added')} AS cart_to_purchase
FROM s
"""


def daily_funnel_sql(events: str = "app_events") -> str:
    return f"""
WITH f AS (SELECT CAST(ts AS DATE) AS day, user_id, {_FLAGS}
           FROM {events} WHERE user_id IS NOT NULL GROUP BY 1, 2),
s AS (SELECT day, CAST(SUM(v) AS BIGINT) AS users_viewed, CAST(SUM(a) AS BIGINT) AS users_added,
             CAST(SUM(p) AS BIGINT) AS users_purchased FROM f GROUP BY 1)
SELECT day, users_viewed, users_added, users_purchased,
       {rate_sql('users_added', 'users_viewed')} AS view_to_cart,
       {rate_sql('users_purchased', 'users_added')} AS cart_to_purchase
FROM s
"""


DAILY_FUNNEL_SQL = daily_funnel_sql()

FUNNEL_BY_CHANNEL_SQL = f"""
WITH f AS (SELECT e.user_id, u.acquisition_channel, {_FLAGS}
           FROM app_events e JOIN app_users u ON e.user_id = u.user_id GROUP BY 1, 2),
s AS (SELECT acquisition_channel, COUNT(*) AS users_active, CAST(SUM(v) AS BIGINT) AS users_viewed,
             CAST(SUM(a) AS BIGINT) AS users_added, CAST(SUM(p) AS BIGINT) AS users_purchased
      FROM f GROUP BY 1)
SELECT acquisition_channel, users_active, users_viewed, users_added, users_purchased,
       {rate_sql('users_added', 'users_viewed')} AS view_to_cart,
       {rate_sql('users_purchased', 'users_added')} AS cart_to_purchase,
       {rate_sql('users_purchased', 'users_viewed')} AS view_to_purchase
FROM s
"""
