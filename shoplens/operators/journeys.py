"""The way to an order: what a buyer did since the one before, and carts that wait for one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import resolve_as_of, seconds_between
from shoplens.operators.sessions import GAP, SessionBuild, time_slot
from shoplens.sources.tables import distinct_events, distinct_orders


def order_journeys(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Each order with the buyer's events since their previous order: visits, product views, start and duration.

    An event belongs to the buyer's first order at or after it. That order is
    looked up in two steps, without a range join and without sorting all
    events of a user: among the order times of the event's half hour, else as the first
    order of the later half hours. Only half hours are put in order.
    """
    build = SessionBuild(events)
    once = distinct_orders(orders)
    times = once.withColumn("bucket", time_slot(F.col("ts"))).groupBy("user_id", "bucket").agg(
        F.sort_array(F.collect_set("ts")).alias("order_times")
    )
    slots = build.merged.select("user_id", "bucket", "session_id").join(times, ["user_id", "bucket"], "full")
    later = Window.partitionBy("user_id").orderBy("bucket").rowsBetween(1, Window.unboundedFollowing)
    slots = slots.withColumn("next_order", F.min(F.get("order_times", F.lit(0))).over(later)).where("session_id IS NOT NULL")

    here = F.get(F.filter("order_times", lambda t: t >= F.col("ts")), F.lit(0))
    led = build.tagged.join(slots, ["user_id", "bucket"]).withColumn("order_ts", F.coalesce(here, "next_order"))
    visits = led.where("order_ts IS NOT NULL").groupBy("user_id", "order_ts", "session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == "view_product").alias("product_views"),
        F.min(F.struct("ts", "event_id", "page")).alias("first"),
    )
    journeys = visits.groupBy("user_id", F.col("order_ts").alias("ts")).agg(
        F.sum("events").alias("events"),
        F.sum("product_views").alias("product_views"),
        F.count(F.lit(1)).alias("sessions"),
        F.min("first").alias("first"),
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("events", "product_views", "sessions")]
    return once.join(journeys, ["user_id", "ts"], "left").select(
        "order_id",
        "user_id",
        "ts",
        *counts,
        F.col("first.ts").alias("first_event_ts"),
        F.col("first.page").alias("landing_page"),
        seconds_between("ts", "first.ts").alias("journey_seconds"),
    )


def open_carts(users: DataFrame, events: DataFrame, orders: DataFrame, as_of: dt.datetime | str | Column | None = None) -> DataFrame:
    """Users with something in the cart since their last purchase whose session is over, with the product last viewed.

    Purchase events and orders both empty the cart. Each user is reduced to one
    row before the cart events meet their last purchase.
    """
    now = resolve_as_of(as_of)
    known = distinct_events(events.where(F.col("ts") <= now))
    order_times = orders.where(F.col("ts") <= now).groupBy("user_id").agg(F.max("ts").alias("last_order"))
    latest = F.struct("ts", "event_id", "page")
    state = known.groupBy("user_id").agg(
        F.max("ts").alias("last_event_ts"),
        F.max(F.when(F.col("event_name") == "purchase", F.col("ts"))).alias("last_buy"),
        F.max(F.when(F.col("event_name") == "view_product", latest)).alias("last_view"),
    )
    state = state.where(now - F.col("last_event_ts") > F.lit(GAP)).join(order_times, "user_id", "left")
    state = state.join(users.select("user_id").distinct(), "user_id", "left_semi")
    # Carts of one instant are one row, so an account with very many is small when it meets its state.
    adds = known.where(F.col("event_name") == "add_to_cart").groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("n"))
    emptied = F.greatest("last_buy", "last_order")
    waiting = adds.join(state, "user_id").where(emptied.isNull() | (F.col("ts") > emptied))
    return waiting.groupBy("user_id").agg(
        F.min("ts").alias("cart_since"),
        F.sum("n").alias("cart_adds"),
        F.first("last_event_ts").alias("last_event_ts"),
        F.first("last_view.page").alias("last_viewed_page"),
    )


def _journeys_sql() -> str:
    from shoplens.operators.sessions import SESSIONIZE_SQL

    return f"""
WITH o AS (SELECT DISTINCT order_id, user_id, ts FROM app_orders),
e AS ({SESSIONIZE_SQL}),
p AS (SELECT o.*, (SELECT MAX(q.ts) FROM o q WHERE q.user_id = o.user_id AND q.ts < o.ts) AS before FROM o)
SELECT order_id, p.user_id, p.ts, COUNT(event_id) AS events,
       COUNT(*) FILTER (WHERE event_name = 'view_product') AS product_views, COUNT(DISTINCT session_id) AS sessions,
       MIN(e.ts) AS first_event_ts, (array_agg(page ORDER BY e.ts, event_id))[1] AS landing_page,
       CAST(CAST(date_diff('microsecond', MIN(e.ts), p.ts) AS DOUBLE) / 1000000 AS DECIMAL(18,6)) AS journey_seconds
FROM p LEFT JOIN e ON e.user_id = p.user_id AND e.ts <= p.ts AND (before IS NULL OR e.ts > before)
GROUP BY order_id, p.user_id, p.ts
"""


ORDER_JOURNEYS_SQL = _journeys_sql()

OPEN_CARTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM app_events WHERE ts <= TIMESTAMP '2024-03-31 12:00:00'),
b AS (SELECT user_id, ts FROM e WHERE event_name = 'purchase'
      UNION ALL SELECT user_id, ts FROM app_orders WHERE ts <= TIMESTAMP '2024-03-31 12:00:00'),
c AS (SELECT user_id, MIN(ts) AS cart_since, COUNT(*) AS cart_adds FROM e
      WHERE event_name = 'add_to_cart' AND NOT EXISTS (SELECT 1 FROM b WHERE b.user_id = e.user_id AND b.ts >= e.ts) GROUP BY 1),
l AS (SELECT user_id, MAX(ts) AS last_event_ts FROM e GROUP BY 1),
v AS (SELECT user_id, page, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) AS n
      FROM e WHERE event_name = 'view_product')
SELECT c.user_id, cart_since, cart_adds, last_event_ts, v.page AS last_viewed_page
FROM c JOIN l ON c.user_id = l.user_id LEFT JOIN v ON v.user_id = c.user_id AND v.n = 1
WHERE last_event_ts < TIMESTAMP '2024-03-31 11:30:00' AND c.user_id IN (SELECT user_id FROM app_users)
"""
