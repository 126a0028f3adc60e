"""Revenue by cohort, time to first order, repeat buyers, reconciliation, profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import MONEY_TYPE, day_of, money_mean, ratio, resolve_as_of, seconds_between
from shoplens.functions.sqltext import money_mean_sql, rate_sql
from shoplens.operators.sessions import SessionBuild, bucket_day
from shoplens.sources.tables import distinct_events, distinct_orders


# Tasks over which one buyer's orders are dealt.
ORDER_PARTS = 8


def _orders_since_signup(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders at or after their buyer's signup, with the columns of ``users``.

    A buyer's orders are dealt over ``ORDER_PARTS`` parts by their id and meet a
    copy of the user row in each, so a heavy buyer does not fill one task. Sums
    per user combine within the parts before they are shuffled.
    """
    u = users.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(ORDER_PARTS - 1))))
    o = orders.withColumn("_part", F.pmod(F.xxhash64("order_id"), F.lit(ORDER_PARTS)).cast("int"))
    return o.join(u, ["user_id", "_part"]).where(F.col("ts") >= F.col("created_at")).drop("_part")


def cohort_revenue(users: DataFrame, orders: DataFrame, windows: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Revenue of each signup-date cohort within N x 24 hours of each user's signup."""
    u = users.where(F.col("created_at").isNotNull()).select("user_id", "created_at")
    o = distinct_orders(orders).where(F.col("amount").isNotNull()).select("order_id", "user_id", "ts", "amount")
    j = _orders_since_signup(u, o)
    per_user = j.groupBy("user_id").agg(
        *[
            F.sum(F.when(F.col("ts") < F.col("created_at") + F.lit(dt.timedelta(days=n)), F.col("amount"))).alias(
                f"_r{n}"
            )
            for n in windows
        ]
    )
    cohorts = u.select("user_id", day_of("created_at").alias("signup_day")).join(per_user, "user_id", "left")
    g = cohorts.groupBy("signup_day").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        *[F.coalesce(F.sum(f"_r{n}"), F.lit(0)).cast(MONEY_TYPE).alias(f"revenue_d{n}") for n in windows],
    )
    return g.select(
        "signup_day",
        "cohort_size",
        *[f"revenue_d{n}" for n in windows],
        *[money_mean(f"revenue_d{n}", "cohort_size").alias(f"revenue_per_user_d{n}") for n in windows],
    )


def first_purchase_latency(users: DataFrame, orders: DataFrame) -> DataFrame:
    """For each user who ordered at or after signup: first order time and latency."""
    u = users.where(F.col("created_at").isNotNull()).select("user_id", "acquisition_channel", "created_at")
    o = distinct_orders(orders).select("order_id", "user_id", "ts")
    j = _orders_since_signup(u, o)
    g = j.groupBy("user_id", "acquisition_channel", "created_at").agg(
        F.min("ts").alias("first_order_ts"), F.count(F.lit(1)).alias("orders_total")
    )
    return g.select(
        "user_id",
        "acquisition_channel",
        "created_at",
        "first_order_ts",
        seconds_between("first_order_ts", "created_at").alias("seconds_to_first_order"),
        "orders_total",
    )


def purchase_curve_by_channel(users: DataFrame, orders: DataFrame, as_of: dt.datetime | str | Column | None = None) -> DataFrame:
    """Per channel, the estimated share of users who have ordered by each day after signup.

    A user is followed for whole 24-hour days from signup to the first order or to
    ``as_of``. Each day's share of first orders is taken among the users still
    followed without one, so recent signups count for the days they have lived
    (the product-limit estimate). Users are counted per channel and day before anything is put in order.
    """
    now = resolve_as_of(as_of)
    u = users.where(F.col("created_at") <= now).select("user_id", "acquisition_channel", "created_at")
    placed = orders.where(F.col("ts") <= now).select("order_id", "user_id", "ts")
    first = _orders_since_signup(u.select("user_id", "created_at"), placed).groupBy("user_id").agg(F.min("ts").alias("ordered_at"))
    followed = u.join(first, "user_id", "left").select(
        "acquisition_channel",
        F.floor(seconds_between(F.coalesce("ordered_at", now), "created_at") / 86400).cast("int").alias("day"),
        F.col("ordered_at").isNotNull().alias("bought"),
    )
    days = followed.groupBy("acquisition_channel", "day").agg(F.count(F.lit(1)).alias("ended"), F.count_if("bought").alias("bought"))
    span = days.groupBy("acquisition_channel").agg(F.max("day").alias("last"))
    grid = span.select(F.col("acquisition_channel").alias("channel"), F.explode(F.sequence(F.lit(0), "last")).alias("d"))
    same = (F.col("channel").eqNullSafe(F.col("acquisition_channel"))) & (F.col("d") == F.col("day"))
    days = grid.join(days, same, "left").select(
        F.col("channel").alias("acquisition_channel"), F.col("d").alias("day"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("ended", "bought")]
    )
    w = Window.partitionBy("acquisition_channel").orderBy("day")
    at_risk = F.sum("ended").over(w.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    days = days.withColumn("at_risk", at_risk).withColumn("left", 1 - F.col("bought") / F.col("at_risk"))
    # A day on which all the rest bought ends the product at zero, which has no logarithm.
    bought_by = F.when(F.min("left").over(w) <= 0, F.lit(1.0)).otherwise(1 - F.exp(F.sum(F.ln("left")).over(w)))
    return days.select("acquisition_channel", "day", "at_risk", "bought", bought_by.alias("bought_by"))


def repeat_purchase_rate(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of buyers with two or more orders, and orders per buyer, per channel."""
    per_user = (
        distinct_orders(orders.select("order_id", "user_id"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    j = per_user.join(users.select("user_id", "acquisition_channel"), "user_id")
    g = j.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("n") >= 2).alias("repeat_buyers"),
        F.sum("n").alias("_orders"),
    )
    return g.select(
        "acquisition_channel",
        "buyers",
        "repeat_buyers",
        ratio("repeat_buyers", "buyers").alias("repeat_rate"),
        ratio("_orders", "buyers").alias("orders_per_buyer"),
    )


def order_purchase_reconciliation(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Per day: orders, purchase events, pairs matched on equal (user_id, ts), surpluses.

    No key links an order to its purchase event, so both sides are counted
    per (user_id, ts) and matched up to the smaller count.
    """
    o = distinct_orders(orders.select("order_id", "user_id", "ts")).groupBy("user_id", "ts").agg(
        F.count(F.lit(1)).alias("o")
    )
    p = (
        distinct_events(
            events.where((F.col("event_name") == "purchase") & F.col("user_id").isNotNull()).select(
                "event_id", "user_id", "ts"
            )
        )
        .groupBy("user_id", "ts")
        .agg(F.count(F.lit(1)).alias("p"))
    )
    j = o.join(p, ["user_id", "ts"], "full").select(
        day_of("ts").alias("day"),
        F.coalesce("o", F.lit(0)).alias("o"),
        F.coalesce("p", F.lit(0)).alias("p"),
    )
    g = j.groupBy("day").agg(
        F.sum("o").cast("bigint").alias("orders"),
        F.sum("p").cast("bigint").alias("purchase_events"),
        F.sum(F.least("o", "p")).cast("bigint").alias("matched"),
    )
    return g.select(
        "day",
        "orders",
        "purchase_events",
        "matched",
        (F.col("orders") - F.col("matched")).alias("orders_unmatched"),
        (F.col("purchase_events") - F.col("matched")).alias("purchases_unmatched"),
    )


def user_lifetime_summary(users: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """One profile row per user: activity span, events, active days, sessions, orders, revenue.

    Event-side figures come from the session fragments, which already hold
    one row per user and hour with counts and times, so the event log is read
    and shuffled once for events, days and sessions together.
    """
    frags = SessionBuild(events).merged
    activity = frags.groupBy("user_id").agg(
        F.sum("frag_events").cast("bigint").alias("events"),
        F.count_distinct(bucket_day(F.col("bucket"))).alias("active_days"),
        F.max("session_id").cast("bigint").alias("sessions"),
        F.min("frag_start").alias("first_event_ts"),
        F.max("frag_end").alias("last_event_ts"),
    )
    bought = (
        distinct_orders(orders)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"))
    )
    j = (
        users.select("user_id", "created_at", "acquisition_channel")
        .join(activity, "user_id", "left")
        .join(bought, "user_id", "left")
    )
    return j.select(
        "user_id",
        "created_at",
        "acquisition_channel",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        "first_event_ts",
        "last_event_ts",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_TYPE).alias("revenue"),
    )


_ORDERS_ONCE = "(SELECT DISTINCT * FROM app_orders)"

COHORT_REVENUE_SQL = f"""
WITH u AS (SELECT user_id, created_at, CAST(created_at AS DATE) AS sd FROM app_users WHERE created_at IS NOT NULL),
r AS (SELECT u.user_id,
             SUM(CASE WHEN o.ts < u.created_at + INTERVAL 7 DAY THEN CAST(o.amount * 100 AS BIGINT) END) AS c7,
             SUM(CASE WHEN o.ts < u.created_at + INTERVAL 30 DAY THEN CAST(o.amount * 100 AS BIGINT) END) AS c30
      FROM u JOIN {_ORDERS_ONCE} o ON o.user_id = u.user_id AND o.ts >= u.created_at AND o.amount IS NOT NULL
      GROUP BY 1),
g AS (SELECT u.sd, COUNT(*) AS n, CAST(COALESCE(SUM(r.c7), 0) AS BIGINT) AS c7,
             CAST(COALESCE(SUM(r.c30), 0) AS BIGINT) AS c30
      FROM u LEFT JOIN r ON u.user_id = r.user_id GROUP BY 1)
SELECT sd AS signup_day, n AS cohort_size,
       CAST(CAST(c7 AS DOUBLE) / 100 AS DECIMAL(20,2)) AS revenue_d7,
       CAST(CAST(c30 AS DOUBLE) / 100 AS DECIMAL(20,2)) AS revenue_d30,
       {money_mean_sql('c7', 'n')} AS revenue_per_user_d7, {money_mean_sql('c30', 'n')} AS revenue_per_user_d30
FROM g
"""

FIRST_PURCHASE_LATENCY_SQL = f"""
SELECT u.user_id, u.acquisition_channel, u.created_at, MIN(o.ts) AS first_order_ts,
       CAST(CAST(date_diff('microsecond', u.created_at, MIN(o.ts)) AS DOUBLE) / 1000000 AS DECIMAL(18,6))
         AS seconds_to_first_order,
       COUNT(DISTINCT o.order_id) AS orders_total
FROM app_users u JOIN {_ORDERS_ONCE} o ON o.user_id = u.user_id AND o.ts >= u.created_at
WHERE u.created_at IS NOT NULL
GROUP BY 1, 2, 3
"""

PURCHASE_CURVE_BY_CHANNEL_SQL = """
WITH u AS (SELECT user_id, acquisition_channel AS c, created_at,
                  (SELECT MIN(ts) FROM app_orders o WHERE o.user_id = u.user_id AND ts BETWEEN created_at AND TIMESTAMP '2024-03-31 12:00:00') AS f
           FROM app_users u WHERE created_at <= TIMESTAMP '2024-03-31 12:00:00'),
t AS (SELECT c, f, date_diff('microsecond', created_at, COALESCE(f, TIMESTAMP '2024-03-31 12:00:00')) // 86400000000 AS t FROM u),
d AS (SELECT c, unnest(range(MAX(t) + 1)) AS d FROM t GROUP BY 1),
r AS (SELECT d.c, d, COUNT(*) AS at_risk, COUNT(*) FILTER (WHERE f IS NOT NULL AND t = d) AS bought
      FROM d JOIN t ON t.c IS NOT DISTINCT FROM d.c AND t >= d GROUP BY 1, 2)
SELECT c AS acquisition_channel, CAST(d AS INTEGER) AS day, at_risk, bought,
       1 - product(1 - bought / at_risk) OVER (PARTITION BY c ORDER BY d) AS bought_by
FROM r
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH b AS (SELECT o.user_id, u.acquisition_channel, COUNT(DISTINCT o.order_id) AS n
           FROM {_ORDERS_ONCE} o JOIN app_users u ON o.user_id = u.user_id GROUP BY 1, 2),
g AS (SELECT acquisition_channel, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE n >= 2) AS repeat_buyers,
             SUM(n) AS orders FROM b GROUP BY 1)
SELECT acquisition_channel, buyers, repeat_buyers, {rate_sql('repeat_buyers', 'buyers')} AS repeat_rate,
       {rate_sql('orders', 'buyers')} AS orders_per_buyer
FROM g
"""

ORDER_PURCHASE_RECONCILIATION_SQL = f"""
WITH o AS (SELECT user_id, ts, COUNT(*) AS n FROM {_ORDERS_ONCE} x GROUP BY 1, 2),
p AS (SELECT user_id, ts, COUNT(*) AS n FROM (SELECT DISTINCT * FROM app_events) e
      WHERE event_name = 'purchase' AND user_id IS NOT NULL GROUP BY 1, 2),
j AS (SELECT CAST(COALESCE(o.ts, p.ts) AS DATE) AS day, COALESCE(o.n, 0) AS o, COALESCE(p.n, 0) AS p
      FROM o FULL OUTER JOIN p ON o.user_id = p.user_id AND o.ts = p.ts)
SELECT day, CAST(SUM(o) AS BIGINT) AS orders, CAST(SUM(p) AS BIGINT) AS purchase_events,
       CAST(SUM(least(o, p)) AS BIGINT) AS matched,
       CAST(SUM(o) - SUM(least(o, p)) AS BIGINT) AS orders_unmatched,
       CAST(SUM(p) - SUM(least(o, p)) AS BIGINT) AS purchases_unmatched
FROM j GROUP BY 1
"""


def _lifetime_sql() -> str:
    from shoplens.operators.sessions import SESSIONS_SQL

    return f"""
WITH e AS (SELECT user_id, COUNT(*) AS events, COUNT(DISTINCT CAST(ts AS DATE)) AS active_days,
                  MIN(ts) AS first_event_ts, MAX(ts) AS last_event_ts
           FROM (SELECT DISTINCT * FROM app_events) x GROUP BY 1),
s AS (SELECT user_id, COUNT(*) AS sessions FROM ({SESSIONS_SQL}) y GROUP BY 1),
o AS (SELECT user_id, COUNT(*) AS orders, SUM(amount) AS revenue FROM {_ORDERS_ONCE} z GROUP BY 1)
SELECT u.user_id, u.created_at, u.acquisition_channel, COALESCE(e.events, 0) AS events,
       COALESCE(e.active_days, 0) AS active_days, COALESCE(s.sessions, 0) AS sessions,
       e.first_event_ts, e.last_event_ts, COALESCE(o.orders, 0) AS orders,
       CAST(COALESCE(o.revenue, 0) AS DECIMAL(20,2)) AS revenue
FROM app_users u LEFT JOIN e ON u.user_id = e.user_id LEFT JOIN s ON u.user_id = s.user_id
LEFT JOIN o ON u.user_id = o.user_id
"""


USER_LIFETIME_SUMMARY_SQL = _lifetime_sql()
