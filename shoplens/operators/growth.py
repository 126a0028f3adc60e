"""Where active users come from and go, and what new users do who come back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import day_of, ratio, resolve_as_of
from shoplens.functions.sqltext import rate_sql


def growth_accounting(events: DataFrame, as_of: dt.datetime | str | Column | None = None) -> DataFrame:
    """Per week from Monday: active users split into new, retained and resurrected ones, and users lost since the week before.

    Events after the day of ``as_of`` are ignored. Users are reduced to one row
    per week before their weeks are put in order. Weeks without events are included.
    """
    last_day = day_of(resolve_as_of(as_of))
    seen = events.where(F.col("user_id").isNotNull() & (day_of() <= last_day))
    weeks = seen.select("user_id", F.trunc("ts", "week").alias("week")).distinct()
    before = F.lag("week").over(Window.partitionBy("user_id").orderBy("week"))
    follows = F.col("before") == F.date_sub("week", 7)
    counts = weeks.withColumn("before", before).groupBy("week").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("before").isNull()).alias("new_users"),
        F.count_if(follows).alias("retained"),
        F.count_if(~follows).alias("resurrected"),
    )
    every = F.sequence(F.min("week"), F.trunc(last_day, "week"), F.expr("INTERVAL 7 DAYS"))
    calendar = counts.agg(every.alias("weeks")).select(F.explode("weeks").alias("week"))
    filled = calendar.join(counts, "week", "left").na.fill(0)
    # One row per week by now, so a single task orders them.
    lost = F.coalesce(F.lag("active").over(Window.orderBy("week")), F.lit(0)) - F.col("retained")
    return filled.withColumn("churned", lost).withColumn(
        "growth_ratio", ratio(F.col("new_users") + F.col("resurrected"), "churned")
    )


def activation_actions(
    users: DataFrame, events: DataFrame, as_of: dt.datetime | str | Column | None = None, return_day: int = 7
) -> DataFrame:
    """Per action of the first 24 hours: how many of its users, and of the others, were active ``return_day`` days after signup.

    Only users whose return day has come by ``as_of`` and who did anything in
    their first 24 hours count. These hours cover the end of the signup day and
    the start of the next, so each signup is listed under the three days that
    matter to it and events meet it by user and day. Other events go no further,
    and events are never held in memory: only the signups are.
    """
    signup_day = day_of("created_at")
    old_enough = signup_day <= F.date_sub(day_of(resolve_as_of(as_of)), return_day)
    days = F.array_distinct(F.array(*[F.date_add(signup_day, n) for n in (0, 1, return_day)]))
    signups = users.where(old_enough).select("user_id", "created_at", F.explode(days).alias("day")).hint("shuffle_hash")
    early = (F.col("ts") >= F.col("created_at")) & (F.col("ts") < F.col("created_at") + F.expr("INTERVAL 24 HOURS"))
    seen = events.select("user_id", "event_name", "ts", day_of().alias("day"))
    actions = seen.join(signups, ["user_id", "day"]).groupBy("user_id", "event_name").agg(
        F.bool_or(early).alias("early"), F.bool_or(F.date_diff("day", signup_day) == return_day).alias("returned")
    )
    active = actions.groupBy("user_id").agg(F.bool_or("early").alias("early"), F.bool_or("returned").alias("returned")).where("early")
    did = actions.where("early AND event_name IS NOT NULL").select("user_id", "event_name").join(active.hint("shuffle_hash"), "user_id")
    everyone = active.agg(F.struct(F.count(F.lit(1)).alias("users"), F.count_if("returned").alias("returned")).alias("all"))
    n, back, others, others_back = (F.col(c) for c in ("users_did", "returned_did", "users_did_not", "returned_did_not"))
    return (
        did.groupBy("event_name")
        .agg(F.count(F.lit(1)).alias("users_did"), F.count_if("returned").alias("returned_did"))
        .withColumn("all", everyone.scalar())
        .select("event_name", n, back, (F.col("all.users") - n).alias("users_did_not"), (F.col("all.returned") - back).alias("returned_did_not"))
        .select(
            "*",
            ratio(back, n).alias("rate_did"),
            ratio(others_back, others).alias("rate_did_not"),
            # Both rates in one fraction, so that only the result is rounded.
            ratio(back * others, n * others_back).alias("lift"),
        )
    )


GROWTH_ACCOUNTING_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', ts) AS DATE) AS week FROM app_events
           WHERE user_id IS NOT NULL AND ts < TIMESTAMP '2024-04-01'),
f AS (SELECT user_id, MIN(week) AS first_week FROM a GROUP BY 1),
w AS (SELECT CAST(unnest(generate_series((SELECT MIN(week) FROM a), DATE '2024-03-25', INTERVAL 7 DAY)) AS DATE) AS week),
c AS (SELECT week,
  (SELECT COUNT(*) FROM a WHERE a.week = w.week) AS active,
  (SELECT COUNT(*) FROM f WHERE first_week = w.week) AS new_users,
  (SELECT COUNT(*) FROM a JOIN a b USING (user_id) WHERE a.week = w.week AND b.week = w.week - 7) AS retained,
  (SELECT COUNT(*) FROM a WHERE a.week = w.week - 7) AS previous FROM w)
SELECT week, active, new_users, retained, active - new_users - retained AS resurrected, previous - retained AS churned,
       {rate_sql("(active - retained)", "(previous - retained)")} AS growth_ratio FROM c
"""

ACTIVATION_ACTIONS_SQL = f"""
WITH d AS (SELECT DISTINCT u.user_id, event_name FROM app_users u JOIN app_events e ON e.user_id = u.user_id
           AND ts >= created_at AND ts < created_at + INTERVAL 24 HOUR WHERE created_at < TIMESTAMP '2024-03-25'),
r AS (SELECT DISTINCT u.user_id FROM app_users u JOIN app_events e ON e.user_id = u.user_id
      AND CAST(ts AS DATE) = CAST(created_at AS DATE) + 7),
t AS (SELECT COUNT(DISTINCT user_id) AS n, COUNT(DISTINCT user_id) FILTER (WHERE user_id IN (FROM r)) AS b FROM d),
c AS (SELECT event_name, COUNT(*) AS users_did, COUNT(*) FILTER (WHERE user_id IN (FROM r)) AS returned_did
      FROM d WHERE event_name IS NOT NULL GROUP BY 1),
s AS (SELECT c.*, n - users_did AS users_did_not, b - returned_did AS returned_did_not FROM c, t)
SELECT *, {rate_sql("returned_did", "users_did")} AS rate_did, {rate_sql("returned_did_not", "users_did_not")} AS rate_did_not,
       {rate_sql("(returned_did * users_did_not)", "(users_did * returned_did_not)")} AS lift FROM s
"""
