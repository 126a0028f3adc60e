"""Cleaned copies of the stored tables, for reports that must not meet bad rows.

Each table keeps the rows that pass every rule, once per key and unchanged. The
others are set aside with the first reason that applies, and the stored tables stay as they are.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import AS_OF_DEFAULT, resolve_as_of
from shoplens.operators.quality import TOLERANCE
from shoplens.sources.schemas import PRIMARY_KEYS
from shoplens.sources.tables import Tables, distinct_events, distinct_orders, table_path
from shoplens.sources.warehouse import new_run_folder


def _first_reason(rules: dict[str, Column]) -> Column:
    return F.coalesce(*[F.when(broken, F.lit(name)) for name, broken in rules.items()])


def screened_tables(
    users: DataFrame, events: DataFrame, orders: DataFrame, as_of: dt.datetime | str | Column | None = None
) -> dict[str, DataFrame]:
    """The stored tables, once per key, with the ``reason`` to set a row aside, or NULL.

    The rules build on each other: users without a signup time go first, as no
    cohort can hold them; their events and orders then have no user to report
    under. Missing fields come before rules that compare them, and a
    double-fired event is judged last, since only one of its copies must go.
    """
    late = F.col("ts") > resolve_as_of(as_of) + F.lit(TOLERANCE)
    u = users.distinct().withColumn("reason", _first_reason({"null_created_at": F.col("created_at").isNull()}))
    kept = u.where("reason IS NULL").select("user_id", F.lit(True).alias("_kept"))
    unknown = F.col("_kept").isNull()
    first_fired = F.min("event_id").over(Window.partitionBy("user_id", "ts", "event_name"))
    e = distinct_events(events).withColumn("_first", first_fired).join(kept, "user_id", "left")
    e_rules = {
        "null_user_id": F.col("user_id").isNull(),
        "unknown_user": unknown,
        "null_event_name": F.col("event_name").isNull(),
        "future": late,
        "double_fired": F.col("event_id") > F.col("_first"),
    }
    o_rules = {
        "unknown_user": unknown,
        "null_amount": F.col("amount").isNull(),
        "negative_amount": F.col("amount") < 0,
        "future": late,
    }
    o = distinct_orders(orders).join(kept, "user_id", "left")
    return {
        "app_users": u,
        "app_events": e.select(*events.columns, _first_reason(e_rules).alias("reason")),
        "app_orders": o.select(*orders.columns, _first_reason(o_rules).alias("reason")),
    }


def clean_warehouse(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Writes screened tables to ``target`` and returns each row set aside: ``table_name``, ``id`` and ``reason``.

    The cleaned tables can be read like any folder of tables; the rows set
    aside lie beside them in ``set_aside``, with all columns.
    """
    found = []
    for name, rows in tables.items():
        spark = rows.sparkSession
        rows = rows.checkpoint()  # screened once, written twice
        rows.where("reason IS NULL").drop("reason").write.mode("overwrite").parquet(table_path(target, name))
        aside = table_path(f"{target}/set_aside", name)
        rows.where("reason IS NOT NULL").write.mode("overwrite").parquet(aside)
        key = F.col(PRIMARY_KEYS[name]).alias("id")
        found.append(spark.read.schema(rows.schema).parquet(aside).select(F.lit(name).alias("table_name"), key, "reason"))
    return reduce(DataFrame.unionByName, found)


def clean_warehouse_job(spark: SparkSession, folder: str, target: str | None = None, as_of=AS_OF_DEFAULT) -> DataFrame:
    t = Tables.load(spark, folder)
    return clean_warehouse(screened_tables(t.users, t.events, t.orders, as_of), target or new_run_folder(spark, "cleaned"))


CLEAN_WAREHOUSE_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM app_users WHERE created_at IS NOT NULL),
e AS (SELECT DISTINCT * FROM app_events),
o AS (SELECT DISTINCT * FROM app_orders),
r AS (SELECT 'app_users' AS table_name, user_id AS id, 'null_created_at' AS reason FROM (SELECT DISTINCT * FROM app_users) WHERE created_at IS NULL
      UNION ALL
      SELECT 'app_events', event_id, CASE
        WHEN user_id IS NULL THEN 'null_user_id' WHEN user_id NOT IN (FROM u) THEN 'unknown_user'
        WHEN event_name IS NULL THEN 'null_event_name' WHEN ts > TIMESTAMP '2024-03-31 12:05:00' THEN 'future'
        WHEN EXISTS (SELECT 1 FROM e x WHERE x.user_id = e.user_id AND x.ts = e.ts AND x.event_name = e.event_name
                     AND x.event_id < e.event_id) THEN 'double_fired' END FROM e
      UNION ALL
      SELECT 'app_orders', order_id, CASE
        WHEN user_id NOT IN (FROM u) THEN 'unknown_user' WHEN amount IS NULL THEN 'null_amount'
        WHEN amount < 0 THEN 'negative_amount' WHEN ts > TIMESTAMP '2024-03-31 12:05:00' THEN 'future' END FROM o)
SELECT * FROM r WHERE reason IS NOT NULL
"""
