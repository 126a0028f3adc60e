"""Loading the batches of several nights at once, as after an outage.

The result is that of loading night after night, but each batch is read once,
however many nights it spans: every row knows its night, and a key is
stored on the first night on which it passes. Each night is a load of its own,
and nights that are already loaded are left alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import time_bucket
from shoplens.plans.load import assign_ids, event_rejection, first_per_key, screen_order_feed, set_aside
from shoplens.sources.tables import read_table
from shoplens.sources.warehouse import Warehouse, new_run_folder

#: What each night reports, and the table that holds it.
COUNTS = {
    "users_added": "app_users",
    "events_added": "app_events",
    "orders_added": "app_orders",
    "signups_rejected": "quarantine_signup_batch",
    "events_rejected": "quarantine_event_batch",
    "order_lines_rejected": "quarantine_order_feed",
}
LOAD = "night-"


def _load_of(night: Column) -> Column:
    return F.concat(F.lit(LOAD), night.cast("string"))


def _first_arrivals(batch: DataFrame, key: str, stored: DataFrame, todo: DataFrame) -> DataFrame:
    """The first arrival of each key on each night, for keys not stored before."""
    batch = batch.withColumn("night", F.to_date("received_at")).join(todo, "night", "left_semi")
    new = batch.join(stored.select(key).where(F.col(key).isNotNull()), key, "left_anti")
    return first_per_key(new, [key, "night"], ["received_at"])


def _settled(judged: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): a key is accepted on the first night without a ``reason`` and rejected on those before."""
    accepted_on = F.min(F.when(F.col("reason").isNull(), F.col("night"))).over(Window.partitionBy(key))
    rows = judged.withColumn("_on", accepted_on).checkpoint()
    return (
        rows.where("night = _on").drop("_on", "reason"),
        rows.where("reason IS NOT NULL AND (_on IS NULL OR night < _on)").drop("_on"),
    )


def catch_up_loads(wh: Warehouse, signups: DataFrame, event_batch: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Loads all nights that the batches hold and reports, per night, the rows added and rejected.

    A night is the date of ``received_at``; the order feed, which has no arrival
    time, belongs to the last one. A rejected row isn't stored, so a copy that arrives on a
    later night is judged anew. Users of a night are known to its events. The
    nights become visible together, so after a stop the job is simply run again.
    """
    nights = signups.select("received_at").unionByName(event_batch.select("received_at"))
    nights = nights.select(F.to_date("received_at").alias("night")).distinct().checkpoint()
    # One name per night of the backlog.
    names = [f"{LOAD}{r.night}" for r in nights.orderBy("night").collect()]
    loaded = set(wh.confirmed())
    missing = [name for name in names if name not in loaded]
    if missing:
        todo = nights.where(_load_of(F.col("night")).isin(missing))
        users, load = wh.table("app_users"), _load_of(F.col("night"))

        first = _first_arrivals(signups, "signup_key", users, todo)
        reason = F.when(F.col("created_at").isNull(), F.lit("null_created_at"))
        accepted, rejected = _settled(first.withColumn("reason", reason), "signup_key")
        top = users.agg(F.coalesce(F.max("user_id"), F.lit(0))).first()[0]
        # Nights follow each other in received_at, so ids continue from night to night.
        order = ["received_at", "signup_key"]
        added = assign_ids(accepted, "user_id", top + 1, order, time_bucket("received_at", "minute")).checkpoint()
        wh.append("app_users", added, load, "created_at")
        set_aside(wh, "quarantine_signup_batch", rejected, ["signup_key", "received_at"], load, "received_at")

        ever = F.to_date(F.lit("0001-01-01"))
        known = users.select("user_id", ever.alias("since")).unionByName(added.select("user_id", F.col("night").alias("since")))
        known = known.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("since").alias("since"))
        first = _first_arrivals(event_batch, "event_id", wh.table("app_events"), todo).join(known, "user_id", "left")
        reason = event_rejection(F.coalesce(F.col("since") <= F.col("night"), F.lit(False)))
        accepted, rejected = _settled(first.withColumn("reason", reason), "event_id")
        wh.append("app_events", accepted, load)
        set_aside(wh, "quarantine_event_batch", rejected, ["event_id", "received_at"], load, "ts")

        if names[-1] in missing:
            orders, rejected = screen_order_feed(wh.table("app_orders"), known, order_feed)
            wh.append("app_orders", orders, names[-1])
            set_aside(wh, "quarantine_order_feed", rejected, ["source_file", "line_no"], names[-1], None)
        wh.confirm(*missing)
    return _report(wh, nights, names)


def _report(wh: Warehouse, nights: DataFrame, names: list[str]) -> DataFrame:
    """What the loads of the nights hold; a later run reports the same."""
    per_night = [
        wh.rows_by_load(table, names).groupBy("load_id").agg(F.count(F.lit(1)).alias(count)) for count, table in COUNTS.items()
    ]
    given = wh.rows_by_load("app_users", names)
    per_night.append(given.groupBy("load_id").agg(F.max("user_id").alias("_last")))
    before = wh.table("app_users").join(given.select("user_id"), "user_id", "left_anti").agg(F.coalesce(F.max("user_id"), F.lit(0)).alias("_before"))
    found = reduce(lambda a, b: a.join(b, "load_id", "left"), per_night, nights.withColumn("load_id", _load_of(F.col("night"))))
    # One row per night meets in one window.
    highest = F.greatest(F.max("_last").over(Window.orderBy("night")), "_before")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS]
    return found.join(F.broadcast(before)).select("night", *counts, highest.alias("highest_user_id"))


def catch_up_loads_job(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    wh = Warehouse(spark, warehouse_root or new_run_folder(spark, "catch_up"), base=folder)
    return catch_up_loads(wh, *[read_table(spark, folder, name) for name in ("signup_batch", "event_batch", "order_feed")])
