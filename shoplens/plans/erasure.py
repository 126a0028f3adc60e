"""Erasing users on request from everything that is stored about them.

Files of Parquet tables can't be changed in place, so the rows of all other
users move to a new warehouse, table by table. Each finished table is
confirmed there, and a run after a stop goes on with the next one. Once the
receipts are complete, jobs switch to the new warehouse and the old folder can be removed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.conform import read_id
from shoplens.sources.tables import table_path
from shoplens.sources.warehouse import Warehouse

#: Tables of a warehouse that name users, and the time that they are laid out by.
STORED = {"app_users": "created_at", "app_events": "ts", "app_orders": "ts", "quarantine_event_batch": "ts"}
#: Derived tables with rows per user.
DERIVED = ("sessions", "models/sessions", "models/session_conversion")


def _without(rows: DataFrame, users: DataFrame) -> DataFrame:
    """The rows of all other users, copies and rows without a user included."""
    return rows.join(users, "user_id", "left_anti").select(*rows.columns)


def erase_users(old: Warehouse, new: Warehouse, requests: DataFrame, event_batch: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Moves ``old`` and the waiting batches to ``new`` without the requested users; returns a receipt for each request.

    ``requests`` holds one ``user_id`` per request. A receipt counts the rows
    erased from events, orders, the event batch and the order feed, copies
    included; it is also stored in ``new`` as ``receipts``. Lines of the feed belong to
    the user that their text names. The batches are stored as ``event_batch``
    and ``order_feed``, so that a later load brings nobody back.
    """
    users = requests.select("user_id").distinct().checkpoint()
    done = set(new.confirmed())
    named = order_feed.select("*", read_id("user_id").alias("_user"))
    erased_lines = named.join(users, F.col("_user") == users["user_id"], "left_semi").drop("_user")

    def step(name: str, write) -> None:
        if name not in done:
            write()
            new.confirm(name)

    for name, time_col in STORED.items():
        step(name, lambda: new.append(name, _without(old.table(name), users), name, time_col))
    # Signups have no user yet, and rejected order lines are known by their place in the feed.
    signups = old.table("quarantine_signup_batch")
    step("quarantine_signup_batch", lambda: new.append("quarantine_signup_batch", signups, "quarantine_signup_batch", "received_at"))
    lines = old.table("quarantine_order_feed").join(erased_lines, ["source_file", "line_no"], "left_anti")
    step("quarantine_order_feed", lambda: new.append("quarantine_order_feed", lines, "quarantine_order_feed", None))
    for name in DERIVED:
        stored = old.result(name)
        if stored is not None:
            parts = [c for c in stored.columns if c == "user_bucket"]
            kept = _without(stored, users).repartition(*parts) if parts else _without(stored, users)
            step(name, lambda: kept.write.mode("overwrite").partitionBy(*parts).parquet(new.path(name)))

    step("event_batch", lambda: _without(event_batch, users).write.mode("overwrite").parquet(table_path(new.root, "event_batch")))
    waiting = named.join(users.withColumnRenamed("user_id", "_user"), "_user", "left_anti").select(*order_feed.columns)
    step("order_feed", lambda: waiting.write.mode("overwrite").parquet(table_path(new.root, "order_feed")))

    erased = {
        "events_erased": old.table("app_events"),
        "orders_erased": old.table("app_orders"),
        "batch_events_erased": event_batch,
        "feed_lines_erased": named.select(F.col("_user").alias("user_id")),
    }
    counts = [
        rows.join(users, "user_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias(name)) for name, rows in erased.items()
    ]
    receipts = reduce(lambda a, b: a.join(b, "user_id", "left"), counts, users)
    receipts = receipts.select("user_id", *[F.coalesce(name, F.lit(0)).alias(name) for name in erased])
    step("receipts", lambda: new.write_result("receipts", receipts))
    return new.result("receipts")
