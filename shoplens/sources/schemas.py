"""Declared schemas of the stored tables and the raw load batches.

Columns are declared nullable on purpose: Parquet enforces nothing, and the
quality checks must be able to see the rows that break the declared rules.
The rules themselves are listed in ``CONSTRAINTS``.
"""

from __future__ import annotations

from pyspark.sql import types as T

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
        T.StructField("acquisition_channel", T.StringType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("amount", T.DecimalType(10, 2)),
    ]
)

SIGNUP_BATCH = T.StructType(
    [
        T.StructField("signup_key", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
        T.StructField("acquisition_channel", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

ORDER_FEED = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Stored tables by name; the event batch has the event table's columns.
TABLES = {
    "app_users": USERS,
    "app_events": EVENTS,
    "app_orders": ORDERS,
    "event_batch": EVENTS,
    "signup_batch": SIGNUP_BATCH,
    "order_feed": ORDER_FEED,
}

# Primary key of each stored table.
PRIMARY_KEYS = {"app_users": "user_id", "app_events": "event_id", "app_orders": "order_id"}

# Declared rules of the stored tables, in report order: primary keys, NOT NULL
# columns, foreign keys to app_users, and the non-negative amount check.
NOT_NULL = {
    "app_users": ("user_id", "created_at"),
    "app_events": ("event_id", "user_id", "ts", "event_name"),
    "app_orders": ("order_id", "user_id", "ts", "amount"),
}
FOREIGN_KEYS = {"app_events": "user_id", "app_orders": "user_id"}

# Quarantine tables: rows a load set aside, with why.
QUARANTINE_EVENTS = T.StructType(list(EVENTS.fields) + [T.StructField("reason", T.StringType())])
QUARANTINE_SIGNUPS = T.StructType(list(SIGNUP_BATCH.fields) + [T.StructField("reason", T.StringType())])
QUARANTINE_ORDER_LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
    ]
)
TABLES.update(
    {
        "quarantine_event_batch": QUARANTINE_EVENTS,
        "quarantine_signup_batch": QUARANTINE_SIGNUPS,
        "quarantine_order_feed": QUARANTINE_ORDER_LINES,
    }
)
