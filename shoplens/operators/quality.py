"""Data-quality checks over the stored tables.

Row checks return the offending rows, so an empty result is a pass. They
accept unvalidated input: Parquet enforces no key, NOT NULL or CHECK rule,
so each declared rule is a real query here.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import resolve_as_of
from shoplens.sources.schemas import FOREIGN_KEYS, NOT_NULL, PRIMARY_KEYS
from shoplens.sources.tables import distinct_events, distinct_orders

TOLERANCE = dt.timedelta(minutes=5)

# How far ``orphan_events`` spreads user ids by hash, and the events of one user over tasks.
HASHES = 1 << 20
PARTS = 32


def users_missing_created_at(users: DataFrame) -> DataFrame:
    return users.where(F.col("created_at").isNull())


def orphan_events(events: DataFrame, users: DataFrame) -> DataFrame:
    """Events whose user_id is NULL or absent from the user table, once per event_id.

    The unknown user ids are found first, from the distinct user ids of the
    events. Their hashes, at most ``HASHES`` numbers however many ids there are, go
    to every task and drop nearly all other events where they are read. The
    rest meets the ids themselves, dealt over ``PARTS`` parts per user, so that a
    very busy account, known or not, does not fill one task.
    """
    seen = events.select("user_id").distinct()
    unknown = seen.join(users.select("user_id"), "user_id", "left_anti")
    hashed = F.pmod(F.xxhash64("user_id"), F.lit(HASHES)).alias("hash")
    part = F.pmod(F.xxhash64("event_id", "ts"), F.lit(PARTS)).alias("part")
    likely = events.select("*", hashed, part).join(F.broadcast(unknown.select(hashed).distinct()), "hash", "left_semi")
    ids = unknown.select(F.col("user_id").alias("id"), F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("id_part"))
    same = F.col("user_id").eqNullSafe(F.col("id")) & (F.col("part") == F.col("id_part"))
    return distinct_events(likely.join(ids, same, "left_semi").select(*events.columns))


def negative_orders(orders: DataFrame) -> DataFrame:
    """Orders below zero; 0.00 and NULL pass. Filtered before dedupe: copies share amount."""
    return distinct_orders(orders.where(F.col("amount") < 0))


def duplicate_events(events: DataFrame) -> DataFrame:
    """Groups of equal (user_id, ts, event_name) holding more than one event_id.

    Copies of an event_id share all three values, so a distinct count of ids
    per group equals the count of distinct events; NULLs group together.
    """
    g = events.groupBy("user_id", "ts", "event_name").agg(F.count_distinct("event_id").alias("cnt"))
    return g.where(F.col("cnt") > 1)


def future_events(events: DataFrame, as_of=None, tolerance: dt.timedelta = TOLERANCE) -> DataFrame:
    """Events strictly later than as_of + tolerance, once per event_id."""
    cutoff = resolve_as_of(as_of) + F.lit(tolerance)
    return distinct_events(events.where(F.col("ts") > cutoff))


def future_orders(orders: DataFrame, as_of=None, tolerance: dt.timedelta = TOLERANCE) -> DataFrame:
    cutoff = resolve_as_of(as_of) + F.lit(tolerance)
    return distinct_orders(orders.where(F.col("ts") > cutoff))


def time_range(df: DataFrame, col: str = "ts") -> DataFrame:
    """First and last time over all rows; both NULL on an empty table."""
    return df.agg(F.min(col).alias("min_ts"), F.max(col).alias("max_ts"))


def table_row_counts(users: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """Stored rows of each table, copies included, in one result."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in (("app_users", users), ("app_events", events), ("app_orders", orders))
    ]
    return reduce(DataFrame.unionByName, parts)


def next_ids(users: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """Highest id plus one per table, or 1 when a table holds no id.

    The three maxima are stacked as tagged rows and folded by one global
    aggregate, so the single-row result needs no join.
    """
    parts = [
        df.select(F.lit(tag).alias("t"), F.col(key).alias("id"))
        for tag, df, key in (("u", users, "user_id"), ("e", events, "event_id"), ("o", orders, "order_id"))
    ]
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.agg(
        *[
            (F.coalesce(F.max(F.when(F.col("t") == tag, F.col("id"))), F.lit(0)) + 1).cast("bigint").alias(name)
            for tag, name in (("u", "next_user_id"), ("e", "next_event_id"), ("o", "next_order_id"))
        ]
    )


def _unknown_user_rows(df: DataFrame, users: DataFrame) -> DataFrame:
    """Count of rows whose non-NULL user_id is absent from users, as one row.

    Rows are counted per user before the anti join, so the join sees one row
    per distinct user however many rows one user has.
    """
    per_user = df.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    missing = per_user.join(users.select("user_id").where(F.col("user_id").isNotNull()), "user_id", "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))


def _rule_counts(table: str, df: DataFrame) -> DataFrame:
    key = PRIMARY_KEYS[table]
    aggs = [(F.count(key) - F.count_distinct(key)).alias(f"pk_{key}")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in NOT_NULL[table]]
    if table == "app_orders":
        aggs.append(F.count_if(F.col("amount") < 0).alias("ck_amount_nonnegative"))
    row = df.agg(*aggs)
    names = [c for c in row.columns]
    long = row.unpivot([], names, "constraint_name", "violations")
    return long.select(F.lit(table).alias("table_name"), "constraint_name", F.col("violations").cast("bigint"))


def constraint_violations(users: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """Breaches of the declared keys, NOT NULL columns, foreign keys and amount check.

    Sixteen rows, always all present; counts are over stored rows, copies included.
    """
    parts = [
        _rule_counts("app_users", users),
        _rule_counts("app_events", events),
        _rule_counts("app_orders", orders),
    ]
    for table, df in (("app_events", events), ("app_orders", orders)):
        fk = FOREIGN_KEYS[table]
        parts.append(
            _unknown_user_rows(df, users).select(
                F.lit(table).alias("table_name"), F.lit(f"fk_{fk}").alias("constraint_name"), "violations"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _several_ids(events: DataFrame) -> DataFrame:
    """The lowest and highest event_id of each (user_id, ts, event_name) that has several.

    Two ids tell that a group is double-fired. Unlike all distinct ids, they combine
    before a single shuffle, and ``duplicate_events`` over them finds the same groups.
    """
    keys = ["user_id", "ts", "event_name"]
    ends = events.groupBy(*keys).agg(F.min("event_id").alias("low"), F.max("event_id").alias("high"))
    return ends.where(F.col("low") < F.col("high")).select(*keys, F.explode(F.array("low", "high")).alias("event_id"))


def quality_check_report(users: DataFrame, events: DataFrame, orders: DataFrame, as_of=None) -> DataFrame:
    """Row counts of the six checks; zero means the check passes."""
    checks = [
        ("users_missing_created_at", users_missing_created_at(users)),
        ("orphan_events", orphan_events(events, users)),
        ("negative_orders", negative_orders(orders)),
        ("duplicate_events", duplicate_events(_several_ids(events))),
        ("future_events", future_events(events, as_of)),
        ("future_orders", future_orders(orders, as_of)),
    ]
    parts = [
        df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations")
        for name, df in checks
    ]
    return reduce(DataFrame.unionByName, parts)


USERS_MISSING_CREATED_AT_SQL = "SELECT * FROM app_users WHERE created_at IS NULL"

ORPHAN_EVENTS_SQL = """
SELECT e.* FROM (SELECT DISTINCT * FROM app_events) e
LEFT JOIN app_users u ON e.user_id = u.user_id WHERE u.user_id IS NULL
"""

NEGATIVE_ORDERS_SQL = "SELECT DISTINCT * FROM app_orders WHERE amount < 0"

DUPLICATE_EVENTS_SQL = """
SELECT user_id, ts, event_name, COUNT(*) AS cnt FROM (SELECT DISTINCT * FROM app_events) e
GROUP BY user_id, ts, event_name HAVING COUNT(*) > 1
"""

FUTURE_EVENTS_SQL = """
SELECT DISTINCT * FROM app_events WHERE ts > TIMESTAMP '2024-03-31 12:00:00' + INTERVAL 5 MINUTE
"""

FUTURE_ORDERS_SQL = """
SELECT DISTINCT * FROM app_orders WHERE ts > TIMESTAMP '2024-03-31 12:00:00' + INTERVAL 5 MINUTE
"""

EVENTS_TIME_RANGE_SQL = "SELECT MIN(ts) AS min_ts, MAX(ts) AS max_ts FROM app_events"
ORDERS_TIME_RANGE_SQL = "SELECT MIN(ts) AS min_ts, MAX(ts) AS max_ts FROM app_orders"

TABLE_ROW_COUNTS_SQL = """
SELECT 'app_users' AS table_name, COUNT(*) AS row_count FROM app_users
UNION ALL SELECT 'app_events', COUNT(*) FROM app_events
UNION ALL SELECT 'app_orders', COUNT(*) FROM app_orders
"""

NEXT_IDS_SQL = """
SELECT COALESCE((SELECT MAX(user_id) FROM app_users), 0) + 1 AS next_user_id,
       COALESCE((SELECT MAX(event_id) FROM app_events), 0) + 1 AS next_event_id,
       COALESCE((SELECT MAX(order_id) FROM app_orders), 0) + 1 AS next_order_id
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'app_users' AS table_name, 'pk_user_id' AS constraint_name,
       COUNT(user_id) - COUNT(DISTINCT user_id) AS violations FROM app_users
UNION ALL SELECT 'app_users', 'nn_user_id', COUNT(*) - COUNT(user_id) FROM app_users
UNION ALL SELECT 'app_users', 'nn_created_at', COUNT(*) - COUNT(created_at) FROM app_users
UNION ALL SELECT 'app_events', 'pk_event_id', COUNT(event_id) - COUNT(DISTINCT event_id) FROM app_events
UNION ALL SELECT 'app_events', 'nn_event_id', COUNT(*) - COUNT(event_id) FROM app_events
UNION ALL SELECT 'app_events', 'nn_user_id', COUNT(*) - COUNT(user_id) FROM app_events
UNION ALL SELECT 'app_events', 'nn_ts', COUNT(*) - COUNT(ts) FROM app_events
UNION ALL SELECT 'app_events', 'nn_event_name', COUNT(*) - COUNT(event_name) FROM app_events
UNION ALL SELECT 'app_events', 'fk_user_id', COUNT(*) FROM app_events e
  WHERE e.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = e.user_id)
UNION ALL SELECT 'app_orders', 'pk_order_id', COUNT(order_id) - COUNT(DISTINCT order_id) FROM app_orders
UNION ALL SELECT 'app_orders', 'nn_order_id', COUNT(*) - COUNT(order_id) FROM app_orders
UNION ALL SELECT 'app_orders', 'nn_user_id', COUNT(*) - COUNT(user_id) FROM app_orders
UNION ALL SELECT 'app_orders', 'nn_ts', COUNT(*) - COUNT(ts) FROM app_orders
UNION ALL SELECT 'app_orders', 'nn_amount', COUNT(*) - COUNT(amount) FROM app_orders
UNION ALL SELECT 'app_orders', 'ck_amount_nonnegative', COUNT(*) FILTER (WHERE amount < 0) FROM app_orders
UNION ALL SELECT 'app_orders', 'fk_user_id', COUNT(*) FROM app_orders o
  WHERE o.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = o.user_id)
"""

QUALITY_CHECK_REPORT_SQL = f"""
SELECT 'users_missing_created_at' AS check_name, COUNT(*) AS violations FROM ({USERS_MISSING_CREATED_AT_SQL}) a
UNION ALL SELECT 'orphan_events', COUNT(*) FROM ({ORPHAN_EVENTS_SQL}) b
UNION ALL SELECT 'negative_orders', COUNT(*) FROM ({NEGATIVE_ORDERS_SQL}) c
UNION ALL SELECT 'duplicate_events', COUNT(*) FROM ({DUPLICATE_EVENTS_SQL}) d
UNION ALL SELECT 'future_events', COUNT(*) FROM ({FUTURE_EVENTS_SQL}) e
UNION ALL SELECT 'future_orders', COUNT(*) FROM ({FUTURE_ORDERS_SQL}) f
"""
