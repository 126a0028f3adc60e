"""Loading batches into the stored tables: validate, skip stored keys, append.

Every load can be repeated. New rows are found against the stored tables with
all earlier loads; keys already stored are skipped and never updated. The rows
become visible when the load is confirmed, after its last table is written. Rows that break a rule are written to a
quarantine table with the reason, instead of being dropped silently; a row that
the quarantine holds from an earlier run is not written again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import ratio, time_bucket
from shoplens.sources import schemas
from shoplens.sources.conform import conform_order_feed
from shoplens.sources.tables import distinct_events, read_table
from shoplens.sources.warehouse import Warehouse, new_load_id, new_run_folder


def first_per_key(df: DataFrame, key: str | list[str], order_cols: list[str]) -> DataFrame:
    """The first row of each key (one column or several) under ``order_cols`` (ties broken by all columns, NULLs last).

    The least row is an aggregate, which combines before the shuffle, so a key
    that is delivered very often does not fill a task.
    """
    keys = [key] if isinstance(key, str) else key
    others = [c for c in df.columns if c not in order_cols + keys]
    ranked = [F.struct(F.col(c).isNull().alias("missing"), F.col(c).alias("value")).alias(c) for c in order_cols + others]
    first = df.groupBy(*keys).agg(F.min(F.struct(*ranked)).alias("_first"))
    return first.select(*[F.col(c) if c in keys else F.col(f"_first.{c}.value").alias(c) for c in df.columns])


def set_aside(wh: Warehouse, name: str, rejected: DataFrame, keys: list[str], load_id: str | Column, time_col: str | None) -> None:
    """Appends rejected rows to quarantine ``name``, but for those that it already holds.

    ``keys`` name a delivered row: its id with its arrival time or file.
    """
    held = wh.table(name).select(*keys).distinct()
    wh.append(name, rejected.join(held, keys, "left_anti"), load_id, time_col=time_col)


def insert_if_absent(existing: DataFrame, batch: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """Rows of ``batch`` to append: the first row per key, for keys not yet stored.

    The stored row always wins and is never updated; within the batch the
    first row under ``order_cols`` wins. Only the key column of the stored
    table is read.
    """
    first = first_per_key(batch, key, order_cols)
    stored = existing.select(key).where(F.col(key).isNotNull())
    return first.join(stored, key, "left_anti")


def assign_ids(batch: DataFrame, id_col: str, start: int, order_cols: list[str], bucket: Column) -> DataFrame:
    """Consecutive ids ``start, start + 1, ...`` in the total order ``order_cols``.

    ``bucket`` must be a non-decreasing function of that order (such as the
    minute of a timestamp). Rows are numbered within their bucket and shifted
    by the number of rows in earlier buckets, so no task orders the whole
    batch; only the per-bucket counts meet in one window.
    """
    b = batch.withColumn("_bucket", bucket)
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    w = Window.partitionBy("_bucket").orderBy(*order_cols)
    return (
        b.join(offsets, "_bucket")
        .withColumn(id_col, (F.lit(start) + F.col("_offset") + F.row_number().over(w) - 1).cast("bigint"))
        .drop("_bucket", "_offset")
    )


def _max_id(df: DataFrame, col: str) -> int:
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0


# --- signups ----------------------------------------------------------------


def ingest_signups(wh: Warehouse, batch: DataFrame, load_id: str | None = None) -> DataFrame:
    """Gives first-arriving new signups consecutive user ids and appends them.

    Per signup_key the lowest received_at counts; keys already stored are
    skipped. First arrivals without created_at are quarantined and get no
    id. Ids continue after the highest stored user_id, in order of
    received_at then signup_key. Returns the appended users.

    With a ``load_id``, the rows belong to a larger load that the caller confirms.
    """
    load, stored = load_id or new_load_id(), wh.table("app_users")
    first = first_per_key(batch, "signup_key", ["received_at"])
    new = first.join(stored.select("signup_key").where(F.col("signup_key").isNotNull()), "signup_key", "left_anti")
    new = _checkpoint(new)
    rejected = new.where(F.col("created_at").isNull()).withColumn("reason", F.lit("null_created_at"))
    ok = new.where(F.col("created_at").isNotNull())
    users = assign_ids(
        ok, "user_id", _max_id(stored, "user_id") + 1, ["received_at", "signup_key"], time_bucket("received_at", "minute")
    )
    wh.append("app_users", users, load, time_col="created_at")
    set_aside(wh, "quarantine_signup_batch", rejected, ["signup_key", "received_at"], load, "received_at")
    if load_id is None:
        wh.confirm(load)
    return wh.load_rows("app_users", load).select(
        "user_id", "signup_key", "created_at", "country", "acquisition_channel"
    )


# --- events -----------------------------------------------------------------

EVENT_REJECTIONS = ("null_user_id", "null_event_name", "unknown_user")


def event_rejection(known: Column) -> Column:
    """The first reason to reject an event, or NULL; ``known`` tells whether its user is stored."""
    return (
        F.when(F.col("user_id").isNull(), F.lit("null_user_id"))
        .when(F.col("event_name").isNull(), F.lit("null_event_name"))
        .when(~known, F.lit("unknown_user"))
    )


def screen_event_batch(stored_events: DataFrame, users: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) first arrivals of event ids not yet stored."""
    candidates = insert_if_absent(stored_events, batch, "event_id", ["received_at"])
    known = users.select("user_id").where(F.col("user_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    c = candidates.join(known, "user_id", "left")
    reason = event_rejection(F.col("_known").isNotNull())
    # Accepted and rejected rows are written apart; the batch is screened once for both.
    c = _checkpoint(c.withColumn("reason", reason).drop("_known"))
    cols = [f.name for f in schemas.EVENTS.fields]
    return c.where(F.col("reason").isNull()).select(*cols), c.where(F.col("reason").isNotNull()).select(*cols, "reason")


def ingest_event_batch(wh: Warehouse, batch: DataFrame, load_id: str | None = None) -> DataFrame:
    """Appends the valid first arrivals of new event ids; quarantines the rest."""
    load = load_id or new_load_id()
    accepted, rejected = screen_event_batch(
        wh.table("app_events"), wh.table("app_users"), batch
    )
    wh.append("app_events", accepted, load)
    set_aside(wh, "quarantine_event_batch", rejected, ["event_id", "received_at"], load, "ts")
    if load_id is None:
        wh.confirm(load)
    return wh.load_rows("app_events", load)


# --- orders -----------------------------------------------------------------


def screen_order_feed(stored_orders: DataFrame, users: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new orders, rejected lines with every reason) of typed order lines."""
    typed = conform_order_feed(feed)
    known = users.select("user_id").where(F.col("user_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    t = typed.join(known, "user_id", "left")
    checks = [
        ("null_order_id", F.col("order_id").isNull()),
        ("null_user_id", F.col("user_id").isNull()),
        ("null_ts", F.col("ts").isNull()),
        ("null_amount", F.col("amount").isNull()),
        ("negative_amount", F.col("amount") < 0),
        ("unknown_user", F.col("user_id").isNotNull() & F.col("_known").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())
    t = _checkpoint(t.withColumn("reasons", reasons))
    rejected = t.where(F.size("reasons") > 0).select("line_no", "source_file", "reasons")
    accepted = t.where(F.size("reasons") == 0)
    new = insert_if_absent(stored_orders, accepted.select("order_id", "user_id", "ts", "amount", "line_no"), "order_id", ["line_no"])
    return new.select("order_id", "user_id", "ts", "amount"), rejected


def ingest_order_feed(wh: Warehouse, feed: DataFrame, load_id: str | None = None) -> DataFrame:
    """Types raw order lines, quarantines invalid ones, appends new valid orders."""
    load = load_id or new_load_id()
    new, rejected = screen_order_feed(wh.table("app_orders"), wh.table("app_users"), feed)
    wh.append("app_orders", new, load)
    set_aside(wh, "quarantine_order_feed", rejected, ["source_file", "line_no"], load, None)
    if load_id is None:
        wh.confirm(load)
    return wh.load_rows("app_orders", load)


# --- all or nothing ---------------------------------------------------------


def batch_violations(users: DataFrame, event_batch: DataFrame, signup_batch: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Eleven counts of batch rows (copies included) that break a stored table's rule."""
    known = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()

    def unknown(df: DataFrame) -> DataFrame:
        per_user = df.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
        return per_user.join(known, "user_id", "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v"))

    def rows(table: str, df: DataFrame, counts: dict[str, Column]) -> DataFrame:
        agg = df.agg(*[c.alias(n) for n, c in counts.items()])
        long = agg.unpivot([], list(counts), "constraint_name", "violations")
        return long.select(F.lit(table).alias("table_name"), "constraint_name", F.col("violations").cast("bigint"))

    def nulls(c: str) -> Column:
        return F.count_if(F.col(c).isNull())

    typed = conform_order_feed(order_feed)
    parts = [
        rows("app_events", event_batch, {f"nn_{c}": nulls(c) for c in ("user_id", "event_name", "ts")}),
        unknown(event_batch).select(
            F.lit("app_events").alias("table_name"), F.lit("fk_user_id").alias("constraint_name"), F.col("v").cast("bigint").alias("violations")
        ),
        rows(
            "app_orders",
            typed,
            {**{f"nn_{c}": nulls(c) for c in ("order_id", "user_id", "ts", "amount")}, "ck_amount_nonnegative": F.count_if(F.col("amount") < 0)},
        ),
        unknown(typed).select(
            F.lit("app_orders").alias("table_name"), F.lit("fk_user_id").alias("constraint_name"), F.col("v").cast("bigint").alias("violations")
        ),
        rows("app_users", signup_batch, {"nn_created_at": nulls("created_at")}),
    ]
    return reduce(DataFrame.unionByName, parts)


def load_batches_all_or_nothing(
    wh: Warehouse, event_batch: DataFrame, signup_batch: DataFrame, order_feed: DataFrame
) -> DataFrame:
    """Validates all three batches first; appends users, events, orders only if
    no rule is broken, otherwise writes nothing. Returns the eleven counts."""
    report = _checkpoint(batch_violations(wh.table("app_users"), event_batch, signup_batch, order_feed))
    total = report.agg(F.sum("violations")).first()[0] or 0
    if total == 0:
        load = new_load_id()
        ingest_signups(wh, signup_batch, load)
        ingest_event_batch(wh, event_batch, load)
        ingest_order_feed(wh, order_feed, load)
        wh.confirm(load)
    return report


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


# --- seed -------------------------------------------------------------------

# The project's seed rows: five users, nine events and three orders. Times are
# noon on the given day of 2024, whole days before the as-of time
# 2024-03-31 12:00:00. Seed events carry no collector time, so received_at is ts.
SEED_USERS = [
    (1, "2024-03-31", "SG", "tiktok"),
    (2, "2024-03-21", "SG", "instagram"),
    (3, "2024-03-22", "MY", "google"),
    (4, "2024-03-23", "ID", "tiktok"),
    (5, "2024-03-24", "SG", "referral"),
]
SEED_EVENTS = [
    (1, 1, "2024-03-31", "view_product", "ios", "/product/123"),
    (2, 2, "2024-03-22", "view_product", "android", "/product/111"),
    (3, 2, "2024-03-22", "add_to_cart", "android", "/cart"),
    (4, 2, "2024-03-22", "purchase", "android", "/checkout"),
    (5, 3, "2024-03-23", "view_product", "ios", "/product/222"),
    (6, 3, "2024-03-23", "add_to_cart", "ios", "/cart"),
    (7, 4, "2024-03-24", "view_product", "ios", "/product/333"),
    (8, 5, "2024-03-25", "view_product", "android", "/product/444"),
    (9, 5, "2024-03-25", "purchase", "android", "/checkout"),
]
SEED_ORDERS = [
    (1, 1, "2024-03-31", "19.90"),
    (2, 2, "2024-03-22", "39.90"),
    (3, 5, "2024-03-25", "12.50"),
]


def _noon(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(hour=12)


def seed_tables(spark: SparkSession) -> dict[str, DataFrame]:
    from decimal import Decimal

    users = [(u, _noon(d), c, ch) for u, d, c, ch in SEED_USERS]
    events = [(e, u, _noon(d), n, dv, p, _noon(d)) for e, u, d, n, dv, p in SEED_EVENTS]
    orders = [(o, u, _noon(d), Decimal(a)) for o, u, d, a in SEED_ORDERS]
    return {
        "app_users": spark.createDataFrame(users, schemas.USERS),
        "app_events": spark.createDataFrame(events, schemas.EVENTS),
        "app_orders": spark.createDataFrame(orders, schemas.ORDERS),
    }


def load_seed_fixture(wh: Warehouse) -> DataFrame:
    """Inserts the seed rows whose keys are not stored; reports each seed row.

    ``appended`` is true when the key was absent before this run. The flags
    are fixed before any write, and a rerun finds every key stored.
    """
    seeds = seed_tables(wh.spark)
    keys = {"app_users": "user_id", "app_events": "event_id", "app_orders": "order_id"}
    times = {"app_users": "created_at", "app_events": "ts", "app_orders": "ts"}
    flags, load = [], new_load_id()
    for table, df in seeds.items():
        key = keys[table]
        stored = wh.table(table).select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        flagged = df.join(stored, df[key] == stored["_k"], "left").withColumn("_appended", F.col("_k").isNull()).drop("_k")
        flagged = _checkpoint(flagged)
        flags.append(flagged.select(F.lit(table).alias("table_name"), F.col(key).alias("id"), F.col("_appended").alias("appended")))
        new = flagged.where(F.col("_appended")).drop("_appended")
        wh.append(table, new, load, time_col=times[table])
    wh.confirm(load)
    return reduce(DataFrame.unionByName, flags)


# --- partitioned event table -------------------------------------------------


def write_events_partitioned(events: DataFrame, path: str) -> DataFrame:
    """Writes the distinct events partitioned by date of ts, rows ordered by
    user then time inside each date; returns events written per date.

    The write replaces the whole table, so a rerun after a stop leaves no
    partial or doubled date. Range partitioning on (day, user_id, ts) spreads
    a heavy date, or a heavy user within a date, over several files, each a
    sorted slice.
    """
    e = distinct_events(events).withColumn("day", F.to_date("ts"))
    (
        e.repartitionByRange("day", "user_id", "ts")
        .sortWithinPartitions("day", "user_id", "ts")
        .write.mode("overwrite")
        .partitionBy("day")
        .parquet(path)
    )
    spark = events.sparkSession
    layout = schemas.T.StructType(list(schemas.EVENTS.fields) + [schemas.T.StructField("day", schemas.T.DateType())])
    written = spark.read.schema(layout).parquet(path)
    return written.groupBy("day").agg(F.count(F.lit(1)).alias("events"))


# --- jobs over a folder of tables ---------------------------------------------


def _warehouse(spark: SparkSession, folder: str, warehouse_root: str | None, label: str) -> Warehouse:
    return Warehouse(spark, warehouse_root or new_run_folder(spark, label), base=folder)


def ingest_signups_job(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    wh = _warehouse(spark, folder, warehouse_root, "ingest_signups")
    return ingest_signups(wh, read_table(spark, folder, "signup_batch"))


def ingest_event_batch_job(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    wh = _warehouse(spark, folder, warehouse_root, "ingest_event_batch")
    return ingest_event_batch(wh, read_table(spark, folder, "event_batch"))


def ingest_order_feed_job(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    wh = _warehouse(spark, folder, warehouse_root, "ingest_order_feed")
    return ingest_order_feed(wh, read_table(spark, folder, "order_feed"))


def load_batches_all_or_nothing_job(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    wh = _warehouse(spark, folder, warehouse_root, "load_batches")
    return load_batches_all_or_nothing(
        wh,
        read_table(spark, folder, "event_batch"),
        read_table(spark, folder, "signup_batch"),
        read_table(spark, folder, "order_feed"),
    )


def load_seed_fixture_job(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    return load_seed_fixture(_warehouse(spark, folder, warehouse_root, "load_seed"))


def write_events_partitioned_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    path = target or f"{new_run_folder(spark, 'events_by_day')}/app_events"
    return write_events_partitioned(read_table(spark, folder, "app_events"), path)


def conform_order_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    return conform_order_feed(read_table(spark, folder, "order_feed"))


# --- reference SQL --------------------------------------------------------------

_EVENT_COLS = "event_id, user_id, ts, event_name, device, page, received_at"

INGEST_EVENT_BATCH_SQL = f"""
WITH c AS (SELECT * FROM event_batch WHERE event_id NOT IN (SELECT event_id FROM app_events)),
f AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, user_id, ts, event_name, device, page)
             AS rn FROM c)
SELECT {_EVENT_COLS} FROM f
WHERE rn = 1 AND user_id IS NOT NULL AND event_name IS NOT NULL AND user_id IN (SELECT user_id FROM app_users)
"""

INGEST_SIGNUPS_SQL = """
WITH f AS (SELECT *, row_number() OVER (PARTITION BY signup_key
                                        ORDER BY received_at, created_at, country, acquisition_channel) AS rn
           FROM signup_batch),
ok AS (SELECT * FROM f WHERE rn = 1 AND created_at IS NOT NULL)
SELECT CAST((SELECT COALESCE(MAX(user_id), 0) FROM app_users) + row_number() OVER (ORDER BY received_at, signup_key)
            AS BIGINT) AS user_id,
       signup_key, created_at, country, acquisition_channel
FROM ok
"""


def _feed_sql() -> str:
    from shoplens.sources.conform import CONFORM_ORDER_FEED_SQL

    return f"""
WITH c AS ({CONFORM_ORDER_FEED_SQL}),
ok AS (SELECT * FROM c WHERE len(bad_fields) = 0 AND amount >= 0 AND user_id IN (SELECT user_id FROM app_users)
       AND order_id NOT IN (SELECT order_id FROM app_orders)),
f AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_no) AS rn FROM ok)
SELECT order_id, user_id, ts, amount FROM f WHERE rn = 1
"""


INGEST_ORDER_FEED_SQL = _feed_sql()


def _violations_sql() -> str:
    from shoplens.sources.conform import CONFORM_ORDER_FEED_SQL

    return f"""
WITH o AS ({CONFORM_ORDER_FEED_SQL})
SELECT 'app_events' AS table_name, 'nn_user_id' AS constraint_name, COUNT(*) - COUNT(user_id) AS violations
FROM event_batch
UNION ALL SELECT 'app_events', 'nn_event_name', COUNT(*) - COUNT(event_name) FROM event_batch
UNION ALL SELECT 'app_events', 'nn_ts', COUNT(*) - COUNT(ts) FROM event_batch
UNION ALL SELECT 'app_events', 'fk_user_id', COUNT(*) FROM event_batch
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users)
UNION ALL SELECT 'app_orders', 'nn_order_id', COUNT(*) - COUNT(order_id) FROM o
UNION ALL SELECT 'app_orders', 'nn_user_id', COUNT(*) - COUNT(user_id) FROM o
UNION ALL SELECT 'app_orders', 'nn_ts', COUNT(*) - COUNT(ts) FROM o
UNION ALL SELECT 'app_orders', 'nn_amount', COUNT(*) - COUNT(amount) FROM o
UNION ALL SELECT 'app_orders', 'ck_amount_nonnegative', COUNT(*) FILTER (WHERE amount < 0) FROM o
UNION ALL SELECT 'app_orders', 'fk_user_id', COUNT(*) FROM o
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users)
UNION ALL SELECT 'app_users', 'nn_created_at', COUNT(*) - COUNT(created_at) FROM signup_batch
"""


LOAD_BATCHES_ALL_OR_NOTHING_SQL = _violations_sql()

WRITE_EVENTS_PARTITIONED_SQL = """
SELECT CAST(ts AS DATE) AS day, COUNT(DISTINCT event_id) AS events FROM app_events GROUP BY 1
"""


def _seed_sql() -> str:
    rows = [("app_users", "user_id", u[0]) for u in SEED_USERS]
    rows += [("app_events", "event_id", e[0]) for e in SEED_EVENTS]
    rows += [("app_orders", "order_id", o[0]) for o in SEED_ORDERS]
    parts = [
        f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS id, {k} NOT IN (SELECT {c} FROM {t}) AS appended"
        for t, c, k in rows
    ]
    return "\nUNION ALL ".join(parts)


LOAD_SEED_FIXTURE_SQL = _seed_sql()


# --- what the loads set aside -------------------------------------------------


def quarantine_report(wh: Warehouse, batches: dict[str, DataFrame]) -> DataFrame:
    """Rows each batch set aside, per reason, with their share of the batch.

    ``batches`` maps a batch name (event_batch, signup_batch, order_feed) to
    the batch as received, copies included. An order line with several
    reasons counts once under each of them.
    """
    sizes = reduce(
        DataFrame.unionByName,
        [df.agg(F.count(F.lit(1)).alias("batch_rows")).select(F.lit(n).alias("batch_name"), "batch_rows") for n, df in batches.items()],
    )
    events = wh.table("quarantine_event_batch").select(F.lit("event_batch").alias("batch_name"), "reason")
    signups = wh.table("quarantine_signup_batch").select(F.lit("signup_batch").alias("batch_name"), "reason")
    lines = wh.table("quarantine_order_feed").select(
        F.lit("order_feed").alias("batch_name"), F.explode("reasons").alias("reason")
    )
    counts = events.unionByName(signups).unionByName(lines).groupBy("batch_name", "reason").agg(
        F.count(F.lit(1)).alias("rows")
    )
    # One row per batch: the sizes are three single-row aggregates.
    return counts.join(F.broadcast(sizes), "batch_name").select(
        "batch_name", "reason", "rows", ratio("rows", "batch_rows").alias("share")
    )


def quarantine_report_job(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    wh = _warehouse(spark, folder, warehouse_root, "quarantine")
    batches = {n: read_table(spark, folder, n) for n in ("signup_batch", "event_batch", "order_feed")}
    ingest_signups(wh, batches["signup_batch"])
    ingest_event_batch(wh, batches["event_batch"])
    ingest_order_feed(wh, batches["order_feed"])
    return quarantine_report(wh, batches)


def _quarantine_sql() -> str:
    from shoplens.functions.sqltext import rate_sql
    from shoplens.sources.conform import CONFORM_ORDER_FEED_SQL

    return f"""
WITH c AS (SELECT * FROM event_batch WHERE event_id NOT IN (SELECT event_id FROM app_events)),
f AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, user_id, ts, event_name, device, page)
             AS rn FROM c),
ev AS (SELECT 'event_batch' AS batch_name,
              CASE WHEN user_id IS NULL THEN 'null_user_id' WHEN event_name IS NULL THEN 'null_event_name'
                   WHEN user_id NOT IN (SELECT user_id FROM app_users) THEN 'unknown_user' END AS reason
       FROM f WHERE rn = 1),
s AS (SELECT *, row_number() OVER (PARTITION BY signup_key ORDER BY received_at, created_at, country, acquisition_channel)
             AS rn FROM signup_batch),
su AS (SELECT 'signup_batch' AS batch_name, 'null_created_at' AS reason FROM s WHERE rn = 1 AND created_at IS NULL),
o AS ({CONFORM_ORDER_FEED_SQL}),
ol AS (SELECT 'order_feed' AS batch_name, unnest(list_filter([
          CASE WHEN order_id IS NULL THEN 'null_order_id' END, CASE WHEN user_id IS NULL THEN 'null_user_id' END,
          CASE WHEN ts IS NULL THEN 'null_ts' END, CASE WHEN amount IS NULL THEN 'null_amount' END,
          CASE WHEN amount < 0 THEN 'negative_amount' END,
          CASE WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users) THEN 'unknown_user' END],
          lambda x: x IS NOT NULL)) AS reason FROM o),
q AS (SELECT * FROM ev WHERE reason IS NOT NULL UNION ALL SELECT * FROM su UNION ALL SELECT * FROM ol),
n AS (SELECT 'event_batch' AS batch_name, COUNT(*) AS total FROM event_batch
      UNION ALL SELECT 'signup_batch', COUNT(*) FROM signup_batch UNION ALL SELECT 'order_feed', COUNT(*) FROM order_feed),
g AS (SELECT batch_name, reason, COUNT(*) AS rows FROM q GROUP BY 1, 2)
SELECT g.batch_name, g.reason, g.rows, {rate_sql('g.rows', 'n.total')} AS share FROM g JOIN n ON g.batch_name = n.batch_name
"""


QUARANTINE_REPORT_SQL = _quarantine_sql()
