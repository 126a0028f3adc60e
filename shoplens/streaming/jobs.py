"""Structured Streaming versions of the live metrics and of event ingestion.

Every job reads its table as a file stream, runs until the available input
is consumed (``availableNow``), and keeps its progress in a checkpoint
location, so a stop and restart resumes without loss or double counting.

* Counters (daily active users, the daily funnel, daily revenue) use
  Spark's own state: a stateful ``dropDuplicates`` followed by one
  aggregation in complete mode. There is no watermark, so an event counts
  however late it arrives; the state holds one entry per (day, user, step)
  or per order, and the complete result has one row per day.
* Appending sinks (ingestion, clock-skew alerts) treat the target table as
  the dedupe state: each micro-batch anti-joins its ids against the target's
  rows of the same days only, then appends. A micro-batch re-executed after
  a failure therefore writes nothing twice.
* Sessions merge each micro-batch's events into a sessions table by user,
  with the interval merge of ``shoplens.operators.sessions``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.expressions import MONEY_TYPE, day_of, ratio, seconds_between
from shoplens.operators import sessions as sess
from shoplens.plans.refresh import SESSIONS_TABLE, upsert_sessions, write_sessions_table
from shoplens.sources import schemas
from shoplens.sources.tables import table_path
from shoplens.sources.warehouse import _exists, new_run_folder

CLOCK_SKEW = dt.timedelta(minutes=5)


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``<folder>/<name>.parquet`` as a file stream with the declared schema.

    The dataset may be a directory of files (each file one arrival) or a
    single file, which is then picked out of its folder by name.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def kept_events(events: DataFrame, clock_skew: dt.timedelta = CLOCK_SKEW) -> DataFrame:
    """Events of known users whose device clock is not ahead of the collector."""
    return events.where(F.col("user_id").isNotNull() & (F.col("ts") <= F.col("received_at") + F.lit(clock_skew)))


def _overwrite(path: str):
    def sink(df: DataFrame, _batch_id: int) -> None:
        df.write.mode("overwrite").parquet(path)

    return sink


def _append_new_ids(path: str, key: str, partition_time: str = "ts"):
    """A micro-batch sink appending rows whose ``key`` the target lacks.

    The target is partitioned by date; only the dates present in the batch
    are read back, so the cost follows the batch, not the table.
    """

    def sink(df: DataFrame, _batch_id: int) -> None:
        spark = df.sparkSession
        batch = df.dropDuplicates([key]).withColumn("day", F.to_date(partition_time))
        if _exists(spark, path):
            days = F.broadcast(batch.select("day").distinct())
            # The declared schema also reads a target that holds no rows yet.
            stored = spark.read.schema(batch.schema).parquet(path).join(days, "day", "left_semi").select(key)
            batch = batch.join(stored, key, "left_anti")
        # Range partitioning on (day, key) writes a few files per date rather
        # than one per date from every task.
        batch.repartitionByRange("day", key).write.mode("append").partitionBy("day").parquet(path)

    return sink


def stream_ingest_events(events: DataFrame, table: str, quarantine: str, checkpoint: str) -> None:
    """Appends each event id once; rows missing user_id or event_name go aside."""
    complete = F.col("user_id").isNotNull() & F.col("event_name").isNotNull()

    def sink(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        _append_new_ids(table, "event_id")(df.where(complete), batch_id)
        _append_new_ids(quarantine, "event_id")(df.where(~complete), batch_id)
        df.unpersist()

    _run(events.writeStream.foreachBatch(sink), checkpoint)


def stream_daily_active_users(events: DataFrame, result: str, checkpoint: str) -> None:
    pairs = kept_events(events).select(day_of("ts").alias("day"), "user_id").dropDuplicates(["day", "user_id"])
    counts = pairs.groupBy("day").agg(F.count(F.lit(1)).alias("dau"))
    _run(counts.writeStream.outputMode("complete").foreachBatch(_overwrite(result)), checkpoint)


def stream_daily_funnel(events: DataFrame, result: str, checkpoint: str) -> None:
    """Per day: users with a view, a cart add and a purchase; rates to 4 places."""
    steps = ["view_product", "add_to_cart", "purchase"]
    step = F.when(F.col("event_name").isin(steps), F.col("event_name")).otherwise(F.lit(""))
    marks = (
        kept_events(events)
        .select(day_of("ts").alias("day"), "user_id", step.alias("step"))
        .dropDuplicates(["day", "user_id", "step"])
    )
    counts = marks.groupBy("day").agg(
        F.count_if(F.col("step") == "view_product").alias("users_viewed"),
        F.count_if(F.col("step") == "add_to_cart").alias("users_added"),
        F.count_if(F.col("step") == "purchase").alias("users_purchased"),
    )
    out = counts.select(
        "day",
        "users_viewed",
        "users_added",
        "users_purchased",
        ratio("users_added", "users_viewed").alias("view_to_cart"),
        ratio("users_purchased", "users_added").alias("cart_to_purchase"),
    )
    _run(out.writeStream.outputMode("complete").foreachBatch(_overwrite(result)), checkpoint)


def stream_daily_revenue(orders: DataFrame, result: str, checkpoint: str) -> None:
    once = orders.dropDuplicates(["order_id"])
    g = once.groupBy(day_of("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_TYPE).alias("revenue")
    )
    _run(g.writeStream.outputMode("complete").foreachBatch(_overwrite(result)), checkpoint)


def stream_clock_skew_alerts(events: DataFrame, alerts: str, checkpoint: str, clock_skew: dt.timedelta = CLOCK_SKEW) -> None:
    """One alert per event id whose ts runs more than ``clock_skew`` ahead of received_at."""
    ahead = events.where(F.col("ts") > F.col("received_at") + F.lit(clock_skew)).select(
        "event_id", "user_id", "ts", "received_at", seconds_between("ts", "received_at").alias("ahead_seconds")
    )
    _run(ahead.writeStream.foreachBatch(_append_new_ids(alerts, "event_id", "received_at")), checkpoint)


def stream_sessions(events: DataFrame, table: str, seen: str, checkpoint: str) -> None:
    """Merges each micro-batch's new events into the sessions table at ``table``.

    ``seen`` holds the event ids merged so far (partitioned by date), so a
    redelivered copy is merged once however late it comes.
    """

    def sink(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        batch = kept_events(df).dropDuplicates(["event_id"]).withColumn("day", F.to_date("ts"))
        if _exists(spark, seen):
            days = F.broadcast(batch.select("day").distinct())
            old = spark.read.schema("event_id bigint, day date").parquet(seen).join(days, "day", "left_semi").select("event_id")
            batch = batch.join(old, "event_id", "left_anti")
        batch = batch.checkpoint(eager=True)
        if not _exists(spark, table):
            write_sessions_table(table, sess.sessions(batch.limit(0)))
        upsert_sessions(spark, table, batch.drop("day"), load_id=f"micro-batch-{batch_id}")
        batch.select("event_id", "day").repartitionByRange("day", "event_id").write.mode("append").partitionBy(
            "day"
        ).parquet(seen)

    _run(events.writeStream.foreachBatch(sink), checkpoint)


# --- jobs over a folder of tables ---------------------------------------------


def _folders(spark: SparkSession, root: str | None, label: str) -> str:
    return root or new_run_folder(spark, label)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A result table, empty with its schema when no micro-batch wrote a row."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


ALERTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("ahead_seconds", T.DecimalType(18, 6)),
    ]
)
DAU = T.StructType([T.StructField("day", T.DateType()), T.StructField("dau", T.LongType())])
FUNNEL = T.StructType(
    [T.StructField("day", T.DateType())]
    + [T.StructField(c, T.LongType()) for c in ("users_viewed", "users_added", "users_purchased")]
    + [T.StructField(c, T.DecimalType(25, 4)) for c in ("view_to_cart", "cart_to_purchase")]
)
REVENUE = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("orders", T.LongType()), T.StructField("revenue", T.DecimalType(20, 2))]
)


def stream_ingest_events_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    r = _folders(spark, root, "stream_ingest")
    stream_ingest_events(read_stream(spark, folder, "app_events"), f"{r}/app_events", f"{r}/quarantine", f"{r}/_checkpoint")
    return _read(spark, f"{r}/app_events", schemas.EVENTS)


def stream_daily_active_users_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    r = _folders(spark, root, "stream_dau")
    stream_daily_active_users(read_stream(spark, folder, "app_events"), f"{r}/daily_active_users", f"{r}/_checkpoint")
    return _read(spark, f"{r}/daily_active_users", DAU)


def stream_daily_funnel_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    r = _folders(spark, root, "stream_funnel")
    stream_daily_funnel(read_stream(spark, folder, "app_events"), f"{r}/daily_funnel", f"{r}/_checkpoint")
    return _read(spark, f"{r}/daily_funnel", FUNNEL)


def stream_daily_revenue_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    r = _folders(spark, root, "stream_revenue")
    stream_daily_revenue(read_stream(spark, folder, "app_orders"), f"{r}/daily_revenue", f"{r}/_checkpoint")
    return _read(spark, f"{r}/daily_revenue", REVENUE)


def stream_clock_skew_alerts_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    r = _folders(spark, root, "stream_skew")
    stream_clock_skew_alerts(read_stream(spark, folder, "app_events"), f"{r}/alerts", f"{r}/_checkpoint")
    return _read(spark, f"{r}/alerts", ALERTS)


def stream_sessions_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    r = _folders(spark, root, "stream_sessions")
    stream_sessions(read_stream(spark, folder, "app_events"), f"{r}/sessions", f"{r}/seen", f"{r}/_checkpoint")
    return _read(spark, f"{r}/sessions", SESSIONS_TABLE).select(
        "user_id", "session_start", "session_end", "events_in_session"
    )


# --- reference SQL over the whole table as one batch -----------------------------

_KEPT = "(SELECT * FROM app_events WHERE user_id IS NOT NULL AND ts <= received_at + INTERVAL 5 MINUTE)"

STREAM_INGEST_EVENTS_SQL = """
SELECT DISTINCT * FROM app_events WHERE user_id IS NOT NULL AND event_name IS NOT NULL
"""

STREAM_DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST(ts AS DATE) AS day, COUNT(DISTINCT user_id) AS dau FROM {_KEPT} k GROUP BY 1
"""

STREAM_DAILY_REVENUE_SQL = """
SELECT CAST(ts AS DATE) AS day, COUNT(*) AS orders, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) AS revenue
FROM (SELECT DISTINCT * FROM app_orders) o GROUP BY 1
"""

STREAM_CLOCK_SKEW_ALERTS_SQL = """
SELECT DISTINCT event_id, user_id, ts, received_at,
       CAST(CAST(date_diff('microsecond', received_at, ts) AS DOUBLE) / 1000000 AS DECIMAL(18,6)) AS ahead_seconds
FROM app_events WHERE ts > received_at + INTERVAL 5 MINUTE
"""


def _stream_sql():
    from shoplens.operators.funnel import daily_funnel_sql
    from shoplens.operators.sessions import sessions_sql

    sessions_q = f"SELECT user_id, session_start, session_end, events_in_session FROM ({sessions_sql(_KEPT)}) s"
    return daily_funnel_sql(_KEPT), sessions_q


STREAM_DAILY_FUNNEL_SQL, STREAM_SESSIONS_SQL = _stream_sql()
