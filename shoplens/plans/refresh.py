"""Keeping derived tables current: views, incremental updates, the nightly job.

Derived tables are recomputed from the stored tables where that is cheap,
and updated in place where only part of them can change: the daily KPI
table for the days new events touch, the sessions table for the users they
touch. Both updates rewrite whole partitions with dynamic partition
overwrite, so a rerun writes the same partitions again and changes nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.expressions import AS_OF_DEFAULT
from shoplens.operators import conversion, funnel, kpis, quality, retention
from shoplens.operators import sessions as sess
from shoplens.plans.load import first_per_key, ingest_event_batch, ingest_order_feed, ingest_signups
from shoplens.plans.model_views import register_views
from shoplens.sources.tables import Tables, read_table
from shoplens.sources.warehouse import Warehouse, new_run_folder

USER_BUCKETS = 64

# The stored sessions table: session columns, the loads merged into each
# user's rows, and the user bucket it is partitioned by.
SESSIONS_TABLE = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("session_start", T.TimestampNTZType()),
        T.StructField("session_end", T.TimestampNTZType()),
        T.StructField("events_in_session", T.LongType()),
        T.StructField("session_duration_seconds", T.DecimalType(18, 6)),
        T.StructField("applied_loads", T.ArrayType(T.StringType())),
        T.StructField("user_bucket", T.IntegerType()),
    ]
)


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """Rows returned by selecting each whole view, as one result."""
    parts = [spark.sql(f"SELECT '{n}' AS view_name, COUNT(*) AS row_count FROM {n}") for n in names]
    return reduce(DataFrame.unionByName, parts)


def new_batch_events(stored_events: DataFrame, batch: DataFrame) -> DataFrame:
    """First arrivals (lowest received_at) of batch event ids not yet stored."""
    first = first_per_key(batch, "event_id", ["received_at"])
    return first.join(stored_events.select("event_id"), "event_id", "left_anti")


def daily_kpis_for_days(events: DataFrame, orders: DataFrame, days: DataFrame) -> DataFrame:
    """daily_kpis restricted to ``days``; both tables are filtered by date first.

    The day list is bounded by the calendar span of a batch, so joining it
    as a broadcast is safe; on a table partitioned by day the filter prunes
    partitions.
    """
    d = F.broadcast(days.select("day").distinct())
    e = events.withColumn("day", F.to_date("ts")).join(d, "day", "left_semi").drop("day")
    o = orders.withColumn("day", F.to_date("ts")).join(d, "day", "left_semi").drop("day")
    return kpis.daily_kpis(e, o)


def update_daily_kpis(kpi_path: str, events: DataFrame, orders: DataFrame, new_events: DataFrame) -> None:
    """Rewrites the KPI rows of the days that ``new_events`` touch."""
    days = new_events.select(F.to_date("ts").alias("day")).distinct()
    fresh = daily_kpis_for_days(events.unionByName(new_events), orders, days)
    (
        fresh.repartition("day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(kpi_path)
    )


def _user_bucket(buckets: int = USER_BUCKETS):
    return F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")


def write_sessions_table(path: str, sessions_df: DataFrame, buckets: int = USER_BUCKETS) -> None:
    (
        sessions_df.withColumn("applied_loads", F.array().cast("array<string>"))
        .withColumn("user_bucket", _user_bucket(buckets))
        .repartition("user_bucket")
        .write.mode("overwrite")
        .partitionBy("user_bucket")
        .parquet(path)
    )


def upsert_sessions(
    spark: SparkSession, path: str, new_events: DataFrame, load_id: str, buckets: int = USER_BUCKETS
) -> None:
    """Merges ``new_events`` into the stored sessions table at ``path``.

    Only the user buckets holding changed users are rewritten, and in them
    the other users' rows are copied unchanged. Each merged user's rows
    record ``load_id``; a user whose rows already record it is skipped, so
    applying the same batch again changes nothing, and since a user's rows
    live in one bucket directory they are replaced all at once.
    """
    stored = spark.read.schema(SESSIONS_TABLE).parquet(path)
    done = stored.where(F.array_contains("applied_loads", load_id)).select("user_id").distinct()
    todo = new_events.where(F.col("user_id").isNotNull()).join(done, "user_id", "left_anti")
    merged = sess.merge_sessions(stored.select(*sess.SESSION_COLUMNS), todo)
    changed = merged.select("user_id").distinct()
    touched = changed.select(_user_bucket(buckets).alias("user_bucket")).distinct()
    prior = (
        stored.join(F.broadcast(touched), "user_bucket", "left_semi")
        .join(changed, "user_id", "left_anti")
        .drop("user_bucket")
    )
    loads = stored.select("user_id", "applied_loads").dropDuplicates(["user_id"])
    updated = merged.join(loads, "user_id", "left").select(
        *sess.SESSION_COLUMNS,
        F.array_union(F.coalesce("applied_loads", F.array().cast("array<string>")), F.array(F.lit(load_id))).alias(
            "applied_loads"
        ),
    )
    out = prior.unionByName(updated).withColumn("user_bucket", _user_bucket(buckets))
    staged = out.checkpoint(eager=True)
    (
        staged.repartition("user_bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("user_bucket")
        .parquet(path)
    )


# --- jobs over a folder of tables ---------------------------------------------


def register_model_views_job(spark: SparkSession, folder: str) -> DataFrame:
    return view_row_counts(spark, register_views(spark, folder))


def incremental_daily_kpis_job(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    root = warehouse_root or new_run_folder(spark, "daily_kpis")
    t = Tables.load(spark, folder)
    kpi_path = f"{root}/daily_kpis"
    stored = kpis.daily_kpis(t.events, t.orders)
    stored.repartition("day").write.mode("overwrite").partitionBy("day").parquet(kpi_path)
    new = new_batch_events(t.events, read_table(spark, folder, "event_batch")).checkpoint()
    update_daily_kpis(kpi_path, t.events, t.orders, new)
    return spark.read.parquet(kpi_path).select("day", "dau", "orders", "revenue", "aov")


def upsert_sessions_job(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    root = warehouse_root or new_run_folder(spark, "sessions")
    events = read_table(spark, folder, "app_events")
    path = f"{root}/sessions"
    write_sessions_table(path, sess.sessions(events))
    new = new_batch_events(events, read_table(spark, folder, "event_batch")).checkpoint()
    upsert_sessions(spark, path, new, load_id="event_batch")
    return spark.read.schema(SESSIONS_TABLE).parquet(path).select(*sess.SESSION_COLUMNS)


def write_models(wh: Warehouse, at: str, users: DataFrame, events: DataFrame, orders: DataFrame, as_of) -> dict[str, DataFrame]:
    """Writes the seven model outputs and the quality checks as tables under ``at`` and returns them.

    Sessions are built once: the session table is written first and the
    other session models are derived from the written table.
    """
    users = users.select("user_id", "created_at", "country", "acquisition_channel")
    sc = wh.write_result(f"{at}/session_conversion", sess.session_conversion(events))
    models = {
        "daily_kpis": kpis.daily_kpis(events, orders),
        "daily_funnel": funnel.daily_funnel(events),
        "retention_summary": retention.retention_summary(users, events),
        "sessions": sc.select(*sess.SESSION_COLUMNS),
        "channel_conversion": conversion.channel_conversion(sc, users),
        "rolling_conversion": conversion.rolling_conversion(conversion.daily_conversion(sc)),
        "quality_check_report": quality.quality_check_report(users, events, orders, as_of),
    }
    return {"session_conversion": sc} | {name: wh.write_result(f"{at}/{name}", df) for name, df in models.items()}


def nightly_refresh(
    spark: SparkSession, wh: Warehouse, signups: DataFrame, events_batch: DataFrame, feed: DataFrame, as_of=AS_OF_DEFAULT
) -> DataFrame:
    """Loads the day's batches, rebuilds the model tables and stores the checks.

    A rerun after a stop finishes the job as if it had run once: finished loads
    add nothing again, and model tables are replaced whole.
    """
    ingest_signups(wh, signups)
    ingest_event_batch(wh, events_batch)
    ingest_order_feed(wh, feed)
    stored = {name: wh.table(name) for name in ("app_users", "app_events", "app_orders")}
    written = write_models(wh, "models", *stored.values(), as_of) | stored
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in written.items()]
    return reduce(DataFrame.unionByName, counts)


def month_ends(as_of: dt.datetime, months: int = 4) -> list[dt.datetime]:
    """The last ``months`` month ends up to the one that ``as_of`` leads to, as the first instant of the next month."""
    last = as_of.year * 12 + as_of.month
    return [dt.datetime(m // 12, m % 12 + 1, 1) for m in range(last - months + 1, last + 1)]


def snapshot_as_known(wh: Warehouse, users: DataFrame, events: DataFrame, orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rebuilds the reports from the rows known at ``as_of`` and returns the daily KPIs.

    Events are known from their arrival, whatever their own time says; orders
    and users, which have no arrival time, from their own. Each snapshot has a folder
    of its own, so a rerun replaces it and leaves the others alone.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    known = (
        users.where(F.col("created_at").isNull() | (F.col("created_at") < now)),
        events.where(F.col("received_at") < now),
        orders.where(F.col("ts") < now),
    )
    written = write_models(wh, f"snapshots/{as_of:%Y-%m-%d}", *known, as_of)
    return written["daily_kpis"].select(now.alias("as_of"), "day", "dau", "orders", "revenue", "aov")


def month_end_snapshots_job(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, as_of: dt.datetime = AS_OF_DEFAULT
) -> DataFrame:
    wh = Warehouse(spark, warehouse_root or new_run_folder(spark, "snapshots"))
    t = Tables.load(spark, folder)
    return reduce(DataFrame.unionByName, [snapshot_as_known(wh, t.users, t.events, t.orders, end) for end in month_ends(as_of)])


def nightly_refresh_job(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, as_of=AS_OF_DEFAULT
) -> DataFrame:
    wh = Warehouse(spark, warehouse_root or new_run_folder(spark, "nightly"), base=folder)
    return nightly_refresh(
        spark,
        wh,
        read_table(spark, folder, "signup_batch"),
        read_table(spark, folder, "event_batch"),
        read_table(spark, folder, "order_feed"),
        as_of,
    )


# --- reference SQL --------------------------------------------------------------

_NEW_EVENTS = """(SELECT event_id, user_id, ts, event_name, device, page, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, user_id, ts, event_name, device, page)
           AS rn FROM event_batch WHERE event_id NOT IN (SELECT event_id FROM app_events)) b WHERE rn = 1)"""

_WITH_NEW_EVENTS = f"(SELECT * FROM app_events UNION ALL SELECT * FROM {_NEW_EVENTS})"


UPSERT_SESSIONS_SQL = sess.sessions_sql(_WITH_NEW_EVENTS)

MONTH_END_SNAPSHOTS_SQL = """
WITH s AS (SELECT unnest([TIMESTAMP '2024-01-01', TIMESTAMP '2024-02-01', TIMESTAMP '2024-03-01', TIMESTAMP '2024-04-01']) AS as_of),
x AS (SELECT as_of, CAST(ts AS DATE) AS day, user_id, NULL AS order_id, NULL AS amount FROM s JOIN app_events ON received_at < as_of
      UNION ALL
      SELECT as_of, CAST(ts AS DATE), NULL, order_id, amount FROM s JOIN (SELECT DISTINCT * FROM app_orders) ON ts < as_of)
SELECT as_of, day, COUNT(DISTINCT user_id) AS dau, COUNT(order_id) AS orders, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(round(CAST(SUM(amount) AS DECIMAL(30,10)) / COUNT(amount) + sign(SUM(amount)) * 1e-9, 2) AS DECIMAL(20,2)) AS aov
FROM x GROUP BY 1, 2
"""
