"""Loads and streams: replay safety, restarts, ids, quarantines, typing of text."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from shoplens.operators import sessions as sess
from shoplens.plans import analytics, load, refresh
from shoplens.sources import schemas
from shoplens.sources.conform import conform_order_feed
from shoplens.sources.tables import distinct_events, read_table
from shoplens.sources.warehouse import Warehouse, new_run_folder
from shoplens.streaming import jobs as stream


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_order_feed_typing(spark):
    # Made-up raw lines covering each unreadable shape.
    lines = [
        (1, " 42 ", "u7", "2024-03-30T08:05:06.5", " 19.904 ", "f"),
        (2, "ORD-1", "7", "2024-02-30 10:00:00", "$19.90", "f"),
        (3, "99999999999999999999", "7", "31/03/2024 09:15", "1,234.50", "f"),
        (4, None, None, None, None, "f"),
        (5, "5", "7", "2024-03-30 08:05:06", "-0.005", "f"),
        (6, "6", "7", "", "123456789.99", "f"),
        (7, "7", "7", "2024-03-30 08:05:06", "NaN", "f"),
        (8, "8", "7", "2024-03-30 08:05:06", "19.994999999999997", "f"),
    ]
    df = spark.createDataFrame(lines, schemas.ORDER_FEED)
    rows = {r.line_no: r for r in conform_order_feed(df).collect()}
    assert rows[1].order_id == 42 and rows[1].user_id is None
    assert rows[1].ts == dt.datetime(2024, 3, 30, 8, 5, 6, 500000) and rows[1].amount == Decimal("19.90")
    assert rows[2].bad_fields == ["order_id", "ts", "amount"]
    assert rows[3].bad_fields == ["order_id", "ts", "amount"]
    assert rows[4].bad_fields == ["order_id", "user_id", "ts", "amount"]
    assert rows[5].amount == Decimal("-0.01") and rows[5].bad_fields == []
    assert rows[6].bad_fields == ["ts", "amount"]
    assert rows[7].bad_fields == ["amount"]
    assert rows[8].amount == Decimal("19.99")


def test_event_batch_replay_and_restart(spark, small):
    root = new_run_folder(spark, "test-events")
    wh = Warehouse(spark, root, base=small)
    batch = read_table(spark, small, "event_batch")
    first = load.ingest_event_batch(wh, batch).count()
    again = load.ingest_event_batch(wh, batch).count()
    stored = wh.table("app_events").count()
    base = read_table(spark, small, "app_events").count()
    assert first > 0 and again == 0 and stored == base + first
    # A load that stops before it is confirmed stays invisible.
    late = batch.withColumn("event_id", F.col("event_id") + 10**15)
    load.ingest_event_batch(wh, late, load_id="stopped")
    assert wh.table("app_events").count() == stored
    assert load.ingest_event_batch(wh, late).count() > 0
    quarantined = wh.table("quarantine_event_batch").select("reason").distinct().collect()
    assert {r.reason for r in quarantined} <= set(load.EVENT_REJECTIONS)


def test_quarantines_survive_reruns(spark, small):
    wh = Warehouse(spark, new_run_folder(spark, "test-quarantine"), base=small)
    batches = {n: read_table(spark, small, n) for n in ("signup_batch", "event_batch", "order_feed")}
    at = dt.datetime(2024, 3, 30)
    unsigned = spark.createDataFrame([("su_x", None, "DE", None, at), ("su_x", at, "DE", None, at + dt.timedelta(1))], schemas.SIGNUP_BATCH)
    batches["signup_batch"] = batches["signup_batch"].unionByName(unsigned)

    def held():
        tables = (wh.table(f"quarantine_{n}") for n in batches)
        return [sorted(map(repr, t.collect())) for t in (*tables, load.quarantine_report(wh, batches))]

    seen = []
    for _ in range(2):
        refresh.nightly_refresh(spark, wh, *batches.values())
        seen.append(held())
    assert all(seen[0]) and seen[0] == seen[1]


def test_signups_get_consecutive_ids_once(spark, small):
    wh = Warehouse(spark, new_run_folder(spark, "test-signups"), base=small)
    batch = read_table(spark, small, "signup_batch")
    top = read_table(spark, small, "app_users").agg(F.max("user_id")).first()[0]
    users = load.ingest_signups(wh, batch).orderBy("user_id").collect()
    assert [u.user_id for u in users] == list(range(top + 1, top + 1 + len(users)))
    keys = [u.signup_key for u in users]
    assert len(keys) == len(set(keys))
    firsts = load.first_per_key(batch, "signup_key", ["received_at"]).where("created_at is not null")
    order = [r.signup_key for r in firsts.orderBy("received_at", "signup_key").collect()]
    assert keys == order
    assert load.ingest_signups(wh, batch).count() == 0
    assert wh.table("app_users").count() == read_table(spark, small, "app_users").count() + len(users)


def test_second_batch_keeps_the_first(spark, small):
    wh = Warehouse(spark, new_run_folder(spark, "test-two"), base=small)
    batch = read_table(spark, small, "signup_batch")
    halves = [batch.where(F.crc32(F.col("signup_key").cast("binary")) % 2 == i) for i in (0, 1)]
    ids = [{r.signup_key: r.user_id for r in load.ingest_signups(wh, half).collect()} for half in halves]
    assert ids[0] and ids[1] and min(ids[1].values()) == max(ids[0].values()) + 1
    assert load.ingest_signups(wh, halves[0]).count() == 0
    stored = {r.signup_key: r.user_id for r in wh.appended("app_users").collect()}
    assert stored == ids[0] | ids[1] and len(set(stored.values())) == len(stored)

    events = read_table(spark, small, "event_batch")
    counts = [load.ingest_event_batch(wh, events.where(F.col("event_id") % 2 == i)).count() for i in (0, 1)]
    assert all(counts) and wh.appended("app_events").count() == sum(counts)


def test_all_or_nothing_writes_nothing_on_violations(spark, small):
    wh = Warehouse(spark, new_run_folder(spark, "test-all"), base=small)
    eb, sb, of = (read_table(spark, small, n) for n in ("event_batch", "signup_batch", "order_feed"))
    report = load.load_batches_all_or_nothing(wh, eb, sb, of).collect()
    assert len(report) == 11
    assert sum(r.violations for r in report) > 0
    assert wh.appended("app_events") is None and wh.appended("app_users") is None


def test_all_or_nothing_loads_clean_batches(spark, small):
    wh = Warehouse(spark, new_run_folder(spark, "test-clean"), base=small)
    known = read_table(spark, small, "app_users").select("user_id")
    eb = read_table(spark, small, "event_batch").where("user_id is not null and event_name is not null").join(known, "user_id", "left_semi")
    sb = read_table(spark, small, "signup_batch").where("created_at is not null")
    of = conform_order_feed(read_table(spark, small, "order_feed")).where("size(bad_fields) = 0 and amount >= 0").join(
        known, "user_id", "left_semi"
    )
    of = of.select("line_no", *[F.col(c).cast("string").alias(c) for c in ("order_id", "user_id", "ts", "amount")], "source_file")
    report = load.load_batches_all_or_nothing(wh, eb, sb, of).collect()
    assert all(r.violations == 0 for r in report)
    assert wh.appended("app_users").count() > 0 and wh.appended("app_events").count() > 0


def test_session_upsert_equals_recompute_and_is_idempotent(spark, small):
    root = new_run_folder(spark, "test-upsert")
    events = read_table(spark, small, "app_events")
    path = f"{root}/sessions"
    refresh.write_sessions_table(path, sess.sessions(events))
    new = refresh.new_batch_events(events, read_table(spark, small, "event_batch"))
    refresh.upsert_sessions(spark, path, new, load_id="b1")
    once = sorted(map(tuple, spark.read.parquet(path).select(*sess.SESSION_COLUMNS).collect()))
    refresh.upsert_sessions(spark, path, new, load_id="b1")
    twice = sorted(map(tuple, spark.read.parquet(path).select(*sess.SESSION_COLUMNS).collect()))
    want = sorted(map(tuple, sess.sessions(events.unionByName(new)).collect()))
    assert once == want and twice == want


def _split_events(spark, folder: str, out_dir: str, parts: int) -> list[str]:
    table = pq.read_table(os.path.join(folder, "app_events.parquet"))
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        f = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), f)
        files.append(f)
    return files


def test_model_views_follow_the_tables(spark, data_root, tmp_path):
    source = os.path.join(data_root, "odd")
    for name in ("app_users", "app_events", "app_orders"):
        read_table(spark, source, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    folder = str(tmp_path)
    names = refresh.register_views(spark, folder)

    def check():
        for name in names:
            got, want = spark.table(name), getattr(analytics, name.removeprefix("v_"))(spark, folder)
            assert got.dtypes == want.dtypes
            assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())), name

    check()
    before = spark.table("v_daily_kpis").agg(F.sum("orders")).first()[0]
    at = dt.datetime(2024, 5, 1, 10)
    spark.createDataFrame([(1, 7000000001, at, Decimal("9.50"))], schemas.ORDERS).write.mode("append").parquet(f"{folder}/app_orders.parquet")
    arrived = [(i, 7000000001, at + dt.timedelta(minutes=i * 20), "purchase", "web", "/p", at) for i in (1, 2, 4)]
    spark.createDataFrame(arrived, schemas.EVENTS).write.mode("append").parquet(f"{folder}/app_events.parquet")
    check()
    assert spark.table("v_daily_kpis").agg(F.sum("orders")).first()[0] == before + 1


def test_write_events_partitioned_layout(spark, small):
    path = f"{new_run_folder(spark, 'test-layout')}/events"
    counts = load.write_events_partitioned(read_table(spark, small, "app_events"), path)
    events = read_table(spark, small, "app_events")
    want = distinct_events(events).groupBy(F.to_date("ts").alias("day")).count()
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, want.collect()))
    again = load.write_events_partitioned(events, path)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, want.collect()))
    part = spark.read.parquet(path).where(F.col("day") == F.lit(dt.date(2024, 3, 1)))
    files = part.inputFiles()
    for f in files:
        rows = [(r.user_id, r.ts) for r in spark.read.parquet(f).select("user_id", "ts").collect()]
        assert rows == sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0, x[1]))


def test_streams_survive_a_first_file_without_results(spark, small, tmp_path):
    # Two arrival files; the first holds nothing to alert on, to set aside or to keep in a session.
    at = dt.datetime(2024, 3, 1, 10)
    late, early = at + dt.timedelta(hours=1), at - dt.timedelta(hours=1)
    first = spark.createDataFrame([(1, 1, at, "page_view", "web", "/p", late)], schemas.EVENTS)
    second = spark.createDataFrame([(2, 1, at, "page_view", "web", "/p", early), (3, None, at, "page_view", "web", "/p", late)], schemas.EVENTS)
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for part in (first, second):
        part.coalesce(1).write.mode("append").parquet(source)
        events = spark.readStream.schema(schemas.EVENTS).parquet(source)
        stream.stream_clock_skew_alerts(events, f"{out}/alerts", f"{out}/c1")
        stream.stream_ingest_events(events, f"{out}/events", f"{out}/aside", f"{out}/c2")
    assert [r.event_id for r in spark.read.parquet(f"{out}/alerts").collect()] == [2]
    assert [r.event_id for r in spark.read.parquet(f"{out}/aside").collect()] == [3]
