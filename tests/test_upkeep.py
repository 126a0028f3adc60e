"""Cleaning, erasure, month-end snapshots and catching up on loads: whole results, stops and reruns."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import quality
from shoplens.operators import sessions as sess
from shoplens.plans import cleaning, load, refresh
from shoplens.plans.catch_up import COUNTS, catch_up_loads
from shoplens.plans.erasure import erase_users
from shoplens.sources.conform import conform_order_feed
from shoplens.sources.tables import Tables, read_table
from shoplens.sources.warehouse import Warehouse, new_run_folder
from tests.helpers import duck, same_rows

AS_OF = dt.datetime(2024, 3, 31, 12)


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def rows(df):
    return sorted(map(repr, df.collect()))


def test_cleaned_tables_pass_every_check(spark, odd):
    target = new_run_folder(spark, "test-clean")
    aside = cleaning.clean_warehouse_job(spark, odd, target)
    ok, why = same_rows([tuple(r) for r in aside.collect()], duck(odd).sql(cleaning.CLEAN_WAREHOUSE_SQL).fetchall())
    assert ok, why
    clean, stored = Tables.load(spark, target), Tables.load(spark, odd)
    assert not quality.quality_check_report(clean.users, clean.events, clean.orders, AS_OF).where("violations > 0").count()
    assert not quality.constraint_violations(clean.users, clean.events, clean.orders).where("violations > 0").count()
    for name, key in (("app_users", "user_id"), ("app_events", "event_id"), ("app_orders", "order_id")):
        kept, all_rows = read_table(spark, target, name), read_table(spark, odd, name).distinct()
        gone = aside.where(F.col("table_name") == name).select(F.col("id").alias(key))
        assert rows(kept) == rows(all_rows.join(gone, key, "left_anti").select(*kept.columns))
    assert stored.users.count() > clean.users.count()


def _stored(wh: Warehouse, spark) -> dict[str, list[str]]:
    names = ("app_users", "app_events", "app_orders", "quarantine_event_batch", "quarantine_signup_batch", "quarantine_order_feed")
    found = {name: rows(wh.table(name)) for name in names}
    found |= {name: rows(wh.result(name)) for name in ("sessions", "models/session_conversion", "receipts")}
    return found | {name: rows(read_table(spark, wh.root, name)) for name in ("event_batch", "order_feed")}


def test_erasure_resumes_after_a_stop(spark, odd, monkeypatch):
    old = Warehouse(spark, new_run_folder(spark, "test-old"), base=odd)
    events, feed = read_table(spark, odd, "event_batch"), read_table(spark, odd, "order_feed")
    load.ingest_signups(old, read_table(spark, odd, "signup_batch"))
    load.ingest_event_batch(old, events)
    load.ingest_order_feed(old, feed)
    refresh.write_sessions_table(old.path("sessions"), sess.sessions(old.table("app_events")))
    old.write_result("models/session_conversion", sess.session_conversion(old.table("app_events")))
    # Users of each kind: with orders in the feed, rejected events, and nothing at all.
    asked = [r.user_id for r in conform_order_feed(feed).where("user_id IS NOT NULL").limit(5).collect()]
    asked += [r.user_id for r in old.table("quarantine_event_batch").where("user_id IS NOT NULL").limit(2).collect()] + [5]
    requests = spark.createDataFrame([(u,) for u in asked], "user_id long")

    whole = Warehouse(spark, new_run_folder(spark, "test-whole"))
    receipts = {r.user_id: tuple(r)[1:] for r in erase_users(old, whole, requests, events, feed).collect()}
    assert set(receipts) == set(asked) and receipts[5] == (0, 0, 0, 0)
    typed = conform_order_feed(feed)
    for user, counts in receipts.items():
        sources = (old.table("app_events"), old.table("app_orders"), events, typed)
        assert counts == tuple(t.where(F.col("user_id") == user).count() for t in sources)

    confirm, stopped = Warehouse.confirm, Warehouse(spark, new_run_folder(spark, "test-stopped"))
    for last in ("app_events", "order_feed"):

        def stop(self, name, last=last):
            if name == last:
                raise KeyboardInterrupt  # the run is killed before this table is confirmed
            confirm(self, name)

        monkeypatch.setattr(Warehouse, "confirm", stop)
        with pytest.raises(KeyboardInterrupt):
            erase_users(old, stopped, requests, events, feed)
    monkeypatch.setattr(Warehouse, "confirm", confirm)
    erase_users(old, stopped, requests, events, feed)
    after = _stored(stopped, spark)
    assert after == _stored(whole, spark)
    for name in ("app_users", "app_events", "app_orders", "quarantine_event_batch"):
        assert after[name] == rows(old.table(name).where(~F.coalesce(F.col("user_id").isin(asked), F.lit(False))))

    # Loading the waiting batches brings nobody back.
    load.ingest_event_batch(stopped, read_table(spark, stopped.root, "event_batch"))
    load.ingest_order_feed(stopped, read_table(spark, stopped.root, "order_feed"))
    for name in ("app_events", "app_orders"):
        assert stopped.table(name).where(F.col("user_id").isin(asked)).isEmpty()


def test_month_end_snapshots_are_replaced_one_at_a_time(spark, odd):
    root = new_run_folder(spark, "test-months")
    found = refresh.month_end_snapshots_job(spark, odd, root)
    ok, why = same_rows([tuple(r) for r in found.collect()], duck(odd).sql(refresh.MONTH_END_SNAPSHOTS_SQL).fetchall())
    assert ok, why
    wh, t = Warehouse(spark, root), Tables.load(spark, odd)
    ends = refresh.month_ends(AS_OF)
    assert ends == [dt.datetime(2024, m, 1) for m in (1, 2, 3, 4)]
    files = {end: set(wh.result(f"snapshots/{end:%Y-%m-%d}/sessions").inputFiles()) for end in ends}
    refresh.snapshot_as_known(wh, t.users, t.events, t.orders, ends[1])
    again = {end: set(wh.result(f"snapshots/{end:%Y-%m-%d}/sessions").inputFiles()) for end in ends}
    assert [files[end] == again[end] for end in ends] == [True, False, True, True]
    assert wh.result("snapshots/2024-01-01/quality_check_report").count() == 6


def _tables(wh: Warehouse) -> list[list[str]]:
    return [rows(wh.table(name)) for name in COUNTS.values()]


def test_catching_up_equals_night_after_night(spark, odd, monkeypatch):
    signups, events, feed = (read_table(spark, odd, name) for name in ("signup_batch", "event_batch", "order_feed"))
    top = read_table(spark, odd, "app_users").agg(F.max("user_id")).first()[0]
    nights = [dt.datetime(2024, 3, d, 12) for d in (29, 30, 31)]
    late = events.where(F.col("received_at") >= nights[0].replace(hour=0)).where("received_at < DATE '2024-04-01'")
    # Made-up rows: a signup that comes again with a time, and an event of a user who signs up a night later.
    signups = signups.unionByName(
        spark.createDataFrame([("su_again", None, "DE", None, nights[0]), ("su_again", nights[0], "DE", None, nights[1])], signups.schema)
    )
    early = [(9_000_000_001, top + 30, n, "search", "web", "/", n) for n in nights] + [(9_000_000_002, None, nights[0], "search", "web", "/", nights[0])]
    late = late.unionByName(spark.createDataFrame(early, late.schema)).cache()

    one_by_one = Warehouse(spark, new_run_folder(spark, "test-nights"), base=odd)
    added = []
    for night in nights:
        on = F.to_date("received_at") == F.lit(night.date())
        added.append([load.ingest_signups(one_by_one, signups.where(on)).count(), load.ingest_event_batch(one_by_one, late.where(on)).count()])
    load.ingest_order_feed(one_by_one, feed)

    wh = Warehouse(spark, new_run_folder(spark, "test-backlog"), base=odd)
    with monkeypatch.context() as stopped:
        stopped.setattr(Warehouse, "confirm", lambda self, *names: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            catch_up_loads(wh, signups, late, feed)
    report = sorted(map(tuple, catch_up_loads(wh, signups, late, feed).collect()))
    assert _tables(wh) == _tables(one_by_one)
    assert [list(r[1:3]) for r in report] == added
    assert [r[7] for r in report] == [top + sum(a[0] for a in added[: i + 1]) for i in range(3)]

    # A second run changes nothing, and a night that arrives later builds on the others.
    assert sorted(map(tuple, catch_up_loads(wh, signups, late, feed).collect())) == report
    assert _tables(wh) == _tables(one_by_one)
    parts = Warehouse(spark, new_run_folder(spark, "test-parts"), base=odd)
    for last in (29, 31):
        until = F.col("received_at") < F.lit(dt.datetime(2024, 3, last) + dt.timedelta(1))
        catch_up_loads(parts, signups.where(until), late.where(until), feed.where(F.lit(last == 31)))
    assert _tables(parts) == _tables(one_by_one)
