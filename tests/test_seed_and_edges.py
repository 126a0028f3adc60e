"""Golden results on the project's seed rows, and the edge cases they miss.

The seed is five users, nine events and three orders, with times at noon on
days before 2024-03-31 12:00:00. Expected values are worked out by hand from
the metric definitions.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.functions.expressions import money_mean, ratio
from shoplens.operators import activity, quality, revenue, sessions
from shoplens.plans.load import insert_if_absent, seed_tables
from shoplens.sources import schemas

D = Decimal
AS_OF = dt.datetime(2024, 3, 31, 12)


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def seed(spark):
    return seed_tables(spark)


def events_df(spark, rows):
    """rows of (event_id, user_id, ts, event_name); device, page, received_at filled in."""
    full = [(e, u, t, n, "web", "/p", t) for e, u, t, n in rows]
    return spark.createDataFrame(full, schemas.EVENTS)


def t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def test_seed_checks_and_ids(seed):
    u, e, o = seed["app_users"], seed["app_events"], seed["app_orders"]
    assert quality.orphan_events(e, u).count() == 0
    assert quality.future_events(e, AS_OF).count() == 0
    assert tuple(quality.next_ids(u, e, o).first()) == (6, 10, 4)
    cv = quality.constraint_violations(u, e, o).collect()
    assert len(cv) == 16 and all(r.violations == 0 for r in cv)
    counts = {r.table_name: r.row_count for r in quality.table_row_counts(u, e, o).collect()}
    assert counts == {"app_users": 5, "app_events": 9, "app_orders": 3}


def test_session_gap_is_strict_and_ties_share(spark):
    e = events_df(spark, [(1, 1, t("2024-01-01 10:00:00"), "x"), (2, 1, t("2024-01-01 10:30:00"), "x"),
                          (3, 1, t("2024-01-01 11:00:00.000001"), "x")])
    ids = {r.event_id: r.session_id for r in sessions.sessionize(e).collect()}
    assert ids == {1: 1, 2: 1, 3: 2}
    durs = sorted(r.session_duration_seconds for r in sessions.sessions(e).collect())
    assert durs == [D("0"), D("1800")]
    ties = events_df(spark, [(4, 2, t("2024-01-01 12:00"), "x"), (3, 2, t("2024-01-01 12:00"), "x"),
                             (1, 2, t("2024-01-01 10:00"), "x"), (2, 2, t("2024-01-01 12:00"), "x")])
    ids = {r.event_id: r.session_id for r in sessions.sessionize(ties).collect()}
    assert ids == {1: 1, 2: 2, 3: 2, 4: 2}


def test_one_long_session_spans_many_buckets(spark):
    # One event every 20 minutes for two days: a single session over ~144 hour buckets.
    start = t("2024-01-01 00:00")
    rows = [(i, 9, start + dt.timedelta(minutes=20 * i), "x") for i in range(144)]
    s = sessions.sessions(events_df(spark, rows)).collect()
    assert len(s) == 1 and s[0].events_in_session == 144
    assert s[0].session_duration_seconds == D(143 * 20 * 60)


def test_exact_rounding(spark):
    df = spark.createDataFrame([(1, 32), (57, 800), (1, 0)], "n bigint, d bigint")
    assert [r[0] for r in df.select(ratio("n", "d")).collect()] == [D("0.0313"), D("0.0713"), None]
    m = spark.range(1).select(money_mean(F.lit(D("100.00")).cast("decimal(20,2)"), F.lit(20001)))
    assert m.first()[0] == D("0.00")
    s = spark.createDataFrame([(1, 1, D(2)), (1, 2, D(3))], "user_id bigint, session_id bigint, session_duration_seconds decimal(18,6)")
    assert sessions.user_session_stats(s).first().avg_session_seconds == 3


def test_durations_keep_microseconds_in_any_time_zone(spark):
    e = events_df(spark, [(1, 1, t("2024-03-10 01:59:59.250000"), "x"), (2, 1, t("2024-03-10 02:00:00.750000"), "x")])
    for tz in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        assert sessions.sessions(e).first().session_duration_seconds == D("1.500000")
    spark.conf.unset("spark.sql.session.timeZone")


def test_future_boundary_and_checks(spark):
    e = events_df(spark, [(1, 1, t("2024-03-31 12:05:00"), "x"), (2, 1, t("2024-03-31 12:05:00.000001"), "x"),
                          (2, 1, t("2024-03-31 12:05:00.000001"), "x")])
    assert [r.event_id for r in quality.future_events(e, AS_OF).collect()] == [2]
    o = spark.createDataFrame([(1, 1, t("2024-01-01"), D("0.00")), (2, 1, t("2024-01-01"), D("-0.01"))], schemas.ORDERS)
    assert [r.order_id for r in quality.negative_orders(o).collect()] == [2]
    dup = spark.createDataFrame(
        [(1, 1, t("2024-01-01"), "x", "ios", "/", t("2024-01-01")), (2, 1, t("2024-01-01"), "x", "web", "/", t("2024-01-01"))],
        schemas.EVENTS,
    )
    assert [tuple(r) for r in quality.duplicate_events(dup).collect()] == [(1, t("2024-01-01"), "x", 2)]


def test_insert_if_absent_keeps_stored_and_first(spark):
    stored = spark.createDataFrame([(1, "old")], "k bigint, v string")
    batch = spark.createDataFrame([(1, "new", 1), (2, "first", 1), (2, "second", 2)], "k bigint, v string, o int")
    rows = [tuple(r) for r in insert_if_absent(stored, batch, "k", ["o"]).collect()]
    assert rows == [(2, "first", 1)]


def test_rolling_active_users_spans(spark):
    e = events_df(spark, [(1, 1, t("2024-01-01 10:00"), "x"), (2, 1, t("2024-01-03 10:00"), "x"), (3, 2, t("2024-01-09 10:00"), "x")])
    r = {x.day: (x.dau, x.wau, x.mau) for x in activity.rolling_active_users(e, "2024-01-10 00:00:00").collect()}
    assert r[day("2024-01-01")] == (1, 1, 1)
    assert r[day("2024-01-07")] == (0, 1, 1)
    assert r[day("2024-01-09")] == (1, 2, 2)
    assert r[day("2024-01-10")] == (0, 1, 2)
    assert len(r) == 10


def test_heavy_copies_and_heavy_user(spark):
    # Made-up load: one event redelivered 3000 times, and a busy user with an
    # event every 10 minutes for three days next to a quiet user.
    start = t("2024-01-01 00:00")
    rows = [(1, 5, start, "view_product")] * 3000
    rows += [(100 + i, 6, start + dt.timedelta(minutes=10 * i), "x") for i in range(432)]
    rows += [(10_000, 7, start, "purchase"), (10_001, 7, start + dt.timedelta(hours=2), "purchase")]
    e = events_df(spark, rows).repartition(16)
    s = {(r.user_id, r.session_id): r for r in sessions.session_conversion(e).collect()}
    assert s[(5, 1)].events_in_session == 1
    assert s[(6, 1)].events_in_session == 432 and len([k for k in s if k[0] == 6]) == 1
    assert s[(6, 1)].session_duration_seconds == D(431 * 600)
    assert [s[(7, i)].converted_in_session for i in (1, 2)] == [1, 1]
    assert sessions.sessionize(e).count() == 1 + 432 + 2


def test_one_heavy_user_in_one_hour(spark):
    # Made-up load: one user with an event every second for an hour, twice as busy at its start.
    start = dt.datetime(2024, 3, 1, 10)
    rows = [(i, 1, start + dt.timedelta(seconds=i % 3600), "page_view") for i in range(5400)]
    rows += [(9000, 1, start + dt.timedelta(seconds=3599 + 1800), "purchase"), (9001, 1, start + dt.timedelta(seconds=3599 + 3601), "page_view")]
    got = sessions.session_conversion(events_df(spark, rows)).orderBy("session_id").collect()
    assert [(r.events_in_session, r.converted_in_session) for r in got] == [(5401, 1), (1, 0)]


def test_revenue_of_a_heavy_buyer_is_whole(spark):
    signup = dt.datetime(2024, 1, 1, 9)
    users = spark.createDataFrame(
        [(1, signup, "organic"), (2, signup, None)], "user_id long, created_at timestamp_ntz, acquisition_channel string"
    )
    # One order before signup, then 2,000 of user 1 a minute apart.
    times = [(0, 1, signup - dt.timedelta(minutes=1))] + [(i, 1, signup + dt.timedelta(minutes=i)) for i in range(1, 2001)]
    orders = spark.createDataFrame(times, "order_id long, user_id long, ts timestamp_ntz").withColumn(
        "amount", F.lit(2).cast("decimal(10,2)")
    )
    (cohort,) = revenue.cohort_revenue(users, orders).collect()
    assert (cohort.cohort_size, float(cohort.revenue_d7), float(cohort.revenue_d30)) == (2, 4000.0, 4000.0)
    (first,) = revenue.first_purchase_latency(users, orders).collect()
    assert (first.user_id, first.orders_total, float(first.seconds_to_first_order)) == (1, 2000, 60.0)
