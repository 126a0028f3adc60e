"""Segments, early-life predictions and the revenue forecast.

The models have no single right output, so they are checked by held-out
accuracy on the stored tables, by recovering structure planted in small
made-up inputs, and by row-count invariants on the odd-data copy.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import prediction as P
from shoplens.sources.tables import Tables

from tests.helpers import duck, same_rows

AS_OF = dt.datetime(2024, 3, 31, 12, 0, 0)


def _held_out():
    # A fixed hash split of users: about a quarter held out from fitting.
    return F.pmod(F.xxhash64("user_id"), F.lit(4)) == 0


@pytest.fixture(scope="module")
def sf01(spark, data_root):
    return Tables.load(spark, os.path.join(data_root, "sf0.01"))


def test_churn_model_matches_the_best_single_rule_on_held_out_users(spark, data_root):
    # Day-7 activity in these tables depends mainly on whether the user was
    # active on the signup day, so the model must rank held-out users at least
    # as well as that rule. sf0.1 gives enough held-out positives (~550) for
    # the comparison to be meaningful.
    t = Tables.load(spark, os.path.join(data_root, "sf0.1"))
    f = P.churn_features(t.users, t.events, AS_OF).cache()
    model = P.fit_churn_model(f.where(~_held_out()))
    scored = model.transform(f.where(_held_out())).select(
        "label", "events_d0", P.vector_to_array(F.col("probability"))[1].alias("p")
    )
    rule = scored.select("label", (F.col("events_d0") > 0).cast("double").alias("r"))
    model_auc, rule_auc = P.auc(scored, "label", "p"), P.auc(rule, "label", "r")
    assert model_auc > 0.52
    assert model_auc >= rule_auc - 0.005


def test_propensity_model_is_no_worse_than_its_best_rule(sf01):
    """First-day behaviour says little about later orders in these tables, so the model meets a simple rule."""
    f = P.propensity_features(sf01.users, sf01.events, sf01.orders, AS_OF).cache()
    model = P.fit_propensity_model(f.where(~_held_out()))
    scored = model.transform(f.where(_held_out())).select(
        "label", "events_d0", P.vector_to_array(F.col("probability"))[1].alias("p")
    )
    rule = scored.select("label", (F.col("events_d0") > 0).cast("double").alias("r"))
    assert P.auc(scored, "label", "p") >= P.auc(rule, "label", "r") - 0.005


def test_propensity_finds_a_planted_signal_and_ignores_day_0_orders(spark):
    # Made-up users: half put something in the cart on day 0 and buy on day 3; all of them also buy on day 0.
    signup = dt.datetime(2024, 1, 1, 9)
    users = spark.createDataFrame([(i, signup, "organic") for i in range(80)], "user_id long, created_at timestamp_ntz, acquisition_channel string")
    ev = [(i, i, signup, "add_to_cart" if i % 2 else "view_product") for i in range(80)]
    events = spark.createDataFrame(ev, "event_id long, user_id long, ts timestamp_ntz, event_name string")
    bought = [(i, i, signup, 10.0) for i in range(80)] + [(100 + i, i, signup + dt.timedelta(days=3), 10.0) for i in range(1, 80, 2)]
    orders = spark.createDataFrame(bought, "order_id long, user_id long, ts timestamp_ntz, amount double")
    got = P.purchase_propensity(users, events, orders, AS_OF)
    assert got.agg(F.sum("purchased_7d")).first()[0] == 40
    assert P.auc(got, "purchased_7d", "propensity") > 0.95


def test_some_users_are_predicted_active(sf01):
    c = P.churn_prediction_d7(sf01.users, sf01.events, AS_OF).where(F.col("active_d7").isNotNull())
    hits, predicted, active, n = c.agg(
        F.sum(F.col("predicted_active_d7") * F.col("active_d7")), F.sum("predicted_active_d7"), F.sum("active_d7"), F.count("*")
    ).first()
    assert 0 < predicted < n
    assert hits / predicted > active / n


def test_labels_only_where_the_outcome_is_over(sf01):
    c = P.churn_prediction_d7(sf01.users, sf01.events, AS_OF)
    late = c.where(F.col("signup_day") >= F.lit(dt.date(2024, 3, 24))).agg(F.count("active_d7")).first()[0]
    assert late == 0
    p = P.purchase_propensity(sf01.users, sf01.events, sf01.orders, AS_OF)
    assert p.where(F.col("signup_day") <= F.lit(dt.date(2024, 3, 24))).agg(F.count("purchased_7d")).first()[0] > 0
    assert p.where(F.col("signup_day") >= F.lit(dt.date(2024, 3, 25))).agg(F.count("purchased_7d")).first()[0] == 0
    assert p.where((F.col("propensity") < 0) | (F.col("propensity") > 1)).count() == 0


def test_features_count_each_event_once_and_use_calendar_days(spark):
    users = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, 23, 0), "Paid_Social "), (2, dt.datetime(2024, 1, 1, 9, 0), None)],
        "user_id long, created_at timestamp_ntz, acquisition_channel string",
    )
    ev = [
        (10, 1, dt.datetime(2024, 1, 1, 23, 30), "view_product"),
        (10, 1, dt.datetime(2024, 1, 1, 23, 30), "view_product"),  # redelivered copy
        (11, 1, dt.datetime(2024, 1, 2, 0, 10), "add_to_cart"),  # next calendar day: day 1
        (12, 1, dt.datetime(2024, 1, 8, 8, 0), "page_view"),  # day 7
        (13, 1, dt.datetime(2023, 12, 31, 8, 0), "page_view"),  # before signup
        (14, None, dt.datetime(2024, 1, 1, 8, 0), "page_view"),
    ]
    events = spark.createDataFrame(ev, "event_id long, user_id long, ts timestamp_ntz, event_name string")
    f = {r.user_id: r for r in P.churn_features(users, events, AS_OF).collect()}
    assert (f[1].events_d0, f[1].views_d0, f[1].events_d1, f[1].carts_d1, f[1].active_d7) == (1, 1, 1, 1, 1)
    assert f[1].channel == "Paid_Social " and f[2].channel is None
    assert (f[2].events_d0, f[2].active_d1, f[2].active_d7) == (0, 0, 0)


def test_channels_are_learnt_from_the_table_and_returned_as_stored(spark):
    # Made-up users: only those of one new channel buy on the day after signup.
    signup = dt.datetime(2024, 1, 1, 9)
    users = spark.createDataFrame(
        [(i, signup, ("spring_fair", "organic", None)[i % 3]) for i in range(90)],
        "user_id long, created_at timestamp_ntz, acquisition_channel string",
    )
    events = spark.createDataFrame([], "event_id long, user_id long, ts timestamp_ntz, event_name string")
    orders = users.where("acquisition_channel = 'spring_fair'").select(
        F.col("user_id").alias("order_id"),
        "user_id",
        F.lit(dt.datetime(2024, 1, 2, 9)).cast("timestamp_ntz").alias("ts"),
        F.lit(5).cast("decimal(10,2)").alias("amount"),
    )
    rows = P.purchase_propensity(users, events, orders, AS_OF).collect()
    assert {r.acquisition_channel for r in rows} == {"spring_fair", "organic", None}
    assert all((r.propensity > 0.5) == (r.acquisition_channel == "spring_fair") for r in rows)


def test_segments_separate_planted_groups(spark):
    # Made-up users: 40 heavy buyers and 40 single-visit browsers.
    users = spark.createDataFrame(
        [(i, dt.datetime(2024, 1, 1), "organic") for i in range(80)],
        "user_id long, created_at timestamp_ntz, acquisition_channel string",
    )
    ev, orders = [], []
    eid = 0
    for u in range(80):
        buyer = u < 40
        for d in range(6 if buyer else 1):
            for k, name in enumerate(["view_product", "add_to_cart", "purchase"] if buyer else ["page_view"]):
                eid += 1
                ev.append((eid, u, dt.datetime(2024, 1, 2 + d, 10, k), name))
            if buyer:
                orders.append((eid, u, dt.datetime(2024, 1, 2 + d, 10, 2), 40))
    events = spark.createDataFrame(ev, "event_id long, user_id long, ts timestamp_ntz, event_name string").select(
        "*", F.lit("web").alias("device"), F.lit("/home").alias("page"), F.col("ts").alias("received_at")
    )
    orders = spark.createDataFrame(orders, "order_id long, user_id long, ts timestamp_ntz, amount int").withColumn(
        "amount", F.col("amount").cast("decimal(10,2)")
    )
    seg = P.user_segments(users, events, orders, k=2)
    rows = seg.select("user_id", "segment").collect()
    assert len(rows) == 80
    by_group = {(r.user_id < 40, r.segment) for r in rows}
    assert len(by_group) == 2 and len({s for _, s in by_group}) == 2


def test_forecast_recovers_planted_trend_and_weekday_effect(spark):
    # Made-up orders: 2 + day index orders per day, three more on Saturdays, each 10.00.
    start = dt.date(2024, 1, 1)
    rows, oid = [], 0
    for i in range(70):
        day = start + dt.timedelta(days=i)
        n = 2 + i + (3 if day.weekday() == 5 else 0)
        for _ in range(n):
            oid += 1
            rows.append((oid, 1, dt.datetime.combine(day, dt.time(12)), 10))
    orders = spark.createDataFrame(rows, "order_id long, user_id long, ts timestamp_ntz, amount int").withColumn(
        "amount", F.col("amount").cast("decimal(10,2)")
    )
    as_of = dt.datetime.combine(start + dt.timedelta(days=70), dt.time(6))
    out = P.daily_revenue_forecast(orders, as_of).orderBy("day").collect()
    assert len(out) == 14 and out[0].day == start + dt.timedelta(days=70)
    for r in out:
        i = (r.day - start).days
        n = 2 + i + (3 if r.day.weekday() == 5 else 0)
        assert r.orders_forecast == pytest.approx(n, abs=0.06)
        assert float(r.revenue_forecast) == pytest.approx(10 * n, abs=0.02)


def test_history_fills_days_without_orders(spark):
    rows = [(1, 1, dt.datetime(2024, 1, 1, 9), 5), (1, 1, dt.datetime(2024, 1, 1, 9), 5), (2, 1, dt.datetime(2024, 1, 4, 9), 7)]
    orders = spark.createDataFrame(rows, "order_id long, user_id long, ts timestamp_ntz, amount int").withColumn(
        "amount", F.col("amount").cast("decimal(10,2)")
    )
    h = [(r.day.day, r.orders, float(r.revenue)) for r in P.daily_order_history(orders, AS_OF).orderBy("day").collect()]
    assert h == [(1, 1, 5.0), (2, 0, 0.0), (3, 0, 0.0), (4, 1, 7.0)]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_features_and_outcomes_match_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    t = Tables.load(spark, path)
    c = P.churn_features(t.users, t.events, AS_OF).select("user_id", "signup_day", "events_d0", "events_d1", "active_d7")
    p = P.propensity_features(t.users, t.events, t.orders, AS_OF).select("user_id", "signup_day", "purchased_7d")
    got = [tuple(r) for r in c.join(p, ["user_id", "signup_day"]).collect()]
    want = duck(path).execute(P.EARLY_ACTIVITY_SQL).fetchall()
    ok, why = same_rows(got, want)
    assert ok, why


def test_predictions_cover_every_user_on_odd_data(spark, data_root):
    t = Tables.load(spark, os.path.join(data_root, "odd"))
    signed = t.users.where(F.col("created_at").isNotNull()).select("user_id").distinct().count()
    assert P.churn_prediction_d7(t.users, t.events, AS_OF).select("user_id").distinct().count() == signed
    assert P.purchase_propensity(t.users, t.events, t.orders, AS_OF).select("user_id").distinct().count() == signed
    assert P.user_segments(t.users, t.events, t.orders).count() == t.users.count()
    assert P.daily_revenue_forecast(t.orders, AS_OF).count() == 14
