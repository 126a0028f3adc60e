"""Approximate queries stay within their stated error of the exact answer."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from shoplens.operators import activity
from shoplens.operators import sessions as sess
from shoplens.sources.tables import distinct_orders, read_table


def _within_rank(values: list[float], q: float, v: float) -> bool:
    xs = sorted(values)
    n = len(xs)
    lo = min(max(math.floor((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return xs[lo - 1] <= v <= xs[hi - 1]


def test_approx_quantiles_within_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    events, users, orders = (read_table(spark, folder, t) for t in ("app_events", "app_users", "app_orders"))
    s = sess.sessions(events)
    got = activity.approx_session_duration_quantiles(s, users).collect()
    joined = s.join(users.select("user_id", "acquisition_channel"), "user_id")
    for r in got:
        cond = F.col("acquisition_channel").isNull() if r.acquisition_channel is None else F.col("acquisition_channel") == r.acquisition_channel
        durs = [float(x[0]) for x in joined.where(cond).select("session_duration_seconds").collect()]
        assert r.sessions == len(durs)
        for q, v in ((0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)):
            assert _within_rank(durs, q, v)
    amounts = distinct_orders(orders).where("amount is not null").join(users, "user_id")
    for r in activity.approx_order_amount_quantiles(orders, users).collect():
        cond = F.col("acquisition_channel").isNull() if r.acquisition_channel is None else F.col("acquisition_channel") == r.acquisition_channel
        vals = [float(x[0]) for x in amounts.where(cond).select("amount").collect()]
        assert r.orders == len(vals)
        for q, v in ((0.5, r.p50_amount), (0.9, r.p90_amount), (0.99, r.p99_amount)):
            assert _within_rank(vals, q, v)
