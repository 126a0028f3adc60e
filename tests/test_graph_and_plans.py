"""Page-graph fixed points against dense linear algebra, and plan shapes."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators import pages, quality
from shoplens.operators import sessions as sess
from shoplens.sources import schemas
from shoplens.sources.tables import distinct_events, read_table
from tests.helpers import path_up


def test_page_rank_matches_dense_solution(spark):
    # A small made-up graph with a page without outgoing edges ("d").
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("c", "d", 3.0), ("b", "a", 1.0)]
    df = spark.createDataFrame(edges, "src string, dst string, w double")
    got = {r.page: r.rank for r in pages.page_rank(df).collect()}
    names = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    p = np.zeros((n, n))
    for s, d, w in edges:
        p[idx[s], idx[d]] += w
    rows = p.sum(axis=1)
    for i in range(n):
        p[i] = p[i] / rows[i] if rows[i] > 0 else 1.0 / n
    g = 0.85 * p + 0.15 / n
    vals, vecs = np.linalg.eig(g.T)
    v = np.real(vecs[:, np.argmin(np.abs(vals - 1))])
    v = v / v.sum()
    for name in names:
        assert got[name] == pytest.approx(v[idx[name]], rel=1e-4)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)


def test_reach_probability_matches_linear_solve(spark):
    # Made-up moves: per page, moves to others; the rest of its visits end the session.
    moves = [("a", "b", 3.0), ("b", "a", 2.0), ("b", "/checkout", 1.0), ("a", "c", 1.0), ("c", "c", 1.0), ("/checkout", "a", 1.0)]
    visits = [("a", 6.0), ("b", 4.0), ("c", 3.0), ("/checkout", 2.0), ("e", 1.0)]
    mdf = spark.createDataFrame(moves, "from_page string, to_page string, moves double")
    vdf = spark.createDataFrame(visits, "page string, out double")
    got = {r.page: r.h for r in pages.reach_probability(mdf, vdf, "/checkout").collect()}
    names = ["a", "b", "c", "e"]
    idx = {n: i for i, n in enumerate(names)}
    out = dict(visits)
    q = np.zeros((4, 4))
    r = np.zeros(4)
    for s, d, m in moves:
        if s == "/checkout":
            continue
        if d == "/checkout":
            r[idx[s]] += m / out[s]
        else:
            q[idx[s], idx[d]] += m / out[s]
    h = np.linalg.solve(np.eye(4) - q, r)
    for name in names:
        assert got[name] == pytest.approx(h[idx[name]], rel=1e-6, abs=1e-12)
    assert got["/checkout"] == 1.0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_are_removed_by_hash_aggregation(spark, data_root):
    plan = _plan(distinct_events(read_table(spark, os.path.join(data_root, "sf0.001"), "app_events")))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_orphans_are_found_without_dealing_the_log_by_user(spark):
    # A busy account, known or not, would fill one task.
    at = dt.datetime(2024, 1, 1)
    rows = [(i, u, at, "x", "ios", "/", at) for i, u in enumerate([1] * 20 + [2] * 5 + [None, None, 3])]
    events = spark.createDataFrame(rows + rows[-4:], schemas.EVENTS)
    found = quality.orphan_events(events, spark.createDataFrame([(1, at, "DE", None), (None, at, "DE", None)], schemas.USERS))
    assert sorted(r.event_id for r in found.collect()) == list(range(20, 28))
    moved = [text for text in path_up(_plan(found), "RDD[event_id") if "Exchange hash" in text or "BroadcastHashJoin" in text]
    assert "BroadcastHashJoin" in moved[0]


def test_report_counts_double_fired_groups_in_one_shuffle(spark):
    # Three ids in one group, two without a user, and a single event that is delivered twice.
    at = dt.datetime(2024, 1, 1)
    rows = [(i, u, at, n, "ios", "/", at) for i, u, n in [(1, 1, "x"), (2, 1, "x"), (3, 1, "x"), (4, None, None), (5, None, None), (6, 2, "x"), (6, 2, "x")]]
    events, orders = spark.createDataFrame(rows, schemas.EVENTS), spark.createDataFrame([], schemas.ORDERS)
    report = quality.quality_check_report(spark.createDataFrame([(1, at, "DE", None), (2, at, "DE", None)], schemas.USERS), events, orders, at)
    found = report.where("check_name = 'duplicate_events'")
    assert [r.violations for r in found.collect()] == [2]
    assert sum("Exchange hash" in text for text in path_up(_plan(found), "RDD[event_id")) == 1


def test_sessions_are_built_without_page_names(spark):
    at = dt.datetime(2024, 1, 1)
    plan = sess.session_conversion(spark.createDataFrame([(1, 1, at, "x", "ios", "/", at)], schemas.EVENTS))._jdf.queryExecution().optimizedPlan()
    assert not [text for text in path_up(plan.toString(), "RDD [event_id")[1:] if "page#" in text]


def test_unsettled_iteration_is_an_error(spark):
    df = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 2.0)], "src string, dst string, w double")
    with pytest.raises(RuntimeError):
        pages.page_rank(df, max_iter=4)


def test_page_rank_settles_in_few_steps(spark):
    # A made-up ring with one shortcut; plain iteration takes over sixty steps.
    df = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 2.0)], "src string, dst string, w double")
    got = {r.page: r.rank for r in pages.page_rank(df, max_iter=30).collect()}
    p = np.array([[0, 1 / 3, 2 / 3], [0, 0, 1], [1, 0, 0]])
    want = np.linalg.solve(np.eye(3) - 0.85 * p.T, np.full(3, 0.05))
    assert [got[name] for name in "abc"] == pytest.approx(list(want), rel=1e-4)


def test_reach_settles_in_few_steps_from_events(spark):
    # Made-up visits: two pages alternate for long before some reach the checkout. Event 3 is
    # delivered twice, user 2 pauses for too long, and moves cross half hours.
    at = dt.datetime(2024, 1, 1, 10, 0)
    path = ["/a", "/b"] * 20
    seen = [(i, 1, at + dt.timedelta(minutes=7 * i), p) for i, p in enumerate([*path, "/checkout"])]
    seen += [seen[3], (100, 2, at, "/b"), (101, 2, at + dt.timedelta(minutes=31), "/checkout")]
    rows = [(e, u, ts, "page_view", "ios", p, ts) for e, u, ts, p in seen]
    got = {r.page: r.p_reach_checkout for r in pages.checkout_reach_probability(spark.createDataFrame(rows, schemas.EVENTS), max_iter=40).collect()}
    # From /b (21 visits): 19 moves to /a, one to the checkout, one end. From /a always to /b.
    assert got == {"/a": pytest.approx(1 / 2, rel=1e-6), "/b": pytest.approx(1 / 2, rel=1e-6), "/checkout": 1.0}
