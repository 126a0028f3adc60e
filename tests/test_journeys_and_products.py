"""Journeys to orders, open carts, products viewed together, searches and the purchase curve on hand-worked rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from shoplens.operators import journeys, products, revenue
from shoplens.sources import schemas

DAY = dt.datetime(2024, 3, 1)


def at(text: str) -> dt.datetime:
    """A time on the first day, or on a later one as in '2+10:30'."""
    days, _, clock = text.rpartition("+")
    return dt.datetime.combine(DAY + dt.timedelta(int(days or 0)), dt.time.fromisoformat(clock))


def events(spark, rows):
    """Events from (event_id, user_id, time, name, page)."""
    return spark.createDataFrame([(i, u, at(t), n, "web", p, at(t)) for i, u, t, n, p in rows], schemas.EVENTS)


def orders(spark, rows):
    return spark.createDataFrame([(o, u, at(t), Decimal("5.00")) for o, u, t in rows], schemas.ORDERS)


@pytest.mark.parametrize("block", [200, 4])
def test_products_viewed_together_match_all_pairs(spark, block):
    # User 0 views all 30 products; the others overlap in a few.
    views = {0: range(30), 1: range(0, 12, 2), 2: range(3, 9), 3: [5], 4: range(0, 30, 7)}
    rows = [(u * 100 + p, u, "10:00", "view_product", f"/product/{p}") for u, ps in views.items() for p in ps]
    rows += [rows[0], (900, None, "10:00", "view_product", "/product/1"), (901, 1, "10:00", "page_view", "/product/9"), (902, 1, "10:00", "view_product", "/cart")]
    viewers = defaultdict(set)
    for u, ps in views.items():
        for p in ps:
            viewers[f"/product/{p}"].add(u)
    want = set()
    for a in viewers:
        shared = sorted((-len(viewers[a] & viewers[b]), b) for b in viewers if b != a and viewers[a] & viewers[b])
        want |= {(a, b, i + 1, -n) for i, (n, b) in enumerate(shared[:10])}
    got = products.also_viewed_products(events(spark, rows), block=block).collect()
    assert {(r.page, r.also_viewed, r.rank, r.shared_viewers) for r in got} == want and len(got) == len(want)


def test_order_journeys(spark):
    seen = events(spark, [
        (1, 1, "09:00", "page_view", "/home"),
        (2, 1, "09:10", "view_product", "/product/1"),
        (3, 1, "09:10", "view_product", None),
        (4, 1, "09:10", "purchase", "/checkout"),  # at the order's own time
        (5, 1, "09:11", "view_product", "/product/2"),  # same half hour, next order
        (6, 1, "2+12:00", "page_view", "/late"),
        (7, 1, "3+00:00", "page_view", "/after"),  # after the last order
        (4, 1, "09:10", "purchase", "/checkout"),
    ])
    placed = orders(spark, [(10, 1, "09:10"), (11, 1, "09:10"), (12, 1, "2+12:00"), (13, 1, "2+12:01"), (14, 9, "09:00"), (12, 1, "2+12:00")])
    got = {r.order_id: tuple(r)[3:] for r in journeys.order_journeys(placed, seen).collect()}
    first = (4, 2, 1, at("09:00"), "/home", Decimal("600.000000"))
    assert got == {
        10: first,
        11: first,
        12: (2, 1, 2, at("09:11"), "/product/2", Decimal("182940.000000")),
        13: (0, 0, 0, None, None, None),
        14: (0, 0, 0, None, None, None),
    }


def test_journeys_of_a_heavy_buyer(spark):
    # One event a minute for two days and an order every seven minutes.
    seen = events(spark, [(i, 1, f"{i // 1440}+{i // 60 % 24:02}:{i % 60:02}", "view_product", "/product/1") for i in range(2_880)])
    placed = orders(spark, [(i, 1, f"{i // 1440}+{i // 60 % 24:02}:{i % 60:02}") for i in range(6, 2_880, 7)])
    got = journeys.order_journeys(placed, seen).select("events", "product_views", "sessions", "journey_seconds").distinct().collect()
    assert [tuple(r) for r in got] == [(7, 7, 1, Decimal("360.000000"))]


def test_open_carts(spark):
    users = spark.createDataFrame([(u, DAY, "DE", None) for u in (1, 2, 3, 4, 5)], schemas.USERS)
    seen = events(spark, [
        (1, 1, "09:00", "view_product", "/product/1"),
        (2, 1, "09:05", "purchase", None),
        (3, 1, "09:05", "add_to_cart", "/cart"),  # no later than the purchase
        (4, 1, "09:06", "add_to_cart", "/cart"),
        (5, 1, "09:07", "add_to_cart", "/cart"),
        (5, 1, "09:07", "add_to_cart", "/cart"),
        (6, 2, "09:00", "add_to_cart", "/cart"),  # an order follows
        (7, 3, "09:00", "view_product", "/product/1"),
        (8, 3, "09:00", "view_product", None),  # the later view of two at one time
        (9, 3, "09:01", "add_to_cart", "/cart"),
        (10, 4, "11:30", "add_to_cart", "/cart"),  # exactly 30 minutes ago: not over yet
        (11, 5, "11:00", "add_to_cart", "/cart"),
        (12, 5, "12:01", "purchase", "/cart"),  # after the as-of time
        (13, 9, "09:00", "add_to_cart", "/cart"),  # an unknown user
    ])
    placed = orders(spark, [(1, 2, "09:00"), (2, 3, "12:30")])
    got = {tuple(r) for r in journeys.open_carts(users, seen, placed, at("12:00")).collect()}
    assert got == {
        (1, at("09:06"), 2, at("09:07"), "/product/1"),
        (3, at("09:01"), 1, at("09:01"), None),
        (5, at("11:00"), 1, at("11:00"), None),
    }


def test_searches_look_ahead_over_half_hours(spark):
    seen = events(spark, [
        (1, 1, "09:05", "search", "/search?q=Red++Shoes&page=2"),
        (2, 1, "09:29", "search", "/search?q=+red%20shoes"),
        (3, 1, "09:50", "view_product", "/product/1"),  # another half hour, same session
        (4, 1, "10:15", "search", "/search?q=red shoes"),
        (5, 1, "10:15", "purchase", "/checkout"),  # equal time, later id
        (6, 1, "12:00", "view_product", "/product/1"),  # another session
        (7, 2, "09:00", "page_view", "/search?q=RED+shoes+"),
        (8, 2, "09:01", "search", "/search?q=+&x=1"),
        (9, 2, "08:59", "view_product", "/product/1"),  # before the search
    ])
    got = {r.term: tuple(r)[1:5] for r in products.search_term_performance(seen).collect()}
    assert got == {"red shoes": (3, 2, 1, 2), "red%20shoes": (1, 1, 1, 1)}


def test_purchase_curve_allows_for_recent_signups(spark):
    # Four users followed for 3, 3, 1 and 0 days; two of them order, on days 1 and 3.
    users = [(1, at("12:00"), "DE", "email"), (2, at("12:00"), "DE", "email"), (3, at("2+12:00"), "DE", "email"), (4, at("3+11:00"), "DE", "email")]
    users += [(5, at("3+12:00"), "DE", None), (6, at("3+12:01"), "DE", None), (7, None, "DE", None)]
    placed = orders(spark, [(1, 1, "1+12:00"), (2, 1, "2+12:00"), (3, 2, "3+12:00"), (4, 3, "1+00:00"), (5, 5, "3+12:00"), (6, 4, "3+12:01")])
    got = revenue.purchase_curve_by_channel(spark.createDataFrame(users, schemas.USERS), placed, at("3+12:00")).collect()
    assert {(r.acquisition_channel, r.day): (r.at_risk, r.bought, round(r.bought_by, 9)) for r in got} == {
        ("email", 0): (4, 0, 0.0),
        ("email", 1): (3, 1, round(1 / 3, 9)),
        ("email", 2): (1, 0, round(1 / 3, 9)),
        ("email", 3): (1, 1, 1.0),
        (None, 0): (1, 1, 1.0),
    }
