"""Growth of active users, first-day actions, revenue by product and its drivers on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from shoplens.operators import drivers, growth, products
from shoplens.sources import schemas
from tests.helpers import path_up

AS_OF = dt.datetime(2024, 3, 31, 12)


def events(spark, rows):
    """Events from (event_id, user_id, time, name, page)."""
    rows = [(i, u, dt.datetime.fromisoformat(t), n, "web", p, AS_OF) for i, u, t, n, p in rows]
    return spark.createDataFrame(rows, schemas.EVENTS)


def test_weeks_count_new_returning_and_lost_users(spark):
    # Mondays: 4, 11, 18 and 25 March. User 1 skips a week, user 2 leaves, nobody is active in the third week.
    seen = [(1, 1, "2024-03-04", "x", None), (2, 2, "2024-03-10 23:59:59", "x", None), (3, 2, "2024-03-11", None, None)]
    seen += [(4, 1, "2024-03-31 23:00", "x", None), (5, 3, "2024-03-25", "x", None), (6, 4, "2024-04-01", "x", None), (7, None, "2024-03-01", "x", None)]
    got = growth.growth_accounting(events(spark, seen + seen[:1]), AS_OF).orderBy("week").collect()
    assert [(r.week.day, *r[1:]) for r in got] == [
        (4, 2, 2, 0, 0, 0, None),
        (11, 1, 0, 1, 0, 1, Decimal(0)),
        (18, 0, 0, 0, 0, 1, Decimal(0)),
        (25, 2, 1, 0, 1, 0, None),
    ]
    assert growth.growth_accounting(events(spark, []), AS_OF).count() == 0


def test_first_day_actions_end_after_24_hours(spark):
    signup = dt.datetime(2024, 3, 1, 18)
    users = [(u, signup, "DE", "email") for u in (1, 2, 3, 4)] + [(5, dt.datetime(2024, 3, 25), "DE", "email"), (6, None, "DE", None)]
    seen = [(1, 1, "2024-03-01 18:00", "search", None), (2, 1, "2024-03-08 01:00", "x", None)]
    seen += [(3, 2, "2024-03-02 17:59:59", "search", None), (4, 2, "2024-03-02 18:00", "late", None), (5, 2, "2024-03-01 17:00", "early", None)]
    seen += [(6, 3, "2024-03-01 19:00", None, None), (7, 3, "2024-03-08", None, None), (8, 4, "2024-03-02 18:00", "search", None)]
    seen += [(9, 5, "2024-03-25", "search", None), (10, 6, "2024-03-25", "search", None)]
    got = growth.activation_actions(spark.createDataFrame(users, schemas.USERS), events(spark, seen), AS_OF).collect()
    assert [tuple(r) for r in got] == [("search", 2, 1, 1, 1, Decimal("0.5"), Decimal(1), Decimal("0.5"))]


def test_events_meet_their_signup_ungrouped(spark):
    # Groups of all events would fill the memory of the tasks that read them.
    users = spark.createDataFrame([(1, AS_OF, "DE", "email")], schemas.USERS)
    plan = growth.activation_actions(users, events(spark, [(1, 1, "2024-03-01", "x", None)]), AS_OF)._jdf.queryExecution().optimizedPlan()
    path = [text.split()[0] for text in path_up(plan.toString(), "RDD [event_id")]
    assert "Aggregate" not in path[: path.index("Join")]


def test_orders_are_credited_to_the_product_viewed_last(spark):
    view = "view_product"
    seen = [(1, 1, "2024-03-01 10:00", view, "/product/1"), (3, 1, "2024-03-01 11:00", view, "/product/2"), (2, 1, "2024-03-01 11:00", view, "/product/3")]
    seen += [(4, 2, "2024-03-01 12:00", view, "/product/1"), (5, 2, "2024-03-01 09:00", view, "/cart"), (6, None, "2024-03-01", view, "/product/9")]
    placed = [(1, 1, "2024-03-01 10:30", "5.00"), (2, 1, "2024-03-01 11:00", "-2.00"), (3, 1, "2024-03-02", None), (4, 2, "2024-03-01 10:00", "7.00")]
    rows = [(o, u, dt.datetime.fromisoformat(t), a and Decimal(a)) for o, u, t, a in placed]
    got = products.revenue_by_product(events(spark, seen + seen[:2]), spark.createDataFrame(rows + rows[:1], schemas.ORDERS)).collect()
    assert {tuple(r) for r in got} == {
        ("/product/1", 2, 1, 1, Decimal(5), Decimal("0.5")),
        ("/product/2", 1, 1, 2, Decimal(-2), Decimal(1)),
        ("/product/3", 1, 0, 0, Decimal(0), Decimal(0)),
        (None, 0, 1, 1, Decimal(7), None),
    }


def test_revenue_drivers_match_plain_fractions(spark):
    rng = random.Random(5)
    users = [(u, None, rng.choice(["DE", "FR", None]), rng.choice(["email", "organic", "fb", None])) for u in range(60)]

    def day() -> dt.datetime:
        return dt.datetime(2024, 1, 30) + dt.timedelta(days=rng.randrange(64))

    seen = [(i, rng.randrange(70), day().isoformat(), "x", None) for i in range(60)]
    placed = [(i, rng.randrange(70), day(), rng.choice([None, Decimal(rng.randrange(-500, 9_000)) / 100])) for i in range(50)]
    active, buyers, revenue = defaultdict(set), defaultdict(set), defaultdict(Fraction)
    group = {u: (channel, country) for u, _, country, channel in users}
    for u, t, paid in [(u, dt.datetime.fromisoformat(t), None) for _, u, t, *_ in seen] + [(u, t, a or 0) for _, u, t, a in placed]:
        age = (AS_OF.date() - t.date()).days
        if u in group and 1 <= age <= 56:
            key = group[u], int(age <= 28)
            active[key].add(u)
            if paid is not None:
                buyers[key].add(u)
                revenue[key] += Fraction(paid)

    def cents(x: Fraction) -> Decimal:
        return (Decimal(x.numerator) / Decimal(x.denominator)).quantize(Decimal("0.01"), ROUND_HALF_UP)

    want = set()
    for g in {g for g, _ in active}:
        (u0, b0, r0), (u1, b1, r1) = ((len(active[g, p]), len(buyers[g, p]), revenue[g, p]) for p in (0, 1))
        share = [Fraction(b, u) if u else None for b, u in ((b0, u0), (b1, u1))]
        spend = [r / b if b else None for r, b in ((r0, b0), (r1, b1))]
        (s0, s1), (m0, m1) = ([next((v for v in (x[i], x[1 - i]) if v is not None), Fraction(0)) for i in (0, 1)] for x in (share, spend))
        parts = ((u1 - u0) * s0 * m0, u1 * (s1 - s0) * m0, u1 * s1 * (m1 - m0))
        assert sum(parts) == r1 - r0
        want.add((*g, *map(cents, (r0, r1, *parts))))
    orders = spark.createDataFrame(placed + placed[:3], schemas.ORDERS)
    got = drivers.revenue_change_drivers(spark.createDataFrame(users, schemas.USERS), events(spark, seen), orders, AS_OF)
    assert {tuple(r) for r in got.collect()} == want
