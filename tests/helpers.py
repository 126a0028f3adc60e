"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("app_users", "app_events", "app_orders", "event_batch", "signup_batch", "order_feed")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("v", v)


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality of rows; numbers equal within ``rel``."""
    na = sorted((tuple(_norm(v) for v in r) for r in a), key=_sort_key)
    nb = sorted((tuple(_norm(v) for v in r) for r in b), key=_sort_key)
    if len(na) != len(nb):
        return False, f"{len(na)} rows vs {len(nb)}"
    for x, y in zip(na, nb):
        for u, w in zip(x, y):
            if u[0] == "n" and w[0] == "n":
                if not math.isclose(u[1], w[1], rel_tol=rel, abs_tol=1e-12):
                    return False, f"{x} != {y}"
            elif u != w:
                return False, f"{x} != {y}"
    return True, ""


def path_up(plan: str, leaf: str) -> list[str]:
    """The operators from the first line of a plan that holds ``leaf`` up to the root."""
    texts = [line.lstrip(" :+-") for line in plan.splitlines()]
    depth = [len(line) - len(text) for line, text in zip(plan.splitlines(), texts)]
    at = next(i for i, text in enumerate(texts) if leaf in text)
    path = [texts[at]]
    for i in range(at - 1, -1, -1):
        if depth[i] < depth[at]:
            at = i
            path.append(texts[i])
    return path
