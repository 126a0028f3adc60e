"""Active users over calendar windows, anomaly flags and cheap estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import day_of, ratio, resolve_as_of
from shoplens.operators.retention import active_days


def rolling_active_users(events: DataFrame, as_of=None, windows: tuple[int, int] = (7, 28)) -> DataFrame:
    """dau, wau (7 dates) and mau (28 dates) for every date, with dau / mau.

    A distinct count over a sliding set of dates is formed without copying
    each (user, date) pair into every window it covers. For each pair the user
    stays active until ``K - 1`` dates later or until their next active date,
    whichever comes first; those spans never overlap within a user, so the
    active users of a date are a running sum of +1 / -1 span edges. The
    per-user window holds one row per active date, bounded by the calendar.
    """
    last = F.to_date(resolve_as_of(as_of))
    pairs = active_days(events).where(F.col("active_day") <= last)
    w = Window.partitionBy("user_id").orderBy("active_day")
    nxt = F.lead("active_day").over(w)
    spans = pairs.select("active_day", nxt.alias("next_day"))
    edges = []
    for k, name in zip(windows, ("wau", "mau")):
        end = F.least(
            F.date_add("active_day", k - 1), F.coalesce(F.date_sub("next_day", 1), F.date_add("active_day", k - 1))
        )
        edges.append(spans.select(F.col("active_day").alias("day"), F.lit(name).alias("m"), F.lit(1).alias("d")))
        edges.append(spans.select(F.date_add(end, 1).alias("day"), F.lit(name).alias("m"), F.lit(-1).alias("d")))
    edges.append(spans.select(F.col("active_day").alias("day"), F.lit("dau").alias("m"), F.lit(1).alias("d")))
    delta = edges[0]
    for e in edges[1:]:
        delta = delta.unionByName(e)
    per_day = delta.groupBy("day").agg(
        *[F.sum(F.when(F.col("m") == m, F.col("d")).otherwise(0)).alias(f"_{m}") for m in ("dau", "wau", "mau")]
    )
    first = pairs.agg(F.min("active_day").alias("first")).where(F.col("first").isNotNull())
    cal = first.select(F.explode(F.sequence(F.col("first"), last)).alias("day"))
    j = cal.join(per_day, "day", "left")
    # One row per date: the running window is bounded by the calendar length.
    run = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = j.select(
        "day",
        F.coalesce("_dau", F.lit(0)).cast("bigint").alias("dau"),
        F.sum(F.coalesce("_wau", F.lit(0))).over(run).cast("bigint").alias("wau"),
        F.sum(F.coalesce("_mau", F.lit(0))).over(run).cast("bigint").alias("mau"),
    )
    return out.select("day", "dau", "wau", "mau", ratio("dau", "mau").alias("stickiness"))


def dau_anomaly_days(rolling: DataFrame, lookback: int = 28, threshold: float = 3.0) -> DataFrame:
    """Dates whose dau is more than ``threshold`` population standard deviations
    from the mean of the ``lookback`` previous dates (all of which must exist)."""
    w = Window.orderBy("day").rowsBetween(-lookback, -1)
    idx = F.row_number().over(Window.orderBy("day"))
    b = rolling.select(
        "day",
        "dau",
        idx.alias("_i"),
        F.avg(F.col("dau").cast("double")).over(w).alias("baseline_mean"),
        F.stddev_pop(F.col("dau").cast("double")).over(w).alias("baseline_sd"),
    )
    z = (F.col("dau") - F.col("baseline_mean")) / F.col("baseline_sd")
    return (
        b.where((F.col("_i") > lookback) & (F.col("baseline_sd") > 0))
        .select("day", "dau", "baseline_mean", "baseline_sd", z.alias("z"))
        .where(F.abs(F.col("z")) > threshold)
    )


def approx_daily_active_users(events: DataFrame, log2_size: int = 14) -> DataFrame:
    """Estimate of daily distinct users from sketches that merge map-side.

    Small days are counted almost exactly. With 2^14 cells the standard
    error of large days is under 1%.
    """
    return events.groupBy(day_of("ts").alias("day")).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(log2_size))), F.lit(0))
        .cast("double")
        .alias("dau_estimate")
    )


def _quantiles(df: DataFrame, key: str, value: str, count_name: str, names: list[str], accuracy: int) -> DataFrame:
    qs = [0.5, 0.9, 0.99]
    g = df.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name),
        F.percentile_approx(F.col(value).cast("double"), qs, accuracy).alias("_q"),
    )
    return g.select(key, count_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_session_duration_quantiles(sessions_df: DataFrame, users: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50/p90/p99 session duration per channel (rank error 1 / accuracy)."""
    j = sessions_df.select("user_id", "session_duration_seconds").join(
        users.select("user_id", "acquisition_channel"), "user_id"
    )
    return _quantiles(
        j, "acquisition_channel", "session_duration_seconds", "sessions", ["p50_seconds", "p90_seconds", "p99_seconds"], accuracy
    )


def approx_order_amount_quantiles(orders: DataFrame, users: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50/p90/p99 order amount per channel, negatives included."""
    from shoplens.sources.tables import distinct_orders

    o = distinct_orders(orders.where(F.col("amount").isNotNull()).select("order_id", "user_id", "amount"))
    j = o.join(users.select("user_id", "acquisition_channel"), "user_id")
    return _quantiles(j, "acquisition_channel", "amount", "orders", ["p50_amount", "p90_amount", "p99_amount"], accuracy)


ROLLING_ACTIVE_USERS_SQL = """
WITH p AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS d FROM app_events
           WHERE user_id IS NOT NULL AND CAST(ts AS DATE) <= DATE '2024-03-31'),
cal AS (SELECT CAST(x AS DATE) AS day FROM range((SELECT MIN(d) FROM p), DATE '2024-04-01', INTERVAL 1 DAY) t(x)),
g AS (SELECT cal.day,
             COUNT(DISTINCT CASE WHEN p.d = cal.day THEN p.user_id END) AS dau,
             COUNT(DISTINCT CASE WHEN p.d > cal.day - 7 THEN p.user_id END) AS wau,
             COUNT(DISTINCT p.user_id) AS mau
      FROM cal LEFT JOIN p ON p.d <= cal.day AND p.d > cal.day - 28 GROUP BY 1)
SELECT day, dau, wau, mau,
       CAST(CAST(((2 * CAST(dau AS HUGEINT) * 10000 + NULLIF(mau, 0)) // (2 * NULLIF(mau, 0))) AS DOUBLE) / 10000
            AS DECIMAL(25,4)) AS stickiness
FROM g
"""

DAU_ANOMALY_DAYS_SQL = f"""
WITH r AS ({ROLLING_ACTIVE_USERS_SQL}),
b AS (SELECT day, dau, row_number() OVER (ORDER BY day) AS i,
             AVG(CAST(dau AS DOUBLE)) OVER w AS baseline_mean, stddev_pop(CAST(dau AS DOUBLE)) OVER w AS baseline_sd
      FROM r WINDOW w AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT day, dau, baseline_mean, baseline_sd, (dau - baseline_mean) / baseline_sd AS z
FROM b WHERE i > 28 AND baseline_sd > 0 AND abs((dau - baseline_mean) / baseline_sd) > 3
"""
