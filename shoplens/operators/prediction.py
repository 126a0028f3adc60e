"""Behavioural segments, early-life predictions and a daily revenue forecast.

Every model here is fit by a Spark ML estimator on a feature table built with
grouped DataFrame operations, one row per user (or per day for the forecast).
The event log is never handed to a model: it is first reduced to one row per
(user, day), which also collapses the heavy accounts that hold a large share
of all events, and only then joined to the users.

* ``user_segments``: k-means over scaled, log-damped per-user behaviour.
* ``purchase_propensity``: logistic regression of "ordered within 7 days of
  signup" on signup-day behaviour and channel.
* ``churn_prediction_d7``: logistic regression of "active on day 7 after
  signup" on day-0 and day-1 activity and channel.
* ``daily_revenue_forecast``: linear trend plus day-of-week effects, fit on
  the complete days before the cut time, projected over the next 14 days.

Days are calendar days, as in the retention reports: day N of a user is the
date ``signup date + N``. Models are trained only on users whose outcome is
already observable at the cut time, and score every user with a signup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import MONEY_TYPE, day_of, resolve_as_of
from shoplens.operators import sessions as sess
from shoplens.sources.tables import distinct_orders

VIEW, CART, BUY = "view_product", "add_to_cart", "purchase"

SEED = 17


def user_days(events: DataFrame) -> DataFrame:
    """One row per (user_id, day): events and funnel-step events that day.

    Redelivered copies are equal in every column, so a ``distinct`` over the
    four columns used removes them as a hash aggregate that combines
    map-side; the counts then combine map-side per (user, day), so a heavy
    account reaches the shuffle as one row per active day.
    """
    e = events.where(F.col("user_id").isNotNull()).select("event_id", "user_id", "ts", "event_name").distinct()

    def n(name: str) -> Column:
        return F.sum((F.col("event_name") == F.lit(name)).cast("int")).cast("bigint")

    return e.groupBy("user_id", day_of("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), n(VIEW).alias("views"), n(CART).alias("carts"), n(BUY).alias("purchases")
    )


def _signups(users: DataFrame) -> DataFrame:
    # Distinct, so a repeated user row neither repeats the user nor doubles
    # the counts joined to it.
    return (
        users.where(F.col("created_at").isNotNull())
        .select("user_id", day_of("created_at").alias("signup_day"), F.col("acquisition_channel").alias("channel"))
        .distinct()
    )


def _by_offset(users: DataFrame, events: DataFrame, offsets: tuple[int, ...]) -> DataFrame:
    """Per signed-up user: each (user, day) count at each day offset, 0 when absent."""
    s = _signups(users)
    keys = ["user_id", "signup_day"]
    ud = user_days(events).join(s.select(*keys).distinct(), "user_id")
    ud = ud.withColumn("offset", F.date_diff("day", "signup_day")).where(F.col("offset").isin(list(offsets)))
    aggs = []
    for k in offsets:
        for m in ("events", "views", "carts", "purchases"):
            aggs.append(F.sum(F.when(F.col("offset") == k, F.col(m))).alias(f"{m}_d{k}"))
    per_user = ud.groupBy(*keys).agg(*aggs)
    out = s.join(per_user, keys, "left")
    return out.fillna(0, subset=[f"{m}_d{k}" for k in offsets for m in ("events", "views", "carts", "purchases")])


def _logistic(features: list[str]) -> Pipeline:
    # Channels are learnt from the training rows; a missing or unseen one is a category of its own.
    return Pipeline(
        stages=[
            StringIndexer(inputCol="channel", outputCol="channel_index", handleInvalid="keep"),
            OneHotEncoder(inputCol="channel_index", outputCol="channel_vector", dropLast=False),
            VectorAssembler(inputCols=features, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
        ]
    )


def _log_counts(cols: list[str]) -> list[Column]:
    return [F.log1p(F.col(c).cast("double")).alias(f"x_{c}") for c in cols]


# ---------------------------------------------------------------------------
# Day-7 activity after signup


CHURN_COUNTS = ["events_d0", "views_d0", "carts_d0", "purchases_d0", "events_d1", "views_d1", "carts_d1", "purchases_d1"]


def churn_features(users: DataFrame, events: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Day-0 and day-1 activity, channel, and ``active_d7`` where day 7 is over at ``as_of``.

    ``label`` is ``active_d7`` as a double for the users whose day 7 is
    complete, NULL for the others.
    """
    as_of_day = F.to_date(resolve_as_of(as_of))
    f = _by_offset(users, events, (0, 1, 7))
    known = F.date_add("signup_day", 7) < as_of_day
    active_d7 = F.when(known, (F.col("events_d7") > 0).cast("int"))
    return f.select(
        "user_id",
        "signup_day",
        "channel",
        *CHURN_COUNTS,
        (F.col("events_d1") > 0).cast("int").alias("active_d1"),
        active_d7.alias("active_d7"),
        active_d7.cast("double").alias("label"),
        *_log_counts(CHURN_COUNTS),
    )


def _model_inputs(counts: list[str], extra: list[str] = ()) -> list[str]:
    return [f"x_{c}" for c in counts] + list(extra) + ["channel_vector"]


def fit_churn_model(features: DataFrame) -> PipelineModel:
    """Logistic regression of day-7 activity, fit on the rows with a known label."""
    train = features.where(F.col("label").isNotNull())
    return _logistic(_model_inputs(CHURN_COUNTS, ["active_d1"])).fit(train)


def churn_prediction_d7(users: DataFrame, events: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Per signed-up user: the chance of activity on day 7 and whether it happened.

    ``p_active_d7`` comes from a model fit on every user whose day 7 is over;
    ``active_d7`` is that outcome, NULL while day 7 is still to come.
    """
    f = churn_features(users, events, as_of).checkpoint()
    model = fit_churn_model(f)
    scored = model.transform(f)
    p = F.round(vector_to_array(F.col("probability"))[1], 6)
    scored = scored.withColumn("_p", p)
    # Few users return, so hardly any chance exceeds one half. As many past users
    # are predicted active as were.
    known = scored.where(F.col("active_d7").isNotNull())
    share = known.agg(F.avg("active_d7")).first()[0] or 0.0
    cut = known.agg(F.percentile_approx("_p", F.lit(1.0 - share), F.lit(10_000))).first()[0]
    return scored.select(
        "user_id",
        "signup_day",
        F.col("channel").alias("acquisition_channel"),
        "events_d0",
        "events_d1",
        "active_d1",
        "active_d7",
        F.col("_p").alias("p_active_d7"),
        (F.col("_p") >= F.lit(cut)).cast("int").alias("predicted_active_d7"),
    )


# ---------------------------------------------------------------------------
# Purchase within 7 days of signup

PURCHASE_WINDOW_DAYS = 7
PROPENSITY_COUNTS = ["events_d0", "views_d0", "carts_d0", "purchases_d0"]


def propensity_features(
    users: DataFrame, events: DataFrame, orders: DataFrame, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """Signup-day behaviour and channel, and ``purchased_7d`` where the window is over.

    A purchase is an order with a positive amount dated on days 1 to 6 after
    signup, so the features of day 0 do not contain it; copies of an order count once.
    """
    as_of_day = F.to_date(resolve_as_of(as_of))
    f = _by_offset(users, events, (0,))
    s = _signups(users).select("user_id", "signup_day").distinct()
    o = (
        distinct_orders(orders)
        .where(F.col("user_id").isNotNull() & (F.col("amount") > 0))
        .select("user_id", day_of("ts").alias("day"))
        .distinct()
        .join(s, "user_id")
        .where(F.date_diff("day", "signup_day").between(1, PURCHASE_WINDOW_DAYS - 1))
        .select("user_id", "signup_day", F.lit(1).alias("_bought"))
        .distinct()
    )
    f = f.join(o, ["user_id", "signup_day"], "left")
    known = F.date_add("signup_day", PURCHASE_WINDOW_DAYS - 1) < as_of_day
    bought = F.when(known, F.coalesce(F.col("_bought"), F.lit(0)))
    return f.select(
        "user_id",
        "signup_day",
        "channel",
        *PROPENSITY_COUNTS,
        bought.alias("purchased_7d"),
        bought.cast("double").alias("label"),
        *_log_counts(PROPENSITY_COUNTS),
    )


def fit_propensity_model(features: DataFrame) -> PipelineModel:
    """Logistic regression of a purchase within 7 days, fit on rows with a known label."""
    train = features.where(F.col("label").isNotNull())
    return _logistic(_model_inputs(PROPENSITY_COUNTS)).fit(train)


def purchase_propensity(
    users: DataFrame, events: DataFrame, orders: DataFrame, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """Per signed-up user: the chance of a purchase within 7 days of signup.

    The model is fit on every user whose 7-day window is over; ``purchased_7d``
    is the observed outcome, NULL while the window is open.
    """
    f = propensity_features(users, events, orders, as_of).checkpoint()
    model = fit_propensity_model(f)
    p = F.round(vector_to_array(F.col("probability"))[1], 6)
    return model.transform(f).select(
        "user_id",
        "signup_day",
        F.col("channel").alias("acquisition_channel"),
        *PROPENSITY_COUNTS,
        "purchased_7d",
        p.alias("propensity"),
    )


def auc(scored: DataFrame, label: str, score: str) -> float:
    """Area under the ROC curve of ``score`` against a 0/1 ``label`` (NULL labels skipped)."""
    df = scored.where(F.col(label).isNotNull()).select(
        F.col(label).cast("double").alias("label"), F.col(score).cast("double").alias("rawPrediction")
    )
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(df)


# ---------------------------------------------------------------------------
# Behavioural segments

SEGMENT_COUNTS = ["sessions", "avg_session_seconds", "events", "active_days", "orders", "revenue"]
SEGMENT_FLAGS = ["viewed", "added", "purchased"]


def segment_features(users: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per user of ``users``: sessions, activity, funnel steps reached and orders.

    Users without events or orders have zeros. Revenue sums positive amounts.
    """
    st = sess.user_session_stats(sess.sessions(events))
    ud = user_days(events).groupBy("user_id").agg(
        F.sum("events").alias("events"),
        F.count(F.lit(1)).alias("active_days"),
        F.max((F.col("views") > 0).cast("int")).alias("viewed"),
        F.max((F.col("carts") > 0).cast("int")).alias("added"),
        F.max((F.col("purchases") > 0).cast("int")).alias("purchased"),
    )
    o = (
        distinct_orders(orders)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0)).cast(MONEY_TYPE).alias("revenue"),
        )
    )
    u = users.select("user_id", "acquisition_channel")
    j = u.join(st, "user_id", "left").join(ud, "user_id", "left").join(o, "user_id", "left")
    return j.fillna(0, subset=SEGMENT_COUNTS + SEGMENT_FLAGS)


def fit_segments(features: DataFrame, k: int = 5, seed: int = SEED) -> PipelineModel:
    """k-means over standardised log-damped counts and the three funnel flags."""
    x = [f"x_{c}" for c in SEGMENT_COUNTS] + [f"x_{c}" for c in SEGMENT_FLAGS]
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=x, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=50),
        ]
    ).fit(features)


def _segment_inputs(features: DataFrame) -> DataFrame:
    return features.select(
        "*",
        *[F.log1p(F.col(c).cast("double")).alias(f"x_{c}") for c in SEGMENT_COUNTS],
        *[F.col(c).cast("double").alias(f"x_{c}") for c in SEGMENT_FLAGS],
    )


def user_segments(users: DataFrame, events: DataFrame, orders: DataFrame, k: int = 5, seed: int = SEED) -> DataFrame:
    """Every user with a behavioural segment number in [0, k) and the features behind it.

    Segment numbers are arbitrary labels; the features let a reader name them
    (for example, buyers, browsers who never add to cart, dormant sign-ups).
    """
    f = _segment_inputs(segment_features(users, events, orders)).checkpoint()
    model = fit_segments(f, k, seed)
    return model.transform(f).select("user_id", "acquisition_channel", "segment", *SEGMENT_COUNTS, *SEGMENT_FLAGS)


# ---------------------------------------------------------------------------
# Daily orders and revenue forecast

FORECAST_DAYS = 14


def daily_order_history(orders: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Orders and revenue per complete day before ``as_of``; days without orders are 0.

    Copies of an order count once. The calendar runs from the first to the
    last order day and is generated from those two dates, so it has one row
    per day however many orders there are.
    """
    as_of_day = F.to_date(resolve_as_of(as_of))
    d = (
        distinct_orders(orders)
        .withColumn("day", day_of("ts"))
        .where(F.col("day") < as_of_day)
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue"))
    )
    span = d.agg(F.min("day").alias("a"), F.max("day").alias("b"))
    cal = span.select(F.explode(F.sequence("a", "b")).alias("day"))
    return cal.join(d, "day", "left").select(
        "day",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_TYPE).alias("revenue"),
    )


def _calendar_features(df: DataFrame) -> DataFrame:
    # Trend in days since 1970-01-01 (the intercept absorbs the offset), plus
    # Monday..Saturday indicators (Sunday is the base level).
    dow = F.dayofweek("day")
    return df.select(
        "*",
        F.unix_date("day").cast("double").alias("t"),
        *[(dow == F.lit(i)).cast("double").alias(f"dow_{i}") for i in range(2, 8)],
    )


def daily_revenue_forecast(
    orders: DataFrame, as_of: dt.datetime | str | None = None, days: int = FORECAST_DAYS
) -> DataFrame:
    """Orders and revenue for each of the ``days`` days from the day of ``as_of``.

    Two linear regressions, each with a trend and day-of-week effects, are fit
    on the complete days of history. ``revenue_low`` and ``revenue_high`` are
    the forecast minus and plus 1.96 residual standard deviations; forecasts
    below zero are shown as zero.
    """
    as_of_day = F.to_date(resolve_as_of(as_of))
    hist = daily_order_history(orders, as_of).checkpoint()
    x = ["t"] + [f"dow_{i}" for i in range(2, 8)]
    train = _calendar_features(hist).select(
        *x, F.col("orders").cast("double").alias("y_orders"), F.col("revenue").cast("double").alias("y_revenue")
    )
    assembler = VectorAssembler(inputCols=x, outputCol="features")
    prepared = assembler.transform(train).cache()
    m_orders = LinearRegression(labelCol="y_orders", predictionCol="p_orders", regParam=0.0).fit(prepared)
    m_revenue = LinearRegression(labelCol="y_revenue", predictionCol="p_revenue", regParam=0.0).fit(prepared)
    sd = m_revenue.summary.rootMeanSquaredError
    prepared.unpersist()

    ahead = hist.sparkSession.range(1).select(
        F.explode(F.sequence(as_of_day, F.date_add(as_of_day, days - 1))).alias("day")
    )
    fut = assembler.transform(_calendar_features(ahead))
    scored = m_revenue.transform(m_orders.transform(fut))
    rev = F.greatest(F.col("p_revenue"), F.lit(0.0))
    return scored.select(
        "day",
        F.round(F.greatest(F.col("p_orders"), F.lit(0.0)), 1).alias("orders_forecast"),
        F.round(rev, 2).cast(MONEY_TYPE).alias("revenue_forecast"),
        F.round(F.greatest(F.col("p_revenue") - 1.96 * sd, F.lit(0.0)), 2).cast(MONEY_TYPE).alias("revenue_low"),
        F.round(F.greatest(F.col("p_revenue") + 1.96 * sd, F.lit(0.0)), 2).cast(MONEY_TYPE).alias("revenue_high"),
    )


# Day-0, day-1 and day-7 event counts and the two 7-day outcomes per distinct
# signup, written directly over the tables (cut date 2024-03-31) to check the
# feature tables above.
EARLY_ACTIVITY_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, ts, event_name FROM app_events WHERE user_id IS NOT NULL),
ud AS (SELECT user_id, CAST(ts AS DATE) AS day, count(*) AS events FROM e GROUP BY 1, 2),
s AS (SELECT DISTINCT user_id, CAST(created_at AS DATE) AS signup_day FROM app_users WHERE created_at IS NOT NULL),
o AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM (SELECT DISTINCT * FROM app_orders)
      WHERE user_id IS NOT NULL AND amount > 0),
a AS (SELECT s.user_id, s.signup_day,
             coalesce(sum(CASE WHEN ud.day = s.signup_day THEN ud.events END), 0) AS events_d0,
             coalesce(sum(CASE WHEN ud.day = s.signup_day + 1 THEN ud.events END), 0) AS events_d1,
             coalesce(sum(CASE WHEN ud.day = s.signup_day + 7 THEN ud.events END), 0) AS events_d7
      FROM s LEFT JOIN ud ON ud.user_id = s.user_id GROUP BY 1, 2)
SELECT a.user_id, a.signup_day, a.events_d0, a.events_d1,
       CASE WHEN a.signup_day + 7 < DATE '2024-03-31' THEN CAST(a.events_d7 > 0 AS INT) END AS active_d7,
       CASE WHEN a.signup_day + 6 < DATE '2024-03-31' THEN
            CAST(EXISTS (SELECT 1 FROM o WHERE o.user_id = a.user_id
                         AND o.day BETWEEN a.signup_day + 1 AND a.signup_day + 6) AS INT) END AS purchased_7d
FROM a
"""
