"""Sessions: a user's events split wherever more than ``gap`` passes without one.

The gap is strict and measured from the previous event (exactly 30:00
continues a session), events with equal ``ts`` always share a session, and a
session has no maximum length.

How it runs at scale
--------------------
Ordering every event of a user in one task fails when one account holds a
large share of all rows. Sessions are therefore built in two steps:

1. Events are grouped by ``(user_id, bucket)``, where buckets are half-open and
   as long as the gap. Two events of one bucket lie less than the gap apart, so
   a bucket is never split by it and needs no ordering: minimum, maximum, count
   and flags describe it, and Spark combines them before the shuffle. However
   many events one user has, each task sends one row per bucket. Redelivered
   copies of an ``event_id`` are removed first with a ``distinct``, which also
   combines before its shuffle.
2. Buckets are merged per user: in time order, a bucket opens a new session when
   its first event comes more than ``gap`` after the last one before it. A user has
   at most one bucket per gap of the time span, whatever the event count.

Session aggregates (``sessions``, ``session_conversion``) need only the
buckets. ``sessionize`` joins their session ids back onto the events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import seconds_between, time_bucket

GAP = dt.timedelta(minutes=30)

EVENT_COLUMNS = ["event_id", "user_id", "ts", "event_name", "device", "page", "received_at"]


def bucket_day(bucket):
    """The calendar date a bucket (numbered in seconds since 1970-01-01) lies in."""
    return F.date_from_unix_date(F.floor(bucket / 86400).cast("int"))


def time_slot(ts: Column, gap: dt.timedelta = GAP) -> Column:
    """The bucket of length ``gap`` that a time lies in, numbered by its first second."""
    length = int(gap.total_seconds())
    if length < 1:
        raise ValueError("the gap must be at least one second")
    second = time_bucket(ts, "second")
    return second - F.pmod(second, F.lit(length))


def _bucketed_events(events: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Events of known users, one row per event_id, with their time bucket."""
    once = events.where(F.col("user_id").isNotNull()).select(*EVENT_COLUMNS).distinct()
    return once.withColumn("bucket", time_slot(F.col("ts"), gap))


def _fragments(tagged: DataFrame) -> DataFrame:
    order = F.struct("ts", "event_id")
    return tagged.groupBy("user_id", "bucket").agg(
        F.min("ts").alias("frag_start"),
        F.max("ts").alias("frag_end"),
        F.count(F.lit(1)).alias("frag_events"),
        F.max(F.coalesce((F.col("event_name") == "view_product").cast("int"), F.lit(0))).alias("frag_viewed"),
        F.max(F.coalesce((F.col("event_name") == "purchase").cast("int"), F.lit(0))).alias("frag_purchased"),
        F.max(F.coalesce((F.col("event_name") == "add_to_cart").cast("int"), F.lit(0))).alias("frag_added"),
        F.min_by("device", order).alias("first_device"),
        F.min_by("page", order).alias("first_page"),
        F.max_by("page", order).alias("last_page"),
    )


def _merge_fragments(fragments: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Adds ``session_id`` and ``continues`` (fragment joins the previous one)."""
    w = Window.partitionBy("user_id").orderBy("frag_start")
    prev_end = F.lag("frag_end").over(w)
    new = (prev_end.isNull() | ((F.col("frag_start") - prev_end) > F.lit(gap))).cast("int")
    return (
        fragments.withColumn("_new", new)
        .withColumn("session_id", F.sum("_new").over(w).cast("bigint"))
        .withColumn("continues", F.col("_new") == 0)
        .withColumn("prev_last_page", F.lag("last_page").over(w))
        .drop("_new")
    )


class SessionBuild:
    """The intermediate results of one sessionization, shared by its outputs.

    Build once and read several outputs from it: Spark reuses the identical
    exchanges of the shared branches within one plan.
    """

    def __init__(self, events: DataFrame, gap: dt.timedelta = GAP):
        self.tagged = _bucketed_events(events, gap)
        self.merged = _merge_fragments(_fragments(self.tagged), gap)

    def with_session_ids(self, df: DataFrame) -> DataFrame:
        """Adds session_id to rows keyed by (user_id, bucket)."""
        return df.join(self.merged.select("user_id", "bucket", "session_id"), ["user_id", "bucket"])

    def events(self) -> DataFrame:
        """The input events (one per event_id) with their session_id."""
        return self.with_session_ids(self.tagged).select(*EVENT_COLUMNS, "session_id")

    def session_conversion(self) -> DataFrame:
        s = self.merged.groupBy("user_id", "session_id").agg(
            F.min("frag_start").alias("session_start"),
            F.max("frag_end").alias("session_end"),
            F.sum("frag_events").alias("events_in_session"),
            F.max("frag_viewed").alias("viewed_in_session"),
            F.max("frag_purchased").alias("purchased_in_session"),
        )
        return s.select(
            "user_id",
            "session_id",
            "session_start",
            "session_end",
            F.col("events_in_session").cast("bigint").alias("events_in_session"),
            seconds_between("session_end", "session_start").alias("session_duration_seconds"),
            F.col("viewed_in_session").cast("int").alias("viewed_in_session"),
            F.col("purchased_in_session").cast("int").alias("purchased_in_session"),
            # A purchase alone converts a session; no view is needed.
            F.col("purchased_in_session").cast("int").alias("converted_in_session"),
        )

    def sessions(self) -> DataFrame:
        return self.session_conversion().select(*SESSION_COLUMNS)

    def session_steps(self) -> DataFrame:
        """Per session: start, the device of its first event, and 0/1 funnel steps."""
        return self.merged.groupBy("user_id", "session_id").agg(
            F.min("frag_start").alias("session_start"),
            F.min_by("first_device", "frag_start").alias("device"),
            F.max("frag_viewed").cast("int").alias("viewed"),
            F.max("frag_added").cast("int").alias("added"),
            F.max("frag_purchased").cast("int").alias("purchased"),
        )


SESSION_COLUMNS = [
    "user_id",
    "session_id",
    "session_start",
    "session_end",
    "events_in_session",
    "session_duration_seconds",
]


def sessionize(events: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """Each event of a non-NULL user, once per event_id, with its ``session_id``.

    Session ids count a user's sessions 1, 2, ... in time order.
    """
    return SessionBuild(events, gap).events()


def _timeline(events: DataFrame) -> DataFrame:
    """The events without the columns that no session total reads.

    Copies of an event are equal in every column, so they are still found, and
    long page names are not shuffled to compare them.
    """
    return events.withColumns({c: F.lit(None).cast(events.schema[c].dataType) for c in ("device", "page", "received_at")})


def sessions(events: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """One row per (user_id, session_id): start, end, events and duration in seconds."""
    return SessionBuild(_timeline(events), gap).sessions()


def session_conversion(events: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """``sessions`` plus 0/1 view, purchase and conversion flags per session."""
    return SessionBuild(_timeline(events), gap).session_conversion()


def user_session_stats(sessions_df: DataFrame) -> DataFrame:
    """Per user: session count and mean duration rounded once to whole seconds."""
    agg = sessions_df.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("session_duration_seconds").alias("_total"),
    )
    return agg.select(
        "user_id",
        "sessions",
        F.round(F.col("_total") / F.col("sessions"), 0).cast("bigint").alias("avg_session_seconds"),
    )


# Duration buckets of the session-length histogram: label and upper bound in
# seconds (lower bound excluded, upper included); '0' is exactly zero.
DURATION_BUCKETS = [
    ("0", 0),
    ("0-60", 60),
    ("60-300", 300),
    ("300-900", 900),
    ("900-1800", 1800),
    ("1800-3600", 3600),
    ("3600+", None),
]


def session_length_histogram(sessions_df: DataFrame) -> DataFrame:
    """Sessions per fixed duration bucket with their share of all sessions.

    Every bucket is present; the bucket list is a fixed literal, so the final
    join against it is a broadcast of seven rows.
    """
    from shoplens.functions.expressions import ratio

    d = F.col("session_duration_seconds")
    label = None
    for name, upper in DURATION_BUCKETS:
        cond = d.isNotNull() if upper is None else d <= F.lit(upper)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    counts = sessions_df.groupBy(label.alias("bucket")).agg(F.count(F.lit(1)).alias("sessions"))
    spark = sessions_df.sparkSession
    buckets = spark.createDataFrame([(i, n) for i, (n, _) in enumerate(DURATION_BUCKETS)], "pos int, bucket string")
    joined = F.broadcast(buckets).join(counts, "bucket", "left").select(
        "pos", "bucket", F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions")
    )
    total = F.sum("sessions").over(Window.partitionBy())
    return (
        joined.select("pos", "bucket", "sessions", ratio("sessions", F.when(total > 0, total)).alias("share"))
        .orderBy("pos")
        .drop("pos")
    )


# Reference SQL: the classic one-pass formulation over the whole user history.
def sessionize_sql(source: str = "app_events") -> str:
    return f"""
WITH e AS (SELECT DISTINCT * FROM {source} WHERE user_id IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS s
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
g AS (SELECT *, SUM(s) OVER (PARTITION BY user_id ORDER BY ts
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT event_id, user_id, ts, event_name, device, page, received_at, CAST(sid AS BIGINT) AS session_id FROM g
"""


def session_conversion_sql(source: str = "app_events") -> str:
    return f"""
WITH z AS ({sessionize_sql(source)}),
s AS (SELECT user_id, session_id, MIN(ts) AS session_start, MAX(ts) AS session_end,
             COUNT(*) AS events_in_session,
             MAX(CASE WHEN event_name = 'view_product' THEN 1 ELSE 0 END) AS v,
             MAX(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS p
      FROM z GROUP BY 1, 2)
SELECT user_id, session_id, session_start, session_end, events_in_session,
       CAST(CAST(date_diff('microsecond', session_start, session_end) AS DOUBLE) / 1000000 AS DECIMAL(18,6))
         AS session_duration_seconds,
       CAST(v AS INTEGER) AS viewed_in_session, CAST(p AS INTEGER) AS purchased_in_session,
       CAST(p AS INTEGER) AS converted_in_session
FROM s
"""


def sessions_sql(source: str = "app_events") -> str:
    return f"""
SELECT user_id, session_id, session_start, session_end, events_in_session, session_duration_seconds
FROM ({session_conversion_sql(source)}) c
"""


SESSIONIZE_SQL = sessionize_sql()
SESSION_CONVERSION_SQL = session_conversion_sql()
SESSIONS_SQL = sessions_sql()

USER_SESSION_STATS_SQL = f"""
WITH s AS (SELECT user_id, session_id, date_diff('microsecond', session_start, session_end) AS us
           FROM ({SESSIONS_SQL}) x)
SELECT user_id, COUNT(*) AS sessions,
       CAST(sign(SUM(us)) * ((2 * CAST(SUM(us) AS HUGEINT) + 1000000 * COUNT(*)) // (2000000 * COUNT(*)))
            AS BIGINT) AS avg_session_seconds
FROM s GROUP BY 1
"""

SESSION_LENGTH_HISTOGRAM_SQL = f"""
WITH s AS (SELECT session_duration_seconds AS d FROM ({SESSIONS_SQL}) x),
b AS (SELECT * FROM (VALUES (0, '0'), (1, '0-60'), (2, '60-300'), (3, '300-900'), (4, '900-1800'),
                            (5, '1800-3600'), (6, '3600+')) t(pos, bucket)),
l AS (SELECT CASE WHEN d = 0 THEN '0' WHEN d <= 60 THEN '0-60' WHEN d <= 300 THEN '60-300'
                  WHEN d <= 900 THEN '300-900' WHEN d <= 1800 THEN '900-1800'
                  WHEN d <= 3600 THEN '1800-3600' ELSE '3600+' END AS bucket FROM s),
c AS (SELECT b.pos, b.bucket, COUNT(l.bucket) AS n FROM b LEFT JOIN l ON b.bucket = l.bucket GROUP BY 1, 2)
SELECT bucket, n AS sessions,
       CAST(CAST(((2 * CAST(n AS HUGEINT) * 10000 + NULLIF(SUM(n) OVER (), 0))
                  // (2 * NULLIF(SUM(n) OVER (), 0))) AS DOUBLE) / 10000 AS DECIMAL(25,4)) AS share
FROM c
"""


def merge_sessions(stored: DataFrame, new_events: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """Sessions of the users in ``new_events`` after adding those events.

    Sessions are intervals of events separated by more than ``gap``, so the
    sessions of a user's old and new events together are found from the old
    session intervals and the new events' own session intervals: ordered by
    start, an interval opens a new session when it starts more than ``gap``
    after the latest end so far. A new event may extend a session, join two
    into one, or start one; later session ids of the user shift. Stored
    events are never re-read, and one user's intervals are bounded by the
    time span, not by the number of events.
    """
    added = sessions(new_events, gap)
    changed = added.select("user_id").distinct()
    old = stored.join(changed, "user_id", "left_semi")
    intervals = old.select("user_id", "session_start", "session_end", "events_in_session").unionByName(
        added.select("user_id", "session_start", "session_end", "events_in_session")
    )
    w = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    latest_end = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = (latest_end.isNull() | ((F.col("session_start") - latest_end) > F.lit(gap))).cast("int")
    numbered = intervals.withColumn("_open", opens).withColumn(
        "session_id", F.sum("_open").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint")
    )
    merged = numbered.groupBy("user_id", "session_id").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events_in_session").cast("bigint").alias("events_in_session"),
    )
    return merged.select(
        *SESSION_COLUMNS[:5], seconds_between("session_end", "session_start").alias("session_duration_seconds")
    )
