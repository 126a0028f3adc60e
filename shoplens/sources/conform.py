"""Typing raw input into the declared schemas.

``conform_table`` gives any DataFrame the declared columns and types of a
stored table under ANSI casts, so an amount that does not fit DECIMAL(10,2)
is an error rather than a silent NULL. ``conform_order_feed`` reads the raw
text order lines, where unreadable fields are expected and are marked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.sources import schemas

# Accepted text shapes of the raw order fields (after trimming).
DIGITS = r"^[0-9]+$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
AMOUNT_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"

ORDER_FIELDS = ("order_id", "user_id", "ts", "amount")


def conform_table(df: DataFrame, table: str) -> DataFrame:
    """The declared columns of ``table`` in order, cast to their declared types."""
    schema = schemas.TABLES[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _trimmed(c: str) -> Column:
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def read_id(c: str) -> Column:
    """ASCII digits that fit BIGINT, else NULL."""
    t = _trimmed(c)
    return F.when(t.rlike(DIGITS), t.try_cast("bigint"))


def read_timestamp(c: str) -> Column:
    """'YYYY-MM-DD HH:MM:SS[.f{1,6}]' (space or 'T') naming a real time, else NULL."""
    t = _trimmed(c)
    return F.when(t.rlike(TIMESTAMP_TEXT), F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"))


def read_amount(c: str) -> Column:
    """A plain decimal rounded half away from zero to cents that fits DECIMAL(10,2), else NULL."""
    t = _trimmed(c)
    return F.when(t.rlike(AMOUNT_TEXT), t.try_cast("decimal(10,2)"))


def conform_order_feed(feed: DataFrame) -> DataFrame:
    """Typed order lines with ``bad_fields``: the fields that could not be read."""
    typed = feed.select(
        "line_no",
        read_id("order_id").alias("order_id"),
        read_id("user_id").alias("user_id"),
        read_timestamp("ts").alias("ts"),
        read_amount("amount").alias("amount"),
        "source_file",
    )
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in ORDER_FIELDS])
    return typed.withColumn("bad_fields", F.filter(flags, lambda x: x.isNotNull()))


CONFORM_ORDER_FEED_SQL = r"""
WITH t AS (SELECT line_no, source_file,
                  regexp_replace(order_id, '^\s+|\s+$', '', 'g') AS o,
                  regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS u,
                  regexp_replace(ts, '^\s+|\s+$', '', 'g') AS t,
                  regexp_replace(amount, '^\s+|\s+$', '', 'g') AS a
           FROM order_feed),
r AS (SELECT line_no, source_file,
             CASE WHEN regexp_full_match(o, '[0-9]+') THEN TRY_CAST(o AS BIGINT) END AS order_id,
             CASE WHEN regexp_full_match(u, '[0-9]+') THEN TRY_CAST(u AS BIGINT) END AS user_id,
             CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                  THEN TRY_CAST(replace(t, 'T', ' ') AS TIMESTAMP) END AS ts,
             CASE WHEN regexp_full_match(a, '-?[0-9]+(\.[0-9]+)?')
                  THEN TRY_CAST(round(TRY_CAST(a AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS amount
      FROM t)
SELECT line_no, order_id, user_id, ts, amount, source_file,
       list_filter([CASE WHEN order_id IS NULL THEN 'order_id' END, CASE WHEN user_id IS NULL THEN 'user_id' END,
                    CASE WHEN ts IS NULL THEN 'ts' END, CASE WHEN amount IS NULL THEN 'amount' END],
                   lambda x: x IS NOT NULL) AS bad_fields
FROM r
"""
