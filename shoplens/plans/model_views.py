"""The model outputs as SQL views that follow the stored tables.

Spark resolves a view with SQL text anew for each query, down to the list of
files, so rows that arrive after registration are seen. A view of a DataFrame
would keep the files that it was made with.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shoplens.sources import schemas
from shoplens.sources.tables import table_path

STORED = ("app_users", "app_events", "app_orders")


def _rate(n: str, d: str) -> str:
    return f"CAST(ROUND(TRY_DIVIDE(CAST({n} AS DECIMAL(20,0)), {d}), 4) AS DECIMAL(25,4))"


def _retention(*days: int) -> str:
    """Per signup date, the users active exactly ``days`` days after it; each user's active dates are one set."""
    retained = "".join(
        f", COUNT_IF(ARRAY_CONTAINS(dates, DATE_ADD(signup_day, {n}))) AS retained_d{n},"
        f" {_rate(f'retained_d{n}', 'cohort_size')} AS d{n}_retention"
        for n in days
    )
    return f"""
SELECT signup_day, COUNT(*) AS cohort_size{retained}
FROM (SELECT user_id, TO_DATE(created_at) AS signup_day FROM app_users)
LEFT JOIN (SELECT user_id, COLLECT_SET(TO_DATE(ts)) AS dates FROM app_events GROUP BY user_id) USING (user_id)
GROUP BY signup_day"""


# Views may read the ones before them.
MODEL_VIEWS = {
    # Users of a day and orders of a day share one aggregation.
    "v_daily_kpis": """
SELECT day, COUNT(user_id) AS dau, SUM(placed) AS orders,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(ROUND(TRY_DIVIDE(SUM(amount), COUNT(amount)), 2) AS DECIMAL(20,2)) AS aov
FROM (SELECT DISTINCT TO_DATE(ts) AS day, user_id, 0 AS placed, CAST(NULL AS DECIMAL(10,2)) AS amount FROM app_events
      UNION ALL
      SELECT TO_DATE(ts), NULL, 1, amount FROM (SELECT DISTINCT order_id, user_id, ts, amount FROM app_orders))
GROUP BY day""",
    # The steps that a user took on a day are the bits of one number.
    "v_daily_funnel": f"""
SELECT day, COUNT_IF(steps & 1 > 0) AS users_viewed, COUNT_IF(steps & 2 > 0) AS users_added,
       COUNT_IF(steps & 4 > 0) AS users_purchased,
       {_rate('users_added', 'users_viewed')} AS view_to_cart,
       {_rate('users_purchased', 'users_added')} AS cart_to_purchase
FROM (SELECT TO_DATE(ts) AS day, user_id,
             BIT_OR(CASE event_name WHEN 'view_product' THEN 1 WHEN 'add_to_cart' THEN 2 WHEN 'purchase' THEN 4 ELSE 0 END) AS steps
      FROM app_events WHERE user_id IS NOT NULL GROUP BY 1, 2)
GROUP BY day""",
    "v_retention_d1": _retention(1),
    "v_retention_d7": _retention(7),
    "v_retention_summary": _retention(1, 7, 30),
    # Events of one half hour can't be in different sessions, so half hours are put in order instead of events.
    "v_session_conversion": """
SELECT user_id, session_id, MIN(first_ts) AS session_start, MAX(last_ts) AS session_end, SUM(n) AS events_in_session,
       CAST(session_end - session_start AS DECIMAL(18,6)) AS session_duration_seconds,
       MAX(viewed) AS viewed_in_session, MAX(purchased) AS purchased_in_session, MAX(purchased) AS converted_in_session
FROM (SELECT *, COUNT_IF(opens) OVER (PARTITION BY user_id ORDER BY first_ts) AS session_id
      FROM (SELECT *, COALESCE(first_ts - LAG(last_ts) OVER (PARTITION BY user_id ORDER BY first_ts) > INTERVAL '30' MINUTE, TRUE) AS opens
            FROM (SELECT user_id, MIN(ts) AS first_ts, MAX(ts) AS last_ts, COUNT(*) AS n,
                         MAX(INT(event_name <=> 'view_product')) AS viewed, MAX(INT(event_name <=> 'purchase')) AS purchased
                  FROM (SELECT DISTINCT * FROM app_events WHERE user_id IS NOT NULL)
                  GROUP BY user_id, TO_DATE(ts), HOUR(ts), MINUTE(ts) < 30)))
GROUP BY user_id, session_id""",
    "v_sessions": """
SELECT user_id, session_id, session_start, session_end, events_in_session, session_duration_seconds
FROM v_session_conversion""",
}


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Registers the stored tables of ``folder`` and the model views under their names; nothing is computed yet.

    Returns the names of the model views.
    """
    for name in STORED:
        path = table_path(folder, name).replace("`", "``")
        columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schemas.TABLES[name].fields)
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT {columns} FROM parquet.`{path}`")
    for name, text in MODEL_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {text}")
    return list(MODEL_VIEWS)
