"""Named analytics jobs over a folder of stored tables.

Each function takes a ``SparkSession`` and the folder that holds
``app_users``, ``app_events`` and ``app_orders`` (see
``shoplens.sources.tables``) and returns a lazy DataFrame. Jobs that read the
clock take ``as_of``, defaulting to the tables' cut time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.expressions import AS_OF_DEFAULT
from shoplens.operators import (
    activity,
    conversion,
    drivers,
    funnel,
    growth,
    journeys,
    kpis,
    pages,
    prediction,
    products,
    profiles,
    quality,
    retention,
    revenue,
)
from shoplens.operators import sessions as sess
from shoplens.sources.tables import Tables, read_table


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "app_events")


def _users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "app_users")


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "app_orders")


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.daily_active_users(_events(spark, folder)).orderBy("day")


def user_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.user_funnel(_events(spark, folder))


def revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.load(spark, folder)
    return kpis.revenue_by_channel(t.orders, t.users).orderBy(
        kpis.F.desc_nulls_last("revenue"), kpis.F.asc_nulls_last("acquisition_channel")
    )


def daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.daily_kpis(_events(spark, folder), _orders(spark, folder)).orderBy("day")


def daily_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.daily_funnel(_events(spark, folder)).orderBy("day")


def retention_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.load(spark, folder)
    return retention.retention_summary(t.users, t.events).orderBy(kpis.F.asc_nulls_last("signup_day"))


def retention_d1(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.load(spark, folder)
    return retention.retention_d1(t.users, t.events).orderBy(kpis.F.asc_nulls_last("signup_day"))


def retention_d7(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.load(spark, folder)
    return retention.retention_d7(t.users, t.events).orderBy(kpis.F.asc_nulls_last("signup_day"))


def retention_range(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.load(spark, folder)
    return retention.retention_range(retention.retention_summary(t.users, t.events))


def mature_cohorts(spark: SparkSession, folder: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    t = Tables.load(spark, folder)
    return retention.mature_cohorts(retention.retention_summary(t.users, t.events), as_of).orderBy("signup_day")


def retention_null_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.load(spark, folder)
    return retention.retention_null_cohorts(retention.retention_d1(t.users, t.events))


def retention_exceeds_cohort(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.load(spark, folder)
    return retention.retention_exceeds_cohort(retention.retention_d1(t.users, t.events))


def retention_by_channel(spark: SparkSession, folder: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    t = Tables.load(spark, folder)
    return retention.retention_by_channel(t.users, t.events, as_of).orderBy(
        kpis.F.asc_nulls_last("acquisition_channel")
    )


def cohort_activity_matrix(spark: SparkSession, folder: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    t = Tables.load(spark, folder)
    return retention.cohort_activity_matrix(t.users, t.events, as_of).orderBy("signup_day", "day_offset")


def sessionize(spark: SparkSession, folder: str) -> DataFrame:
    return sess.sessionize(_events(spark, folder))


def sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sess.sessions(_events(spark, folder)).orderBy("user_id", "session_id")


def session_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return sess.session_conversion(_events(spark, folder)).orderBy("user_id", "session_id")


def user_session_stats(spark: SparkSession, folder: str) -> DataFrame:
    return sess.user_session_stats(sess.sessions(_events(spark, folder))).orderBy(
        kpis.F.desc("sessions"), "user_id"
    )


def session_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return sess.session_length_histogram(sess.sessions(_events(spark, folder)))


def channel_conversion(spark: SparkSession, folder: str) -> DataFrame:
    sc = sess.session_conversion(_events(spark, folder))
    return conversion.channel_conversion(sc, _users(spark, folder)).orderBy(
        kpis.F.desc("sessions"), kpis.F.asc_nulls_last("acquisition_channel")
    )


def conversion_by_country(spark: SparkSession, folder: str) -> DataFrame:
    sc = sess.session_conversion(_events(spark, folder))
    return conversion.conversion_by_country(sc, _users(spark, folder)).orderBy(
        kpis.F.desc("sessions"), kpis.F.asc_nulls_last("country")
    )


def daily_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.daily_conversion(sess.session_conversion(_events(spark, folder))).orderBy("day")


def rolling_conversion(spark: SparkSession, folder: str) -> DataFrame:
    daily = conversion.daily_conversion(sess.session_conversion(_events(spark, folder)))
    return conversion.rolling_conversion(daily).orderBy("day")


def rolling_conversion_extremes(spark: SparkSession, folder: str) -> DataFrame:
    daily = conversion.daily_conversion(sess.session_conversion(_events(spark, folder)))
    return conversion.rolling_conversion_extremes(conversion.rolling_conversion(daily)).orderBy("day")


def funnel_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.load(spark, folder)
    return funnel.funnel_by_channel(t.events, t.users).orderBy(kpis.F.asc_nulls_last("acquisition_channel"))


def daily_revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.load(spark, folder)
    return kpis.daily_revenue_by_channel(t.orders, t.users).orderBy(
        "day", kpis.F.asc_nulls_last("acquisition_channel")
    )


def users_missing_created_at(spark: SparkSession, folder: str) -> DataFrame:
    return quality.users_missing_created_at(_users(spark, folder))


def orphan_events(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.load(spark, folder)
    return quality.orphan_events(t.events, t.users)


def negative_orders(spark: SparkSession, folder: str) -> DataFrame:
    return quality.negative_orders(_orders(spark, folder))


def duplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_events(_events(spark, folder))


def future_events(spark: SparkSession, folder: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    return quality.future_events(_events(spark, folder), as_of)


def future_orders(spark: SparkSession, folder: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    return quality.future_orders(_orders(spark, folder), as_of)


def events_time_range(spark: SparkSession, folder: str) -> DataFrame:
    return quality.time_range(_events(spark, folder))


def orders_time_range(spark: SparkSession, folder: str) -> DataFrame:
    return quality.time_range(_orders(spark, folder))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.load(spark, folder)
    return quality.table_row_counts(t.users, t.events, t.orders)


def next_ids(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.load(spark, folder)
    return quality.next_ids(t.users, t.events, t.orders)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.load(spark, folder)
    return quality.constraint_violations(t.users, t.events, t.orders)


def quality_check_report(spark: SparkSession, folder: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    t = Tables.load(spark, folder)
    return quality.quality_check_report(t.users, t.events, t.orders, as_of)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.load(spark, folder)
    return profiles.column_profile({"app_users": t.users, "app_events": t.events, "app_orders": t.orders})


def event_name_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.event_name_profile(_events(spark, folder)).orderBy(kpis.F.desc("events"), "event_name")


def late_event_report(spark: SparkSession, folder: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    return profiles.late_event_report(_events(spark, folder), as_of).orderBy("day")


def hourly_activity(spark: SparkSession, folder: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    return profiles.hourly_activity(_events(spark, folder), as_of).orderBy("day_of_week", "hour")


def top_pages(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.top_pages(_events(spark, folder)).orderBy("day", "rank", "page")


def dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    from shoplens.sources.tables import distinct_events

    return distinct_events(_events(spark, folder))


def cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.load(spark, folder)
    return revenue.cohort_revenue(t.users, t.orders).orderBy("signup_day")


def first_purchase_latency(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.load(spark, folder)
    return revenue.first_purchase_latency(t.users, t.orders)


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.load(spark, folder)
    return revenue.repeat_purchase_rate(t.users, t.orders).orderBy(kpis.F.asc_nulls_last("acquisition_channel"))


def order_purchase_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.load(spark, folder)
    return revenue.order_purchase_reconciliation(t.orders, t.events).orderBy("day")


def user_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.load(spark, folder)
    return revenue.user_lifetime_summary(t.users, t.events, t.orders)


def rolling_active_users(spark: SparkSession, folder: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    return activity.rolling_active_users(_events(spark, folder), as_of).orderBy("day")


def dau_anomaly_days(spark: SparkSession, folder: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    return activity.dau_anomaly_days(activity.rolling_active_users(_events(spark, folder), as_of)).orderBy("day")


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return activity.approx_daily_active_users(_events(spark, folder)).orderBy("day")


def approx_session_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    s = sess.sessions(_events(spark, folder))
    return activity.approx_session_duration_quantiles(s, _users(spark, folder))


def approx_order_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.load(spark, folder)
    return activity.approx_order_amount_quantiles(t.orders, t.users)


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return pages.page_transitions(_events(spark, folder))


def page_rank_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pages.page_rank_of_pages(_events(spark, folder))


def checkout_reach_probability(spark: SparkSession, folder: str) -> DataFrame:
    return pages.checkout_reach_probability(_events(spark, folder))


def device_conversion(spark: SparkSession, folder: str) -> DataFrame:
    steps = sess.SessionBuild(_events(spark, folder)).session_steps()
    return conversion.device_conversion(steps).orderBy(kpis.F.desc("sessions"), kpis.F.asc_nulls_last("device"))


def session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    steps = sess.SessionBuild(_events(spark, folder)).session_steps()
    return conversion.session_funnel(steps).orderBy("day")


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables.load(spark, folder)
    return prediction.user_segments(t.users, t.events, t.orders)


def purchase_propensity(spark: SparkSession, folder: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    t = Tables.load(spark, folder)
    return prediction.purchase_propensity(t.users, t.events, t.orders, as_of)


def churn_prediction_d7(spark: SparkSession, folder: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    t = Tables.load(spark, folder)
    return prediction.churn_prediction_d7(t.users, t.events, as_of)


def daily_revenue_forecast(spark: SparkSession, folder: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    return prediction.daily_revenue_forecast(_orders(spark, folder), as_of).orderBy("day")


def also_viewed_products(spark: SparkSession, folder: str) -> DataFrame:
    return products.also_viewed_products(_events(spark, folder))


def search_term_performance(spark: SparkSession, folder: str) -> DataFrame:
    return products.search_term_performance(_events(spark, folder))


def order_journeys(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.order_journeys(_orders(spark, folder), _events(spark, folder))


def open_carts(spark: SparkSession, folder: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    t = Tables.load(spark, folder)
    return journeys.open_carts(t.users, t.events, t.orders, as_of)


def purchase_curve_by_channel(spark: SparkSession, folder: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    t = Tables.load(spark, folder)
    return revenue.purchase_curve_by_channel(t.users, t.orders, as_of)


def revenue_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return products.revenue_by_product(_events(spark, folder), _orders(spark, folder))


def growth_accounting(spark: SparkSession, folder: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    return growth.growth_accounting(_events(spark, folder), as_of)


def activation_actions(spark: SparkSession, folder: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    return growth.activation_actions(_users(spark, folder), _events(spark, folder), as_of)


def revenue_change_drivers(spark: SparkSession, folder: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    t = Tables.load(spark, folder)
    return drivers.revenue_change_drivers(t.users, t.events, t.orders, as_of)
