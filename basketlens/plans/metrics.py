"""Activity, conversion and category-trend jobs over the stored behaviour log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.functions.time import time_parts
from basketlens.operators import customers, metrics
from basketlens.plans.common import load_actions, load_log
from basketlens.schema import ORDER, PAGE_VIEW

# The three months of the original log, compared side by side.
REPORT_MONTHS = ["2018-02", "2018-03", "2018-04"]
# A fall by this share of a day's customers is flagged.
DROP = 0.5


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log as delivered with calendar parts; for distinct counts,
    repeated rows change nothing, so no de-duplication is needed."""
    return time_parts(load_log(spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.hourly_activity(_log(spark, data_dir))


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.monthly_active_users(_log(spark, data_dir))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_activity(_log(spark, data_dir))


def daily_users_by_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_users_by_behavior(_log(spark, data_dir))


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.conversion_rate(load_actions(spark, data_dir))


def category_orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.category_orders_by_month(load_actions(spark, data_dir, ORDER), REPORT_MONTHS)


def monthly_active_users_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.monthly_active_users_change(_log(spark, data_dir))


def conversion_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.conversion_rate_change(load_actions(spark, data_dir))


def category_orders_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.category_orders_change(load_actions(spark, data_dir, ORDER), _log(spark, data_dir))


def activity_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.activity_drop(_log(spark, data_dir), DROP)


def top_viewed_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.top_values(load_actions(spark, data_dir, PAGE_VIEW), "brand", PAGE_VIEW, 10, "views")


def top_viewed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.top_values(load_actions(spark, data_dir, PAGE_VIEW), "category", PAGE_VIEW, 10, "views")


def top_ordered_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.top_values(load_actions(spark, data_dir, ORDER), "category", ORDER, 10, "orders")


def monthly_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.monthly_kpi_report(load_actions(spark, data_dir))


def customer_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who stayed, left and joined from February to March, per behaviour."""
    return customers.customer_turnover(_log(spark, data_dir), "2018-02", "2018-03")
