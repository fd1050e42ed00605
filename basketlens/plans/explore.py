"""Profiling, audience and shop jobs over the stored behaviour log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import explore, metrics
from basketlens.plans.common import load_actions, load_log, materialized_actions
from basketlens.plans.metrics import DROP, REPORT_MONTHS
from basketlens.schema import ORDER, PAGE_VIEW
from basketlens.session import table_path
from basketlens.sources.tables import publish

AUDIENCE_ATTRIBUTES = ["gender", "age_range", "customer_level", "city_level"]
SHOP_COLUMNS = ["shop_id", "vender_id", "fans_number", "vip_number",
                "shop_register_date", "shop_category", "shop_score"]


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.column_profile(load_log(spark, data_dir))


def describe_action_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.describe_column(load_log(spark, data_dir), "action_time")


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.user_dimension(load_log(spark, data_dir))


def shop_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.shop_dimension(load_log(spark, data_dir), 0.0)


def audience_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    users = explore.user_dimension(load_log(spark, data_dir))
    return explore.value_distribution(users, AUDIENCE_ATTRIBUTES)


def shop_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    shops = explore.shop_dimension(load_log(spark, data_dir))
    dist = explore.value_distribution(shops, ["shop_category"])
    return dist.select(F.col("value").alias("shop_category"), "count", "share")


def fans_by_shop_category(spark: SparkSession, data_dir: str) -> DataFrame:
    shops = explore.shop_dimension(load_log(spark, data_dir))
    return explore.group_mean(shops, "shop_category", "fans_number", "mean_fans")


RESAMPLES = 1000


def _fans_interval(shops: DataFrame) -> DataFrame:
    ci = explore.group_mean_ci(shops, "shop_category", "fans_number", SHOP_COLUMNS,
                               n_boot=RESAMPLES, level=0.95, seed=0)
    return ci.select("shop_category", "n", F.col("mean").alias("mean_fans"), "lower", "upper")


def fans_by_shop_category_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fans_interval(explore.shop_dimension(load_log(spark, data_dir)))


def shop_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.shop_category_report(explore.shop_dimension(load_log(spark, data_dir)))


def _latest(actions: DataFrame) -> DataFrame:
    shown = actions.select("action_id", "customer_id", "action_time", "type", "category")
    return explore.preview(shown, [F.desc("action_time"), F.desc("action_id")], 5)


def preview_latest_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest(load_actions(spark, data_dir))


#: What the report's sections read of an action, besides its calendar parts.
REPORT_COLUMNS = ["action_id", "customer_id", "action_time", "type", "brand", "category"]


def _report_sections(log: DataFrame, actions: DataFrame, shops: DataFrame) -> dict[str, DataFrame]:
    """Sections of the report, from the log as delivered, its actions without
    repeats and its shops."""
    return {
        "column_profile": explore.column_profile(log),
        "describe_action_time": explore.describe_column(log, "action_time"),
        "preview_latest_actions": _latest(actions),
        "audience_distribution": explore.value_distribution(explore.user_dimension(log), AUDIENCE_ATTRIBUTES),
        "shop_category_report": explore.shop_category_report(shops),
        "fans_by_shop_category": explore.group_mean(shops, "shop_category", "fans_number", "mean_fans"),
        "fans_by_shop_category_ci": _fans_interval(shops),
        "top_viewed_brands": metrics.top_values(actions, "brand", PAGE_VIEW, count_name="views"),
        "top_viewed_categories": metrics.top_values(actions, "category", PAGE_VIEW, count_name="views"),
        "top_ordered_categories": metrics.top_values(actions, "category", ORDER, count_name="orders"),
        "hourly_activity": metrics.hourly_activity(actions),
        "daily_activity": metrics.daily_activity(actions),
        "daily_users_by_behavior": metrics.daily_users_by_behavior(actions),
        "activity_drop": metrics.activity_drop(actions, DROP),
        "monthly_kpi_report": metrics.monthly_kpi_report(actions),
        "category_orders_by_month": metrics.category_orders_by_month(actions, REPORT_MONTHS),
        "category_orders_change": metrics.category_orders_change(actions),
    }


def exploratory_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole exploratory report over the behaviour log.

    Every section (profiles, audience and shop breakdowns, activity series,
    conversion and category trends) is published as its own table under
    ``exploratory_report/<section>``.  The result lists the sections with
    their row counts, read back from the published tables.

    Repeated actions are dropped once, from the few columns that the sections
    read, and shops are gathered once; both are stored until the report is out.
    """
    log = load_log(spark, data_dir)
    once = load_actions(spark, data_dir).select(*REPORT_COLUMNS, "action_hour", "action_day", "action_month", "action_date")
    parts = []
    with (
        materialized_actions(spark, once, "report-actions") as actions,
        materialized_actions(spark, explore.shop_dimension(log), "report-shops") as shops,
    ):
        for position, (section, table) in enumerate(_report_sections(log, actions, shops).items(), 1):
            stored = publish(spark, table, table_path(spark, f"exploratory_report/{section}", output_dir))
            parts.append(stored.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(position).alias("position"), F.lit(section).alias("section"), "rows"))
    return reduce(DataFrame.unionByName, parts)
