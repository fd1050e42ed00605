"""Approximate-count jobs over the stored behaviour log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.functions.time import time_parts
from basketlens.operators import approx
from basketlens.operators.tags import tag_actions
from basketlens.plans.common import load_actions, load_log
from basketlens.schema import PAGE_VIEW


def approx_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    log = time_parts(load_log(spark, data_dir))
    return approx.approx_distinct_customers(log, ["action_month"], "users_estimate")


def approx_tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    log = tag_actions(load_log(spark, data_dir))
    return approx.approx_distinct_customers(log, ["category"], "counts_estimate")


def approx_daily_users_by_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    log = time_parts(load_log(spark, data_dir))
    return approx.approx_distinct_customers(log, ["action_date", "type"], "users_estimate")


def approx_top_viewed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_values(load_actions(spark, data_dir, PAGE_VIEW), "category", name="views_estimate")
