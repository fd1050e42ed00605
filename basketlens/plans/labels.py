"""Customer label jobs over the stored behaviour log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.time import time_parts
from basketlens.operators import customers, labels
from basketlens.operators.filters import latest_date
from basketlens.plans.common import load_actions, load_log, materialized_actions
from basketlens.schema import AS_OF
from basketlens.session import table_path
from basketlens.sources.tables import publish


def publish_profile(spark: SparkSession, actions: DataFrame, name: str, as_coded: bool,
                    output_dir: str | None = None) -> DataFrame:
    """Compute the customer profile and publish it, replacing earlier output."""
    needed = actions.select("customer_id", "product_id", "action_time", "action_id", "type",
                            "category", "action_date")
    with materialized_actions(spark, needed, name) as stored:
        profile = labels.user_profile(stored, AS_OF, as_coded=as_coded)
        return publish(spark, profile, table_path(spark, name, output_dir))


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per customer with the twenty documented labels."""
    return publish_profile(spark, load_actions(spark, data_dir), "user_profile", False)


def user_profile_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile with the original script's arithmetic, published."""
    return publish_profile(spark, load_actions(spark, data_dir), "user_profile_as_coded", True)


def peak_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.peak_day_part(load_actions(spark, data_dir))


def favorite_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.favorite_category(load_actions(spark, data_dir))


def _latest(spark: SparkSession, data_dir: str) -> Column:
    """The log's latest date, which copies of actions don't change."""
    return latest_date(time_parts(load_log(spark, data_dir)))


def trailing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.trailing_counts(load_actions(spark, data_dir), latest=_latest(spark, data_dir))


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.active_days(load_actions(spark, data_dir), latest=_latest(spark, data_dir))


def recency_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.recency_days(load_actions(spark, data_dir), AS_OF)


def recency_days_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.recency_days(load_actions(spark, data_dir), AS_OF, as_coded=True)


def order_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.order_interval(load_actions(spark, data_dir))


def order_interval_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.order_interval(load_actions(spark, data_dir), as_coded=True)


def unconverted_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.unconverted_flags(load_actions(spark, data_dir))


def unconverted_flags_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.unconverted_flags(load_actions(spark, data_dir), as_coded=True)


def repurchase_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.repurchase_label(load_actions(spark, data_dir))


def category_variety_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.category_variety_label(load_actions(spark, data_dir))


def behavior_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.behavior_matrix(load_actions(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer's segment for campaigns.

    The rules read only labels that come from the days of each customer."""
    recent = labels.day_labels(load_actions(spark, data_dir), AS_OF, latest=_latest(spark, data_dir)).withColumn("order_again", labels.count_label(F.col("order_total")))
    return publish(spark, customers.customer_segments(recent), table_path(spark, "customer_segments"))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each customer's attributes."""
    return customers.customer_history(load_log(spark, data_dir))
