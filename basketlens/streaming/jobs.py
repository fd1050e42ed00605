"""Streaming jobs over the stored tables of a data folder.

Each job reads its input table as a file stream, drains it with an
``availableNow`` trigger into a fresh run folder under the shared
checkpoint folder, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.functions.time import time_parts
from basketlens.operators import labels, merge
from basketlens.plans.common import load_log, log_path
from basketlens.plans.ingest import LINES_SCHEMA
from basketlens.schema import LOG_COLUMNS
from basketlens.session import run_dir
from basketlens.streaming import carts, csv_extract, figures, ingest, profile, upsert
from basketlens.streaming.common import finish


def stream_ingest_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the log from a stream, each action once, split by action date."""
    run = run_dir(spark, "stream-ingest")
    finish(ingest.land_actions(spark, log_path(data_dir), f"{run}/actions", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/actions").select(*LOG_COLUMNS)


def stream_upsert_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the update deliveries to a stored copy of the log as a stream."""
    run = run_dir(spark, "stream-upsert")
    store = f"{run}/store"
    merge.add_delivery(load_log(spark, data_dir), store, "log", merge.LOG)
    finish(upsert.merge_stream(spark, log_path(data_dir, "action_updates"), store, f"{run}/checkpoint"))
    return merge.read_store(spark, store).select(
        "action_id", "customer_id", "action_time", "type", "category", "shop_score", "received_at"
    )


def stream_csv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the extract's lines as a stream; bad lines go to quarantine."""
    run = run_dir(spark, "stream-csv")
    for q in csv_extract.parse_stream(spark, log_path(data_dir, "log_lines"), LINES_SCHEMA,
                                      f"{run}/good", f"{run}/quarantine", f"{run}/checkpoint"):
        finish(q)
    return spark.read.parquet(f"{run}/good").select(
        "file_name", "line_number", "action_id", "customer_id", "action_time", "type", "category"
    )


def _keys(spark: SparkSession, data_dir: str, name: str, keys: list[str], partition_by=None) -> DataFrame:
    run = run_dir(spark, name)
    finish(figures.keep_distinct_keys(spark, log_path(data_dir), keys, f"{run}/keys",
                                      f"{run}/checkpoint", partition_by))
    return spark.read.parquet(f"{run}/keys")


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = _keys(spark, data_dir, "stream-hourly", figures.HOURLY_KEYS)
    return figures.hourly_from_keys(keys)


def stream_daily_users_by_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = _keys(spark, data_dir, "stream-daily", figures.DAILY_KEYS, ["action_date"])
    return figures.daily_from_keys(keys).select("action_date", "type", "users")


def stream_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = _keys(spark, data_dir, "stream-monthly", figures.MONTHLY_KEYS)
    return figures.monthly_from_keys(keys)


def stream_trailing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing order and cart counts over the actions landed so far, of which
    only the counted columns are kept."""
    run = run_dir(spark, "stream-trailing")
    needed = ["customer_id", "action_time", "action_id", "type"]
    finish(ingest.land_actions(spark, log_path(data_dir), f"{run}/actions", f"{run}/checkpoint", columns=needed))
    landed = spark.read.parquet(f"{run}/actions").select(*needed)
    return labels.trailing_counts(time_parts(landed))


def stream_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer profile, kept current while the log arrives."""
    run = run_dir(spark, "stream-profile")
    finish(profile.keep_profile(spark, log_path(data_dir), f"{run}/counts", f"{run}/profile", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/profile")


def stream_open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products carted and not ordered since, kept current while the log arrives."""
    run = run_dir(spark, "stream-carts")
    finish(carts.keep_open_carts(spark, log_path(data_dir), f"{run}/steps", f"{run}/open", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/open")
