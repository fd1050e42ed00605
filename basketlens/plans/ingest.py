"""Ingest, quarantine, export and merge jobs, and the two end-to-end jobs
that start from the raw CSV extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from basketlens.functions.time import time_parts
from basketlens.operators import merge, metrics
from basketlens.plans.common import load_log, log_path
from basketlens.plans.labels import publish_profile
from basketlens.plans.tags import publish_recommendations
from basketlens.schema import ACTION_COLUMNS, BEHAVIOURS, LOG_SCHEMA
from basketlens.session import table_path
from pyspark import StorageLevel

from basketlens.sources.csv_lines import bad_lines, classify_lines, first_lines, good_actions
from basketlens.sources.tables import actions_once, publish, read_event_log, write_table

LINES_SCHEMA = StructType([
    StructField("file_name", StringType(), True),
    StructField("line_number", LongType(), True),
    StructField("line", StringType(), True),
])


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the CSV extract, read with their declared schema."""
    return spark.read.schema(LINES_SCHEMA).parquet(log_path(data_dir, "log_lines"))


def ingest_lines(spark: SparkSession, lines: DataFrame, name: str) -> DataFrame:
    """Validate every data line, quarantine the bad ones, publish the good ones.

    Lines are classified once; both outputs read the persisted verdicts
    (recomputed from the lines if an executor holding them is lost).
    """
    classified = classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish(spark, bad_lines(classified, classified=True), table_path(spark, f"{name}_quarantine"))
        return publish(spark, good_actions(classified, classified=True), table_path(spark, name))
    finally:
        classified.unpersist()


def ingest_csv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV extract into typed actions, setting bad lines aside."""
    return ingest_lines(spark, read_lines(spark, data_dir), "csv_extract")


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data lines of the extract that cannot be parsed as actions."""
    return bad_lines(read_lines(spark, data_dir))


def _extract_actions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    good = ingest_lines(spark, read_lines(spark, data_dir), name)
    return time_parts(actions_once(good.select(*ACTION_COLUMNS)))


def april_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label job end to end: parse the extract, publish the profile."""
    actions = _extract_actions(spark, data_dir, "april_extract_for_labels")
    return publish_profile(spark, actions, "april_user_profile", False)


def april_recommend_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag job end to end: parse the extract, publish recommendations
    and the gender ranking."""
    actions = _extract_actions(spark, data_dir, "april_extract_for_tags")
    return publish_recommendations(
        spark, actions, "april_recommend_tags", False, with_ranking="april_group_top_tags"
    ).drop("rank")


def quarantine_unknown_behaviours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside actions whose behaviour is not one of the five known names."""
    log = load_log(spark, data_dir)
    unknown = (
        log.filter(~F.col("type").isin(*BEHAVIOURS) | F.col("type").isNull())
        .select("action_id", "customer_id", "action_time", "type")
        .dropDuplicates(["action_id"])
    )
    return publish(spark, unknown, table_path(spark, "unknown_behaviour_quarantine"))


def export_action_log_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the log as UTF-8 CSV with a header and read it back."""
    path = table_path(spark, "action_log_csv")
    write_table(load_log(spark, data_dir), path, "csv")
    return read_event_log(spark, path, LOG_SCHEMA)


def merge_deliveries(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Store the log, add the later deliveries, and return the current versions."""
    merge.add_delivery(load_log(spark, data_dir), store, "log", merge.LOG)
    merge.add_delivery(spark.read.schema(LOG_SCHEMA).parquet(log_path(data_dir, "action_updates")), store, "updates")
    return merge.read_store(spark, store)


def upsert_action_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge later deliveries into a stored copy of the log, in place."""
    return merge_deliveries(spark, data_dir, table_path(spark, "action_log_store"))


def append_csv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw CSV extract into a stored copy of the log.

    Bad lines go to quarantine.  Actions that the log has already stay as they
    are; of several lines for one action, the first counts.  Loading the same
    lines again replaces their delivery and changes nothing."""
    store = table_path(spark, "extended_action_log")
    merge.add_delivery(load_log(spark, data_dir), store, "log", merge.LOG)
    good = ingest_lines(spark, read_lines(spark, data_dir), "appended_csv_extract")
    merge.add_delivery(first_lines(good).withColumn("received_at", F.lit(None).cast("timestamp_ntz")), store, "csv_extract", merge.EXTRACT)
    return merge.read_store(spark, store)


def restate_daily_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the published daily figures after later deliveries.

    Publishes the figures of the log, merges the deliveries, lists every figure
    that they change in ``daily_figures_changes``, and then replaces the figures."""
    figures = table_path(spark, "daily_figures")
    before = publish(spark, metrics.daily_figures(actions_once(load_log(spark, data_dir))), figures)
    merged = merge_deliveries(spark, data_dir, table_path(spark, "restated_log_store"))
    after = publish(spark, metrics.daily_figures(merged), table_path(spark, "daily_figures_restated"))
    changes = publish(spark, metrics.changed_figures(before, after), table_path(spark, "daily_figures_changes"))
    write_table(after, figures)
    return changes
