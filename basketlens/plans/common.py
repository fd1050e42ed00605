"""Shared loading steps of the table-level jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contextlib import contextmanager

from basketlens.functions.time import time_parts
from basketlens.operators.filters import filter_behavior
from basketlens.session import drop_work_table, work_table
from basketlens.sources.tables import actions_once, read_action_log


def log_path(data_dir: str, name: str = "action_log") -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The behaviour log as delivered, repeats included."""
    return read_action_log(spark, log_path(data_dir))


def load_actions(spark: SparkSession, data_dir: str, types: str | list[str] | None = None) -> DataFrame:
    """One row per action id, with calendar parts of the action time.

    Copies of an action agree, so a choice of behaviours (``types``) is made
    before copies are dropped: it reaches the scan and spares the shuffle."""
    log = load_log(spark, data_dir)
    return time_parts(actions_once(filter_behavior(log, types) if types else log))


@contextmanager
def materialized_actions(spark: SparkSession, actions: DataFrame, name: str):
    """Write de-duplicated actions once and yield the stored table.

    Jobs with many branches over the same actions (the profile, the tag
    pipeline) then scan one compact Parquet table instead of repeating the
    de-duplication shuffle in every branch.  The table lives under the
    shared checkpoint folder and is removed when the block ends, so use it
    only for work that is written out inside the block.
    """
    path = work_table(spark, name)
    actions.write.mode("overwrite").parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        drop_work_table(spark, path)
