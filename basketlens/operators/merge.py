"""A stored behaviour log that later deliveries are added to.

A delivery is written into a folder of its own and touches nothing else, so it
costs what it brings, however large the log is.  Readers resolve each action to
its current version, in the same shuffle that drops repeated actions from a plain
log.  Delivering the same rows again replaces their folder and changes nothing,
and the order of deliveries doesn't matter.  ``compact`` starts a new store from
the current versions when old ones take too much room.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from basketlens.schema import LOG_COLUMNS, LOG_SCHEMA
from basketlens.sources.tables import deal_out

STORE_SCHEMA = StructType([*LOG_SCHEMA.fields, StructField("priority", IntegerType(), True)])
#: Which delivery wins if two versions landed at the same time: raw extracts
#: (which have no landing time) give way to the log, and the log to updates.
EXTRACT, LOG, UPDATE = range(3)


def add_delivery(rows: DataFrame, store_path: str, name: str, priority: int = UPDATE) -> None:
    """Add rows of the log's columns as the delivery ``name``."""
    rows.select(*LOG_COLUMNS, F.lit(priority).alias("priority")).write.mode("overwrite").parquet(f"{store_path}/delivery={name}")


def current_versions(rows: DataFrame) -> DataFrame:
    """One row per action: the one that landed last.

    Most actions have one version, so rows are dealt out by action first: reducing
    them before the shuffle would sort all that a task reads, to drop very little."""
    payload = [c for c in LOG_COLUMNS if c not in ("action_id", "received_at")]
    best = F.max(F.struct("received_at", "priority", F.struct(*payload).alias("row"))).alias("best")
    return deal_out(rows, "action_id").groupBy("action_id").agg(best).select("action_id", "best.received_at", "best.row.*").select(*LOG_COLUMNS)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The log with each action once, in its current version."""
    return current_versions(spark.read.schema(STORE_SCHEMA).parquet(store_path))


def compact(spark: SparkSession, store_path: str, new_path: str) -> None:
    """Start a store at ``new_path`` that holds only current versions."""
    add_delivery(read_store(spark, store_path), new_path, "compacted", LOG)
