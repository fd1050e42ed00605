"""Keep activity figures current from a stream of actions.

Each stream keeps the distinct keys behind one figure (for example
(hour, customer, behaviour)) with ``dropDuplicates`` and appends new keys to
a Parquet sink; Spark's file sink and checkpoint make that exactly-once.
The figures are aggregates over the key table, so late actions simply add
keys for their own hour, date or month, whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.functions.time import time_parts
from basketlens.schema import LOG_SCHEMA
from basketlens.streaming.common import prefer_disk_state, read_stream

# Distinct keys kept for each figure.
HOURLY_KEYS = ["action_hour", "customer_id", "type"]
DAILY_KEYS = ["action_date", "type", "customer_id"]
MONTHLY_KEYS = ["action_month", "customer_id"]


def keep_distinct_keys(
    spark: SparkSession,
    source: str,
    keys: list[str],
    sink: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start a stream that appends each new distinct key tuple to ``sink``."""
    prefer_disk_state(spark)
    stream = time_parts(read_stream(spark, source, LOG_SCHEMA, max_files))
    keyed = stream.select(*keys).dropDuplicates(keys)
    writer = (
        keyed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(sink)


def hourly_from_keys(pairs: DataFrame) -> DataFrame:
    """Hourly figures from distinct (hour, customer, behaviour) keys."""
    return (
        pairs.groupBy("action_hour", "customer_id").agg(F.count(F.lit(1)).alias("kinds"))
        .groupBy("action_hour")
        .agg(F.sum("kinds").alias("user_behaviors"), F.count(F.lit(1)).alias("users"))
    )


def daily_from_keys(keys: DataFrame) -> DataFrame:
    """Customers per (date, behaviour) from distinct keys."""
    return keys.groupBy("action_date", "type").agg(F.count(F.lit(1)).alias("users"))


def monthly_from_keys(keys: DataFrame) -> DataFrame:
    """Active customers per month from distinct keys."""
    return keys.groupBy("action_month").agg(F.count(F.lit(1)).alias("users"))

