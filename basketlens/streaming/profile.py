"""Keep the customer profile current while actions arrive.

Each batch adds its counts per customer and day, day part, category and product
to tables of such counts, in a folder of its own that a repeated batch replaces.
The profile is then written anew from the sums: every customer's windows end on
the latest date seen, so labels move for customers without new actions too.
Sums don't depend on the order or size of batches, and late actions count on
their own day.  A batch reads no old actions, only counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.functions.time import time_parts
from basketlens.operators.labels import PROFILE_COUNTS, profile_of_counts
from basketlens.schema import AS_OF, LOG_SCHEMA
from basketlens.sources.tables import write_table
from basketlens.streaming.common import prefer_disk_state, read_stream


def add_batch(spark: SparkSession, actions: DataFrame, batch_id: int, counts_dir: str, profile_path: str, as_of: str) -> None:
    """Add new actions, each of them once, and write the profile anew."""
    totals = {}
    for name, (count, keys) in PROFILE_COUNTS.items():
        count(actions).write.mode("overwrite").parquet(f"{counts_dir}/{name}/batch={batch_id}")
        stored = spark.read.parquet(f"{counts_dir}/{name}").filter(F.col("batch") <= batch_id)
        sums = [F.sum(column).alias(column) for column in stored.columns if column not in (*keys, "batch")]
        totals[name] = stored.groupBy(*keys).agg(*sums)
    write_table(profile_of_counts(totals, as_of), profile_path)


def keep_profile(
    spark: SparkSession,
    source: str,
    counts_dir: str,
    profile_path: str,
    checkpoint: str,
    as_of: str = AS_OF,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start a stream that keeps the profile at ``profile_path`` current.

    Repeats of an action are dropped whenever they come: the ids seen so far are
    the stream's only state, and it is on disk."""
    prefer_disk_state(spark)
    needed = ["customer_id", "product_id", "action_time", "action_id", "type", "category"]
    stream = read_stream(spark, source, LOG_SCHEMA, max_files).select(*needed).dropDuplicates(["action_id"])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            add_batch(spark, time_parts(batch), batch_id, counts_dir, profile_path, as_of)
        finally:
            batch.unpersist()

    return (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
