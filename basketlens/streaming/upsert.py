"""Merge later deliveries into the stored log continuously."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketlens.operators import merge
from basketlens.schema import LOG_SCHEMA
from basketlens.streaming.common import read_stream


def merge_stream(
    spark: SparkSession,
    updates_source: str,
    store: str,
    checkpoint: str,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start a stream that adds each batch of updates to ``store``.

    The stored log keeps the latest version of each action, whatever the order
    of deliveries, so the result doesn't depend on how updates are cut into
    batches.  A batch repeated after a failure replaces its own delivery.
    """
    stream = read_stream(spark, updates_source, LOG_SCHEMA, max_files)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merge.add_delivery(batch, store, f"updates-{batch_id}")

    return (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
