"""Keep the list of open carts current while actions arrive.

Each batch adds its cart adds and latest orders, counted per customer and
product, in a folder of its own that a repeated batch replaces.  The list is
written anew from all of them, so an order removes a product also when it
arrives before the cart add or long after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.operators.filters import filter_behavior
from basketlens.operators.products import cart_steps, open_carts
from basketlens.schema import LOG_SCHEMA, ORDER, SAVED_CART
from basketlens.sources.tables import write_table
from basketlens.streaming.common import prefer_disk_state, read_stream


def add_batch(spark: SparkSession, actions: DataFrame, batch_id: int, steps_dir: str, list_path: str) -> None:
    """Add new actions, each of them once, and write the list anew."""
    cart_steps(actions).write.mode("overwrite").parquet(f"{steps_dir}/batch={batch_id}")
    write_table(open_carts(spark.read.parquet(steps_dir).filter(F.col("batch") <= batch_id)), list_path)


def keep_open_carts(
    spark: SparkSession, source: str, steps_dir: str, list_path: str, checkpoint: str, max_files: int | None = None
) -> StreamingQuery:
    """Start a stream that keeps the list at ``list_path`` current.

    Repeats of an action are dropped whenever they come: the ids of cart adds and
    orders seen so far are the stream's only state, and it is on disk."""
    prefer_disk_state(spark)
    needed = ["customer_id", "product_id", "action_time", "action_id", "type"]
    stream = filter_behavior(read_stream(spark, source, LOG_SCHEMA, max_files), [SAVED_CART, ORDER]).select(*needed)
    return (
        stream.dropDuplicates(["action_id"])
        .writeStream.foreachBatch(lambda batch, batch_id: add_batch(spark, batch, batch_id, steps_dir, list_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
