"""Land the behaviour log from a stream, each action once, split by date.

Each micro-batch is de-duplicated on ``action_id`` and then anti-joined
with the already landed rows of the dates it touches (copies of one action
are identical, so they share a date partition).  The landed table itself is
the de-duplication state: nothing grows in executor memory, and a replayed
batch after a failure writes only what is still missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.schema import LOG_COLUMNS, LOG_SCHEMA
from basketlens.streaming.common import read_if_present, read_stream

#: Tasks that share the actions of one date, and so its files in a batch at most.
_PARTS_PER_DATE = 16


def once_by_date(rows: DataFrame) -> DataFrame:
    """Each action once, dealt to tasks by date for writing.

    One shuffle serves both: copies of an action meet in one part of their date,
    and a task writes few dates.  Adaptive execution merges small parts."""
    part = F.pmod(F.xxhash64("action_id"), F.lit(_PARTS_PER_DATE))
    return (
        rows.withColumn("_part", part).repartition("action_date", "_part")
        .dropDuplicates(["action_date", "_part", "action_id"]).drop("_part")
    )


def _append(rows: DataFrame, table: str) -> None:
    once_by_date(rows).write.mode("append").partitionBy("action_date").parquet(table)


def land_batch(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Append the actions of ``batch`` that ``table`` does not hold yet."""
    landed = read_if_present(spark, table)
    if landed is None:
        _append(batch.withColumn("action_date", F.to_date("action_time")), table)
        return
    rows = batch.withColumn("action_date", F.to_date("action_time")).persist()
    try:
        # the batch's dates as literals, so that only their folders are listed and read
        dates = [row.action_date for row in rows.select("action_date").distinct().collect()]
        seen = landed.select("action_id", "action_date").filter(F.col("action_date").isin(dates))
        _append(rows.join(seen, ["action_id", "action_date"], "left_anti"), table)
    finally:
        rows.unpersist()


def land_actions(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
    columns: list[str] = LOG_COLUMNS,
) -> StreamingQuery:
    """Start the landing stream from Parquet files at ``source``.

    ``columns`` are those to land; ``action_id`` and ``action_time`` are needed."""
    stream = read_stream(spark, source, LOG_SCHEMA, max_files).select(*columns)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        land_batch(spark, batch, table)

    return (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
