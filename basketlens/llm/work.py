"""Intermediate tables of one run, kept in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.session import drop_work_table, shared_dir, work_table


class WorkTables:
    """Parquet tables that a job writes and reads again, removed at its end.

    Every executor can read them, so losing one executor never loses a table.
    Results that must outlive the block go through ``keep``.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: list[str] = []

    def __enter__(self) -> WorkTables:
        return self

    def __exit__(self, *_) -> None:
        for path in self._paths:
            drop_work_table(self.spark, path)

    def store(self, frame: DataFrame, name: str) -> DataFrame:
        path = work_table(self.spark, name)
        self._paths.append(path)
        frame.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def keep(self, frame: DataFrame) -> DataFrame:
        """The frame as a checkpoint, which Spark removes when it is unused."""
        return checkpointed(frame)


def checkpointed(frame: DataFrame) -> DataFrame:
    """Cut the lineage with a copy in the shared checkpoint folder."""
    spark = frame.sparkSession
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return frame.checkpoint()
