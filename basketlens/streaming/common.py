"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def source_path(path: str) -> str:
    """A file-stream path: folders as they are; a single file as a one-file glob."""
    stripped = path.rstrip("/")
    if stripped.endswith(".parquet") and not stripped.endswith("]"):
        return stripped[:-1] + "[" + stripped[-1] + "]"
    return stripped


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source_path(path))


def prefer_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (spills to local disk, checkpointed
    to the shared folder) unless the session chose a provider already."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def finish(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input."""
    query.awaitTermination()
    return query


def read_if_present(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first write."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
