"""Load the behaviour log, publish results and read them back."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from basketlens.schema import LOG_SCHEMA

# CSV options that keep text exactly: RFC 4180 quoting with doubled quotes,
# blanks kept, times to the microsecond.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
# Reading: a null is an unquoted empty field and an empty text is "".  The
# parser reports unquoted empty fields as the null marker, so a marker that
# never occurs in text (NUL) keeps the two apart.
CSV_READ_OPTIONS = dict(CSV_OPTIONS, multiLine="true", nullValue="\u0000", emptyValue="")
# Writing: nulls as empty fields, empty text quoted.
# Text may hold line breaks, so a file is read by one task: files stay small.
CSV_WRITE_OPTIONS = dict(CSV_OPTIONS, nullValue="", emptyValue='""', maxRecordsPerFile="200000")


def read_action_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored behaviour log (Parquet) with the declared log schema."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Load a stored log or a published result."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    return reader.load(path)


def read_event_log(spark: SparkSession, path: str, schema=LOG_SCHEMA) -> DataFrame:
    """Read a UTF-8 CSV behaviour log with a header and typed event times.

    Rows that do not fit the schema fail the read rather than turn into nulls.
    Whole numbers of type INT may be written with a fraction of zero (``5.0``),
    as data frame tools do for columns with gaps.
    """
    whole = [field.name for field in schema.fields if field.dataType.simpleString() == "int"]
    as_written = StructType([StructField(f.name, DoubleType() if f.name in whole else f.dataType, f.nullable) for f in schema.fields])
    read = (
        spark.read.schema(as_written)
        .options(**CSV_READ_OPTIONS)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .csv(path)
    )
    number = {name: F.col(name) for name in whole}
    fits = {name: value.isNull() | (value == value.cast("int")) for name, value in number.items()}
    wrong = {name: F.raise_error(F.concat(F.lit(f"{name} is not a whole number: "), value.cast("string"))) for name, value in number.items()}
    return read.withColumns({name: F.when(fits[name], number[name].cast("int")).otherwise(wrong[name].cast("int")) for name in whole})


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> None:
    """Publish ``df`` at ``path``, replacing earlier output."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def publish(spark: SparkSession, df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table."""
    write_table(df, path, "parquet", partition_by)
    return read_table(spark, path)


#: Rows that a task sorts at most when a large table is dealt out by a key.
TASK_ROWS = 400_000


def deal_out(rows: DataFrame, key: str) -> DataFrame:
    """Bring rows of equal ``key`` together, in more tasks the more rows there are.

    A table of more than ``TASK_ROWS`` gets a fixed number of tasks, at least the
    session's shuffle partitions: left to Spark, small ones would be joined by their
    compressed size, and then have to spill."""
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    needed = 0 if rows.isStreaming else math.ceil(rows.count() / TASK_ROWS)
    return rows.repartition(max(needed, usual), key) if needed > 1 else rows.repartition(key)


def actions_once(log: DataFrame) -> DataFrame:
    """Keep one row per ``action_id``; rows sharing an id are copies.

    The shuffle is keyed on the action id, which is spread evenly even when
    one customer holds a large share of the log.  Copies are few, so rows are
    dealt out first and sorted once, not before the shuffle as well.
    """
    return deal_out(log, "action_id").dropDuplicates(["action_id"])
