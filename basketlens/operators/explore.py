"""Data profiling and audience and shop breakdowns."""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.filters import normalize_columns


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, type, total rows and non-null values."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").alias("non_null_count"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.col("__rows").alias("row_count"), F.explode(F.array(*entries)).alias("e")).select(
        F.col("e.position").cast("int").alias("position"),
        F.col("e.column_name").alias("column_name"),
        F.col("e.data_type").alias("data_type"),
        "row_count",
        F.col("e.non_null_count").alias("non_null_count"),
    )


def describe_column(df: DataFrame, column: str) -> DataFrame:
    """Count, distinct values, most frequent value (ties to the smallest),
    its frequency, and the first and last values."""
    c = F.col(column)
    freq = df.filter(c.isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.struct((-F.col("n")).alias("neg"), c.alias("v")))
    return freq.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        top["v"].alias("top"),
        (-top["neg"]).alias("freq"),
        F.min(c).alias("first"),
        F.max(c).alias("last"),
    )


def user_dimension(log: DataFrame) -> DataFrame:
    """Distinct customer attribute tuples."""
    return normalize_columns(log, keep="user").distinct()


def shop_dimension(log: DataFrame, min_score: float = 0.0) -> DataFrame:
    """Distinct shop attribute tuples with a score above ``min_score``."""
    return normalize_columns(log.filter(F.col("shop_score") > F.lit(min_score)), keep="shop").distinct()


def value_distribution(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count and share of each non-null value of each column, as text."""
    stacked = df.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value"))
                for c in columns
            ])
        ).alias("e")
    ).select("e.attribute", "e.value").filter(F.col("value").isNotNull())
    counts = stacked.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("attribute"))
    return counts.withColumn("share", F.col("count") / total)


def group_mean(df: DataFrame, key: str, value: str, name: str | None = None) -> DataFrame:
    """Mean of ``value`` per ``key``, with its ascending rank."""
    out = name or f"mean_{value}"
    means = df.groupBy(key).agg(F.avg(value).alias(out))
    # A global rank over one row per group.
    rank = F.row_number().over(Window.orderBy(F.asc(out), F.asc(key)))
    return means.withColumn("rank", rank.cast("int"))


#: Parts of a group that are numbered by tasks of their own.
_PARTS = 64


def _numbered(rows: DataFrame, key: str) -> DataFrame:
    """Number the rows of each group from 1 (``_place``) and add their count
    (``_n``).  Each part of a group is numbered by itself and then moved up by
    the sizes of the parts before it, so that no task takes a whole group."""
    parted = rows.withColumn("_part", F.pmod("_row", F.lit(_PARTS)))
    group = Window.partitionBy(key)
    sizes = parted.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(group.orderBy("_part")) - F.col("_size")
    sizes = sizes.select(key, "_part", before.alias("_before"), F.sum("_size").over(group).alias("_n"))
    place = F.row_number().over(Window.partitionBy(key, "_part").orderBy("_row", "_v"))
    return parted.withColumn("_place", place).join(sizes, [key, "_part"]).withColumn("_place", F.col("_place") + F.col("_before"))


def _draws(numbered: DataFrame, key: str, n_boot: int, seed: int) -> DataFrame:
    """The place that each row draws in each resample.

    A few rows make very many draws, so the rows are dealt to a fixed number of
    tasks first; sized by their own bytes, they would all stay in one."""
    tasks = int(numbered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repeated = numbered.repartition(tasks, "_row", "_place").select(
        key, "_row", "_place", "_n", F.explode(F.sequence(F.lit(1), F.lit(n_boot))).alias("_rep")
    )
    drawn = F.pmod(F.xxhash64(F.lit(seed), "_row", "_place", "_rep"), F.col("_n")) + 1
    return repeated.select(key, "_rep", drawn.alias("_place"))


def group_mean_ci(
    df: DataFrame,
    key: str,
    value: str,
    id_cols: list[str],
    n_boot: int = 1000,
    level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Percentile bootstrap interval of each group's mean.

    Every group of n rows is resampled ``n_boot`` times by n draws with
    replacement.  Each row makes one draw per resample: a hash of (seed, row,
    resample) names the row drawn.  Rows of a group are numbered by their
    hashes, so the result doesn't depend on how they are stored.
    """
    row = F.xxhash64(*[F.col(c) for c in id_cols])
    numbered = _numbered(df.select(key, F.col(value).alias("_v"), row.alias("_row")), key)
    # The draws are many times the rows, but planned as if they were as few, and
    # would be broadcast; the hint makes the rows the side that is looked up.
    means = (
        _draws(numbered, key, n_boot, seed)
        .join(numbered.select(key, "_place", "_v").hint("shuffle_hash"), [key, "_place"])
        .groupBy(key, "_rep").agg(F.avg("_v").alias("_m"))
    )
    lo, hi = (1.0 - level) / 2.0, 1.0 - (1.0 - level) / 2.0
    bounds = means.groupBy(key).agg(F.percentile("_m", F.array(F.lit(lo), F.lit(hi))).alias("_b"))
    stats = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"))
    return stats.join(bounds, key).select(key, "n", "mean", F.col("_b")[0].alias("lower"), F.col("_b")[1].alias("upper"))


def shop_category_report(shops: DataFrame) -> DataFrame:
    """Per shop category: shops, share, mean followers, members and score."""
    per = shops.groupBy("shop_category").agg(
        F.count(F.lit(1)).alias("shops"),
        F.avg("fans_number").alias("mean_fans"),
        F.avg("vip_number").alias("mean_vip"),
        F.avg("shop_score").alias("mean_score"),
    )
    share = F.col("shops") / per.select(F.sum("shops")).scalar()
    return per.select("shop_category", "shops", share.alias("share"),
                      "mean_fans", "mean_vip", "mean_score")


def preview(df: DataFrame, order_by: list, n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order."""
    return df.orderBy(*order_by).limit(n)
