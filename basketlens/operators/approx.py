"""Approximate counts for logs too large for exact distinct counts.

Distinct counts use HyperLogLog++ buffers that merge map-side, so no
shuffle of customer ids is needed; the top-k uses a bounded frequent-items
sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.schema import PAGE_VIEW


def approx_distinct_customers(log: DataFrame, keys: list[str], name: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per group (relative error about ``rsd``)."""
    return log.groupBy(*keys).agg(F.approx_count_distinct("customer_id", rsd).alias(name))


def approx_top_values(actions: DataFrame, column: str, behavior: str = PAGE_VIEW, k: int = 10,
                      max_tracked: int = 10000, name: str = "estimate") -> DataFrame:
    """Estimated ``k`` most frequent values with bounded memory per task."""
    top = actions.filter(F.col("type") == F.lit(behavior)).agg(
        F.expr(f"approx_top_k(`{column}`, {int(k)}, {int(max_tracked)})").alias("top")
    )
    return top.select(F.explode("top").alias("e")).select(
        F.col("e.item").alias(column), F.col("e.count").cast("bigint").alias(name)
    )
