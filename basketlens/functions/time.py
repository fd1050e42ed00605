"""Calendar parts of the action time, without the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.schema import DAY_PARTS


def time_parts(df: DataFrame, column: str = "action_time") -> DataFrame:
    """Add ``action_hour``, ``action_day``, ``action_month`` and ``action_date``."""
    ts = F.col(column)
    return df.withColumns(
        {
            "action_hour": F.hour(ts),
            "action_day": F.dayofmonth(ts),
            "action_month": F.date_format(ts, "yyyy-MM"),
            "action_date": F.to_date(ts),
        }
    )


def day_part_ordinal(hour: Column) -> Column:
    """0-based position of the day part holding ``hour``; null outside 0-23."""
    expr = None
    for i, (lo, hi, _) in enumerate(DAY_PARTS):
        cond = hour.between(lo, hi)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def day_part_label(ordinal: Column) -> Column:
    """Label of a day-part ordinal."""
    labels = F.array(*[F.lit(label) for _, _, label in DAY_PARTS])
    return F.element_at(labels, ordinal + 1)


def day_part(df: DataFrame, column: str = "action_hour") -> DataFrame:
    """Add ``hour_bin``, the day part of the hour (inclusive bounds)."""
    return df.withColumn("hour_bin", day_part_label(day_part_ordinal(F.col(column))))
