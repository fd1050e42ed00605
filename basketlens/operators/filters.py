"""Projections and filters over the behaviour log."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of each subject area of the log.
SUBJECT_COLUMNS = {
    "user": ["gender", "customer_id", "age_range", "customer_register_date",
             "customer_level", "city_level"],
    "action": ["customer_id", "product_id", "action_time", "action_id", "type"],
    "product": ["product_id", "brand", "category", "product_market_date"],
    "shop": ["shop_id", "vender_id", "fans_number", "vip_number",
             "shop_register_date", "shop_category", "shop_score"],
}


def normalize_columns(
    df: DataFrame,
    renames: Mapping[str, str] | None = None,
    keep: Iterable[str] | str | None = None,
) -> DataFrame:
    """Rename input columns to the log's names and project a subject area."""
    if renames:
        df = df.withColumnsRenamed(dict(renames))
    if keep is None:
        return df
    cols = SUBJECT_COLUMNS[keep] if isinstance(keep, str) else list(keep)
    return df.select(*cols)


def filter_behavior(log: DataFrame, types: Iterable[str] | str) -> DataFrame:
    """Keep actions of the given behaviours, matched exactly."""
    names = [types] if isinstance(types, str) else list(types)
    return log.filter(F.col("type").isin(*names))


def filter_period(log: DataFrame, months: Iterable[str], exclude: bool = False) -> DataFrame:
    """Keep (or drop) actions of the given ``yyyy-MM`` months."""
    cond = F.col("action_month").isin(*list(months))
    return log.filter(~cond if exclude else cond)


def latest_date(log: DataFrame):
    """Scalar subquery: the latest ``action_date`` of ``log``."""
    return log.select(F.max("action_date")).scalar()


def filter_trailing_days(log: DataFrame, n: int) -> DataFrame:
    """Keep the last ``n`` calendar days, ending on the log's latest date."""
    return log.filter(F.col("action_date") > F.date_sub(latest_date(log), n))


def exclude_unknown(log: DataFrame, column: str = "gender", value: str = "U") -> DataFrame:
    """Drop a sentinel value but keep nulls."""
    return log.filter(~F.col(column).eqNullSafe(F.lit(value)))
