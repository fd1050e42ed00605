"""Customers over time: attribute versions, turnover and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.filters import filter_period
from basketlens.schema import BEHAVIOURS, NEVER_PURCHASED, NO

#: Attributes of a customer that can change.
ATTRIBUTES = ["gender", "age_range", "customer_register_date", "customer_level", "city_level"]


def customer_history(log: DataFrame) -> DataFrame:
    """Each customer's attributes as versions with the time they are valid.

    A version starts at an action whose attributes differ from those of the
    action before, in order of time and id; nulls are equal.  Copies of an
    action stand side by side in that order and change nothing.

    Changes are first sought within each day of a customer, whose first action
    is kept too.  Comparing what is left across days finds the changes between
    them, so the days of a very active customer spread over tasks.
    """
    values = F.struct(*ATTRIBUTES)
    when = ["action_time", "action_id"]

    def changes(rows: DataFrame, *within: str) -> DataFrame:
        before = F.lag("values").over(Window.partitionBy(*within).orderBy(*when))
        return rows.withColumn("before", before).filter(~F.col("before").eqNullSafe(F.col("values"))).drop("before")

    rows = log.select("customer_id", *when, F.to_date("action_time").alias("day"), values.alias("values"))
    versions = changes(changes(rows, "customer_id", "day"), "customer_id")
    order = Window.partitionBy("customer_id").orderBy(*when)
    return versions.select(
        "customer_id", F.row_number().over(order).alias("version"), "values.*",
        F.col("action_time").alias("valid_from"), F.lead("action_time").over(order).alias("valid_to"),
    )


def customer_turnover(log: DataFrame, before: str, after: str) -> DataFrame:
    """Per behaviour, and for ``All`` of any name: customers active in the month
    ``before``, in the month ``after``, in both, and in one of them only."""
    kinds = {"All": F.lit(True)} | {name: F.col("type") == F.lit(name) for name in BEHAVIOURS}
    months = {"b": before, "a": after}
    active = [
        F.bool_or(of_kind & (F.col("action_month") == month)).alias(f"{side}{place}")
        for place, of_kind in enumerate(kinds.values()) for side, month in months.items()
    ]
    customers = filter_period(log, [before, after]).groupBy("customer_id").agg(*active)
    counts = customers.agg(*[
        F.count_if(condition).alias(f"{name}{place}")
        for place in range(len(kinds))
        for name, condition in {
            "kept": F.col(f"b{place}") & F.col(f"a{place}"),
            "lost": F.col(f"b{place}") & ~F.col(f"a{place}"),
            "gained": ~F.col(f"b{place}") & F.col(f"a{place}"),
        }.items()
    ])
    rows = [
        F.struct(F.lit(kind).alias("type"), *[F.col(f"{name}{place}").alias(name) for name in ("kept", "lost", "gained")])
        for place, kind in enumerate(kinds)
    ]
    users = {"users_before": F.col("kept") + F.col("lost"), "users_after": F.col("kept") + F.col("gained")}
    change = F.try_divide((F.col("users_after") - F.col("users_before")).cast("double"), F.col("users_before"))
    return counts.select(F.inline(F.array(*rows))).withColumns(users).select(
        "type", "users_before", "users_after", "kept", "lost", "gained", change.alias("change_ratio")
    )


def customer_segments(profile: DataFrame) -> DataFrame:
    """Name each customer's segment, by the first rule that applies.

    ``inactive``: no action in the last 15 days of the log; ``prospect``: never
    ordered; ``lapsing``: no order in those days; ``new_buyer``: one order;
    ``loyal``: several.  ``profile`` has the labels that the rules read.
    """
    segment = (
        F.when(F.col("count_15_active").isNull(), "inactive")
        .when(F.col("order_again") == NEVER_PURCHASED, "prospect")
        .when(F.col("count_15_order").isNull(), "lapsing")
        .when(F.col("order_again") == NO, "new_buyer")
        .otherwise("loyal")
    )
    return profile.select("customer_id", segment.alias("segment"), "order_days", "order_again", "count_15_order", "count_15_active")
