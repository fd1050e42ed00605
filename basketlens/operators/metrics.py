"""Operating metrics: activity series, conversion and category trends.

Distinct counts are written as two-level aggregations (first to the
distinct key, then counted), which keeps partial aggregation map-side and
avoids the row-multiplying expand of several ``count(DISTINCT ...)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.schema import BEHAVIOURS, ORDER, PAGE_VIEW, TOP_K


def hourly_activity(log: DataFrame) -> DataFrame:
    """Per hour of day: distinct (customer, behaviour) pairs and customers."""
    pairs = log.select("action_hour", "customer_id", "type").distinct()
    return (
        pairs.groupBy("action_hour", "customer_id").agg(F.count(F.lit(1)).alias("kinds"))
        .groupBy("action_hour")
        .agg(F.sum("kinds").alias("user_behaviors"), F.count(F.lit(1)).alias("users"))
    )


def monthly_active_users(log: DataFrame) -> DataFrame:
    """Distinct customers per ``yyyy-MM`` month."""
    return (
        log.select("action_month", "customer_id").distinct()
        .groupBy("action_month").agg(F.count(F.lit(1)).alias("users"))
    )


def daily_activity(log: DataFrame) -> DataFrame:
    """Per (month, day of month): behaviour pairs, customers and buyers."""
    pairs = log.select("action_month", "action_day", "customer_id", "type").distinct()
    per_customer = pairs.groupBy("action_month", "action_day", "customer_id").agg(
        F.count(F.lit(1)).alias("kinds"),
        F.bool_or(F.col("type") == F.lit(ORDER)).alias("bought"),
    )
    return per_customer.groupBy("action_month", "action_day").agg(
        F.sum("kinds").alias("user_behaviors"),
        F.count(F.lit(1)).alias("users"),
        F.count_if("bought").alias("buyers"),
    )


def daily_users_by_behavior(log: DataFrame) -> DataFrame:
    """Distinct customers per (date, behaviour text)."""
    return (
        log.select("action_date", "type", "customer_id").distinct()
        .groupBy("action_date", "type").agg(F.count(F.lit(1)).alias("users"))
    )


def conversion_rate(
    actions: DataFrame, source: str = PAGE_VIEW, target: str = ORDER, by: str = "action_month"
) -> DataFrame:
    """Per period: views, orders, viewers, buyers and both conversion rates."""
    t = F.col("type")
    per_customer = actions.groupBy(by, "customer_id").agg(
        F.count_if(t == F.lit(source)).alias("v"), F.count_if(t == F.lit(target)).alias("o")
    )
    return (
        per_customer.groupBy(by)
        .agg(
            F.sum("v").alias("views"), F.sum("o").alias("orders"),
            F.count_if(F.col("v") > 0).alias("viewers"),
            F.count_if(F.col("o") > 0).alias("buyers"),
        )
        .withColumn("order_rate", F.try_divide(F.col("orders").cast("double"), F.col("views")))
        .withColumn("buyer_rate", F.try_divide(F.col("buyers").cast("double"), F.col("viewers")))
    )


def month_column(month: str) -> str:
    return "orders_" + month.replace("-", "_")


def category_orders_by_month(actions: DataFrame, months: list[str]) -> DataFrame:
    """Orders per category, one column per month, ranked by the last month."""
    orders = actions.filter(
        (F.col("type") == F.lit(ORDER)) & F.col("action_month").isin(*months)
    )
    cols = [month_column(m) for m in months]
    wide = orders.groupBy("category").agg(
        *[F.count_if(F.col("action_month") == F.lit(m)).alias(c) for m, c in zip(months, cols)]
    )
    # A global rank over one row per category: the category vocabulary
    # bounds its size.
    rank = F.row_number().over(Window.orderBy(F.desc(cols[-1]), F.asc("category")))
    return wide.withColumn("rank", rank)


def period_change(df: DataFrame, metric: str, period: str = "action_month", keys=()) -> DataFrame:
    """Add the metric of the immediately preceding month, when it has a row.

    A left join with the same table shifted by one month, so months that
    have no row give null rather than the value of an older month.
    """
    prev = df.select(
        *keys,
        F.date_format(F.add_months(F.to_date(F.concat(F.col(period), F.lit("-01"))), 1), "yyyy-MM").alias(period),
        F.col(metric).alias(f"previous_{metric}"),
    )
    return df.join(prev, [*keys, period], "left")


def monthly_active_users_change(log: DataFrame) -> DataFrame:
    mau = period_change(monthly_active_users(log), "users")
    change = F.col("users") - F.col("previous_users")
    return mau.select(
        "action_month", "users", "previous_users", change.alias("change"),
        F.try_divide(change.cast("double"), F.col("previous_users")).alias("change_ratio"),
    )


def conversion_rate_change(actions: DataFrame) -> DataFrame:
    conv = period_change(conversion_rate(actions), "order_rate")
    return conv.select(
        "action_month", "order_rate", F.col("previous_order_rate").alias("previous_rate"),
        (F.col("order_rate") - F.col("previous_order_rate")).alias("rate_change"),
    )


def _month_span(log: DataFrame) -> Column:
    """Every month from the log's first to its last action month."""
    first = log.select(F.min("action_date")).scalar()
    last = log.select(F.max("action_date")).scalar()
    start, end = F.trunc(first, "month"), F.trunc(last, "month")
    return F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))


def category_orders_change(actions: DataFrame, log: DataFrame | None = None) -> DataFrame:
    """Per category and month: orders and change from the previous month.

    Months run from the first to the last action month of ``log`` (default:
    ``actions``), also those without an order."""
    orders = actions.filter(F.col("type") == F.lit(ORDER))
    counts = orders.groupBy("category", "action_month").agg(F.count(F.lit(1)).alias("n"))
    grid = (
        counts.select("category").distinct()
        .select("category", F.explode(_month_span(log or actions)).alias("m"))
        .select("category", F.date_format("m", "yyyy-MM").alias("action_month"))
    )
    filled = grid.join(counts, ["category", "action_month"], "left").withColumn(
        "orders", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    )
    prev = F.lag("orders").over(Window.partitionBy("category").orderBy("action_month"))
    change = F.col("orders") - F.col("previous_orders")
    return filled.withColumn("previous_orders", prev).select(
        "category", "action_month", "orders", "previous_orders", change.alias("change"),
        F.try_divide(change.cast("double"), F.col("previous_orders")).alias("change_ratio"),
    )


def activity_drop(log: DataFrame, threshold: float = 0.5, types=BEHAVIOURS) -> DataFrame:
    """Day-over-day change in customers per behaviour, flagging big falls.

    Every date from the first to the last action date appears, with 0 on
    silent days, so a behaviour that stops shows up as a fall.
    """
    first = log.select(F.min("action_date")).scalar()
    last = log.select(F.max("action_date")).scalar()
    users = daily_users_by_behavior(log.filter(F.col("type").isin(*types)))
    calendar = (
        log.sparkSession.range(1)
        .select(F.explode(F.sequence(first, last)).alias("action_date"))
        .select("action_date", F.explode(F.array(*[F.lit(t) for t in types])).alias("type"))
    )
    filled = calendar.join(users, ["action_date", "type"], "left").withColumn(
        "users", F.coalesce(F.col("users"), F.lit(0)).cast("bigint")
    )
    prev = F.lag("users").over(Window.partitionBy("type").orderBy("action_date"))
    ratio = F.try_divide((F.col("users") - F.col("previous_users")).cast("double"),
                         F.col("previous_users"))
    return (
        filled.withColumn("previous_users", prev)
        .withColumn("change_ratio", ratio)
        .withColumn("dropped", F.coalesce(F.col("change_ratio") <= F.lit(-threshold), F.lit(False)))
        .select("action_date", "type", "users", "previous_users", "change_ratio", "dropped")
    )


def top_values(actions: DataFrame, column: str, behavior: str, k: int = TOP_K,
               count_name: str = "count") -> DataFrame:
    """The ``k`` most frequent values of ``column`` among one behaviour."""
    counts = (
        actions.filter(F.col("type") == F.lit(behavior))
        .groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.desc(count_name), F.asc(column)).limit(k)
    )
    # Ranks the k rows left after the limit.
    rank = F.row_number().over(Window.orderBy(F.desc(count_name), F.asc(column)))
    return counts.select(rank.alias("rank"), column, count_name)


def monthly_kpi_report(actions: DataFrame) -> DataFrame:
    """One row per month: customers, views, orders, buyers, conversion and changes."""
    users = monthly_active_users_change(actions).select("action_month", "users", "change_ratio")
    conv = conversion_rate(actions)
    rate = conversion_rate_change(actions).select("action_month", "rate_change")
    return (
        users.join(conv, "action_month").join(rate, "action_month")
        .select("action_month", "users", "views", "orders", "buyers", "order_rate",
                F.col("change_ratio").alias("users_change_ratio"), "rate_change")
    )


def daily_figures(log: DataFrame) -> DataFrame:
    """Actions and distinct customers per date and behaviour, as spelled."""
    keys = [F.to_date("action_time").alias("action_date"), "type"]
    return log.groupBy(*keys).agg(F.count("*").alias("actions"), F.count_distinct("customer_id").alias("users"))


def changed_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Daily figures that differ between two tables of them; a missing one is 0."""
    names = ["actions", "users"]
    sides = {"before": before, "after": after}
    rows = [
        table.select("action_date", "type", *[(F.col(name) if side == own else F.lit(0)).cast("long").alias(f"{name}_{side}") for name in names for side in sides])
        for own, table in sides.items()
    ]
    columns = [f"{name}_{side}" for name in names for side in sides]
    both = rows[0].unionByName(rows[1]).groupBy("action_date", "type").agg(*[F.sum(column).alias(column) for column in columns])
    return both.filter("actions_before <> actions_after or users_before <> users_after")
