"""Per-customer behavioural labels.

Every label operator takes actions that are already one row per action id
and carry ``time_parts`` columns, and returns one row per customer in them.
Labels are built from a few pre-aggregated grains (customer-day,
customer-behaviour-day part, customer-behaviour-category, customer-product)
so that a customer holding a large share of the log is reduced map-side
before any shuffle keyed on the customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.time import day_part_label, day_part_ordinal
from basketlens.operators.filters import latest_date
from basketlens.schema import (
    AS_OF,
    COMMENT,
    FOLLOW,
    NEVER_PURCHASED,
    NO,
    ORDER,
    PAGE_VIEW,
    SAVED_CART,
    SAVED_CART_MISSPELLED,
    TRAILING_WINDOWS,
    YES,
)

# Behaviours with their own labels, and the column prefix of each.
LABELLED = ((PAGE_VIEW, "pageview"), (SAVED_CART, "savedcart"), (ORDER, "order"))

PROFILE_COLUMNS = [
    "customer_id",
    "pageview_hour_bin_max", "savedcart_hour_bin_max", "order_hour_bin_max",
    "pageview_category_max", "savedcart_category_max", "order_category_max",
    "count_7_order", "count_7_savedcart", "count_15_order", "count_15_savedcart",
    "count_7_active", "count_15_active",
    "pageview_days", "savedcart_days", "order_days",
    "order_interval_days",
    "pageview_not_order", "savedcart_not_order",
    "order_again", "order_single",
]


def customer_days(actions: DataFrame) -> DataFrame:
    """Per (customer, date): counts of all actions, views, cart adds and orders."""
    t = F.col("type")
    return actions.groupBy("customer_id", "action_date").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_if(t == F.lit(PAGE_VIEW)).alias("views"),
        F.count_if(t == F.lit(SAVED_CART)).alias("carts"),
        F.count_if(t == F.lit(SAVED_CART_MISSPELLED)).alias("carts_misspelled"),
        F.count_if(t == F.lit(ORDER)).alias("orders"),
    )


def _nonzero(c: Column) -> Column:
    return F.nullif(c, F.lit(0))


def day_labels(actions: DataFrame, as_of: str = AS_OF, windows: tuple[int, ...] = TRAILING_WINDOWS,
               as_coded: bool = False, latest: Column | None = None) -> DataFrame:
    """Labels computed from the days of each customer."""
    return labels_of_days(customer_days(actions), as_of, windows, as_coded, latest)


def labels_of_days(
    days: DataFrame,
    as_of: str = AS_OF,
    windows: tuple[int, ...] = TRAILING_WINDOWS,
    as_coded: bool = False,
    latest: Column | None = None,
) -> DataFrame:
    """Labels computed from the customer-day grain, one row per customer.

    Trailing windows end on the latest date of the whole input, of any
    behaviour; recency counts days to ``as_of``.  Give ``latest`` if that date
    can be had more cheaply, as from a log that still holds copies.
    """
    latest = latest_date(days) if latest is None else latest
    date = F.col("action_date")
    ordered = F.col("orders") > 0
    # Previous distinct order date, for the gap between order dates.
    before = (
        Window.partitionBy("customer_id")
        .orderBy("action_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    days = days.withColumn(
        "order_gap",
        F.when(
            ordered,
            F.datediff(date, F.last(F.when(ordered, date), ignorenulls=True).over(before)),
        ),
    )
    as_of_date = F.lit(as_of).cast("date")
    cart_col = "carts_misspelled" if as_coded else "carts"

    aggs = []
    for n in windows:
        in_window = date > F.date_sub(latest, n)
        aggs.append(_nonzero(F.sum(F.when(in_window, F.col("orders")))).alias(f"count_{n}_order"))
        aggs.append(_nonzero(F.sum(F.when(in_window, F.col("carts")))).alias(f"count_{n}_savedcart"))
    for n in windows:
        in_window = date > F.date_sub(latest, n)
        aggs.append(_nonzero(F.count_if(in_window)).alias(f"count_{n}_active"))
    for count_col, name in (("views", "pageview"), (cart_col, "savedcart"), ("orders", "order")):
        last_day = F.max(F.when(F.col(count_col) > 0, date))
        aggs.append(F.datediff(as_of_date, last_day).cast("bigint").alias(f"{name}_days"))
    gap = F.col("order_gap")
    with_gap = F.when(gap.isNotNull(), F.struct(date.alias("d"), gap.alias("gap")))
    pick = F.min(with_gap) if as_coded else F.max(with_gap)
    aggs.append(pick["gap"].cast("bigint").alias("order_interval_days"))
    aggs.append(F.sum("orders").alias("order_total"))
    return days.groupBy("customer_id").agg(*aggs)


def trailing_counts(actions: DataFrame, windows=TRAILING_WINDOWS, latest: Column | None = None) -> DataFrame:
    """Orders and cart adds per customer in the trailing windows; null for 0."""
    cols = []
    for n in windows:
        cols += [f"count_{n}_order", f"count_{n}_savedcart"]
    return day_labels(actions, windows=windows, latest=latest).select("customer_id", *cols)


def active_days(actions: DataFrame, windows=TRAILING_WINDOWS, latest: Column | None = None) -> DataFrame:
    """Distinct active dates per customer in the trailing windows; null for 0."""
    return day_labels(actions, windows=windows, latest=latest).select(
        "customer_id", *[f"count_{n}_active" for n in windows]
    )


def recency_days(actions: DataFrame, as_of: str = AS_OF, as_coded: bool = False) -> DataFrame:
    """Days from the last view, cart add and order to ``as_of``."""
    return day_labels(actions, as_of=as_of, as_coded=as_coded).select(
        "customer_id", "pageview_days", "savedcart_days", "order_days"
    )


def order_interval(actions: DataFrame, as_coded: bool = False) -> DataFrame:
    """Days between the last two distinct order dates (first two as coded)."""
    return day_labels(actions, as_coded=as_coded).select("customer_id", "order_interval_days")


def count_label(count: Column) -> Column:
    """Label of a count: more than one, exactly one, or none."""
    return (
        F.when(F.coalesce(count, F.lit(0)) > 1, F.lit(YES))
        .when(F.coalesce(count, F.lit(0)) == 1, F.lit(NO))
        .otherwise(F.lit(NEVER_PURCHASED))
    )


def repurchase_label(actions: DataFrame) -> DataFrame:
    """``order_again``: more than one order, exactly one, or none."""
    return day_labels(actions).select(
        "customer_id", count_label(F.col("order_total")).alias("order_again")
    )


def _tie_labels(
    counted: DataFrame, sort_col: str, label: Column, suffix: str
) -> DataFrame:
    """Join every most-frequent value per (customer, behaviour) with ','.

    ``order_kinds`` counts the different values among the customer's orders."""
    values = Window.partitionBy("customer_id", "type")
    ranked = counted.withColumn("r", F.rank().over(values.orderBy(F.desc("n")))).withColumn("kinds", F.count(F.lit(1)).over(values))
    winners = ranked.filter(F.col("r") == 1)
    aggs = [F.max(F.when(F.col("type") == F.lit(ORDER), F.col("kinds"))).alias("order_kinds")]
    for name, prefix in LABELLED:
        picked = F.array_sort(
            F.collect_list(
                F.when(
                    F.col("type") == F.lit(name),
                    F.struct(F.col(sort_col).alias("k"), label.alias("v")),
                )
            )
        )
        aggs.append(
            F.when(F.size(picked) > 0, F.array_join(picked["v"], ",")).alias(f"{prefix}_{suffix}")
        )
    return winners.groupBy("customer_id").agg(*aggs)


def _labelled(actions: DataFrame) -> DataFrame:
    return actions.filter(F.col("type").isin(*[n for n, _ in LABELLED]))


def _day_part_counts(actions: DataFrame) -> DataFrame:
    return (
        _labelled(actions)
        .withColumn("part", day_part_ordinal(F.hour("action_time")))
        .groupBy("customer_id", "type", "part")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _category_counts(actions: DataFrame) -> DataFrame:
    return (
        _labelled(actions)
        .groupBy("customer_id", "type", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _all_customers(actions: DataFrame) -> DataFrame:
    return actions.select("customer_id").distinct()


def _peak_day_parts(counted: DataFrame) -> DataFrame:
    return _tie_labels(counted, "part", day_part_label(F.col("part")), "hour_bin_max").drop("order_kinds")


def _favourite_categories(counted: DataFrame) -> DataFrame:
    return _tie_labels(counted, "category", F.col("category"), "category_max")


def peak_day_part(actions: DataFrame) -> DataFrame:
    """Most frequent day part per behaviour; all ties, in time-of-day order."""
    return _all_customers(actions).join(_peak_day_parts(_day_part_counts(actions)), "customer_id", "left")


def favorite_category(actions: DataFrame) -> DataFrame:
    """Most frequent category per behaviour; all ties, in code-point order."""
    favourites = _favourite_categories(_category_counts(actions)).drop("order_kinds")
    return _all_customers(actions).join(favourites, "customer_id", "left")


def category_variety_label(actions: DataFrame) -> DataFrame:
    """``order_single``: orders in several categories, in one, or none."""
    ordered = _category_counts(actions.filter(F.col("type") == F.lit(ORDER))).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        _all_customers(actions)
        .join(ordered, "customer_id", "left")
        .select("customer_id", count_label(F.col("n")).alias("order_single"))
    )


def behavior_matrix(actions: DataFrame) -> DataFrame:
    """Action counts per (customer, product), one zero-filled column per behaviour."""
    t = F.col("type")
    names = ((PAGE_VIEW, "pageview"), (SAVED_CART, "savedcart"), (ORDER, "order_count"),
             (FOLLOW, "follow"), (COMMENT, "comment"))
    return actions.groupBy("customer_id", "product_id").agg(
        *[F.count_if(t == F.lit(n)).alias(c) for n, c in names]
    )


def _flag(c: Column) -> Column:
    return F.when(c, F.lit(YES)).otherwise(F.lit(NO))


def unconverted_flags(actions: DataFrame, as_coded: bool = False) -> DataFrame:
    """Whether some product was viewed (carted) but never ordered.

    As coded, the flags mean the reverse: some product ordered but never
    viewed (carted).
    """
    return _flags_of_products(_product_counts(actions), as_coded)


def _product_counts(actions: DataFrame) -> DataFrame:
    t = F.col("type")
    return actions.groupBy("customer_id", "product_id").agg(
        F.count_if(t == F.lit(PAGE_VIEW)).alias("v"),
        F.count_if(t == F.lit(SAVED_CART)).alias("c"),
        F.count_if(t == F.lit(ORDER)).alias("o"),
    )


def _flags_of_products(per_product: DataFrame, as_coded: bool) -> DataFrame:
    v, c, o = F.col("v") > 0, F.col("c") > 0, F.col("o") > 0
    if as_coded:
        view_flag, cart_flag = o & ~v, o & ~c
    else:
        view_flag, cart_flag = v & ~o, c & ~o
    return per_product.groupBy("customer_id").agg(
        _flag(F.bool_or(view_flag)).alias("pageview_not_order"),
        _flag(F.bool_or(cart_flag)).alias("savedcart_not_order"),
    )


#: The counts that a profile is made of.  Counts of separate sets of actions add
#: up, so a profile can be kept current without reading old actions again.
PROFILE_COUNTS = {
    "days": (customer_days, ["customer_id", "action_date"]),
    "day_parts": (_day_part_counts, ["customer_id", "type", "part"]),
    "categories": (_category_counts, ["customer_id", "type", "category"]),
    "products": (_product_counts, ["customer_id", "product_id"]),
}


def profile_of_counts(
    counts: dict[str, DataFrame],
    as_of: str = AS_OF,
    windows: tuple[int, ...] = TRAILING_WINDOWS,
    as_coded: bool = False,
    latest: Column | None = None,
) -> DataFrame:
    """The customer profile from the tables that ``PROFILE_COUNTS`` names."""
    joined = (
        labels_of_days(counts["days"], as_of, windows, as_coded, latest)
        .join(_peak_day_parts(counts["day_parts"]), "customer_id", "left")
        .join(_favourite_categories(counts["categories"]), "customer_id", "left")
        .join(_flags_of_products(counts["products"], as_coded), "customer_id", "left")
        .withColumn("order_again", count_label(F.col("order_total")))
        .withColumn("order_single", count_label(F.col("order_kinds")))
    )
    cols = list(PROFILE_COLUMNS)
    if tuple(windows) != TRAILING_WINDOWS:
        trailing = [f"count_{n}_{k}" for n in windows for k in ("order", "savedcart")]
        active = [f"count_{n}_active" for n in windows]
        cols = cols[:7] + trailing + active + cols[13:]
    return joined.select(*cols)


def user_profile(
    actions: DataFrame,
    as_of: str = AS_OF,
    windows: tuple[int, ...] = TRAILING_WINDOWS,
    as_coded: bool = False,
    latest: Column | None = None,
) -> DataFrame:
    """One row per customer with all twenty labels, in catalogue order.

    ``as_coded`` switches recency, order interval and the unconverted flags
    to the original script's arithmetic.  Give ``latest``, the log's latest
    date, if it is known: finding it reads all actions once more.
    """
    counts = {name: count(actions) for name, (count, _) in PROFILE_COUNTS.items()}
    return profile_of_counts(counts, as_of, windows, as_coded, latest)
