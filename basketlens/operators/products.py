"""What customers do with single products: the way to an order, carts left
open, categories ordered together and products to offer next."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.weights import behavior_weight
from basketlens.operators.filters import filter_behavior
from basketlens.schema import ORDER, PAGE_VIEW, SAVED_CART, TOP_K

PAIR = ["customer_id", "product_id"]


def order_journeys(actions: DataFrame) -> DataFrame:
    """Each order with the views and cart adds of its product that led to it.

    A step belongs to the customer's next order of that product, at the same
    time or later; of several orders at one time, the first by id has the steps.
    ``started_at`` and ``days_to_order`` are null for an order without steps.
    ``actions`` holds each action once.  Work is split by customer and product,
    so a very active customer's actions spread over many tasks.
    """
    is_order = F.col("type") == ORDER
    by_time = Window.partitionBy(*PAIR).orderBy("action_time", is_order, "action_id")
    steps = filter_behavior(actions, [PAGE_VIEW, SAVED_CART, ORDER]).select(*PAIR, "action_time", "action_id", "type")
    earlier_orders = F.count_if(is_order).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    journeys = steps.withColumn("journey", F.coalesce(earlier_orders, F.lit(0))).groupBy(*PAIR, "journey").agg(
        F.max(F.when(is_order, F.col("action_id"))).alias("action_id"),
        F.max(F.when(is_order, F.col("action_time"))).alias("ordered_at"),
        F.count_if(F.col("type") == PAGE_VIEW).alias("views"),
        F.count_if(F.col("type") == SAVED_CART).alias("savedcarts"),
        F.min(F.when(~is_order, F.col("action_time"))).alias("started_at"),
    )
    days = F.datediff("ordered_at", "started_at").cast("long").alias("days_to_order")
    return journeys.filter("action_id is not null").select("action_id", *PAIR, "ordered_at", "views", "savedcarts", "started_at", days)


def cart_steps(actions: DataFrame) -> DataFrame:
    """What ``open_carts`` needs of some actions: cart adds per moment, and the
    latest order, of each customer and product.  Such tables can be put together."""
    moment = F.when(F.col("type") == SAVED_CART, F.col("action_time"))
    ordered = F.when(F.col("type") == ORDER, F.col("action_time"))
    wanted = filter_behavior(actions, [SAVED_CART, ORDER])
    return wanted.groupBy(*PAIR, moment.alias("carted_at")).agg(F.count(moment).alias("savedcarts"), F.max(ordered).alias("ordered_at"))


def open_carts(steps: DataFrame) -> DataFrame:
    """Products that customers carted and haven't ordered since.

    ``carted_at`` is the latest cart add after the last order and ``savedcarts``
    counts those after it; an order at the same time settles a cart add."""
    last_order = F.max("ordered_at").over(Window.partitionBy(*PAIR))
    still_open = steps.withColumn("last_order", last_order).filter("carted_at is not null and (last_order is null or carted_at > last_order)")
    return still_open.groupBy(*PAIR).agg(F.max("carted_at").alias("carted_at"), F.sum("savedcarts").alias("savedcarts"))


def bought_together(log: DataFrame, least_customers: int = 5, least_share: float = 0.01) -> DataFrame:
    """Categories that the same customers order, in groups of any size.

    A group is frequent if so many customers, and such a share of all who order,
    ordered all of it.  Each category of a group gives a row that offers it to
    buyers of the others: ``confidence`` is the share of these who ordered it too,
    and ``lift`` compares that with its share among all.  Repeats in the log change
    nothing.  Groups are mined by parallel frequent pattern growth.
    """
    baskets = filter_behavior(log, ORDER).groupBy("customer_id").agg(F.collect_set("category").alias("items")).select("items").persist()
    try:
        total = baskets.count()
        least = max(least_customers, -int(-total * least_share // 1))
        # half a customer less, so that rounding can't lose a group at the limit
        support = min(1.0, (least - 0.5) / max(total, 1))
        rules = FPGrowth(itemsCol="items", minSupport=support, minConfidence=0.0).fit(baskets).associationRules
    finally:
        baskets.unpersist()
    customers = F.round(F.col("support") * total).cast("long")
    return rules.select(
        F.array_sort("antecedent").alias("bought"), F.col("consequent")[0].alias("offer"), customers.alias("customers"), "confidence", "lift"
    ).filter(F.col("customers") >= least)


def recommend_products(actions: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` products that each customer is likeliest to order next.

    Customers come back to products that they know, so these rank first, by the
    number of actions and then by how near these came to an order.  Bestsellers
    fill the list of customers who know fewer than ``k`` products.  Scores are
    whole numbers up to the last step, so they don't depend on the order of sums.
    ``actions`` holds each action once.
    """
    points = (F.lit(1000) + F.round(10 * behavior_weight(F.col("type")))).cast("long")
    known = actions.groupBy(*PAIR).agg(F.sum(points).alias("points"))
    orders = F.count_if(F.col("type") == ORDER)
    # a customer who needs to be offered k products knows less than k of these
    best = actions.groupBy("product_id").agg(orders.alias("orders"), F.count("*").alias("n")).orderBy(F.desc("orders"), F.desc("n"), "product_id").limit(2 * k - 1)
    place = F.row_number().over(Window.orderBy(F.desc("orders"), F.desc("n"), "product_id"))
    offers = best.select(F.struct("product_id", (F.lit(2 * k) - place).cast("long").alias("points")).alias("offer")).agg(F.collect_list("offer")).scalar()
    few = known.groupBy("customer_id").agg(F.count("*").alias("n")).filter(F.col("n") < k)
    filled = few.select("customer_id", F.inline(offers)).select(*PAIR, "points")
    scores = known.unionByName(filled).groupBy(*PAIR).agg((F.sum("points") / 1000).alias("score"))
    by_score = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return scores.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k).select("customer_id", "rank", "product_id", "score")
