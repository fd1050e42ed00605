"""Campaign jobs: whom to advertise to, what, and whether it would have worked."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.time import time_parts
from basketlens.operators import customers, labels, metrics, predict, products, recommend, tags
from basketlens.operators.filters import filter_behavior
from basketlens.plans.common import load_actions, load_log
from basketlens.plans.ingest import merge_deliveries
from basketlens.plans.tags import publish_recommendations
from basketlens.schema import AS_OF, ORDER, PAGE_VIEW, SAVED_CART, TOP_K
from basketlens.session import table_path
from basketlens.sources.tables import publish

#: Predictions and recommendations are tested on the days from here on.
CUTOFF = "2018-04-01"


def campaign_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole campaign build, from deliveries to an audience.

    Publishes the merged log, the profile, the segments, the recommendations and
    the audience: each customer's segment, the part of the day to write to them,
    and the category to offer.  All read the one merged log, whose latest date is
    noted while it is written."""
    merged = merge_deliveries(spark, data_dir, table_path(spark, "campaign/log_store"))
    written = Observation()
    merged = merged.observe(written, F.max(F.to_date("action_time")).alias("latest"))
    actions = time_parts(publish(spark, merged, table_path(spark, "campaign/log")))
    latest = F.lit(written.get["latest"]).cast("date")
    profile = publish(spark, labels.user_profile(actions, AS_OF, latest=latest), table_path(spark, "campaign/profile"))
    segments = publish(spark, customers.customer_segments(profile), table_path(spark, "campaign/segments"))
    offers = recommend.recommend_tags(tags.tag_actions(actions), AS_OF)
    offers = publish(spark, offers, table_path(spark, "campaign/recommendations"))
    best = offers.filter("rank = 1").select("customer_id", F.when(F.col("recommend").isNotNull(), F.col("category_y")).alias("category"), "recommend")
    audience = (
        segments.select("customer_id", "segment")
        .join(profile.select("customer_id", F.col("pageview_hour_bin_max").alias("contact_day_part")), "customer_id")
        .join(best, "customer_id", "left")
    )
    return publish(spark, audience, table_path(spark, "campaign/audience"))


def predict_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which customers will order in the 15 days after March."""
    return predict.predict_buyers(load_actions(spark, data_dir), CUTOFF)


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Would recommendations made before April have named what customers ordered
    in April, and more often than a list of bestsellers?

    One row per length of the list.  Customers count who have recommendations and
    an order to compare them with."""
    actions = load_actions(spark, data_dir)
    before = actions.filter(F.col("action_time") < F.lit(CUTOFF).cast("timestamp_ntz"))
    orders = load_actions(spark, data_dir, ORDER)
    ordered = orders.filter(F.col("action_time") >= F.lit(CUTOFF).cast("timestamp_ntz")).select("customer_id", "category").distinct()
    offers = publish_recommendations(spark, before, "backtest_recommendations", False, as_of=CUTOFF)
    popular = metrics.top_values(orders.filter(F.col("action_time") < F.lit(CUTOFF).cast("timestamp_ntz")), "category", ORDER, TOP_K, "orders")

    tested = ordered.select("customer_id").distinct().join(offers.select("customer_id").distinct(), "customer_id")
    offered = offers.select("customer_id", F.col("category_y").alias("category"), "rank").join(ordered, ["customer_id", "category"])
    sold = ordered.join(F.broadcast(popular.select("category", "rank")), "category")
    first = [rows.groupBy("customer_id").agg(F.min("rank").alias(name)) for name, rows in {"hit": offered, "popular_hit": sold}.items()]
    results = reduce(lambda one, other: one.join(other, "customer_id", "left"), first, tested)

    sizes = range(1, TOP_K + 1)
    counts = results.agg(
        F.count("*").alias("customers"),
        *[F.count_if(F.col(name) <= k).alias(f"{name}{k}") for name in ("hit", "popular_hit") for k in sizes],
    )
    rows = [F.struct(F.lit(k).alias("k"), "customers", F.col(f"hit{k}").alias("hits"), F.col(f"popular_hit{k}").alias("popular_hits")) for k in sizes]
    rate = {name: F.try_divide(F.col(hits).cast("double"), "customers") for name, hits in (("hit_rate", "hits"), ("popular_hit_rate", "popular_hits"))}
    return counts.select(F.inline(F.array(*rows))).withColumns(rate).select("k", "customers", "hits", "hit_rate", "popular_hits", "popular_hit_rate")


def order_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The views and cart adds that led to each order."""
    return products.order_journeys(load_actions(spark, data_dir, [PAGE_VIEW, SAVED_CART, ORDER]))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of categories that the same customers order."""
    return products.bought_together(load_log(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten products that each customer is likeliest to order after
    March, and tell which of them the customer did order."""
    since = F.lit(CUTOFF).cast("timestamp_ntz")
    offers = products.recommend_products(load_actions(spark, data_dir).filter(F.col("action_time") < since))
    ordered = filter_behavior(load_log(spark, data_dir), ORDER).filter(F.col("action_time") >= since)
    ordered = ordered.select("customer_id", "product_id", F.lit(True).alias("hit")).distinct()
    tested = offers.join(ordered, ["customer_id", "product_id"], "left")
    columns = ["customer_id", "rank", "product_id", "score", F.coalesce("hit", F.lit(False)).alias("hit")]
    return publish(spark, tested.select(*columns), table_path(spark, "recommend_products"))
