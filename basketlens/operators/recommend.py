"""Tag co-occurrence, tag similarity and top-k tag recommendations.

Actions are first reduced to one row per customer that lists the customer's tags.
Each pair of tags of a customer is then made once, where that row is, so a customer
never makes more rows than half the square of the tag vocabulary, however many
actions there are.  Sums are whole numbers; one that is too large is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.tags import customer_tags, group_top_tags, weights_of_tags
from basketlens.schema import AS_OF, DECAY_RATE, TOP_K


def tag_cooccurrence(actions: DataFrame, as_coded: bool = False) -> DataFrame:
    """Ordered pairs of different tags sharing a customer.

    ``counts_common`` counts shared customers; as coded it is the sum over
    customers of the product of their action counts in the two tags.
    """
    return pair_totals(_tag_counts(actions), as_coded)


def _tag_counts(actions: DataFrame) -> DataFrame:
    return actions.groupBy("customer_id", "category").agg(F.count(F.lit(1)).alias("n"))


def _listed(counts: DataFrame) -> DataFrame:
    """One row per customer with their ``tags`` and the number of actions in each."""
    return counts.groupBy("customer_id").agg(F.collect_list(F.struct("category", "n")).alias("tags"))


def pair_totals(counts: DataFrame, as_coded: bool = False) -> DataFrame:
    """Co-occurrence from the number of actions ``n`` per customer and tag."""
    return _pairs_of_tags(_listed(counts), as_coded)


def _pairs_of_tags(customers: DataFrame, as_coded: bool) -> DataFrame:
    """Co-occurrence from one row per customer with their ``tags``; a missing id
    is no customer."""
    tags = F.when(F.col("customer_id").isNotNull(), F.transform("tags", lambda tag: F.struct(tag["category"], tag["n"])))
    x = customers.select(tags.alias("others")).select("others", F.inline("others").alias("category_x", "n_x"))
    common = F.sum(F.col("n_x") * F.col("n_y")) if as_coded else F.count(F.lit(1))
    pairs = (
        x.select("category_x", "n_x", F.inline("others").alias("category_y", "n_y"))
        .filter(F.col("category_x") < F.col("category_y"))
        .groupBy("category_x", "category_y").agg(common.alias("counts_common"))
    )
    both = F.array(
        F.struct("category_x", "category_y"),
        F.struct(F.col("category_y").alias("category_x"), F.col("category_x").alias("category_y")),
    )
    return pairs.select(F.inline(both).alias("category_x", "category_y"), "counts_common")


def tag_similarity(actions: DataFrame, as_coded: bool = False) -> DataFrame:
    """``power = counts_common / sqrt(reach_x * reach_y)`` per tag pair."""
    return similarity_of_tags(_listed(_tag_counts(actions)), as_coded)


def similarity_of_tags(customers: DataFrame, as_coded: bool = False) -> DataFrame:
    """``tag_similarity`` from one row per customer with their ``tags``."""
    pairs = _pairs_of_tags(customers, as_coded)
    reach = customers.select(F.inline("tags")).groupBy("category").agg(F.count(F.lit(1)).alias("counts_category_user"))
    rx = reach.select(F.col("category").alias("category_x"),
                      F.col("counts_category_user").alias("counts_category_x"))
    ry = reach.select(F.col("category").alias("category_y"),
                      F.col("counts_category_user").alias("counts_category_y"))
    power = F.col("counts_common") / F.sqrt(
        F.col("counts_category_x").cast("double") * F.col("counts_category_y").cast("double")
    )
    return (
        pairs.join(rx, "category_x").join(ry, "category_y")
        .select("category_x", "category_y", "counts_common", "counts_category_x",
                "counts_category_y", power.alias("power"))
    )


NEIGHBOUR_COLUMNS = ["category_x", "neighbour_rank", "category_y", "power", "counts_common"]


def tag_neighbours(similarity: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most similar tags of each tag: highest power first, ties by name.

    The window is keyed on the source tag, so each window partition holds at
    most one row per tag of the vocabulary however large the log grows.
    """
    order = Window.partitionBy("category_x").orderBy(F.desc("power"), F.asc("category_y"))
    return (
        similarity.withColumn("neighbour_rank", F.row_number().over(order))
        .filter(F.col("neighbour_rank") <= k)
        .select(*NEIGHBOUR_COLUMNS)
    )


RECOMMEND_COLUMNS = [
    "customer_id", "act_weight", "counts_common", "category_x", "counts_category_x",
    "category_y", "counts_category_y", "power", "recommend", "rank",
]


def _with_floor(weights: DataFrame, similarity: DataFrame, k: int) -> DataFrame:
    """Add ``floor``, the customer's ``k``-th best score among the best ``k``
    neighbours of each of their tags; null if there are fewer.

    At least ``k`` candidates reach the floor, so none below it can be chosen.
    Each customer is one row while scores are compared, not one per candidate.
    """
    best = similarity.groupBy(F.col("category_x").alias("source_category")).agg(
        F.slice(F.sort_array(F.collect_list("power"), asc=False), 1, k).alias("powers")
    )
    scores = F.transform("powers", lambda power: F.col("act_weight") * power)
    per_customer = (
        weights.join(F.broadcast(best), "source_category", "left")
        .groupBy("customer_id")
        .agg(F.collect_list(F.struct("source_category", "act_weight")).alias("tags"),
             F.flatten(F.collect_list(scores)).alias("scores"))
    )
    floor = F.get(F.sort_array("scores", asc=False), F.lit(k - 1))
    return per_customer.select("customer_id", floor.alias("floor"), F.inline("tags"))


def recommend_candidates(weights: DataFrame, similarity: DataFrame, k: int | None = None) -> DataFrame:
    """Each (customer, tag) weight paired with the neighbours of the tag.

    A tag without neighbours keeps one row whose similarity columns are null.
    The source tag stays in ``source_category`` for ranking.  With ``k``,
    only candidates that can reach a top ``k`` are kept (exactly the same
    top ``k`` results, far fewer candidate rows).  The neighbours, bounded by
    the tag vocabulary, are then broadcast, so that a customer's candidates
    stay in the task that ranks them.
    """
    w = weights.select("customer_id", F.col("category").alias("source_category"), "act_weight")
    score = F.col("act_weight") * F.col("power")
    if k is None:
        return w.join(similarity, F.col("source_category") == F.col("category_x"), "left").withColumn("recommend", score)
    reaches = F.col("floor").isNull() | (score >= F.col("floor"))
    return (
        _with_floor(w, similarity, k)
        .join(F.broadcast(similarity), (F.col("source_category") == F.col("category_x")) & reaches, "left")
        .withColumn("recommend", score)
        .filter(F.col("floor").isNull() | F.col("recommend").isNotNull())
        .drop("floor")
    )


def top_recommendations(candidates: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per customer the ``k`` best candidates; nulls last, ties by tags.

    ``rank`` tells their order."""
    order = Window.partitionBy("customer_id").orderBy(
        F.desc_nulls_last("recommend"), F.asc("source_category"), F.asc_nulls_last("category_y")
    )
    return (
        candidates.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select(*RECOMMEND_COLUMNS)
    )


def recommend_tags(
    actions: DataFrame,
    as_of: str = AS_OF,
    k: int = TOP_K,
    as_coded: bool = False,
    rate: float = DECAY_RATE,
) -> DataFrame:
    """Tag recommendations per customer from weighted tags and tag similarity,
    with their ``rank``."""
    customers = customer_tags(actions, as_of, rate, as_coded)
    candidates = recommend_candidates(weights_of_tags(customers), similarity_of_tags(customers, as_coded), k)
    return top_recommendations(candidates, k)


__all__ = [
    "group_top_tags",
    "recommend_candidates",
    "recommend_tags",
    "tag_cooccurrence",
    "tag_neighbours",
    "tag_similarity",
    "top_recommendations",
]
