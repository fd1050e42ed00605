"""Tag statistics: a tag is a product category.

All operators take actions that are one row per action id.  The tag jobs
drop gender ``'U'`` first (``tag_actions``); the building blocks use
whatever actions they are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.weights import behavior_weight, time_decay
from basketlens.operators.filters import exclude_unknown
from basketlens.schema import AS_OF, DECAY_RATE, TOP_K


def tag_actions(actions: DataFrame) -> DataFrame:
    """Actions that take part in tag scoring: gender ``'U'`` excluded."""
    return exclude_unknown(actions)


def _entity_tag_counts(actions: DataFrame, entity: str, *parts: str) -> DataFrame:
    return actions.groupBy(entity, "category", *parts).agg(F.count(F.lit(1)).alias("part_count"))


def _tag_statistics(actions: DataFrame, entity: str, *parts: str) -> DataFrame:
    """The four action counts per (entity, tag).

    ``weight_m_s`` and ``weight_m_p`` come from windows over the entity's counts,
    sorted once for both.  ``weight_w_p`` and ``weight_w_s`` come from a table with
    one row per tag of the vocabulary, which is broadcast, so that the entity's
    rows stay where they are.  ``parts`` names columns that split the rows further;
    ``part_count`` is the number of a row's own actions.
    """
    per_tag = (
        actions.groupBy("category").agg(F.count(F.lit(1)).alias("weight_w_p"))
        .withColumn("weight_w_s", F.sum("weight_w_p").over(Window.partitionBy()))
    )
    number = F.sum("part_count")
    of_tag = number.over(Window.partitionBy(entity, "category")) if parts else F.col("part_count")
    return (
        _entity_tag_counts(actions, entity, *parts)
        .repartition(entity)
        .sortWithinPartitions(entity, "category", *parts)
        .withColumn("weight_m_s", number.over(Window.partitionBy(entity)))
        .withColumn("weight_m_p", of_tag)
        .join(F.broadcast(per_tag), "category")
    )


def tag_tfidf(actions: DataFrame, entity: str = "customer_id", *parts: str) -> DataFrame:
    """Per (entity, tag): ``tfidf_ratio = (m_p / m_s) * log10(w_s / w_p)``.

    With ``parts``, one row for each value of these columns: all have the figures of
    the entity's tag, and the number of their own actions in ``part_count``.
    """
    stats = _tag_statistics(actions, entity, *parts)
    ratio = (F.col("weight_m_p") / F.col("weight_m_s")) * F.log10(
        F.col("weight_w_s") / F.col("weight_w_p")
    )
    return stats.select(
        entity, "category", *parts, *(["part_count"] if parts else []),
        "weight_m_p", "weight_m_s", "weight_w_p", "weight_w_s", ratio.alias("tfidf_ratio"),
    )


def group_tag_lift(actions: DataFrame, group: str = "gender") -> DataFrame:
    """Per (group, tag): ``tfidf_ratio = (m_p / m_s) * (w_s / w_p)``, no logarithm.

    A null group value forms no group.
    """
    stats = _tag_statistics(actions.filter(F.col(group).isNotNull()), group)
    ratio = (F.col("weight_m_p") / F.col("weight_m_s")) * (
        F.col("weight_w_s") / F.col("weight_w_p")
    )
    return stats.select(
        group, "category", "weight_m_p", "weight_m_s", "weight_w_s", "weight_w_p",
        ratio.alias("tfidf_ratio"),
    )


def group_top_tags(actions: DataFrame, group: str = "gender", k: int = TOP_K) -> DataFrame:
    """Each group's ``k`` tags with the highest lift; ties by tag."""
    lift = group_tag_lift(actions, group)
    order = Window.partitionBy(group).orderBy(F.desc("tfidf_ratio"), F.asc("category"))
    return lift.withColumn("r", F.row_number().over(order)).filter(F.col("r") <= k).drop("r")


def tag_reach(actions: DataFrame) -> DataFrame:
    """Distinct customers per tag."""
    return (
        actions.select("customer_id", "category").distinct()
        .groupBy("category").agg(F.count(F.lit(1)).alias("counts_category_user"))
    )


def _behavior_groups(actions: DataFrame, as_of: str, rate: float) -> DataFrame:
    """Per (customer, behaviour, tag): action count and summed decay."""
    decay = time_decay(F.col("type"), F.col("action_date"), as_of, rate)
    return actions.groupBy("customer_id", "type", "category").agg(
        F.count(F.lit(1)).alias("behavior_count"),
        F.sum(decay).alias("decay_sum"),
    )


def _join_factors(events: DataFrame, factors: DataFrame) -> DataFrame:
    """Give each action the factors of its customer, behaviour and tag.

    Factors have a row for each day, so that a very active customer's actions are
    joined day by day, in different tasks.  Actions without a date are a day too.
    """
    same = [F.col(f"action.{key}") == F.col(f"factor.{key}") for key in ("customer_id", "type", "category")]
    same_day = F.col("action.action_date").eqNullSafe(F.col("factor.action_date"))
    return (
        events.alias("action").join(factors.alias("factor"), [*same, same_day])
        .select("action.*", "behavior_count", "tfidf_ratio")
    )


def event_weights(
    actions: DataFrame, as_of: str = AS_OF, rate: float = DECAY_RATE, as_coded: bool = False
) -> DataFrame:
    """Per action: the factors of its contribution to a customer's tag weight."""
    days = tag_tfidf(actions, "customer_id", "type", "action_date")
    all_days = Window.partitionBy("customer_id", "category", "type")
    factors = days.withColumn("behavior_count", F.sum("part_count").over(all_days))
    t = F.col("type")
    events = actions.select("action_id", "customer_id", "type", "category", "action_date")
    out = (
        _join_factors(events, factors)
        .withColumn("act_weight_init", behavior_weight(t, as_coded=as_coded))
        .withColumn("time_reduce_ratio", time_decay(t, F.col("action_date"), as_of, rate))
    )
    weight = (
        F.col("act_weight_init") * F.col("time_reduce_ratio")
        * F.col("behavior_count") * F.col("tfidf_ratio")
    )
    return out.select(
        "action_id", "customer_id", "type", "category", "act_weight_init",
        "time_reduce_ratio", "behavior_count", "tfidf_ratio", weight.alias("act_weight"),
    )


def customer_tags(
    actions: DataFrame, as_of: str = AS_OF, rate: float = DECAY_RATE, as_coded: bool = False
) -> DataFrame:
    """One row per customer: ``tags`` with the number of actions ``n`` and the
    weight ``raw``, without TF-IDF, of each, and the number of all ``actions``.

    All that recommendations need comes from this table.  As its columns are always
    computed together, a query that uses it several times shuffles actions once.
    """
    part = behavior_weight(F.col("type"), as_coded=as_coded) * F.col("behavior_count") * F.col("decay_sum")
    groups = _behavior_groups(actions, as_of, rate).select("customer_id", "category", "behavior_count", part.alias("part"))
    # a fixed number of tasks: joined by their compressed size, they would hold too much at once
    tasks = int(actions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_tag = groups.repartition(tasks, "customer_id").groupBy("customer_id", "category").agg(
        F.sum("behavior_count").alias("n"), F.sum("part").alias("raw")
    )
    return per_tag.groupBy("customer_id").agg(
        F.sum("n").alias("actions"), F.collect_list(F.struct("category", "n", "raw")).alias("tags")
    )


def weights_of_tags(customers: DataFrame) -> DataFrame:
    """``user_tag_weights`` from the table that ``customer_tags`` returns.

    Figures per tag are bounded by the tag vocabulary and broadcast, so that a
    customer's rows stay together."""
    per_tag = (
        customers.select(F.inline("tags")).groupBy("category").agg(F.sum("n").alias("weight_w_p"))
        .withColumn("weight_w_s", F.sum("weight_w_p").over(Window.partitionBy()))
    )
    # no tags for a missing id; a filter would make this another table than the one that is counted
    tags = F.when(F.col("customer_id").isNotNull(), F.col("tags"))
    ratio = (F.col("n") / F.col("actions")) * F.log10(F.col("weight_w_s") / F.col("weight_w_p"))
    return (
        customers.select("customer_id", "actions", F.inline(tags))
        .join(F.broadcast(per_tag), "category")
        .withColumn("tfidf_ratio", ratio)
        .select("customer_id", "category", "tfidf_ratio", (F.col("raw") * F.col("tfidf_ratio")).alias("act_weight"))
    )


def user_tag_weights(
    actions: DataFrame, as_of: str = AS_OF, rate: float = DECAY_RATE, as_coded: bool = False
) -> DataFrame:
    """Per (customer, tag): the sum of the per-action weights.

    Summed per behaviour group first: the group's actions share their
    behaviour weight, count and TF-IDF, so the sum is
    ``init * count * tfidf * sum(decay)``, with no join back to the actions.
    """
    return weights_of_tags(customer_tags(actions, as_of, rate, as_coded))
