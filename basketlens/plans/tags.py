"""Tag scoring and recommendation jobs over the stored behaviour log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import recommend, tags
from basketlens.plans.common import load_actions, materialized_actions
from basketlens.schema import AS_OF
from basketlens.session import table_path
from basketlens.sources.tables import publish


def _tag_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.tag_actions(load_actions(spark, data_dir))


def publish_recommendations(
    spark: SparkSession, actions: DataFrame, name: str, as_coded: bool,
    with_ranking: str | None = None, output_dir: str | None = None, as_of: str = AS_OF,
) -> DataFrame:
    """Publish customer recommendations with their rank (and, if named, the
    gender ranking)."""
    needed = tags.tag_actions(actions).select("customer_id", "type", "category", "gender", "action_date")
    with materialized_actions(spark, needed, name) as scored:
        if with_ranking:
            publish(spark, tags.group_top_tags(scored), table_path(spark, with_ranking, output_dir))
        recs = recommend.recommend_tags(scored, as_of, as_coded=as_coded)
        return publish(spark, recs, table_path(spark, name, output_dir))


def tag_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.tag_tfidf(_tag_actions(spark, data_dir))


def group_tag_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.group_tag_lift(_tag_actions(spark, data_dir))


def group_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each gender's ten tags with the highest lift."""
    ranking = tags.group_top_tags(_tag_actions(spark, data_dir))
    return publish(spark, ranking, table_path(spark, "group_top_tags"))


def tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.tag_reach(_tag_actions(spark, data_dir))


def event_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.event_weights(_tag_actions(spark, data_dir), AS_OF)


def event_weights_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.event_weights(_tag_actions(spark, data_dir), AS_OF, as_coded=True)


def user_tag_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.user_tag_weights(_tag_actions(spark, data_dir), AS_OF)


def user_tag_weights_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.user_tag_weights(_tag_actions(spark, data_dir), AS_OF, as_coded=True)


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.tag_cooccurrence(_tag_actions(spark, data_dir))


def tag_cooccurrence_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.tag_cooccurrence(_tag_actions(spark, data_dir), as_coded=True)


def tag_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.tag_similarity(_tag_actions(spark, data_dir))


def tag_similarity_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.tag_similarity(_tag_actions(spark, data_dir), as_coded=True)


def category_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar categories of each category, for browsing the
    similarity graph that the recommendations are drawn from."""
    return recommend.tag_neighbours(recommend.tag_similarity(_tag_actions(spark, data_dir)))


def recommend_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top ten recommendations per customer and the gender ranking."""
    return publish_recommendations(
        spark, load_actions(spark, data_dir), "recommend_tags", False, with_ranking="group_top_tags"
    ).drop("rank")


def recommend_tags_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish recommendations with the original script's weights and pair counts."""
    return publish_recommendations(
        spark, load_actions(spark, data_dir), "recommend_tags_as_coded", True
    ).drop("rank")
