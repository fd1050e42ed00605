"""Plan checks: the main jobs stay JVM-side, never form a Cartesian
product or nested-loop join, and push filters and column pruning into the
Parquet scan."""

import pytest
from pyspark.sql import functions as F

from basketlens.operators import labels, metrics, recommend, tags
from basketlens.plans.common import load_actions, load_log
from basketlens.functions.time import time_parts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs(spark, d):
    acts = load_actions(spark, d)
    scored = tags.tag_actions(acts)
    log = time_parts(load_log(spark, d))
    return {
        "user_profile": labels.user_profile(acts),
        "recommend_tags": recommend.recommend_tags(scored),
        "group_top_tags": tags.group_top_tags(scored),
        "event_weights": tags.event_weights(scored),
        "hourly_activity": metrics.hourly_activity(log),
        "activity_drop": metrics.activity_drop(log),
        "category_orders_change": metrics.category_orders_change(acts),
    }


@pytest.mark.parametrize("name", ["user_profile", "recommend_tags", "group_top_tags", "event_weights",
                                  "hourly_activity", "activity_drop", "category_orders_change"])
def test_no_cartesian_or_row_udf(spark, data_root, name):
    plan = _plan(_jobs(spark, f"{data_root}/sf0.001")[name])
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_recommendations_use_no_python(spark, data_root):
    plan = _plan(_jobs(spark, f"{data_root}/sf0.001")["recommend_tags"])
    assert "MapInArrow" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    log = load_log(spark, f"{data_root}/sf0.001")
    df = metrics.daily_users_by_behavior(time_parts(log).filter("type = 'Order'"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,Order)]" in plan
    scan = [ln for ln in plan.splitlines() if "ReadSchema" in ln][0]
    read = scan.split("ReadSchema: ")[1]
    assert "customer_id" in read and "action_time" in read and "brand" not in read


def test_recommendations_shuffle_actions_once(spark, data_root):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")  # else repeated steps are found as the query runs
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    actions = time_parts(load_log(session, f"{data_root}/sf0.001"))
    shuffles = [line for line in _plan(recommend.recommend_tags(actions)).splitlines() if "Exchange hashpartitioning(customer_id" in line and "Reused" not in line]
    assert len(shuffles) == 2, shuffles  # by customer, behaviour and tag, and then by customer


def test_tag_figures_leave_customers_rows_in_place(spark, data_root):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    actions = time_parts(load_log(session, f"{data_root}/sf0.001"))
    plan = _plan(tags.tag_tfidf(actions))
    assert plan.count("Exchange hashpartitioning(category") == 1  # totals per tag, not the customers' counts
    assert "SortMergeJoin" not in plan


def test_event_weights_read_actions_for_totals_factors_and_rows(spark, data_root):
    plan = _plan(tags.event_weights(time_parts(load_log(spark, f"{data_root}/sf0.001"))))
    assert plan.count("FileScan parquet") == 3
    assert "Exchange hashpartitioning(customer_id" in plan and "Union" not in plan


def test_known_figures_are_not_read_again(spark, data_root):
    actions = load_actions(spark, f"{data_root}/sf0.001")
    latest = actions.agg(F.max("action_date").alias("latest")).first().latest
    told = labels.user_profile(actions, latest=F.lit(latest))
    assert "Subquery" not in _plan(told)
    assert "Subquery" not in _plan(recommend.recommend_tags(actions))
    assert set(told.collect()) == set(labels.user_profile(actions).collect())
