"""Customer histories, turnover, segments and buyer predictions on small logs
that are made up for these tests, and on the small tables."""

import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from basketlens.functions.time import time_parts
from basketlens.operators import customers, filters, metrics, predict, recommend
from basketlens.plans.common import load_actions, load_log
from basketlens.schema import LOG_SCHEMA


def _log(spark, rows):
    """Actions of (customer, id, day, type) with optional further columns."""
    defaults = {"product_id": 1, "category": "手机", "gender": "F", "customer_level": 1, "city_level": None}
    full = []
    for customer, action, day, kind, *more in rows:
        time = datetime.datetime.fromisoformat(day)
        values = defaults | {"customer_id": customer, "action_id": action, "action_time": time, "type": kind} | (more[0] if more else {})
        full.append(tuple(values.get(field.name) for field in LOG_SCHEMA.fields))
    return spark.createDataFrame(full, LOG_SCHEMA)


def test_history_has_a_version_per_change(spark):
    level = [(1, {}), (2, {}), (3, {"customer_level": 2}), (4, {"customer_level": 1}), (5, {"customer_level": 1, "city_level": 3})]
    rows = [(7, n, f"2018-02-0{n // 2 + 1}", "Order", more) for n, more in level]
    found = customers.customer_history(_log(spark, rows[::-1] + rows[:3])).orderBy("version").collect()
    assert [(r.version, r.customer_level, r.city_level) for r in found] == [(1, 1, None), (2, 2, None), (3, 1, None), (4, 1, 3)]
    assert [r.valid_to for r in found] == [r.valid_from for r in found[1:]] + [None]


def test_history_spreads_an_active_customer(spark, data_root):
    plan = customers.customer_history(load_log(spark, f"{data_root}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(customer_id" in plan and "day" in plan.split("hashpartitioning(customer_id")[-1][:20]


def test_turnover_with_an_empty_month(spark):
    log = time_parts(_log(spark, [(1, 1, "2018-02-01", "Order"), (2, 2, "2018-02-02", "order "), (1, 3, "2018-04-01", "Order")]))
    found = {r.type: r for r in customers.customer_turnover(log, "2018-02", "2018-03").collect()}
    assert len(found) == 6
    assert tuple(found["All"])[1:] == (2, 0, 0, 2, 0, -1.0)
    assert tuple(found["Order"])[1:] == (1, 0, 0, 1, 0, -1.0)
    assert tuple(found["Comment"])[1:] == (0, 0, 0, 0, 0, None)
    assert customers.customer_turnover(log.limit(0), "2018-02", "2018-03").count() == 6


def test_each_segment_occurs(spark):
    labels = [(1, None, "是", None), (2, 3, "未购买", None), (3, 1, "是", None), (4, 1, "否", 1), (5, 2, "是", 1)]
    profile = spark.createDataFrame(labels, "customer_id long, count_15_active long, order_again string, count_15_order long").withColumn("order_days", F.lit(1))
    found = {r.customer_id: r.segment for r in customers.customer_segments(profile).collect()}
    assert found == {1: "inactive", 2: "prospect", 3: "lapsing", 4: "new_buyer", 5: "loyal"}


def test_orders_change_covers_months_without_orders(spark):
    log = time_parts(_log(spark, [(1, 1, "2018-02-01", "PageView"), (1, 2, "2018-03-01", "Order"), (1, 3, "2018-04-01", "PageView")]))
    found = metrics.category_orders_change(log.filter("type = 'Order'"), log).orderBy("action_month").collect()
    assert [(r.action_month, r.orders, r.previous_orders) for r in found] == [("2018-02", 0, None), ("2018-03", 1, 0), ("2018-04", 0, 1)]


def test_period_and_trailing_days(spark):
    log = time_parts(_log(spark, [(1, n, f"2018-0{2 + n // 28}-{n % 28 + 1:02d}", "Order") for n in range(56)]))
    assert filters.filter_period(log, ["2018-02"]).count() == 28
    assert filters.filter_period(log, ["2018-02"], exclude=True).agg(F.min("action_month")).first()[0] == "2018-03"
    assert sorted(r.action_id for r in filters.filter_trailing_days(log, 7).collect()) == list(range(49, 56))
    renamed = filters.normalize_columns(log.withColumnRenamed("category", "tag"), {"tag": "category"}, "product")
    assert renamed.columns == ["product_id", "brand", "category", "product_market_date"]


def test_pair_sums_are_exact(spark):
    many = 100_000_001
    counts = spark.createDataFrame([(1, "a", many), (1, "b", many), (2, "a", 1), (2, "b", 2)], "customer_id long, category string, n long")
    found = {(r.category_x, r.category_y): r.counts_common for r in recommend.pair_totals(counts, as_coded=True).collect()}
    assert found == {("a", "b"): many**2 + 2, ("b", "a"): many**2 + 2}
    too_many = counts.withColumn("n", F.lit(1 << 40))
    with pytest.raises(PySparkException, match="ARITHMETIC_OVERFLOW"):
        recommend.pair_totals(too_many, as_coded=True).collect()


def test_shortlist_gives_the_same_recommendations(spark):
    """Weights and similarities with ties, zeros and a tag without neighbours."""
    weights = spark.range(40).select((F.col("id") % 8).alias("customer_id"), F.concat(F.lit("t"), F.col("id") % 5).alias("category"), ((F.col("id") * 7 % 4) / 3.0).alias("act_weight"))
    pairs = spark.range(60).select(F.concat(F.lit("t"), F.col("id") % 4).alias("category_x"), F.concat(F.lit("n"), F.col("id") % 30).alias("category_y"), ((F.col("id") * 11 % 9) / 9.0).alias("power"))
    similarity = pairs.distinct().withColumns({name: F.lit(1) for name in ("counts_common", "counts_category_x", "counts_category_y")})
    top = [recommend.top_recommendations(recommend.recommend_candidates(weights, similarity, k)).drop("counts_common") for k in (10, None)]
    assert sorted(map(str, top[0].collect())) == sorted(map(str, top[1].collect()))


def test_later_actions_change_no_score(spark, data_root):
    actions = load_actions(spark, f"{data_root}/sf0.01")
    before = actions.filter("action_date < '2018-04-01'")
    scores = [{r.customer_id: r.score for r in predict.predict_buyers(a, "2018-04-01").collect()} for a in (actions, before)]
    assert scores[0] == scores[1]


def test_scores_rank_buyers(spark, data_root):
    """About as well as the number of actions does, which is a strong sign."""
    actions = load_actions(spark, f"{data_root}/sf0.01")
    found = predict.predict_buyers(actions, "2018-04-01")
    counts = actions.filter("action_date < '2018-04-01'").groupBy("customer_id").count()
    rows = found.join(counts, "customer_id").toPandas()
    buyers = rows.ordered.sum()

    def auc(column):
        return (rows[column].rank()[rows.ordered].sum() - buyers * (buyers + 1) / 2) / (buyers * (len(rows) - buyers))

    assert len(rows) == counts.count() == found.count() and buyers >= 100
    assert auc("score") > auc("count") - 0.02


def test_nobody_to_learn_from(spark):
    log = time_parts(_log(spark, [(1, 1, "2018-03-30", "PageView"), (2, 2, "2018-04-02", "Order")]))
    assert [tuple(r) for r in predict.predict_buyers(log, "2018-04-01").collect()] == [(1, 0.0, False)]


def test_few_candidates_are_ranked(spark):
    """A customer's candidates are cut to the ones that reach the top before they
    are ranked, and ranking them needs no further shuffle."""
    tags = [f"t{i:02d}" for i in range(30)]
    weights = spark.createDataFrame([(c, t, 1.0 + c + i / 7) for c in range(5) for i, t in enumerate(tags)], "customer_id long, category string, act_weight double")
    pairs = [(x, y, 1, 1, 1, 1 / (2 + 31 * i + j)) for i, x in enumerate(tags) for j, y in enumerate(tags) if x != y]
    similarity = spark.createDataFrame(pairs, "category_x string, category_y string, counts_common long, counts_category_x long, counts_category_y long, power double")
    candidates = recommend.recommend_candidates(weights, similarity, 10)
    assert candidates.count() == 5 * 10
    whole = recommend.top_recommendations(recommend.recommend_candidates(weights, similarity))
    top = recommend.top_recommendations(candidates)
    assert sorted(top.collect()) == sorted(whole.collect())
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("BroadcastHashJoin")]
