"""Edge cases on small made-up logs."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from basketlens.functions.time import time_parts
from basketlens.operators import explore, labels, metrics, recommend, tags
from basketlens.schema import LOG_SCHEMA

T = datetime.datetime


def log_rows(spark, rows):
    """Full log rows from (action_id, customer, type, category, time, gender,
    customer_level, age_range, shop_score) tuples; other columns fixed."""
    full = []
    for a, c, typ, cat, ts, g, lvl, age, score in rows:
        full.append((c, a % 7, ts, a, typ, age, g, T(2017, 1, 1), lvl, 2, "b", a % 3, cat,
                     T(2016, 1, 1), 9, 100 + a % 3, 10, None, "s", score, ts))
    return spark.createDataFrame(full, LOG_SCHEMA)


def acts(spark, rows):
    return time_parts(log_rows(spark, rows))


def row(a, c, typ, cat="Tea", ts=T(2018, 4, 1, 12), g="M", lvl=1, age=3, score=1.0):
    return (a, c, typ, cat, ts, g, lvl, age, score)


def test_empty_log_keeps_schema(spark):
    empty = acts(spark, [])
    prof = labels.user_profile(empty)
    assert prof.count() == 0 and prof.columns == labels.PROFILE_COLUMNS
    recs = recommend.recommend_tags(tags.tag_actions(empty))
    assert recs.count() == 0 and recs.columns == recommend.RECOMMEND_COLUMNS


def test_no_orders(spark):
    prof = labels.user_profile(acts(spark, [row(1, 1, "PageView"), row(2, 2, "SavedCart")])).collect()
    assert {r.order_again for r in prof} == {"未购买"}
    assert {r.order_single for r in prof} == {"未购买"}


def test_month_without_views_has_null_rate_and_gaps_have_no_previous(spark):
    a = acts(spark, [row(1, 1, "Order", ts=T(2018, 1, 5)), row(2, 1, "PageView", ts=T(2018, 3, 5)),
                     row(3, 2, "Order", ts=T(2018, 3, 6))])
    conv = {r.action_month: r for r in metrics.conversion_rate(a).collect()}
    assert conv["2018-01"].order_rate is None and conv["2018-03"].order_rate == 1.0
    change = {r.action_month: r for r in metrics.monthly_active_users_change(a).collect()}
    assert change["2018-03"].previous_users is None and change["2018-03"].change_ratio is None
    months = {(r.category, r.action_month): r for r in metrics.category_orders_change(a).collect()}
    assert months[("Tea", "2018-02")].orders == 0 and months[("Tea", "2018-03")].previous_orders == 0
    assert months[("Tea", "2018-03")].change_ratio is None


def test_activity_drop_flags_the_silent_behaviour(spark):
    rows = []
    for d in (1, 2, 3):
        rows.append(row(10 * d, 1, "Order", ts=T(2018, 4, d, 9)))
        if d != 2:
            rows.append(row(10 * d + 1, 1, "PageView", ts=T(2018, 4, d, 10)))
            rows.append(row(10 * d + 2, 2, "PageView", ts=T(2018, 4, d, 10)))
    out = {(r.action_date.day, r.type): r for r in metrics.activity_drop(acts(spark, rows)).collect()}
    assert out[(2, "PageView")].users == 0 and out[(2, "PageView")].dropped is True
    assert out[(2, "Order")].dropped is False
    assert out[(1, "PageView")].previous_users is None and out[(1, "PageView")].dropped is False
    assert out[(3, "PageView")].change_ratio is None
    assert len(out) == 3 * 5


def test_single_category_gives_zero_tfidf_and_no_similarity(spark):
    a = tags.tag_actions(acts(spark, [row(1, 1, "PageView"), row(2, 2, "Order"), row(3, 2, "Comment")]))
    assert {r.tfidf_ratio for r in tags.tag_tfidf(a).collect()} == {0.0}
    assert recommend.tag_similarity(a).count() == 0
    recs = recommend.recommend_tags(a).collect()
    assert len(recs) == 2 and all(r.category_x is None for r in recs)


def test_null_gender_kept_for_tags_but_not_ranked(spark):
    a = acts(spark, [row(1, 1, "PageView", g=None), row(2, 2, "PageView", g="U"),
                     row(3, 3, "Order", cat="Tea", g="F"), row(4, 3, "Order", cat="Pen", g="F")])
    scored = tags.tag_actions(a)
    assert sorted(r.customer_id for r in tags.tag_tfidf(scored).select("customer_id").distinct().collect()) == [1, 3]
    assert {r.gender for r in tags.group_top_tags(scored).collect()} == {"F"}


def test_dimensions(spark):
    a = log_rows(spark, [row(1, 1, "PageView", lvl=1, age=None, score=-1.0), row(2, 1, "PageView", lvl=2, score=0.0),
                         row(3, 2, "PageView", lvl=2, score=0.1)])
    users = explore.user_dimension(a)
    assert users.filter("customer_id = 1").count() == 2
    dist = {(r.attribute, r.value): r for r in explore.value_distribution(users, ["age_range", "customer_level"]).collect()}
    assert dist[("age_range", "3")]["count"] == 2 and dist[("age_range", "3")].share == 1.0
    assert ("age_range", None) not in dist
    shops = explore.shop_dimension(a).collect()
    assert [s.shop_score for s in shops] == [0.1]


def test_action_after_as_of(spark):
    a = acts(spark, [row(1, 1, "PageView", ts=T(2018, 5, 3)), row(2, 1, "Order", ts=T(2018, 5, 3), cat="Pen")])
    rec = labels.recency_days(a, as_of="2018-05-01").collect()[0]
    assert rec.pageview_days == -2
    w = tags.event_weights(tags.tag_actions(a), as_of="2018-05-01").collect()
    assert all(r.time_reduce_ratio > 1 for r in w)


def test_actions_without_tag_or_customer_count_in_totals(spark):
    a = acts(spark, [row(1, 1, "PageView"), row(2, 1, "Order", cat=None), row(3, 2, "PageView", cat="Pen"), row(4, 2, "PageView")])
    a = a.withColumn("customer_id", F.when(F.col("action_id") < 4, F.col("customer_id")))
    counts = ["weight_m_p", "weight_m_s", "weight_w_p", "weight_w_s"]
    found = {(r.customer_id, r.category): tuple(r[c] for c in counts) for r in tags.tag_tfidf(a).collect()}
    assert found == {(1, "Tea"): (1, 2, 2, 4), (2, "Pen"): (1, 1, 1, 4), (None, "Tea"): (1, 1, 2, 4)}


def test_event_weights_count_all_days_and_keep_actions_without_date(spark):
    a = acts(spark, [
        row(1, 1, "PageView"), row(2, 1, "PageView", ts=T(2018, 4, 2)), row(3, 1, "PageView", ts=None), row(4, 1, "PageView", ts=None),
        row(5, 1, "SavedCart", ts=None), row(6, 1, "PageView", cat="Pen"), row(7, 1, None), row(8, 1, "PageView", cat=None),
    ])
    found = {r.action_id: r for r in tags.event_weights(a).collect()}
    assert {i: r.behavior_count for i, r in found.items()} == {1: 4, 2: 4, 3: 4, 4: 4, 5: 1, 6: 1}
    assert [found[i].time_reduce_ratio for i in (3, 4, 5)] == [None, None, 1.0]
    assert [found[i].tfidf_ratio for i in range(1, 6)] == pytest.approx([6 / 8 * math.log10(8 / 6)] * 5)


def test_seven_day_counts_never_exceed_fifteen(spark, data_root):
    from basketlens.plans.common import load_actions

    tc = labels.trailing_counts(load_actions(spark, f"{data_root}/odd"))
    bad = tc.filter((F.coalesce("count_7_order", F.lit(0)) > F.coalesce("count_15_order", F.lit(0)))
                    | (F.coalesce("count_7_savedcart", F.lit(0)) > F.coalesce("count_15_savedcart", F.lit(0))))
    assert bad.count() == 0


def test_similarity_symmetric_and_at_most_one(spark, data_root):
    from basketlens.plans.common import load_actions

    sim = {(r.category_x, r.category_y): r.power
           for r in recommend.tag_similarity(tags.tag_actions(load_actions(spark, f"{data_root}/sf0.001"))).collect()}
    for (x, y), p in sim.items():
        assert sim[(y, x)] == pytest.approx(p)
        assert 0 < p <= 1 + 1e-12


def test_term_frequencies_sum_to_one(spark, data_root):
    from basketlens.plans.common import load_actions

    tf = tags.tag_tfidf(tags.tag_actions(load_actions(spark, f"{data_root}/odd")))
    sums = tf.groupBy("customer_id").agg(F.sum(F.col("weight_m_p") / F.col("weight_m_s")).alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_neighbours_rank_by_power_then_name_and_keep_short_lists(spark):
    rows = [("a", f"n{i:02d}", 1.0 if i < 12 else 0.5, 3) for i in range(15)]
    rows += [("b", "x", 0.2, 1), ("b", "w", 0.2, 1), ("c", "a", 0.9, 2)]
    sim = spark.createDataFrame(rows, "category_x string, category_y string, power double, counts_common bigint")
    got = recommend.tag_neighbours(sim, 10).orderBy("category_x", "neighbour_rank").collect()
    a = [r.category_y for r in got if r.category_x == "a"]
    assert a == [f"n{i:02d}" for i in range(10)]
    assert [(r.category_y, r.neighbour_rank) for r in got if r.category_x == "b"] == [("w", 1), ("x", 2)]
    assert [r.category_y for r in got if r.category_x == "c"] == ["a"]
    brute = {}
    for x, y, p, _ in rows:
        brute.setdefault(x, []).append((-p, y))
    expected = {x: [y for _, y in sorted(v)[:10]] for x, v in brute.items()}
    assert {x: [r.category_y for r in got if r.category_x == x] for x in expected} == expected
