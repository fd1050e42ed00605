"""Labels, tag weights, similarity and recommendations on the worked example,
in the documented and the as-coded semantics."""

import pytest

from basketlens.operators import labels, recommend, tags
from worked_example import actions

YES, NO, NONE_ = "是", "否", "未购买"

# customer -> label -> (documented, as coded)
PROFILE = {
    1: {"pageview_hour_bin_max": "凌晨,上午", "order_hour_bin_max": "中午",
        "pageview_category_max": "Coat,Phone", "order_category_max": "Phone",
        "count_7_order": 1, "count_15_order": 3, "count_7_active": 1, "count_15_active": 4,
        "pageview_days": 23, "order_days": 22, "order_interval_days": (1, 6),
        "pageview_not_order": (YES, NO), "savedcart_not_order": (NO, YES),
        "order_again": YES, "order_single": NO},
    2: {"savedcart_hour_bin_max": "下午", "order_hour_bin_max": "下午,晚上",
        "savedcart_category_max": "Coat", "order_category_max": "Coat,Tea",
        "count_7_order": 2, "count_7_savedcart": 1, "count_15_order": 2, "count_15_savedcart": 1,
        "count_7_active": 1, "count_15_active": 1, "savedcart_days": (16, None), "order_days": 16,
        "pageview_not_order": (NO, YES), "savedcart_not_order": (NO, YES),
        "order_again": YES, "order_single": YES},
    3: {"savedcart_hour_bin_max": "晚上", "savedcart_category_max": "Phone",
        "count_7_savedcart": 1, "count_15_savedcart": 1, "count_7_active": 2, "count_15_active": 2,
        "savedcart_days": (21, None), "pageview_not_order": NO, "savedcart_not_order": (YES, NO),
        "order_again": NONE_, "order_single": NONE_},
    4: {"order_hour_bin_max": "中午", "order_category_max": "Tea", "count_15_order": 1,
        "count_15_active": 1, "order_days": 26, "pageview_not_order": (NO, YES),
        "savedcart_not_order": (NO, YES), "order_again": NO, "order_single": NO},
    5: {"count_15_active": 1, "pageview_not_order": NO, "savedcart_not_order": NO,
        "order_again": NONE_, "order_single": NONE_},
}


@pytest.mark.parametrize("as_coded", [False, True])
def test_profile(spark, as_coded):
    got = {r["customer_id"]: r.asDict() for r in labels.user_profile(actions(spark), as_coded=as_coded).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    for customer, expected in PROFILE.items():
        row = got[customer]
        for col in labels.PROFILE_COLUMNS[1:]:
            want = expected.get(col)
            if isinstance(want, tuple):
                want = want[1] if as_coded else want[0]
            assert row[col] == want, (customer, col)


def test_profile_column_order(spark):
    assert labels.user_profile(actions(spark)).columns == labels.PROFILE_COLUMNS


TFIDF = {(1, "Coat"): (0.112854, 0.000945, 0.000945), (1, "Phone"): (0.273938, 0.088898, 0.088898),
         (2, "Coat"): (0.376181, 0.422983, 0.422983), (2, "Tea"): (0.246788, 0.030704, 0.030704),
         (3, "Phone"): (0.171211, 0.171211, 0.171211), (3, "Tea"): (0.370181, 0.038503, 0.005775),
         (5, "Book"): (1.041393, 0.006675, 0.004005)}


@pytest.mark.parametrize("as_coded", [False, True])
def test_tag_weights(spark, as_coded):
    scored = tags.tag_actions(actions(spark))
    got = {(r.customer_id, r.category): r for r in tags.user_tag_weights(scored, as_coded=as_coded).collect()}
    assert set(got) == set(TFIDF)
    for key, (tfidf, weight, weight_coded) in TFIDF.items():
        assert round(got[key].tfidf_ratio, 6) == tfidf
        assert round(got[key].act_weight, 6) == (weight_coded if as_coded else weight)


def test_event_weights_sum_to_tag_weights(spark):
    scored = tags.tag_actions(actions(spark))
    per_event = {}
    for r in tags.event_weights(scored).collect():
        per_event[(r.customer_id, r.category)] = per_event.get((r.customer_id, r.category), 0.0) + r.act_weight
    for r in tags.user_tag_weights(scored).collect():
        assert r.act_weight == pytest.approx(per_event[(r.customer_id, r.category)], rel=1e-12)


@pytest.mark.parametrize("as_coded,common,power", [
    (False, {("Coat", "Phone"): 1, ("Coat", "Tea"): 1, ("Phone", "Tea"): 1}, {("Coat", "Phone"): 0.5, ("Coat", "Tea"): 0.5, ("Phone", "Tea"): 0.5}),
    (True, {("Coat", "Phone"): 4, ("Coat", "Tea"): 2, ("Phone", "Tea"): 1}, {("Coat", "Phone"): 2.0, ("Coat", "Tea"): 1.0, ("Phone", "Tea"): 0.5}),
])
def test_similarity(spark, as_coded, common, power):
    scored = tags.tag_actions(actions(spark))
    got = {(r.category_x, r.category_y): r for r in recommend.tag_similarity(scored, as_coded).collect()}
    assert len(got) == 6
    for (x, y), n in common.items():
        for pair in ((x, y), (y, x)):
            assert got[pair].counts_common == n
            assert got[pair].power == pytest.approx(power[(x, y)])
            assert got[pair].counts_category_x == 2 and got[pair].counts_category_y == 2


RECS = [(1, "Phone", "Coat", 0.044449, 0.177796), (1, "Phone", "Tea", 0.044449, 0.044449),
        (1, "Coat", "Phone", 0.000472, 0.001890), (1, "Coat", "Tea", 0.000472, 0.000945),
        (2, "Coat", "Phone", 0.211492, 0.845967), (2, "Coat", "Tea", 0.211492, 0.422983),
        (2, "Tea", "Coat", 0.015352, 0.030704), (2, "Tea", "Phone", 0.015352, 0.015352),
        (3, "Phone", "Coat", 0.085606, 0.342423), (3, "Phone", "Tea", 0.085606, 0.085606),
        (3, "Tea", "Coat", 0.019252, 0.005775), (3, "Tea", "Phone", 0.019252, 0.002888)]


@pytest.mark.parametrize("as_coded", [False, True])
def test_recommendations(spark, as_coded):
    scored = tags.tag_actions(actions(spark))
    got = recommend.recommend_tags(scored, as_coded=as_coded).collect()
    assert len(got) == 13
    triples = {(r.customer_id, r.category_x, r.category_y): r.recommend for r in got if r.category_x}
    for c, x, y, doc, coded in RECS:
        assert round(triples[(c, x, y)], 6) == (coded if as_coded else doc)
    book = [r for r in got if r.customer_id == 5]
    assert len(book) == 1 and book[0].category_x is None and book[0].recommend is None
    assert round(book[0].act_weight, 6) == (0.004005 if as_coded else 0.006675)


def test_group_top_tags(spark):
    scored = tags.tag_actions(actions(spark))
    got = [(r.gender, r.category, round(r.tfidf_ratio, 6)) for r in tags.group_top_tags(scored).collect()]
    assert sorted(got) == sorted([("F", "Book", 2.75), ("F", "Coat", 1.833333), ("F", "Tea", 1.375),
                                  ("M", "Phone", 1.571429), ("M", "Tea", 0.785714), ("M", "Coat", 0.52381)])


def test_top_k_ties_keep_exactly_k(spark):
    from pyspark.sql import functions as F

    # Eleven made-up candidates with equal scores: ten are kept, by target tag.
    cands = spark.createDataFrame(
        [(1, "A", 1.0, 1, "A", 1, f"T{i:02d}", 1, 1.0) for i in range(11)],
        "customer_id bigint, source_category string, act_weight double, counts_common bigint, "
        "category_x string, counts_category_x bigint, category_y string, counts_category_y bigint, power double",
    ).withColumn("recommend", F.col("act_weight") * F.col("power"))
    top = recommend.top_recommendations(cands, 10).collect()
    assert sorted(r.category_y for r in top) == [f"T{i:02d}" for i in range(10)]
