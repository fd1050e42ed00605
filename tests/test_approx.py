"""Approximate counts stay within their stated error of the exact counts."""

import pytest

from basketlens.plans import approx, metrics, tags


def _within(estimate, exact):
    if exact < 40:
        return abs(estimate - exact) <= 2
    return abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    pairs = [
        (approx.approx_monthly_active_users, metrics.monthly_active_users, ["action_month"], "users_estimate", "users"),
        (approx.approx_daily_users_by_behavior, metrics.daily_users_by_behavior, ["action_date", "type"], "users_estimate", "users"),
        (approx.approx_tag_reach, tags.tag_reach, ["category"], "counts_estimate", "counts_category_user"),
    ]
    for est_job, exact_job, keys, est_col, exact_col in pairs:
        est = {tuple(r[k] for k in keys): r[est_col] for r in est_job(spark, d).collect()}
        exact = {tuple(r[k] for k in keys): r[exact_col] for r in exact_job(spark, d).collect()}
        assert est.keys() == exact.keys()
        for key, n in exact.items():
            assert _within(est[key], n), (est_job.__name__, key, est[key], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_viewed_categories_estimate(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    from basketlens.plans.common import load_actions
    from pyspark.sql import functions as F

    acts = load_actions(spark, d).filter(F.col("type") == "PageView")
    total = acts.count()
    exact = {r.category: r["count"] for r in acts.groupBy("category").count().collect()}
    c10 = sorted(exact.values(), reverse=True)[9]
    got = {r.category: r.views_estimate for r in approx.approx_top_viewed_categories(spark, d).collect()}
    assert len(got) <= 10
    for cat, v in got.items():
        assert abs(v - exact[cat]) <= 0.01 * total
        assert exact[cat] >= c10 - 0.02 * total
    for cat, n in exact.items():
        if n > c10 + 0.02 * total:
            assert cat in got
