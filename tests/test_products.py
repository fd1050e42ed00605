"""Jobs about single products, on logs that are made up for these tests and on the small tables."""

import datetime
import itertools
import os

import pytest

from basketlens.operators import metrics, products
from basketlens.plans import campaign, ingest
from basketlens.plans.common import load_actions
from basketlens.schema import LOG_SCHEMA
from basketlens.session import table_path
from basketlens.sources.tables import actions_once
from basketlens.streaming import carts
from basketlens.streaming.common import finish
from compare import diff, rows_of_spark
from test_streaming import split_table


def _log(spark, rows):
    """Actions of (customer, product, id, minute, type, category)."""
    names = ["customer_id", "product_id", "action_id", "action_time", "type", "category"]
    start = datetime.datetime(2018, 2, 1)
    full = [dict(zip(names, row, strict=True)) | {"action_time": start + datetime.timedelta(minutes=row[3])} for row in rows]
    return spark.createDataFrame([tuple(row.get(field.name) for field in LOG_SCHEMA.fields) for row in full], LOG_SCHEMA)


def test_steps_belong_to_the_next_order(spark):
    kinds = [(1, 0, "PageView"), (2, 5, "Order"), (3, 5, "PageView"), (4, 5, "Order"), (5, 1500, "SavedCart"), (6, 3000, "Order"), (7, 3001, "PageView"), (8, 9, "order")]
    log = _log(spark, [(1, 1, action, minute, kind, "a") for action, minute, kind in kinds])
    found = {r.action_id: (r.views, r.savedcarts, r.days_to_order) for r in products.order_journeys(log).collect()}
    assert found == {2: (2, 0, 0), 4: (0, 0, None), 6: (0, 1, 1)}
    assert products.order_journeys(log.limit(0)).count() == 0


def test_groups_of_any_size(spark):
    baskets = ["abcd", "abcd", "abc", "ab", "bc", "d", "abcde", "acd"] * 3
    log = _log(spark, [(who, 1, 10 * who + n, n, "Order", item) for who, basket in enumerate(baskets) for n, item in enumerate(basket)])
    share = {items: sum(set(items) <= set(basket) for basket in baskets) for n in range(1, 6) for items in itertools.combinations("abcde", n)}
    expected = {
        (tuple(i for i in items if i != offer), offer): (n, n / share[tuple(i for i in items if i != offer)])
        for items, n in share.items() if len(items) > 1 and n >= 6 for offer in items
    }
    found = products.bought_together(log.union(log), least_share=0.25).collect()
    assert {(tuple(r.bought), r.offer): (r.customers, pytest.approx(r.confidence)) for r in found} == expected
    assert max(len(r.bought) for r in found) == 3
    for r in found:
        assert r.lift == pytest.approx(r.confidence / (share[(r.offer,)] / len(baskets)))
    assert products.bought_together(log.limit(0)).count() == products.bought_together(log.filter("customer_id < 3")).count() == 0


def test_recommended_products(spark, data_root):
    found = campaign.recommend_products(spark, f"{data_root}/sf0.01").toPandas()
    log = load_actions(spark, f"{data_root}/sf0.01").select("customer_id", "product_id", "type", "action_time").toPandas()
    late = log.action_time >= "2018-04-01"
    known, bought = log[~late], log[late & (log.type == "Order")]
    sizes = found.groupby("customer_id").product_id.agg(["size", "nunique"])
    assert set(sizes.index) == set(known.customer_id) and (sizes == 10).all(axis=None)
    assert set(found.product_id) <= set(known.product_id)
    assert all(group.score.is_monotonic_decreasing for _, group in found.sort_values("rank").groupby("customer_id"))
    pairs = set(zip(bought.customer_id, bought.product_id, strict=True))
    assert [(c, p) in pairs for c, p in zip(found.customer_id, found.product_id, strict=True)] == found.hit.tolist()

    own = known.groupby(["customer_id", "product_id"]).size().reset_index(name="n").sort_values(["n", "product_id"], ascending=[False, True]).groupby("customer_id").head(10)
    hits = {c for c, p in zip(own.customer_id, own.product_id, strict=True) if (c, p) in pairs}
    buyers = set(bought.customer_id) & set(known.customer_id)
    assert len(buyers) >= 100 and found[found.hit].customer_id.nunique() >= len(hits) - 0.02 * len(buyers)


def test_few_products(spark):
    log = _log(spark, [(1, 5, 1, 0, "PageView", "a"), (1, 6, 2, 0, "Order", "a"), (2, 7, 3, 0, "Order", "a"), (2, 7, 4, 0, "Order", "a")])
    found = products.recommend_products(log).orderBy("customer_id", "rank").collect()
    assert [(r.customer_id, r.rank, r.product_id) for r in found] == [(1, 1, 6), (1, 2, 5), (1, 3, 7), (2, 1, 7), (2, 2, 6), (2, 3, 5)]
    assert products.recommend_products(log.limit(0)).count() == 0


def test_restated_figures(spark, data_root):
    folder = f"{data_root}/odd"
    changes = ingest.restate_daily_figures(spark, folder)
    merged = ingest.upsert_action_updates(spark, folder)
    published = spark.read.parquet(table_path(spark, "daily_figures"))
    assert diff(rows_of_spark(published), rows_of_spark(metrics.daily_figures(merged))) == []
    known = load_actions(spark, folder).count()
    assert sum(r.actions_after - r.actions_before for r in changes.collect()) == merged.count() - known
    assert metrics.changed_figures(published, published).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_open_carts_after_a_restart(spark, data_root, scratch, seed):
    """Files in any order, with a stop after the first, give the list of the whole log."""
    src = f"{data_root}/odd/action_log.parquet"
    paths = split_table(src, f"{scratch}/staged", 3, seed)
    live, where = f"{scratch}/live", [f"{scratch}/{name}" for name in ("steps", "open", "ck")]
    os.makedirs(live)
    for start, stop in ((0, 1), (1, 3)):
        for place in range(start, stop):
            os.link(paths[place], f"{live}/{place}.parquet")
        finish(carts.keep_open_carts(spark, live, *where, max_files=1))
    whole = products.open_carts(products.cart_steps(actions_once(spark.read.parquet(src))))
    assert diff(rows_of_spark(spark.read.parquet(where[1])), rows_of_spark(whole)) == []
