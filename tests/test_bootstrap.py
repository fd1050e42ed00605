"""The bootstrap interval against the exact bootstrap distribution,
approximated here by a large number of resamples in NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.operators import explore
from basketlens.plans.explore import SHOP_COLUMNS, fans_by_shop_category_ci


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_interval_within_tolerance(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r.shop_category: r for r in fans_by_shop_category_ci(spark, data_dir).collect()}
    shops = explore.shop_dimension(spark.read.parquet(f"{data_dir}/action_log.parquet")).toPandas()
    rng = np.random.default_rng(7)
    assert set(got) == set(shops.shop_category)
    for cat, grp in shops.groupby("shop_category"):
        x = grp.fans_number.to_numpy(dtype=float)
        r = got[cat]
        assert r.n == len(x)
        assert r.mean_fans == pytest.approx(x.mean())
        assert x.min() <= r.lower <= r.upper <= x.max()
        if len(x) == 1:
            assert r.lower == r.upper == r.mean_fans
            continue
        # the p-th percentile is the smallest mean with p % at or below it
        draws = np.sort(rng.choice(x, size=(200_000, len(x)), replace=True).mean(axis=1))
        least, most, low, high = draws[np.ceil(np.array([0.01, 0.05, 0.95, 0.99]) * len(draws)).astype(int) - 1]
        assert least - 1e-6 <= r.lower <= most + 1e-6, (cat, len(x))
        assert low - 1e-6 <= r.upper <= high + 1e-6, (cat, len(x))


def test_repeatable(spark):
    rows = [(f"c{i % 3}", i, float(i * 37 % 101)) for i in range(60)]
    df = spark.createDataFrame(rows, "k string, id bigint, v double")
    a = explore.group_mean_ci(df, "k", "v", ["id"], n_boot=200, seed=3).orderBy("k").collect()
    b = explore.group_mean_ci(df.repartition(7), "k", "v", ["id"], n_boot=200, seed=3).orderBy("k").collect()
    assert a == b


def test_columns(spark, data_root):
    df = fans_by_shop_category_ci(spark, f"{data_root}/sf0.001")
    assert df.columns == ["shop_category", "n", "mean_fans", "lower", "upper"]
    assert SHOP_COLUMNS[0] == "shop_id"


def test_groups_are_numbered_in_parts(spark):
    """Numbers run from 1 to the size of the group, each once."""
    rows = spark.range(5000).select(F.when(F.col("id") < 4900, "big").otherwise("small").alias("k"), F.xxhash64("id").alias("_row"), F.lit(1.0).alias("_v"))
    found = explore._numbered(rows, "k").groupBy("k").agg(F.sort_array(F.collect_list("_place")).alias("places"), F.max("_n").alias("n")).collect()
    assert {r.k: r.n for r in found} == {"big": 4900, "small": 100}
    assert all(r.places == list(range(1, r.n + 1)) for r in found)


def test_draws_are_spread_over_tasks(spark):
    """Rows that fit one task still make their draws in several."""
    place = F.col("id") + 1
    rows = spark.range(200).coalesce(1).select(F.lit("a").alias("k"), F.xxhash64("id").alias("_row"), place.alias("_place"), F.lit(200).alias("_n"))
    draws = explore._draws(rows, "k", 50, 0)
    assert draws.count() == 200 * 50
    assert draws.select(F.spark_partition_id().alias("task")).distinct().count() > 1


def test_draws_are_not_broadcast(spark):
    rows = spark.createDataFrame([("a", i, float(i)) for i in range(20)], "k string, id bigint, v double")
    plan = explore.group_mean_ci(rows, "k", "v", ["id"], n_boot=50)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan
