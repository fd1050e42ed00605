"""Streaming jobs: a restart from the checkpoint neither repeats nor loses
rows, and results do not depend on how the input is cut into batches."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from basketlens.functions.time import time_parts
from basketlens.operators import labels, merge, metrics
from basketlens.plans.ingest import LINES_SCHEMA
from basketlens.schema import LOG_COLUMNS
from basketlens.sources.csv_lines import bad_lines, good_actions
from basketlens.sources.tables import actions_once
from basketlens.streaming import csv_extract, figures, ingest, profile, upsert
from basketlens.streaming.common import finish
from compare import diff, rows_of_spark


def split_table(src: str, folder: str, parts: int, seed: int) -> list[str]:
    """Shuffle a Parquet table's rows and write them as ``parts`` files."""
    table = pq.read_table(src)
    order = np.random.default_rng(seed).permutation(table.num_rows)
    table = table.take(order)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, chunk in enumerate(np.array_split(np.arange(table.num_rows), parts)):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.take(chunk), path)
        paths.append(path)
    return paths


def _same(a, b):
    assert diff(rows_of_spark(a), rows_of_spark(b)) == []


def test_ingest_restart(spark, data_root, scratch):
    src = f"{data_root}/odd/action_log.parquet"
    staged = f"{scratch}/staged"
    paths = split_table(src, staged, 4, seed=1)
    live = f"{scratch}/live"
    os.makedirs(live)
    table, ckpt = f"{scratch}/actions", f"{scratch}/ckpt"
    for p in paths[:2]:
        os.link(p, f"{live}/{os.path.basename(p)}")
    finish(ingest.land_actions(spark, live, table, ckpt, max_files=1))
    # A stop after two files, then the rest lands and the job restarts.
    for p in paths[2:]:
        os.link(p, f"{live}/{os.path.basename(p)}")
    finish(ingest.land_actions(spark, live, table, ckpt, max_files=1))
    landed = spark.read.parquet(table)
    assert "action_date" in landed.columns
    log = spark.read.parquet(src)
    _same(landed.select(*LOG_COLUMNS), actions_once(log))
    assert landed.count() == landed.select("action_id").distinct().count()


@pytest.mark.parametrize("parts", [1, 3])
def test_figures_do_not_depend_on_batches(spark, data_root, scratch, parts):
    src = f"{data_root}/odd/action_log.parquet"
    folder = f"{scratch}/src"
    split_table(src, folder, parts, seed=parts)
    log = time_parts(spark.read.parquet(src))
    cases = [
        (figures.HOURLY_KEYS, None, figures.hourly_from_keys, metrics.hourly_activity(log)),
        (figures.DAILY_KEYS, ["action_date"], figures.daily_from_keys, metrics.daily_users_by_behavior(log)),
        (figures.MONTHLY_KEYS, None, figures.monthly_from_keys, metrics.monthly_active_users(log)),
    ]
    for i, (keys, part_by, view, expected) in enumerate(cases):
        sink = f"{scratch}/keys{i}"
        finish(figures.keep_distinct_keys(spark, folder, keys, sink, f"{scratch}/ck{i}", part_by, max_files=1))
        got = view(spark.read.parquet(sink)).select(*expected.columns)
        _same(got, expected)


def test_trailing_counts_from_landed_stream(spark, data_root, scratch):
    src = f"{data_root}/odd/action_log.parquet"
    folder = f"{scratch}/src"
    split_table(src, folder, 3, seed=5)
    finish(ingest.land_actions(spark, folder, f"{scratch}/t", f"{scratch}/ck", max_files=1))
    landed = time_parts(spark.read.parquet(f"{scratch}/t").select(*LOG_COLUMNS))
    expected = labels.trailing_counts(time_parts(actions_once(spark.read.parquet(src))))
    _same(labels.trailing_counts(landed), expected)


@pytest.mark.parametrize("parts,seed", [(1, 0), (3, 1), (3, 2)])
def test_upsert_stream_matches_batch_merge(spark, data_root, scratch, parts, seed):
    log = spark.read.parquet(f"{data_root}/odd/action_log.parquet")
    updates_src = f"{data_root}/odd/action_updates.parquet"
    folder = f"{scratch}/updates"
    split_table(updates_src, folder, parts, seed)
    store = f"{scratch}/store"
    merge.add_delivery(log, store, "log", merge.LOG)
    finish(upsert.merge_stream(spark, folder, store, f"{scratch}/ck", max_files=1))
    both = f"{scratch}/both"
    merge.add_delivery(log, both, "log", merge.LOG)
    merge.add_delivery(spark.read.parquet(updates_src), both, "updates")
    _same(merge.read_store(spark, store), merge.read_store(spark, both))


@pytest.mark.parametrize("seed", [1, 2])
def test_profile_stream_after_a_restart(spark, data_root, scratch, seed):
    """Any order of files, with a stop after the first of them, gives the profile
    of the whole log."""
    src = f"{data_root}/odd/action_log.parquet"
    paths = split_table(src, f"{scratch}/staged", 3, seed)
    live, where = f"{scratch}/live", [f"{scratch}/{name}" for name in ("counts", "profile", "ck")]
    os.makedirs(live)
    os.link(paths[0], f"{live}/0.parquet")
    finish(profile.keep_profile(spark, live, *where))
    first = spark.read.parquet(where[1]).count()
    for place, path in enumerate(paths[1:]):
        os.link(path, f"{live}/{place + 1}.parquet")
    finish(profile.keep_profile(spark, live, *where, max_files=1))
    whole = labels.user_profile(time_parts(actions_once(spark.read.parquet(src))))
    assert 0 < first <= whole.count()
    _same(spark.read.parquet(where[1]), whole)


def test_repeated_batch_replaces_its_counts(spark, data_root, scratch):
    actions = time_parts(actions_once(spark.read.parquet(f"{data_root}/sf0.001/action_log.parquet")))
    parts = actions.filter("action_id % 2 = 0"), actions.filter("action_id % 2 = 1")
    for batch in (0, 1, 1):
        profile.add_batch(spark, parts[batch], batch, f"{scratch}/counts", f"{scratch}/profile", "2018-05-01")
    _same(spark.read.parquet(f"{scratch}/profile"), labels.user_profile(actions))


def test_csv_stream_matches_batch(spark, data_root, scratch):
    src = f"{data_root}/odd/log_lines.parquet"
    folder = f"{scratch}/lines"
    split_table(src, folder, 3, seed=9)
    qs = csv_extract.parse_stream(spark, folder, LINES_SCHEMA, f"{scratch}/good", f"{scratch}/bad",
                                  f"{scratch}/ck", max_files=1)
    for q in qs:
        finish(q)
    lines = spark.read.parquet(src)
    _same(spark.read.parquet(f"{scratch}/good"), good_actions(lines))
    _same(spark.read.parquet(f"{scratch}/bad"), bad_lines(lines))


def test_landing_takes_one_shuffle(spark, data_root):
    log = spark.read.parquet(f"{data_root}/odd/action_log.parquet")
    once = ingest.once_by_date(time_parts(log))
    assert once._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    _same(once.select(*LOG_COLUMNS), actions_once(log))


def test_landing_chosen_columns(spark, data_root, scratch):
    """Counts need few columns of an action, so no others are landed."""
    needed = ["customer_id", "action_time", "action_id", "type"]
    log = f"{data_root}/odd/action_log.parquet"
    finish(ingest.land_actions(spark, log, f"{scratch}/t", f"{scratch}/ck", columns=needed))
    landed = spark.read.parquet(f"{scratch}/t")
    assert landed.columns == [*needed, "action_date"]
    _same(landed.select(*needed), actions_once(spark.read.parquet(log)).select(*needed))
