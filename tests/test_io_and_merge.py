"""CSV round trips keep every value; merges keep the current version and
are idempotent."""

import datetime
from pathlib import Path

from pyspark.sql import functions as F

from basketlens.operators import merge
from basketlens.schema import LOG_COLUMNS, LOG_SCHEMA
from basketlens.sources import tables
from basketlens.sources.tables import actions_once, read_event_log, read_table, write_table
from compare import diff, rows_of_spark


def _row(action_id, brand, received, type_="Order", score=1.5):
    t = datetime.datetime(2018, 4, 1, 12, 0, 0, 123456)
    return (1, 2, t, action_id, type_, None, "F", t, 3, None, brand, 4, "手机 ", t, 5, 6, 7, None,
            "家用电器", score, received)


# Made-up rows with awkward text: commas, quotes, tabs, blanks, empty text.
TRICKY = ['Brand, "quoted"', " padded ", "tab\there", "", "Ünïcødé 品牌", 'a""b', "x\\y"]


def test_csv_round_trip_keeps_text(spark, scratch):
    t = datetime.datetime(2018, 4, 2, 0, 0, 0, 1)
    df = spark.createDataFrame([_row(i, b, t) for i, b in enumerate(TRICKY)], LOG_SCHEMA)
    path = f"{scratch}/csv"
    write_table(df, path, "csv")
    back = read_event_log(spark, path, LOG_SCHEMA)
    assert diff(rows_of_spark(back), rows_of_spark(df)) == []
    write_table(df, path, "csv")
    assert read_event_log(spark, path, LOG_SCHEMA).count() == len(TRICKY)


def test_merge_keeps_latest_and_update_wins_ties(spark, scratch):
    t0 = datetime.datetime(2018, 4, 1)
    t1 = datetime.datetime(2018, 4, 2)
    log = spark.createDataFrame([_row(1, "old", t0), _row(2, "log", t1), _row(3, "keep", t0)], LOG_SCHEMA)
    updates = spark.createDataFrame(
        [_row(1, "new", t1), _row(1, "stale", t0), _row(2, "update", t1), _row(4, "added", t1)], LOG_SCHEMA
    )
    store = f"{scratch}/store"
    merge.add_delivery(log, store, "log", merge.LOG)
    merge.add_delivery(updates, store, "updates")
    first = {r.action_id: r.brand for r in merge.read_store(spark, store).collect()}
    assert first == {1: "new", 2: "update", 3: "keep", 4: "added"}
    merge.add_delivery(updates, store, "updates")
    again = merge.read_store(spark, store).select(*LOG_COLUMNS)
    assert again.count() == 4
    assert {r.action_id: r.brand for r in again.collect()} == first
    merge.compact(spark, store, f"{scratch}/compact")
    assert diff(rows_of_spark(merge.read_store(spark, f"{scratch}/compact")), rows_of_spark(again)) == []
    assert spark.read.parquet(f"{scratch}/compact").count() == 4


def test_delivery_leaves_the_stored_log_alone(spark, scratch):
    """A small delivery reads nothing of the log and writes only its own rows."""
    early, late = datetime.datetime(2018, 4, 1), datetime.datetime(2018, 4, 2)
    store = f"{scratch}/store"
    merge.add_delivery(spark.createDataFrame([_row(n, "old", early) for n in range(40)], LOG_SCHEMA), store, "log", merge.LOG)
    before = {path: path.stat().st_mtime_ns for path in Path(store).rglob("*.parquet")}
    merge.add_delivery(spark.createDataFrame([_row(1, "new", late)], LOG_SCHEMA), store, "small")
    after = {path: path.stat().st_mtime_ns for path in Path(store).rglob("*.parquet")}
    assert before.items() <= after.items()
    assert all("delivery=small" in str(path) for path in after.keys() - before.keys())
    assert {r.action_id: r.brand for r in merge.read_store(spark, store).collect()} == {n: "new" if n == 1 else "old" for n in range(40)}


def test_levels_written_as_floats(spark, scratch):
    frame = spark.createDataFrame([_row(1, "b", datetime.datetime(2018, 4, 1))], LOG_SCHEMA).withColumn("city_level", F.lit(5.0))
    write_table(frame, f"{scratch}/csv", "csv")
    assert read_event_log(spark, f"{scratch}/csv").first().city_level == 5


def test_actions_are_dealt_out_before_they_are_reduced(spark, data_root):
    """No task sorts what it reads before the shuffle."""
    log = spark.read.parquet(f"{data_root}/sf0.001/action_log.parquet")
    for once in (actions_once(log), merge.current_versions(log.withColumn("priority", F.lit(0)))):
        plan = once._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1
        assert "Sort" not in plan[plan.index("Exchange"):]


def test_csv_files_stay_small(spark, scratch):
    """Text with line breaks keeps a file in one task, so a large table has many."""
    write_table(spark.range(450_000).coalesce(1), f"{scratch}/csv", "csv")
    files = spark.read.text(f"{scratch}/csv").groupBy(F.input_file_name()).count().collect()
    assert len(files) == 3
    assert read_table(spark, f"{scratch}/csv", "csv", "id bigint").count() == 450_000


def test_a_larger_log_means_more_tasks_not_larger_ones(spark, data_root, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 100)
    log = spark.read.parquet(f"{data_root}/sf0.001/action_log.parquet").limit(2_000)
    for once in (actions_once(log), merge.current_versions(log.withColumn("priority", F.lit(0)))):
        sizes = once.groupBy(F.spark_partition_id()).count().collect()
        assert len(sizes) > 10 and max(size["count"] for size in sizes) < 200


def test_tasks_of_a_large_table_are_not_joined_by_size(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 100)
    dealt = tables.deal_out(spark.range(300), "id")
    assert dealt.groupBy(F.spark_partition_id()).count().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))
