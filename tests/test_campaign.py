"""Jobs that build on several tables agree with the jobs that they combine."""

from basketlens.plans import campaign, ingest, labels, tags
from basketlens.schema import ACTION_COLUMNS, LOG_COLUMNS, LOG_SCHEMA
from basketlens.session import table_path
from basketlens.sources.csv_lines import HEADER, good_actions
from compare import diff, rows_of_spark


def _same(a, b):
    assert diff(rows_of_spark(a.select(*b.columns)), rows_of_spark(b)) == []


def test_campaign_tables_agree_with_their_own_jobs(spark, data_root, scratch):
    audience = campaign.campaign_audience(spark, f"{data_root}/odd")
    published = {name: spark.read.parquet(table_path(spark, f"campaign/{name}")) for name in ("log", "profile", "segments", "recommendations", "audience")}
    published["log"].write.parquet(f"{scratch}/action_log.parquet")
    _same(published["log"], ingest.upsert_action_updates(spark, f"{data_root}/odd"))
    _same(published["profile"], labels.user_profile(spark, scratch))
    _same(published["segments"], labels.customer_segments(spark, scratch))
    _same(published["recommendations"], tags.recommend_tags(spark, scratch))
    assert audience.count() == published["profile"].count() == published["audience"].count()


def test_campaign_of_an_empty_log(spark, scratch):
    for name in ("action_log", "action_updates"):
        spark.createDataFrame([], LOG_SCHEMA).write.parquet(f"{scratch}/{name}.parquet")
    assert campaign.campaign_audience(spark, scratch).count() == 0


def test_backtest_counts_hits(spark, data_root):
    found = campaign.recommendation_backtest(spark, f"{data_root}/sf0.01").orderBy("k").collect()
    offers = {}
    for row in spark.read.parquet(table_path(spark, "backtest_recommendations")).collect():
        offers.setdefault(row.customer_id, {})[row.rank] = row.category_y
    log = spark.read.parquet(f"{data_root}/sf0.01/action_log.parquet").dropDuplicates(["action_id"])
    orders = log.filter("type = 'Order'").select("customer_id", "category", "action_time").toPandas()
    late = orders.action_time >= "2018-04-01"
    best = sorted(orders[~late].category.value_counts().items(), key=lambda item: (-item[1], item[0].encode()))[:10]
    bought = orders[late].groupby("customer_id").category.agg(set).to_dict()
    tested = bought.keys() & offers.keys()
    assert [r.k for r in found] == list(range(1, 11))
    for row in found:
        assert row.customers == len(tested)
        assert row.hits == sum(any(offers[c].get(rank) in bought[c] for rank in range(1, row.k + 1)) for c in tested)
        assert row.popular_hits == sum(any(name in bought[c] for name, _ in best[: row.k]) for c in tested)


def test_extract_gives_way_to_the_log(spark, data_root, scratch):
    """The lines are made up: one action of the log, and one that comes twice."""
    log = spark.read.parquet(f"{data_root}/sf0.001/action_log.parquet").dropDuplicates(["action_id"]).limit(50)
    log.write.parquet(f"{scratch}/action_log.parquet")
    known = log.first()

    def line(action, brand):
        return f"1,2,2018-04-03 10:00:00,{action},Order,5.0,F,2017-01-01 00:00:00,3,,{brand},4,手机 ,2017-01-01 00:00:00,5,6,7,,家电,9.5"

    lines = [("b.csv", 1, HEADER), ("b.csv", 2, line(-5, "late")), ("a.csv", 9, line(-5, "first")), ("a.csv", 10, line(known.action_id, "no")), ("a.csv", 11, "bad")]
    spark.createDataFrame(lines, "file_name string, line_number long, line string").write.parquet(f"{scratch}/log_lines.parquet")
    for _ in range(2):
        found = ingest.append_csv_extract(spark, scratch)
        assert found.columns == LOG_COLUMNS and found.count() == 51
        _same(found.filter("action_id <> -5"), log)
        new = found.filter("action_id = -5").first()
        assert (new.brand, new.age_range, new.city_level, new.received_at, new.category) == ("first", 5, None, None, "手机 ")
    bad = spark.read.parquet(table_path(spark, "appended_csv_extract_quarantine"))
    assert [r.line for r in bad.collect()] == ["bad"]


def test_extract_adds_every_good_line(spark, data_root):
    folder = f"{data_root}/odd"
    found = ingest.append_csv_extract(spark, folder)
    log = spark.read.parquet(f"{folder}/action_log.parquet")
    good = good_actions(ingest.read_lines(spark, folder)).select(*ACTION_COLUMNS)
    ids = log.select("action_id").union(good.select("action_id")).distinct()
    assert found.count() == ids.count() == found.join(ids, "action_id").count()
