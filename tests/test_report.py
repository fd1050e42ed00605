"""The exploratory report publishes every section in full."""

from compare import diff, rows_of_spark

from basketlens.plans import explore, metrics


def test_report_sections_match_their_queries(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    index = {row.section: row.rows for row in explore.exploratory_report(spark, folder, scratch).collect()}
    assert len(index) == 17
    for name, count in index.items():
        published = rows_of_spark(spark.read.parquet(f"{scratch}/exploratory_report/{name}"))
        job = getattr(explore, name, None) or getattr(metrics, name)
        assert count == len(published), name
        assert not diff(published, rows_of_spark(job(spark, folder))), name
