"""Toxicity scores of made-up texts, with few labels and odd rows."""

import pytest

from basketlens.llm.toxicity import toxicity_scores

RUDE, KIND = "You are an idiot and a pathetic loser, number {}!", "The meadow behind house number {} is green in spring."
LABELS = "doc_id long, toxic int"


def _docs(spark, count):
    rows = [(n, (KIND if n % 3 else RUDE).format(n), "x") for n in range(count)]
    odd = [(900, None, None), (901, "", None), (902, "½ 12 !!", None), (903, "word " * 50_000, None), (None, RUDE, None), (0, rows[0][1], "x")]
    return spark.createDataFrame(rows + odd, "doc_id long, text string, score string")


@pytest.mark.parametrize("first", range(0, 12, 3))
def test_few_labels(spark, first):
    """Four labels are too few to hold some of each kind back."""
    labels = spark.createDataFrame([(first + n, int(n % 3 == 0)) for n in range(4)], LABELS)
    found = toxicity_scores(_docs(spark, 30), labels).collect()
    assert len(found) == 36 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    rude = {r.score for r in found if r.doc_id is not None and r.doc_id < 30 and r.doc_id % 3 == 0}
    kind = {r.score for r in found if r.doc_id is not None and r.doc_id < 30 and r.doc_id % 3}
    assert min(rude) >= max(kind)


def test_calibrated_scores_of_odd_rows(spark):
    labels = spark.createDataFrame([(n, int(n % 3 == 0)) for n in range(60)] + [(1, 0), (None, 1), (2, None)], LABELS)
    found = toxicity_scores(_docs(spark, 120), labels).collect()
    assert len(found) == 126
    assert all(r.predicted == int(r.doc_id is None or r.doc_id % 3 == 0) for r in found if r.doc_id is None or r.doc_id < 120)
    assert {r.doc_id for r in found if r.doc_id and r.doc_id >= 900} == {900, 901, 902, 903}


def test_labels_of_one_kind_and_empty_tables(spark):
    docs = _docs(spark, 6)
    for kind in (0, 1):
        assert {r.score for r in toxicity_scores(docs, spark.createDataFrame([(1, kind), (2, kind)], LABELS)).collect()} == {float(kind)}
    none = spark.createDataFrame([], LABELS)
    assert {r.score for r in toxicity_scores(docs, none).collect()} == {0.0}
    assert toxicity_scores(docs.limit(0), none).count() == 0
