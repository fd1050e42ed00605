"""Language labels: held-out texts, texts without letters, and mixed ones."""

import pytest

from basketlens.llm.language import UNKNOWN, detect_languages

GERMAN = "der alte mann ging langsam durch die strassen und suchte nach einem licht das noch nicht aus war".split()
ENGLISH = "the old man walked slowly through the streets and looked for a light that was still burning there".split()


@pytest.fixture(scope="module")
def taught(spark):
    rows = [(n, " ".join(words[n % 5 : n % 5 + 10]), lang) for n in range(40) for words, lang in ((GERMAN, "de"), (ENGLISH, "en"))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_texts_of_all_kinds(spark, taught):
    texts = [" ".join(GERMAN[::-1]), " ".join(ENGLISH[::-1]), "½ ² 12 Ⅻ", "", None, "_ 7"]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0]), (None, texts[1])], "doc_id long, text string")
    found = detect_languages(docs, taught).collect()
    assert sorted((str(r.doc_id), r.lang_pred) for r in found) == sorted([("0", "de"), ("0", "de"), ("1", "en"), ("None", "en"), *((str(n), UNKNOWN) for n in range(2, 6))])
    assert all(0 <= r.score <= 1 for r in found)
    assert detect_languages(docs.limit(0), taught).count() == 0
