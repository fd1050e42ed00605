"""Near copies, benchmark passages and licences that the tests plant in
made-up documents, and the pipeline that acts on them."""

from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from basketlens.llm import decontaminate, license_scan, near_dedup

LETTERS = np.random.default_rng(11)
VOCABULARY = ["".join(LETTERS.choice(list("abdeghilmnoprstu"), LETTERS.integers(2, 9))) for _ in range(4_000)]


def words(n: int) -> list[str]:
    return LETTERS.choice(VOCABULARY, n).tolist()


def edited(text: list[str], every: int) -> list[str]:
    """One word in ``every`` replaced."""
    return [f"new{at}" if at % every == every // 2 else word for at, word in enumerate(text)]


def near_by_brute_force(one: str, two: str) -> bool:
    lists = [near_dedup.shingles(np.array([hash(w) for w in text.lower().split()], np.int64)) for text in (one, two)]
    a, b = (x.tolist() for x in lists)
    best = np.zeros(len(b) + 1, int)
    for item in a:
        row = np.zeros(len(b) + 1, int)
        row[1:] = np.where(np.array(b, np.uint64) == np.uint64(item), best[:-1] + 1, best[1:])
        best = np.maximum.accumulate(row)
    return best[-1] >= 0.8 * (len(a) + len(b) - best[-1])


def test_near_duplicates_join_planted_groups(spark):
    base = [words(int(n)) for n in (60, 200, 900, 300, 300)]
    texts = [" ".join(t) for t in base]
    texts += [" ".join(edited(base[1], 90)), " ".join(edited(base[2], 80)), " ".join(base[3][:150] + ["odd"] + base[3][150:]), texts[4].upper()]
    texts += [" ".join(edited(base[1], 12)), " ".join(base[3][150:] + base[3][:150]), " ".join(base[4][:150])]
    texts += [" ".join([*base[0][:-1], f"end{n}"]) for n in range(40)]
    rows = [(n, text) for n, text in enumerate(texts)] + [(900, None), (901, ""), (902, "two words"), (903, "two words."), (None, "x"), (902, "two words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = near_dedup.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    group = {r.doc_id: r.group_id for r in found}
    parent = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if near_by_brute_force(texts[a], texts[b]):
                parent = [min(parent[a], parent[b]) if p in (parent[a], parent[b]) else p for p in parent]
    assert [group[n] for n in range(len(texts))] == parent
    assert parent[5] == 1 and parent[9] == 9 and parent[10] == 10 and len(set(parent[12:])) == 1
    assert group[901] == 900 and group[903] == 902 and group[None] is None
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.group_id) for r in found)


def test_near_duplicates_of_a_document_like_the_first(spark):
    """The third text of each three is like the second but not like the first."""
    texts = []
    for _ in range(8):
        first = words(504)
        second = [*first[:45], "changed", *first[46:]]
        texts += [" ".join(text) for text in (first, second, edited(second, 45))]
    assert not near_by_brute_force(texts[0], texts[2]) and near_by_brute_force(texts[1], texts[2])
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in found} == {n: n - n % 3 for n in range(24)}


def test_benchmark_passages_with_changed_words(spark):
    items = [words(40), words(20), words(9), words(3)]
    leaks = [words(100) + items[0] + words(50), words(30) + edited(items[0], 8) + words(9), edited(items[1], 7), words(5) + items[2]]
    clean = [words(300), items[0][:6] + words(200), items[3], edited(items[0], 2)]
    rows = [(n, " ".join(text)) for n, text in enumerate(leaks + clean)] + [(50, None), (51, ""), (None, " ".join(leaks[0])), (0, " ".join(leaks[0]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(i)) for n, i in enumerate(items)] + [(9, None), (8, " ".join(items[0]))], "item_id long, text string")
    for block in (decontaminate.BLOCK_HASHES, 60):
        found = decontaminate.contaminated(docs, benchmark, block_hashes=block).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 0), (2, 1), (3, 2), (6, 3), (None, 0)}
    found = decontaminate.contaminated(docs, benchmark, least_words=4)
    assert (6, 3) not in {(r.doc_id, r.item_id) for r in found.collect()}
    assert decontaminate.contaminated(docs.limit(0), benchmark).count() == decontaminate.contaminated(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_with_changed_words(spark):
    """A fifth of an item's words may change, wherever they stand."""
    items = {n: [f"item{n}word{at}" for at in range(n)] for n in range(1, 13)}
    docs, want = [], set()
    for n, item in items.items():
        for changes in range(n // 5 + 2):
            for places in combinations(range(n), changes):
                if changes <= n // 5:
                    want.add((len(docs), n))
                docs.append(words(5) + [f"new{at}" if at in places else word for at, word in enumerate(item)] + words(5))
    found = decontaminate.contaminated(
        spark.createDataFrame([(n, " ".join(text)) for n, text in enumerate(docs)], "doc_id long, text string"),
        spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string"),
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want


def test_licence_rules_need_sentences_in_order(spark):
    grant, source, binary = (license_scan.SENTENCES[name].capitalize() for name in ("bsd-grant", "bsd-source", "bsd-binary"))
    texts = {
        1: (f"Intro. {grant}. {source}.\n{binary}. End", ["BSD-2-Clause"]),
        2: (f"{binary}. {source}. {grant}.", []),
        3: ("Some text. Released under the MIT\nLicense. Licensed under the Apache License, Version 2.0.", ["MIT", "Apache-2.0"]),
    }
    rows = [(n, text) for n, (text, _) in texts.items()] + [(4, None), (5, ""), (6, "A permission slip and a licence plate."), (3, texts[3][0])]
    found = license_scan.licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licences) for r in found) == [(1, ["BSD-2-Clause"]), (2, []), (3, ["MIT", "Apache-2.0"]), (3, ["MIT", "Apache-2.0"])]


GNU_NOTICE = """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU {} as published by
 * the Free Software Foundation{}
 *
 * This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY."""
LATER = " of the License, or\n * (at your option) any later version."


@pytest.mark.parametrize(
    ("text", "licences"),
    [
        (GNU_NOTICE.format("General Public License", "; either version 2" + LATER), ["GPL-2.0-or-later"]),
        (GNU_NOTICE.format("General Public License", "; version 2" + LATER), ["GPL-2.0-or-later"]),
        (GNU_NOTICE.format("General Public License", "; version 2\n * of the License."), ["GPL-2.0"]),
        (GNU_NOTICE.format("General Public License", ";\n * version 2."), ["GPL-2.0"]),
        (GNU_NOTICE.format("General Public License version 2", "."), ["GPL-2.0"]),
        (GNU_NOTICE.format("General Public License", ", version 3."), ["GPL-3.0"]),
        (GNU_NOTICE.format("Lesser General Public License", "; either\n * version 2.1" + LATER), ["LGPL-2.1-or-later"]),
        (GNU_NOTICE.format("Lesser General Public License", "; version 2.1."), ["LGPL-2.1"]),
        (GNU_NOTICE.format("Lesser General Public License", ", either version 3" + LATER), ["LGPL-3.0-or-later"]),
        (GNU_NOTICE.format("Affero General Public License", ", either version 3" + LATER), ["AGPL-3.0-or-later"]),
        (GNU_NOTICE.format("Affero General Public License", ", version 3."), ["AGPL-3.0"]),
        ("// SPDX-License-Identifier: MIT\n#include <a.h>", ["MIT"]),
        ("/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause */ int a;", ["GPL-2.0", "BSD-3-Clause"]),
        ("# SPDX-License-Identifier: Zlib AND lgpl-2.1+\n", ["Zlib", "LGPL-2.1-or-later"]),
        ("// SPDX-License-Identifier: MIT" + " OR MIT" * 20_000, ["MIT"]),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
        ("licensed under a\nCreative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", ["CC-BY-NC-SA-4.0"]),
        ("This program and the accompanying materials are made available under the\nterms of the Eclipse Public License 2.0 which is available at", ["EPL-2.0"]),
        ("// Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
        ("The MIT License (MIT)\n", ["MIT"]),
        ("It is licensed under the terms of the MIT license.", ["MIT"]),
        ("Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it", ["Zlib"]),
        ("You may copy it under the terms of the Artistic License 2.0.", ["Artistic-2.0"]),
    ],
)
def test_licence_notices(spark, text, licences):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [r.licences for r in license_scan.licences(docs).collect()] == [licences]


def test_licence_sentences_wrapped_in_public_domain(spark):
    texts = ["This is free and unencumbered software released into the public\ndomain.", "# Dedicated to the public\n# domain under CC0."]
    found = license_scan.licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licences) for r in found) == [(0, ["Unlicense"]), (1, ["CC0-1.0"])]


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """A made-up folder with an extra column, a null id and repeated rows."""
    folder = str(tmp_path_factory.mktemp("planted"))
    prose, item = [words(120) for _ in range(12)], words(30)
    texts = [" ".join(p) for p in prose] + [" ".join(prose[0]) + " ", " ".join(edited(prose[1], 70)), " ".join(words(80) + item), None, "", "123 456"]
    rows = [(n, text, "en" if n % 2 else None, None, 1, "kept") for n, text in enumerate(texts)] + [(3, texts[3], "en", "web", 1, "kept"), (None, " ".join(words(99)), None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, words string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, " ".join(item))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_pipeline_keeps_clean_documents(spark, planted):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    found = corpus_pipeline.run(spark, planted).collect()
    assert sorted((r.doc_id for r in found), key=str) == sorted([*range(12), None], key=str)
    text = {r.doc_id: r.text for r in docs.collect()}
    assert all(r.decoded == text[r.doc_id] for r in found)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, planted).columns == docs.columns
        assert stage(spark, docs.limit(0), planted).count() == 0


def test_pipeline_judges_rows_without_an_id_by_their_text(spark, planted):
    """Made-up rows whose ids are null or repeat."""
    item = spark.read.parquet(f"{planted}/benchmark.parquet").first().text
    one, two, three = (" ".join(words(150)) for _ in range(3))
    near = one.rsplit(" ", 1)[0] + " end"
    rows = [(None, one), (None, near), (None, two), (7, two + " end"), (7, three), (None, f"{three} {item}"), (7, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, planted).collect()
    assert {tuple(r) for r in clean} == set(rows[:5])
    kept = {tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs.limit(5), planted).collect()}
    assert kept in ({rows[0], *rows[3:5]}, {rows[1], *rows[3:5]})


def test_pipeline_keeps_documents_without_any_label(spark, planted):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 3", None), (3, None, "en"), (None, "чай", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, planted).collect()} == {1, None}
