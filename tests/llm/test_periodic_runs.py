"""Runs of periodic words against a search that tries every period."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlens.llm.periodic_runs import collapse_runs, periodic_runs


def every_run(words: list) -> list[tuple[int, int, int]]:
    """Start, end and period of each run, by start and period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            run = words[start : start + length]
            if length >= max(6, 4 * period) and not any(run[:-p] == run[p:] for p in range(1, period)):
                found.append((start, start + length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


LOOPS = st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 9), st.integers(0, 8)).map(lambda p: (p[0] * p[1])[: max(1, len(p[0]) * p[1] - p[2])])


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(LOOPS, max_size=5).map(lambda parts: sum(parts, [])), min_size=1, max_size=4))
def test_runs_equal_those_of_a_search_for_every_period(texts):
    sizes = np.array([len(text) for text in texts])
    found = periodic_runs(np.array(sum(texts, []), np.int64), sizes)
    want = [(start + shift, end + shift, period) for text, shift in zip(texts, np.cumsum(sizes) - sizes, strict=True) for start, end, period in every_run(text)]
    assert list(zip(*(part.tolist() for part in found), strict=True)) == want


def test_texts_of_all_kinds(spark):
    """Made-up texts, one of them long and in a loop throughout."""
    texts = {1: None, 2: "", 3: " \t\n ", 4: "a b " * 7, 5: "so we go on and on and on and on and on!", 6: "x y z " * 60_000, 7: "no loop here"}
    rows = [(n, text, "clash") for n, text in texts.items()] + [(None, texts[5], "clash"), (5, texts[5], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {}
    for row in collapse_runs(docs).collect():
        found.setdefault(row.doc_id, []).append((row.n_words, [tuple(run) for run in row.runs], row.collapsed))
    assert found[1] == found[2] == found[3] == [(0, [], "")]
    assert found[4] == [(7, [(0, 7, 1)], "a b")]
    assert found[5] == [(12, [(3, 8, 2)], "so we go on and on!")] * 2 == found[None] * 2
    assert found[6] == [(180_000, [(0, 180_000, 3)], "x y z")]
    assert found[7] == [(3, [], texts[7])]
    assert collapse_runs(docs.limit(0)).count() == 0
