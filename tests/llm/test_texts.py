"""Text operators against brute force, exact round trips and held-out labels."""

import hashlib
import json
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketlens.llm import byte_pair, direct_codes, exact_dedup, queries, repeated_text, token_store
from basketlens.session import work_table

ODD_TEXTS = [
    None, "", " ", "a", "\x00\x1c\x1f", "naïve Größe 北京 🙂🙂", "don't  stop\n\n\tnow 1234567", "<|endoftext|> x<|endoftext|>",
    "a" * 5_000, "ab " * 3_000, "   x", "ﬁ ǅ ß İ", "word" + "́" * 3 + "s x́",
]


@pytest.fixture(scope="module")
def small() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows: odd texts, repeated rows, null ids and a clashing column."""
    rows = [(number, text, "x") for number, text in enumerate(ODD_TEXTS)]
    rows += [(3, "a", "x"), (3, "other text", None), (None, "a", "x"), (None, None, None), (99, "a  b\t", "y"), (98, "a b ", "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, body string").repartition(3)


def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_str(queries.tokenizer_file(name))


def texts_of(docs) -> list[tuple]:
    return [(row.doc_id, row.text or "") for row in docs.select("doc_id", "text").collect()]


@pytest.mark.parametrize("source", ["small", "odd"])
def test_stored_tokens_are_the_tokenizers(spark, small, odd_docs, source):
    docs = queries.read_table(spark, small, "documents") if source == "small" else odd_docs
    path = work_table(spark, "tokens-test")
    content = queries.tokenizer_file("word_bpe_49k.json")
    token_store.write_tokens(docs, content, path, end_id=1, by_word=True, block_tokens=5_000)
    rows = texts_of(docs)
    order = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))
    coder = tokenizer("word_bpe_49k.json")
    want = Counter((doc, tuple([*coder.encode(text, add_special_tokens=False).ids, 1])) for doc, text in rows)
    stored = sorted(token_store.read_documents(spark, path).collect(), key=lambda row: row.start)
    assert Counter((row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in stored) == want
    assert [row.doc_id for row in stored] == [doc for doc, _ in order]
    assert [row.start for row in stored] == np.cumsum([0, *(row.n_tokens for row in stored)])[:-1].tolist()

    everything = np.concatenate([np.frombuffer(row.ids, "<u4") for row in stored])
    places = [0, 1, len(everything) // 2, len(everything) - 1, 0]
    asked = spark.createDataFrame([(p,) for p in [*places, None, -1, len(everything)]], "place long")
    found = token_store.read_places(asked, path).collect()
    assert Counter((r.place, r.token_id) for r in found) == Counter((p, int(everything[p])) for p in places)


def test_direct_codes_read_any_place():
    values = np.random.default_rng(0).choice([0, 1, 255, 256, 70_000, 2**32 - 1], size=3_000)
    levels = direct_codes.encode(values)
    assert (direct_codes.decode(levels) == values).all()
    assert [direct_codes.value_at(levels, place) for place in range(0, 3_000, 7)] == values[::7].tolist()
    assert len(direct_codes.decode(direct_codes.encode(np.zeros(0, np.uint32)))) == 0


@pytest.mark.parametrize("source", ["small", "odd"])
def test_byte_pairs_are_the_tokenizers(spark, small, odd_docs, source):
    docs = queries.read_table(spark, small, "documents") if source == "small" else odd_docs
    coder = tokenizer("byte_bpe_50k.json")
    got = byte_pair.encode_and_decode(docs, queries.tokenizer_file("byte_bpe_50k.json")).collect()
    want = Counter()
    for doc, text in texts_of(docs):
        ids = coder.encode(text, add_special_tokens=False).ids
        want[doc, tuple(ids), coder.decode(ids, skip_special_tokens=False)] += 1
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), r.decoded) for r in got) == want


@pytest.mark.parametrize("source", ["small", "odd"])
@pytest.mark.parametrize("bucket_bytes", [exact_dedup.BUCKET_BYTES, 100])
def test_exact_duplicates_by_brute_force(spark, small, odd_docs, source, bucket_bytes):
    docs = queries.read_table(spark, small, "documents") if source == "small" else odd_docs
    rows = [(doc, re.sub(r"[\x20\x09-\x0D]+", " ", text)) for doc, text in texts_of(docs)]
    groups = defaultdict(list)
    for doc, text in rows:
        groups[text].append(doc)
    want = Counter()
    for doc, text in rows:
        keep = min((d for d in groups[text] if d is not None), default=None)
        want[doc, keep, len(groups[text]), doc == keep, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_dedup.exact_duplicates(docs, bucket_bytes=bucket_bytes).collect())) == want


def test_directory_doubles_until_buckets_fit():
    assert exact_dedup.directory(np.array([1, 1, 1, 1]), 10).tolist() == [0, 0, 0, 0]
    assert exact_dedup.directory(np.array([9, 9, 1, 1]), 10).tolist() == [0, 1, 2, 2]


def without_repeats(texts: list[str], length: int = repeated_text.LENGTH) -> list[bytes]:
    data = [text.encode() for text in texts]
    seen = Counter(text[at : at + length] for text in data for at in range(len(text) - length + 1))
    left = []
    for text in data:
        keep = np.ones(len(text), bool)
        for at in range(len(text) - length + 1):
            if seen[text[at : at + length]] > 1:
                keep[at : at + length] = False
        left.append(bytes(np.frombuffer(text, np.uint8)[keep]))
    return left


@pytest.mark.parametrize("pieces", [repeated_text.PIECES, 3])
def test_repeated_text_by_brute_force(spark, monkeypatch, pieces):
    """Made-up texts: one passage in many texts, at the limit length, within
    one text, in a repeating text, and next to characters of several bytes."""
    monkeypatch.setattr(repeated_text, "PIECES", pieces)
    letters = np.random.default_rng(4)
    noise = lambda n: "".join(letters.choice(list("abcdefgh é"), n))
    passage, exact, short = noise(700), "x" + "".join(letters.choice(list("klmnop"), 399)), "y" + "".join(letters.choice(list("qrstuv"), 398))
    texts = [noise(300) + passage + noise(300) for _ in range(12)] + [noise(50) + exact + noise(9), exact, noise(80) + short, short + noise(500)]
    texts += [passage[:450] + noise(20) + passage[:450], "ab" * 600, "é" * 450, "", "z" * 399, noise(3_000), exact + passage]
    rows = [(number, text) for number, text in enumerate(texts)] + [(None, None), (5, texts[5]), (0, noise(500))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    want = Counter((doc, left) for (doc, _), left in zip(rows, without_repeats([text or "" for _, text in rows]), strict=True))
    got = repeated_text.remove_repeated_text(docs).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in got) == want
    sizes = Counter((doc, len((text or "").encode())) for doc, text in rows)
    assert Counter((r.doc_id, r.n_bytes) for r in got) == sizes
    assert all(r.n_bytes - r.n_removed == len(r.kept) and r.n_removed == sum(s.end - s.first for s in r.spans) for r in got)


def test_interval_expansion_by_brute_force():
    dice = np.random.default_rng(1)
    for _ in range(60):
        length = int(dice.integers(8, 14))
        pieces = [bytes(dice.integers(97, 99, size=dice.integers(length, 60)).astype(np.uint8)) for _ in range(dice.integers(1, 12))]
        copies = dice.integers(1, 3, size=len(pieces)).tolist()
        seen = Counter()
        for piece, times in zip(pieces, copies, strict=True):
            for at in range(len(piece) - length + 1):
                seen[piece[at : at + length]] += times
        want = [[seen[p[at : at + length]] > 1 for at in range(len(p) - length + 1)] for p in pieces]
        assert [found.tolist() for found in repeated_text.repeated_starts(pieces, copies, length)] == want


@pytest.mark.parametrize("name", ["languages", "toxicity_scores", "quality_scores"])
def test_scores_on_held_out_labels(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = getattr(queries, name)(spark, folder)
    if name == "languages":
        known = queries.read_table(spark, folder, "documents").filter("lang is not null and text rlike '[a-zA-Z]'").select("doc_id", "lang")
        rows = found.filter("held_out").join(known, "doc_id").collect()
        assert len(rows) > 100 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
        return
    column, score = ("toxic", "score") if name == "toxicity_scores" else ("quality", "score")
    known = queries.read_table(spark, folder, "labels").select("doc_id", column).dropna()
    rows = (found.filter("held_out") if name == "toxicity_scores" else found).join(known, "doc_id").collect()
    good = np.array([r[score] for r in rows if r[column] == 1])
    bad = np.array([r[score] for r in rows if r[column] == 0])
    area = np.mean(np.sign(good[:, None] - bad[None, :])) / 2 + 0.5
    assert area > 0.8
