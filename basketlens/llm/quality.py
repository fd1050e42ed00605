"""Text quality without labels: heuristic labellers, weighed against each
other, teach a linear scorer.

Each labeller votes good, bad or nothing on a document.  Expectation-
maximisation over the counts of vote patterns estimates how often each is
right, given that they overlap, and how likely each pattern makes a good text.
These posteriors are the labels of a logistic scorer over hashed features.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.sampling import bounded_sample

#: Marks that prose uses rarely.
SYMBOLS = "#$%&*|@^~<>{}[]\\/=_+"
#: Documents that the linear scorer is fitted on.
SAMPLE_ROWS = 20_000
FEATURES = 1 << 14
#: For each measure: a vote of bad at or above the first value, good at or
#: below the second, none between.
LIMITS = {
    "repeated_words": (0.25, 0.08),
    "same_word_again": (0.2, 0.02),
    "symbols_per_word": (0.3, 0.02),
    "capital_words": (0.4, 0.05),
    "exclamations_per_word": (0.2, 0.02),
    "repeated_lines": (0.3, 0.02),
    "odd_word_length": (8.0, 4.0),
    "odd_word_ends": (0.3, 0.1),
}


def measures(text: str) -> dict[str, float]:
    """Simple figures of a text that has at least one word."""
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    n = len(words)
    return {
        # a text repeats more words the longer it is
        "repeated_words": max(0.0, 1 - len(set(words)) / n**0.8) if n > 20 else 0.0,
        "same_word_again": sum(map(eq, words, words[1:])) / n,
        "symbols_per_word": sum(map(text.count, SYMBOLS)) / n,
        "capital_words": sum(map(str.isupper, words)) / n,
        "exclamations_per_word": text.count("!") / n,
        "repeated_lines": 1 - len(set(lines)) / len(lines),
        "odd_word_length": abs(len(text) / n - 6.5),
        "odd_word_ends": 1 - sum(word[-1].isalnum() or word[-1] in ".,;:?" for word in words) / n,
    }


def votes(text: str) -> str:
    """One character for each labeller: g(ood), b(ad) or a dash."""
    if not text.split():
        return "b" * len(LIMITS)
    found = measures(text)
    return "".join("b" if found[name] >= bad else "g" if found[name] <= good else "-" for name, (bad, good) in LIMITS.items())


def hashed(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text: steps of each measure, and how words end."""
    words = text.split()
    if not words:
        return np.array([zlib.crc32(b"empty") % FEATURES]), np.ones(1)
    tokens = {f"{name}:{min(9, int(10 * value))}": 1.0 for name, value in measures(text).items()}
    tokens |= {f"end:{end}": count / len(words) for end, count in Counter(word[-2:] for word in words).items()}
    return np.array([zlib.crc32(t.encode()) % FEATURES for t in tokens]), np.array(list(tokens.values()))


def weigh_votes(patterns: list[str], counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that a document with each vote pattern is good.

    Expectation-maximisation with one accuracy per labeller and class; votes
    are taken as independent given the class.  The first guess is that a good
    document gets no bad vote.
    """
    good = np.array([[c == "g" for c in p] for p in patterns], float)
    bad = np.array([[c == "b" for c in p] for p in patterns], float)
    likely = np.where(bad.any(1), 0.01, 0.99)
    for _ in range(rounds):
        one, zero = counts * likely, counts * (1 - likely)
        odds = np.full(len(patterns), np.log(one.sum() + 1) - np.log(zero.sum() + 1))
        for vote in (good, bad, 1 - good - bad):
            odds += vote @ (np.log((one @ vote + 1) / (one.sum() + 3)) - np.log((zero @ vote + 1) / (zero.sum() + 3)))
        likely, before = 1 / (1 + np.exp(-np.clip(odds, -30, 30))), likely
        if np.abs(likely - before).max() < 1e-6:
            break
    return likely


def fit_scorer(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of a logistic model for soft labels; the last is the constant."""
    rows = np.repeat(np.arange(len(features)), [len(f) for f, _ in features])
    columns, values = (np.concatenate([f[i] for f in features]) for i in (0, 1))
    weights, size = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-6)
    for _ in range(steps):
        score = np.bincount(rows, values * weights[columns], len(features)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels) / len(features)
        slope = np.append(np.bincount(columns, values * error[rows], FEATURES), error.sum()) + 1e-5 * weights
        size += slope**2
        weights -= 0.5 * slope / np.sqrt(size)
    return weights


def quality_scores(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score every document from 0 (junk) to 1 (good prose).

    Returns a row per input row: ``doc_id``, ``score`` and ``good`` (score of
    at least one half).  Votes are counted over all documents; the linear
    scorer is fitted on about ``sample_rows`` of them.  Texts without a word,
    null included, score 0.  An empty table gives an empty result.
    """
    named = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("body"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cast = Counter(votes(text.as_py() or "") for text in batch.column(0))
            yield pa.RecordBatch.from_pydict({"pattern": list(cast), "n": list(cast.values())})

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(0).to_pylist()]
            found = [hashed(text) for text in texts]
            yield pa.RecordBatch.from_pydict({"pattern": [votes(t) for t in texts], "at": [f for f, _ in found], "value": [v for _, v in found]})

    patterns = named.select("body").mapInArrow(vote, "pattern string, n long").groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").collect()
    likely = dict(zip([p.pattern for p in patterns], weigh_votes([p.pattern for p in patterns], np.array([p.n for p in patterns], float)), strict=True)) if patterns else {}
    sample = bounded_sample(named, sample_rows).select("body").mapInArrow(features, "pattern string, at array<long>, value array<double>").toPandas()
    weights = fit_scorer(list(zip(sample["at"], sample["value"], strict=True)), sample["pattern"].map(likely).to_numpy(float)) if len(sample) else np.zeros(FEATURES + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for text in batch.column(1):
                if body := (text.as_py() or "").strip():
                    at, value = hashed(body)
                    scores.append(float(1 / (1 + np.exp(-np.clip(value @ weights[at] + weights[-1], -30, 30)))))
                else:
                    scores.append(0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return named.mapInArrow(score, "doc_id long, score double").withColumn("good", F.col("score") >= 0.5)
