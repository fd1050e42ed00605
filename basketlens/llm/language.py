"""Language of documents, and of the parts of mixed-language documents.

The script of a word leaves the languages that are written in it.  Among
these, letter triples give the word a score for each language.  The best path
through a text's words, where each change of language costs a penalty, labels
spans; the language of most words is the document's.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.sampling import bounded_sample

#: First letters of the main scripts' ranges; a range ends where the next starts.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"),
    (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
    (0x20000, "han"), (0x32000, "other"),
)
_STARTS = [start for start, _ in SCRIPTS]
_NAMES = sorted({name for _, name in SCRIPTS})
_WORD = regex.compile(r"\p{L}+")
#: Hashed letter triples that are told apart.
TRIPLES = 1 << 16
#: Labelled documents that the scores are learnt from.
SAMPLE_ROWS = 8_000
#: Cost of a change of language, and of a script a language isn't written in.
SWITCH, FOREIGN = 20.0, 30.0
UNKNOWN = "und"
_GROUP = 2048


def script_of(word: str) -> str:
    return SCRIPTS[bisect_right(_STARTS, ord(word[0])) - 1][1]


def _triples(word: str) -> list[int]:
    padded = f" {word} "
    return [zlib.crc32(padded[at : at + 3].encode()) % TRIPLES for at in range(len(word))]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter triples, and below zero scripts, of labelled texts."""
    for batch in batches:
        for text, lang in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found: Counter = Counter()
            for word, n in Counter(_WORD.findall(text.lower())).items():
                found[-1 - _NAMES.index(script_of(word))] += n
                for triple in _triples(word):
                    found[triple] += n
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(found), "feature": list(found), "n": list(found.values())}) if found else pa.RecordBatch.from_arrays(
                [pa.array([], pa.string()), pa.array([], pa.int64()), pa.array([], pa.int64())], ["lang", "feature", "n"]
            )


class WordScores:
    """Scores of words by language, remembered for words seen before."""

    def __init__(self, languages: list[str], triples: np.ndarray, scripts: np.ndarray, limit: int = 500_000):
        self.languages, self._limit = languages, limit
        self._triples = np.log((triples + 0.1) / (triples.sum(0) + 0.1 * TRIPLES))
        self._foreign = np.where(scripts / np.maximum(scripts.sum(0), 1) < 0.01, -FOREIGN, 0.0)
        # a script that no language is written in tells nothing
        self._foreign[(self._foreign < 0).all(1)] = 0
        self._numbers: dict[str, int] = {}
        self._scores = np.zeros((0, len(languages)))

    def __call__(self, words: list[str]) -> np.ndarray:
        new = list(set(words).difference(self._numbers))
        if len(self._numbers) + len(new) > self._limit:
            self._numbers, new = {}, list(set(words))
        if new:
            triples = [_triples(word) for word in new]
            sizes = np.array([len(t) for t in triples])
            scores = np.add.reduceat(self._triples[np.fromiter(chain.from_iterable(triples), np.int64)], np.cumsum(sizes) - sizes)
            scores += self._foreign[[_NAMES.index(script_of(word)) for word in new]]
            used = len(self._numbers)
            self._scores = np.concatenate([self._scores[:used], scores])
            self._numbers.update(zip(new, range(used, used + len(new)), strict=True))
        return self._scores[np.fromiter(map(self._numbers.__getitem__, words), np.int64, len(words))]


def best_path(scores: np.ndarray, lengths: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Label of every word; ``scores`` holds the texts' words end to end.

    All texts advance together, one word at a time, longest first.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    labels, steps = np.zeros(len(scores), np.int64), []
    value = np.zeros((len(order), scores.shape[1]))
    for at, n in enumerate(active):
        before = value[:n]
        best = before.argmax(1)
        moved = before[np.arange(n), best][:, None] - switch
        stays = before >= moved
        steps.append((best.astype(np.int8 if scores.shape[1] < 128 else np.int32), stays))
        value[:n] = np.where(stays, before, moved) + scores[starts[:n] + at]
    state = value.argmax(1)
    for at in range(len(active) - 1, -1, -1):
        n = active[at]
        best, stays = steps[at]
        labels[starts[:n] + at] = now = state[:n]
        state[:n] = np.where(stays[np.arange(n), now], now, best)
    return labels


def detect_languages(
    docs: DataFrame,
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Label every document with a language learnt from ``labelled``.

    About ``sample_rows`` labelled documents are used; those without a text or
    language teach nothing.  Returns a row per input row: ``doc_id``,
    ``lang_pred``, ``score`` (0 to 1: the share of its words, times how sure the
    language is) and ``spans``, the first word, number of words and language of
    each part.  Texts that are null or have no letter get ``und``, score 0 and
    no spans, as does every text if there is nothing to learn from.
    """
    known = labelled.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("body"), F.col(lang_column).alias("lang")).dropna(subset=["body", "lang"])
    counted = bounded_sample(known, sample_rows).select("body", "lang").mapInArrow(_count, "lang string, feature long, n long")
    counts = counted.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((TRIPLES + len(_NAMES), len(languages)))
    # scripts have negative numbers and so fill the last rows
    table[counts["feature"].to_numpy(int), np.searchsorted(languages, counts["lang"])] = counts["n"]
    triples, scripts = table[:TRIPLES], table[TRIPLES:][::-1]

    def label(texts: list[str | None], scores: WordScores) -> Iterator[tuple[str, float, list[dict]]]:
        words = [_WORD.findall((text or "").lower()) for text in texts]
        lengths = np.array([len(w) for w in words])
        values = scores(list(chain.from_iterable(words)))
        labels = best_path(values, lengths)
        for end, n in zip(np.cumsum(lengths).tolist(), lengths.tolist(), strict=True):
            if not n:
                yield UNKNOWN, 0.0, []
                continue
            own = labels[end - n : end]
            share = np.bincount(own, minlength=len(languages)) / n
            best = int(share.argmax())
            total = values[end - n : end][own == best].sum(0)
            sure = 1 / np.exp(np.minimum(total - total[best], 50)).sum()
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(own)) + 1, [n]]).tolist()
            spans = [{"first": a, "words": b - a, "lang": languages[own[a]]} for a, b in zip(cuts, cuts[1:], strict=False)]
            yield languages[best], float(min(1.0, share[best] * sure)), spans

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(languages, triples, scripts)
        for batch in batches:
            for low in range(0, batch.num_rows, _GROUP):
                part = batch.slice(low, _GROUP)
                texts = part.column(1).to_pylist()
                found = list(label(texts, scores)) if languages else [(UNKNOWN, 0.0, [])] * len(texts)
                lang, score, spans = zip(*found, strict=True)
                kind = pa.list_(pa.struct([("first", pa.int32()), ("words", pa.int32()), ("lang", pa.string())]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(spans, kind)],
                    ["doc_id", "lang_pred", "score", "spans"],
                )

    named = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("body"))
    return named.mapInArrow(run, "doc_id long, lang_pred string, score double, spans array<struct<first: int, words: int, lang: string>>")
