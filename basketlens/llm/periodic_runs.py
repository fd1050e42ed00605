"""Find words that repeat with a period, such as a generator stuck in a loop.

A run is a stretch of words that equal those one period later, four periods
long at least.  Every run holds a block of 2**k words, at a multiple of 2**k,
that is as long as the period or up to twice as long; and in one of the two
neighbouring windows the same block occurs again, one period away.  So all such
blocks ask for their next and their last occurrence.

Occurrences of a block are an interval of the suffix array, and a wavelet tree
over that array finds the next place in an interval.  An occurrence in a
neighbouring window starts a progression whose step is a candidate for a period.
The ranks from which the suffix array was built then tell how far it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has so many periods, and so many words, at least.
PERIODS, WORDS = 4, 6
#: Bytes of text that are searched together, unless one text has more.
_BLOCK_BYTES = 1 << 20

_RUNS = "array<struct<start: long, length: long, period: long>>"


def _order(keys: np.ndarray) -> np.ndarray:
    """Places of the keys (not negative) in ascending order."""
    bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + bits < 64:
        return np.sort(keys << bits | np.arange(len(keys))) & ((1 << bits) - 1)
    return np.argsort(keys, kind="stable")


def _starts(keys: np.ndarray) -> np.ndarray:
    """For each of the sorted keys, the place of the first equal one."""
    fresh = np.concatenate([[True], keys[1:] != keys[:-1]])
    return np.maximum.accumulate(np.where(fresh, np.arange(len(keys)), 0))


class _Suffixes:
    """Suffix array of a text, sorted by ever longer prefixes.

    ``ranks[k]`` has for each place how many places start with a smaller string
    of 2**k words.  ``blocks`` are those strings at multiples of their length
    that occur again: place, interval in the array, and length."""

    def __init__(self, text: np.ndarray, longest: int):
        n = len(text)
        self.places = np.empty(n, np.int64)
        self.ranks: list[np.ndarray] = []
        self.blocks: list[tuple[np.ndarray, ...]] = []
        rank, open_places, keys, step = np.zeros(n, np.int64), np.arange(n), text, 1
        while True:
            order = _order(keys)
            open_places, keys = open_places[order], keys[order]
            old, number = rank[open_places], np.arange(len(order))
            to = old + number - _starts(old)
            self.places[to] = open_places
            first = _starts(keys)
            rank = rank.copy()
            rank[open_places] = to[first]
            self.ranks.append(rank.astype(np.int32))
            sizes = np.bincount(first, minlength=len(first))[first]
            again = sizes > 1
            open_places, sizes = open_places[again], sizes[again]
            if step > 1:
                aligned = open_places % step == 0
                place = open_places[aligned]
                self.blocks.append((place, rank[place], rank[place] + sizes[aligned], np.full(len(place), step)))
            if not len(open_places) or 2 * step > longest:
                break
            keys = rank[open_places] << n.bit_length() | rank[(open_places + step) % n]
            step *= 2

    def alike(self, one: np.ndarray, two: np.ndarray, way: int) -> np.ndarray:
        """How many words agree from two places on (``way`` 1) or before them (-1)."""
        n, total = len(self.places), np.zeros(len(one), np.int64)
        for level in reversed(range(len(self.ranks))):
            shift = total if way > 0 else -total - (1 << level)
            rank = self.ranks[level]
            total += (rank[(one + shift) % n] == rank[(two + shift) % n]).astype(np.int64) << level
        return total


class _WaveletTree:
    """Answers which number of an interval is the next in order."""

    def __init__(self, numbers: np.ndarray):
        self.levels = []
        for bit in reversed(range(len(numbers).bit_length())):
            high = (numbers >> bit & 1).astype(bool)
            ones = np.concatenate([[0], np.cumsum(high)])
            self.levels.append((bit, ones, len(numbers) - ones[-1]))
            numbers = np.concatenate([numbers[~high], numbers[high]])

    def smaller(self, low: np.ndarray, end: np.ndarray, than: np.ndarray) -> np.ndarray:
        """How many numbers from ``low`` to ``end`` are smaller than the given ones."""
        total = np.zeros(len(low), np.int64)
        for bit, ones, zeros in self.levels:
            high, low_ones, end_ones = than >> bit & 1 == 1, ones[low], ones[end]
            total += np.where(high, end - end_ones - low + low_ones, 0)
            low, end = np.where(high, zeros + low_ones, low - low_ones), np.where(high, zeros + end_ones, end - end_ones)
        return total

    def sorted_at(self, low: np.ndarray, end: np.ndarray, index: np.ndarray) -> np.ndarray:
        """The number at ``index`` among those from ``low`` to ``end``, sorted."""
        number = np.zeros(len(low), np.int64)
        for bit, ones, zeros in self.levels:
            low_ones, end_ones = ones[low], ones[end]
            few = end - end_ones - low + low_ones
            high = index >= few
            index = np.where(high, index - few, index)
            number |= high.astype(np.int64) << bit
            low, end = np.where(high, zeros + low_ones, low - low_ones), np.where(high, zeros + end_ones, end - end_ones)
        return number


def periodic_runs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of each run, by start and period.

    ``words`` are the numbers of the words of several texts, one after the
    other, and ``sizes`` says how many each text has.  No run crosses texts."""
    none = np.zeros(0, np.int64)
    if len(words) < WORDS:
        return none, none, none
    # a word of its own ends each text, and equal words of different texts differ
    text = np.repeat(np.arange(len(sizes)), sizes + 1)
    ends = np.cumsum(sizes + 1) - 1
    numbers = np.full(len(text), words.max() + 1, np.int64)
    inside = np.ones(len(text), bool)
    inside[ends] = False
    numbers[inside] = words
    suffixes = _Suffixes(numbers + text * (int(words.max()) + 2), int(sizes.max()))
    if not suffixes.blocks:
        return none, none, none

    place, low, end, length = (np.concatenate(part) for part in zip(*suffixes.blocks, strict=True))
    tree = _WaveletTree(suffixes.places)
    before = tree.smaller(low, end, place)
    found = []
    for step in (1, -1):
        ask = (before + step >= 0) & (before + step < end - low)
        other = tree.sorted_at(low[ask], end[ask], before[ask] + step)
        found.append(np.stack([np.minimum(place[ask], other), np.abs(place[ask] - other), length[ask]]))
    first, period, length = np.concatenate(found, axis=1)
    near = (period <= length) & ((2 * period > length) | (length == 2))
    first, period = first[near], period[near]

    start = first - suffixes.alike(first, first + period, -1)
    end = first + period + suffixes.alike(first, first + period, 1)
    long = end - start >= np.maximum(WORDS, PERIODS * period)
    runs = np.unique(np.stack([start[long], period[long], end[long]]), axis=1)
    shift = text[runs[0]]  # the words that end texts don't count
    return runs[0] - shift, runs[2] - shift, runs[1]


def _search(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, runs, and the text without their repeats, of each text."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, row = split.flatten(), pc.list_parent_indices(split)
    filled = pc.not_equal(words, "")
    words, row = words.filter(filled), row.filter(filled).to_numpy()
    sizes = np.bincount(row, minlength=len(texts))
    start, end, period = periodic_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), sizes)

    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    kept = np.cumsum(change[:-1]) == 0
    cuts = np.concatenate([[0], np.cumsum(np.bincount(row[kept], minlength=len(texts)))])
    left = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), words.filter(pa.array(kept))), " ")

    begins = np.cumsum(sizes) - sizes
    owner = row[start]
    columns = [pa.array(column, pa.int64()) for column in (start - begins[owner], end - start, period)]
    cuts = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))])
    runs = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
    return pa.array(sizes, pa.int64()), runs, left


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)
        block = (np.cumsum(size) - size) // _BLOCK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for first, end in zip(cuts, cuts[1:], strict=False):
            rows = batch.slice(first, end - first)
            if rows.num_rows:
                yield pa.RecordBatch.from_arrays([rows.column(0), *_search(rows.column(1))], ["id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find the periodic runs of each text, and keep one period of each.

    Words are what blanks, tabs and line breaks separate, compared exactly.  A
    run has four periods and six words at least, and no word beside it keeps its
    period.  Returns a row per input row: the id; ``n_words``; ``runs``, by
    start and period, each with its first word (from 0), its length and its
    smallest period in words; and ``collapsed``, the words joined by one blank,
    without those that any run holds after its first period.  Null texts count
    as empty, and an empty text has no runs.  Every row is judged by itself, so
    ids may be null or repeat.  A text's search needs some hundred bytes a word.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).mapInArrow(
        _collapse, f"id {kind}, n_words long, runs {_RUNS}, collapsed string"
    )
    return found.withColumnRenamed("id", id_column)
