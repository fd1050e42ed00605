"""Remove long strings that occur more than once in a corpus.

Every string of 400 bytes belongs to the rarest-looking short string inside it
(the one of least hash), so that equal strings belong to equal short ones.
Neighbouring strings with a common short one form a piece of text.  Pieces are
dealt to tasks by it, one copy of each different piece with the number of its
copies, and only where the short string occurs again.

A task joins its pieces to one text and forms its Burrows-Wheeler transform.
Starting from the interval of all places, backward extension breadth first
yields the places where neighbours in sorted order begin to differ, by
increasing length of what they have in common.  It stops at 400 bytes; places
that are still undivided start equal strings.

A short string with too many different pieces for one task, such as one at the
edge of a passage that a third of all documents share, has its pieces cut into
narrower ones, which belong to longer strings, until they spread or agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.work import WorkTables

#: Length of the strings that must not repeat.
LENGTH = 400
#: String starts that a piece covers at most, at first and after each cut.
WIDTHS = (256, 32, 4, 1)
#: Different pieces of one short string that a task takes.
PIECES = 2_000
#: Bytes that are transformed together, unless one short string has more, and
#: bits for a place in them.
_BLOCK_BYTES, _BITS = 1 << 19, 21
#: Stands between pieces; UTF-8 never uses it.
_BETWEEN = b"\xff"
#: Text that is cut into pieces at once.
_GROUP_BYTES = 1 << 20

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTES = np.random.default_rng(5).integers(1 << 63, size=(2, 256), dtype=np.uint64)
_PIECE = "doc long, text_hash long, start int, width int, anchor int, short long, body_a long, body_b long"
_HOME = "short long, body_a long, body_b long, copies long, body binary"
_FOUND = "body_a long, body_b long, repeated array<struct<first: int, end: int>>"
_RANGES = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))


@lru_cache(maxsize=2)
def _all_powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


def _powers(base: int, n: int) -> np.ndarray:
    return _all_powers(base, 1 << n.bit_length())[: n + 1]


class _Hashes:
    """Hashes of any substrings of a text, two independent ones."""

    def __init__(self, data: np.ndarray):
        powers = _powers(_FACTOR, len(data))
        self._sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * powers[:-1])]) for values in _BYTES]
        self._inverse = _powers(_INVERSE, len(data))

    def __call__(self, first: np.ndarray | slice, end: np.ndarray | slice, which: int = 0) -> np.ndarray:
        value = (self._sums[which][end] - self._sums[which][first]) * self._inverse[first]
        value = (value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return value ^ (value >> np.uint64(32))


def cut(texts: list[bytes], length: int = LENGTH, width: int = WIDTHS[0]) -> dict[str, np.ndarray]:
    """Pieces of texts: number of the text (``doc``), ``start`` and ``width``
    of the string starts covered, place of the short string (``anchor``), its
    hash (``short``) and two hashes of the whole piece."""
    sizes = np.array([len(text) for text in texts])
    begins = np.cumsum(sizes) - sizes
    strings = np.maximum(sizes - length + 1, 0)
    if not strings.any():
        return {name: np.zeros(0, np.int64) for name in ("doc", "start", "width", "anchor", "short", "body_a", "body_b")}
    hashes = _Hashes(np.frombuffer(b"".join(texts), np.uint8))
    places = np.arange(int(sizes.sum()) - length + width)
    shorts = hashes(slice(0, len(places)), slice(length - width + 1, None))
    # the least hash wins, the first of equal ones: minimum over a sliding window from both sides of fixed borders
    ranks = (shorts & ~np.uint64(0xFFFFFFFF)) | places.astype(np.uint64)
    ranks = np.concatenate([ranks, np.full(-len(ranks) % width + width, ~np.uint64(0))]).reshape(-1, width)
    up_to = np.minimum.accumulate(ranks, axis=1).ravel()
    onwards = np.minimum.accumulate(ranks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(onwards[: len(places) - width + 1], up_to[width - 1 : len(places)])

    doc = np.repeat(np.arange(len(texts)), strings)
    place = np.arange(len(doc)) + np.repeat(begins - np.cumsum(strings) + strings, strings)
    anchor = (least[place] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(doc) != 0)]))
    wide = np.diff(np.append(first, len(doc)))
    doc, place, anchor = doc[first], place[first], anchor[first]
    return {
        "doc": doc,
        "start": place - begins[doc],
        "width": wide,
        "anchor": anchor - begins[doc],
        "short": shorts[anchor].view(np.int64),
        "body_a": hashes(place, place + wide + length - 1).view(np.int64),
        "body_b": hashes(place, place + wide + length - 1, 1).view(np.int64),
    }


def cut_again(text: bytes, pieces: list[dict], width: int, length: int = LENGTH) -> dict[str, np.ndarray]:
    """Narrower pieces of the given ones, cut at fixed distances from their
    anchors; ``short`` hashes what all strings that start there have in common."""
    hashes = _Hashes(np.frombuffer(text, np.uint8))
    start, wide, anchor = (np.array([p[name] for p in pieces], np.int64) for name in ("start", "width", "anchor"))
    low, high = (start - anchor) // width, (start - anchor + wide - 1) // width
    of = np.repeat(np.arange(len(pieces)), high - low + 1)
    step = np.arange(len(of)) - np.repeat(np.cumsum(high - low + 1) - (high - low + 1), high - low + 1) + low[of]
    slot = anchor[of] + step * width
    first, end = np.maximum(slot, start[of]), np.minimum(slot + width, (start + wide)[of])
    return {
        "start": first,
        "width": end - first,
        "anchor": anchor[of],
        "short": hashes(slot + width - 1, slot + length).view(np.int64),
        "body_a": hashes(first, end + length - 1).view(np.int64),
        "body_b": hashes(first, end + length - 1, 1).view(np.int64),
    }


def sorted_places(data: np.ndarray, length: int) -> np.ndarray:
    """Places of a cyclic text, sorted by the ``length`` bytes that follow."""
    known = min(5, length)
    rank = reduce(lambda value, step: value << 8 | np.roll(data, -step), range(known), np.zeros(len(data), np.int64))
    place = np.arange(len(data))
    while True:
        ranked = np.sort(rank << _BITS | place)
        order = ranked & ((1 << _BITS) - 1)
        if known == length:
            return order
        number = np.concatenate([[0], np.cumsum(np.diff(ranked >> _BITS) != 0)])
        if number[-1] == len(data) - 1:
            return order
        rank[order] = number
        more = min(known, length - known)
        rank = rank << _BITS | np.roll(rank, -more)
        known += more


def divided(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each sorted place and the one before it share less than
    ``length`` bytes (eight at least), found by extending intervals of the
    transform."""
    n = len(data)
    back = np.empty(n, np.int32)
    back[np.argsort(data[order - 1], kind="stable")] = np.arange(n, dtype=np.int32)
    letter = np.zeros(n + 1, bool)
    letter[np.concatenate([[0], np.cumsum(np.bincount(data, minlength=256))])] = True

    # intervals of the strings of eight bytes are read off directly
    start = reduce(lambda value, step: value << np.uint64(8) | np.roll(data, -step), range(8), np.zeros(n, np.uint64))[order]
    change = start[1:] ^ start[:-1]
    found = np.concatenate([[True], change != 0, [True]])
    lows = np.flatnonzero(found)[:-1].astype(np.int32)
    ends = np.append(lows[1:], np.int32(n))
    fresh = np.append(change, 0)[ends - 1] - np.uint64(1) < 255

    owner = np.full(n + 2, -1, np.int32)  # shifted by one place
    used = 0
    for _ in range(8, length):
        lows, sizes = lows[fresh], (ends - lows)[fresh]
        if not len(lows):
            break
        interval = np.repeat(np.arange(used, used + len(lows), dtype=np.int32), sizes)
        to = back[np.arange(len(interval), dtype=np.int32) + np.repeat(lows - np.cumsum(sizes, dtype=np.int32) + sizes, sizes)]
        owner[to + 1] = interval
        ends = np.sort(to[(owner[to + 2] != interval) | letter[to + 1]]) + np.int32(1)
        lows = np.sort(to[(owner[to] != interval) | letter[to]])
        used += len(sizes)
        fresh = ~found[ends]
        found[ends] = True
    return found[:n]


def repeated_starts(pieces: list[bytes], copies: list[int], length: int = LENGTH) -> list[np.ndarray]:
    """For each piece, whether the string at each of its starts occurs again
    in the pieces; a piece with several copies repeats itself."""
    data = np.frombuffer(_BETWEEN.join(pieces) + _BETWEEN, np.uint8)
    order = sorted_places(data, length)
    group = np.cumsum(divided(data, order, length)) - 1
    sizes = np.array([len(piece) + 1 for piece in pieces])
    weight = np.repeat(np.minimum(copies, 2), sizes)
    repeated = np.zeros(len(data), bool)
    repeated[order] = np.bincount(group, weight[order])[group] > 1
    ends = np.cumsum(sizes)
    return [repeated[end - size : end - length] for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)]


def _ranges(flags: np.ndarray) -> np.ndarray:
    """First and end of each run of true values, as rows."""
    return np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]]))).reshape(-1, 2)


def _batch(columns: dict, schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(columns[name], kinds[kind]) for name, kind in fields], [name for name, _ in fields])


def _cut_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, hashes = (batch.column(c).to_numpy() for c in (0, 1))
        group: list[bytes] = []
        size = 0
        for row, text in enumerate(batch.column(2)):
            group.append(text.as_py().encode())
            size += len(group[-1])
            if size >= _GROUP_BYTES or row == batch.num_rows - 1:
                pieces = cut(group)
                number = pieces["doc"] + (row + 1 - len(group))
                yield _batch(pieces | {"doc": docs[number], "text_hash": hashes[number]}, _PIECE)
                group, size = [], 0


def _cut_narrower(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pieces = cut_again(row["body"].encode(), row["pieces"], width)
                n = len(pieces["start"])
                yield _batch(pieces | {"doc": [row["doc"]] * n, "text_hash": [row["text_hash"]] * n}, _PIECE)

    return run


def _bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, pieces in zip(batch.column("body"), batch.column("pieces").to_pylist(), strict=True):
            text = doc.as_py().encode()
            columns = {name: [p[name] for p in pieces] for name in ("short", "body_a", "body_b", "copies")}
            yield _batch(columns | {"body": [text[p["start"] : p["start"] + p["width"] + LENGTH - 1] for p in pieces]}, _HOME)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by short string; each one's pieces stay together."""

    def result(rows: list[tuple]) -> pa.RecordBatch:
        found = repeated_starts([r[4] for r in rows], [r[3] for r in rows])
        ranges = [_ranges(flags) for flags in found]
        flat = np.concatenate(ranges).astype(np.int32)
        lists = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum([len(r) for r in ranges])]), pa.int32()),
            pa.StructArray.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1])], ["first", "end"]),
        ).cast(_RANGES)
        return pa.RecordBatch.from_arrays([pa.array([r[1] for r in rows]), pa.array([r[2] for r in rows]), lists], ["body_a", "body_b", "repeated"])

    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    block: list[tuple] = []
    size = 0
    for _, group in groupby(rows, key=itemgetter(0)):
        own = list(group)
        own_size = sum(len(row[4]) + 1 for row in own)
        if block and size + own_size > _BLOCK_BYTES:
            yield result(block)
            block, size = [], 0
        block += own
        size += own_size
    if block:
        yield result(block)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, spans = [], []
        for text, found in zip(batch.column("body"), batch.column("found").to_pylist(), strict=True):
            body, runs = text.as_py().encode(), []
            for first, end in sorted((r["first"], r["end"] + LENGTH - 1) for part in found or [] for r in part):
                if runs and first <= runs[-1]["end"]:
                    runs[-1]["end"] = max(end, runs[-1]["end"])
                else:
                    runs.append({"first": first, "end": end})
            borders = [0, *(place for run in runs for place in run.values()), len(body)]
            kept.append(b"".join(body[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True)))
            spans.append(runs)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, _RANGES), pa.array(kept, pa.binary())], ["doc_id", "spans", "kept"])


def remove_repeated_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut out every byte covered by a 400-byte string that also starts
    elsewhere, in the same document or another.

    Returns a row per input row: the id, ``n_bytes`` of the text in UTF-8,
    ``n_removed``, ``spans`` (first byte and end of each removed run) and
    ``kept``, the bytes that are left.  All occurrences go, also the first.
    Null texts count as empty, and texts under 400 bytes stay whole.  Rows that
    repeat an id and text repeat each other.  Pieces count as copies if two
    64-bit hashes of them agree.
    """
    body = F.coalesce(F.col(text_column), F.lit(""))
    named = docs.select(F.col(id_column).cast("long").alias("doc_id"), body.alias("body"))
    # ids can be null or repeat, so the text's hash tells rows apart as well
    named = named.select("doc_id", F.coalesce("doc_id", F.lit(0)).alias("doc"), F.xxhash64("body").alias("text_hash"), "body")
    texts = named.filter(F.octet_length("body") >= LENGTH).select("doc", "text_hash", "body")
    row, piece = ["doc", "text_hash"], ["short", "body_a", "body_b"]
    with WorkTables(docs.sparkSession) as work:
        pieces = work.store(texts.mapInArrow(_cut_all, _PIECE), "pieces")
        found = []
        for width in (*WIDTHS[1:], None):
            home = F.min(F.struct("doc", "text_hash", "start", "width")).alias("home")
            different = pieces.groupBy(*piece).agg(F.count("*").alias("copies"), home)
            shorts = different.groupBy("short").agg(F.sum("copies").alias("n"), F.count("*").alias("different")).filter("n > 1")
            different = work.store(different.join(shorts.drop("n"), "short").select(*piece, "copies", "home.*", "different"), "different-pieces")
            wanted = different.filter(F.col("different") <= PIECES) if width else different
            homes = wanted.groupBy(*row).agg(F.collect_list(F.struct(*piece, "copies", "start", "width")).alias("pieces"))
            bodies = texts.join(homes, row).select("body", "pieces").mapInArrow(_bodies, _HOME)
            compared = bodies.repartition("short").sortWithinPartitions("short").mapInArrow(_compare, _FOUND)
            repeated = work.store(compared.filter(F.size("repeated") > 0).dropDuplicates(["body_a", "body_b"]), "repeated-strings")
            place = F.transform("repeated", lambda r: F.struct((r["first"] + F.col("start")).alias("first"), (r["end"] + F.col("start")).alias("end")))
            found.append(pieces.join(repeated, ["body_a", "body_b"]).select(*row, place.alias("ranges")))
            crowded = different.filter(F.col("different") > PIECES).select("short").distinct()
            if width is None or crowded.isEmpty():
                break
            again = pieces.join(crowded, "short", "left_semi").groupBy(*row).agg(F.collect_set(F.struct("start", "width", "anchor")).alias("pieces"))
            pieces = work.store(texts.join(again, row).mapInArrow(_cut_narrower(width), _PIECE), "pieces")
        ranges = reduce(DataFrame.unionByName, found).groupBy(*row).agg(F.collect_set("ranges").alias("found"))
        left = named.join(ranges, row, "left").select("doc_id", "body", "found").mapInArrow(_remove, f"doc_id long, spans {_FOUND.split('repeated ')[1]}, kept binary")
        removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["first"])
        return work.keep(
            left.select(F.col("doc_id").alias(id_column), (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"), "spans", "kept")
        )
