"""Byte-pair encoding with a segment tree over the ranks of adjacent pairs.

A piece of text starts as one symbol per byte.  The leaves of its tree hold,
for each symbol, the rank of the merge with its right neighbour; the root then
gives the leftmost pair of lowest rank.  A merge changes three leaves, so each
step costs the depth of the tree.  Trees of equal size are kept as rows of one
array and advance together.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.piece_codes import PieceCodes, text_groups

#: How byte-level tokenizers cut text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_NONE = np.iinfo(np.int64).max
_PLACE_BITS = 32
#: Marks an added token among pieces; no text holds this character.
_ADDED = "\ud800"
#: Leaves that are worked on together.
_LEAVES = 1 << 20
#: Documents that are returned together.
ROWS = 256


def byte_names() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies:
    printable Latin-1 stands for itself, the others follow from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class BytePairCodes:
    """Encoder and decoder of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        content = json.loads(tokenizer_json)
        names = byte_names()
        byte_of = {name: byte for byte, name in enumerate(names)}
        vocabulary = content["model"]["vocab"]
        self.added = {token["content"]: token["id"] for token in content["added_tokens"]}
        self._added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.token_bytes = [b""] * (1 + max([*vocabulary.values(), *self.added.values()]))
        for token, number in vocabulary.items():
            self.token_bytes[number] = bytes(byte_of[c] for c in token)
        for token, number in self.added.items():
            self.token_bytes[number] = token.encode()
        self._first = np.array([vocabulary[name] for name in names], np.int64)
        pairs = [merge if isinstance(merge, list) else merge.split(" ") for merge in content["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self._merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self._rank = np.argsort(keys, kind="stable")
        self._keys = keys[self._rank]
        self._cut = regex.compile(PIECES)
        self._codes = PieceCodes(self._encode_pieces, {_ADDED + token: number for token, number in self.added.items()})

    def _pair_rank(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Rank and place of each pair in one number; _NONE if it never merges."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._rank[at] << _PLACE_BITS | place, _NONE)

    def _merge_rows(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row until no pair is left; returns the symbols and which
        of them remain.  ``symbols`` has a power of two of columns."""
        rows, width = symbols.shape
        place = np.arange(width)
        remains = place < lengths[:, None]
        tree = np.full((rows, 2 * width), _NONE)
        pair = self._pair_rank(symbols[:, :-1], symbols[:, 1:], place[:-1])
        tree[:, width : 2 * width - 1] = np.where(remains[:, 1:], pair, _NONE)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        after = np.where(place + 1 < lengths[:, None], place + 1, width).ravel()
        before = np.tile(place - 1, rows)
        tree, ids, left_over = tree.ravel(), symbols.ravel(), remains.ravel()

        row = np.flatnonzero(tree[1 :: 2 * width] != _NONE)
        while len(row):
            start, root = row * width, row * 2 * width
            best = tree[root + 1]
            left = best & ((1 << _PLACE_BITS) - 1)
            right = after[start + left]
            ahead, behind = after[start + right], before[start + left]
            ids[start + left] = merged = self._merged[best >> _PLACE_BITS]
            left_over[start + right] = False
            after[start + left] = ahead
            more, less = ahead < width, behind >= 0
            before[(start + ahead)[more]] = left[more]

            tree[root + width + right] = _NONE
            tree[root + width + left] = _NONE
            tree[(root + width + left)[more]] = self._pair_rank(merged[more], ids[(start + ahead)[more]], left[more])
            tree[(root + width + behind)[less]] = self._pair_rank(ids[(start + behind)[less]], merged[less], behind[less])
            node = np.concatenate([left, right, np.maximum(behind, 0)]) + width
            roots = np.tile(root, 3)
            for _ in range(width.bit_length() - 1):
                node >>= 1
                child = roots + 2 * node
                tree[roots + node] = np.minimum(tree[child], tree[child + 1])
            row = row[tree[root + 1] != _NONE]
        return ids.reshape(rows, width), remains

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        data = [piece.encode() for piece in pieces]
        lengths = np.fromiter(map(len, data), np.int64, len(data))
        starts = np.cumsum(lengths) - lengths
        symbols = self._first[np.frombuffer(b"".join(data), np.uint8)]
        widths = np.left_shift(1, np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64))
        counts, done = np.zeros(len(data), np.int64), []
        for width in np.unique(widths).tolist():
            alike = np.flatnonzero(widths == width)
            for low in range(0, len(alike), max(1, _LEAVES // width)):
                part = alike[low : low + max(1, _LEAVES // width)]
                at = np.minimum(starts[part, None] + np.arange(width), len(symbols) - 1)
                ids, remains = self._merge_rows(symbols[at], lengths[part])
                counts[part] = remains.sum(1)
                done.append((part, ids[remains]))
        ends = np.cumsum(counts)
        result = np.zeros(int(counts.sum()), np.uint32)
        for part, ids in done:
            own = counts[part]
            result[np.repeat(ends[part] - np.cumsum(own), own) + np.arange(len(ids))] = ids
        return result, counts

    def _pieces(self, text: str) -> list[str]:
        """Pieces to merge within, and the added tokens found in the text."""
        if self._added is None or not any(token in text for token in self.added):
            return self._cut.findall(text)
        parts = self._added.split(text)
        return [p for i, part in enumerate(parts) for p in ([_ADDED + part] if i % 2 else self._cut.findall(part))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; pass many texts at once."""
        return [ids for group in text_groups(texts) for ids in self._codes.ids([self._pieces(text) for text in group])]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def byte_pair_codes(tokenizer_json: str) -> BytePairCodes:
    """One encoder per worker process, so that it keeps what it has learnt."""
    return BytePairCodes(tokenizer_json)


def _round_trip(tokenizer_json: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = byte_pair_codes(tokenizer_json)
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS):
                part = batch.slice(low, ROWS)
                ids = codes.encode([text or "" for text in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(map(len, ids), pa.int64()),
                        pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                        pa.array(map(codes.decode, ids), pa.string()),
                    ],
                    ["doc_id", "n_tokens", "ids", "decoded"],
                )

    return run


def encode_and_decode(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text, and the text that they stand for.

    ``tokenizer_json`` is the content of a byte-level BPE file of the
    ``tokenizers`` library, whose ids these are.  Returns one row per input
    row: ``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit
    integers) and ``decoded``.  Null and empty texts have no tokens; rows that
    repeat an id are encoded each.
    """
    named = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("body"))
    return named.mapInArrow(_round_trip(tokenizer_json), "doc_id long, n_tokens long, ids binary, decoded string")
