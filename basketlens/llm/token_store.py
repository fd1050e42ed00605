"""A corpus as one long sequence of token ids that can be read at any place.

Documents are stored in ascending id order as blocks of directly addressable
codes (see ``direct_codes``), one Parquet row each, with the ids and ends of
their documents.  Blocks of one writer form a shard; a small second table
holds the number of tokens before each shard.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm import direct_codes
from basketlens.llm.piece_codes import PieceCodes, text_groups

BLOCK_TOKENS = 1 << 18
_LEVELS = "array<struct<chunks: binary, more: binary, ranks: binary>>"
_BLOCK = f"shard int, start long, n_tokens long, docs array<long>, ends array<long>, levels {_LEVELS}"
_LEVELS_TYPE = pa.list_(pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())]))
#: Leading ASCII letters of a word that no other letter or accent follows.
_LETTERS = re.compile(r"[A-Za-z]++(?![^\x00-\x7f])")
#: White space to str.split() but not to tokenizers.
_NOT_SPACE = re.compile("[\x1c-\x1f]")


@lru_cache(maxsize=1)
def _text_codes(tokenizer_json: str, by_word: bool) -> PieceCodes:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    letters_ids = tokenizer.model.tokenize

    @lru_cache(maxsize=1 << 16)
    def whole_ids(part: str) -> list[int]:
        return tokenizer.encode(part, add_special_tokens=False).ids

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found: list[list[int]] = [[]] * len(words)
        others = []
        for number, word in enumerate(words):
            if head := by_word and _LETTERS.match(word):
                ids = [token.id for token in letters_ids(head[0].lower())]
                found[number] = ids + whole_ids(word[head.end() :]) if head.end() < len(word) else ids
            else:
                others.append(number)
        coded = tokenizer.encode_batch_fast([words[number] for number in others], add_special_tokens=False)
        for number, text in zip(others, coded, strict=True):
            found[number] = text.ids
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum())), counts

    return PieceCodes(encode)


def _writer(tokenizer_json: str, end_id: int | None, by_word: bool, block_tokens: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, shard, start = _text_codes(tokenizer_json, by_word), TaskContext.get().partitionId(), 0
        docs: list[int | None] = []
        parts: list[np.ndarray] = []
        size = 0

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(p) for p in parts])
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([shard], pa.int32()),
                    pa.array([start], pa.int64()),
                    pa.array([size], pa.int64()),
                    pa.array([docs], pa.list_(pa.int64())),
                    pa.array([ends], pa.list_(pa.int64())),
                    pa.array([direct_codes.encode(np.concatenate(parts))], _LEVELS_TYPE),
                ],
                ["shard", "start", "n_tokens", "docs", "ends", "levels"],
            )

        def pieces(text: str) -> list[str]:
            return [text] if not by_word or _NOT_SPACE.search(text) else text.split()

        for batch in batches:
            texts = (text.as_py() or "" for text in batch.column(1))
            coded = (ids for group in text_groups(texts) for ids in codes.ids([pieces(text) for text in group]))
            for doc, ids in zip(batch.column(0).to_pylist(), coded, strict=True):
                docs.append(doc)
                parts.append(ids if end_id is None else np.append(ids, np.uint32(end_id)))
                size += len(parts[-1])
                if size >= block_tokens:
                    yield block()
                    start, size, docs, parts = start + size, 0, [], []
        if docs:
            yield block()

    return write


def write_tokens(
    docs: DataFrame,
    tokenizer_json: str,
    path: str,
    end_id: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    by_word: bool = False,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize every text and store all ids under ``path`` in id order.

    ``tokenizer_json`` is the content of a ``tokenizers`` file; no special
    tokens are added, but ``end_id`` (if given) follows each document.
    ``by_word`` encodes each distinct word once, which is much faster.  Set it
    for tokenizers that fold case, drop white space and never join letters
    with other characters, as words then don't influence each other.

    Null texts count as empty; documents without an id come first; rows
    repeating an id are all stored, ordered by text.
    """
    (
        docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("body"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "body")
        .mapInArrow(_writer(tokenizer_json, end_id, by_word, block_tokens), _BLOCK)
        .write.option("compression", "zstd")
        .parquet(f"{path}/blocks")
    )
    blocks = docs.sparkSession.read.schema(_BLOCK).parquet(f"{path}/blocks")
    held = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("held"))
    before = F.coalesce(F.sum("held").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    held.select("shard", before.alias("before")).coalesce(1).write.parquet(f"{path}/shards")


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    """Stored blocks; ``start`` counts all tokens before the block."""
    shards = spark.read.schema("shard int, before long").parquet(f"{path}/shards")
    blocks = spark.read.schema(_BLOCK).parquet(f"{path}/blocks").join(shards, "shard")
    return blocks.withColumn("start", F.col("start") + F.col("before")).drop("before", "shard")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            start, docs, ends, levels = (batch.column(c)[row].as_py() for c in ("start", "docs", "ends", "levels"))
            ids = direct_codes.decode(levels).astype("<u4")
            begins = [0, *ends[:-1]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(docs, pa.int64()),
                    pa.array([start + b for b in begins], pa.int64()),
                    pa.array([e - b for b, e in zip(begins, ends, strict=True)], pa.int64()),
                    pa.array([ids[b:e].tobytes() for b, e in zip(begins, ends, strict=True)], pa.binary()),
                ],
                ["doc_id", "start", "n_tokens", "ids"],
            )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (tokens before it),
    ``n_tokens`` and ``ids`` as little-endian unsigned 32-bit integers."""
    return _blocks(spark, path).mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary")


def read_places(places: DataFrame, path: str, column: str = "place") -> DataFrame:
    """The token at each place of the corpus: ``place`` and ``token_id``.

    Each place is looked up in its block without decoding the block.  Places
    outside the corpus and null places give no row; repeated places repeat.
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, wanted, levels = (batch.column(c)[row].as_py() for c in ("start", "places", "levels"))
                found = [direct_codes.value_at(levels, place - start) for place in wanted]
                yield pa.RecordBatch.from_arrays([pa.array(wanted, pa.int64()), pa.array(found, pa.int64())], ["place", "token_id"])

    spark = places.sparkSession
    blocks = _blocks(spark, path)
    slot = F.explode(F.sequence(F.floor(F.col("start") / BLOCK_TOKENS), F.floor((F.col("start") + F.col("n_tokens") - 1) / BLOCK_TOKENS)))
    where = blocks.filter("n_tokens > 0").select("start", "n_tokens", slot.alias("slot"))
    wanted = places.select(F.col(column).cast("long").alias("place")).withColumn("slot", F.floor(F.col("place") / BLOCK_TOKENS))
    in_block = (F.col("place") >= F.col("start")) & (F.col("place") < F.col("start") + F.col("n_tokens"))
    # at most BLOCK_TOKENS places share a row, however often one is asked for
    groups = (
        wanted.join(where, "slot")
        .filter(in_block)
        .groupBy("start", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(64)).alias("part"))
        .agg(F.collect_list("place").alias("places"))
    )
    return groups.join(blocks.select("start", "levels"), "start").select("start", "places", "levels").mapInArrow(look_up, "place long, token_id long")
