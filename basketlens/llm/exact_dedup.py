"""Exact de-duplication with an extendible-hash index in the shared folder.

Texts are keyed by a 64-bit hash.  A directory maps the leading bits of a key
to a bucket; it doubles until no bucket holds more text than one task should
compare.  Each bucket has one owner task, which chains the different texts
under a key and compares them byte by byte.  Only texts whose key occurs
again are ever moved, and each task sends one copy of a text however often
it occurs there, so a text that makes up a third of the corpus costs its
owner one row per sending batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.work import WorkTables

#: Text that one bucket may hold before it is split.
BUCKET_BYTES = 16 << 20
#: The directory stops doubling at this many leading bits (a million buckets).
MAX_DEPTH = 20


def one_space(text: Column) -> Column:
    """Runs of ASCII white space become one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def directory(weights: np.ndarray, capacity: int) -> np.ndarray:
    """Bucket number of every prefix, given the text under each prefix.

    ``weights`` has a power-of-two length.  Starting from one bucket, an
    overfull bucket is halved by one more leading bit; the directory is as
    deep as its deepest bucket needs.
    """
    buckets = np.zeros(len(weights), np.int32)
    pending, count = [(0, len(weights))], 0
    while pending:
        low, high = pending.pop()
        if high - low > 1 and weights[low:high].sum() > capacity:
            middle = (low + high) // 2
            pending += [(middle, high), (low, middle)]
        else:
            buckets[low:high] = count
            count += 1
    return buckets


def _build_directory(keys: DataFrame, capacity: int) -> np.ndarray:
    """``keys`` has one row for each repeated key, with its text's length."""
    depth = 4
    while True:
        prefix = F.shiftrightunsigned("text_key", 64 - depth)
        held = keys.groupBy(prefix.alias("prefix")).agg(F.sum("n_bytes").alias("n")).collect()
        weights = np.zeros(1 << depth, np.int64)
        for row in held:
            weights[row.prefix] = row.n
        if depth >= MAX_DEPTH or weights.max() <= capacity:
            return directory(weights, capacity)
        depth = min(depth + 8, MAX_DEPTH)


def _fold(buckets: np.ndarray):
    """Copies within a batch become one row with the first id and a count."""
    shift = np.uint64(64 - (len(buckets).bit_length() - 1))

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list] = {}
            keys, ids, texts = (column.to_pylist() for column in batch.columns)
            for key, doc, text in zip(keys, ids, texts, strict=True):
                entry = found.setdefault(text, [key, doc, 0])
                if entry[1] is None or doc is not None and doc < entry[1]:
                    entry[1] = doc
                entry[2] += 1
            keys = np.array([e[0] for e in found.values()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(buckets[(keys.view(np.uint64) >> shift).astype(np.int64)], pa.int32()),
                    pa.array(keys, pa.int64()),
                    pa.array(list(found), pa.string()),
                    pa.array([e[1] for e in found.values()], pa.int64()),
                    pa.array([e[2] for e in found.values()], pa.int64()),
                ],
                ["bucket", "text_key", "body", "first_id", "copies"],
            )

    return fold


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An owner's rows come sorted by key; each key's chain holds one copy of
    every different text under it."""
    chain: dict[bytes, list] = {}
    current = None

    def slots() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [
                pa.array([current] * len(chain), pa.int64()),
                pa.array([hashlib.sha256(text).hexdigest() for text in chain], pa.string()),
                pa.array([first for first, _ in chain.values()], pa.int64()),
                pa.array([copies for _, copies in chain.values()], pa.int64()),
            ],
            ["text_key", "text_sha256", "keep_id", "group_size"],
        )

    for batch in batches:
        done = []
        for key, text, first, copies in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
            if key != current:
                if chain:
                    done.append(slots())
                chain, current = {}, key
            slot = chain.setdefault(text.encode(), [first, 0])
            if slot[0] is None or first is not None and first < slot[0]:
                slot[0] = first
            slot[1] += copies
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if chain:
        yield slots()


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Group documents whose texts are equal up to runs of white space.

    Returns one row per input row: the id, ``keep_id`` (the smallest id of the
    group), ``group_size``, ``kept`` and ``text_sha256`` of the normalised
    text.  Null and empty texts are equal.  Rows repeating an id count towards
    ``group_size`` and share its ``kept``.  Rows with a null id stay only if no
    row with an id has their text.  An empty table gives an empty result.
    """
    spark: SparkSession = docs.sparkSession
    named = docs.select(F.col(id_column).cast("long").alias("doc_id"), one_space(F.col(text_column)).alias("body"))
    keyed = named.withColumn("text_key", F.xxhash64("body"))
    with WorkTables(spark) as work:
        keys = work.store(
            keyed.select("doc_id", "text_key", F.octet_length("body").alias("n_bytes"), F.sha2("body", 256).alias("text_sha256")),
            "text-keys",
        )
        repeated = work.store(
            keys.groupBy("text_key").agg(F.count("*").alias("n"), F.max("n_bytes").alias("n_bytes")).filter("n > 1"),
            "repeated-keys",
        )
        buckets = _build_directory(repeated, bucket_bytes)
        index = work.store(
            keyed.join(repeated.select("text_key"), "text_key", "left_semi")
            .select("text_key", "doc_id", "body")
            .mapInArrow(_fold(buckets), "bucket int, text_key long, body string, first_id long, copies long")
            .repartition("bucket")
            .sortWithinPartitions("bucket", "text_key")
            .mapInArrow(_chain, "text_key long, text_sha256 string, keep_id long, group_size long"),
            "text-index",
        )
        found = keys.drop("n_bytes").join(index, ["text_key", "text_sha256"], "left")
        keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
        return work.keep(
            found.select(
                F.col("doc_id").alias(id_column),
                keep_id.alias("keep_id"),
                F.coalesce("group_size", F.lit(1)).alias("group_size"),
                F.coalesce(F.col("doc_id") == keep_id, keep_id.isNull()).alias("kept"),
                "text_sha256",
            )
        )
