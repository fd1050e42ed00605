"""Near-duplicate documents by Order MinHash and alignment.

A text is a list of shingles (five words each), labelled with how often they
occurred before in it.  Each of several hash orders picks the smallest few
labelled shingles and lists them as they stand in the text; documents that
agree on such a list are candidates.  Unlike plain MinHash this respects the
order of the text.  Candidates are then aligned: the shingles that can be
matched in order, near the diagonal, must make up 80 % of all of them.

Of all documents with a list in common, one is compared with each other one.  The
links found so far join most of them, even if they are a third of the corpus.
Where some are left apart, everything that they share a list with is compared in
blocks: a block is small enough for one task, counts the shingles that its texts
have in common all at once, and aligns only those that have enough and aren't
joined yet.  So no table of pairs is ever made, and no candidate is left out.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.components import components
from basketlens.llm.work import WorkTables

WORDS, SIMILARITY = 5, 0.8
#: Slack for comparing shares, which are fractions of small numbers.
ROUNDING = 1e-9
#: Hash orders, and shingles that each picks.  A pair of similarity 0.8 shares
#: the pick of one order with probability 0.8**3, and of none with 1e-5.
ORDERS, PICKED = 16, 3
_MULTIPLIERS = np.random.default_rng(7).integers(1 << 62, size=ORDERS + WORDS + PICKED, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Words of the texts in one part of a block; a block has two parts at most.
PART_WORDS = 1 << 20


_WORD = re.compile(r"[^\W_]+")


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the lower-case runs of letters and digits."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, _WORD.findall((text or "").lower())), np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of the labelled shingles of a text, given its words' hashes.

    Fewer than five words make one shingle."""
    words = words.view(np.uint64)
    size = max(1, len(words) - WORDS + 1)
    plain = np.full(size, len(words) if len(words) < WORDS else WORDS, np.uint64)
    for step, word in enumerate(range(min(WORDS, len(words)))):
        plain += _mixed(words[word : word + size] * _MULTIPLIERS[step])
    order = np.argsort(plain, kind="stable")
    fresh = np.concatenate([[True], np.diff(plain[order]) != 0])
    if not fresh.all():
        place = np.arange(size)
        earlier = np.zeros(size, np.uint64)
        earlier[order] = place - np.maximum.accumulate(np.where(fresh, place, 0))
        plain += earlier * _MULTIPLIERS[-1]
    return _mixed(plain)


def sketch(labelled: np.ndarray) -> np.ndarray:
    """For each hash order, a hash of the shingles picked, in text order."""
    ranks = labelled * _MULTIPLIERS[:ORDERS, None]
    if len(labelled) > PICKED:
        picked = np.sort(np.argpartition(ranks, PICKED - 1, axis=1)[:, :PICKED], axis=1)
    else:
        picked = np.tile(np.arange(len(labelled)), (ORDERS, 1))
    lists = (labelled[picked] * _MULTIPLIERS[-PICKED:][: picked.shape[1]]).sum(1, dtype=np.uint64)
    return _mixed(lists + np.arange(ORDERS, dtype=np.uint64))


def needed(one: int | np.ndarray, two: int | np.ndarray) -> np.ndarray:
    """How many shingles texts of such numbers of them must have in common."""
    return SIMILARITY / (1 + SIMILARITY) * (one + two) - ROUNDING


def alike(one: np.ndarray, two: np.ndarray) -> bool:
    """Whether enough shingles of two texts can be matched in order.

    Every labelled shingle occurs once in a list, so the best alignment is the
    longest rising run of partners' places.  Matches further from the diagonal
    than the band can't be part of a good enough alignment."""
    total, least = len(one) + len(two), needed(len(one), len(two))
    if min(len(one), len(two)) < least:
        return False
    order = np.argsort(two)
    at = order[np.minimum(np.searchsorted(two, one, sorter=order), len(two) - 1)]
    places = np.flatnonzero(two[at] == one)
    partners = at[places]
    partners = partners[np.abs(partners - places) <= total - 2 * least]
    if len(partners) < least or (np.diff(partners) > 0).all():
        return len(partners) >= least
    ends: list[int] = []
    for place in partners.tolist():
        if not ends or place > ends[-1]:
            ends.append(place)
        else:
            ends[bisect_left(ends, place)] = place
    return len(ends) >= least


def joining_links(texts: list[np.ndarray], groups: np.ndarray, parts: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of near duplicates that join the groups of a block's texts.

    Texts of one part have been compared already if there are two parts."""
    sizes = np.array([len(text) for text in texts])
    starts = np.cumsum(sizes) - sizes
    numbers = np.unique(np.concatenate(texts), return_inverse=True)[1]
    groups, links = groups.copy(), []
    names, members = np.unique(groups, return_counts=True)
    within = parts.min() == parts.max()
    marked = np.zeros(numbers.max() + 1, np.int32)
    # pairs within the largest group need no look, and all others have a text outside it
    for one in np.flatnonzero(groups != names[members.argmax()]).tolist():
        own = numbers[starts[one] : starts[one] + sizes[one]]
        marked[own] = 1
        enough = np.add.reduceat(marked[numbers], starts) >= needed(sizes[one], sizes)
        marked[own] = 0
        for two in np.flatnonzero(enough & (groups != groups[one]) & (within | (parts != parts[one]))).tolist():
            if groups[two] != groups[one] and alike(texts[one], texts[two]):
                links.append((one, two))
                groups[groups == groups[two]] = groups[one]
    return links


def _lists(column: pa.Array) -> list[np.ndarray]:
    flat, cuts = column.flatten().to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return [flat[a - cuts[0] : b - cuts[0]] for a, b in zip(cuts, cuts[1:], strict=False)]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [shingles(word_hashes(text.as_py())) for text in batch.column(1)]
        keys = [int(_mixed(f * np.arange(1, 2 * len(f), 2, dtype=np.uint64)).sum(dtype=np.uint64).view(np.int64)) for f in found]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(keys, pa.int64()), pa.array([sketch(f).view(np.int64) for f in found], pa.list_(pa.int64()))],
            ["doc_id", "row", "text_key", "picks"],
        )


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [word_hashes(text.as_py()).view(np.int64) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.list_(pa.int64()))], ["row", "words"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [alike(shingles(one), shingles(two)) for one, two in zip(_lists(batch.column("words")), _lists(batch.column("hub_words")), strict=True)]
        yield batch.select(["text_key", "hub"]).filter(pa.array(keep, pa.bool_()))


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by block."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            plain = (batch.column(name).to_pylist() for name in ("pick", "low", "high", "text_key", "component", "part"))
            yield from zip(*plain, _lists(batch.column("words")), strict=True)

    for _, block in groupby(rows(), key=itemgetter(0, 1, 2)):
        keys, groups, parts, words = list(zip(*block, strict=True))[3:]
        links = joining_links([shingles(w) for w in words], np.array(groups), np.array(parts))
        if links:
            columns = [pa.array([keys[text] for text in side], pa.int64()) for side in zip(*links, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["text_key", "hub"])


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents that are linked by near-duplicate texts.

    Words are lower-case runs of letters and digits.  Returns a row per input
    row: ``doc_id``, ``group_id`` (the smallest id of its group) and ``kept``
    (whether it is that one).  Texts of fewer than five words must agree in all;
    null and texts without words are equal.  Texts count as equal if a 64-bit
    hash of their shingles agrees.  Rows with a null id are kept and have no
    group.  An empty table gives an empty result.
    """
    named = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("body"))
    # ids can be null or repeat, so rows are told apart by their text as well
    named = named.withColumn("row", F.xxhash64("doc_id", "body"))
    with WorkTables(docs.sparkSession) as work:
        sketches = work.store(named.select("doc_id", "body", "row").mapInArrow(_sketches, "doc_id long, row long, text_key long, picks array<long>"), "sketches")
        # one row speaks for all that have the same text
        texts = work.store(sketches.groupBy("text_key").agg(F.min("row").alias("row"), F.min("doc_id").alias("first_id")), "different-texts")
        firsts = sketches.join(texts, ["text_key", "row"], "left_semi")
        members = work.store(firsts.select("row", "text_key", F.explode("picks").alias("pick")).distinct(), "picks")
        hubs = members.groupBy("pick").agg(F.min_by("text_key", F.xxhash64("text_key", "pick")).alias("hub"), F.count("*").alias("n"))
        members = work.store(members.join(hubs.filter("n > 1").drop("n"), "pick"), "members")
        wanted = members.select("row").distinct()
        words = named.join(wanted, "row").select("row", "body").mapInArrow(_words, "row long, words array<long>").dropDuplicates(["row"])
        words = work.store(members.select("row", "text_key").distinct().join(words, "row").select("text_key", "words"), "words")

        pairs = members.filter("text_key <> hub").select(F.greatest("text_key", "hub").alias("text_key"), F.least("text_key", "hub").alias("hub")).distinct()
        hub_words = words.select(F.col("text_key").alias("hub"), F.col("words").alias("hub_words"))
        links = work.store(pairs.join(words, "text_key").join(hub_words, "hub").mapInArrow(_verify, "text_key long, hub long"), "links-with-hubs")
        groups = components(links, "text_key", "hub")
        missed = work.store(_blocks(members, groups, words).mapInArrow(_compare_blocks, "text_key long, hub long"), "missed-links")
        groups = components(groups.union(missed), "node", "component").withColumnRenamed("node", "text_key")

        known = work.store(texts.join(groups, "text_key", "left").withColumn("component", F.coalesce("component", "text_key")), "groups")
        first = known.groupBy("component").agg(F.min("first_id").alias("group_id"))
        group_id = F.when(F.col("doc_id").isNotNull(), F.col("group_id"))
        return work.keep(
            sketches.select("doc_id", "text_key")
            .join(known.join(first, "component").select("text_key", "group_id"), "text_key")
            .select(F.col("doc_id").alias(id_column), group_id.alias("group_id"), F.coalesce(F.col("doc_id") == group_id, F.lit(True)).alias("kept"))
        )


def _blocks(members: DataFrame, groups: DataFrame, words: DataFrame) -> DataFrame:
    """The texts of each pick that links leave in several groups, in blocks.

    A pick with too many words for one task is cut into parts, and every two
    parts form a block.  Picks with the same texts are compared once."""
    component = groups.select(F.col("node").alias("text_key"), "component")
    placed = members.select("pick", "text_key").join(component, "text_key", "left").withColumn("component", F.coalesce("component", "text_key"))
    sizes = words.select("text_key", F.size("words").alias("size"))
    same = [F.bit_xor(F.xxhash64("text_key")).alias("same_a"), F.bit_xor(F.xxhash64("text_key", F.lit(1))).alias("same_b")]
    apart = (
        placed.join(sizes, "text_key").groupBy("pick")
        .agg(F.min("component").alias("least"), F.max("component").alias("most"), F.ceil(F.sum("size") / PART_WORDS).cast("int").alias("parts"), *same)
        .filter("least <> most").groupBy("same_a", "same_b").agg(F.min("pick").alias("pick"), F.max("parts").alias("parts"))
        .select("pick", F.greatest("parts", F.lit(1)).alias("parts"))
    )
    parted = placed.join(apart, "pick").withColumn("part", F.pmod(F.xxhash64("text_key"), "parts").cast("int"))
    with_others = parted.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    block = ["pick", "low", "high"]
    listed = with_others.select("pick", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "text_key", "component", "part")
    return listed.join(words, "text_key").repartition(*block).sortWithinPartitions(*block)
