"""Find benchmark passages in training documents, changed words included.

Each mask looks at some words of a short stretch and ignores the others.  If
the words it looks at hash alike in a document and in a benchmark item, the
two texts are laid over each other at that place, and the stretch around it
must agree in most words.  A passage with replaced words is found as long as
one mask falls between the replacements.  Items of fewer than 13 words leave
less room, so they have shorter masks of their own; those of fewer than five
allow no replacement, and their mask looks at all of them.

Everything is built-in column functions.  Places are joined with a broadcast
table of benchmark hashes whose size is checked; a larger benchmark is taken
in blocks, one pass each.  Only documents with a hit are compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.work import checkpointed

#: Words that each mask looks at (1) and ignores (0).
MASKS = ("11101011", "1100110101", "110110000111")
#: For items of 5 to 12 words.  Somewhere in any 10 words, one of them avoids
#: any two replaced words, and in any 5 words any single one.
SHORT_MASKS = ("1111", "10111", "11011", "11101")
#: Items of fewer words must agree in all, by the same share as longer ones.
CHANGEABLE = 5
#: Words that must lie over each other, and the share that must agree.
WINDOW, AGREEING = 13, 0.8
#: Benchmark hashes that one pass broadcasts, at about 50 bytes each.
BLOCK_HASHES = 1_000_000


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _places(table: DataFrame, key: str, words: str, masks: tuple[str, ...]) -> DataFrame:
    """``seed`` and ``place`` (from 0) for each mask at each place of the words.

    The words are hashed once; what the masks see is then worked out from
    numbers, row by row in generated code.
    """
    hashed = table.select(key, F.transform(words, lambda word: F.xxhash64(word)).alias("hashes"))
    last = F.size("hashes") - min(map(len, masks))
    placed = hashed.select(key, "hashes", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("place"))
    place = F.col("place")
    seeds = [
        F.when(
            place + len(mask) <= F.size("hashes"),
            F.xxhash64(F.lit(mask), *(F.get("hashes", place + step) for step, looks in enumerate(mask) if looks == "1")),
        )
        for mask in masks
    ]
    return placed.select(key, "place", F.explode(F.array(*seeds)).alias("seed")).filter("seed is not null")


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    block_hashes: int = BLOCK_HASHES,
    least_words: int = 1,
) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    Somewhere 13 words in a row (or the whole item, if shorter) must agree in
    at least 80 % of places, so items of up to four words must agree in all.
    Returns ``doc_id``, ``item_id``, ``agreeing`` and ``overlap`` (words that
    agree and that lie over each other, at the best place), one row per document
    and item.  Items of equal words count as the smallest id among them.  Null
    items and those without a word match nothing; so does an empty table.

    Any text may hold an item of a word or two, such as an answer "yes".  To
    leave those out, set ``least_words``; by default every item counts.
    """
    items = (
        benchmark.select(F.col(item_column).alias("item_id"), words_of(F.col(item_text_column)).alias("item_words"))
        .filter(F.size("item_words") >= max(1, least_words))
        .groupBy("item_words")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", F.xxhash64("item_words"))
    )
    n_words = F.size("item_words")
    # items are sought together with those that have the same masks
    kind = F.when(n_words < CHANGEABLE, n_words).when(n_words < WINDOW, CHANGEABLE).otherwise(WINDOW)
    sizes = {row.kind: row.n for row in items.groupBy(kind.alias("kind")).agg(F.sum(n_words).alias("n")).collect()}
    masks_of = {n: ("1" * n,) for n in range(1, CHANGEABLE)} | {CHANGEABLE: SHORT_MASKS, WINDOW: MASKS}
    searches = [(size, block, blocks) for size, n in sorted(sizes.items()) for blocks in [-(-n * len(masks_of[size]) // block_hashes)] for block in range(blocks)]
    # ids can be null or repeat, so rows are told apart by their text as well
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("body")).withColumn("row", F.xxhash64("doc_id", "body"))
    named = texts.select("row", words_of(F.col("body")).alias("words"))

    def search(size: int, block: int, blocks: int) -> DataFrame:
        seeds = _places(items.filter((kind == size) & (F.pmod("item", F.lit(blocks)) == block)), "item", "item_words", masks_of[size])
        hits = _places(named, "row", "words", masks_of[size]).join(F.broadcast(seeds.withColumnRenamed("place", "item_place").distinct()), "seed")
        shifts = hits.select(F.col("row").alias("hit_row"), "item", (F.col("place") - F.col("item_place")).alias("shift"))
        # where all words agree, one place is as good as the others
        return shifts.groupBy("hit_row", "item").agg(F.min("shift").alias("shift")) if size < CHANGEABLE else shifts.distinct()

    found = [search(*one) for one in searches or [(WINDOW, 0, 1)]]
    hits = checkpointed(reduce(DataFrame.unionByName, found))
    laid = texts.join(hits, texts["row"] == hits["hit_row"]).withColumn("words", words_of(F.col("body"))).join(items, "item")
    first = F.greatest(F.lit(0), -F.col("shift"))
    size = F.least(F.size("item_words"), F.size("words") - F.col("shift")) - first
    same = F.zip_with(
        F.slice("item_words", first + 1, size), F.slice("words", first + F.col("shift") + 1, size), lambda a, b: (a == b).cast("int")
    )
    laid = laid.select("doc_id", "item_id", F.size("item_words").alias("n"), same.alias("same"))
    window = F.least(F.lit(WINDOW), F.col("n"))
    needed = AGREEING * window
    agreeing = F.exists(
        F.when(F.size("same") >= window, F.sequence(F.lit(1), F.size("same") - window + 1)),
        lambda start: F.aggregate(F.slice("same", start, window), F.lit(0), lambda a, b: a + b) >= needed,
    )
    found = laid.filter(agreeing).select(
        "doc_id", "item_id", F.aggregate("same", F.lit(0), lambda a, b: a + b).alias("agreeing"), F.size("same").alias("overlap")
    )
    best = F.max(F.struct("agreeing", "overlap")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.agreeing", "best.overlap")
