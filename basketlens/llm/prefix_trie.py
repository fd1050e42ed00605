"""A trie of conversations: which beginnings do they share?

A node is a distinct beginning of so many turns; its key is made of hashes of
each turn with its place.  Sums over a node's subtree are formed in bands of
fixed height.  First every node adds its share to its ancestors in its own band,
which are few however deep the trie is.  Then, from the lowest band up, the roots
of a band have their whole sum and pass it to the band above.  With bands as high
as the square root of the depth, rounds and added rows both stay few.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.work import WorkTables

#: Least height of a band.
HEIGHT = 4
#: Ids that are joined to one text before a task puts a node's texts together.
_CHUNK = 1024
#: Parents with more than this share of all nodes as children are joined apart.
#: There can't be more than its inverse of them.
_HOT = 0.001

_KEY = ["depth", "key_a", "key_b"]
_WORD = r"[^\x20\x09-\x0D]+"


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with its ``depth`` (from 1) and the key of all turns up to it."""
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "hash_a", "hash_b")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    text = F.coalesce("text", F.lit(""))
    plain = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.xxhash64(text).alias("hash_a"), F.xxhash64(F.lit("b"), text).alias("hash_b"), F.regexp_count(text, F.lit(_WORD)).alias("words"),
    )
    placed = plain.withColumn("depth", F.row_number().over(order).cast("long"))
    return placed.select(
        "conv_id", "depth", "words",
        F.bit_xor(F.xxhash64("depth", "role", "hash_a", "hash_b")).over(so_far).alias("key_a"),
        F.bit_xor(F.xxhash64("hash_b", "hash_a", "role", "depth")).over(so_far).alias("key_b"),
        F.lead("depth").over(order).isNull().alias("ends"),
    )


def _ancestor(step: int) -> Column:
    """Key of the node ``step`` turns higher up (0: the node itself)."""
    if step == 0:
        return F.struct(*_KEY)
    return F.struct((F.col("depth") - step).alias("depth"), F.col(f"up_a{step}").alias("key_a"), F.col(f"up_b{step}").alias("key_b"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the texts of each node, joined by commas; rows come sorted."""
    last, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*(batch.column(name).to_pylist() for name in (*_KEY, "ids")), strict=True):
            if key == last:
                digest.update(b",")
            else:
                if last:
                    done.append((*last, digest.hexdigest()))
                last, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        yield _digest_batch(done)
    if last:
        yield _digest_batch([(*last, digest.hexdigest())])


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], [*_KEY, "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    left alone.  Turns are ordered by ``turn``, null first, then by role and a
    hash of the text; null roles and texts count as empty.  Turns without a
    conversation's id belong to none and are left out.  ``conversations`` may
    name (``conv_id``) more of them, which have no turns.

    Returns per node: ``conv_id``, the smallest of the conversations that start
    so; ``depth``, its number of turns, 0 for the root; ``parent_conv_id``;
    ``n_convs``; ``n_children``; ``n_leaves``, the childless nodes of its subtree;
    ``saved_tokens``, the words that needn't be stored again if each node of the
    subtree is stored once; and ``ends_sha256``, a digest of the ids of the
    conversations that end there (ascending, joined by commas).  The first two
    columns name a node's text: the first ``depth`` turns of ``conv_id``.  No
    conversations give no nodes.  A conversation's turns are numbered by one task,
    as a stream.
    """
    with WorkTables(turns.sparkSession) as work:
        rows = work.store(_prefixes(turns), "prefixes")
        deepest = rows.agg(F.max("depth")).first()[0] or 0
        height = height or max(HEIGHT, int(deepest**0.5) + 1)
        order = Window.partitionBy("conv_id").orderBy("depth")
        ups = [F.lag(f"key_{x}", step, 0).over(order).alias(f"up_{x}{step}") for step in range(1, height + 1) for x in "ab"]
        root = {"depth": F.lit(0).cast("long"), "key_a": F.lit(0).cast("long"), "key_b": F.lit(0).cast("long")}
        begun = rows.filter("depth = 1").select("conv_id", F.lit(False).alias("ends"))
        if conversations is not None:
            named = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
            begun = begun.union(named.join(begun, "conv_id", "left_anti").select("conv_id", F.lit(True)))
        begun = begun.withColumns(root).withColumn("words", F.lit(0))
        higher = [name for step in range(1, height + 1) for name in (f"up_a{step}", f"up_b{step}")]
        members = rows.select("*", *ups).unionByName(begun, allowMissingColumns=True)
        nodes = members.groupBy(*_KEY).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
            F.bool_and("ends").alias("leaf"), *[F.max(name).alias(name) for name in higher],
        )
        nodes = work.store(nodes, "nodes")

        totals = _subtree_totals(work, nodes, deepest, height)
        known = work.store(nodes.select(*_KEY, "conv_id", "n_convs", "up_a1", "up_b1").join(totals, _KEY), "totals")
        ends = begun.filter("ends").select(*_KEY, "conv_id").union(rows.filter("ends").select(*_KEY, "conv_id"))
        return work.keep(
            _with_parents(known)
            .join(_ends(ends), _KEY, "left")
            .select(
                "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
            )
        )


def _subtree_totals(work: WorkTables, nodes: DataFrame, deepest: int, height: int) -> DataFrame:
    """``n_children``, ``n_leaves`` and ``saved_tokens`` of every node."""
    saved = (F.col("n_convs") - 1) * F.col("words")
    none = F.lit(0).cast("long")

    def share(step: int, inside: bool) -> Column:
        leaves, tokens = (F.col("leaf").cast("long"), saved) if inside else (none, none)
        child = F.lit(int(step == 1)).cast("long")
        return F.struct(_ancestor(step).alias("node"), child.alias("n_children"), leaves.alias("n_leaves"), tokens.alias("saved_tokens"))

    def summed(shares: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")]
        return shares.groupBy(*_KEY).agg(*sums)

    in_band = F.col("depth") % height
    # itself and its ancestors in the band; a band's root tells its parent, in the band above, that it is a child
    shares = F.when((in_band == 0) & (F.col("depth") > 0), F.array(share(0, True), share(1, False)))
    for place in range(height):
        shares = shares.when(in_band == place, F.array(*[share(step, True) for step in range(place + 1)]))
    fields = ["node.*", "n_children", "n_leaves", "saved_tokens"]
    totals = [work.store(summed(nodes.select(F.inline(shares)).select(*fields)), "band-totals")]

    above = F.array(*[F.struct(_ancestor(step).alias("node"), none.alias("n_children"), F.col("n_leaves"), F.col("saved_tokens")) for step in range(1, height + 1)])
    higher = [name for name in nodes.columns if name.startswith("up_")]
    from_below = None
    for top in range(deepest // height * height, 0, -height):
        at_top = F.col("depth") == top
        whole = totals[0].filter(at_top)
        if from_below is not None:
            whole = summed(whole.unionByName(from_below.filter(at_top)))
        roots = whole.join(nodes.filter(at_top).select(*_KEY, *higher), _KEY)
        from_below = work.store(summed(roots.select(F.inline(above)).select(*fields)), "passed-up")
        totals.append(from_below)
    return summed(reduce(DataFrame.unionByName, totals))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``.  The few parents of very many children are
    broadcast, so that no task has to take all children of one."""
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("key_a").alias("up_a1"), F.col("key_b").alias("up_b1"), F.col("conv_id").alias("parent_conv_id"), "n_children"
    )
    many = F.col("n_children") > F.lit(_HOT) * nodes.count()
    on = ["depth", "up_a1", "up_b1"]
    below = nodes.filter("depth > 0")
    hot = F.broadcast(parents.filter(many).drop("n_children"))
    return (
        nodes.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
        .unionByName(below.join(hot, on))
        .unionByName(below.join(parents.filter(~many).drop("n_children"), on))
    )


def _ends(ends: DataFrame) -> DataFrame:
    """Digest of the conversations that end at each node.  Ids are joined in
    chunks first, so that the task of a very common conversation reads little."""
    chunks = ends.groupBy(*_KEY, F.expr(f"conv_id div {_CHUNK}").alias("chunk")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    return chunks.repartition(*_KEY).sortWithinPartitions(*_KEY, "chunk").mapInArrow(_digests, "depth long, key_a long, key_b long, ends_sha256 string")
