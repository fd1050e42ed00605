"""From a table of raw documents to token ids for training, in five stages.

Every stage takes the session, the documents that the stage before kept and
the data folder.  Its result is written as Parquet and read again for the next
stage, so a lost executor costs at most the stage that is running.

Columns beyond those of ``documents`` pass through all stages but the last.
Every row is judged by its own text: rows are told apart by a hash of id and
text, so ids may be null or repeat.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import byte_pair, decontaminate, exact_dedup, language, near_dedup
from basketlens.llm.queries import read_table, tokenizer_file
from basketlens.session import work_table


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a key made of id and text in place of the id."""
    return docs.withColumn("doc_id", F.xxhash64("doc_id", "text"))


def _with_key(docs: DataFrame, decided: DataFrame, how: str) -> DataFrame:
    """Documents whose key is (``left_semi``) or isn't (``left_anti``) among
    those decided on."""
    keys = decided.select(F.col("doc_id").alias("_decided_key")).distinct()
    return docs.join(keys, F.xxhash64(docs["doc_id"], docs["text"]) == keys["_decided_key"], how)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a language that the labelled ones teach, which also becomes
    the ``lang`` of those without a label; texts without a letter, null and empty
    ones among them, go.  If no document is labelled, all others stay."""
    lettered = docs.filter(F.col("text").rlike(r"\p{L}"))
    if lettered.filter("lang is not null").isEmpty():
        return lettered
    keyed = _keyed(docs)
    found = language.detect_languages(keyed, keyed).filter(F.col("lang_pred") != language.UNKNOWN)
    found = found.select(F.col("doc_id").alias("_decided_key"), F.col("lang_pred").alias("_found")).dropDuplicates(["_decided_key"])
    labelled = docs.join(found, F.xxhash64(docs["doc_id"], docs["text"]) == found["_decided_key"])
    return labelled.select(*[F.coalesce(docs["lang"], found["_found"]).alias(name) if name == "lang" else docs[name] for name in docs.columns])


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one of smallest id."""
    kept = exact_dedup.exact_duplicates(docs).filter("kept")
    kept = kept.select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_text")).distinct()
    text = F.sha2(exact_dedup.one_space(docs["text"]), 256)
    stay = docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]) & (text == kept["_kept_text"]), "left_semi")
    # what still agrees in id and text is one row delivered twice
    added = "_text" + max(docs.columns, key=len)  # no column's name is as long
    return stay.withColumn(added, F.xxhash64(exact_dedup.one_space(F.col("text")))).dropDuplicates(["doc_id", added]).drop(added)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one of smallest id."""
    groups = near_dedup.near_duplicates(_keyed(docs)).select("doc_id", "group_id")
    ids = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), F.col("doc_id").alias("own_id"))
    first = F.min(F.struct(F.col("own_id").isNull().alias("no_id"), "own_id", "doc_id")).alias("first")
    kept = groups.join(ids, "doc_id").groupBy("group_id").agg(first).select("first.doc_id")
    return _with_key(docs, kept, "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return _with_key(docs, decontaminate.contaminated(_keyed(docs), read_table(spark, data_dir, "benchmark")), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return byte_pair.encode_and_decode(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the ``documents`` of a data folder through all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = work_table(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
