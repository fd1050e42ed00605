"""The operators of this package applied to whole tables of a data folder.

Each job takes the session and the folder holding ``documents.parquet`` and
its companions, and returns one table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import byte_pair, decontaminate, exact_dedup, language, license_scan, near_dedup, personal_data, quality, repeated_text, token_store, toxicity
from basketlens.session import work_table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder`` (default: $TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the corpus as token ids and check what comes back: each
    document's place, length and checksum."""
    path = work_table(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    token_store.write_tokens(documents, tokenizer_file("word_bpe_49k.json"), path, end_id=1, by_word=True)
    return token_store.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the text
    that they give back."""
    coded = byte_pair.encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a scorer that needs no labels."""
    return quality.quality_scores(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = toxicity.toxicity_scores(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return decontaminate.contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents state."""
    return license_scan.licences(read_table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of them is held out of learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    documents = read_table(spark, data_dir, "documents")
    found = language.detect_languages(documents, documents.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of near duplicates stays."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without long strings that repeat."""
    left = repeated_text.remove_repeated_text(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold personal data or words that reveal it."""
    found = personal_data.personal_data(read_table(spark, data_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.FORMS]
    by_form = F.filter("spans", lambda s: s["kind"] != personal_data.TERM)
    return found.select("doc_id", *counts, F.sha2(joined(by_form), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
