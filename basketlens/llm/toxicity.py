"""Toxicity scores from gradient-boosted trees over a few dense features.

The features are densities of insulting words, how near they stand to words
for the reader, capitals, punctuation and disguised spellings.  Besides a
fixed list of insults, word beginnings that labelled toxic documents share
and others lack are learnt, so that other languages and new insults count.
Isotonic regression turns the trees' margin into a probability, on labelled
rows that neither the trees nor the word beginnings were learnt from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.sampling import bounded_sample
from basketlens.llm.work import checkpointed

#: Common insults.
INSULTS = frozenset(
    "clown coward creep disgusting dumb fool freak garbage idiot idiots imbecile jerk liar loser losers moron morons "
    "pathetic pig scum stupid trash ugly vermin worthless arschloch dummkopf idiota imbécile connard estúpido".split()
)
#: Words that address the reader.
READER = frozenset("you your yours yourself u ur du dich dir dein ihr euch tu toi te ton ta vous votre tú ti usted ustedes vosotros".split())
#: Letters replaced by digits or signs, as in 1d10t or st*pid.
DISGUISED = re.compile(r"[^\W\d_][\d@$*!]+[^\W\d_]")
#: Labelled documents that the model is fitted on.
SAMPLE_ROWS = 20_000
#: Learnt word beginnings: their lengths, the toxic documents that must have
#: one, and the share of toxic ones among its documents.
STEM_LENGTHS, STEM_SUPPORT, STEM_SHARE = (4, 5, 6), 5, 0.8
FEATURE_NAMES = ("insults", "learnt", "insults_found", "near_reader", "reader", "capitals", "marks", "disguised", "words")


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())


def features(text: str, stems: frozenset[str]) -> list[float]:
    """The values of FEATURE_NAMES for one text."""
    words = _words(text)
    n = max(1, len(words))
    insults = [at for at, word in enumerate(words) if word in INSULTS]
    learnt = sum(word[:size] in stems for word in words for size in STEM_LENGTHS) if stems else 0
    near = sum(not READER.isdisjoint(words[max(0, at - 5) : at + 6]) for at in insults)
    return [
        len(insults) / n,
        learnt / n,
        float(len(insults) + learnt),
        near / n,
        sum(map(READER.__contains__, words)) / n,
        sum(map(str.isupper, text.split())) / n,
        (text.count("!") + text.count("?")) / n,
        len(DISGUISED.findall(text)) / n,
        float(n),
    ]


def _learn_stems(labelled: DataFrame) -> frozenset[str]:
    """Word beginnings that mostly occur in toxic documents.

    Their number is bounded by the sample of labelled documents."""

    def stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1), strict=True):
                found = list({word[:size] for word in _words(text.as_py() or "") for size in STEM_LENGTHS if len(word) >= size})
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([label.as_py()] * len(found), pa.int32())], ["stem", "toxic"])

    counts = labelled.select("body", "toxic").mapInArrow(stems, "stem string, toxic int").groupBy("stem")
    kept = counts.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    kept = kept.filter((F.col("toxic") >= STEM_SUPPORT) & (F.col("toxic") >= STEM_SHARE * F.col("n"))).select("stem")
    return frozenset(row.stem for row in kept.collect())


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.3,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Score every document from 0 to 1 for toxicity.

    ``labels`` holds ids and 0/1 labels of documents to learn from; about
    ``sample_rows`` of them are used.  Returns a row per input row: ``doc_id``,
    ``score`` and ``predicted`` (1 if the score reaches ``threshold``).  Null
    texts count as empty and get a score too.  Without labels of both kinds,
    every score is the share of toxic labels (0 without any).  With so few labels
    that none can be held back for calibration, the trees' own probability counts.
    """
    named = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("body"))
    known = labels.select(F.col(id_column).cast("long").alias("doc_id"), F.col(label_column).cast("int").alias("toxic")).dropna().dropDuplicates(["doc_id"])
    labelled = checkpointed(named.join(bounded_sample(known, sample_rows), "doc_id"))
    held_back = F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(4)) == 0
    kinds = {(row.held_back, row.toxic): row["count"] for row in labelled.groupBy(held_back.alias("held_back"), "toxic").count().collect()}
    count, toxic = sum(kinds.values()), sum(n for (_, label), n in kinds.items() if label)
    if toxic in (0, count):
        score = F.lit(toxic / max(1, count))
        return named.select("doc_id", score.alias("score"), (score >= threshold).cast("int").alias("predicted"))
    calibrated = len(kinds) == 4
    learnt_from = ~held_back if calibrated else F.lit(True)
    stems = _learn_stems(labelled.filter(learnt_from))

    def describe(rows: DataFrame) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = [features(text.as_py() or "", stems) for text in batch.column("body")]
                kept = batch.drop_columns(["body"])
                yield kept.append_column("values", pa.array(values, pa.list_(pa.float64())))

        fields = ", ".join(f"{name} {kind}" for name, kind in rows.drop("body").dtypes)
        return rows.mapInArrow(run, f"{fields}, values array<double>").withColumn("features", array_to_vector("values")).drop("values")

    fitted = checkpointed(describe(labelled))
    trees = GBTClassifier(labelCol="toxic", maxDepth=3, maxIter=15, stepSize=0.3, seed=1).fit(fitted.filter(learnt_from))
    margin = vector_to_array(F.col("rawPrediction"))[1].alias("margin")
    if calibrated:
        steps = IsotonicRegression(featuresCol="margin", labelCol="toxic", predictionCol="score").fit(trees.transform(fitted.filter(held_back)).select("toxic", margin))
        scored = steps.transform(trees.transform(describe(named)).select("doc_id", margin))
    else:
        scored = trees.transform(describe(named)).select("doc_id", vector_to_array("probability")[1].alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
