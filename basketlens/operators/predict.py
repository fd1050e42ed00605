"""Predict which customers will order next, from what they did before."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.operators.labels import customer_days

#: Days that a prediction looks ahead, and that count as recent.
DAYS = 15
FEATURES = ["actions", "recent_actions", "active_days", "views", "carts", "orders", "recent_orders", "days_since_last"]


def _features(days: DataFrame, until: Column) -> DataFrame:
    """What each customer did before a date, on a logarithmic scale."""
    date = F.col("action_date")
    recent = date >= F.date_sub(until, DAYS)
    measures = {
        "actions": F.sum("actions"),
        "recent_actions": F.sum(F.when(recent, F.col("actions")).otherwise(0)),
        "active_days": F.count("*"),
        "views": F.sum("views"),
        "carts": F.sum("carts"),
        "orders": F.sum("orders"),
        "recent_orders": F.sum(F.when(recent, F.col("orders")).otherwise(0)),
        "days_since_last": F.datediff(until, F.max(date)),
    }
    return days.filter(date < until).groupBy("customer_id").agg(*[F.log1p(value).alias(name) for name, value in measures.items()])


def _ordered(days: DataFrame, since: Column) -> DataFrame:
    """Customers with an order within the days from a date on."""
    period = (F.col("action_date") >= since) & (F.col("action_date") < F.date_add(since, DAYS))
    return days.filter(period & (F.col("orders") > 0)).select("customer_id", F.lit(True).alias("ordered")).distinct()


def predict_buyers(actions: DataFrame, cutoff: str) -> DataFrame:
    """``score``: how likely each customer is to order within 15 days of the cutoff.

    The model learns from customers as they stood 15 days earlier, and from who
    ordered since; it sees no action from the cutoff on.  ``ordered`` tells who
    did order afterwards.  If those days have only buyers or none, every score is
    that share.  Customers without an action before the cutoff have no row.
    """
    days = customer_days(actions)
    until = F.lit(cutoff).cast("date")
    known, earlier = days.filter(F.col("action_date") < until), F.date_sub(until, DAYS)
    to_vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    learnt = _features(known, earlier).join(_ordered(known, earlier), "customer_id", "left")
    learnt = to_vector.transform(learnt.withColumn("label", F.coalesce("ordered", F.lit(False)).cast("double")))
    now = to_vector.transform(_features(known, until)).select("customer_id", "features")
    share = learnt.agg(F.avg("label")).first()[0] or 0.0
    if 0 < share < 1:
        model = LogisticRegression(regParam=0.01, maxIter=50).fit(learnt.select("features", "label"))
        # rounded, since the order in which tasks add up sums moves the last digits
        scored = model.transform(now).withColumn("score", F.round(vector_to_array("probability")[1], 6))
    else:
        scored = now.withColumn("score", F.lit(float(share)))
    result = scored.join(_ordered(days, until), "customer_id", "left")
    return result.select("customer_id", "score", F.coalesce("ordered", F.lit(False)).alias("ordered"))
