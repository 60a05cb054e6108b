"""Cluster customers by purchase count, mean purchase amount and share of online purchases."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, ln, stddev_pop, struct

from cardrisk.functions.exact import percent
from cardrisk.operators.joins import join_and_sum
from cardrisk.operators.measures import is_purchase, one_if, one_if_fraud
from cardrisk.schema import ONLINE_METHOD
from cardrisk.session import run_concurrently
from cardrisk.sources.scratch import materialize

# A standard deviation below this is floating-point noise from a constant feature.
_ZERO_SPREAD_TOLERANCE = 1e-12
# K-means can converge to a poor local optimum, so keep the lowest-cost model of several restarts.
_NUM_RESTARTS = 3


def customer_segments(
    transactions: DataFrame,
    cards: DataFrame,
    cardholders: DataFrame,
    k: int = 4,
    seed: int = 7,
) -> DataFrame:
    """Return usage metrics and a k-means ``segment`` for each customer with purchases.

    The fraud count is reported but is not a clustering feature.
    """
    totals = join_and_sum(
        transactions.filter(is_purchase()),
        {"card_id": cards},
        ["customer_id"],
        purchases=lit(1),
        fraud_count=one_if_fraud(),
        spend=F.col("amount"),
        online=one_if(F.col("use_chip").eqNullSafe(ONLINE_METHOD)),
    )
    usage = materialize(
        totals.join(cardholders, "customer_id", "left_semi").select(
            "customer_id",
            "purchases",
            "fraud_count",
            (F.col("spend").cast("double") / F.col("purchases")).alias("mean_amount"),
            (F.col("online") / F.col("purchases")).alias("online_share"),
        )
    )
    feature_vector = _standardize_features(
        usage, [ln("purchases"), ln("mean_amount"), F.col("online_share")]
    )
    if feature_vector is None:
        return usage.withColumn("segment", lit(0))
    featurized = usage.withColumn("features", feature_vector)
    estimators = (
        KMeans(k=k, seed=seed + i, maxIter=50, tol=0.01, predictionCol="segment")
        for i in range(_NUM_RESTARTS)
    )
    models = run_concurrently(
        usage.sparkSession, *(partial(kmeans.fit, featurized) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return best_model.transform(featurized).drop("features")


def segment_report(segments: DataFrame) -> DataFrame:
    """Summarize each segment's size, average usage and purchase fraud rate."""
    return (
        segments.groupBy("segment")
        .agg(
            count("*").alias("customers"),
            F.sum("purchases").alias("purchases"),
            avg("mean_amount").alias("mean_amount"),
            avg("online_share").alias("online_share"),
            F.sum("fraud_count").alias("fraud_count"),
        )
        .withColumn("fraud_pct", percent(F.col("fraud_count"), F.col("purchases")))
    )


def _standardize_features(df: DataFrame, feature_cols: list[Column]) -> Column | None:
    """Return a vector of features scaled to mean 0 and variance 1, or None if all are constant."""
    moments = df.agg(
        *(struct(avg(col), stddev_pop(col)) for col in feature_cols)
    ).first()
    scaled = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(feature_cols, moments)
        if (stddev or 0) > _ZERO_SPREAD_TOLERANCE
    ]
    return array_to_vector(array(*scaled)) if scaled else None
