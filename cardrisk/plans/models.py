"""Train and apply each model on the input tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardrisk.functions.clock import timestamp_ntz_literal
from cardrisk.models import anomalies, fraud_score, segments, triage
from cardrisk.operators.investigation import recent_start
from cardrisk.plans.trial import create_scratch_store
from cardrisk.sources.store import Snapshot

log = logging.getLogger(__name__)


def fraud_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last 90 days of transactions with a model trained on earlier transactions."""
    with create_scratch_store(spark, data_dir).commit() as draft:
        transactions = draft.transactions
        is_recent = col("txn_timestamp") >= timestamp_ntz_literal(
            recent_start(transactions)
        )
        fraud_score.train(draft, transactions.filter(~is_recent))
    scored_df = fraud_score.score(draft, transactions.filter(is_recent))
    return scored_df.select("transaction_id", "is_fraud", "fraud_score")


def alert_triage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the confirmation probability of open alerts and alerts from the last 90 days."""
    snapshot = Snapshot.open(spark, data_dir)
    cutoff = recent_start(snapshot.alerts, "created_at")
    return triage.triage_alerts(
        snapshot.alerts,
        snapshot.transactions,
        snapshot.cards,
        snapshot.merchants,
        cutoff,
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four card usage segments, logging each one's size and fraud rate."""
    snapshot = Snapshot.open(spark, data_dir)
    segments_df = segments.customer_segments(
        snapshot.transactions, snapshot.cards, snapshot.cardholders
    )
    for row in segments.segment_report(segments_df).collect():
        log.info(
            "segment %d: %d customers, %s%% fraud",
            row.segment,
            row.customers,
            row.fraud_pct,
        )
    return segments_df


def unusual_transactions(
    spark: SparkSession, data_dir: str, rows: int | None = None
) -> DataFrame:
    """Rank all transactions, or the first ``rows``, by deviation from their card's baseline."""
    snapshot = Snapshot.open(spark, data_dir)
    return anomalies.unusual_transactions(
        snapshot.transactions,
        snapshot.cards,
        snapshot.cardholders,
        snapshot.merchants,
        rows,
    )
