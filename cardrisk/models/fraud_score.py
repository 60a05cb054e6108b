"""Predict each transaction's fraud probability with a model trained on the issuer's labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from cardrisk.errors import MissingInputError
from cardrisk.models import features
from cardrisk.models.scorecard import (
    SCORECARD_COLUMNS,
    fit_scorecard,
    predict_probability,
)
from cardrisk.schema import CATEGORIES, TableSchema
from cardrisk.sources.store import Draft, Snapshot

FRAUD_SCORECARD = TableSchema("fraud_scorecard", SCORECARD_COLUMNS)
# Scores assigned to transactions during streaming ingestion. Retraining doesn't update them.
FRAUD_SCORES = TableSchema(
    "fraud_scores",
    {
        "transaction_id": "bigint",
        "arrival_no": "bigint",
        "is_fraud": "boolean",
        "fraud_score": "double",
    },
)


def train(draft: Draft, labelled: DataFrame) -> None:
    """Train on labelled transactions and save the model in the store for later scoring."""
    scorecard = fit_scorecard(
        _with_features(draft, labelled), list(_feature_columns()), "is_fraud"
    )
    draft.replace(FRAUD_SCORECARD, scorecard)


def score(snapshot: Snapshot, transactions: DataFrame) -> DataFrame:
    """Add ``fraud_score`` using the stored model. Labels are not read; unknown cards are allowed."""
    if not snapshot.folders(FRAUD_SCORECARD):
        raise MissingInputError("the store has no trained fraud model")
    fraud_score = predict_probability(snapshot.read(FRAUD_SCORECARD)).alias(
        "fraud_score"
    )
    return _with_features(snapshot, transactions).select(
        *transactions.columns, fraud_score
    )


def _feature_columns() -> dict[str, Column]:
    method = features.entry_method()
    out_of_state = features.is_out_of_state()
    return {
        "size": features.amount_band(),
        "time_of_day": features.day_part(12),
        "category": when(expr(CATEGORIES.rules["mcc"]), col("mcc")).otherwise(0),
        "method_and_place": method * features.TERNARY_CARDINALITY + out_of_state,
        "terminal_error": features.encode_ternary(col("error_flag")),
    }


def _with_features(snapshot: Snapshot, transactions: DataFrame) -> DataFrame:
    enriched = features.with_merchant(transactions, snapshot.merchants)
    return features.with_home_state(
        enriched, snapshot.cards, snapshot.cardholders
    ).withColumns(_feature_columns())
