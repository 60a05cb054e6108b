"""Predict which alerts analysts will confirm, so the most likely fraud can be reviewed first."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardrisk.functions.clock import timestamp_ntz_literal
from cardrisk.models import features
from cardrisk.models.scorecard import fit_scorecard, predict_probability
from cardrisk.operators.alerts import is_open
from cardrisk.operators.joins import lookup
from cardrisk.schema import ALERT_STATUSES, CONFIRMED
from cardrisk.sources.scratch import materialize


def triage_alerts(
    alerts: DataFrame,
    transactions: DataFrame,
    cards: DataFrame,
    merchants: DataFrame,
    cut: datetime,
) -> DataFrame:
    """Train on resolved alerts created before ``cut``, then score all open or later alerts.

    ``confirm_score`` depends only on an alert's transaction, so the resolved alerts in the result
    serve as a holdout set for evaluating the model.
    """
    cases = alerts.filter(col("alert_status").isin(*ALERT_STATUSES))
    cases = lookup(cases, transactions, "transaction_id", row_id="alert_id")
    for join_key, dim_df, col_name in (
        ("card_id", cards, "has_chip"),
        ("merchant_id", merchants, "zip"),
    ):
        cases = lookup(
            cases, dim_df.select(join_key, col_name), join_key, "left", "alert_id"
        )
    feature_cols = {
        "size": features.amount_band(),
        "day_part": features.day_part(4),
        "channel": features.entry_method(),
        "is_web_shop": features.encode_ternary(col("zip").isNull()),
        "chip_card": features.encode_ternary(col("has_chip")),
    }
    featurized = cases.withColumns(feature_cols).select(
        "alert_id", "alert_status", "created_at", *feature_cols
    )
    cases = materialize(featurized)

    is_training = ~is_open() & (col("created_at") < timestamp_ntz_literal(cut))
    train_df = cases.filter(is_training).withColumn(
        "confirmed", col("alert_status") == CONFIRMED
    )
    scorecard = fit_scorecard(
        train_df, list(feature_cols), "confirmed", even_if_one_sided=True
    )
    score = predict_probability(scorecard).alias("confirm_score")
    return cases.filter(~is_training).select("alert_id", "alert_status", score)
