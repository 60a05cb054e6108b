"""Detect suspicious card transaction patterns.

Covers rapid state changes, double charges, card testing, unmatched refunds and common points of
purchase.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from cardrisk.operators.joins import lookup, materialize_if_large
from cardrisk.operators.measures import is_purchase, is_refund
from cardrisk.operators.ordering import last_preceding_value, with_running_aggregates
from cardrisk.schema import IN_PERSON_METHODS
from cardrisk.sources.scratch import materialize


def rapid_state_changes(
    transactions: DataFrame,
    merchants: DataFrame,
    max_gap: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Find in-person purchases within ``max_gap`` of the card's previous one, in another state."""
    state = col("merchant_state")
    in_person_purchases = transactions.filter(
        is_purchase() & col("use_chip").isin(*IN_PERSON_METHODS)
    )
    merchant_states = merchants.select("merchant_id", state).filter(state.isNotNull())
    with_state = lookup(in_person_purchases, merchant_states, "merchant_id").select(
        "transaction_id", "card_id", "txn_timestamp", state, "is_fraud"
    )
    return (
        _filter_close_to_previous(with_state, ["card_id"], max_gap, "merchant_state")
        .filter(col("previous.merchant_state") != state)
        .select(
            *with_state.columns,
            col("previous.transaction_id").alias("previous_transaction_id"),
            col("previous.txn_timestamp").alias("previous_ts"),
            col("previous.merchant_state").alias("previous_state"),
        )
    )


def double_charges(
    transactions: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Find purchases at most ``max_gap`` after one with the same card, merchant and amount."""
    columns = ["transaction_id", "card_id", "merchant_id", "txn_timestamp", "amount"]
    purchases = transactions.filter(is_purchase()).select(*columns, "error_flag")
    duplicate_keys = ["card_id", "merchant_id", "amount"]
    return _filter_close_to_previous(
        purchases, duplicate_keys, max_gap, "error_flag"
    ).select(
        *columns,
        col("previous.transaction_id").alias("previous_transaction_id"),
        col("previous.error_flag").alias("previous_had_error"),
    )


def card_testing(
    transactions: DataFrame,
    probe_threshold: int = 3,
    min_purchase_amount: int = 100,
    max_gap: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Find large purchases that directly follow a small probe purchase at another merchant.

    This pattern suggests that a stolen card was tested before use.
    """
    columns = [
        "transaction_id",
        "card_id",
        "merchant_id",
        "txn_timestamp",
        "amount",
        "is_fraud",
    ]
    purchases = transactions.filter(is_purchase()).select(*columns)
    return (
        _filter_close_to_previous(
            purchases, ["card_id"], max_gap, "merchant_id", "amount"
        )
        .filter(
            (col("previous.amount") < probe_threshold)
            & (col("amount") >= min_purchase_amount)
        )
        .filter(col("previous.merchant_id") != col("merchant_id"))
        .select(
            *columns,
            col("previous.transaction_id").alias("probe_id"),
            col("previous.txn_timestamp").alias("probe_ts"),
            col("previous.amount").alias("probe_amount"),
        )
    )


def match_refunds(transactions: DataFrame) -> DataFrame:
    """Match each refund to the latest purchase at or before it with the same card and merchant.

    A purchase of exactly the refunded amount is preferred, regardless of age. Refunds and purchases
    are processed as one ordered sequence, which avoids joining each refund to all its candidates.
    """
    match_keys = ["card_id", "merchant_id"]
    refund_keys_df = materialize_if_large(
        transactions.filter(is_refund()).select(*match_keys).distinct()
    )
    events = materialize(
        lookup(
            transactions.filter(col("amount") != 0),
            refund_keys_df,
            match_keys,
            "left_semi",
        ).select(
            *match_keys,
            "transaction_id",
            "txn_timestamp",
            F.abs("amount").alias("size"),
            is_refund().alias("is_refund"),
        )
    )
    purchase = when(
        ~col("is_refund"), struct("transaction_id", "txn_timestamp", "size")
    )
    # Sort purchases before refunds so that a refund can match a purchase with the same timestamp.
    order_by = ["txn_timestamp", "is_refund", "transaction_id"]
    exact_matches = with_running_aggregates(
        events, [*match_keys, "size"], order_by, same=last_preceding_value(purchase)
    )
    fallback_matches = with_running_aggregates(
        events, match_keys, order_by, other=last_preceding_value(purchase)
    )
    best_match = coalesce("same", "other")
    match_kind = (
        when(col("same").isNotNull(), "same_amount")
        .when(col("other").isNotNull(), "other_amount")
        .otherwise("none")
    )
    return (
        exact_matches.filter("is_refund")
        .join(
            fallback_matches.filter("is_refund").select("transaction_id", "other"),
            "transaction_id",
        )
        .select(
            col("transaction_id").alias("refund_id"),
            *match_keys,
            (-col("size")).alias("refund_amount"),
            match_kind.alias("match_kind"),
            best_match["transaction_id"].alias("purchase_id"),
            best_match["txn_timestamp"].alias("purchase_ts"),
            best_match["size"].alias("purchase_amount"),
        )
    )


def common_purchase_points(
    transactions: DataFrame,
    lookback: timedelta = timedelta(days=30),
    min_cards: int = 2,
) -> DataFrame:
    """Find potentially compromised merchants, where at least ``min_cards`` cards were exposed.

    A card counts as exposed at a merchant if it made a legitimate purchase there in the
    ``lookback`` period before its first fraud.
    """
    txn_ts = col("txn_timestamp")
    first_fraud_ts = col("first_fraud")
    defrauded_cards = (
        transactions.filter("is_fraud")
        .groupBy("card_id")
        .agg(F.min(txn_ts).alias("first_fraud"))
    )
    legitimate_purchases = transactions.filter(is_purchase() & ~col("is_fraud"))
    exposure_ts = when(
        (txn_ts < first_fraud_ts) & (txn_ts >= first_fraud_ts - lit(lookback)), txn_ts
    )
    return (
        lookup(
            legitimate_purchases,
            materialize_if_large(defrauded_cards),
            "card_id",
            "left",
        )
        .groupBy("merchant_id", "card_id")
        .agg(F.min(exposure_ts).alias("first"), F.max(exposure_ts).alias("last"))
        .groupBy("merchant_id")
        .agg(
            count("first").alias("exposed_cards"),
            count("*").alias("visiting_cards"),
            (count("first") / count("*")).alias("exposed_share"),
            F.min("first").alias("first_exposure"),
            F.max("last").alias("last_exposure"),
        )
        .filter(col("exposed_cards") >= min_cards)
    )


def _filter_close_to_previous(
    df: DataFrame, keys: list[str], max_gap: timedelta, *extra_cols: str
) -> DataFrame:
    """Keep rows within ``max_gap`` of their group's previous row, added as struct ``previous``."""
    order_by = ["txn_timestamp", "transaction_id"]
    with_previous = with_running_aggregates(
        df,
        keys,
        order_by,
        previous=last_preceding_value(struct(*order_by, *extra_cols)),
    )
    return with_previous.filter(
        col("previous.txn_timestamp") >= col("txn_timestamp") - lit(max_gap)
    )
