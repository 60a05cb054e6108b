"""End-to-end alert lifecycle on a single store, run as an idempotent, restartable job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardrisk.jobs.alerts import apply_reviews, last_alert_id
from cardrisk.jobs.append import append_transactions
from cardrisk.operators.alerts import (
    prefilter_alerted_transactions,
    fill_default_reviewer,
)
from cardrisk.operators.joins import lookup, flag_existing_keys
from cardrisk.schema import ALERTS
from cardrisk.sources.store import Store

_LAST_ALERT_BEFORE = "last_alert_before_lifecycle"


def run_alert_lifecycle(
    store: Store, feed: DataFrame, review_commands: DataFrame
) -> DataFrame:
    """Append a transaction feed, apply review form commands, and return all alerts, enriched.

    Each step is a single idempotent commit. ``is_new`` flags the alerts opened by the feed. It is
    derived from stored state, so a resumed run returns the same rows.
    """
    with store.commit() as draft:
        draft.notes.setdefault(_LAST_ALERT_BEFORE, last_alert_id(draft))
        append_transactions(draft, feed)
    with store.commit() as draft:
        apply_reviews(draft, fill_default_reviewer(review_commands))

    snapshot = store.snapshot()
    feed_ids = feed.select(col("transaction_id").try_cast("bigint")).distinct()
    alerts = flag_existing_keys(
        snapshot.alerts, feed_ids, "transaction_id", "is_offered", "alert_id"
    )
    is_new = col("is_offered") & (col("alert_id") > snapshot.notes[_LAST_ALERT_BEFORE])
    alerted_txns = prefilter_alerted_transactions(
        snapshot.transactions, snapshot.alerts_as_opened
    )
    lookup_tables = {
        "transaction_id": alerted_txns.select(
            "transaction_id", "card_id", "merchant_id", "amount"
        ),
        "merchant_id": snapshot.merchants.select("merchant_id", "merchant_name"),
        "card_id": snapshot.cards.select("card_id", "customer_id"),
    }
    for join_key, lookup_df in lookup_tables.items():
        alerts = lookup(alerts, lookup_df, join_key, "left", "alert_id")
    return alerts.select(
        *ALERTS.columns,
        is_new.alias("is_new"),
        "amount",
        "merchant_name",
        "customer_id",
    )
