"""Alert lifecycle: opened for a fraud transaction, then permanently confirmed or dismissed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from cardrisk.functions import cells
from cardrisk.operators.id_blocks import id_bitmask, id_block_index, to_id_blocks, pack
from cardrisk.operators.joins import (
    fits_broadcast,
    lookup,
    semi_join,
    materialize_if_large,
)
from cardrisk.operators.ordering import add_global_row_number
from cardrisk.schema import CONFIRMED, DECISIONS, OPEN

APPLIED = "applied"

# Reviewer name that the review form records when none is provided.
DEFAULT_REVIEWER = "analyst"


def is_open() -> Column:
    return col("alert_status") == OPEN


def confirmed_transaction_ids(alerts: DataFrame) -> DataFrame:
    """Return the distinct ids of transactions with at least one confirmed alert."""
    return (
        alerts.filter(col("alert_status") == CONFIRMED)
        .select("transaction_id")
        .distinct()
    )


def get_first_alerts(alerts: DataFrame, *columns: str) -> DataFrame:
    """Return the lowest ``alert_id`` per transaction, along with that alert's given columns."""
    first_alert = F.min(struct("alert_id", *columns)).alias("alert")
    return (
        alerts.groupBy("transaction_id")
        .agg(first_alert)
        .select("transaction_id", "alert.*")
    )


def with_first_alerts(
    transactions: DataFrame, alerts: DataFrame, *columns: str
) -> DataFrame:
    """Left join transactions to ``get_first_alerts``, leaving nulls where there is no alert.

    If the alerts are too large to broadcast, only fraud rows are shuffled for the full join.
    Non-fraud rows join only the alerts that reference them, and a consistent store has none.
    """
    join_key = "transaction_id"
    first_alerts = get_first_alerts(alerts, *columns)
    if fits_broadcast(first_alerts):
        return transactions.join(first_alerts, join_key, "left")
    is_fraud = col("is_fraud").eqNullSafe(True)
    fraud = transactions.filter(is_fraud)
    non_fraud = transactions.filter(~is_fraud)
    non_fraud_alerts = (
        first_alerts.select("*", id_block_index(join_key))
        .join(pack(to_id_blocks(non_fraud)), "id_block")
        .filter(col("taken").bitwiseAND(id_bitmask(join_key)) != 0)
        .select(*first_alerts.columns)
    )
    return fraud.join(first_alerts, join_key, "left").unionByName(
        non_fraud.join(materialize_if_large(non_fraud_alerts), join_key, "left")
    )


def prefilter_alerted_transactions(
    transactions: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Prefilter a large transaction table to reduce the shuffle when it is joined to alerts.

    Nearly every alert references a fraud row, so all fraud rows are kept and only the few
    unmatched alerts are looked up among the non-fraud rows.
    """
    if fits_broadcast(transactions):
        return transactions
    fraud = transactions.filter("is_fraud")
    unmatched_ids = alerts.select("transaction_id").join(
        fraud, "transaction_id", "left_anti"
    )
    return fraud.unionByName(
        semi_join(transactions.filter("NOT is_fraud"), unmatched_ids, "transaction_id")
    )


def open_alerts(
    transactions: DataFrame,
    existing_alerts: DataFrame | None = None,
    first_id: int = 1,
    order_by: str = "transaction_id",
) -> DataFrame:
    """Create an open alert for each fraud transaction not referenced in ``existing_alerts``.

    Ids are assigned from ``first_id`` in ``order_by`` order. ``created_at`` is the transaction's
    timestamp rather than the current time, so a rerun produces the same row.
    """
    fraud = transactions.filter("is_fraud").select(
        "transaction_id", "txn_timestamp", col(order_by).alias("position")
    )
    if existing_alerts is not None:
        # Semi-join the existing alerts first so a small batch can anti-join without a shuffle.
        alerted_ids = semi_join(
            existing_alerts.select("transaction_id"), fraud, "transaction_id"
        )
        fraud = fraud.join(alerted_ids, "transaction_id", "left_anti")
    return add_global_row_number(
        fraud, ["position", "transaction_id"], "alert_id", first_id
    ).select(
        "alert_id",
        "transaction_id",
        lit(OPEN).alias("alert_status"),
        lit(None).cast("string").alias("reviewed_by"),
        lit(None).cast("timestamp_ntz").alias("reviewed_at"),
        col("txn_timestamp").alias("created_at"),
    )


def fill_default_reviewer(commands: DataFrame) -> DataFrame:
    """Replace a null or empty reviewer with ``analyst``, as the review form does."""
    reviewer = coalesce(cells.text(col("reviewer")), lit(DEFAULT_REVIEWER))
    return commands.withColumn("reviewer", reviewer)


def to_review_columns(commands: DataFrame) -> DataFrame:
    """Rename command columns to the alert columns that they update."""
    return commands.withColumnsRenamed(
        {
            "decision": "alert_status",
            "reviewer": "reviewed_by",
            "command_ts": "reviewed_at",
        }
    )


def classify_commands(
    alerts: DataFrame, commands: DataFrame, strict: bool = False
) -> DataFrame:
    """Add the alert's ``transaction_id`` and an ``outcome`` to each command.

    Commands apply sequentially, ordered by timestamp and then id. The outcome is the first match
    among missing_field (null timestamp or id), invalid_decision, not_found, already_reviewed,
    missing_reviewer and applied. Only each alert's earliest valid command is needed, so the
    commands for a hot alert are never sorted. ``commands`` must not contain duplicates.

    Any non-null reviewer is accepted, unless ``strict`` is set, which also rejects blank ones.
    """
    sort_key = struct("command_ts", "command_id", "decision", "reviewer")
    has_required_fields = col("command_ts").isNotNull() & col("command_id").isNotNull()
    first_valid_commands = commands.groupBy("alert_id").agg(
        F.min(
            when(
                has_required_fields & _is_valid_decision() & _has_reviewer(strict),
                sort_key,
            )
        ).alias("winner")
    )
    prior_states = alerts.select(
        "alert_id", "transaction_id", is_open().alias("was_open")
    )
    alert_states = materialize_if_large(
        semi_join(prior_states, commands, "alert_id").join(
            first_valid_commands, "alert_id"
        )
    )
    outcome = (
        when(~has_required_fields, "missing_field")
        .when(~_is_valid_decision(), "invalid_decision")
        .when(col("was_open").isNull(), "not_found")
        .when(~col("was_open") | (col("winner") < sort_key), "already_reviewed")
        .when(~_has_reviewer(strict), "missing_reviewer")
        .otherwise(APPLIED)
    )
    return lookup(
        commands, alert_states, "alert_id", "left", row_id="command_id"
    ).select(*commands.columns, "transaction_id", outcome.alias("outcome"))


def review_outcomes(alerts: DataFrame, commands: DataFrame) -> DataFrame:
    """Return each command's outcome when all are submitted directly and via the review form."""
    direct_outcomes = classify_commands(alerts, commands).select(
        "command_id", "alert_id", "outcome"
    )
    form_outcomes = classify_commands(alerts, fill_default_reviewer(commands)).select(
        "command_id", col("outcome").alias("form_outcome")
    )
    return direct_outcomes.join(form_outcomes, "command_id")


def _is_valid_decision() -> Column:
    return col("decision").isNotNull() & col("decision").isin(*DECISIONS)


def _has_reviewer(strict: bool) -> Column:
    reviewer = col("reviewer")
    return cells.strip_whitespace(reviewer) != "" if strict else reviewer.isNotNull()
