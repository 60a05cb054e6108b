"""Open alerts in a store, and close them with analysts' decisions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardrisk.jobs.reruns import is_all_new, filter_unlogged
from cardrisk.operators import alerts
from cardrisk.operators.joins import fits_broadcast
from cardrisk.operators.quality import conform_to_schema
from cardrisk.schema import ALERTS, COMMANDS, REVIEWS, TableSchema
from cardrisk.session import run_concurrently
from cardrisk.sources.store import Draft

# Log of every review command received. Applied commands also make up the REVIEWS table.
COMMAND_LOG = TableSchema(
    "review_outcomes", {"command_id": "bigint", **REVIEWS.columns, "outcome": "string"}
)

_LAST_ALERT_ID = "last_alert_id"


def last_alert_id(draft: Draft) -> int:
    """Return the highest alert ID assigned. It is persisted so removed alerts' IDs aren't reused."""
    if _LAST_ALERT_ID not in draft.notes:
        draft.notes[_LAST_ALERT_ID] = _max_alert_id(draft.alerts_as_opened)
    return draft.notes[_LAST_ALERT_ID] or 0


def open_alerts(
    draft: Draft, transactions: DataFrame, order: str = "transaction_id"
) -> None:
    """Open an alert for each fraud transaction without one, assigning IDs sequentially by ``order``."""
    existing_df = draft.alerts_as_opened if draft.folders(ALERTS) else None
    new_alerts_df = alerts.open_alerts(
        transactions, existing_df, last_alert_id(draft) + 1, order
    )
    max_id = _max_alert_id(new_alerts_df)
    if max_id is not None:
        draft.append(ALERTS, new_alerts_df)
        draft.notes[_LAST_ALERT_ID] = max_id


def apply_reviews(draft: Draft, commands: DataFrame, strict: bool = False) -> DataFrame:
    """Close open alerts with their first valid command, and log and return every outcome.

    Only the decisions are written, so a review never rewrites the alert table. This is idempotent:
    a command redelivered in this batch or a later one is neither applied nor logged twice.
    """
    commands = conform_to_schema(commands, COMMANDS, lenient=True).distinct()
    classified_df = alerts.to_review_columns(
        alerts.classify_commands(draft.alerts, commands, strict)
    )
    is_applied = col("outcome") == alerts.APPLIED
    is_large = not fits_broadcast(commands)
    (applied_folders, rejected_folders), all_new = run_concurrently(
        draft.spark,
        partial(draft.write_split, COMMAND_LOG, classified_df, is_applied, is_large),
        partial(is_all_new, draft, commands, "command_id"),
    )
    if all_new:
        draft.add_folders(COMMAND_LOG, rejected_folders)
    elif rejected_folders:
        rejected_df = draft.read_folders(COMMAND_LOG, rejected_folders)
        columns = alerts.to_review_columns(commands).columns
        unlogged_df = filter_unlogged(
            rejected_df, draft.read(COMMAND_LOG), "command_id", columns
        )
        if not unlogged_df.isEmpty():
            draft.append(COMMAND_LOG, unlogged_df)
    draft.add_folders(REVIEWS, applied_folders)
    draft.add_folders(COMMAND_LOG, applied_folders)
    return draft.read_folders(COMMAND_LOG, applied_folders + rejected_folders)


def _max_alert_id(df: DataFrame) -> int | None:
    return df.agg(F.max("alert_id")).first()[0]
