"""Per-card sessionization. Merging is order-independent, so late data needs no special handling."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    to_date,
    window,
)

from cardrisk.functions.exact import sum_totals
from cardrisk.operators.skew import find_hot_keys
from cardrisk.schema import TOTAL_TYPE

SESSION_GAP = timedelta(minutes=30)
MIN_BURST_SIZE = 3

SESSION_COLUMNS = {
    "card_id": "bigint",
    "burst_start": "timestamp_ntz",
    "burst_end": "timestamp_ntz",
    "txn_count": "bigint",
    "total_amount": TOTAL_TYPE,
    "fraud_count": "bigint",
}


def build_initial_sessions(
    transactions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Convert transactions to unmerged sessions, usually one per transaction.

    Rows in the same tumbling window of length ``gap`` always share a session. Hot cards are
    pre-aggregated by window, so the time range bounds their input to ``merge_sessions``.
    """
    single_txn_sessions = transactions.select(
        "card_id",
        col("txn_timestamp").alias("burst_start"),
        col("txn_timestamp").alias("burst_end"),
        lit(1).cast("bigint").alias("txn_count"),
        col("amount").cast(TOTAL_TYPE).alias("total_amount"),
        col("is_fraud").cast("bigint").alias("fraud_count"),
    )
    hot_keys = find_hot_keys(transactions, ["card_id"], "transaction_id")
    if hot_keys is None:
        return single_txn_sessions
    tumbling_window = window(
        "burst_start", f"{gap // timedelta.resolution} microseconds"
    )
    hot_sessions = (
        single_txn_sessions.filter(hot_keys.is_hot)
        .groupBy("card_id", tumbling_window)
        .agg(*_session_aggregates())
    )
    return single_txn_sessions.filter(~hot_keys.is_hot).unionByName(
        hot_sessions.drop("window")
    )


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each card's sessions that overlap or are at most ``gap`` apart."""
    card_window = Window.partitionBy("card_id").orderBy("burst_start")
    max_prior_end = F.max("burst_end").over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn("is_break", col("burst_start") > max_prior_end + lit(gap))
        .withColumn("run_no", count_if("is_break").over(card_window))
        .groupBy("card_id", "run_no")
        .agg(*_session_aggregates())
        .drop("run_no")
    )


def is_burst(min_size: int = MIN_BURST_SIZE) -> Column:
    """Return whether a session has enough transactions to be reported as a burst."""
    return col("txn_count") >= min_size


def detect_card_bursts(
    transactions: DataFrame,
    gap: timedelta = SESSION_GAP,
    min_size: int = MIN_BURST_SIZE,
) -> DataFrame:
    """Find card sessions of ``min_size`` or more transactions, each within ``gap`` of the last."""
    return merge_sessions(build_initial_sessions(transactions, gap), gap).filter(
        is_burst(min_size)
    )


def explode_session_days(
    sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pad each session by ``gap`` to ``earliest`` and ``latest``, with a row per ``day`` spanned."""
    earliest = col("burst_start") - lit(gap)
    latest = col("burst_end") + lit(gap)
    return sessions.select(
        "card_id",
        earliest.alias("earliest"),
        latest.alias("latest"),
        _explode_days(earliest, latest),
    )


def find_adjacent_sessions(
    stored_sessions: DataFrame, new_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return stored sessions within ``gap`` of a new, merged session, once per matching day.

    A card's sessions are more than ``gap`` apart, so only a few dozen share a (card, day) join key.
    """
    new_ranges = explode_session_days(new_sessions, gap).toDF(
        "new_card", "earliest", "latest", "new_day"
    )
    same_card_and_day = expr("card_id = new_card AND day = new_day")
    overlaps = expr("burst_end >= earliest AND burst_start <= latest")
    stored_by_day = stored_sessions.select(
        "*", _explode_days(col("burst_start"), col("burst_end"))
    )
    return stored_by_day.join(
        new_ranges, same_card_and_day & overlaps, "left_semi"
    ).drop("day")


def _explode_days(start: Column, end: Column) -> Column:
    return explode(sequence(to_date(start), to_date(end))).alias("day")


def _session_aggregates() -> list[Column]:
    return [
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("txn_count").alias("txn_count"),
        sum_totals("total_amount").alias("total_amount"),
        F.sum("fraud_count").alias("fraud_count"),
    ]
