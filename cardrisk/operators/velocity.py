"""Card velocity features: activity in the hour and the day before each transaction.

Activity in an interval is the running total at its end minus the running total at its start. This
takes one pass per card, whereas a sliding window frame would re-aggregate the interval for every row.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    inline,
    lead,
    lit,
    pmod,
    struct,
    to_date,
    unix_date,
    when,
)

from cardrisk.functions.exact import coalesce_zero
from cardrisk.operators.joins import union_all
from cardrisk.operators.ordering import (
    preceding_sum,
    last_preceding_value,
    with_running_aggregates,
)
from cardrisk.operators.skew import find_hot_keys
from cardrisk.schema import TOTAL_TYPE

# Offsets before each transaction at which the card's running totals are evaluated.
_LOOKBACK_OFFSETS = {
    "now": timedelta(0),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
}


def card_velocity(transactions: DataFrame) -> DataFrame:
    """Compute the card's 1h and 24h counts, 24h amount and previous timestamp per transaction.

    Only strictly earlier timestamps count, so tied rows get equal values.
    """
    df = transactions.select("transaction_id", "card_id", "txn_timestamp", "amount")
    hot_keys = find_hot_keys(df, ["card_id"], "transaction_id")
    if hot_keys is None:
        running_totals = _running_totals_by_window(df, "card_id")
    else:
        running_totals = _running_totals_by_window(
            df.filter(~hot_keys.is_hot), "card_id"
        )
        running_totals = running_totals.unionByName(
            _running_totals_for_hot_cards(df.filter(hot_keys.is_hot))
        )
    return running_totals.select(
        "transaction_id",
        "card_id",
        (col("txns_now") - col("txns_hour")).alias("txns_1h"),
        (col("txns_now") - col("txns_day")).alias("txns_24h"),
        (coalesce_zero("spent_now") - coalesce_zero("spent_day"))
        .cast(TOTAL_TYPE)
        .alias("amount_24h"),
        "previous_ts",
    )


def _running_totals_for_hot_cards(df: DataFrame) -> DataFrame:
    """Compute running totals per card and week, falling back to probes if a week is still hot.

    Each week's partition is padded with two kinds of lookback rows that have a null id: copies of
    the preceding day's rows, and a marker for the card's last transaction in any earlier week.
    """
    epoch_day = unix_date(to_date("txn_timestamp"))
    weekly_df = df.withColumn("week", floor(epoch_day / 7))
    if find_hot_keys(weekly_df, ["card_id", "week"], "transaction_id"):
        return _running_totals_by_probes(df)
    overlap_df = weekly_df.filter(pmod(epoch_day, lit(7)) == 6).withColumn(
        "week", col("week") + 1
    )
    last_txn_markers = (
        weekly_df.groupBy("card_id", "week")
        .agg(F.max("txn_timestamp").alias("txn_timestamp"))
        .withColumn(
            "week", lead("week").over(Window.partitionBy("card_id").orderBy("week"))
        )
    )
    padded_df = union_all(
        [weekly_df, overlap_df.drop("transaction_id"), last_txn_markers]
    )
    return _running_totals_by_window(padded_df, "card_id, week").filter(
        "transaction_id IS NOT NULL"
    )


def _running_totals_by_window(df: DataFrame, partition_by: str) -> DataFrame:
    """Compute running totals over window partitions that cover each row's full lookback period."""

    def value_at(aggregate: str, lookback: str) -> Column:
        seconds = _LOOKBACK_OFFSETS[lookback] // timedelta(seconds=1)
        return expr(
            f"{aggregate} OVER (PARTITION BY {partition_by} ORDER BY txn_timestamp RANGE BETWEEN"
            f" UNBOUNDED PRECEDING AND INTERVAL '{seconds}.000001' SECOND PRECEDING)"
        )

    return df.select(
        "transaction_id",
        "card_id",
        *(
            value_at("count(amount)", lookback).alias(f"txns_{lookback}")
            for lookback in _LOOKBACK_OFFSETS
        ),
        *(
            value_at("sum(amount)", lookback).alias(f"spent_{lookback}")
            for lookback in ("now", "day")
        ),
        value_at("max(txn_timestamp)", "now").alias("previous_ts"),
    )


def _running_totals_by_probes(df: DataFrame) -> DataFrame:
    """Compute running totals for cards with rows concentrated in a few days or even one timestamp.

    Each transaction adds one probe row per lookback offset to its card's timeline. A probe sorts
    before transactions with the same timestamp and reads the running totals in whichever partition
    holds that timestamp.
    """
    timestamp = col("txn_timestamp")
    probes = (
        struct((timestamp - lit(offset)).alias("at"), lit(lookback).alias("reading"))
        for lookback, offset in _LOOKBACK_OFFSETS.items()
    )
    txn_event = struct(timestamp.alias("at"), lit(None).cast("string").alias("reading"))
    is_transaction = col("is_real")
    timeline = df.select(
        "transaction_id", "card_id", "amount", inline(array(*probes, txn_event))
    ).withColumn("is_real", col("reading").isNull())
    running_totals = with_running_aggregates(
        timeline,
        ["card_id"],
        ["at", "is_real", "transaction_id"],
        txns=preceding_sum(is_transaction.cast("int")),
        spent=preceding_sum(when(is_transaction, col("amount"))),
        latest=last_preceding_value(when(is_transaction, col("at"))),
    )

    def value_at(column: str, lookback: str) -> Column:
        return F.max(when(col("reading") == lookback, col(column)))

    return running_totals.groupBy("transaction_id", "card_id").agg(
        *(
            value_at("txns", lookback).alias(f"txns_{lookback}")
            for lookback in _LOOKBACK_OFFSETS
        ),
        *(
            value_at("spent", lookback).alias(f"spent_{lookback}")
            for lookback in ("now", "day")
        ),
        value_at("latest", "now").alias("previous_ts"),
    )
