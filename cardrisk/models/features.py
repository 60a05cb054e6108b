"""Categorical transaction features for the models. Each is a small, non-null integer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, floor, hour, lit, log2

from cardrisk.operators.joins import lookup, lookup_with_parent
from cardrisk.schema import ENTRY_METHODS

# The number of distinct values, starting at 0, returned by ``encode_ternary`` and ``entry_method``.
TERNARY_CARDINALITY = 3
ENTRY_METHOD_CARDINALITY = len(ENTRY_METHODS) + 1


def with_merchant(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add ``merchant_state`` and ``mcc``, null for an unknown merchant."""
    merchant_details = merchants.select("merchant_id", "merchant_state", "mcc")
    return lookup(transactions, merchant_details, "merchant_id", "left")


def with_home_state(
    transactions: DataFrame, cards: DataFrame, cardholders: DataFrame
) -> DataFrame:
    """Add ``customer_id`` and ``home_state``, null for an unknown card or customer."""
    card_owners = cards.select("card_id", "customer_id")
    home_states = cardholders.select("customer_id", col("state").alias("home_state"))
    return lookup_with_parent(
        transactions, card_owners, "card_id", home_states, "customer_id"
    )


def encode_ternary(condition: Column) -> Column:
    """Encode a nullable boolean as 0 for false, 1 for true and 2 for null."""
    return coalesce(condition.cast("int"), lit(2))


def entry_method() -> Column:
    """Return the entry method's 1-based index in ``ENTRY_METHODS``, or 0 if null or invalid."""
    return coalesce(array_position(lit(list(ENTRY_METHODS)), col("use_chip")), lit(0))


def amount_band() -> Column:
    """Bucket the absolute amount on a log2 scale."""
    return floor(log2(F.abs("amount").cast("double") + 1))


def day_part(num_buckets: int) -> Column:
    """Bucket the transaction's hour of day into ``num_buckets`` equal intervals."""
    return floor(hour("txn_timestamp") * num_buckets / 24)


def is_out_of_state() -> Column:
    """Return whether the merchant is outside the customer's home state, ternary-encoded."""
    return encode_ternary(col("merchant_state") != col("home_state"))
