"""Validate a feed's inserts against the store. Each row is accepted or rejected individually."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when, xxhash64

from cardrisk.operators.id_blocks import id_bitmask, id_block_index, pack
from cardrisk.operators.joins import (
    lookup,
    flag_existing_keys,
    semi_join,
    materialize_if_large,
    prefilter_lookup_table,
)
from cardrisk.schema import FEED, TRANSACTIONS
from cardrisk.sources.scratch import materialize

ACCEPTED = "accepted"

_ROW_ID = "row_id"


def check_feed(feed: DataFrame, cards: DataFrame, merchants: DataFrame) -> DataFrame:
    """Deduplicate the feed and add row-level validation errors for ``classify_feed_rows``."""
    cards = prefilter_lookup_table(cards.select("card_id"), feed, "card_id")
    merchants = prefilter_lookup_table(
        merchants.select("merchant_id"), feed, "merchant_id"
    )
    return materialize(_with_validation_errors(feed.distinct(), cards, merchants))


def classify_feed_rows(checked_feed: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Assign each checked feed row an ``outcome``, as if rows were inserted in arrival order.

    The outcome is the first that applies of missing_field, zero_amount, bad_entry_method,
    duplicate_id, unknown_card, unknown_merchant, conflicting_id and accepted. Valid rows conflict
    if they share both id and ``arrival_no``, and a null ``arrival_no`` is a missing field. A
    rejected row doesn't reserve its id.

    ``stored_ids`` are the store's transaction ids in ``to_id_blocks`` format, packed or not.
    """
    conflicts = materialize_if_large(_find_conflicting_ids(checked_feed, stored_ids))
    is_duplicate = col("is_stored") | (col("first_valid") < col("arrival_no"))
    is_conflicting = col("has_tie") & ~col("first_valid").eqNullSafe(col("arrival_no"))
    outcome = coalesce(
        "own_fault",
        when(is_duplicate, "duplicate_id"),
        "parent_fault",
        when(is_conflicting, "conflicting_id"),
        lit(ACCEPTED),
    )
    joined = lookup(checked_feed, conflicts, "transaction_id", "left", _ROW_ID)
    return joined.select(*FEED.columns, outcome.alias("outcome"))


def _with_validation_errors(
    feed: DataFrame, cards: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Add each row's field error (``own_fault``) and foreign key error (``parent_fault``).

    Neither depends on other rows in the feed.
    """
    missing_field_sql = " OR ".join(
        f"{name} IS NULL" for name in ("arrival_no", *TRANSACTIONS.required)
    )
    field_error = (
        when(expr(missing_field_sql), "missing_field")
        .when(~expr(TRANSACTIONS.rules["amount"]), "zero_amount")
        .when(~expr(TRANSACTIONS.rules["use_chip"]), "bad_entry_method")
    )
    foreign_key_error = when(~col("has_card"), "unknown_card").when(
        ~col("has_merchant"), "unknown_merchant"
    )
    df = feed.withColumn(_ROW_ID, xxhash64("*"))
    df = flag_existing_keys(df, cards, "card_id", "has_card", _ROW_ID)
    df = flag_existing_keys(df, merchants, "merchant_id", "has_merchant", _ROW_ID)
    return df.select(
        *feed.columns,
        _ROW_ID,
        field_error.alias("own_fault"),
        foreign_key_error.alias("parent_fault"),
    )


def _find_conflicting_ids(checked_feed: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Return ids that are already stored, tie on ``arrival_no``, or recur after ``first_valid``.

    The result is usually small, so it can be joined to the feed without another shuffle.
    """
    key = "transaction_id"
    is_valid = coalesce("own_fault", "parent_fault").isNull()
    matching_blocks = pack(
        semi_join(stored_ids, checked_feed.select(id_block_index(key)), "id_block")
    )
    return (
        checked_feed.groupBy(key, "arrival_no")
        .agg(count_if(is_valid).alias("valid_rows"))
        .groupBy(key)
        .agg(
            F.min(when(col("valid_rows") == 1, col("arrival_no"))).alias("first_valid"),
            (F.max("valid_rows") > 1).alias("has_tie"),
            F.max("arrival_no").alias("last_try"),
        )
        .select("*", id_block_index(key))
        .join(matching_blocks, "id_block", "left")
        .withColumn("is_stored", col("taken").bitwiseAND(id_bitmask(key)) != 0)
        .filter("is_stored OR has_tie OR first_valid < last_try")
        .select(key, "is_stored", "has_tie", "first_valid")
    )
