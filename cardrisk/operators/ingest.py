"""Parse the raw users, cards and transactions files into typed, normalised tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    right,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cardrisk import schema
from cardrisk.functions import cells
from cardrisk.functions.exact import coalesce_zero
from cardrisk.operators.joins import (
    fits_broadcast,
    lookup,
    flag_existing_keys,
    materialize_if_large,
)
from cardrisk.operators.ordering import add_global_row_number
from cardrisk.operators.quality import conform_to_schema
from cardrisk.sources.scratch import materialize

ColumnParser = Callable[[Column], Column]

# Defaults for values missing from the source files.
UNKNOWN_MCC = 9999
UNKNOWN_MERCHANT = "Unknown Merchant"
DEFAULT_CARD_BRAND = "Unknown"
DEFAULT_CARD_TYPE = "Credit"
MASK = "****"

_CARD_KEY = ("customer_id", "card_index")
_MERCHANT_LOCATION_COLUMNS = ("merchant_city", "merchant_state", "zip")
_TIMESTAMP_COLUMNS = ("txn_year", "txn_month", "txn_day", "txn_time")

parse_bigint: ColumnParser = partial(cells.integer, sql_type="bigint")
_parse_balance: ColumnParser = partial(cells.money, sql_type=schema.BALANCE_TYPE)
_parse_degrees: ColumnParser = partial(cells.decimal, sql_type=schema.COORDINATE_TYPE)

_MERCHANT_PARSERS: dict[str, ColumnParser] = {
    **dict.fromkeys(("merchant_name", *_MERCHANT_LOCATION_COLUMNS), cells.content),
    "mcc": lambda col: coalesce(cells.truncated(col), lit(UNKNOWN_MCC)),
}
_MERCHANT_KEY = tuple(_MERCHANT_PARSERS)


def normalize_columns(
    raw_df: DataFrame, parsers: Mapping[str, ColumnParser]
) -> DataFrame:
    """Apply each ``functions.cells`` parser to its string column; leave the others unchanged."""
    return raw_df.withColumns(
        {name: parse(F.col(name)) for name, parse in parsers.items()}
    )


def ingest_customers(raw_users: DataFrame) -> DataFrame:
    """Build the customer table, using the row number in the users file as ``customer_id``."""
    parsers = {
        **dict.fromkeys(("current_age", "fico_score"), cells.integer),
        **dict.fromkeys(("gender", "city", "state", "zipcode"), cells.text),
        **dict.fromkeys(("latitude", "longitude"), _parse_degrees),
        **dict.fromkeys(("yearly_income", "total_debt"), _parse_balance),
    }
    customers = normalize_columns(raw_users, parsers).withColumnRenamed(
        "row_no", "customer_id"
    )
    return customers.select(*schema.CARDHOLDERS.columns)


def ingest_cards(raw_cards: DataFrame) -> DataFrame:
    """Build the card table, masking all but the last four characters of each card number."""
    last_four = right("card_number", lit(4))
    return raw_cards.select(
        (F.col("row_no") + 1).alias("card_id"),
        parse_bigint(F.col("user_no")).alias("customer_id"),
        cells.integer(F.col("card_index")).alias("card_index"),
        _text_or_default("card_brand", DEFAULT_CARD_BRAND),
        _text_or_default("card_type", DEFAULT_CARD_TYPE),
        concat_ws("", lit(MASK), last_four).alias("card_number_masked"),
        cells.text(F.col("expires")).alias("expires"),
        cells.yes_no(F.col("has_chip")).eqNullSafe(True).alias("has_chip"),
        _parse_balance(F.col("credit_limit")).alias("credit_limit"),
    )


def type_lines(raw_transactions: DataFrame) -> DataFrame:
    """Parse the transactions file into the typed ``lines`` used by the rest of this module."""
    if "errors" not in raw_transactions.columns:
        raw_transactions = raw_transactions.withColumn("errors", lit(""))
    parsers = {
        "user_no": parse_bigint,
        "card_index": cells.integer,
        "amount": cells.money,
        "use_chip": cells.text,
        **_MERCHANT_PARSERS,
        "errors": cells.has_content,
        "is_fraud": cells.yes_no,
    }
    return (
        normalize_columns(raw_transactions, parsers)
        .withColumn(
            "txn_timestamp", cells.parse_timestamp_ntz(*map(F.col, _TIMESTAMP_COLUMNS))
        )
        .withColumnsRenamed({"user_no": "customer_id", "errors": "error_flag"})
        .drop(*_TIMESTAMP_COLUMNS)
    )


def merchant_lines(raw_transactions: DataFrame) -> DataFrame:
    """Deduplicate the raw merchant columns, then parse them as ``type_lines`` does.

    Each row keeps the ``row_no`` of its first occurrence. The result is a much smaller substitute
    for the full lines when only merchants are needed.
    """
    distinct_merchants = raw_transactions.groupBy(*_MERCHANT_KEY).agg(
        F.min("row_no").alias("row_no")
    )
    return normalize_columns(distinct_merchants, _MERCHANT_PARSERS)


def build_categories(df: DataFrame, known_categories: DataFrame) -> DataFrame:
    """Return the distinct ``mcc`` codes of lines or merchants, with their descriptions."""
    default_description = concat(lit("MCC "), F.col("mcc").cast("string"))
    return (
        df.select("mcc")
        .distinct()
        .join(known_categories, "mcc", "left")
        .select(
            "mcc",
            coalesce("category_description", default_description).alias(
                "category_description"
            ),
        )
    )


def number_merchants(lines: DataFrame) -> DataFrame:
    """Assign a ``merchant_id`` per (name, city, state, zip, mcc), in order of first appearance."""
    return _assign_ids_by_first_line(lines, _MERCHANT_KEY, "merchant_id")


def unnamed_merchants(merchant_ids: DataFrame) -> DataFrame:
    """Return the ids of merchants with an empty name, which get a default in the merchant table."""
    return merchant_ids.filter(F.col("merchant_name") == "").select("merchant_id")


def get_known_merchant_ids(merchants: DataFrame, unnamed_ids: DataFrame) -> DataFrame:
    """Rebuild ``number_merchants`` output from stored merchants, keeping the lowest id per key."""
    flagged = flag_existing_keys(
        merchants, unnamed_ids, "merchant_id", "is_unnamed", "merchant_id"
    )
    original_name = when(F.col("is_unnamed"), "").otherwise(F.col("merchant_name"))
    merchant_keys = flagged.withColumn("merchant_name", original_name).fillna(
        "", _MERCHANT_LOCATION_COLUMNS
    )
    return merchant_keys.groupBy(*_MERCHANT_KEY).agg(
        F.min("merchant_id").alias("merchant_id")
    )


def assign_new_merchant_ids(
    lines: DataFrame, known_ids: DataFrame, first_id: int
) -> DataFrame:
    """Assign ids like ``number_merchants`` to merchants missing from ``get_known_merchant_ids``."""
    first_occurrences = lines.groupBy(*_MERCHANT_KEY).agg(
        F.min("row_no").alias("row_no")
    )
    new_merchants = first_occurrences.join(known_ids, list(_MERCHANT_KEY), "left_anti")
    return add_global_row_number(
        new_merchants, ["row_no"], "merchant_id", first_id
    ).drop("row_no")


def build_merchants(merchant_ids: DataFrame) -> DataFrame:
    """Build the merchant table from the output of ``number_merchants``.

    Defaults are filled in after id assignment so that distinct merchants keep distinct ids.
    """
    return merchant_ids.select(
        "merchant_id",
        _text_or_default("merchant_name", UNKNOWN_MERCHANT),
        *(cells.text(F.col(name)).alias(name) for name in _MERCHANT_LOCATION_COLUMNS),
        "mcc",
    )


def build_placeholder_cards(lines: DataFrame) -> DataFrame:
    """Build a placeholder card per (customer, card index) for loads without a cards file."""
    card_ids = _assign_ids_by_first_line(
        lines.dropna(subset=_CARD_KEY), _CARD_KEY, "card_id"
    )
    defaults = {
        "card_brand": DEFAULT_CARD_BRAND,
        "card_type": DEFAULT_CARD_TYPE,
        "card_number_masked": MASK * 2,
        "has_chip": False,
        "credit_limit": 0,
    }
    return conform_to_schema(
        card_ids.withColumns({name: lit(value) for name, value in defaults.items()}),
        schema.CARDS,
    )


def build_placeholder_customers(cards: DataFrame) -> DataFrame:
    """Build an id-only customer row per card owner for loads without a users file."""
    return conform_to_schema(
        cards.select("customer_id").dropna().distinct(), schema.CARDHOLDERS
    )


def validate_lines(lines: DataFrame, cards: DataFrame) -> DataFrame:
    """Add each line's ``card_id`` and rejection ``reason``, which is null for valid lines.

    If several cards share a (customer, card index) key, the last one in the cards file is used.
    """
    card_ids = cards.groupBy(*_CARD_KEY).agg(F.max("card_id").alias("card_id"))
    reason = (
        when(F.col("card_id").isNull(), "unknown_card")
        .when(F.col("txn_timestamp").isNull(), "bad_time")
        .when(F.col("amount").isNull(), "bad_amount")
        .when(F.col("amount") == 0, "zero_amount")
        .when(F.col("is_fraud").isNull(), "bad_label")
    )
    return lookup(
        lines, materialize_if_large(card_ids), _CARD_KEY, "left", "row_no"
    ).withColumn("reason", reason)


def build_transactions(
    lines: DataFrame, cards: DataFrame, merchant_ids: DataFrame
) -> DataFrame:
    """Build the transaction table. Ids are 1-based line numbers, so rejected lines leave gaps.

    ``merchant_ids`` must contain the merchant of every line.
    """
    return (
        validate_lines(
            _with_merchant_id(lines, merchant_ids).drop(*_MERCHANT_KEY), cards
        )
        .filter(F.col("reason").isNull())
        .withColumn("transaction_id", F.col("row_no") + 1)
        .select(*schema.TRANSACTIONS.columns)
    )


def rejected_transactions(raw_transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the lines that fail validation, with their rejection reason and raw values."""
    raw_values = struct("user_no", "card_index", "amount", "is_fraud")
    lines = validate_lines(
        type_lines(raw_transactions.withColumn("written", raw_values)), cards
    )
    return lines.filter(F.col("reason").isNotNull()).select(
        "row_no", "reason", "written.*"
    )


def preview_load(
    lines: DataFrame,
    cards: DataFrame,
    customers: DataFrame,
    distinct_merchants: DataFrame | None = None,
) -> DataFrame:
    """Return one row with the row count of each table a load would build, and the rejected count.

    Pass ``merchant_lines`` as ``distinct_merchants`` when it is cheaper than scanning ``lines``.
    """
    is_valid = F.col("reason").isNull()
    merchants = (
        (lines if distinct_merchants is None else distinct_merchants)
        .select(*_MERCHANT_KEY)
        .distinct()
    )
    dimension_counts = struct(
        count_distinct("mcc").alias("categories"), count("*").alias("merchants")
    )
    return (
        validate_lines(lines, cards)
        .agg(
            count_if(is_valid).alias("transactions"),
            count_if(is_valid & F.col("is_fraud")).alias("alerts"),
            count("reason").alias("rejected"),
        )
        .withColumn("built", merchants.agg(dimension_counts).scalar())
        .select(
            "built.categories",
            customers.agg(count("*")).scalar().alias("customers"),
            cards.agg(count("*")).scalar().alias("cards"),
            "built.merchants",
            "transactions",
            "alerts",
            "rejected",
            coalesce_zero(try_divide("alerts", "transactions")).alias("fraud_share"),
        )
    )


def _with_merchant_id(lines: DataFrame, merchant_ids: DataFrame) -> DataFrame:
    """Look up each line's ``merchant_id``.

    If the merchants are too large to broadcast, join on a hash of the key to avoid shuffling
    strings. Fall back to the full key if any hashes collide.
    """
    if not fits_broadcast(merchant_ids):
        hash_key = xxhash64(*_MERCHANT_KEY).alias("merchant_hash")
        ids_by_hash = materialize(merchant_ids.select(hash_key, "merchant_id"))
        if ids_by_hash.groupBy("merchant_hash").count().filter("count > 1").isEmpty():
            joined = lookup(
                lines.select("*", hash_key),
                ids_by_hash,
                "merchant_hash",
                "left",
                "row_no",
            )
            return joined.drop("merchant_hash")
    return lookup(lines, merchant_ids, _MERCHANT_KEY, "left", "row_no")


def _text_or_default(name: str, default: str) -> Column:
    return coalesce(cells.text(F.col(name)), lit(default)).alias(name)


def _assign_ids_by_first_line(
    lines: DataFrame, key_cols: tuple[str, ...], id_col: str
) -> DataFrame:
    first_occurrences = lines.groupBy(*key_cols).agg(
        F.min("row_no").alias("first_line")
    )
    return add_global_row_number(first_occurrences, ["first_line"], id_col).drop(
        "first_line"
    )
