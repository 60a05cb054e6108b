"""Individual ingestion steps, run on the raw tables that represent the source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.functions import cells
from cardrisk.operators import ingest, sampling
from cardrisk.schema import CATEGORIES, RAW_CARDS, RAW_TRANSACTIONS, RAW_USERS
from cardrisk.sources.tables import read_table


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric and boolean transaction columns. Unparseable values become null."""
    parsers = {
        "user_no": ingest.parse_bigint,
        **dict.fromkeys(
            ("card_index", "txn_year", "txn_month", "txn_day"), cells.integer
        ),
        "mcc": cells.number,
        "amount": cells.money,
        "is_fraud": cells.yes_no,
        "errors": cells.has_content,
    }
    raw_df = read_table(spark, data_dir, RAW_TRANSACTIONS)
    return ingest.normalize_columns(raw_df.select("row_no", *parsers), parsers)


def sample_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 200,000 rows of the transactions file."""
    return sampling.sample_head(read_table(spark, data_dir, RAW_TRANSACTIONS))


def ingest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer table from the users file."""
    return ingest.ingest_customers(read_table(spark, data_dir, RAW_USERS))


def ingest_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the card table from the cards file, masking the card numbers."""
    return ingest.ingest_cards(read_table(spark, data_dir, RAW_CARDS))


def build_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchant categories that occur in the transactions file."""
    parsed_df = ingest.type_lines(read_table(spark, data_dir, RAW_TRANSACTIONS))
    return ingest.build_categories(parsed_df, read_table(spark, data_dir, CATEGORIES))


def build_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract merchants from the transactions file, assigning IDs in order of first appearance."""
    raw_df = read_table(spark, data_dir, RAW_TRANSACTIONS)
    return ingest.build_merchants(
        ingest.number_merchants(ingest.merchant_lines(raw_df))
    )


def build_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid transaction rows, parsed and with card and merchant IDs resolved."""
    raw_df = read_table(spark, data_dir, RAW_TRANSACTIONS)
    merchant_ids = ingest.number_merchants(ingest.merchant_lines(raw_df))
    cards = ingest_cards(spark, data_dir)
    return ingest.build_transactions(ingest.type_lines(raw_df), cards, merchant_ids)


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that a load rejects, each with its rejection reason."""
    raw_df = read_table(spark, data_dir, RAW_TRANSACTIONS)
    return ingest.rejected_transactions(raw_df, ingest_cards(spark, data_dir))


def load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a load would write and reject, without modifying any store."""
    raw_df = read_table(spark, data_dir, RAW_TRANSACTIONS)
    cards = ingest_cards(spark, data_dir)
    customers = ingest_customers(spark, data_dir)
    return ingest.preview_load(
        ingest.type_lines(raw_df), cards, customers, ingest.merchant_lines(raw_df)
    )
