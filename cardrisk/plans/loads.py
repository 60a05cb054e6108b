"""End-to-end loads into a new store, each returning a view of the resulting tables.

The raw tables are first exported, unchanged, to the source CSV files they represent.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, desc, lit

from cardrisk import schema
from cardrisk.functions.exact import coalesce_zero
from cardrisk.jobs.load import (
    LoadResult,
    ParsedDelivery,
    load_parsed,
    load_tables,
    parse_delivery,
)
from cardrisk.jobs.months import read_recent_period
from cardrisk.operators.investigation import enriched_transactions, recent_fraud
from cardrisk.operators.joins import flag_existing_keys, join_and_sum, union_all
from cardrisk.operators.ordering import add_global_row_number
from cardrisk.operators.sampling import SamplingConfig
from cardrisk.operators.summary import monthly_state_report
from cardrisk.plans.trial import create_scratch_store
from cardrisk.schema import RAW_CARDS, RAW_TRANSACTIONS, RAW_USERS, TableSchema
from cardrisk.sources.delivery import as_delivery
from cardrisk.sources.scratch import scratch_scope
from cardrisk.sources.store import Snapshot
from cardrisk.sources.tables import read_table


def load_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three CSV files and return transactions with their customer, category and alert."""
    result = _load(spark, data_dir, [RAW_USERS, RAW_CARDS, RAW_TRANSACTIONS])
    tables = result.built
    return enriched_transactions(
        tables.transactions,
        tables.cards,
        tables.cardholders,
        tables.merchants,
        tables.categories,
        tables.alerts,
    ).select(
        *(
            "transaction_id",
            "card_id",
            "merchant_id",
            "txn_timestamp",
            "amount",
            "is_fraud",
        ),
        *("customer_id", "customer_state", "category_description", "alert_id"),
        lit(result.published).alias("published"),
    )


def load_transactions_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the transactions file and return the placeholder cards with their activity."""
    result = _load(spark, data_dir, [RAW_TRANSACTIONS])
    activity = (
        result.built.transactions.join(result.built.alerts, "transaction_id", "left")
        .groupBy("card_id")
        .agg(count("*").alias("txn_count"), count("alert_id").alias("alert_count"))
    )
    return (
        result.built.cards.join(activity, "card_id", "left")
        .fillna(0, ["txn_count", "alert_count"])
        .withColumn("published", lit(result.published))
    )


def load_without_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load without a users file and return the placeholder customers with their activity."""
    result = _load(spark, data_dir, [RAW_CARDS, RAW_TRANSACTIONS])
    tables = result.built
    card_counts = tables.cards.groupBy("customer_id").agg(
        count("*").alias("card_count")
    )
    activity = join_and_sum(
        tables.transactions,
        {"card_id": tables.cards},
        ["customer_id"],
        txn_count=lit(1),
        total_amount=col("amount"),
    )
    return (
        tables.cardholders.join(card_counts, "customer_id")
        .join(activity, "customer_id", "left")
        .select(
            *("customer_id", "state", "yearly_income", "card_count"),
            coalesce_zero("txn_count").alias("txn_count"),
            coalesce_zero("total_amount").cast(schema.TOTAL_TYPE).alias("total_amount"),
            lit(result.published).alias("published"),
        )
    )


def load_sampled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a reproducible random sample of transactions and flag whether each row was accepted."""
    parsed = _parse(
        spark, data_dir, [RAW_USERS, RAW_CARDS, RAW_TRANSACTIONS], SamplingConfig()
    )
    categories = read_table(spark, data_dir, schema.CATEGORIES)
    result = load_parsed(create_scratch_store(spark), parsed, categories, reset=True)
    sampled_df = parsed.lines.selectExpr(
        "row_no + 1 AS transaction_id", "source_row_no", "amount"
    )
    return flag_existing_keys(
        sampled_df, result.built.transactions, "transaction_id", "accepted"
    ).selectExpr("source_row_no AS row_no", "transaction_id", "amount", "accepted")


def load_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load five typed tables into an empty store and count input, invalid and stored rows."""
    store = create_scratch_store(spark)
    source = Snapshot.open(spark, data_dir)
    result = load_tables(
        store, {table: source.read(table) for table in schema.LOADED_TABLES}
    )
    target = store.snapshot()
    fraud_df = source.transactions.filter("is_fraud")
    return union_all(
        (fraud_df if table is schema.ALERTS else source.read(table))
        .agg(lit(table.name).alias("table_name"), count("*").alias("rows_offered"))
        .withColumn(
            "rows_breaking", lit(result.breaking_rows.get(table.name, 0)).cast("bigint")
        )
        .withColumn("rows_stored", target.read(table).agg(count("*")).scalar())
        for table in schema.STORED_TABLES
    )


def load_and_report_since(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2025, 7, 15, 12)
) -> DataFrame:
    """Load the CSV files by month and return monthly and fraud reports from ``since`` onward."""
    result = _load(spark, data_dir, [RAW_USERS, RAW_CARDS, RAW_TRANSACTIONS])
    tables = result.built
    _, recent_df = read_recent_period(tables, since)
    monthly_df = monthly_state_report(recent_df, tables.merchants, since)
    fraud_df = recent_fraud(recent_df, tables.cards, tables.merchants, since)
    reports = {
        "monthly": add_global_row_number(
            monthly_df, ["month", asc_nulls_last("merchant_state")], "line_no"
        ),
        "fraud": add_global_row_number(
            fraud_df, [desc("txn_timestamp"), "transaction_id"], "line_no"
        ),
    }
    combined_df = union_all(
        df.withColumn("report", lit(name)) for name, df in reports.items()
    )
    columns = dict.fromkeys(
        ["report", "line_no", *monthly_df.columns, *fraud_df.columns]
    )
    return combined_df.select(*columns, lit(result.published).alias("published"))


def _load(spark: SparkSession, data_dir: str, files: list[TableSchema]) -> LoadResult:
    store = create_scratch_store(spark)
    categories = read_table(spark, data_dir, schema.CATEGORIES)
    with scratch_scope(spark):
        return load_parsed(
            store, _parse(spark, data_dir, files), categories, reset=True
        )


def _parse(
    spark: SparkSession,
    data_dir: str,
    files: list[TableSchema],
    sampling: SamplingConfig | None = None,
) -> ParsedDelivery:
    with as_delivery(
        {table: read_table(spark, data_dir, table) for table in files}
    ) as delivery:
        return parse_delivery(spark, delivery, sampling)
