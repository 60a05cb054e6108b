"""The monthly fraud summary and the reports derived from it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, bool_or, col, desc, lag, lit

from cardrisk.functions.clock import timestamp_ntz_literal, month_start
from cardrisk.functions.exact import percent
from cardrisk.operators.joins import join_and_sum, union_all
from cardrisk.operators.measures import one_if_fraud
from cardrisk.operators.ordering import rank_top_n
from cardrisk.schema import TOTAL_TYPE, TableSchema

# The summary is small, but each month gets its own file, so use several tasks to write in parallel.
_MERGE_TASKS = 8

MONTHLY_SUMMARY = TableSchema(
    "monthly_fraud_summary",
    {
        "month": "date",
        "merchant_state": "string",
        "txn_count": "bigint",
        "total_amount": TOTAL_TYPE,
        "fraud_count": "bigint",
        "fraud_pct": "decimal(5,2)",
    },
)


def monthly_fraud_summary(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute count, net amount, fraud count and fraud rate per calendar month and merchant state.

    Transactions at unknown merchants are excluded. A null state forms its own group.
    """
    totals = join_and_sum(
        transactions.withColumn("month", month_start("txn_timestamp")),
        {"merchant_id": merchants},
        ["month", "merchant_state"],
        txn_count=lit(1),
        total_amount=col("amount"),
        fraud_count=one_if_fraud(),
    )
    return _with_fraud_rate(totals)


def merge_into_summary(summary: DataFrame, increment: DataFrame) -> DataFrame:
    """Add an incremental summary to ``summary`` and return all rows of the affected months."""
    return (
        union_all([summary, increment.withColumn("is_change", lit(True))])
        .repartition(_MERGE_TASKS, "month")
        .withColumn(
            "is_touched", bool_or("is_change").over(Window.partitionBy("month"))
        )
        .filter("is_touched")
        .transform(_roll_up, "month", "merchant_state")
    )


def monthly_trend(summary: DataFrame) -> DataFrame:
    """Roll the summary up by month, recomputing the rate from counts rather than state rates."""
    return _roll_up(summary, "month")


def fraud_rate_change(summary: DataFrame) -> DataFrame:
    """Compute the change in each state's rounded rate since its previous month with transactions."""
    previous_rate = lag("fraud_pct").over(
        Window.partitionBy("merchant_state").orderBy("month")
    )
    return summary.select(
        "month",
        "merchant_state",
        "txn_count",
        "fraud_pct",
        (col("fraud_pct") - previous_rate)
        .cast("decimal(5,2)")
        .alias("fraud_pct_change"),
    ).orderBy(asc_nulls_last("merchant_state"), "month")


def get_latest_summary(summary: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` groups by latest month, then transaction count, ranked in ``line_no``."""
    sort_order = [desc("month"), desc("txn_count"), asc_nulls_last("merchant_state")]
    return rank_top_n(summary, sort_order, n, "line_no")


def sort_by_month_and_state(summary: DataFrame) -> DataFrame:
    """Sort by month, then by state with nulls last."""
    return summary.orderBy("month", asc_nulls_last("merchant_state"))


def monthly_state_report(
    transactions: DataFrame, merchants: DataFrame, since: datetime
) -> DataFrame:
    """Report volume and fraud per month and state from ``since``. The first month may be partial."""
    recent_df = transactions.filter(
        col("txn_timestamp") >= timestamp_ntz_literal(since)
    )
    return sort_by_month_and_state(
        monthly_fraud_summary(recent_df, merchants).drop("fraud_pct")
    )


def _roll_up(summary: DataFrame, *by: str) -> DataFrame:
    sums = (
        F.sum(name).alias(name) for name in ("txn_count", "total_amount", "fraud_count")
    )
    return _with_fraud_rate(summary.groupBy(*by).agg(*sums))


def _with_fraud_rate(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "total_amount": col("total_amount").cast(TOTAL_TYPE),
            "fraud_pct": percent(col("fraud_count"), col("txn_count")),
        }
    )
