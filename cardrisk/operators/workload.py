"""Alert review metrics: outcomes, turnaround times and backlog size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    greatest,
    lead,
    posexplode,
    sequence,
    to_date,
    when,
)

from cardrisk.functions.clock import MICROS_PER_HOUR, micros_between, month_start
from cardrisk.functions.exact import mean_amount, rounded_ratio
from cardrisk.operators.alerts import prefilter_alerted_transactions, is_open
from cardrisk.operators.joins import lookup, materialize_if_large
from cardrisk.operators.ordering import add_group_row_number
from cardrisk.schema import CONFIRMED, DECISIONS, DISMISSED


def alert_workflow_report(alerts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Report alert count, amount statistics and mean hours to review per alert status."""
    total_wait_micros = F.sum(_wait_micros().cast("decimal(19,0)"))
    denominator = count("reviewed_at").cast("decimal(19,0)") * MICROS_PER_HOUR
    mean_hours = rounded_ratio(total_wait_micros, denominator, 2).cast("decimal(12,2)")
    txn_details = transactions.select(
        "transaction_id", "amount", "is_fraud", "error_flag"
    )
    return (
        lookup(
            alerts,
            prefilter_alerted_transactions(txn_details, alerts),
            "transaction_id",
            row_id="alert_id",
        )
        .groupBy("alert_status")
        .agg(
            count("*").alias("alert_count"),
            mean_amount(F.sum("amount"), count("*")).alias("avg_fraud_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            mean_hours.alias("avg_hours_to_review"),
            count_if("error_flag").alias("alerts_with_errors"),
        )
        .orderBy(desc("alert_count"), "alert_status")
    )


def analyst_turnaround(alerts: DataFrame) -> DataFrame:
    """Report decisions per analyst and month, with the exact median, p90 and maximum wait.

    Percentiles use the nearest-rank method, so no task has to hold all of a busy analyst's waits.
    """
    group_keys = ["reviewed_by", "month"]
    status = col("alert_status")
    reviews = (
        alerts.filter(status.isin(*DECISIONS))
        .dropna(subset=["reviewed_by", "reviewed_at"])
        .withColumns({"month": month_start("reviewed_at"), "wait": _wait_micros()})
        .select(*group_keys, "alert_id", "alert_status", "wait")
    )
    group_sizes = materialize_if_large(
        reviews.groupBy(*group_keys).agg(count("*").alias("size"))
    )
    reviews_with_size = lookup(reviews, group_sizes, group_keys, row_id="alert_id")
    wait_hours = col("wait") / MICROS_PER_HOUR

    def hours_at_decile(decile: int) -> Column:
        return F.min(when(col("place") * 10 >= col("size") * decile, wait_hours))

    return (
        add_group_row_number(
            reviews_with_size, group_keys, ["wait", "alert_id"], "place"
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("reviews"),
            count_if(status == CONFIRMED).alias("confirmed"),
            count_if(status == DISMISSED).alias("dismissed"),
            hours_at_decile(5).alias("median_hours"),
            hours_at_decile(9).alias("p90_hours"),
            F.max(wait_hours).alias("max_hours"),
        )
    )


def alert_backlog_daily(alerts: DataFrame) -> DataFrame:
    """Count alerts opened, closed and still open on each date, including dates with no activity.

    A closed alert whose ``reviewed_at`` is null or before ``created_at`` closes on the day it opens.
    """
    opened_date = to_date("created_at")
    closed_date = when(~is_open(), to_date(greatest("created_at", "reviewed_at")))
    active_days = (
        alerts.select(
            posexplode(array(opened_date, closed_date)).alias("is_closing", "day")
        )
        .filter(col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.sum(1 - col("is_closing")).alias("opened"),
            F.sum("is_closing").alias("closed"),
        )
    )
    # An unpartitioned window is safe here: there is one row per date, regardless of alert volume.
    date_window = Window.orderBy("day")
    gap_end_date = coalesce(date_sub(lead("day").over(date_window), 1), "day")
    backlog = F.sum(col("opened") - col("closed")).over(date_window)
    is_active = col("queue_date") == col("day")
    return (
        active_days.withColumns({"until": gap_end_date, "backlog": backlog})
        .withColumn("queue_date", explode(sequence("day", "until")))
        .select(
            "queue_date",
            when(is_active, col("opened")).otherwise(0).alias("opened"),
            when(is_active, col("closed")).otherwise(0).alias("closed"),
            "backlog",
        )
    )


def _wait_micros() -> Column:
    return micros_between(col("created_at"), col("reviewed_at"))
