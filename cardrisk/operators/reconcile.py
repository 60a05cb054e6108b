"""Reconcile alerts and summaries against their source transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, grouping

from cardrisk.functions.clock import month_start
from cardrisk.functions.exact import sum_totals, sum_amounts_or_zero, coalesce_zero
from cardrisk.operators.joins import flag_existing_keys, materialize_if_large, union_all
from cardrisk.schema import TOTAL_TYPE
from cardrisk.sources.scratch import materialize


def reconcile_alerts(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return one row counting each type of mismatch between alerts and fraud transactions."""
    is_fraud = col("is_fraud")
    alert_count = col("named")
    alerts_per_transaction = alerts.groupBy("transaction_id").agg(
        F.count("*").alias("named")
    )
    mismatches = {
        "fraud_without_alert": count_if(is_fraud & alert_count.isNull()),
        "fraud_with_several": count_if(is_fraud & (alert_count > 1)),
        "legit_with_alert": count_if(~is_fraud & alert_count.isNotNull()),
    }
    return (
        transactions.join(alerts_per_transaction, "transaction_id", "left")
        .agg(
            count_if(is_fraud).alias("fraud_txns"),
            coalesce_zero(F.sum(alert_count)).alias("placed"),
            *(count.alias(name) for name, count in mismatches.items()),
        )
        .withColumn("alerts", alerts.agg(F.count("*")).scalar())
        .withColumn("alerts_without_txn", col("alerts") - col("placed"))
        .select(
            "fraud_txns",
            "alerts",
            *mismatches,
            "alerts_without_txn",
            (col("fraud_txns") == col("alerts")).alias("counts_match"),
            (greatest(*mismatches, "alerts_without_txn") == 0).alias("passed"),
        )
    )


def reconcile_summary(transactions: DataFrame, summary: DataFrame) -> DataFrame:
    """Compare monthly transaction totals with the summary and flag whether each month matches."""
    base_totals = transactions.groupBy(month_start("txn_timestamp").alias("month")).agg(
        *_base_aggregates()
    )
    return _compare_with_summary(base_totals, summary)


def validate(
    transactions: DataFrame,
    alerts: DataFrame,
    cards: DataFrame,
    merchants: DataFrame,
    summary: DataFrame,
) -> DataFrame:
    """Run the validation suite, returning each check's violation count and pass/fail status.

    Transactions are aggregated by month, by card and by merchant in a single pass. They are scanned
    for orphans only if a referenced card or merchant is missing.
    """
    alert_checks = reconcile_alerts(transactions, alerts).selectExpr(
        "abs(alerts - fraud_txns) AS alert_count",
        "legit_with_alert AS no_legitimate_alert",
        "fraud_without_alert + fraud_with_several AS one_alert_per_fraud",
    )
    keys = ["month", "card_id", "merchant_id"]
    subtotals = materialize(
        transactions.withColumn("month", month_start("txn_timestamp"))
        .groupingSets([[key] for key in keys], *keys)
        .agg(
            *_base_aggregates(),
            *((grouping(key) == 0).alias(f"by_{key}") for key in keys),
        )
    )
    summary_check = _compare_with_summary(subtotals.filter("by_month"), summary).agg(
        count_if(~col("matches")).alias("summary_reconciles")
    )
    missing_ids = {
        key: materialize_if_large(
            subtotals.filter(f"by_{key}").select(key).join(parent_df, key, "left_anti")
        )
        for key, parent_df in (("card_id", cards), ("merchant_id", merchants))
    }
    orphan_candidates = transactions
    if all(ids.isEmpty() for ids in missing_ids.values()):
        orphan_candidates = transactions.limit(0)
    for key, ids in missing_ids.items():
        orphan_candidates = flag_existing_keys(
            orphan_candidates, ids, key, f"lacks_{key}"
        )
    is_orphan = expr(
        " OR ".join(f"lacks_{key} OR {key} IS NULL" for key in missing_ids)
    )
    orphan_check = orphan_candidates.agg(count_if(is_orphan).alias("no_orphans"))
    return union_all(
        checks.unpivot([], checks.columns, "check_name", "violations")
        for checks in (alert_checks, summary_check, orphan_check)
    ).withColumn("passed", col("violations") == 0)


def _base_aggregates() -> list[Column]:
    return [
        F.count("*").alias("base_txns"),
        sum_amounts_or_zero("amount").alias("base_amount"),
        count_if("is_fraud").alias("base_fraud"),
    ]


def _compare_with_summary(base_totals: DataFrame, summary: DataFrame) -> DataFrame:
    summary_totals = summary.groupBy("month").agg(
        F.sum("txn_count").alias("summary_txns"),
        sum_totals("total_amount").alias("summary_amount"),
        F.sum("fraud_count").alias("summary_fraud"),
    )
    metric_types = {"txns": "bigint", "amount": TOTAL_TYPE, "fraud": "bigint"}
    metric_columns = (
        coalesce_zero(f"{side}_{metric}").cast(sql_type).alias(f"{side}_{metric}")
        for side in ("base", "summary")
        for metric, sql_type in metric_types.items()
    )
    matches = expr(
        " AND ".join(f"base_{metric} = summary_{metric}" for metric in metric_types)
    )
    joined_df = base_totals.join(summary_totals, "month", "full")
    return joined_df.select("month", *metric_columns).withColumn("matches", matches)
