"""Per-transaction measures for reports. All are additive, so they can be pre-aggregated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def is_purchase() -> Column:
    return col("amount") > 0


def is_refund() -> Column:
    return col("amount") < 0


def one_if(condition: Column) -> Column:
    return condition.cast("int")


def amount_if(condition: Column) -> Column:
    """Return the amount if ``condition`` holds, else null. Groups with no match sum to null."""
    return when(condition, col("amount"))


def one_if_fraud() -> Column:
    return one_if(col("is_fraud"))


def amount_if_fraud() -> Column:
    return amount_if(col("is_fraud"))
