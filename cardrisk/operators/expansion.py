"""Scale up the transaction table with time-shifted copies for load testing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, make_dt_interval, sequence

from cardrisk.errors import MissingInputError
from cardrisk.operators.ordering import add_global_row_number

_DAYS_PER_YEAR = 365
_MINUTES_PER_DAY = 1440


def generate_shifted_copies(transactions: DataFrame, target_count: int) -> DataFrame:
    """Generate the rows needed to reach exactly ``target_count``; empty if already reached.

    Source rows are cycled in id order. Copy ``k`` gets the maximum id plus ``k``, and its
    timestamp is shifted forward by ``k mod 365`` days and ``k mod 1440`` minutes.
    """
    row_count, max_id = transactions.agg(count("*"), F.max("transaction_id")).first()
    if not row_count:
        raise MissingInputError("there are no transactions to copy")
    num_copies = target_count - row_count
    if num_copies <= 0:
        return transactions.limit(0)
    k = col("k")
    time_shift = make_dt_interval(
        days=(k % _DAYS_PER_YEAR).cast("int"), mins=(k % _MINUTES_PER_DAY).cast("int")
    )
    return (
        add_global_row_number(transactions, ["transaction_id"], "first_k")
        .filter(col("first_k") <= num_copies)
        .withColumn("k", explode(sequence("first_k", lit(num_copies), lit(row_count))))
        .withColumns(
            {
                "transaction_id": k + max_id,
                "txn_timestamp": col("txn_timestamp") + time_shift,
            }
        )
        .select(*transactions.columns)
    )
