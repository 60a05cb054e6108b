"""Tests for compact, lossless shuffling and storage of large deliveries. All data is synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from cardrisk.operators import ingest
from cardrisk.schema import CARDS, RAW_TRANSACTIONS
from cardrisk.sources.delivery import as_delivery
from cardrisk.sources.parcels import repartition_packed
from tests.support import collect_multiset, make_df, collect_sorted, get_physical_plan


def test_repartition_packed_matches_repartition_by_id(spark):
    cell_expr = "element_at(array('', NULL, 'é\\n', ' x '), int(id % 4) + 1) AS cell"
    df = spark.range(300).selectExpr("id", cell_expr)
    partition_id = expr("int(id % 5)")
    actual_df = repartition_packed(df, 7, partition_id)
    expected_df = df.repartitionById(7, partition_id)
    assert collect_multiset(actual_df, "*", spark_partition_id()) == collect_multiset(
        expected_df, "*", spark_partition_id()
    )


def test_delivery_files_are_compact_and_ordered(spark):
    column_exprs = (
        f"string(id) AS {name}" for name in RAW_TRANSACTIONS.columns if name != "row_no"
    )
    raw_df = spark.range(20_999, -1, -1).selectExpr("id AS row_no", *column_exprs)
    with as_delivery({RAW_TRANSACTIONS: raw_df}) as delivery:
        part_files = Path(delivery.transactions.removeprefix("file:")).glob("part-*")
        assert sum(path.stat().st_size for path in part_files) < 400_000
        actual_df = delivery.read_transactions(spark)
    assert collect_sorted(actual_df, "row_no", "zip") == [
        (n, str(n)) for n in range(21_000)
    ]


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_large_merchant_join_uses_hashed_key_unless_hashes_collide(
    spark, as_if_large, monkeypatch, hashes_collide
):
    typed_df = spark.range(6).selectExpr(
        *(
            "id row_no",
            "string(id % 3) merchant_name",
            "'' merchant_city",
            "'' merchant_state",
        ),
        *(
            "'' zip",
            "1L mcc",
            "1L customer_id",
            "0 card_index",
            "localtimestamp() txn_timestamp",
        ),
        *("1 amount", "'' use_chip", "false is_fraud", "false error_flag"),
    )
    if hashes_collide:
        monkeypatch.setattr(F, "xxhash64", lambda *cols: F.hash(*cols) * 0)
    cards_df = make_df(spark, CARDS, {})
    transactions_df = ingest.build_transactions(
        typed_df, cards_df, ingest.number_merchants(typed_df)
    )
    assert collect_sorted(transactions_df, "transaction_id", "merchant_id") == [
        (n + 1, n % 3 + 1) for n in range(6)
    ]
    assert (
        "Join [merchant_name" in get_physical_plan(transactions_df)
    ) == hashes_collide
