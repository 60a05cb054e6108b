"""Tests that repairing a large table avoids the sort required by a partitioned write."""

from pyspark.sql import DataFrameWriter

from cardrisk.jobs.audit import quarantine_and_repair, get_quarantine_table
from cardrisk.schema import TRANSACTIONS
from tests.support import collect_sorted, make_store


def test_large_table_repair_uses_unpartitioned_writes(
    spark, as_if_large, tmp_path, monkeypatch
):
    store = make_store(spark, tmp_path, [{}, {"amount": 0}, {"card_id": 9}, {}])
    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    with store.commit() as draft:
        quarantine_and_repair(draft)
    repaired = store.snapshot()
    assert collect_sorted(repaired.transactions, "transaction_id") == [1, 4]
    quarantined_df = repaired.read(get_quarantine_table(TRANSACTIONS))
    assert collect_sorted(quarantined_df, "transaction_id", "reason") == [
        (2, "rule"),
        (3, "parent"),
    ]
