"""Tests for monthly partitioning, retention, compaction and sharding."""

import re
import shutil
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import desc, regexp_extract

from cardrisk.errors import MissingInputError, InputRejectedError
from cardrisk.jobs import live_views, months, sharding
from cardrisk.jobs.alerts import COMMAND_LOG, apply_reviews
from cardrisk.jobs.append import (
    REJECTED_TRANSACTIONS,
    USED_TRANSACTION_IDS,
    append_transactions,
)
from cardrisk.jobs.compact import compact
from cardrisk.operators.investigation import merchant_history
from cardrisk.plans import layout, layout_sql, reports
from cardrisk.plans.trial import create_scratch_store
from cardrisk.schema import ALERTS, CARDS, COMMANDS, FEED, TRANSACTIONS
from cardrisk.sources.store import Draft, Snapshot, Store
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    make_df,
    collect_sorted,
    get_physical_plan,
    settings,
    make_store,
    values,
)


def test_time_range_prunes_month_partitions(spark, awkward_dir):
    store = create_scratch_store(spark, awkward_dir)
    unpartitioned = store.snapshot()
    for _ in range(2):
        with store.commit() as draft:
            months.repartition_by_month(draft)
    assert collect_multiset(store.snapshot().transactions) == collect_multiset(
        unpartitioned.transactions
    )

    time_range = datetime(2025, 6, 30, 23, 35), datetime(2025, 8, 1)
    filtered_df = months.transactions_between(store.snapshot(), *time_range)
    partitions_read = {Path(name).parent.name for name in filtered_df.inputFiles()}
    assert partitions_read == {"txn_month=2025-06-01", "txn_month=2025-07-01"}
    expected = [
        t
        for t in values(unpartitioned.transactions, "txn_timestamp")
        if time_range[0] <= t < time_range[1]
    ]
    assert collect_sorted(filtered_df, "txn_timestamp") == sorted(expected)
    assert collect_multiset(
        months.transactions_between(unpartitioned, *time_range)
    ) == collect_multiset(filtered_df)


def test_reports_prune_partitions_and_use_summary_unless_stale(spark, small_dir):
    store = create_scratch_store(spark, small_dir)
    with store.commit() as draft:
        live_views.refresh_summary(draft)
        months.repartition_by_month(draft)

    def count_partitions_read(plan):
        df = plan(spark, store.root)
        assert collect_multiset(df) == collect_multiset(plan(spark, small_dir))
        return len(
            {Path(name).parent for name in df.inputFiles() if TRANSACTIONS.name in name}
        )

    assert count_partitions_read(reports.monthly_state_report) == 4
    assert count_partitions_read(reports.fraud_rate_change) == 0
    with store.commit() as draft:
        draft.append(
            TRANSACTIONS, make_df(spark, TRANSACTIONS, {"txn_timestamp": datetime.max})
        )
    assert date(9999, 12, 1) in values(
        reports.monthly_trend(spark, store.root), "month"
    )


def test_retention_recovers_from_crash_between_commits(spark, tmp_path, monkeypatch):
    timestamps = [
        datetime(2024, 1, 31, 23, 59),
        datetime(2024, 2, 1),
        datetime(2025, 1, 1),
    ]
    alerts = [{"transaction_id": 3}, {"transaction_id": 99}, {"transaction_id": 1}]
    live = make_store(
        spark, tmp_path / "live", [{"txn_timestamp": t} for t in timestamps], alerts
    )
    archive = Store(spark, str(tmp_path / "archive"))
    with live.commit() as draft:
        months.repartition_by_month(draft)
    partition_dirs = live.snapshot().folders(TRANSACTIONS)

    original_publish = Draft.publish

    def publish_then_crash(draft):
        original_publish(draft)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Draft, "publish", publish_then_crash)
        months.archive_old_months(live, archive)
    assert (
        live.snapshot().transactions.count(),
        archive.snapshot().transactions.count(),
    ) == (3, 1)
    with live.commit() as draft:
        apply_reviews(draft, make_df(spark, COMMANDS, {"alert_id": 3}, {"alert_id": 1}))

    assert months.archive_old_months(live, archive) == [date(2024, 1, 1)]
    assert months.archive_old_months(live, archive) == []
    assert live.snapshot().folders(TRANSACTIONS) == partition_dirs[1:]
    assert values(archive.snapshot().transactions, "transaction_id") == [1]
    assert values(archive.snapshot().alerts, "alert_id", "alert_status") == [
        (3, "CONFIRMED")
    ]

    with live.commit() as draft:
        append_transactions(
            draft, make_df(spark, FEED, {"transaction_id": 4, "is_fraud": True})
        )
    assert collect_sorted(live.snapshot().alerts, "alert_id", "alert_status") == [
        (1, "CONFIRMED"),
        (2, "OPEN"),
        (4, "OPEN"),
    ]


@pytest.mark.parametrize("frequent", [False, True])
def test_archived_id_is_rejected_as_duplicate(spark, tmp_path, frequent):
    old_row = {
        "transaction_id": 1,
        "txn_timestamp": datetime(2020, 1, 1),
        "is_fraud": True,
    }
    live = make_store(spark, tmp_path / "live", [old_row, {}], [{}])
    archive = create_scratch_store(spark)
    months.archive_old_months(live, archive)
    with live.commit() as draft:
        rejected_df = append_transactions(
            draft, make_df(spark, FEED, old_row), frequent
        )
    assert values(rejected_df, "outcome") == ["duplicate_id"]
    assert (
        months.archive_old_months(live, archive) == []
        and live.snapshot().alerts.isEmpty()
    )
    assert values(archive.snapshot().transactions, "transaction_id") == [1]


def test_history_expands_lookback_only_as_needed(spark):
    rows = [{"txn_timestamp": datetime(2025, month, 1)} for month in range(1, 13)]
    with create_scratch_store(spark).commit() as draft:
        months.append_by_month(draft, make_df(spark, TRANSACTIONS, *rows))
    for n, expected_months in ((1, 1), (3, 4), (20, 12)):
        history_df = months.read_from_latest_months(
            draft, partial(merchant_history, merchant_id=1, n=n), n
        )
        assert values(history_df, "transaction_id") == [*range(12, 0, -1)][:n]
        assert len(history_df.inputFiles()) == expected_months


def test_compaction_aborts_on_row_loss(spark, tmp_path, monkeypatch):
    store = make_store(spark, tmp_path, [{}, {}])
    original_arranged = months._arranged
    monkeypatch.setattr(months, "_arranged", lambda df: original_arranged(df.limit(1)))
    with pytest.raises(
        InputRejectedError, match="card_transactions"
    ), store.commit() as draft:
        compact(draft)
    assert store.version() == 1


def test_compaction_preserves_rows_and_does_not_trigger_rebuild(spark, tmp_path):
    store = make_store(spark, tmp_path)
    for n in (1, 2):
        with store.commit() as draft:
            new_row = {"transaction_id": n, "is_fraud": True}
            append_transactions(
                draft, make_df(spark, FEED, new_row, new_row), frequent=True
            )
            apply_reviews(draft, make_df(spark, COMMANDS, {"command_id": n}))
            live_views.refresh_all(draft)
    before = store.snapshot()
    with store.commit() as draft:
        report = compact(draft)
    assert ("card_transactions", 2, 2, 2, 1) in report
    compacted = store.snapshot()
    for table in (
        TRANSACTIONS,
        ALERTS,
        REJECTED_TRANSACTIONS,
        COMMAND_LOG,
        live_views.ALERT_DETAILS,
    ):
        assert (len(before.folders(table)), len(compacted.folders(table))) == (2, 1)
        assert collect_multiset(compacted.read(table)) == collect_multiset(
            before.read(table)
        )

    with store.commit() as draft:
        retry_df = make_df(spark, FEED, {"transaction_id": 2})
        rejected_df = append_transactions(draft, retry_df, frequent=True)
        assert values(rejected_df, "outcome") == ["duplicate_id"]
        assert live_views.refresh_summary(draft) == []
        live_views.refresh_alert_details(draft)
        for table in (USED_TRANSACTION_IDS, live_views.ALERT_DETAILS):
            assert draft.folders(table) == compacted.folders(table)


parametrize_shard_keys = pytest.mark.parametrize(
    ("plan", "sql"),
    [
        pytest.param(layout.colocate_by_card, layout_sql.CARD_TOTALS, id="card"),
        pytest.param(
            layout.colocate_by_customer, layout_sql.CUSTOMER_TOTALS, id="customer"
        ),
    ],
)


@parametrize_shard_keys
def test_aggregates_balanced_shards_without_shuffle(spark, small_dir, plan, sql):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        totals_df = plan(spark, small_dir)
        assert "Exchange" not in get_physical_plan(totals_df)
    assert_matches_sql(totals_df.drop("shard"), sql, small_dir)


@parametrize_shard_keys
def test_aggregates_skewed_and_empty_shards(
    spark, as_if_large, awkward_dir, empty_dir, plan, sql
):
    totals_df = plan(spark, awkward_dir)
    assert_matches_sql(totals_df.drop("shard"), sql, awkward_dir)
    assert set(values(totals_df, "shard")) == set(range(8))
    assert plan(spark, empty_dir).isEmpty()


def test_card_lookup_reads_single_shard(spark, as_if_large, awkward_dir, tmp_path):
    source = Snapshot.open(spark, awkward_dir)
    shards = sharding.colocate_by_card(source, str(tmp_path), count=5)
    file_bucket_id = regexp_extract("_metadata.file_name", r"_([0-9]+)\.c", 1).cast(
        "int"
    )
    for table in (CARDS, TRANSACTIONS, ALERTS):
        assert collect_multiset(shards.read(table), *table.columns) == collect_multiset(
            source.read(table)
        )
        assert all(values(shards.read(table), file_bucket_id == shards.shard_no()))
    joined_df = shards.read(TRANSACTIONS).join(shards.read(CARDS), "card_id")
    assert "Exchange" not in get_physical_plan(
        joined_df.join(shards.read(ALERTS), "card_id", "left_semi")
    )

    (card_shard,) = set(values(shards.rows_of(TRANSACTIONS, 1), shards.shard_no()))
    assert len(set(values(shards.rows_of(TRANSACTIONS, 1), "_metadata.file_name"))) > 1
    for path in tmp_path.rglob("part-*.parquet"):
        shard_match = re.search(r"_([0-9]+)\.c", path.name)
        if shard_match and int(shard_match[1]) != card_shard:
            # Corrupt the other shards so that reading any of them fails.
            path.write_bytes(bytes(path.stat().st_size))
    assert collect_multiset(shards.rows_of(TRANSACTIONS, 1)) == collect_multiset(
        source.transactions.filter("card_id = 1")
    )

    # Simulate a new Spark application, which starts with an empty catalog.
    for table in spark.catalog.listTables(pattern="cardrisk_shards_*"):
        spark.sql(f"DROP TABLE {table.name}")
    reopened = sharding.ShardedTables(spark.newSession(), str(tmp_path))
    card_txns_df = source.transactions.filter("card_id = 1")
    card_txns_df = card_txns_df.orderBy(desc("txn_timestamp"), "transaction_id")
    expected = [*enumerate(values(card_txns_df, "transaction_id"), 1)]
    for n in (None, 3):
        history_df = reopened.card_dossier(1, n)
        assert (
            collect_sorted(history_df, "recency_rank", "transaction_id") == expected[:n]
        )


def test_sharding_overwrites_existing_shards_but_not_a_store(spark, tmp_path):
    store = make_store(spark, tmp_path / "store", [{}])
    location = str(tmp_path / "it's here")
    for job, num_shards in (
        (sharding.colocate_by_customer, 2),
        (sharding.colocate_by_card, 3),
    ):
        job(store.snapshot(), location, num_shards)
    copied_path = shutil.copytree(location, tmp_path / "it's there")
    shards = sharding.ShardedTables(spark, str(copied_path))
    assert (shards.key, shards.count, shards.read(TRANSACTIONS).count()) == (
        "card_id",
        3,
        1,
    )
    with pytest.raises(InputRejectedError, match="holds a store"):
        sharding.colocate_by_card(store.snapshot(), store.root)
    with pytest.raises(MissingInputError, match="no shards"):
        sharding.ShardedTables(spark, store.root)
