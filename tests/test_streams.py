"""Tests for streaming failure recovery and consistency with the batch jobs."""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from cardrisk.jobs import live_views, runs
from cardrisk.jobs.alerts import apply_reviews
from cardrisk.jobs.append import REJECTED_TRANSACTIONS, append_transactions
from cardrisk.jobs.audit import quarantine_and_repair
from cardrisk.jobs.compact import compact, merge_small_folders
from cardrisk.jobs.months import archive_old_months
from cardrisk.models import fraud_score
from cardrisk.operators import dashboard
from cardrisk.operators.summary import MONTHLY_SUMMARY, monthly_fraud_summary
from cardrisk.plans import streams_sql, workflow_sql
from cardrisk.plans.trial import create_scratch_store
from cardrisk.schema import CARDS, COMMANDS, FEED, MERCHANTS, REVIEWS, TRANSACTIONS
from cardrisk.sources.store import Draft, Store
from cardrisk.sources.tables import read_table
from cardrisk.streaming import feeds
from cardrisk.streaming.inbox import read_inbox, replay
from tests.support import (
    NOON,
    after,
    assert_matches_sql,
    collect_multiset,
    make_df,
    collect_sorted,
    corrupt_parquet_files,
    make_store,
    values,
)


def run_available_now(writer):
    writer.trigger(availableNow=True).start().awaitTermination()


def fraud(transaction_id, **overrides):
    return {"transaction_id": transaction_id, "is_fraud": True, **overrides}


@pytest.mark.parametrize("fails", ["before_publishing", "after_publishing"])
def test_replayed_batch_is_applied_exactly_once(spark, tmp_path, monkeypatch, fails):
    store = make_store(spark, tmp_path / "store")
    inbox = str(tmp_path / "inbox")
    make_df(spark, FEED, fraud(1), fraud(2, amount=0)).write.parquet(f"{inbox}/first")
    feed_df = read_inbox(spark, inbox, FEED)
    writer = feeds.ingest_transactions(feed_df, store, [live_views.refresh_all])
    original_publish = Draft.publish

    def failing_publish(draft):
        if fails == "after_publishing":
            original_publish(draft)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Draft, "publish", failing_publish)
        run_available_now(writer)
    run_available_now(writer)

    snapshot = store.snapshot()
    assert store.version() == 2
    assert values(snapshot.alerts, "alert_id", "transaction_id") == [(1, 1)]
    assert values(snapshot.read(REJECTED_TRANSACTIONS), "outcome") == ["zero_amount"]
    assert values(snapshot.read(live_views.KPIS), "txns", "open_alerts") == [(1, 1)]
    assert values(snapshot.read(live_views.LATEST_SUMMARY), "txn_count") == [1]


def test_cloned_store_does_not_skip_its_first_batch(spark, tmp_path):
    store = make_store(spark, tmp_path / "store0")
    for n in (1, 2):
        store = Store.create(spark, f"{tmp_path}/store{n}", store.snapshot())
        make_df(spark, FEED, fraud(n)).write.parquet(f"{tmp_path}/inbox{n}")
        run_available_now(
            feeds.ingest_transactions(
                read_inbox(spark, f"{tmp_path}/inbox{n}", FEED), store
            )
        )
    assert collect_sorted(store.snapshot().alerts, "alert_id", "transaction_id") == [
        (1, 1),
        (2, 2),
    ]


def test_transaction_and_review_streams_run_concurrently_on_one_store(spark, tmp_path):
    store = make_store(spark, tmp_path / "store", [{"is_fraud": True}], [{}])
    inputs_by_job = {
        feeds.ingest_transactions: (FEED, fraud(2)),
        feeds.ingest_reviews: (COMMANDS, {"reviewer": ""}),
    }
    queries = []
    for job, (table, row) in inputs_by_job.items():
        inbox = str(tmp_path / table.name)
        make_df(spark, table, row).write.parquet(inbox)
        writer = job(
            read_inbox(spark, inbox, table), store, [live_views.refresh_dashboard]
        )
        queries.append(writer.trigger(availableNow=True).start())
    for query in queries:
        query.awaitTermination()

    queue_df = store.snapshot().read(live_views.ALERT_QUEUE).orderBy("line_no")
    assert values(queue_df, "alert_id", "alert_status") == [
        (2, "OPEN"),
        (1, "CONFIRMED"),
    ]
    assert values(store.snapshot().read(REVIEWS), "reviewed_by") == ["analyst"]


@pytest.mark.parametrize("batches", [1, 6])
def test_results_are_independent_of_batch_boundaries(spark, awkward_dir, batches):
    store = create_scratch_store(spark, awkward_dir)
    before = store.snapshot()
    for table, order_col, job in (
        (COMMANDS, "command_ts", feeds.ingest_reviews),
        (FEED, "arrival_no", feeds.ingest_transactions),
    ):
        source_df = read_table(spark, awkward_dir, table)
        replay(source_df, table, order_col, partial(job, store=store), batches)
    added = store.snapshot().since(before)
    assert store.version() > batches + 1
    assert_matches_sql(added.read(REVIEWS), streams_sql.STREAM_REVIEWS, awkward_dir)
    assert_matches_sql(added.alerts, workflow_sql.OPEN_ALERTS, awkward_dir)


def test_incremental_batches_skip_history_and_rewrite_only_affected_months(
    spark, tmp_path
):
    store = make_store(spark, tmp_path, [{}, {"txn_timestamp": after(days=-366)}])
    history_files = list(tmp_path.glob("card_transactions/*/part-*.parquet"))

    def process_batch(*rows):
        with store.commit() as draft:
            append_transactions(draft, make_df(spark, FEED, *rows), frequent=True)
            live_views.refresh_dashboard(draft)
            return live_views.refresh_summary(draft)

    assert process_batch(fraud(3)) == ["2024-01-01", "2025-01-01"]
    for path in history_files:
        # Corrupt the file so that any rescan of the history fails.
        path.write_bytes(bytes(path.stat().st_size))
    assert process_batch(fraud(1), fraud(4, txn_timestamp=after(days=-365))) == [
        "2024-01-01"
    ]

    snapshot = store.snapshot()
    assert collect_sorted(
        snapshot.read(MONTHLY_SUMMARY), "month", "txn_count", "fraud_pct"
    ) == [
        (date(2024, 1, 1), 2, 50),
        (date(2025, 1, 1), 2, 50),
    ]
    assert values(snapshot.read(live_views.KPIS), "txns", "fraud", "volume") == [
        (4, 2, 40)
    ]


def test_new_merchant_or_card_does_not_rescan_history(spark, tmp_path):
    store = make_store(spark, tmp_path, [fraud(1)], [{}])
    with store.commit() as draft:
        live_views.refresh_all(draft)
    corrupt_parquet_files(tmp_path, "card_transactions")
    corrupt_parquet_files(tmp_path, "fraud_alerts")
    with store.commit() as draft:
        for table in (MERCHANTS, CARDS):
            draft.append(table, make_df(spark, table, {table.key: 2}))
        live_views.refresh_all(draft)
    assert values(draft.read(MONTHLY_SUMMARY), "txn_count") == [1]
    assert values(draft.read(live_views.KPIS), "open_alerts") == [1]
    assert values(draft.read(live_views.ALERT_QUEUE), "alert_id") == [1]


def test_late_arriving_merchant_adds_orphan_transactions_to_summary(spark, awkward_dir):
    with create_scratch_store(spark, awkward_dir).commit() as draft:
        live_views.refresh_summary(draft)
        orphan = draft.transactions.join(
            draft.merchants, "merchant_id", "left_anti"
        ).first()
        draft.append(
            MERCHANTS, make_df(spark, MERCHANTS, {"merchant_id": orphan.merchant_id})
        )
        live_views.refresh_summary(draft)
    expected_df = monthly_fraud_summary(draft.transactions, draft.merchants)
    assert collect_multiset(draft.read(MONTHLY_SUMMARY)) == collect_multiset(
        expected_df
    )


def test_folder_count_stays_bounded_and_dashboard_stays_correct_across_batches(
    spark, tmp_path
):
    store = make_store(spark, tmp_path)
    folder_counts = []
    for n, hours in enumerate([5, 3, 8, 1, 9, 2, 7, 0, 4], start=1):
        with store.commit() as draft:
            row = fraud(n, arrival_no=n, txn_timestamp=after(hours=hours))
            append_transactions(draft, make_df(spark, FEED, row), frequent=True)
            if n > 4:
                top_alert_id = (
                    draft.read(live_views.ALERT_QUEUE)
                    .orderBy("line_no")
                    .first()
                    .alert_id
                )
                apply_reviews(
                    draft,
                    make_df(
                        spark, COMMANDS, {"command_id": n, "alert_id": top_alert_id}
                    ),
                )
            if n == 8:
                compact(draft)
            live_views.refresh_dashboard(draft, length=2, reserve=1)
            merge_small_folders(draft, most=3)
        folder_counts.append(max(map(len, draft.tables.values())))
        tables = draft.transactions, draft.merchants, draft.cards, draft.cardholders
        expected_df = dashboard.alert_queue(draft.alerts, *tables, n=2)
        assert collect_multiset(draft.read(live_views.ALERT_QUEUE)) == collect_multiset(
            expected_df
        )
        assert values(draft.read(live_views.KPIS), "txns", "open_alerts") == [
            (n, min(n, 4))
        ]
    assert max(folder_counts) == 2


def test_streaming_scores_match_batch_scores_and_ignore_labels(spark, awkward_dir):
    store = create_scratch_store(spark, awkward_dir)
    with store.commit() as training_draft:
        fraud_score.train(training_draft, training_draft.transactions)
    job = partial(feeds.score_transactions, store=store)
    replay(read_table(spark, awkward_dir, FEED), FEED, "arrival_no", job, batches=2)
    added = store.snapshot().since(training_draft)
    expected_df = fraud_score.score(training_draft, added.transactions.drop("is_fraud"))
    scores = collect_multiset(
        added.read(fraud_score.FRAUD_SCORES), "transaction_id", "fraud_score"
    )
    assert scores and scores == collect_multiset(
        expected_df, "transaction_id", "fraud_score"
    )


def test_alert_is_queued_whether_it_arrives_before_or_after_its_transaction(
    spark, tmp_path
):
    store = make_store(spark, tmp_path, [fraud(1)], [{"transaction_id": 2}])

    def run_and_get_queue(job, *args):
        with store.commit() as draft:
            job(draft, *args)
            live_views.refresh_dashboard(draft)
        return collect_sorted(store.snapshot().read(live_views.ALERT_QUEUE), "alert_id")

    assert run_and_get_queue(append_transactions, make_df(spark, FEED)) == []
    assert run_and_get_queue(append_transactions, make_df(spark, FEED, fraud(2))) == [1]
    assert run_and_get_queue(quarantine_and_repair) == [1, 2]


def test_live_views_are_rebuilt_after_rows_are_archived(spark, tmp_path):
    store = make_store(
        spark, tmp_path / "live", [{}, {"txn_timestamp": after(days=-900)}]
    )
    with store.commit() as draft:
        live_views.refresh_all(draft)
    archive_old_months(store, Store(spark, str(tmp_path / "archive")))
    with store.commit() as draft:
        live_views.refresh_all(draft)
    assert values(store.snapshot().read(MONTHLY_SUMMARY), "month") == [date(2025, 1, 1)]
    assert values(store.snapshot().read(live_views.KPIS), "txns") == [1]


def test_late_row_merges_and_supersedes_adjacent_runs(spark):
    store = create_scratch_store(spark)

    def update_and_get_bursts(*minutes):
        batch_df = make_df(
            spark, TRANSACTIONS, *({"txn_timestamp": after(minutes=n)} for n in minutes)
        )
        with store.commit() as draft:
            runs.update_runs(draft, batch_df)
        bursts_df = runs.get_current_bursts(store.snapshot())
        return values(bursts_df, "burst_start", "burst_end", "txn_count")

    assert update_and_get_bursts(0, 60, 70, 80, 5000) == [
        (after(minutes=60), after(minutes=80), 3)
    ]
    assert update_and_get_bursts(30) == [(NOON, after(minutes=80), 5)]
    with store.commit() as draft:
        compact(draft)
    assert store.snapshot().read(runs.RUN_CHANGES).count() == 2
    assert update_and_get_bursts(45) == [(NOON, after(minutes=80), 6)]


def test_rows_far_apart_in_time_rewrite_only_affected_runs(spark):
    def make_transactions(*days, minutes=0):
        timestamps = (after(days=n, hours=11, minutes=50 + minutes) for n in days)
        return make_df(
            spark, TRANSACTIONS, *({"txn_timestamp": ts} for ts in timestamps)
        )

    with create_scratch_store(spark).commit() as draft:
        runs.update_runs(draft, make_transactions(*range(700)))
        before = draft.copy()
        runs.update_runs(
            draft,
            make_transactions(0, minutes=30).union(make_transactions(699, minutes=31)),
        )
    changes = collect_sorted(
        draft.since(before).read(runs.RUN_CHANGES), "change", "txn_count"
    )
    assert changes == [(-1, 1), (1, 1), (1, 2)]
