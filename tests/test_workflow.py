"""Tests for transaction inserts, alert creation and alert reviews."""

import pytest

from cardrisk.jobs import lifecycle
from cardrisk.jobs.alerts import COMMAND_LOG, apply_reviews
from cardrisk.jobs.append import (
    REJECTED_TRANSACTIONS,
    append_transactions,
    expand_transactions,
)
from cardrisk.jobs.audit import validate_store
from cardrisk.jobs.compact import compact
from cardrisk.operators.alerts import classify_commands, review_outcomes
from cardrisk.operators.joins import key_range_filter
from cardrisk.operators.quality import check_rows
from cardrisk.schema import ALERTS, COMMANDS, FEED, TRANSACTIONS
from tests.support import (
    NOON,
    after,
    collect_multiset,
    make_df,
    collect_sorted,
    count_scanned_rows,
    make_store,
    values,
)


def commit(store, job, *args, **kwargs):
    with store.commit() as draft:
        job(draft, *args, **kwargs)
    return store.snapshot()


@pytest.mark.parametrize("frequent", [False, True])
def test_inserts_are_validated_per_row_and_idempotent(spark, tmp_path, frequent):
    store = make_store(spark, tmp_path, [{"is_fraud": True}], [{"alert_id": 7}])
    invalid_rows = {
        "duplicate_id": {"transaction_id": 1},
        "zero_amount": {"transaction_id": 2, "amount": 0},
        "unknown_card": {"transaction_id": 2, "card_id": 9},
        "unknown_merchant": {"transaction_id": 2, "merchant_id": 9},
        "bad_entry_method": {"transaction_id": 2, "use_chip": ""},
        "missing_field": {"transaction_id": 2, "is_fraud": None},
    }
    valid_rows = [
        {
            "transaction_id": 4,
            "is_fraud": True,
            "amount": -5,
            "txn_timestamp": after(days=-400),
        },
        {"transaction_id": 2, "is_fraud": True},
        {"transaction_id": 3, "use_chip": None},
    ]
    feed_df = make_df(
        spark,
        FEED,
        *invalid_rows.values(),
        *valid_rows,
        {"transaction_id": 3, "is_fraud": True}
    )
    snapshot = commit(store, append_transactions, feed_df.union(feed_df), frequent)

    assert collect_sorted(snapshot.transactions, "transaction_id") == [1, 2, 3, 4]
    rejected_df = snapshot.read(REJECTED_TRANSACTIONS).orderBy("arrival_no")
    assert values(rejected_df, "outcome") == [*invalid_rows, "duplicate_id"]
    assert collect_sorted(
        snapshot.alerts, "alert_id", "transaction_id", "created_at"
    ) == [
        (7, 1, NOON),
        (8, 4, after(days=-400)),
        (9, 2, NOON),
    ]
    assert all(values(validate_store(snapshot), "passed"))
    assert (
        commit(store, append_transactions, feed_df.union(feed_df), frequent).tables
        == snapshot.tables
    )


def test_replaying_rows_in_different_batches_leaves_tables_and_logs_unchanged(
    spark, tmp_path
):
    store = make_store(spark, tmp_path)
    fraud_rows = [{"transaction_id": n, "is_fraud": True} for n in (1, 2, 1)]
    feed_df = make_df(
        spark,
        FEED,
        *fraud_rows,
        {"transaction_id": 3, "amount": 0},
        {"arrival_no": None}
    )
    commands_df = make_df(
        spark, COMMANDS, {}, {}, {"alert_id": 9}, {"command_id": None}
    )
    for predicate in ("{} <=> 2", "NOT {} <=> 2"):
        commit(
            store, append_transactions, feed_df.filter(predicate.format("arrival_no"))
        )
        commit(store, apply_reviews, commands_df.filter(predicate.format("command_id")))
    snapshot = commit(store, compact)
    assert (
        snapshot.read(REJECTED_TRANSACTIONS).count(),
        snapshot.read(COMMAND_LOG).count(),
    ) == (3, 4)
    commit(store, append_transactions, feed_df)
    assert commit(store, apply_reviews, commands_df).tables == snapshot.tables


def test_unordered_batch_rejects_all_conflicting_rows_with_same_id(spark, tmp_path):
    store = make_store(spark, tmp_path, [{}])
    rows = [{"transaction_id": n, "is_fraud": True} for n in (5, 5, 4, 1, 2, 3)]
    rows += [{"transaction_id": 2}, {"transaction_id": 3, "card_id": 9}]
    batch_df = make_df(spark, TRANSACTIONS, *rows)
    snapshot = commit(store, append_transactions, batch_df)
    assert collect_sorted(snapshot.alerts, "alert_id", "transaction_id") == [
        (1, 3),
        (2, 4),
        (3, 5),
    ]
    assert collect_sorted(
        snapshot.read(REJECTED_TRANSACTIONS), "transaction_id", "outcome"
    ) == [
        (1, "duplicate_id"),
        *[(2, "conflicting_id")] * 2,
        (3, "unknown_card"),
    ]
    assert commit(store, append_transactions, batch_df).tables == snapshot.tables


def test_later_row_can_reuse_id_of_rejected_conflicting_rows(spark, tmp_path):
    rows = [
        {"arrival_no": n // 2, "transaction_id": 1, "amount": n + 1} for n in range(3)
    ]
    snapshot = commit(
        make_store(spark, tmp_path), append_transactions, make_df(spark, FEED, *rows)
    )
    assert values(snapshot.transactions, "amount") == [3]
    assert (
        values(snapshot.read(REJECTED_TRANSACTIONS), "outcome")
        == ["conflicting_id"] * 2
    )


def test_null_ordering_columns_and_duplicate_commands_keep_keys_unique(spark, tmp_path):
    store = make_store(
        spark, tmp_path, [{"is_fraud": True}] * 2, [{}, {"transaction_id": 2}]
    )
    unordered_rows = [
        {"arrival_no": None, "transaction_id": 3, "amount": n} for n in (1, 2)
    ]
    commit(store, append_transactions, make_df(spark, FEED, *unordered_rows))
    duplicate_commands = [{"command_id": 1}] * 2 + [
        {"command_id": 1, "decision": "DISMISSED"}
    ]
    commands_df = make_df(
        spark, COMMANDS, *duplicate_commands, {"alert_id": 2, "command_ts": None}
    )
    snapshot = commit(store, apply_reviews, commands_df)
    assert (
        values(snapshot.read(REJECTED_TRANSACTIONS), "outcome") == ["missing_field"] * 2
    )
    assert collect_sorted(snapshot.alerts, "alert_id", "alert_status") == [
        (1, "CONFIRMED"),
        (2, "OPEN"),
    ]
    outcomes = collect_sorted(snapshot.read(COMMAND_LOG), "outcome")
    assert outcomes == ["already_reviewed", "applied", "missing_field"]
    assert check_rows({ALERTS: snapshot.alerts}).isEmpty()


def test_key_range_filter_scans_only_matching_row_groups(spark, tmp_path):
    ids_df = spark.range(0, 10**7, 1000, numPartitions=10).toDF("transaction_id")
    ids_df.write.parquet(str(tmp_path / "history"))
    history_df = spark.read.parquet(str(tmp_path / "history"))
    for batch_ids, expected_count in (
        ([10**7, 10**7 + 5], 0),
        ([454, 10**7], 1000),
        ([], 0),
    ):
        batch_df = make_df(spark, FEED, *({"transaction_id": n} for n in batch_ids))
        assert (
            count_scanned_rows(
                history_df.filter(key_range_filter(batch_df, "transaction_id"))
            )
            == expected_count
        )


def test_lifecycle_resumes_after_failure_between_commits(spark, tmp_path, monkeypatch):
    store = make_store(
        spark, tmp_path, [{"is_fraud": True}], [{}, {"transaction_id": 9}]
    )
    feed_df = make_df(
        spark, FEED, *({"transaction_id": n, "is_fraud": True} for n in (1, 2, 3))
    )
    commands_df = make_df(spark, COMMANDS, {"alert_id": 3, "reviewer": None})

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(lifecycle, "apply_reviews", raise_interrupted)
        lifecycle.run_alert_lifecycle(store, feed_df, commands_df)
    for _ in range(2):
        assert collect_sorted(
            lifecycle.run_alert_lifecycle(store, feed_df, commands_df)
        ) == [
            (1, 1, "OPEN", None, None, NOON, False, 10, "Corner Shop", 1),
            (2, 9, "OPEN", None, None, NOON, False, None, None, None),
            (3, 2, "CONFIRMED", "analyst", NOON, NOON, True, 10, "Corner Shop", 1),
            (4, 3, "OPEN", None, None, NOON, True, 10, "Corner Shop", 1),
        ]


def test_omitted_flags_default_to_false(spark, tmp_path):
    feed_df = make_df(spark, FEED, {"transaction_id": 1}).drop("is_fraud", "error_flag")
    snapshot = commit(make_store(spark, tmp_path), append_transactions, feed_df)
    assert values(snapshot.transactions, "is_fraud", "error_flag") == [(False, False)]
    assert snapshot.alerts.isEmpty()


def test_first_applied_review_is_final(spark, tmp_path):
    store = make_store(spark, tmp_path, [{"is_fraud": True}], [{}])
    commands_df = make_df(
        spark,
        COMMANDS,
        {"command_ts": after(hours=2)},
        {"command_ts": after(hours=1), "decision": "DISMISSED", "reviewer": "lee"},
        {"decision": "confirmed"},
    )
    snapshot = commit(store, apply_reviews, commands_df)
    assert collect_sorted(snapshot.alerts) == [
        (1, 1, "DISMISSED", "lee", after(hours=1), NOON)
    ]
    assert values(snapshot.transactions, "is_fraud") == [True]
    assert values(snapshot.read(COMMAND_LOG).orderBy("command_id"), "outcome") == [
        "already_reviewed",
        "applied",
        "invalid_decision",
    ]
    assert commit(store, apply_reviews, commands_df).tables == snapshot.tables
    backdated_df = make_df(
        spark, COMMANDS, {"command_id": 9, "command_ts": after(hours=-1)}
    )
    assert collect_multiset(
        commit(store, apply_reviews, backdated_df).alerts
    ) == collect_multiset(snapshot.alerts)


def test_form_outcome_uses_default_reviewer_when_missing(spark):
    rows = {"reviewer": None}, {}, {"alert_id": None}, {"decision": None}
    commands_df = make_df(spark, COMMANDS, *rows)
    outcomes_df = review_outcomes(make_df(spark, ALERTS, {}), commands_df).orderBy(
        "command_id"
    )
    assert values(outcomes_df, "outcome", "form_outcome") == [
        ("missing_reviewer", "applied"),
        ("applied", "already_reviewed"),
        ("not_found", "not_found"),
        ("invalid_decision", "invalid_decision"),
    ]


@pytest.mark.parametrize(
    ("strict", "outcome"), [(False, "applied"), (True, "missing_reviewer")]
)
def test_blank_reviewer_is_rejected_only_in_strict_mode(spark, strict, outcome):
    commands_df = make_df(spark, COMMANDS, {"reviewer": " "})
    classified_df = classify_commands(make_df(spark, ALERTS, {}), commands_df, strict)
    assert values(classified_df, "outcome") == [outcome]


def test_expand_transactions_offsets_copies_and_continues_alert_ids(spark, tmp_path):
    rows = [{"transaction_id": 10, "is_fraud": True}, {"transaction_id": 20}]
    store = make_store(spark, tmp_path, rows, [{"alert_id": 5, "transaction_id": 10}])
    assert (
        commit(store, expand_transactions, 2).tables == store.snapshot(version=1).tables
    )
    expanded = commit(store, expand_transactions, 5)
    assert collect_sorted(expanded.transactions, "transaction_id", "txn_timestamp")[
        2:
    ] == [(20 + k, after(days=k, minutes=k)) for k in (1, 2, 3)]
    assert collect_sorted(expanded.alerts, "alert_id", "transaction_id") == [
        (5, 10),
        (6, 21),
        (7, 23),
    ]
