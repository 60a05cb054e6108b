"""Tests for schema conformance, data quality checks and store repair."""

import shutil
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from cardrisk import schema
from cardrisk.errors import MissingInputError
from cardrisk.jobs.audit import (
    quarantine_and_repair,
    get_quarantine_table,
    validate_store,
)
from cardrisk.operators.quality import (
    check_rows,
    check_unique,
    conform_to_schema,
    find_constraint_violations,
)
from cardrisk.plans.trial import create_scratch_store
from cardrisk.sources.store import Snapshot
from tests.support import NOON, collect_multiset, make_df, collect_sorted, values


def test_defaults_apply_only_to_missing_columns(spark):
    cards_df = make_df(spark, schema.CARDS, {"has_chip": None})
    assert values(conform_to_schema(cards_df, schema.CARDS), "has_chip") == [None]
    assert values(
        conform_to_schema(cards_df.drop("has_chip"), schema.CARDS), "has_chip"
    ) == [True]
    ids_only_df = make_df(spark, schema.ALERTS, {}).select("transaction_id", "alert_id")
    alert = conform_to_schema(ids_only_df, schema.ALERTS).first()
    assert alert[:5] == (1, 1, "OPEN", None, None)
    assert abs(alert.created_at - datetime.now()) < timedelta(days=1)


def test_missing_required_column_without_default_raises(spark):
    with pytest.raises(MissingInputError, match="card_id, amount"):
        conform_to_schema(
            make_df(spark, schema.TRANSACTIONS).drop("amount", "card_id"),
            schema.TRANSACTIONS,
        )


def test_range_checks_are_inclusive_and_allow_null(spark):
    df = make_df(
        spark,
        schema.CARDHOLDERS,
        *({"current_age": n} for n in (None, 17, 18, 120, 121))
    )
    assert collect_sorted(check_rows({schema.CARDHOLDERS: df}), "row_id") == [2, 5]


def test_not_null_violation_uses_column_name_as_rule(spark):
    df = make_df(
        spark, schema.TRANSACTIONS, {"amount": None, "card_id": None, "use_chip": None}
    )
    assert collect_sorted(check_rows({schema.TRANSACTIONS: df}), "rule") == [
        "amount",
        "card_id",
    ]


def test_only_strict_rules_reject_open_alert_with_reviewer_or_blank_reviewer(spark):
    blank_reviewer = {
        "alert_status": "CONFIRMED",
        "reviewed_by": " ",
        "reviewed_at": NOON,
    }
    alerts_df = make_df(
        spark, schema.ALERTS, {}, {"reviewed_by": "kim"}, blank_reviewer
    )
    assert check_rows({schema.ALERTS: alerts_df}).isEmpty()
    assert collect_sorted(
        check_rows({schema.STRICT_ALERTS: alerts_df}), "row_id", "rule"
    ) == [
        (2, "unreviewed"),
        (3, "reviewed_by"),
    ]


def test_check_unique_finds_duplicate_ids_in_large_table(spark, as_if_large):
    ids = [-65, -64, -1, -1, 0, 63, 64, 64, 64, 128, 2**63 - 1, 2**63 - 1, None, None]
    df = make_df(spark, schema.TRANSACTIONS, *({"transaction_id": n} for n in ids))
    duplicates_df = check_unique({schema.TRANSACTIONS: df})
    assert dict(values(duplicates_df, "key_value", "row_count")) == {
        "-1": 2,
        "64": 3,
        str(2**63 - 1): 2,
    }


def test_repair_is_lossless_and_idempotent(spark, awkward_dir):
    store = create_scratch_store(spark, awkward_dir)
    original = store.snapshot()
    with store.commit() as draft:
        actions = set(values(quarantine_and_repair(draft), "action"))
    assert actions >= {"rule", "parent", "duplicate", "alert_opened"}

    repaired = store.snapshot()
    for table in schema.LOADED_TABLES:
        quarantined_df = repaired.read(get_quarantine_table(table)).drop("reason")
        assert collect_multiset(repaired.read(table)) + collect_multiset(
            quarantined_df
        ) == collect_multiset(original.read(table))
    assert find_constraint_violations(
        {table: repaired.read(table) for table in schema.STORED_TABLES}
    ).isEmpty()
    assert all(values(validate_store(repaired), "passed"))
    with store.commit() as draft:
        assert quarantine_and_repair(draft).isEmpty()
    assert store.snapshot().tables == repaired.tables


def test_validation_fails_fast_on_missing_table_or_column(spark, awkward_dir, tmp_path):
    with pytest.raises(MissingInputError, match="card_transactions"):
        validate_store(Snapshot.open(spark, str(tmp_path)))
    shutil.copytree(awkward_dir, tmp_path / "copy")
    path = tmp_path / "copy" / "cards.parquet"
    pq.write_table(pq.read_table(path).drop_columns("customer_id"), path)
    with pytest.raises(MissingInputError, match="cards has no column customer_id"):
        validate_store(Snapshot.open(spark, str(tmp_path / "copy")))
