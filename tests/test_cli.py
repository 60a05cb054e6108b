"""End-to-end CLI tests covering the full store lifecycle."""

import pytest

from cardrisk.cli import main
from cardrisk.schema import COMMANDS, FEED
from cardrisk.sources.store import Snapshot
from tests.support import make_df, collect_sorted
from tests.test_load import TRANSACTIONS_CSV, write_delivery


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_cli


def test_store_lifecycle_from_load_to_archive(spark, run, tmp_path):
    delivery_dir = write_delivery(tmp_path / "delivery")
    store_dir = tmp_path / "store"
    assert "fraud_share" in run("load", delivery_dir, "--store", store_dir, "--dry-run")
    assert not store_dir.exists()
    run("load", delivery_dir, "--store", store_dir, "--reset")

    inserts = {"transaction_id": 50, "is_fraud": True}, {"transaction_id": 1}
    make_df(spark, FEED, *inserts).write.parquet(f"{tmp_path}/feed")
    make_df(spark, COMMANDS, {"alert_id": 2}).write.parquet(f"{tmp_path}/commands")
    assert "duplicate_id" in run("append", store_dir, tmp_path / "feed")
    run("decide", store_dir, 1, "DISMISSED")
    assert "already_reviewed" in run(
        "decide", store_dir, 1, "CONFIRMED", "--by", "kim", status=1
    )
    source_args = (
        "--transactions",
        tmp_path / "feed",
        "--reviews",
        tmp_path / "commands",
    )
    run("stream", store_dir, *source_args, "--once")
    assert "already_reviewed" in run(
        "review", store_dir, tmp_path / "commands", "--form"
    )
    assert "CONFIRMED" in run("dashboard", store_dir)

    run("validate", store_dir)
    assert "card_transactions" in run("compact", store_dir)
    assert "alert_opened" not in run("repair", store_dir)
    for entity in ("card", "merchant", "customer", "card-fraud"):
        assert "-5.50" in run("history", store_dir, "--of", entity, "--id", 1)
    run("shard", store_dir, tmp_path / "shards", "--by", "customer", "--count", 2)
    assert spark.table("by_customer_card_transactions").count() == 3
    assert "14.50" in run(
        "sql", store_dir, "SELECT sum(total_amount) FROM monthly_fraud_summary"
    )
    assert "cross_state_fraud" in run("publish", store_dir, tmp_path / "reports")
    run("run", "monthly_trend", store_dir, "--output", tmp_path / "trend")
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/trend"), "txn_count") == [
        1,
        2,
    ]
    run("train", store_dir)
    assert "fraud_score" in run("score", store_dir, tmp_path / "feed")

    run("expand", store_dir, tmp_path / "larger", "--rows", 10)
    assert Snapshot.open(spark, f"{tmp_path}/larger").transactions.count() == 10
    assert "archived 1 months" in run(
        "retire", store_dir, tmp_path / "archive", "--keep", 1
    )
    assert Snapshot.open(spark, str(store_dir)).transactions.count() == 2


def test_incremental_load_lookup_and_date_filters(spark, run, tmp_path):
    store_dir = tmp_path / "store"
    shards_dir = tmp_path / "shards"
    run("load", write_delivery(tmp_path / "delivery"), "--store", store_dir, "--reset")
    (tmp_path / "later.csv").write_text(TRANSACTIONS_CSV.replace("2025", "2026"))
    run("add", store_dir, tmp_path / "later.csv")
    assert "2025-03" not in run("run", "recent_fraud", store_dir)
    assert "2025-03" in run("run", "recent_fraud", store_dir, "--since", "2025-03-10")
    assert "takes no --rows" in run(
        "run", "monthly_trend", store_dir, "--rows", 1, status=1
    )
    assert run("run", "unusual_transactions", store_dir, "--rows", 1).count("-03-") == 1

    make_df(spark, FEED, {"transaction_id": 50, "is_fraud": True}).write.parquet(
        f"{tmp_path}/feed"
    )
    make_df(spark, COMMANDS, {"alert_id": 3}).write.parquet(f"{tmp_path}/commands")
    assert "CONFIRMED" in run(
        "process", store_dir, tmp_path / "feed", tmp_path / "commands"
    )
    run("shard", store_dir, shards_dir, "--count", 2)
    assert "CONFIRMED" in run("lookup", shards_dir, "--card", 1)


def test_rejects_invalid_tables(run, awkward_dir, tmp_path):
    assert "rule mcc" in run("import", awkward_dir, tmp_path, "--reset", status=1)
    assert "not sound" in run("validate", awkward_dir, status=1)


def test_lists_plans_with_descriptions(run, tmp_path):
    assert "Purchases stored twice" in run("plans")
    assert "no plan" in run("run", "nothing", tmp_path, status=1)
