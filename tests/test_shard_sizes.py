"""Tests that shard count scales with transaction count, keeping each task's sort size bounded."""

import pytest

from cardrisk.jobs import sharding
from cardrisk.plans import layout
from cardrisk.schema import CARDS, TRANSACTIONS
from tests.support import collect_multiset, make_df, get_physical_plan, make_store


@pytest.fixture
def source(spark, tmp_path, monkeypatch):
    """Return a snapshot of 400 customers, each with one card and three transactions.

    The target shard size is patched to 100 rows.
    """
    monkeypatch.setattr(sharding, "_ROWS_PER_SHARD", 100, raising=False)
    store = make_store(
        spark, tmp_path / "store", [{"card_id": n % 400 + 1} for n in range(1200)]
    )
    with store.commit() as draft:
        draft.replace(
            CARDS, make_df(spark, CARDS, *({"customer_id": n} for n in range(400)))
        )
    return store.snapshot()


def get_file_row_counts(shards):
    return list(
        collect_multiset(shards.read(TRANSACTIONS), "_metadata.file_name").values()
    )


def test_customer_shard_count_scales_with_row_count(source, tmp_path):
    row_counts = get_file_row_counts(
        sharding.colocate_by_customer(source, str(tmp_path / "shards"))
    )
    assert (len(row_counts), sum(row_counts)) == (16, 1200) and max(row_counts) < 150


def test_hot_card_is_written_by_multiple_tasks(spark, as_if_large, tmp_path):
    rows = [{"card_id": 1 if n < 60 else n} for n in range(1200)]
    source = make_store(spark, tmp_path / "store", rows).snapshot()
    shards = sharding.colocate_by_card(source, str(tmp_path / "shards"), count=32)
    assert (
        max(
            collect_multiset(
                shards.rows_of(TRANSACTIONS, 1), "_metadata.file_name"
            ).values()
        )
        < 20
    )
    assert shards.card_dossier(1).count() == 60


def test_card_shard_count_scales_with_row_count(source, tmp_path):
    row_counts = get_file_row_counts(
        sharding.colocate_by_card(source, str(tmp_path / "shards"))
    )
    assert (len(row_counts), sum(row_counts)) == (16, 1200) and max(row_counts) < 150


@pytest.mark.parametrize("plan", [layout.colocate_by_card, layout.colocate_by_customer])
def test_shard_totals_need_no_shuffle_or_broadcast(spark, awkward_dir, plan):
    assert "Exchange" not in get_physical_plan(plan(spark, awkward_dir))
