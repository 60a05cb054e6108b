"""Tests that commits are atomic and that scratch data uses shared storage and is cleaned up."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from cardrisk.errors import MissingInputError, StoreConflictError
from cardrisk.schema import ALERTS, STORED_TABLES, TRANSACTIONS
from cardrisk.session import run_concurrently
from cardrisk.sources.scratch import materialize, scratch_scope, get_shared_folder
from cardrisk.sources.store import Snapshot, Store
from tests.support import make_df, make_store, values


def test_new_store_has_empty_tables_with_expected_schemas(spark, tmp_path):
    Store.create(spark, str(tmp_path)).snapshot().create_views()
    for table in STORED_TABLES:
        assert spark.table(table.name).dtypes == list(table.columns.items())
        assert spark.table(table.name).isEmpty()


def test_readers_do_not_see_uncommitted_writes(spark, tmp_path):
    store = make_store(spark, tmp_path)
    initial = store.snapshot()
    with store.commit() as draft:
        draft.append(TRANSACTIONS, make_df(spark, TRANSACTIONS, {}))
        draft.append(ALERTS, make_df(spark, ALERTS, {}))
        assert (draft.transactions.count(), store.snapshot().transactions.count()) == (
            1,
            0,
        )
    latest = Snapshot.open(spark, str(tmp_path))
    assert (latest.transactions.count(), latest.alerts.count()) == (1, 1)
    assert (
        initial.transactions.count()
        == store.snapshot(version=1).transactions.count()
        == 0
    )


def test_aborted_commit_changes_nothing_and_leaves_unreferenced_folder(spark, tmp_path):
    store = make_store(spark, tmp_path, [{}])
    with pytest.raises(InterruptedError), store.commit() as draft:
        draft.replace(TRANSACTIONS, make_df(spark, TRANSACTIONS, {"transaction_id": 9}))
        raise InterruptedError
    assert values(store.snapshot().transactions, "transaction_id") == [1]
    assert store.unused_folders() == draft.folders(TRANSACTIONS)


def test_copied_store_resolves_paths_under_its_own_root(spark, tmp_path):
    make_store(spark, tmp_path / "first", [{}])
    copied_store = Store(
        spark, str(shutil.copytree(tmp_path / "first", tmp_path / "with blank"))
    )
    assert all(
        copied_store.root in folder
        for folder in copied_store.snapshot().folders(TRANSACTIONS)
    )
    assert (
        copied_store.snapshot().transactions.count(),
        copied_store.unused_folders(),
    ) == (1, [])


def test_second_concurrent_writer_raises_conflict(spark, tmp_path):
    store = Store.create(spark, str(tmp_path))
    first_draft = store.draft()
    second_draft = store.draft()
    first_draft.notes["writer"], second_draft.notes["writer"] = 1, 2
    first_draft.publish()
    with pytest.raises(StoreConflictError):
        second_draft.publish()
    assert store.snapshot().notes == {"writer": 1}


def test_commits_from_threads_in_one_application_are_serialized(spark, tmp_path):
    store = Store.create(spark, str(tmp_path))

    def increment_counter():
        with Store(spark, str(tmp_path)).commit() as draft:
            draft.notes["n"] = draft.notes.get("n", 0) + 1

    run_concurrently(spark, *[increment_counter] * 12)
    assert (store.version(), store.snapshot().notes["n"]) == (13, 12)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]

    unscoped_paths = get_input_paths(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_paths = run_concurrently(
            spark, *[lambda: get_input_paths(materialize(spark.range(3)))] * 2
        )
    assert all(
        path.exists() and path.is_relative_to(get_shared_folder(spark))
        for path in unscoped_paths
    )
    assert not any(path.exists() for paths in scoped_paths for path in paths)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=fake_context, conf={}))
