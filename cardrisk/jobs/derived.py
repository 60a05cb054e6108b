"""Track which source folders each derived table has processed, so it can refresh incrementally.

This checkpoint is kept in the store's metadata, so it is committed atomically with the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from cardrisk.operators.joins import semi_join
from cardrisk.schema import ALERTS, REVIEWS, STORED_TABLES, TableSchema
from cardrisk.sources.store import UNCHECKED, Draft, Snapshot

_PROCESSED_SOURCES_KEY = "absorbed"


def begin_incremental_refresh(
    draft: Draft,
    derived: TableSchema,
    growing: Sequence[TableSchema],
    parents: Sequence[TableSchema] = (),
) -> Snapshot:
    """Advance the checkpoint and return the ``growing`` rows the caller must merge into ``derived``.

    If source rows were removed, ``derived`` is truncated and all rows are returned for a rebuild.
    New rows in ``parents`` trigger a rebuild only if previously processed orphan rows reference them.
    """
    checkpoints = draft.notes.setdefault(_PROCESSED_SOURCES_KEY, {})
    processed = Snapshot(draft.spark, checkpoints.get(derived.name, {}))
    tables = (*growing, *parents)
    sources = Snapshot(
        draft.spark, {table.name: draft.folders(table) for table in tables}
    )
    increment = sources.since(processed)
    is_incremental = (
        derived.name in checkpoints
        and all(
            set(processed.folders(table)) <= set(draft.folders(table))
            for table in tables
        )
        and not any(
            _resolves_orphan_rows(draft, increment, parent) for parent in parents
        )
    )
    checkpoints[derived.name] = sources.copy().tables
    if is_incremental:
        return increment
    draft.set_folders(derived, [])
    return sources


def is_up_to_date(snapshot: Snapshot, derived: TableSchema) -> bool:
    """Return whether a derived table has processed exactly the current folders of its sources."""
    sources = snapshot.notes.get(_PROCESSED_SOURCES_KEY, {}).get(derived.name)
    return sources is not None and _covers_all_folders(snapshot, sources)


def mark_for_rebuild(draft: Draft, derived: TableSchema) -> None:
    """Force a full rebuild of a derived table on its next refresh. It is unchanged until then."""
    draft.notes.get(_PROCESSED_SOURCES_KEY, {}).pop(derived.name, None)


def swap_folders(
    draft: Draft,
    table: TableSchema,
    old_folders: Sequence[str],
    new_folders: Sequence[str],
) -> None:
    """Replace a table's folders with others holding the same rows, without triggering a rebuild."""
    replaced = set(old_folders)
    for folders_by_table in (
        draft.tables,
        *draft.notes.get(_PROCESSED_SOURCES_KEY, {}).values(),
    ):
        folders = folders_by_table.get(table.name, [])
        if replaced <= set(folders):
            folders_by_table[table.name] = [
                *(folder for folder in folders if folder not in replaced),
                *new_folders,
            ]


def commit_merged_reviews(draft: Draft, merged_folders: Sequence[str]) -> None:
    """Replace the alert and review folders with folders of alerts that have the reviews applied."""
    checkpoints = draft.notes.get(_PROCESSED_SOURCES_KEY, {})
    for name, sources in list(checkpoints.items()):
        if REVIEWS.name in sources and not _covers_all_folders(draft, sources):
            del checkpoints[name]
    swap_folders(draft, ALERTS, draft.folders(ALERTS), merged_folders)
    if draft.folders(REVIEWS):
        swap_folders(draft, REVIEWS, draft.folders(REVIEWS), [])


def _covers_all_folders(snapshot: Snapshot, sources: dict[str, list[str]]) -> bool:
    return all(
        set(folders) == set(snapshot.tables.get(name, ()))
        for name, folders in sources.items()
    )


def _resolves_orphan_rows(
    draft: Draft, increment: Snapshot, parent: TableSchema
) -> bool:
    """Return whether existing rows reference a new parent row, which only unvalidated files can cause."""
    if not (increment.folders(parent) and draft.notes.get(UNCHECKED)):
        return False
    (child,) = (table for table in STORED_TABLES if parent in table.parents)
    existing_df = draft.since(increment).read(child)
    return not semi_join(existing_df, increment.read(parent), parent.key).isEmpty()
