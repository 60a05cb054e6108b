"""Deduplicate replayed rows against an audit log, regardless of when or in which batch they arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnull, struct

from cardrisk.operators.joins import key_range_filter
from cardrisk.sources.store import Draft


def is_all_new(draft: Draft, batch: DataFrame, order: str) -> bool:
    """Return whether the whole batch is above the store's high-water mark for column ``order``.

    This is the common case and avoids a duplicate lookup. Also advances the high-water mark.
    """
    batch_min, batch_max, null_count = batch.agg(
        F.min(order), F.max(order), count_if(isnull(order))
    ).first()
    watermark = draft.notes.get(f"highest_{order}")
    if batch_max is not None:
        draft.notes[f"highest_{order}"] = (
            batch_max if watermark is None else max(watermark, batch_max)
        )
    return not null_count and (
        watermark is None or batch_min is None or batch_min > watermark
    )


def filter_unlogged(
    df: DataFrame, audit_log: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return rows that match no log entry on ``columns``, scanning only their ``key`` ranges."""
    dedup_key = struct(*columns).alias("whole")
    logged_keys = audit_log.filter(key_range_filter(df, key) | isnull(key)).select(
        dedup_key
    )
    return (
        df.select("*", dedup_key).join(logged_keys, "whole", "left_anti").drop("whole")
    )
