import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from cardrisk.llm.sharding import assign_shards, write_shards
from tests.llm.support import with_clashing_columns
from tests.support import get_physical_plan


def run_assign_shards(spark, rows, num_shards, **options):
    df = spark.createDataFrame(rows, "id long, name int, bytes long")
    return assign_shards(df, num_shards, "name", "bytes", "id", **options)


def get_shard_sizes(rows):
    totals = Counter()
    for row in rows:
        totals[row.shard] += max(row.bytes or 0, 0)
    return totals


def brute_force_min_max_shard_size(sizes, num_shards):
    @cache
    def min_max_size(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        split_points = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:split]), min_max_size(split, remaining_shards - 1))
            for split in split_points
        )

    return min_max_size(0, num_shards)


@pytest.mark.parametrize(
    "seed, shards, totals_per_cut", [(1, 5, 3), (2, 16, 2), (3, 1, 512)]
)
def test_minimizes_max_shard_size_over_contiguous_partitions(
    spark, as_if_large, seed, shards, totals_per_cut
):
    rng = random.Random(seed)
    rows = [
        (n, rng.randrange(120), int(rng.paretovariate(1.5) * 10)) for n in range(300)
    ]
    actual = run_assign_shards(
        spark, rows, shards, totals_per_cut=totals_per_cut
    ).collect()

    group_sizes = Counter()
    shards_by_group = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for row in sorted(actual, key=lambda row: (row.name, row.id)):
        group_sizes[row.name] += row.bytes
        shards_by_group[row.name].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
    assert max(get_shard_sizes(actual).values()) == brute_force_min_max_shard_size(
        list(group_sizes.values()), shards
    )
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_group.values())
    assert (
        list(slots_by_shard) == sorted(slots_by_shard) and max(slots_by_shard) < shards
    )
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert len(actual) == len(rows)


def test_isolates_skewed_group_and_balances_remaining_shards(spark, as_if_large):
    rows = [(n, n, 1) for n in range(61) if n != 30] + [
        (100 + n, 30, 1) for n in range(200)
    ]
    assert get_shard_sizes(run_assign_shards(spark, rows, 5).collect()) == {
        0: 15,
        1: 15,
        2: 200,
        3: 15,
        4: 15,
    }


def test_handles_nulls_duplicate_rows_and_more_shards_than_groups(spark):
    rows = [(None, None, 4), (1, None, None), (2, 7, 5), (2, 7, 5), (3, 8, -9)]
    actual = Counter(
        (row.id, row.shard, row.slot)
        for row in run_assign_shards(spark, rows, 9).collect()
    )
    assert actual == Counter([(None, 0, 0), (1, 0, 1), (2, 1, 0), (2, 1, 1), (3, 2, 0)])


def test_empty_input_returns_no_rows(spark):
    assert run_assign_shards(spark, [], 4).collect() == []


def test_preserves_other_columns_and_writes_shards_in_slot_order(spark, tmp_path):
    df = with_clashing_columns(
        spark.range(40).selectExpr("id", "1 AS bytes", "'old' AS shard")
    )
    sharded_df = assign_shards(df, 4, "id", "bytes", "id")
    assert "Python" not in get_physical_plan(sharded_df)
    assert {(row.place, row["group"]) for row in sharded_df.collect()} == {
        ("kept", "kept")
    }
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=2").glob("part-*"))
    assert [r.id for f in files for r in spark.read.parquet(str(f)).collect()] == [
        *range(20, 30)
    ]
