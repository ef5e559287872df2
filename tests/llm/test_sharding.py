"""Test shard assignment against a reference bin packer that places one group at a time."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cartreel.llm.bin_packing import (
    best_fit_decreasing,
    rebalance_bins,
    find_min_capacity,
)
from cartreel.llm.queries import balanced_shards
from cartreel.llm.sharding import assign_shard_ids, write_shards
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    load_sample_rows,
    encode_utf8,
)
from tests.support import assert_same_rows, get_data_dir, tuples


def reference_bin_packing(sizes, capacity):
    free_space, assignments = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (free, bin_id) for bin_id, free in enumerate(free_space) if free >= size
        ]
        if not candidates:
            free_space.append(max(capacity, size))
        assignments.append(min(candidates)[1] if candidates else len(free_space) - 1)
        free_space[assignments[-1]] -= size
    return assignments


def size_histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


@given(st.lists(st.integers(1, 60), max_size=150), st.integers(1, 100))
def test_histogram_packing_matches_per_item_packing(sizes, capacity):
    runs = best_fit_decreasing(size_histogram(sizes), capacity)
    assert [run.bin for run in runs for _ in range(run.items)] == reference_bin_packing(
        sizes, capacity
    )


def test_tree_stays_shallow_when_bins_are_inserted_in_sorted_order():
    sizes = range(20_000, 15_000, -1)
    assert best_fit_decreasing(size_histogram([*sizes, 1]), 20_001)[-1].bin == 0


@given(st.lists(st.integers(1, 500), max_size=60), st.integers(1, 9))
def test_min_capacity_fits_all_items(sizes, num_bins):
    assert (
        max(
            reference_bin_packing(
                sizes, find_min_capacity(size_histogram(sizes), num_bins)
            ),
            default=0,
        )
        < num_bins
    )


@given(st.lists(st.integers(1, 500) | st.just(7), max_size=80), st.integers(1, 9))
def test_rebalance_bounds_skew_by_largest_item_and_avoids_empty_bins(sizes, num_bins):
    packed = best_fit_decreasing(
        size_histogram(sizes), find_min_capacity(size_histogram(sizes), num_bins)
    )
    loads = [0] * num_bins
    runs = rebalance_bins(size_histogram(sizes), packed, num_bins)
    assignments = [run.bin for run in runs for _ in range(run.items)]
    for size, bin_id in zip(sorted(sizes, reverse=True), assignments, strict=True):
        loads[bin_id] += size
    assert max(loads) - min(loads) <= max(sizes, default=0)
    assert sum(load > 0 for load in loads) == min(num_bins, len(sizes))


def test_equal_size_texts_fill_all_shards(spark):
    sharded_df = assign_shard_ids(
        documents(spark, [(i, f"text {i:02d}") for i in range(17)]), shards=8
    )
    assert sorted(
        count for _, count in tuples(sharded_df.groupBy("shard").count())
    ) == [2] * 7 + [3]


def test_oversized_group_does_not_leave_other_shards_empty():
    sizes = [3500] + [10] * 700
    items_per_bin = Counter(
        reference_bin_packing(sizes, find_min_capacity(size_histogram(sizes), 8))
    )
    assert items_per_bin == {0: 1, **dict.fromkeys(range(1, 8), 100)}


def test_colocates_duplicates_and_assigns_contiguous_slots_on_edge_cases(any_spark):
    rows = make_edge_case_rows() + [(100 + i, "a hot text") for i in range(40)]
    sharded_rows = tuples(
        assign_shard_ids(documents(any_spark, rows), shards=4, keep=[col("text")])
    )
    expected = [(doc_id, len(encode_utf8(text)) + 1, text) for doc_id, text in rows]
    assert_same_rows(
        [(doc_id, size, text) for doc_id, size, _, _, text in sharded_rows], expected
    )
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(dict)
    for doc_id, _, shard, slot, text in sharded_rows:
        shards_by_text[text or ""].add(shard)
        slots_by_shard[shard][slot] = (doc_id is None, doc_id or 0)
    assert all(len(shards) == 1 for shards in shards_by_text.values()) and set(
        slots_by_shard
    ) == {0, 1, 2, 3}
    assert sum(map(len, slots_by_shard.values())) == len(rows)
    for slots in slots_by_shard.values():
        assert [slots[slot] for slot in range(len(slots))] == sorted(slots.values())


def test_custom_group_key_with_fixed_capacity(spark, tmp_path):
    sizes = {"a": 7, "b": 6, None: 5, "d": 4, "e": 3, "f": 12}
    rows = [(0, "", source) for source, size in sizes.items() for _ in range(size)]
    docs = documents(spark, rows, "doc_id bigint, text string, source string")
    sharded_df = assign_shard_ids(
        docs, capacity=10, group=col("source"), keep=[col("source")]
    )
    shard_by_source = {source: shard for _, _, shard, _, source in tuples(sharded_df)}
    assert shard_by_source == {"f": 0, "a": 1, "b": 2, None: 3, "d": 2, "e": 1}
    write_shards(docs, f"{tmp_path}/shards", capacity=10, group=col("source"))
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_same_rows(
        written_df, [(*row, shard_by_source[row[2]]) for row in tuples(docs)]
    )


def test_handles_empty_input_and_requires_shards_or_capacity(spark):
    assert tuples(assign_shard_ids(documents(spark, []), shards=8)) == []
    with pytest.raises(ValueError, match="either"):
        assign_shard_ids(documents(spark, []))


def test_sample_dataset_is_balanced_across_eight_shards(spark):
    sharded_rows = tuples(balanced_shards(spark, get_data_dir("sf0.001")))
    expected = [
        (i, len(encode_utf8(t)) + 1, zlib.crc32(encode_utf8(t)), "bytes")
        for i, t in load_sample_rows()
    ]
    assert_same_rows([row[:4] for row in sharded_rows], expected)
    loads = [
        sum(row[1] for row in sharded_rows if row[4] == shard) for shard in range(8)
    ]
    assert max(loads) < 1.02 * min(loads)
