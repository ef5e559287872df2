"""Per-task memory usage of the blockwise neighbor search. All vectors are synthetic."""

from unittest.mock import MagicMock, patch

import numpy as np
import pyarrow as pa

from cartreel.kernels.layout import from_matrix
from cartreel.kernels.sweeps import TargetBlock, QueryShard, from_bytes
from cartreel.operators import neighbors, sweep_join
from cartreel.operators.neighbors import NeighborIndex
from cartreel.operators.tfidf import Analyzer, TextModel
from tests.shuffles import make_large_catalog
from tests.support import measure_peak_bytes

NUM_ENTRIES = 1_000_000


def vectors(count=NUM_ENTRIES // 40, length=40, terms_per_position=2500):
    samples = np.random.default_rng(0).integers(
        terms_per_position, size=(count, length)
    )
    films = np.arange(count)
    weights = np.full((count, length), length**-0.5)
    list_cols = {
        "terms": samples * length + np.arange(length),
        "weights": weights,
        "doc_freqs": samples,
    }
    labels = {"catalog_id": films, "row_no": films, "signature": films.astype(str)}
    return pa.table(
        labels | {name: from_matrix(values) for name, values in list_cols.items()}
    )


def test_shard_is_sent_once_per_task_not_per_block(spark):
    index = NeighborIndex.of(TextModel.fit(make_large_catalog(spark), Analyzer()), 5)
    session = index.targets.sparkSession
    original_map_in_arrow = type(index.targets).mapInArrow

    def bypass_map_in_arrow(df, *args):
        return df if df.sparkSession is session else original_map_in_arrow(df, *args)

    with patch.object(type(index.targets), "mapInArrow", bypass_map_in_arrow):
        tiles = index.blocks.sweep(index.targets, None, "")
    count_exprs = "count(distinct number)", "count(data)", "count(block)"
    num_shards, num_copies, num_blocks = tiles.selectExpr(*count_exprs).first()
    assert num_copies == 2 * num_shards < num_blocks == num_shards * index.blocks.count


def test_building_shard_has_low_memory_overhead():
    table = vectors()
    assert measure_peak_bytes(lambda: QueryShard.of(table)) < 28 * NUM_ENTRIES


def test_serializing_shard_avoids_extra_buffer_copy():
    shard = QueryShard.of(vectors())
    mock_df = MagicMock()
    mock_cls = MagicMock()
    serialized = []
    mock_cls.of.return_value = shard
    sweep_join._serialize_partitions(mock_df, mock_cls)
    serialize, _ = mock_df.groupBy().applyInArrow.call_args.args
    assert (
        measure_peak_bytes(
            lambda: serialized.append(serialize(pa.table({"number": [0]})))
        )
        < 8 * NUM_ENTRIES
    )
    restored = from_bytes(QueryShard, serialized[0]["data"][0].as_buffer())
    assert all(map(np.array_equal, restored.vectors, shard.vectors))


def test_indexing_block_avoids_wide_copies_of_postings():
    table = vectors()
    assert measure_peak_bytes(lambda: TargetBlock.of(table)) < 42 * NUM_ENTRIES


def test_large_shard_yields_neighbor_lists_in_chunks():
    count, k = 12_000, 30
    shard = QueryShard.of(vectors(count, 2, 1))
    block = TargetBlock.of(vectors(k + 1, 2, 1))
    chunks = list(neighbors._sweep_top_k(shard, iter([block]), k))
    neighbor_lists = pa.concat_tables(chunks)
    assert max(map(len, chunks)) < count / 2
    assert neighbor_lists["signature"].equals(shard.labels["signature"])
    assert neighbor_lists["neighbor_id"].to_pylist() == [list(range(k))] * count
