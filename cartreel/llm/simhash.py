"""Near-duplicate detection with SimHash (Charikar, 2002) and pivot-based filtering.

A pivot table holds the Hamming distances from each distinct fingerprint to 64 reference
fingerprints. By the triangle inequality, two fingerprints within the radius differ by at most the
radius in each coordinate, so other pairs are pruned and only the rest are compared bit by bit.

The table also determines partitioning. One pivot is zero, and 32 have two bits set each. Relative
to the zero pivot, the distance to such a pivot depends only on its own two bits. If these pivots
are split into ``radius + 3`` bands, close fingerprints therefore agree on three whole bands. Each
combination of three bands defines a grid, and close fingerprints share a cell in at least one. To
handle skew, a hot cell is split by salting, and each pair of salts is compared as a separate cell.
"""

from __future__ import annotations

from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, ceil, col, expr

from cartreel.kernels.forests import union_edges
from cartreel.llm.arrays import RaggedArray, expand_counts, hash_rows, splitmix64
from cartreel.llm.corpus import Batches, RowKey, hide_columns, map_texts, rebatch_by_key
from cartreel.llm.groups import min_member, with_representatives
from cartreel.llm.planes import to_byte_planes
from cartreel.llm.slice_hashes import xxh64_slices
from cartreel.llm.splitting import lower_ascii, split_words
from cartreel.operators.joins import lookup
from cartreel.sources.scratch import materialize

_HASH_SEED = 42
_MIN_MATCHING_BANDS = 3
_BAND_PIVOTS = np.uint64(3) << np.arange(0, 64, 2, dtype=np.uint64)
_PIVOTS = np.concatenate(
    [np.zeros(1, np.uint64), _BAND_PIVOTS, splitmix64(np.arange(1, 32))]
)

# Cells with more fingerprints than this are split. Sizes are sampled and affect only partitioning.
CELL_SIZE = 4096
_SAMPLES_PER_CELL = 64


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, fingerprint, component_id`` for every row.

    A fingerprint bit is set if it is set in over half of the XXH64 hashes of the text's shingles,
    computed after ASCII lowercasing. A text shorter than one shingle counts as a single shingle.
    Texts are linked if their Hamming distance is at most ``radius``, with no false negatives, and
    ``component_id`` is the smallest id in the connected component.

    Null or blank text has fingerprint zero and is linked like any other. Rows with a duplicate id
    are separate documents. A component whose ids are all null has a null ``component_id``. Empty
    input gives empty output. Texts are never truncated, and other columns are ignored.
    """
    fingerprints_df, clusters_df = _classes(
        docs, RowKey.of(docs), shingle_words, radius
    )
    components_df = materialize(
        clusters_df.select("node", col("leader.id").alias("component_id"))
    )
    joined_df = lookup(fingerprints_df, components_df, ["node"])
    return joined_df.select("doc_id", col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one unchanged row per ``simhash_groups`` component: the one with the smallest id."""
    df, restore_columns = hide_columns(docs, "doc_id", "text")
    row_key = RowKey.of(df)
    _, clusters_df = _classes(df, row_key, shingle_words, radius)
    representatives_df = materialize(
        clusters_df.filter("first.row = leader.row").select("first.row")
    )
    return restore_columns(
        row_key.distinct(df).join(representatives_df, "row", "left_semi")
    )


def build_similarity_edges(nodes_df: DataFrame, radius: int) -> DataFrame:
    """Return ``node, other`` edges connecting the distinct ``node`` fingerprints within the radius.

    Each task emits a spanning forest of the edges it finds rather than every edge.
    """
    if not 0 <= radius <= len(_BAND_PIVOTS) - _MIN_MATCHING_BANDS:
        raise ValueError(f"Unsupported radius: {radius}")
    bands = np.array_split(
        np.arange(1, len(_BAND_PIVOTS) + 1), radius + _MIN_MATCHING_BANDS
    )
    grids = [
        np.concatenate(grid_bands)
        for grid_bands in combinations(bands, _MIN_MATCHING_BANDS)
    ]

    def compute_cells(batches: Batches) -> Batches:
        for batch in batches:
            distances = _pivot_distances(batch["node"].to_numpy())
            relative_distances = distances - distances[:, :1]
            for grid_id, pivots in enumerate(grids):
                coordinates = np.zeros_like(distances)
                coordinates[:, pivots] = relative_distances[:, pivots]
                cells = hash_rows(coordinates.view(np.uint64)) + np.uint64(grid_id)
                yield pa.record_batch(
                    {"cell": cells.view(np.int64), "node": batch["node"]}
                )

    def find_edges(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "cell"):
            yield _spanning_forest_edges(
                batch["cell"].to_numpy(), batch["node"].to_numpy(), radius
            )

    def assign_cells(df: DataFrame) -> DataFrame:
        return df.select("node").mapInArrow(compute_cells, "cell bigint, node bigint")

    cells_df = assign_cells(nodes_df)
    sample_df = assign_cells(nodes_df.sample(_SAMPLES_PER_CELL / CELL_SIZE, seed=0))
    n_salts = ceil(F.count("*") / _SAMPLES_PER_CELL).alias("ways")
    hot_cells_df = materialize(
        sample_df.groupBy("cell").agg(n_salts).filter("ways > 1")
    )
    if not hot_cells_df.isEmpty():
        cells_df = (
            lookup(cells_df, hot_cells_df, ["cell"], "left")
            .fillna({"ways": 1})
            .withColumn("own", expr("pmod(xxhash64(node), ways)"))
            .withColumn("other", expr("explode(sequence(0, ways - 1))"))
            .selectExpr(
                "xxhash64(cell, least(own, other), greatest(own, other)) as cell",
                "node",
            )
        )
    sorted_df = cells_df.repartition("cell").sortWithinPartitions(
        "cell", bit_count("node")
    )
    return sorted_df.mapInArrow(find_edges, "node bigint, other bigint")


def _classes(
    docs: DataFrame, row_key: RowKey, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint as ``node``, and the distinct nodes with ``first, leader``."""
    texts_df = row_key.add(docs.select("doc_id", "text"))
    fingerprints_df = map_texts(
        texts_df,
        lambda batch: [_compute_fingerprints(batch, shingle_words)],
        "node bigint",
    )
    fingerprints_df = materialize(fingerprints_df)
    nodes_df = materialize(fingerprints_df.groupBy("node").agg(min_member("doc_id")))
    return fingerprints_df, with_representatives(
        nodes_df, build_similarity_edges(nodes_df, radius)
    )


def _compute_fingerprints(texts: RaggedArray, shingle_words: int) -> np.ndarray:
    words, word_offsets = split_words(lower_ascii(texts))
    delimited = words.terminated(ord(" "))
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_idx, shingle_idx = expand_counts(n_shingles)
    first_word_idx = word_offsets[text_idx] + shingle_idx
    starts = delimited.offsets[first_word_idx]
    stops = (
        delimited.offsets[
            np.minimum(first_word_idx + shingle_words, word_offsets[text_idx + 1])
        ]
        - 1
    )
    hashes = xxh64_slices(delimited.values, starts, stops - starts, _HASH_SEED)

    # Build a histogram of byte values per text, then convert it to counts of set bits.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bin_offsets = text_idx * 256
    histograms = (
        np.bincount(bin_offsets + plane, minlength=256 * len(texts))
        for plane in to_byte_planes(hashes)
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ byte_to_bits for histogram in histograms]
    )
    majority_bits = np.packbits(
        2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little"
    )
    return majority_bits.view("<i8").ravel()


def _pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ _PIVOTS).view(
        np.int8
    )


def _spanning_forest_edges(
    cells: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Return a spanning forest of the fingerprint pairs that share a cell and are within the radius.

    The input must be sorted by cell and then by distance to the first pivot.
    """
    nodes, node_idx = np.unique(fingerprints, return_inverse=True)
    distances = _pivot_distances(fingerprints)
    roots = np.arange(len(nodes))
    active = np.arange(len(fingerprints))
    for offset in count(1):
        active = active[active + offset < len(fingerprints)]
        active = active[cells[active] == cells[active + offset]]
        active = active[distances[active + offset, 0] - distances[active, 0] <= radius]
        if not len(active):
            break
        left = active[roots[node_idx[active]] != roots[node_idx[active + offset]]]
        left = left[
            np.abs(distances[left] - distances[left + offset]).max(axis=1) <= radius
        ]
        left = left[
            np.bitwise_count(
                (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
            )
            <= radius
        ]
        roots = union_edges(roots, node_idx[left], node_idx[left + offset])
    return pa.record_batch({"node": nodes, "other": nodes[roots]}).filter(
        nodes != nodes[roots]
    )
