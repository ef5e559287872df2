"""Exact similarity join of sparse unit vectors, computed in tiles of bounded size.

Targets that fit in one task are replicated to each query shard, as in a broadcast join. Otherwise,
vectors are joined on their prefix terms (see ``prefix_join``). That cost is quadratic in vector
length, and a very long vector shares terms with most others anyway, so long vectors are compared
against whole blocks instead. All strategies produce the same scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when, xxhash64

from cartreel.kernels.postings import ThresholdFn, Scores, scores_above_threshold
from cartreel.kernels.products import encode_entries
from cartreel.operators.joins import lookup, repartition_if_small
from cartreel.operators.prefix_join import in_term_order, join_on_prefixes
from cartreel.operators.tiles import (
    Tile,
    TileKernel,
    count_entries,
    score_tiles,
    tile_count,
)
from cartreel.session import run_concurrently, task_entries
from cartreel.sources.scratch import materialize

# Vectors with more terms than this use the blockwise join instead of the prefix join.
LONG_VECTOR = 512

# A query and a target that match on these columns are the same vector, shuffled as a single row.
_IDENTITY = ["catalog_id", "signature"]


def join_on_terms(
    queries: DataFrame,
    targets: DataFrame,
    add_thresholds: Callable[[DataFrame], DataFrame],
    kernel: TileKernel,
    schema: str,
) -> DataFrame:
    """Join queries to targets and return the output of ``kernel`` for every tile.

    Both sides must be materialized and share a schema: a unique ``catalog_id``, ``signature``,
    ``terms``, ``weights``, ``doc_freqs``, and any other numeric columns that the kernel needs.

    If the targets do not fit in one tile, ``add_thresholds`` takes the output of ``in_term_order``
    and adds a per-query score threshold, ``floor``, shared by all of that query's tiles. Every
    score that meets it is computed in full in some tile; other tiles may emit the same pair with a
    lower, partial score.
    """
    spark = targets.sparkSession
    n_query_entries, n_target_entries = _sizes(queries, targets)
    if n_target_entries <= task_entries(spark):
        return join_single_block(queries, targets, n_query_entries, kernel, schema)

    vectors = add_thresholds(
        in_term_order(_union_with_roles(queries, targets).drop("signature"))
    )
    is_long = F.size("weights") > LONG_VECTOR
    prefix_result, block_results = run_concurrently(
        spark,
        lambda: join_on_prefixes(vectors.filter(~is_long), kernel, schema),
        lambda: list(_join_long_vectors(vectors, is_long, kernel, schema)),
    )
    return reduce(DataFrame.unionByName, block_results, prefix_result)


def join_single_block(
    queries: DataFrame, targets: DataFrame, load: int, kernel: TileKernel, schema: str
) -> DataFrame:
    """Join queries with ``load`` total entries to targets that fit one task, one tile per query."""
    probe_side = _with_tile_roles(queries, asks=True, holds=False).withColumn(
        "floor", lit(0.0)
    )
    build_side = _with_tile_roles(targets, asks=False, holds=True)
    return _score_blockwise(probe_side, build_side, load, 1, kernel, schema)


def _join_long_vectors(
    vectors: DataFrame, is_long: Column, kernel: TileKernel, schema: str
) -> Iterator[DataFrame]:
    """Yield the output of ``kernel`` for all query-target pairs in which either vector is long.

    Long queries form the build side and are scored against every vector in both directions. Long
    target-only vectors share that pass unless they have more entries than the long queries, in
    which case they get a separate pass.
    """
    spark = vectors.sparkSession
    is_query = col("is_query")
    is_target = col("is_target")
    all_rows = lit(True)
    is_short_query = is_query & ~is_long
    conditions = all_rows, is_short_query, is_long & is_query, is_long & ~is_query
    sizes = vectors.agg(
        *(F.sum(when(cond, F.size("weights"))) for cond in conditions)
    ).first()
    total_size, short_query_size, long_query_size, long_target_size = (
        size or 0 for size in sizes
    )
    passes = [(all_rows, total_size, is_long, long_query_size + long_target_size)]
    if long_target_size > long_query_size:
        passes = [
            (all_rows, total_size, is_long & is_query, long_query_size),
            (is_short_query, short_query_size, is_long & ~is_query, long_target_size),
        ]
    for probe_filter, probe_size, build_filter, build_size in passes:
        if probe_size and build_size:
            # Replicate the smaller side to keep all cores busy.
            blocks = (
                tile_count(spark, build_size)
                if probe_size < build_size
                else -(-build_size // task_entries(spark))
            )
            probe_side = _with_tile_roles(
                vectors.filter(probe_filter), asks=is_short_query, holds=is_target
            )
            build_side = _with_tile_roles(
                vectors.filter(build_filter), asks=is_query, holds=is_target
            )
            yield _score_blockwise(
                probe_side, build_side, probe_size, blocks, kernel, schema
            )


def _with_tile_roles(
    vectors: DataFrame, asks: Column | bool, holds: Column | bool
) -> DataFrame:
    """Flag each vector as a query (``asks``) or target (``holds``) for its tile's other side."""
    return vectors.withColumns({"asks": lit(asks), "holds": lit(holds)})


def _union_with_roles(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Union both sides into one row per vector, with ``is_query`` and ``is_target`` flags."""
    flagged_targets = repartition_if_small(targets).withColumn("is_target", lit(True))
    if queries is targets:
        return flagged_targets.withColumn("is_query", lit(True))
    queries = queries.withColumn("is_query", lit(True))
    query_keys = materialize(queries.select(*_IDENTITY, "is_query"))
    flagged_targets = lookup(flagged_targets, query_keys, _IDENTITY, "left")
    unmatched_queries = lookup(
        queries, materialize(targets.select(*_IDENTITY)), _IDENTITY, "left_anti"
    )
    return flagged_targets.unionByName(
        unmatched_queries, allowMissingColumns=True
    ).fillna(False)


def _sizes(*sides: DataFrame) -> list[int]:
    count_jobs = (partial(count_entries, side, "weights") for side in sides)
    return run_concurrently(sides[0].sparkSession, *count_jobs)


def _score_blockwise(
    probe_side: DataFrame,
    build_side: DataFrame,
    load: int,
    blocks: int,
    kernel: TileKernel,
    schema: str,
) -> DataFrame:
    """Score the probe side against each block of the build side, in both directions.

    ``load`` is the probe side's total entry count, and ``blocks`` is the number of blocks.
    """
    block_id = pmod(xxhash64("catalog_id", lit("block")), lit(blocks))

    def score_tile(queries: pa.Table, targets: pa.Table) -> Iterator[pa.Table]:
        def compute_scores(threshold_fn: ThresholdFn) -> Iterator[Scores]:
            def get_thresholds(partial_scores: Scores, n_rows: int) -> np.ndarray:
                return np.maximum(
                    threshold_fn(partial_scores, n_rows), queries["floor"][:n_rows]
                )

            return scores_above_threshold(
                *encode_entries(queries, targets), get_thresholds
            )

        return kernel(Tile(queries, targets, compute_scores))

    def score_both_directions(*sides: pa.Table) -> Iterator[pa.Table]:
        for left, right in permutations(sides):
            queries = left.filter(left["asks"])
            targets = right.filter(right["holds"])
            if len(queries) and len(targets):
                yield from score_tile(queries, targets)

    all_block_ids = explode(sequence(lit(0), lit(blocks - 1)))
    probe_side = probe_side.withColumn("block", all_block_ids).withColumn(
        "query_id", col("catalog_id")
    )
    unused_cols = ("signature", "doc_freqs", "rests", "packed")
    sides = (
        side.drop(*unused_cols)
        for side in (probe_side, build_side.withColumn("block", block_id))
    )
    return score_tiles(*sides, [load] * blocks, score_both_directions, schema)
