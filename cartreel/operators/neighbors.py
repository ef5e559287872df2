"""Exact top-k nearest neighbor search over films.

A naive self-join on terms would produce a row for every pair of films that share a word, about a
quarter of all pairs. Instead, each query gets a lower bound on its k-th best score, only candidates
that may exceed the bound are fully scored, and each task emits only its top matches. A catalog too
large for one task is indexed once and searched block by block (see ``sweep_join``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    inline,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from cartreel.functions.numbers import SCORE_DECIMALS, score_desc
from cartreel.functions.parsing import evaluate_once
from cartreel.kernels.layout import (
    to_list_array,
    flatten_lists,
    stable_lexsort,
    position_in_row,
)
from cartreel.kernels.postings import Scores
from cartreel.kernels.selection import first_of_each, kth_highest_score, gaps_from_max
from cartreel.kernels.sweeps import (
    TargetBlock,
    ShardBlockPair,
    QueryShard,
    TopKAccumulator,
)
from cartreel.operators.joins import fits_broadcast, lookup
from cartreel.operators.ranking import first_per_group, top_k
from cartreel.operators.sweep_join import TargetBlocks
from cartreel.operators.term_join import join_single_block
from cartreel.operators.tfidf import (
    CATALOG_ORDER,
    FILM_KEY,
    TextModel,
    to_term_lists,
    limit_duplicate_vectors,
    to_shared_term_lists,
)
from cartreel.operators.tiles import Tile, count_entries
from cartreel.session import run_concurrently
from cartreel.sources.scratch import materialize

DEFAULT_NUM_NEIGHBORS = 30

# "first" drops the top-ranked film, which is the seed itself unless an earlier film has the same
# description. "seed" drops the seed regardless of its rank.
ExcludeMode = Literal["first", "seed"]

_NEIGHBOR_FIELDS = ["neighbor_id", "row_no", "score"]
_NEIGHBOR_LIST_TYPE = (
    "array<struct<neighbor_id: bigint, row_no: bigint, score: double>>"
)
_MIN_SCORE = 10.0**-SCORE_DECIMALS

# A tile flushes its neighbor lists once they exceed this many scores, regardless of query count.
_MAX_BUFFERED_SCORES = 250_000

# Matches are copied when a task emits them, so a shard emits its lists in chunks of this size.
_MATCHES_PER_CHUNK = 125_000


@dataclass(frozen=True)
class NeighborIndex:
    """An index over a text model for finding each film's ``k`` nearest neighbors.

    Films are ranked by similarity and then by ``row_no``, so short lists are padded with
    ``fillers``: the first films in the catalog, each with a score of 0.
    """

    model: TextModel
    k: int
    exclude: ExcludeMode
    targets: DataFrame
    blocks: TargetBlocks | None
    fillers: Column

    @classmethod
    def of(
        cls,
        model: TextModel,
        k: int = DEFAULT_NUM_NEIGHBORS,
        exclude: ExcludeMode = "first",
    ) -> NeighborIndex:
        if exclude not in get_args(ExcludeMode):
            raise ValueError(
                f"exclude must be one of {get_args(ExcludeMode)}, not {exclude!r}"
            )
        targets, first_films = run_concurrently(
            model.films.sparkSession,
            lambda: limit_duplicate_vectors(to_shared_term_lists(model.vectors), k + 1),
            lambda: model.films.orderBy(*CATALOG_ORDER).select(*FILM_KEY).take(k + 1),
        )
        return cls(
            model,
            k,
            exclude,
            targets,
            _build_target_index(targets),
            _zero_score_neighbors(first_films),
        )

    def lists(self, seeds: DataFrame | None = None) -> DataFrame:
        """Return ranked ``neighbors`` for every film, or for each ``catalog_id`` in ``seeds``."""
        query_films = (
            self.model.films if seeds is None else seeds.select("catalog_id").distinct()
        )
        signatures = self.model.vectors.select("catalog_id", "signature")
        query_signatures = query_films.select("catalog_id").join(
            signatures, "catalog_id", "left"
        )
        queries = self.targets.filter("copy = 1")
        if seeds is not None:
            queries = _filter_by_signatures(queries, query_signatures)
        matches = _find_top_matches(queries, self.targets, self.blocks, self.k + 1)
        neighbors = evaluate_once(self._final_list(col("neighbors"))).alias("neighbors")
        return lookup(query_signatures, matches, ["signature"], "left").select(
            "catalog_id", neighbors
        )

    def _final_list(self, matches: Column) -> Column:
        matched_ids = matches["neighbor_id"]
        padding = F.filter(
            self.fillers, lambda film: ~array_contains(matched_ids, film.neighbor_id)
        )
        ranking = (
            when(matches.isNull(), self.fillers)
            .when(size(matches) <= self.k, concat(matches, padding))
            .otherwise(matches)
        )
        if self.exclude == "first":
            return F.slice(ranking, 2, self.k)
        return exclude_self(ranking, self.k)


def external_neighbor_lists(
    model: TextModel, vectors: DataFrame, k: int = 10
) -> DataFrame:
    """Return up to ``k`` of the model's films scoring above 0 for each ``transform`` vector."""
    queries, targets = run_concurrently(
        vectors.sparkSession,
        lambda: limit_duplicate_vectors(to_term_lists(vectors), 1),
        lambda: limit_duplicate_vectors(to_term_lists(model.vectors), k),
    )
    query_signatures = vectors.select("catalog_id", "signature")
    matches = _find_top_matches(queries, targets, _build_target_index(targets), k)
    return lookup(query_signatures, matches, ["signature"]).drop("signature")


def varied_neighbor_rows(
    model: TextModel, families: DataFrame, seeds: DataFrame, k: int
) -> DataFrame:
    """Return the best film from each of a seed's ``k`` nearest families, excluding its own.

    The output schema matches ``explode_neighbors``. ``families`` must be materialized and map every
    film to a ``family_id``. Short lists are padded with zero-score families, ordered by first film.
    """
    vectors = limit_duplicate_vectors(to_shared_term_lists(model.vectors), 1).join(
        families, "catalog_id"
    )
    targets = materialize(vectors)
    signatures = model.vectors.select("catalog_id", "signature")
    query_signatures = materialize(
        families.join(seeds, "catalog_id", "left_semi").join(
            signatures, "catalog_id", "left"
        )
    )
    queries = _filter_by_signatures(targets, query_signatures)
    matches = _find_top_matches(queries, targets, _build_target_index(targets), k)
    seed_families = query_signatures.withColumnRenamed("family_id", "own_family")
    scored = lookup(seed_families, matches, ["signature"], "left")

    members = model.films.select(*FILM_KEY).join(families, "catalog_id")
    first_per_family = first_per_group(members, ["family_id"], CATALOG_ORDER)
    padding = _zero_score_neighbors(
        first_per_family.orderBy(*CATALOG_ORDER).take(k + 1)
    )
    # A list of ``k`` matches already covers ``k`` other families, so it needs no padding.
    neighbors = coalesce("neighbors", array().cast(_NEIGHBOR_LIST_TYPE))
    padded = when(size(neighbors) < k, concat(neighbors, padding)).otherwise(neighbors)
    candidates = materialize(scored.select("catalog_id", "own_family", inline(padded)))
    with_family = lookup(
        candidates, families.toDF("neighbor_id", "family_id"), ["neighbor_id"]
    )
    cross_family = with_family.filter("family_id != own_family").repartition(
        "catalog_id"
    )
    order_by = [score_desc("score"), "row_no", "neighbor_id"]
    best_per_family = first_per_group(
        cross_family, ["catalog_id", "family_id"], order_by
    )
    ranked = top_k(best_per_family, ["catalog_id"], order_by, k)
    return ranked.select("catalog_id", "rank", "neighbor_id", "score")


def explode_neighbors(neighbor_lists: DataFrame) -> DataFrame:
    """Explode neighbor lists into rows of ``catalog_id, rank, neighbor_id, score``."""
    exploded = neighbor_lists.select(
        "catalog_id", posexplode("neighbors").alias("position", "neighbor")
    )
    return exploded.selectExpr(
        "catalog_id", "position + 1 as rank", "neighbor.neighbor_id", "neighbor.score"
    )


def collect_neighbors(scored: DataFrame, k: int) -> DataFrame:
    """Materialize the top ``k`` films per signature as a ranked ``neighbors`` array."""
    ranked = top_k(
        scored, ["signature"], [score_desc("score"), "row_no", "neighbor_id"], k
    )
    entry = struct("rank", struct("neighbor_id", "row_no", "score").alias("neighbor"))
    neighbors = sort_array(collect_list(entry))["neighbor"]
    return materialize(ranked.groupBy("signature").agg(neighbors.alias("neighbors")))


def exclude_self(neighbors: Column, k: int) -> Column:
    """Return the first ``k`` neighbors, excluding the row's own ``catalog_id``."""
    others = F.filter(neighbors, lambda film: film.neighbor_id != col("catalog_id"))
    return F.slice(others, 1, k)


def _zero_score_neighbors(films: list[Row]) -> Column:
    """Build a literal neighbor array in which every film has a score of 0."""
    entries = ", ".join(
        f"struct({film.catalog_id}L, {film.row_no}L, 0D)" for film in films
    )
    return expr(f"array({entries})").cast(_NEIGHBOR_LIST_TYPE)


def _filter_by_signatures(vectors: DataFrame, query_signatures: DataFrame) -> DataFrame:
    """Filter materialized vectors by signature, joining on ids as they are cheaper to broadcast."""
    signatures = query_signatures.select("signature").distinct()
    query_ids = materialize(
        vectors.join(signatures, "signature", "left_semi").select("catalog_id")
    )
    filtered = lookup(vectors, query_ids, ["catalog_id"], "left_semi")
    return filtered if fits_broadcast(query_ids) else materialize(filtered)


def _build_target_index(targets: DataFrame) -> TargetBlocks | None:
    return TargetBlocks.of(targets.drop("signature", "copy"))


def _find_top_matches(
    queries: DataFrame, targets: DataFrame, blocks: TargetBlocks | None, k: int
) -> DataFrame:
    """Materialize the ranked ``neighbors`` scoring above 0 for queries with distinct signatures.

    If films have a ``family_id``, a query's top matches may be spread over several lists.
    """
    if blocks is None:
        sides = (side.drop("copy") for side in (queries, targets))
        query_load = count_entries(queries, "weights")
        schema = f"catalog_id long, neighbors {_NEIGHBOR_LIST_TYPE}"
        matches = join_single_block(
            *sides, query_load, partial(_tile_top_k, k=k), schema
        )
        with_signature = matches.join(
            queries.select("catalog_id", "signature"), "catalog_id"
        )
        return materialize(with_signature.drop("catalog_id"))
    # Spark needs less memory to sort rows with primitive arrays than with arrays of structs.
    schema = "signature string, neighbor_id array<long>, row_no array<long>, score array<double>"
    matches = blocks.sweep(queries, partial(_sweep_top_k, k=k), schema, k)
    if "family_id" not in targets.columns:
        sorted_matches = matches.repartition("signature").sortWithinPartitions(
            "signature"
        )
        matches = sorted_matches.mapInArrow(partial(_merge_top_k_lists, k=k), schema)
    return materialize(
        matches.select("signature", arrays_zip(*_NEIGHBOR_FIELDS).alias("neighbors"))
    )


def _sweep_top_k(
    shard: QueryShard, blocks: Iterator[TargetBlock], k: int
) -> Iterator[pa.Table]:
    """Like ``_tile_top_k``, but over any number of blocks and with one array per neighbor field."""
    by_family = "family_id" in shard.labels.column_names
    excluded_families = shard.labels["family_id"].to_numpy() if by_family else None
    accumulator = TopKAccumulator(len(shard.labels), k, SCORE_DECIMALS)
    for block in blocks:
        films = block.labels.select(
            [*FILM_KEY, "family_id" if by_family else "catalog_id"]
        )
        accumulator.search(
            ShardBlockPair(shard, block),
            TopKAccumulator.targets(*films.columns),
            excluded_families,
        )
    chunk_size = max(_MATCHES_PER_CHUNK // k, 1)
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(shard.labels), chunk_size)
    ):
        rows, films, scores = accumulator.entries(chunk)
        signatures = shard.labels["signature"][chunk]
        yield _build_neighbor_table(
            signatures, rows, [films["id"], films["order"], scores]
        )


def _merge_top_k_lists(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Merge each signature's lists into its top ``k``. Batches must be sorted by signature.

    The last signature of a batch is carried over, as it may continue in the next batch.
    """
    carryover = pa.table({})
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*carryover.to_batches(), batch])
        signatures = table["signature"].combine_chunks().dictionary_encode()
        rows = signatures.indices.to_numpy()[flatten_lists(table["score"])[0]]
        ids, row_nos, scores = fields = [
            pc.list_flatten(table[n]).to_numpy() for n in _NEIGHBOR_FIELDS
        ]
        order = stable_lexsort(
            rows, gaps_from_max(scores, SCORE_DECIMALS), row_nos, ids
        )
        top_indices = order[position_in_row(rows) < k]
        merged = _build_neighbor_table(
            signatures.dictionary,
            rows[top_indices],
            [field[top_indices] for field in fields],
        )
        carryover = merged[-1:].cast(batch.schema)
        yield from merged[:-1].cast(batch.schema).to_batches()
    yield from carryover.to_batches()


def _build_neighbor_table(
    signatures: pa.Array, rows: np.ndarray, fields: list[np.ndarray]
) -> pa.Table:
    list_arrays = (
        to_list_array(rows, pa.array(field), len(signatures)) for field in fields
    )
    return pa.table([signatures, *list_arrays], ["signature", *_NEIGHBOR_FIELDS])


def _tile_top_k(tile: Tile, k: int) -> Iterator[pa.Table]:
    """Yield the top ``k`` matches for each query in a tile.

    If films have a ``family_id``, only the best film of each other family can match. A query whose
    scores span several buffer flushes may get several lists.
    """
    ids, row_nos = (tile.targets[name].to_numpy() for name in FILM_KEY)
    by_family = "family_id" in tile.targets.column_names
    groups = tile.targets["family_id"].to_numpy() if by_family else ids
    tie_ranks = np.argsort(np.lexsort((ids, row_nos)))

    def select_top_k(scores: Scores) -> Scores:
        eligible = np.round(scores.values, SCORE_DECIMALS) >= _MIN_SCORE
        if by_family:
            eligible &= (
                groups[scores.columns]
                != tile.queries["family_id"].to_numpy()[scores.rows]
            )
        rows, columns, values = scores = scores.at(eligible)
        order = stable_lexsort(
            rows, gaps_from_max(values, SCORE_DECIMALS), tie_ranks[columns]
        )
        order = order[first_of_each(rows[order], groups[columns[order]])]
        return scores.at(order[position_in_row(rows[order]) < k])

    def compute_lower_bounds(partial_scores: Scores, num_queries: int) -> np.ndarray:
        rows, _, values = select_top_k(partial_scores) if by_family else partial_scores
        return kth_highest_score(rows, values, k, num_queries)

    def to_table(top_scores: Scores) -> pa.Table:
        query_indices, rows = np.unique(top_scores.rows, return_inverse=True)
        fields = [
            ids[top_scores.columns],
            row_nos[top_scores.columns],
            top_scores.values,
        ]
        neighbors = pa.StructArray.from_arrays(fields, _NEIGHBOR_FIELDS)
        neighbor_lists = to_list_array(rows, neighbors, len(query_indices))
        return pa.table(
            {
                "catalog_id": tile.queries["catalog_id"].take(query_indices),
                "neighbors": neighbor_lists,
            }
        )

    buffer, num_buffered = [], 0
    for scores in tile.scores(compute_lower_bounds):
        buffer.append(scores)
        num_buffered += len(scores.rows)
        if num_buffered > 2 * _MAX_BUFFERED_SCORES:
            buffer = [select_top_k(Scores.joined(buffer))]
            num_buffered = len(buffer[0].rows)
            if num_buffered > _MAX_BUFFERED_SCORES:
                yield to_table(buffer.pop())
                num_buffered = 0
    if buffer:
        yield to_table(select_top_k(Scores.joined(buffer)))
