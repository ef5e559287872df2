"""Build a nearest-neighbor graph with NN-descent (Dong, Charikar and Li, 2011).

Neighbor lists are initialized from random-hyperplane LSH cells. Each pass then self-joins the
graph: a node's forward and reverse neighbors are compared pairwise, and each list keeps its best
candidates. A list whose entries are all links (pairs that meet the similarity threshold) can grow
up to ``max_neighbors``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    xxhash64,
)

from cartreel.kernels.forests import union_edges
from cartreel.llm.arrays import hash_rows
from cartreel.llm.corpus import Batches, settle
from cartreel.llm.vectors import group_by_cell, group_by_dimension
from cartreel.operators.joins import lookup
from cartreel.operators.ranking import first_per_group, top_k
from cartreel.sources.scratch import materialize

_MAX_HYPERPLANES = 48
_NO_THRESHOLD = -2.0


@dataclass(frozen=True)
class NNDescentSettings:
    """NN-descent search parameters.

    Two vectors are linked if their cosine similarity is at least ``threshold``. Each of the
    ``trees`` hyperplane sets partitions the vectors into cells of up to about ``cell_size``.
    Iteration stops after ``max_passes``, or when the fraction of new links in a pass is at most
    ``min_gain``.
    """

    threshold: float = 0.98
    neighbors: int = 8
    max_neighbors: int = 32
    trees: int = 4
    cell_size: int = 512
    max_passes: int = 8
    min_gain: float = 0.005

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.neighbors < self.max_neighbors):
            raise ValueError(f"Unsupported settings: {self}")


class NeighborGraph:
    """Neighbor lists for materialized ``nodes`` (``node, space, embedding``).

    Nodes are only compared within the same space. ``lists`` has columns
    ``node, other, cosine, rank, fresh``. ``bridges`` holds ``node, other`` edges that preserve the
    connectivity of every link found so far, including links that did not fit in any list. A
    ``probe`` node takes part in the search like any other, but is excluded from ``bridges``.
    """

    def __init__(self, nodes: DataFrame, settings: NNDescentSettings) -> None:
        self._nodes = nodes
        self._settings = settings
        self._trees = 0
        self._sizes = materialize(nodes.groupBy("space").agg(count("*").alias("size")))
        self.bridges = nodes.select("node", col("node").alias("other")).limit(0)
        self.lists = self.bridges.withColumns(
            {"cosine": lit(0.0), "rank": lit(0), "fresh": lit(False)}
        )

    @property
    def saturated(self) -> DataFrame:
        """Nodes whose neighbor lists have reached ``max_neighbors`` links."""
        return self.lists.filter(col("rank") == self._settings.max_neighbors).select(
            "node"
        )

    def refine(self, trees: int) -> None:
        """Seed the lists from additional hyperplane sets, then iterate until few links are new."""
        self._compare(self._hyperplane_cells(range(self._trees, self._trees + trees)))
        self._trees += trees
        for _ in range(self._settings.max_passes):
            self._compare(self._neighborhoods())
            links = self.lists.filter(col("cosine") >= self._settings.threshold)
            unsaturated_links = links.join(self.saturated, "node", "left_anti")
            total_count, new_count = unsaturated_links.agg(
                count("*"), count_if("fresh")
            ).first()
            if new_count <= self._settings.min_gain * total_count:
                break

    def _hyperplane_cells(self, seeds: range) -> DataFrame:
        """Return ``cell, node`` assignments, salting oversized cells (e.g. from near-duplicates)."""
        cell_size = self._settings.cell_size

        def assign_cells(batches: Batches) -> Batches:
            for columns, matrix in (
                block for batch in batches for block in group_by_dimension(batch)
            ):
                depths = np.ceil(
                    np.log2(np.maximum(columns["size"] / cell_size, 1))
                ).astype(int)
                for seed in seeds:
                    shape = (matrix.shape[1], _MAX_HYPERPLANES)
                    sign_bits = (
                        matrix @ np.random.default_rng(seed).standard_normal(shape) > 0
                    )
                    signatures = (
                        sign_bits @ (1 << np.arange(_MAX_HYPERPLANES))
                        & (1 << depths) - 1
                    )
                    keys = np.column_stack(
                        [columns["space"], np.full(len(signatures), seed), signatures]
                    )
                    cells = hash_rows(keys.view(np.uint64)).view(np.int64)
                    yield pa.record_batch({"cell": cells, "node": columns["node"]})

        nodes_with_size = lookup(
            self._nodes.select("node", "space", "embedding"), self._sizes, ["space"]
        )
        assignments = materialize(
            nodes_with_size.mapInArrow(assign_cells, "cell bigint, node bigint")
        )
        salt_counts = assignments.groupBy("cell").agg(
            ceil(count("*") / (2 * cell_size)).alias("ways")
        )
        with_salt_counts = lookup(
            assignments, materialize(salt_counts.filter("ways > 1")), ["cell"], "left"
        )
        salt = pmod(xxhash64("node", "cell"), col("ways"))
        return with_salt_counts.select(xxhash64("cell", salt).alias("cell"), "node")

    def _neighborhoods(self) -> DataFrame:
        """Return ``cell, node`` rows for each neighborhood that has a new entry.

        A neighborhood consists of a node's neighbors and its closest reverse neighbors.
        """
        forward = self.lists.selectExpr(
            "node as cell", "other as node", "cosine", "fresh"
        )
        reverse = self.lists.selectExpr("other as cell", "node", "cosine", "fresh")
        order_by = [desc("cosine"), "node"]
        reverse = first_per_group(reverse, ["cell"], order_by, self._settings.neighbors)
        return (
            forward.unionByName(reverse)
            .groupBy("cell")
            .agg(collect_set("node").alias("members"), bool_or("fresh").alias("fresh"))
            .filter("fresh")
            .select("cell", explode("members").alias("node"))
        )

    def _compare(self, members: DataFrame) -> None:
        """Compare each cell's members pairwise and merge the candidates into the neighbor lists."""
        settings = self._settings
        kth_neighbors = self.lists.filter(col("rank") == settings.neighbors)
        cutoffs = kth_neighbors.select(
            "node", least("cosine", lit(settings.threshold)).alias("floor")
        )
        vectors = self._nodes.select("node", "probe", "embedding").join(
            cutoffs, "node", "left"
        )

        def generate_candidates(batches: Batches) -> Batches:
            for cells in group_by_cell(batches):
                pairs = [
                    _candidate_pairs(columns, matrix, settings)
                    for columns, matrix in cells
                ]
                node, other, cosine = map(np.concatenate, zip(*pairs))
                cosine = pa.array(cosine, mask=np.isnan(cosine))
                yield pa.record_batch({"node": node, "other": other, "cosine": cosine})

        member_vectors = members.join(vectors.fillna({"floor": _NO_THRESHOLD}), "node")
        cells = member_vectors.repartition("cell").sortWithinPartitions("cell", "node")
        candidates = settle(
            cells.mapInArrow(
                generate_candidates, "node bigint, other bigint, cosine double"
            )
        )
        self.bridges = self.bridges.unionByName(
            candidates.filter("cosine is null").drop("cosine")
        )

        existing = self.lists.drop("rank").withColumn("fresh", lit(False))
        merged = (
            existing.unionByName(
                candidates.filter("cosine is not null").withColumn("fresh", lit(True))
            )
            .groupBy("node", "other")
            .agg(F.max("cosine").alias("cosine"), bool_and("fresh").alias("fresh"))
        )
        ranked = top_k(
            merged, ["node"], [desc("cosine"), "other"], settings.max_neighbors
        )
        should_keep = (col("rank") <= settings.neighbors) | (
            col("cosine") >= settings.threshold
        )
        self.lists = settle(ranked.filter(should_keep))


def _candidate_pairs(
    columns: dict[str, np.ndarray], matrix: np.ndarray, settings: NNDescentSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a cell's candidate neighbor pairs, followed by its bridge edges with a NaN cosine."""
    nodes = columns["node"]
    cosines = matrix @ matrix.T
    np.fill_diagonal(cosines, -np.inf)
    is_linked = cosines >= settings.threshold
    cutoffs = columns["floor"]
    if len(nodes) > settings.neighbors:
        top_cosines = np.sort(cosines, axis=1)[:, ::-1][:, : settings.max_neighbors]
        link_cutoffs = np.maximum(top_cosines[:, -1], settings.threshold)
        cutoffs = np.maximum(
            cutoffs, np.minimum(top_cosines[:, settings.neighbors - 1], link_cutoffs)
        )
    left, right = np.nonzero(cosines >= cutoffs[:, None])
    pair_cosines = cosines[left, right]
    is_linked &= ~(columns["probe"][:, None] | columns["probe"])
    if is_linked.any():
        roots = union_edges(np.arange(len(nodes)), *np.nonzero(is_linked))
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        left = np.append(left, non_roots)
        right = np.append(right, roots[non_roots])
        pair_cosines = np.append(pair_cosines, np.full(len(non_roots), np.nan))
    return nodes[left], nodes[right], pair_cosines
