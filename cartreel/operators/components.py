"""Connected components in a number of passes logarithmic in the graph size.

Uses the star operations of Kiveris et al. (2014), "Connected Components in MapReduce and Beyond",
with the small-star step extended to merge all nodes that are connected within a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from cartreel.kernels.forests import union_edges
from cartreel.operators.joins import lookup
from cartreel.session import task_entries
from cartreel.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the ``node, other`` edges to the smallest node in its component.

    Returns ``node, root`` rows. Roots themselves are omitted.
    """
    oriented_edges = edges.filter("node != other").select(
        greatest("node", "other").alias("node"), least("node", "other").alias("root")
    )
    contract = partial(_contract_partition, budget=task_entries(edges.sparkSession))
    while True:
        sorted_edges = oriented_edges.repartition("node").sortWithinPartitions("node")
        forest = materialize(
            sorted_edges.mapInArrow(contract, "node bigint, root bigint")
        )
        if _are_disjoint_stars(forest):
            return forest
        parents = forest.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("parent")
        )
        oriented_edges = lookup(forest, parents, ["root"], "left").select(
            "node", coalesce("parent", "root").alias("root")
        )


def _contract_partition(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    """Contract edges sorted by node into stars, buffering fewer than ``2 * budget`` edges."""
    buffer: list[np.ndarray] = []
    for batch in batches:
        edges = np.column_stack([column.to_numpy() for column in batch.columns])
        for start in range(0, len(edges), budget):
            buffer.append(edges[start : start + budget])
            if sum(map(len, buffer)) >= budget:
                stars = _to_star_edges(np.concatenate(buffer))
                # The last node may have more edges in the next chunk, so carry its edge over.
                buffer = [stars[-1:]]
                yield pa.record_batch(list(stars[:-1].T), ["node", "root"])
    if buffer:
        yield pa.record_batch(
            list(_to_star_edges(np.concatenate(buffer)).T), ["node", "root"]
        )


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to its component's smallest node, sorted by node."""
    nodes, node_idx = np.unique(edges.ravel(), return_inverse=True)
    roots = nodes[union_edges(np.arange(len(nodes)), node_idx[0::2], node_idx[1::2])]
    return np.column_stack([nodes, roots])[nodes != roots]


def _are_disjoint_stars(forest: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = forest.select(posexplode(array("node", "root")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("end").alias("end"), count("*").alias("edges")
    )
    return degrees.filter((col("end") == 0) & (col("edges") > 1)).isEmpty()
