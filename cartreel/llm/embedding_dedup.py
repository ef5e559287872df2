"""Near-duplicate detection for embeddings, using the thresholded edges of an NN-descent graph.

Identical vectors are deduplicated before the search. A neighbor list that is still saturated at its
maximum size is expanded to the node's whole connected component, and its links are counted instead
of stored. This way the list size limit drops no links, and a group's pairs are never materialized
as rows. Recall is audited against brute force on a sample, and the search is retried while it is
below the target.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from cartreel.llm.arrays import run_offsets, slices
from cartreel.llm.corpus import Batches, RowKey, settle
from cartreel.llm.groups import min_member, with_representatives
from cartreel.llm.neighbor_graph import NNDescentSettings, NeighborGraph
from cartreel.llm.vectors import Block, group_by_cell, group_by_dimension
from cartreel.operators.joins import lookup
from cartreel.sources.scratch import materialize

_LINK_COUNT_SCHEMA = "node bigint, links bigint"
_TILE_ROWS = 2048

# Guards the triangle inequality bound against floating-point rounding errors.
_SAFETY_MARGIN = 1e-9


@dataclass(frozen=True)
class RecallAudit:
    """Recall target, checked by comparing a fixed ``sample`` of distinct vectors with all rows.

    Links within large groups are easy to find, so vectors outside those groups must meet the target
    separately. Recall is undefined for a vector with no links, so up to ``probes`` such vectors get
    a synthetic neighbor exactly at the threshold. The search must find these probes, but they never
    appear in the output.

    Each retry doubles the number of hyperplane sets used to seed the neighbor lists.
    """

    min_recall: float = 0.95
    sample: int = 1024
    attempts: int = 5
    probes: int = 256

    def __post_init__(self) -> None:
        if self.sample < 1 or self.attempts < 1:
            raise ValueError(f"Unsupported audit: {self}")


@dataclass(frozen=True)
class EmbeddingGroups:
    """Near-duplicate groups. ``rows`` has columns ``vec_id, n_links, component_id, kept``.

    ``recalls`` holds the mean recall of the audited vectors, excluding exact duplicates, under the
    keys ``large_groups``, ``small_groups`` and ``probes``. Empty categories are omitted.
    """

    rows: DataFrame
    recalls: dict[str, float]

    @property
    def recall(self) -> float | None:
        """The minimum recall across categories, or None if there was nothing to audit."""
        return min(self.recalls.values(), default=None)


class RecallError(RuntimeError):
    """Raised when the search exhausts its attempts without passing the recall audit."""


def group_embeddings(
    vectors: DataFrame,
    settings: NNDescentSettings = NNDescentSettings(),
    audit: RecallAudit = RecallAudit(),
) -> EmbeddingGroups:
    """Group ``vec_id, embedding, label`` rows of the same label and dimension by cosine similarity.

    Every link meets the similarity threshold. ``n_links`` is the number of other rows linked
    directly, ``component_id`` is the smallest id in the connected component, and ``kept`` is true
    for rows with that id. Raises ``RecallError`` if the groups fail the recall audit.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Rows that share an id are treated as separate vectors, and duplicate rows
    link to each other. Null ids sort last. Empty input returns no rows, and other columns are
    ignored.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    rows = RowKey.of(vectors, "vec_id", ("embedding", "label")).add(vectors)
    digest = struct(xxhash64("label", "embedding"), xxhash64("embedding", "label"))
    rows = rows.withColumn("digest", when(_is_valid_embedding(), digest))
    nodes = materialize(
        rows.filter(col("digest").isNotNull())
        .groupBy(
            "digest", "embedding", xxhash64("label", size("embedding")).alias("space")
        )
        .agg(min_member("vec_id"), count("*").alias("copies"))
        .withColumn("node", col("first.row"))
    )

    node_vectors = nodes.select("node", "space", "copies", "embedding")
    sample = (
        node_vectors.orderBy(xxhash64("node"))
        .limit(audit.sample)
        .toArrow()
        .combine_chunks()
    )
    exact_counts = _count_exact_links(node_vectors, sample, settings.threshold)
    isolated = sample.filter(~np.isin(sample["node"], exact_counts.toArrow()["node"]))
    probes = _generate_probes(
        nodes.sparkSession, isolated[: audit.probes], settings.threshold
    )
    real_nodes = nodes.selectExpr("node", "space", "embedding", "false as probe")
    probe_nodes = probes.withColumn(
        "embedding", probes.embedding.cast(dict(real_nodes.dtypes)["embedding"])
    )
    graph = NeighborGraph(real_nodes.unionByName(probe_nodes.drop("other")), settings)
    for attempt in range(audit.attempts):
        graph.refine(settings.trees << max(attempt - 1, 0))
        link_counts = _count_links(nodes, graph, settings.threshold)
        recalls = _compute_recalls(
            link_counts, exact_counts, graph.lists, probes, settings.max_neighbors
        )
        if all(recall >= audit.min_recall for recall in recalls.values()):
            break
    else:
        raise RecallError(
            f"The audited recalls stay below {audit.min_recall}: {recalls}"
        )

    joined = lookup(rows.select("vec_id", "digest"), link_counts, ["digest"], "left")
    component = coalesce("component_id", "vec_id")
    result = joined.select(
        "vec_id",
        coalesce(col("links") + col("copies") - 1, lit(0)).alias("n_links"),
        component.alias("component_id"),
        col("vec_id").eqNullSafe(component).alias("kept"),
    )
    return EmbeddingGroups(result, recalls)


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)


def _count_links(nodes: DataFrame, graph: NeighborGraph, threshold: float) -> DataFrame:
    """Return ``node, digest, copies, component_id, links``, counting linked rows of other nodes."""
    saturated = graph.saturated.withColumn("saturated", lit(True))
    members = with_representatives(nodes, graph.bridges).join(saturated, "node", "left")
    members = materialize(members.fillna({"saturated": False}))

    edges = graph.lists.filter(col("cosine") >= threshold).select("node", "other")
    edges = edges.union(edges.select("other", "node")).distinct()
    unsaturated = members.filter("not saturated")
    edge_counts = edges.join(unsaturated.select("node"), "node").join(
        unsaturated.selectExpr("node as other", "copies as links"), "other"
    )
    counts = edge_counts.select("node", "links").unionByName(
        _count_saturated_links(members, threshold)
    )
    totals = counts.groupBy("node").agg(F.sum("links").alias("links"))
    components = members.select(
        "node", "digest", "copies", col("leader.id").alias("component_id")
    )
    return settle(components.join(totals, "node", "left").fillna({"links": 0}))


def _count_saturated_links(members: DataFrame, threshold: float) -> DataFrame:
    """Return partial counts ``node, links`` of intra-component links with a saturated endpoint.

    The *core* of a component is the set of its saturated nodes within half the threshold angle of
    their centroid. By the triangle inequality, all core nodes are linked to each other, so only
    pairs with an endpoint outside the core are compared.
    """
    members = members.select(
        "node", "copies", "saturated", "embedding", col("leader.row").alias("component")
    )
    centroids = materialize(
        members.filter("saturated")
        .select("component", posexplode(_l2_normalize(col("embedding"))))
        .groupBy("component", "pos")
        .agg(avg("col").alias("mean"))
        .groupBy("component")
        .agg(sort_array(collect_list(struct("pos", "mean")))["mean"].alias("center"))
    )
    similarity = _dot(_l2_normalize(col("embedding")), _l2_normalize(col("center")))
    near_centroid = coalesce(
        similarity >= math.sqrt((1 + threshold) / 2) + _SAFETY_MARGIN, lit(False)
    )
    candidates = lookup(members, centroids, ["component"])
    candidates = materialize(
        candidates.withColumn("core", col("saturated") & near_centroid).drop("center")
    )
    sizes = candidates.groupBy("component").agg(
        F.sum(when(col("core"), col("copies"))).alias("core_rows"),
        ceil(count_if(~col("core")) / _TILE_ROWS).alias("left_blocks"),
        ceil(count_if("saturated") / _TILE_ROWS).alias("right_blocks"),
    )
    candidates = lookup(candidates, materialize(sizes), ["component"])
    core_counts = candidates.filter("core").selectExpr(
        "node", "core_rows - copies as links"
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        blocks = {
            side: pmod(xxhash64("node"), col(f"{side}_blocks")),
            other_side: explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)),
        }
        return df.withColumns(blocks).select(
            xxhash64("component", "left", "right").alias("cell"),
            lit(side == "left").alias("on_left"),
            (col("saturated") & ~col("core")).alias("on_both"),
            *("node", "copies", "embedding"),
        )

    def count_partition(batches: Batches) -> Batches:
        for tiles in group_by_cell(batches):
            for columns, matrix in tiles:
                yield _count_tile_links(columns, matrix, threshold)

    left = assign_tiles(candidates.filter("not core"), "left", "right")
    right = assign_tiles(
        candidates.filter("saturated and left_blocks > 0"), "right", "left"
    )
    tiles = left.unionByName(right).repartition("cell").sortWithinPartitions("cell")
    return core_counts.unionByName(
        tiles.mapInArrow(count_partition, _LINK_COUNT_SCHEMA)
    )


def _count_tile_links(
    columns: dict[str, np.ndarray], matrix: np.ndarray, threshold: float
) -> pa.RecordBatch:
    nodes, copies, on_both, left = (
        columns[c] for c in ("node", "copies", "on_both", "on_left")
    )
    linked = (matrix[left] @ matrix[~left].T >= threshold) & (
        nodes[left, None] != nodes[~left]
    )
    links = np.zeros(len(nodes), np.int64)
    links[left] = linked @ copies[~left]
    # Two nodes that appear on both sides are compared twice. To avoid double counting, count the
    # link for each node only when it is on the left.
    links[~left] = copies[left] @ (linked & ~(on_both[left, None] & on_both[~left]))
    return pa.record_batch({"node": nodes, "links": links})


def _generate_probes(
    spark: SparkSession, sources: pa.Table, threshold: float
) -> DataFrame:
    """Generate one probe per source vector, at the threshold similarity in a random direction.

    The result is materialized, and its ``other`` column holds the source node.
    """
    rng, probes = np.random.default_rng(0), []
    for columns, unit_vectors in (
        block for b in sources.to_batches() for block in group_by_dimension(b)
    ):
        if unit_vectors.shape[1] > 1:
            orthogonal = rng.standard_normal(unit_vectors.shape)
            orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(
                axis=1, keepdims=True
            )
            orthogonal *= math.sqrt(1 - threshold**2) / np.linalg.norm(
                orthogonal, axis=1, keepdims=True
            )
            probe_columns = (
                columns["node"],
                columns["space"],
                threshold * unit_vectors + orthogonal,
            )
            probes += zip(*(column.tolist() for column in probe_columns))
    names = ["other", "space", "embedding"]
    schema = pa.schema(zip(names, [pa.int64(), pa.int64(), pa.list_(pa.float64())]))
    table = pa.Table.from_pylist([dict(zip(names, probe)) for probe in probes], schema)
    extra_columns = {"node": xxhash64("other", lit("probe")), "probe": lit(True)}
    return materialize(
        spark.createDataFrame(table).coalesce(1).withColumns(extra_columns)
    )


def _compute_recalls(
    link_counts: DataFrame,
    exact_counts: DataFrame,
    neighbors: DataFrame,
    probes: DataFrame,
    size_cutoff: int,
) -> dict[str, float]:
    """Compute the mean recall per category. Both broadcasts are bounded by the sample size."""
    sample_recalls = link_counts.join(broadcast(exact_counts), "node").selectExpr(
        f"if(exact >= {size_cutoff}, 'large_groups', 'small_groups') as kind",
        "least(links / exact, 1D) as found",
        "1 as audited",
    )
    probe_hits = neighbors.join(
        broadcast(probes.select("node", "other")), ["node", "other"]
    )
    probe_counts = probe_hits.selectExpr("'probes'", "1D", "0").union(
        probes.selectExpr("'probes'", "0D", "1")
    )
    by_kind = sample_recalls.union(probe_counts).groupBy("kind")
    return dict(by_kind.agg(F.sum("found") / F.sum("audited")).collect())


def _count_exact_links(
    vectors: DataFrame, sample: pa.Table, threshold: float
) -> DataFrame:
    """Return brute-force link counts ``node, exact`` for the ``sample`` vectors that have links."""
    blocks_by_space = dict(
        entry for batch in sample.to_batches() for entry in _group_by_space(batch)
    )
    queries = vectors.sparkSession.sparkContext.broadcast(blocks_by_space)

    def count_partition(batches: Batches) -> Batches:
        for batch in batches:
            counts = [
                _count_block_links(queries.value[space], block, threshold)
                for space, block in _group_by_space(batch)
                if space in queries.value
            ]
            if counts:
                yield pa.concat_batches(counts)

    totals = (
        vectors.mapInArrow(count_partition, _LINK_COUNT_SCHEMA)
        .groupBy("node")
        .agg(F.sum("links").alias("exact"))
    )
    exact_counts = settle(totals)
    queries.destroy()
    return exact_counts


def _group_by_space(batch: pa.RecordBatch) -> Iterator[tuple[int, Block]]:
    for columns, matrix in group_by_dimension(batch.sort_by("space")):
        for start, stop in pairwise(run_offsets(columns["space"])):
            space_columns = {
                name: column[start:stop] for name, column in columns.items()
            }
            yield int(space_columns["space"][0]), (space_columns, matrix[start:stop])


def _count_block_links(
    queries: Block, candidates: Block, threshold: float
) -> pa.RecordBatch:
    (query_columns, query_matrix), (columns, matrix) = queries, candidates
    links = np.zeros(len(query_matrix), np.int64)
    for rows, chunk in product(
        slices(len(links), _TILE_ROWS), slices(len(matrix), _TILE_ROWS)
    ):
        linked = query_matrix[rows] @ matrix[chunk].T >= threshold
        linked &= query_columns["node"][rows, None] != columns["node"][chunk]
        matched = np.flatnonzero(linked.any(axis=1))
        links[rows.start + matched] += linked[matched] @ columns["copies"][chunk]
    return pa.record_batch({"node": query_columns["node"], "links": links}).filter(
        links > 0
    )


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _l2_normalize(vector: Column) -> Column:
    """Scale the vector to unit length. A zero vector yields an array of nulls."""
    norms = array_repeat(sqrt(_dot(vector, vector)), size(vector))
    return zip_with(vector, norms, lambda x, norm: try_divide(x, norm))
