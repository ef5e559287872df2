"""Select the member with the smallest id as the representative of each connected component."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from cartreel.operators.components import connected_components
from cartreel.operators.joins import lookup
from cartreel.sources.scratch import materialize


def min_member(id_column: str) -> Column:
    """Aggregate the smallest ``id`` (nulls last) and its ``row`` key into the struct ``first``."""
    member_id = col(id_column)
    return F.min(
        struct(member_id.isNull().alias("last"), member_id.alias("id"), "row")
    ).alias("first")


def with_representatives(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``leader`` column holding the minimum ``first`` in each node's connected component.

    ``nodes`` should be materialized and have columns ``node, first``.
    """
    components = connected_components(edges)
    roots = components.select(col("root").alias("node"), "root").distinct()
    members = materialize(
        components.unionByName(roots).join(nodes.select("node", "first"), "node")
    )
    representatives = materialize(
        members.groupBy("root").agg(F.min("first").alias("leader"))
    )
    assignments = lookup(members, representatives, ["root"]).select("node", "leader")
    return nodes.join(assignments, "node", "left").withColumn(
        "leader", coalesce("leader", "first")
    )
