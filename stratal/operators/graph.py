"""Connected components of an undirected graph held as an edge DataFrame.

Edges are turned step by step into stars around the smallest vertex of each
component.  A large-star step links every vertex to the smallest neighbour of its
smaller end, a small-star step links the smaller neighbours of a vertex to the
smallest of them.  Alternating the two needs a number of rounds that grows with
the logarithm of the component's size, also for long chains.  No neighbour
list is gathered: each step is a minimum by vertex and a join.
The edges are checkpointed to the shared checkpoint folder after every
round, so the lineage stays short and a lost executor only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratal.session import checkpoint_root


def star_edges(members: DataFrame, group_cols: list[str], vertex: str) -> DataFrame:
    """Edges that connect every member of a group to the group's smallest member.

    This keeps each group connected with one edge per member instead of one
    per pair, so a large group costs as many edges as members.
    """
    hub = members.groupBy(*group_cols).agg(F.min(vertex).alias("_hub"))
    edges = members.join(hub, group_cols).select(F.col(vertex).alias("src"), F.col("_hub").alias("dst"))
    return edges.where(F.col("src") != F.col("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """``edges`` run from ``a`` down to the smaller ``b``; so do the results."""
    ends = edges.select(F.col("b").alias("v"), F.col("b").alias("n")).unionByName(
        edges.select(F.col("a").alias("v"), F.col("b").alias("n")))
    lowest = ends.groupBy("v").agg(F.min("n").alias("low"))
    return edges.join(lowest, edges["b"] == lowest["v"]).select("a", F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def component_stars(edges: DataFrame) -> DataFrame:
    """(id, component) for every vertex of ``edges`` but the smallest of each component.

    ``edges`` has ``src`` and ``dst`` in either direction; ``component`` is the smallest vertex reachable.
    """
    checkpoint_root(edges.sparkSession)
    current = (edges.where(F.col("src") != F.col("dst"))
               .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct().checkpoint())

    def fingerprint(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = fingerprint(current)
    while before[0]:
        current = _small_star(_large_star(current)).checkpoint()
        after = fingerprint(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("id"), F.col("b").alias("component"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) for every vertex, where component is the smallest vertex id reachable.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst``
    (either direction; both are used).
    """
    found = component_stars(edges)
    return (vertices.select("id").distinct().join(found, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def component_sizes(components: DataFrame, vertex: str) -> DataFrame:
    """Add ``size``, the number of vertices in each component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select(F.col("id").alias(vertex), "component", "size")
