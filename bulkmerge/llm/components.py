"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import written


def _hooked(edges: DataFrame, larger: bool) -> DataFrame:
    """Links every node's neighbours to the least one in reach.

    With `larger`, neighbours above a node move to its least neighbour; otherwise the node and
    its neighbours below do. Alternating both flattens every component to a star.
    """
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    if not larger:
        both = both.filter("v < u")
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    if larger:
        moved = both.join(least, "u").filter("v > u").select("m", "v")
    else:
        moved = both.join(least, "u").select("m", "v").union(least.select("m", "u"))
    return moved.filter("m <> v").select(F.col("m").alias("a"), F.col("v").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node named by `links` (a, b); the component is its least node.

    Nodes are longs. The table shrinks to one link per node within a number of rounds that grows
    with the logarithm of the longest chain; each round is written to the shared folder. Nodes with
    null ends and links of a node to itself are ignored.
    """
    edges = written(
        links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .filter("a < b")
        .distinct(),
        "links",
    )
    state = None
    while True:
        edges = written(_hooked(_hooked(edges, True), False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        edges.select("a", "a").distinct()
    )
