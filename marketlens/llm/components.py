"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import stored


def _with_least(links: DataFrame) -> DataFrame:
    """Links (node, other) with the least value among a node's others and itself.

    The minimum is aggregated before it is joined back, so that a node with a
    large share of all links is never gathered in one task.
    """
    least = links.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return links.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, component) per linked node; the component is named after its
    smallest node.

    ``links`` has two columns of node ids, in either direction, repeats allowed;
    null ids are left out. Large-star and small-star steps alternate: each hangs
    a node's neighbours under the smallest one known, until nothing changes. The
    number of rounds grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    edges = links.dropna().select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    edges = edges.filter("node <> other").distinct()
    edges, before = stored(edges, "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _with_least(both).filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = _with_least(large.distinct())
        edges = small.select(
            F.explode(F.array(F.struct("node", F.col("least").alias("other")), F.struct(F.col("other").alias("node"), F.col("least").alias("other")))).alias("e")
        ).select("e.*")
        edges = stored(edges.filter("node <> other").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select("node", F.col("other").alias("component"))
        before = now
