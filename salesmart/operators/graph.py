"""Connected components of graphs whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import store


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Label every linked node with the smallest node it can reach: (node, component).

    Alternates two steps over the links until they stop changing.  The first hangs a
    node's larger neighbours under its smallest neighbour, the second hangs a node and
    its smaller neighbours there.  Chains at least halve, so a chain of a thousand
    nodes settles in about ten rounds, and there is no limit on rounds.  Minima are
    combined per partition before they shuffle, so a node with many links never
    gathers them in one task.  Each round's links are stored, which cuts the lineage.
    Links with a NULL end and links of a node to itself say nothing and are left out.
    """
    a, b = F.col(src), F.col(dst)
    links = store(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    seen = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        links = store(small.select("e.*").where("u != v").distinct(), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select("v").distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots.select("v", "v"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every left node with the smallest left node of its connected component.

    ``edges`` holds (left, right) pairs.  Left nodes that share a right node are linked
    to the smallest of them, never to each other.  Returns (left, label).
    """
    pairs = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct()
    links = pairs.join(pairs.groupBy("r").agg(F.min("l").alias("first")), "r").select("l", "first")
    found = connected_components(links, "l", "first")
    nodes = pairs.select("l").distinct()
    return nodes.join(found, nodes.l == found.node, "left").select(
        F.col("l").alias(left), F.coalesce("component", "l").alias("label"))
