"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import stored


def _turned(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("b").alias("a"), F.col("a").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """One row per node of ``edges`` (columns a and b): ``node`` and ``component``, its smallest node.

    Alternates two steps until nothing changes: every node links its larger neighbours to the
    smallest node it knows, then its smaller ones.  Each step writes its edges, so a lost executor
    costs one step.  No edges give an empty result.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges.distinct(), "edges")
    digest = lambda e: tuple(e.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
    before, now = None, digest(edges)
    while now != before:
        known = edges.unionByName(_turned(edges)).groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = _turned(edges).join(known, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        linked = stored(larger.distinct(), "edges")
        known = linked.groupBy("a").agg(F.min("b").alias("m"))
        smaller = linked.join(known, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        own = known.select("a", F.col("m").alias("b"))
        edges = stored(smaller.unionByName(own).where("a != b").distinct(), "edges")
        before, now = now, digest(edges)
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    hubs = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.unionByName(hubs)
