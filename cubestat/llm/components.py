"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubestat.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of
    ``edges`` (``a``, ``b``, any type with an order); edges have no direction.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest it knows.  Both only take
    minima by node, so a node with very many neighbours is no obstacle, and the
    number of rounds grows with the logarithm of the longest path.  Each round
    is checkpointed.  Loops are ignored: a node without other edges is left out."""
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
        edges = both.join(smallest, F.col("a") == F.col("n")).filter("b > a") \
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()

        smallest = edges.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        edges = edges.join(smallest, F.col("a") == F.col("n")) \
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")) \
            .select("e.a", "e.b").filter("a != b").distinct().checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
