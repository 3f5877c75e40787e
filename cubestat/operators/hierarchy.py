"""Who stands above whom in a directed graph, however long its chains are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubestat.session import ensure_checkpoint_dir


def reachable(edges: DataFrame) -> DataFrame:
    """``node``, ``above`` and ``steps``: every other node that a node of ``edges``
    (``node``, ``above``) leads to, with the fewest steps to it.

    Nodes may have several edges, and edges may form loops; repeats, NULLs and edges
    to oneself do not count.  Each round doubles the length of known paths: a
    shortest path of up to twice the length passes a node after exactly that many
    steps.  So rounds grow with the logarithm of the longest chain, and a pair is found
    once for each such middle, not for each way to split its path.  The result has a
    row for each node and each node above it, and each round is checkpointed."""
    ensure_checkpoint_dir(edges.sparkSession)
    paths = edges.filter("node != above").select("node", "above", F.lit(1).alias("steps")).distinct().checkpoint()
    length = 1
    while True:
        first = paths.filter(F.col("steps") == length).select("node", F.col("above").alias("middle"))
        rest = paths.withColumnRenamed("node", "middle")
        longer = first.join(rest, "middle").filter("node != above") \
            .groupBy("node", "above").agg((F.min("steps") + length).alias("steps"))
        new = longer.join(paths, ["node", "above"], "left_anti").checkpoint()
        if new.isEmpty():
            return paths
        paths, length = paths.unionByName(new), 2 * length
