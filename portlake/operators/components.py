"""Connected components of a graph given as an edge table.

Two steps alternate until no edge changes.  The first links every larger
neighbour of a node to the smallest node around it; the second does the same
for the smaller neighbours.  Components shrink to stars around their smallest
node in a number of rounds that grows with the logarithm of the longest chain.

A node's smallest neighbour is found by partial aggregation and joined back, so
a node that a third of all edges share is never collected into one group, and
adaptive execution can split its side of the join.  Every round is written to the
shared folder and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlake.storage import discard, stored


def _link_to_smallest(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Edges (a, b) re-hung on the smallest node around each ``a``."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    hung = edges.join(smallest, "a")
    if only_larger:
        return hung.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    return (hung.filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(smallest.select("a", F.col("low").alias("b"))).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the two-column table ``edges``.

    ``component`` is the smallest node reachable.  Direction and repeats do not
    matter; rows with a NULL end are ignored, and a row that links a node to
    itself only makes the node known.  An empty table gives an empty result.
    """
    spark = edges.sparkSession
    one, other = edges.columns
    edges = edges.select(F.col(one).alias("a"), F.col(other).alias("b")).dropna()
    loops = edges.filter("a = b").select("a", "b")
    current, folder = stored(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(), "components")
    seen = None
    while True:
        mark = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        both = current.union(current.select("b", "a"))
        after, new_folder = stored(_link_to_smallest(_link_to_smallest(both, True), False), "components")
        discard(spark, folder)
        current, folder = after, new_folder
    members = current.union(current.select("b", "b")).union(loops)
    return members.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
