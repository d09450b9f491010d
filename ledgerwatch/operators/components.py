"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.session import materialise


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that has an edge; ``component`` is the least
    node reachable.

    The graph is contracted round by round.  Every node hooks onto its least neighbour if
    that is smaller than itself, then takes its parent's parent; edges are rewritten
    between parents, and loops and repeated edges go.  Whole regions merge per round, so a
    chain of n nodes takes about log(n) rounds, and a round only touches what is still
    unmerged.  Rows with a null end are ignored.
    """
    left = materialise(edges.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
                       .filter(F.col(a).isNotNull() & F.col(b).isNotNull()).distinct())
    labels = left.select(F.col("a").alias("node")).union(left.select("b")).distinct() \
        .withColumn("component", F.col("node"))
    left = left.filter("a <> b")
    while not left.isEmpty():
        hooks = left.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("parent"))
        above = hooks.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        parents = materialise(hooks.join(above, "parent", "left")
                              .select("node", F.coalesce("grand", "parent").alias("parent")))
        labels = materialise(_renamed(labels, "component", parents))
        left = materialise(_renamed(_renamed(left, "a", parents), "b", parents)
                           .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                           .filter("a <> b").distinct())
    return labels


def _renamed(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """``df`` with the nodes in ``column`` replaced by their parents, where they have one."""
    mapped = parents.select(F.col("node").alias(column), F.col("parent").alias("_parent"))
    return df.join(mapped, column, "left").withColumn(column, F.coalesce("_parent", column)).drop("_parent")
