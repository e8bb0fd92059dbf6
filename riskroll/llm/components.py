"""Connected components of a graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskroll.llm.common import written


def components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges (a, b) with one node of its component: (node, root).

    In each round every node joins its smallest neighbour, and the edges are drawn anew between the
    joined nodes, until none is left.  Node values should be hashes: with values in random order a
    round removes a constant share of the nodes, also on long chains.  The state is a table of
    nodes, never a list on the driver.  An edge with a null end is ignored.
    """
    left = written(edges.select("a", "b").filter("a <> b").distinct(), "edges")
    labels = left.select(F.col("a").alias("node"), F.col("a").alias("root")).limit(0)
    first = True
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = written(
            both.groupBy("a").agg(F.min("b").alias("near")).select("a", F.least("a", "near").alias("parent")),
            "parents")
        if first:
            labels, first = parents.select(F.col("a").alias("node"), F.col("parent").alias("root")), False
        else:
            labels = written(
                labels.join(parents, labels["root"] == parents["a"], "left")
                .select("node", F.coalesce("parent", "root").alias("root")), "labels")
        ends = [parents.select(F.col("a").alias(c), F.col("parent").alias(f"new_{c}")) for c in ("a", "b")]
        left = written(
            left.join(ends[0], "a").join(ends[1], "b")
            .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).filter("a <> b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    return labels
