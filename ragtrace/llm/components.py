"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragtrace.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node`` and ``root``.

    ``links`` has two columns ``a`` and ``b`` of one type; direction, repeats and loops do
    not matter. An empty table gives an empty result. Nodes without links do not appear.

    Every round connects the neighbours of a node to the smallest of them, first the larger
    ones and then the smaller ones, so distances halve while the number of links does not
    grow. The links are written out after each round. A node with very many links is only
    aggregated and joined, never gathered in one row.
    """
    edges = links.select("a", "b").where("a != b").distinct()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # larger neighbours of a node move to the smallest node around it
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # every link now points from a larger node to a smaller one; those of one node join their smallest end
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        ends = F.explode(F.array("a", "b"))
        edges = stored(edges.join(least, "a").select(ends.alias("a"), F.col("m").alias("b")).where("a != b").distinct(), "components")
        if not _unfinished(edges):
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _unfinished(edges: DataFrame) -> bool:
    """Whether some node still has two links, or a link to a node that has one itself."""
    ends = edges.select(F.col("a").alias("n"), F.lit(1).alias("out")).unionByName(edges.select(F.col("b").alias("n"), F.lit(0).alias("out")).distinct())
    seen = ends.groupBy("n").agg(F.count("*").alias("rows"), F.sum("out").alias("out"))
    return not seen.where("out > 1 or out = 1 and rows > 1").isEmpty()
