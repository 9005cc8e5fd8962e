"""Connected components of a link table, by contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a``, ``b``).

    Each round points every node at its smallest neighbour and replaces both
    ends of each link by where they point, until no link is left.  Node values
    should be in random order (digests are), so that chains shrink by a
    constant factor a round.  Links, nodes and labels stay distributed; tables
    are written between rounds.  Links with a null end are dropped; without
    links the result is empty.
    """
    links = written(links.where("a < b or a > b").select("a", "b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        points = written(both.groupBy(F.col("a").alias("node"))
                         .agg(F.min("b").alias("low"))
                         .select("node", F.least("node", "low").alias("target")), "targets")
        if labels is None:
            labels = points.select("node", F.col("target").alias("component"))
        else:
            moved = points.select(F.col("node").alias("component"), "target")
            labels = written(labels.join(moved, "component", "left")
                             .select("node", F.coalesce("target", "component").alias("component")), "labels")
        links = written(
            links.join(points.select(F.col("node").alias("a"), F.col("target").alias("x")), "a")
            .join(points.select(F.col("node").alias("b"), F.col("target").alias("y")), "b")
            .where("x != y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
