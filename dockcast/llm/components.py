"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.llm.scratch import materialize


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest node around it (one star step)."""
    around = edges if larger_only else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = around.join(least, "a")
    if not larger_only:
        linked = linked.where("b > a")
        return linked.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
    own = least.select("a", F.col("least").alias("b"))
    return linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(own).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node and root, the smallest node reachable, for every node of the edges ``a``, ``b``.

    Alternates large and small star steps until every node hangs on its root, about
    log(nodes) rounds, each of them written to the shared folder. Nodes without edges
    to others are left out.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = materialize(edges, "edges")
    state = None
    while True:
        edges = materialize(_towards_smallest(_towards_smallest(edges, False), True), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
