"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeflow.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a, b``).

    ``component`` is the smallest node reachable. Each round points every node
    at its smallest neighbour, follows those pointers to their ends, and
    replaces the nodes of the remaining edges by the ends. At least half of
    the nodes still connected drop out per round, so the number of rounds
    grows with the logarithm of the graph. A node with very many neighbours is
    only ever aggregated or joined to one row, never gathered.

    Edges with a null end are ignored; loops keep their node as a component;
    an empty table gives an empty result.
    """
    edges = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    edges = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    found = nodes.select("node", F.col("node").alias("component"))
    edges = edges.where("a < b")
    while edges.limit(1).count():
        both = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        up = both.groupBy(F.col("e.a").alias("node")).agg(F.min("e.b").alias("near"))
        up = stored(up.select("node", F.least("node", "near").alias("up")), "pointers")
        while True:
            above = up.select(F.col("node").alias("up"), F.col("up").alias("top"))
            raised = up.join(above, "up").select("node", F.col("top").alias("up"), (F.col("top") < F.col("up")).alias("moved"))
            raised = stored(raised, "pointers")
            up = raised.select("node", "up")
            if not raised.where("moved").limit(1).count():
                break
        top = lambda name: up.select(F.col("node").alias(name), F.col("up").alias(f"{name}_up"))
        found = stored(
            found.join(top("component"), "component", "left").select("node", F.coalesce("component_up", "component").alias("component")),
            "components",
        )
        moved = edges.join(top("a"), "a").join(top("b"), "b").where("a_up <> b_up")
        edges = stored(moved.select(F.least("a_up", "b_up").alias("a"), F.greatest("a_up", "b_up").alias("b")).distinct(), "edges")
    return found
