"""Least-cost routes by frontier relaxation, run as DataFrame rounds.

Routes are rows ``(key..., dest, cost, hops, path, links)``. A route is better
than another when it costs less; ties go to fewer hops, then to the smaller
path compared element by element. With positive edge costs every prefix of a
best route is itself a best route under this order, so the best routes are
the fixpoint of

    best(k, t) = min(best(k, t), best(k, u) + edge(u, t))

Each round joins only the rows that improved in the previous round (the
frontier) to the edges and keeps the best of these candidates and the rows so
far. All rows of one problem are in one partition, so rounds need no shuffle
between them. After several rounds the result is stored in the shared
checkpoint folder, which cuts the lineage and survives executor loss; whether
any row improved in the last one decides if more are needed. Nothing is
collected: the driver only learns one flag per store.

Many independent problems run together: ``keys`` name the problem a row
belongs to (a source router, a graph id, a failed edge and source...), and
``graph_keys`` the subset of them that selects the edge set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from routeflow.operators import topology
from routeflow.session import delete_scratch, in_partitions, scratch_dir, stored_in_partitions, write_freeing

# Edge tables up to this many rows are broadcast to the frontier join; larger
# ones are joined with a shuffle.
BROADCAST_EDGE_ROWS = 1_000_000
# Rounds between two stores.
ROUNDS_PER_STORE = 6

ROUTE_FIELDS = ["cost", "hops", "path", "links"]


def settle(df: DataFrame, *measures, together: Sequence[str] = (), path: str | None = None) -> tuple[DataFrame, dict]:
    """Store a table in the shared folder for intermediate tables and read it back.

    This cuts the lineage, so later rounds do not replay earlier ones, and a lost
    executor costs no recomputation. Columnar files hold the names that routes
    repeat once per file. The measures are computed by the same job and returned by name.
    Rows that share a partition by the columns ``together`` still do when read back.
    ``path`` is a new scratch folder, for callers that delete it later.
    """
    path = path or scratch_dir(df.sparkSession, "settled")
    obs = Observation()
    watched = df.observe(obs, F.count(F.lit(1)).alias("rows"), *measures)
    if together:
        return stored_in_partitions(watched, path, together), obs.get
    write_freeing(watched, path)
    return df.sparkSession.read.schema(df.schema).parquet(path), obs.get


def _reduce(rows: DataFrame, group: list[str], scoped: bool) -> DataFrame:
    """Keep the best route per group; ``_new`` marks strict improvements."""
    best = F.min(
        F.when(
            F.col("cost").isNotNull(),
            F.struct(*[F.col(c) for c in ROUTE_FIELDS], F.col("_new")),
        )
    ).alias("_r")
    aggs = [best]
    if scoped:
        aggs.append(F.max("_scope").alias("_scope"))
    out = rows.groupBy(*group).agg(*aggs)
    if scoped:
        out = out.where(F.col("_scope") == 1)
    cols = [F.col(f"_r.{c}").alias(c) for c in ROUTE_FIELDS]
    new = F.coalesce(F.col("_r._new"), F.lit(0)).alias("_new")
    return out.select(*group, *cols, new, *([F.col("_scope")] if scoped else []))


def relax(
    seeds: DataFrame,
    edges: DataFrame,
    keys: Sequence[str],
    *,
    graph_keys: Sequence[str] = (),
    edge_columns: Sequence[str] = (),
    edge_condition=None,
    scope: DataFrame | None = None,
    settled: DataFrame | None = None,
    together: Sequence[str] = (),
    prepared: bool = False,
    max_rounds: int | None = None,
) -> DataFrame:
    """Best routes from the seed rows over ``edges`` until nothing improves.

    seeds: ``keys + [dest, cost, hops, path, links]``, the starting routes.
    edges: ``graph_keys + [src, dst, linkid, cost] + edge_columns``.
    edge_condition: optional function ``(frontier, edge) -> Column`` that
        further restricts which edges a frontier row may take.
    scope: optional ``keys + [dest]``; only these groups may hold routes.
    settled: optional routes shaped like ``seeds`` that start among the best
        rows but are not expanded (they are known to lead nowhere new).
    together: those of ``keys`` by which rows share a partition in all rounds. Without
        any, rows are also spread by ``dest`` and every round shuffles them, which
        suits few problems of many routers.
    prepared: the seeds are one row for each group that may hold routes, with NULLs
        where none is known yet, and lie in partitions by ``together`` already.
    The rounds end by themselves; with ``max_rounds`` set, taking more raises.
    """
    keys = list(keys)
    group = keys + ["dest"]
    scoped = prepared or scope is not None
    edge_df, edge_stats = settle(
        edges.select(*graph_keys, "src", "dst", "linkid", F.col("cost").cast("long").alias("cost"), *edge_columns)
    )

    route_cols = [
        F.col("cost").cast("long").alias("cost"),
        F.col("hops").cast("int").alias("hops"),
        F.col("path"),
        F.col("links").cast("array<string>").alias("links"),
    ]
    start = seeds.select(*group, *route_cols, F.col("cost").isNotNull().cast("int").alias("_new"))
    if settled is not None:
        start = start.unionByName(settled.select(*group, *route_cols, F.lit(0).alias("_new")))
    if prepared:
        start = start.withColumn("_scope", F.lit(1))
    elif scoped:
        start = start.withColumn("_scope", F.lit(0))
        holes = scope.select(*group).distinct().select(
            *group,
            F.lit(None).cast("long").alias("cost"),
            F.lit(None).cast("int").alias("hops"),
            F.lit(None).cast(seeds.schema["path"].dataType).alias("path"),
            F.lit(None).cast("array<string>").alias("links"),
            F.lit(0).alias("_new"),
            F.lit(1).alias("_scope"),
        )
        start = start.unionByName(holes)

    # Every router's row without a move lets a join return the routes so far with the longer ones.
    stays = edge_df.select(*graph_keys, "src").distinct().withColumn("moves", F.lit(False))
    steps = edge_df.withColumn("moves", F.lit(True)).unionByName(stays, allowMissingColumns=True)
    if edge_stats["rows"] <= BROADCAST_EDGE_ROWS:
        steps = F.broadcast(steps)

    def expand(best: DataFrame) -> DataFrame:
        f, e = best.alias("f"), steps.alias("e")
        # A way back to a router on the route costs more than the route up to there.
        taken = (F.col("f._new") == 1) & ~F.array_contains(F.col("f.path"), F.col("e.dst"))
        if edge_condition is not None:
            taken = taken & edge_condition(f, e)
        cond = (F.col("f.dest") == F.col("e.src")) & (~F.col("e.moves") | taken)
        for k in graph_keys:
            cond = cond & (F.col(f"f.{k}") == F.col(f"e.{k}"))
        moved = F.coalesce(F.col("e.moves"), F.lit(False))
        either = lambda longer, same: F.when(moved, longer).otherwise(F.col(f"f.{same}")).alias(same)
        merged = f.join(e, cond, "left").select(
            *[F.col(f"f.{k}").alias(k) for k in keys],
            either(F.col("e.dst"), "dest"),
            either(F.col("f.cost") + F.col("e.cost"), "cost"),
            either(F.col("f.hops") + 1, "hops"),
            either(F.array_append(F.col("f.path"), F.col("e.dst")), "path"),
            either(F.array_append(F.col("f.links"), F.col("e.linkid")), "links"),
            moved.cast("int").alias("_new"),
            *([F.when(moved, 0).otherwise(1).alias("_scope")] if scoped else []),
        )
        return _reduce(merged, group, scoped)

    fresh = F.sum("_new").alias("fresh")
    best, rounds, stats, replaced = start, 0, {}, None
    while not stats or stats["fresh"]:
        if max_rounds is not None and stats and rounds >= max_rounds:
            raise RuntimeError(f"routes did not settle within {max_rounds} rounds")
        if not together or not (stats or prepared):
            best = in_partitions(best, *(together or group))
        if not stats:
            best = _reduce(best, group, scoped)
        ahead = ROUNDS_PER_STORE if max_rounds is None else min(ROUNDS_PER_STORE, max_rounds - rounds)
        for _ in range(ahead):
            best = expand(best)
        rounds += ahead
        path = scratch_dir(best.sparkSession, "routes")
        best, stats = settle(best, fresh, together=together, path=path)
        if replaced:
            delete_scratch(best.sparkSession, replaced)
        replaced = path

    return best.where(F.col("cost").isNotNull()).select(*group, *ROUTE_FIELDS)


def zero_routes(routers: DataFrame) -> DataFrame:
    """The route of no hops from every router to itself."""
    return routers.select(
        F.col("router").alias("source"),
        F.col("router").alias("dest"),
        F.lit(0).cast("long").alias("cost"),
        F.lit(0).alias("hops"),
        F.array(F.col("router")).alias("path"),
        F.array().cast("array<string>").alias("links"),
    )


def routes_from(sources: DataFrame, edges: DataFrame, few: bool = False) -> DataFrame:
    """Best routes from every router in ``sources(router)`` over ``edges``.

    ``edges`` are collapsed ``(src, dst, linkid, cost)``. One row per reachable
    ``(source, dest)`` with ``source != dest``. With ``few`` sources the routes
    of each are spread over all partitions.
    """
    # Each source's zero-length route is settled from the start (no route
    # back to it can be better), and its one-hop routes form the first
    # frontier, which saves the round that would only expand the sources.
    selves = zero_routes(sources)
    first = sources.join(edges, sources["router"] == edges["src"]).select(
        F.col("router").alias("source"),
        F.col("dst").alias("dest"),
        F.col("cost").cast("long").alias("cost"),
        F.lit(1).alias("hops"),
        F.array(F.col("router"), F.col("dst")).alias("path"),
        F.array(F.col("linkid")).alias("links"),
    )
    out = relax(first, edges, ["source"], settled=selves, together=() if few else ["source"])
    return out.where(F.col("source") != F.col("dest"))


def all_pairs_routes(live: DataFrame) -> DataFrame:
    """Best route between every ordered pair of routers joined by live edges."""
    return routes_from(topology.routers(live), topology.graph_edges(live))


def shortest_paths(live: DataFrame, source: str) -> DataFrame:
    """Best route from ``source`` to every router it reaches over live edges."""
    start = topology.routers(live).where(F.col("router") == F.lit(source))
    return routes_from(start, topology.graph_edges(live), few=True)


def matrix_edges(adjacency: DataFrame) -> DataFrame:
    """Directed edges ``vertex -> j`` of every adjacency-matrix row.

    Entry j of ``weights`` is the cost; NULL entries, entries of 0 or below and
    NULL arrays give no edge.
    """
    rows = adjacency.select("graph_id", "vertex", "weights").distinct()
    exploded = rows.select(
        "graph_id", F.col("vertex").alias("src"), F.posexplode("weights").alias("dst", "w")
    )
    return exploded.where(F.col("w").isNotNull() & (F.col("w") > 0)).groupBy(
        "graph_id", "src", "dst"
    ).agg(F.min("w").cast("long").alias("cost")).select(
        "graph_id", "src", "dst", F.lit("").alias("linkid"), "cost"
    )


def matrix_shortest_paths(adjacency: DataFrame, source: int = 0) -> DataFrame:
    """Per graph, best route from vertex ``source`` to every reachable vertex.

    Paths compare as integer sequences; output paths are joined with ``::``.
    """
    edges = matrix_edges(adjacency)
    start = adjacency.select("graph_id").distinct().select(
        "graph_id",
        F.lit(source).cast("int").alias("dest"),
        F.lit(0).cast("long").alias("cost"),
        F.lit(0).alias("hops"),
        F.array(F.lit(source).cast("int")).alias("path"),
        F.array().cast("array<string>").alias("links"),
    )
    out = relax(start, edges, ["graph_id"], graph_keys=["graph_id"])
    return out.where(F.col("dest") != F.lit(source)).select(
        "graph_id",
        "dest",
        "cost",
        "hops",
        F.array_join(F.transform("path", lambda v: v.cast("string")), "::").alias("path"),
    )
