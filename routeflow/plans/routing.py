"""Routing jobs: from link scores to stored current and alternate route tables.

The flow is: link scores -> directed edges -> live edges -> best route per
router pair -> routes riding each unhealthy edge -> detours. Route tables are
keyed tables on plain Parquet: each run adds one write folder and readers
resolve each key to its newest row, so a run replaces rows of equal key and
deletes none (a route that ceased to exist keeps its older ``date``).
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow.operators import paths, reroute, topology
from routeflow.operators.limits import Limits, route_figures
from routeflow.session import temporary_tables
from routeflow.sources import keyed_table

ROUTE_TABLE_KEY = ["sourceRouter", "destRouter"]
ALTERNATE_TABLE_KEY = ["linkid", "linkSrc", "linkDst", "sourceRouter", "destRouter"]
ROUTE_SEPARATOR = "::"


def live_graph(link_scores: DataFrame) -> DataFrame:
    """Live directed edges of a link score table."""
    return topology.live_links(topology.link_edges(link_scores))


def current_routes(routes: DataFrame, as_of_ms: int, more: tuple[str | Column, ...] = ()) -> DataFrame:
    """Rows of the current route table: ``id, date, sourceRouter, destRouter, path``, and any columns named in ``more``."""
    return routes.select(
        F.concat_ws("_", "source", "dest").alias("id"),
        F.lit(as_of_ms).cast("long").alias("date"),
        F.col("source").alias("sourceRouter"),
        F.col("dest").alias("destRouter"),
        F.array_join("path", ROUTE_SEPARATOR).alias("path"),
        *more,
    )


def alternate_rows(
    alternates: DataFrame, as_of_ms: int, criteria: tuple[Column, ...] | None = None, more: tuple[str, ...] = ()
) -> DataFrame:
    """Rows of the alternate route table for the detours of ``alternates``.

    By default the criteria for latency, bandwidth and packet rate are placeholders and
    always TRUE; see :func:`reroute_feasibility` for measured ones.
    """
    latency, bandwidth, packets = criteria or [F.lit(True)] * 3
    return alternates.select(
        F.concat_ws("_", "linkid", "sourceRouter", "destRouter").alias("id"),
        F.lit(as_of_ms).cast("long").alias("date"),
        "sourceRouter",
        "destRouter",
        F.array_join("orig_path", ROUTE_SEPARATOR).alias("originalPath"),
        F.array_join("alt_path", ROUTE_SEPARATOR).alias("alternatePath"),
        latency.alias("latencyCriteria"),
        bandwidth.alias("bwCriteria"),
        packets.alias("pktRateCriteria"),
        (latency & bandwidth & packets).alias("isFeasible"),
        "linkid",
        "linkSrc",
        "linkDst",
        *more,
    )


def standby_rows(pairs: DataFrame) -> DataFrame:
    """Rows of the standby route table, keyed by router pair."""
    joined = [F.array_join(c, ROUTE_SEPARATOR).alias(c) for c in ("path", "standby_path")]
    return pairs.select(*ROUTE_TABLE_KEY, "requests", "cost", joined[0], "standby_cost", joined[1])


def write_route_table(rows: DataFrame, table_dir: str) -> DataFrame:
    """Upsert one run's rows and read them back.

    Every run is a write of its own, also one for the same date: it replaces rows of
    equal key and deletes none.
    """
    write_id = max(keyed_table.write_ids(rows.sparkSession, table_dir), default=-1) + 1
    keyed_table.write_batch(rows, table_dir, write_id)
    return rows.sparkSession.read.parquet(f"{table_dir}/{keyed_table.WRITE_ID}={write_id}")


def read_route_table(spark: SparkSession, table_dir: str, keys: list[str]) -> DataFrame:
    """Newest row per key: greatest ``date``, then the later write."""
    current = keyed_table.read_current(spark, table_dir, keys, ["date", keyed_table.WRITE_ID])
    return current.drop(keyed_table.WRITE_ID)


def current_route_job(
    spark: SparkSession, link_scores: DataFrame, table_dir: str, as_of_ms: int
) -> DataFrame:
    """Compute the best route of every router pair and upsert the route table.

    Returns the rows written by this run.
    """
    with temporary_tables(spark):
        routes = paths.all_pairs_routes(live_graph(link_scores))
        return write_route_table(current_routes(routes, as_of_ms), table_dir)


def alternate_route_job(
    spark: SparkSession,
    link_scores: DataFrame,
    route_table_dir: str,
    alternate_table_dir: str,
    as_of_ms: int,
) -> DataFrame:
    """Store current routes, then a detour for every route riding an unhealthy edge.

    Returns the alternate rows written by this run (an empty table with the
    full schema when nothing is unhealthy).
    """
    live = live_graph(link_scores)
    with temporary_tables(spark):
        routes = paths.all_pairs_routes(live)
        write_route_table(current_routes(routes, as_of_ms), route_table_dir)
        alts = reroute.alternate_routes(routes, live)
        return write_route_table(alternate_rows(alts, as_of_ms), alternate_table_dir)


def stale_routes(
    spark: SparkSession,
    link_scores: DataFrame,
    score_updates: DataFrame,
    table_dir: str,
    as_of1_ms: int,
    as_of2_ms: int,
) -> DataFrame:
    """Run the route job before and after the score writes into one table.

    A row is stale when the second run had no route for its pair, so it
    still carries the first run's date.
    """
    if not as_of1_ms < as_of2_ms:
        raise ValueError("as_of1 must be earlier than as_of2")
    current_route_job(spark, link_scores, table_dir, as_of1_ms)
    updated = topology.apply_score_updates(link_scores, score_updates)
    current_route_job(spark, updated, table_dir, as_of2_ms)
    table = read_route_table(spark, table_dir, ROUTE_TABLE_KEY)
    return table.select(
        "sourceRouter", "destRouter", "date", "path", (F.col("date") == F.lit(as_of1_ms)).alias("stale")
    )


def route_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Pairs whose best route appears, disappears or changes."""
    # Both sides lie in partitions by source. A union keeps that for renamed keys, so the
    # grouping moves neither side.
    keys = [F.col("source").alias("from"), F.col("dest").alias("to")]
    figures = lambda side: [F.col("cost").alias(f"{side}_cost"), F.array_join("path", ROUTE_SEPARATOR).alias(f"{side}_path")]
    sides = before.select(*keys, *figures("old")).unionByName(after.select(*keys, *figures("new")), allowMissingColumns=True)
    both = sides.groupBy(F.col("from").alias("source"), F.col("to").alias("dest")).agg(
        *[F.max(c).alias(c) for c in ("old_cost", "old_path", "new_cost", "new_path")]
    )
    change = (
        F.when(F.col("old_path").isNull(), F.lit("added"))
        .when(F.col("new_path").isNull(), F.lit("removed"))
        .when((F.col("old_path") != F.col("new_path")) | (F.col("old_cost") != F.col("new_cost")), F.lit("changed"))
    )
    return both.select(
        "source", "dest", change.alias("change"), "old_cost", "old_path", "new_cost", "new_path"
    ).where(F.col("change").isNotNull())


def routes_avoiding_unhealthy(live: DataFrame) -> DataFrame:
    """Best routes when every unhealthy edge is removed at once."""
    healthy = live.where(~topology.is_unhealthy(F.col("total_score")))
    return paths.routes_from(topology.routers(healthy), topology.graph_edges(healthy))


def routes_avoiding_maintenance(live: DataFrame, maintenance: DataFrame, as_of) -> DataFrame:
    """Best routes with links and routers under open maintenance removed."""
    tickets = topology.open_tickets(maintenance, as_of)
    left = topology.exclude_routers(topology.exclude_links(live, tickets), tickets)
    return paths.routes_from(topology.routers(left), topology.graph_edges(left))


def route_lookup(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Answer each route request with the current best route, if any."""
    reqs = requests.select("request_id", "src", "dst").distinct()
    r = routes.select(
        F.col("source").alias("r_src"),
        F.col("dest").alias("r_dst"),
        "cost",
        "hops",
        F.array_join("path", ROUTE_SEPARATOR).alias("path"),
    )
    joined = reqs.join(r, (reqs["src"] == r["r_src"]) & (reqs["dst"] == r["r_dst"]), "left")
    return joined.select(
        "request_id", "src", "dst", F.col("r_src").isNotNull().alias("found"), "cost", "hops", "path"
    )


def edge_route_load(live: DataFrame, routes: DataFrame) -> DataFrame:
    """Routes riding each distinct live directed edge (zero when none)."""
    edges = live.groupBy("linkid", "src", "dst").agg(
        F.max(topology.is_unhealthy(F.col("total_score"))).alias("unhealthy")
    )
    # A best route never rides an edge twice, so its hops need no deduplication.
    load = (
        reroute.route_hops(routes)
        .select("source", "dest", "linkid", F.col("hop_src").alias("src"), F.col("hop_dst").alias("dst"))
        .groupBy("linkid", "src", "dst")
        .agg(F.count(F.lit(1)).alias("routes"))
    )
    return edges.join(load, ["linkid", "src", "dst"], "left").select(
        "linkid", "src", "dst", "unhealthy", F.coalesce("routes", F.lit(0)).cast("long").alias("routes")
    )


def transit_load(live: DataFrame, routes: DataFrame) -> DataFrame:
    """Routes passing through, starting at and ending at each router."""
    inner = routes.where(F.col("hops") > 1).select(
        F.explode(F.slice("path", 2, F.col("hops") - 1)).alias("router")
    )
    transit = inner.groupBy("router").agg(F.count(F.lit(1)).alias("transit"))
    started = routes.groupBy(F.col("source").alias("router")).agg(F.count(F.lit(1)).alias("originated"))
    ended = routes.groupBy(F.col("dest").alias("router")).agg(F.count(F.lit(1)).alias("terminated"))
    out = topology.routers(live).join(transit, "router", "left").join(started, "router", "left").join(
        ended, "router", "left"
    )
    return out.select(
        "router",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["transit", "originated", "terminated"]],
    )


def reachability_counts(live: DataFrame, routes: DataFrame) -> DataFrame:
    """How many routers each router reaches, and how many reach it."""
    reaches = routes.groupBy(F.col("source").alias("router")).agg(F.count(F.lit(1)).alias("reaches"))
    reached = routes.groupBy(F.col("dest").alias("router")).agg(F.count(F.lit(1)).alias("reached_by"))
    out = topology.routers(live).join(reaches, "router", "left").join(reached, "router", "left")
    return out.select(
        "router", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["reaches", "reached_by"]]
    )


def route_hop_histogram(routes: DataFrame) -> DataFrame:
    """Routes, total cost and largest cost per hop count."""
    return routes.groupBy("hops").agg(
        F.count(F.lit(1)).alias("routes"),
        F.sum("cost").cast("long").alias("total_cost"),
        F.max("cost").cast("long").alias("max_cost"),
    )


def connected_routers(live: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Connected parts of the live network, edge direction ignored.

    Min-label propagation: every router starts with its own name and takes
    the least label of its neighbours each round; only routers whose label
    fell last round send labels, and each round is checkpointed. ``component``
    is the least router name of the part.
    """
    from pyspark.sql import Observation

    pairs = topology.symmetrize_edges(live)
    adj = pairs.checkpoint(eager=True)
    labels = topology.routers(live).select("router", F.col("router").alias("label"), F.lit(1).alias("_new"))
    rounds = 0
    while True:
        obs = Observation()
        labels = labels.observe(obs, F.sum("_new").alias("fresh")).checkpoint(eager=True)
        if not (obs.get["fresh"] or 0):
            break
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"components did not settle within {max_rounds} rounds")
        sent = labels.where(F.col("_new") == 1).join(adj, labels["router"] == adj["src"]).select(
            F.col("dst").alias("router"), F.col("label").alias("offer")
        )
        best_offer = sent.groupBy("router").agg(F.min("offer").alias("offer"))
        merged = labels.join(best_offer, "router", "left")
        labels = merged.select(
            "router",
            F.least("label", "offer").alias("label"),
            (F.col("offer").isNotNull() & (F.col("offer") < F.col("label"))).cast("int").alias("_new"),
        )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("router", F.col("label").alias("component"), "size")


def _least_upstream(edges: DataFrame, names: DataFrame) -> DataFrame:
    """``router, least``: the smallest name among each router and all that reach it over ``edges``."""
    found = names.select("router", F.col("router").alias("least"), F.lit(1).alias("_new"))
    found, stats = paths.settle(found, F.sum("_new").alias("fresh"))
    while stats["fresh"]:
        sent = found.where("_new = 1").join(edges, F.col("router") == F.col("src")).select(F.col("dst").alias("router"), "least", F.lit(1).alias("_new"))
        merged = found.withColumn("_new", F.lit(0)).unionByName(sent).groupBy("router").agg(F.min(F.struct("least", "_new")).alias("m"))
        found, stats = paths.settle(merged.select("router", "m.*"), F.sum("_new").alias("fresh"))
    return found.drop("_new")


def strongly_connected_routers(live: DataFrame) -> DataFrame:
    """Groups of routers that can all reach each other along live edges.

    Each round gives every router the smallest name that reaches it. Those of one
    name that reach its bearer in turn are a group, found by the same search
    against the edges, and leave the graph. Edges between different names lie in
    no group and are dropped. Before each round routers with no edge in or none out
    leave alone, so that chains of single routers cost no rounds.
    """
    edges, stats = paths.settle(live.select("src", "dst").distinct())
    names = topology.routers(live)
    grouped = []
    while stats["rows"]:
        before = None
        while before != stats["rows"]:
            before = stats["rows"]
            entered, left = edges.select(F.col("dst").alias("src")).distinct(), edges.select(F.col("src").alias("dst")).distinct()
            edges, stats = paths.settle(edges.join(entered, "src", "left_semi").join(left, "dst", "left_semi").select("src", "dst"))
        if not stats["rows"]:
            break
        least = _least_upstream(edges, topology.routers(edges))
        name = lambda end: least.select(F.col("router").alias(end), F.col("least").alias(f"{end}_least"))
        inside = edges.join(name("src"), "src").join(name("dst"), "dst").where("src_least = dst_least").select("src", "dst")
        inside, _ = paths.settle(inside)
        # Against the edges, and among one name's routers only, its bearer's search finds the group.
        against = inside.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        back = _least_upstream(against, least.select("router")).withColumnRenamed("least", "back")
        group, _ = paths.settle(least.join(back, "router").where("least = back").select("router", F.col("least").alias("component")))
        grouped.append(group)
        gone = lambda end: group.select(F.col("router").alias(end))
        edges, stats = paths.settle(inside.join(gone("src"), "src", "left_anti").join(gone("dst"), "dst", "left_anti").select("src", "dst"))
    alone = names.select("router", F.lit(None).cast("string").alias("component"))
    found = reduce(DataFrame.unionByName, [alone, *grouped]).groupBy("router").agg(F.coalesce(F.max("component"), F.col("router")).alias("component"))
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, "component").select("router", "component", "size")


def upsert_link_scores_job(
    link_scores: DataFrame, score_updates: DataFrame, target_dir: str
) -> DataFrame:
    """Write the score table with the later writes applied, as a new table.

    Overwrites ``target_dir`` as a whole, so replaying the same updates
    leaves the same table.
    """
    current = topology.apply_score_updates(link_scores, score_updates)
    current.write.mode("overwrite").parquet(target_dir)
    return link_scores.sparkSession.read.parquet(target_dir)


# --- feasibility and drawn costs ------------------------------------------------

def reroute_feasibility(
    alternates: DataFrame, link_metrics: DataFrame, as_of_ms: int, limits: Limits = Limits()
) -> DataFrame:
    """Alternate route rows with measured criteria instead of placeholders.

    latencyCriteria: the latencies of all hops add up to the limit at most.
    bwCriteria, pktRateCriteria: every hop offers the least bandwidth and packet rate.
    isFeasible: all three hold. A figure that is missing for a hop cannot show that its
    limit is kept, so the criterion is FALSE and the measured value NULL.
    """
    routes = alternates.select(
        *reroute.SCENARIO_ROUTE, F.col("alt_hops").alias("hops"), F.col("alt_path").alias("path"), F.col("alt_links").alias("links")
    )
    rows = alternates.join(route_figures(routes, link_metrics, reroute.SCENARIO_ROUTE), reroute.SCENARIO_ROUTE)
    keeps = lambda test: F.coalesce(test, F.lit(False))
    latency = keeps(F.col("latency_ms") <= limits.max_latency_ms)
    bandwidth = keeps(F.col("bandwidth_mbps") >= limits.min_bandwidth_mbps)
    packets = keeps(F.col("packet_rate") >= limits.min_packet_rate)
    return alternate_rows(rows, as_of_ms, (latency, bandwidth, packets), ("orig_cost", "alt_cost", "latency_ms", "bandwidth_mbps", "packet_rate"))


def drawn_costs(live: DataFrame, build: int, low: int = 1, high: int = 50) -> DataFrame:
    """Live edges with a cost drawn uniformly from ``low..high`` per build.

    The draw is a hash of the directed edge and the build number, so one
    build is reproducible on every executor and a new build redraws all.
    """
    span = high - low + 1
    draw = F.pmod(F.xxhash64("linkid", "src", "dst", F.lit(int(build))), F.lit(span)) + F.lit(low)
    return live.withColumn("cost", draw.cast("int"))


def routes_with_drawn_costs(live: DataFrame, build: int = 0) -> DataFrame:
    """Current and alternate routes over costs drawn for one build.

    One row per current route (``kind = 'current'``) and per detour of a
    route riding an unhealthy edge (``kind = 'alternate'``).
    """
    drawn = drawn_costs(live, build)
    routes = paths.all_pairs_routes(drawn)
    alts = reroute.alternate_routes(routes, drawn)
    cur = routes.select(
        F.lit(build).cast("int").alias("build"),
        F.lit("current").alias("kind"),
        F.lit(None).cast("string").alias("linkid"),
        F.lit(None).cast("string").alias("linkSrc"),
        F.lit(None).cast("string").alias("linkDst"),
        F.col("source").alias("sourceRouter"),
        F.col("dest").alias("destRouter"),
        "cost",
        F.array_join("path", ROUTE_SEPARATOR).alias("path"),
    )
    alt = alts.select(
        F.lit(build).cast("int").alias("build"),
        F.lit("alternate").alias("kind"),
        "linkid",
        "linkSrc",
        "linkDst",
        "sourceRouter",
        "destRouter",
        F.col("alt_cost").alias("cost"),
        F.array_join("alt_path", ROUTE_SEPARATOR).alias("path"),
    )
    return cur.unionByName(alt)
