"""Network queries over a folder of input tables, one function per report.

Each function takes ``(spark, data_dir)`` plus optional parameters, reads the
tables it needs with their declared schemas and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow.operators import limits, paths, reroute, standby, topology
from routeflow.plans import route_history as history
from routeflow.plans import routing
from routeflow.session import scratch_dir
from routeflow.sources.tables import read_table

# Default parameters: a moment inside the traffic week, and two run times.
DEFAULT_AS_OF = "2026-03-05 03:00:00"
DEFAULT_RUN_MS = 1772668800000  # 2026-03-05 00:00 UTC
DEFAULT_RERUN_MS = 1772755200000  # 2026-03-06 00:00 UTC


def _live(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.live_graph(read_table(spark, data_dir, "link_scores"))


def _updated_live(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = topology.apply_score_updates(
        read_table(spark, data_dir, "link_scores"), read_table(spark, data_dir, "score_updates")
    )
    return routing.live_graph(scores)


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return topology.link_edges(read_table(spark, data_dir, "link_scores"))


def live_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live(spark, data_dir)


def unhealthy_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return topology.unhealthy_links(_live(spark, data_dir))


def collapse_parallel_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return topology.collapse_parallel_links(_live(spark, data_dir))


def routers(spark: SparkSession, data_dir: str) -> DataFrame:
    return topology.routers(_live(spark, data_dir))


def neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    return topology.neighbors(_live(spark, data_dir))


def symmetrize_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return topology.symmetrize_edges(_live(spark, data_dir))


def router_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return topology.router_degrees(_live(spark, data_dir))


def are_adjacent(spark: SparkSession, data_dir: str) -> DataFrame:
    return topology.are_adjacent(read_table(spark, data_dir, "route_requests"), _live(spark, data_dir))


def exclude_links(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    tickets = topology.open_tickets(read_table(spark, data_dir, "maintenance"), as_of)
    return topology.exclude_links(_live(spark, data_dir), tickets).select(
        "linkid", "src", "dst", "total_score", "cost"
    )


def exclude_routers(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    tickets = topology.open_tickets(read_table(spark, data_dir, "maintenance"), as_of)
    return topology.exclude_routers(_live(spark, data_dir), tickets).select(
        "linkid", "src", "dst", "total_score", "cost"
    )


def upsert_link_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.upsert_link_scores_job(
        read_table(spark, data_dir, "link_scores"),
        read_table(spark, data_dir, "score_updates"),
        scratch_dir(spark, "link-scores"),
    )


def link_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return topology.link_outages(*[read_table(spark, data_dir, t) for t in ("link_scores", "score_updates", "maintenance")])


def shortest_paths(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Routes from ``source``; by default from the least router name."""
    live = _live(spark, data_dir)
    if source is not None:
        return paths.shortest_paths(live, source)
    names = topology.routers(live)
    first = names.agg(F.min("router").alias("router"))
    return paths.routes_from(first, topology.graph_edges(live), few=True)


def all_pairs_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.all_pairs_routes(_live(spark, data_dir))


def matrix_shortest_paths(spark: SparkSession, data_dir: str, source: int = 0) -> DataFrame:
    return paths.matrix_shortest_paths(read_table(spark, data_dir, "adjacency"), source)


def current_route_table(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_RUN_MS) -> DataFrame:
    return routing.current_route_job(
        spark, read_table(spark, data_dir, "link_scores"), scratch_dir(spark, "route-table"), as_of_ms
    )


def impacted_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    live = _live(spark, data_dir)
    return reroute.impacted_routes(paths.all_pairs_routes(live), topology.unhealthy_links(live))


def alternate_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    live = _live(spark, data_dir)
    return reroute.alternate_routes(paths.all_pairs_routes(live), live)


def alternate_route_table(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_RUN_MS) -> DataFrame:
    return routing.alternate_route_job(
        spark,
        read_table(spark, data_dir, "link_scores"),
        scratch_dir(spark, "route-table"),
        scratch_dir(spark, "alternate-table"),
        as_of_ms,
    )


def link_failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    live = _live(spark, data_dir)
    return reroute.link_failure_impact(paths.all_pairs_routes(live), live)


def unroutable_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    live = _live(spark, data_dir)
    return reroute.unroutable_pairs(paths.all_pairs_routes(live), live)


def single_link_failure_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    live = _live(spark, data_dir)
    return reroute.single_link_failure_scan(paths.all_pairs_routes(live), live)


def edge_route_load(spark: SparkSession, data_dir: str) -> DataFrame:
    live = _live(spark, data_dir)
    return routing.edge_route_load(live, paths.all_pairs_routes(live))


def transit_load(spark: SparkSession, data_dir: str) -> DataFrame:
    live = _live(spark, data_dir)
    return routing.transit_load(live, paths.all_pairs_routes(live))


def reachability_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    live = _live(spark, data_dir)
    return routing.reachability_counts(live, paths.all_pairs_routes(live))


def route_hop_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.route_hop_histogram(paths.all_pairs_routes(_live(spark, data_dir)))


def connected_routers(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.connected_routers(_live(spark, data_dir))


def strongly_connected_routers(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.strongly_connected_routers(_live(spark, data_dir))


def route_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, live = read_table(spark, data_dir, "route_requests"), _live(spark, data_dir)
    asked = requests.select(F.col("src").alias("router")).distinct()
    sources = topology.routers(live).join(asked, "router", "left_semi")
    return routing.route_lookup(requests, paths.routes_from(sources, topology.graph_edges(live)))


def routes_avoiding_unhealthy(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.routes_avoiding_unhealthy(_live(spark, data_dir))


def routes_avoiding_maintenance(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return routing.routes_avoiding_maintenance(
        _live(spark, data_dir), read_table(spark, data_dir, "maintenance"), as_of
    )


def routes_after_score_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.all_pairs_routes(_updated_live(spark, data_dir))


def alternates_after_score_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    live = _updated_live(spark, data_dir)
    return reroute.alternate_routes(paths.all_pairs_routes(live), live)


def route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    before = paths.all_pairs_routes(_live(spark, data_dir))
    after = paths.all_pairs_routes(_updated_live(spark, data_dir))
    return routing.route_changes(before, after)


def route_history(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, updates = read_table(spark, data_dir, "link_scores"), read_table(spark, data_dir, "score_updates")
    return history.route_history_job(spark, scores, updates, scratch_dir(spark, "route-history"))


def standby_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    live = _live(spark, data_dir)
    found = standby.standby_routes(read_table(spark, data_dir, "route_requests"), paths.all_pairs_routes(live), live)
    return routing.write_route_table(routing.standby_rows(found), scratch_dir(spark, "standby-table"))


def stale_routes(
    spark: SparkSession,
    data_dir: str,
    as_of1_ms: int = DEFAULT_RUN_MS,
    as_of2_ms: int = DEFAULT_RERUN_MS,
) -> DataFrame:
    return routing.stale_routes(
        spark,
        read_table(spark, data_dir, "link_scores"),
        read_table(spark, data_dir, "score_updates"),
        scratch_dir(spark, "route-table"),
        as_of1_ms,
        as_of2_ms,
    )


def reroute_feasibility(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_RUN_MS) -> DataFrame:
    live = _live(spark, data_dir)
    alts = reroute.alternate_routes(paths.all_pairs_routes(live), live)
    return routing.reroute_feasibility(alts, read_table(spark, data_dir, "link_metrics"), as_of_ms)


def detours_within_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    live = _live(spark, data_dir)
    return limits.detours_within_limits(paths.all_pairs_routes(live), live, read_table(spark, data_dir, "link_metrics"))


def routes_with_drawn_costs(spark: SparkSession, data_dir: str, build: int = 0) -> DataFrame:
    return routing.routes_with_drawn_costs(_live(spark, data_dir), build)
