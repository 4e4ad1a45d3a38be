import random

import pytest
from pyspark.sql import functions as F

from routeflow.operators import paths, topology
from routeflow.plans import routing
from routeflow.schemas import ADJACENCY, LINK_SCORES
from tests.graphs import best_routes, scores_from_edges

# The six-node digraph with link ids 1-8 in the order the edges are listed.
SIX = [
    ("1", "A", "B", 10), ("2", "A", "C", 15), ("3", "B", "D", 12), ("4", "B", "F", 15),
    ("5", "C", "E", 10), ("6", "D", "E", 2), ("7", "D", "F", 1), ("8", "F", "E", 5),
]


def route_map(df):
    return {
        (r.source, r.dest): (r.cost, r.hops, "::".join(r.path), list(r.links)) for r in df.collect()
    }


def test_six_node_routes_from_a(spark):
    live = routing.live_graph(scores_from_edges(spark, SIX))
    got = {(r.dest): (r.cost, "::".join(r.path)) for r in paths.shortest_paths(live, "A").collect()}
    assert got == {
        "B": (10, "A::B"),
        "C": (15, "A::C"),
        "D": (22, "A::B::D"),
        "E": (24, "A::B::D::E"),
        "F": (23, "A::B::D::F"),
    }
    assert paths.all_pairs_routes(live).count() == 12
    assert paths.shortest_paths(live, "nowhere").count() == 0


def test_nine_vertex_matrix(spark):
    matrix = [
        [0, 4, 0, 0, 0, 0, 0, 8, 0], [4, 0, 8, 0, 0, 0, 0, 11, 0], [0, 8, 0, 7, 0, 4, 0, 0, 2],
        [0, 0, 7, 0, 9, 14, 0, 0, 0], [0, 0, 0, 9, 0, 10, 0, 0, 0], [0, 0, 4, 0, 10, 0, 2, 0, 0],
        [0, 0, 0, 14, 0, 2, 0, 1, 6], [8, 11, 0, 0, 0, 0, 1, 0, 7], [0, 0, 2, 0, 0, 0, 6, 7, 0],
    ]
    rows = [(1, v, w) for v, w in enumerate(matrix)]
    # Odd rows: a graph whose rows are short, NULL or hold NULL and negative entries.
    rows += [(2, 0, [0, 3, None, -1]), (2, 1, [0, 0, 5]), (2, 2, None), (2, 3, [1])]
    adj = spark.createDataFrame(rows, ADJACENCY)
    got = {(r.graph_id, r.dest): (r.cost, r.path) for r in paths.matrix_shortest_paths(adj).collect()}
    assert got == {
        (1, 1): (4, "0::1"), (1, 2): (12, "0::1::2"), (1, 3): (19, "0::1::2::3"),
        (1, 4): (21, "0::7::6::5::4"), (1, 5): (11, "0::7::6::5"), (1, 6): (9, "0::7::6"),
        (1, 7): (8, "0::7"), (1, 8): (14, "0::1::2::8"),
        (2, 1): (3, "0::1"), (2, 2): (8, "0::1::2"),
    }


def test_edge_cases_of_link_scores(spark):
    rows = [
        # Down at A only: only B->A is live.
        ("L1", "A", 15, 0, 1), ("L1", "B", 0, 0, 1),
        # NULL status at C: only D->C is live.
        ("L2", "C", None, 0, 1), ("L2", "D", 0, 0, 1),
        # One endpoint; the same router twice; three endpoints.
        ("L3", "E", 0, 0, 1),
        ("L4", "F", 0, 0, 1), ("L4", "F", 0, 0, 1),
        ("L5", "G", 0, 10, 1), ("L5", "H", 0, None, 1), ("L5", "I", 15, 15, 1),
        # Names differing by case or a trailing space are distinct routers.
        ("L6", "a", 0, 11, 1), ("L6", "a ", 0, 0, 1),
    ]
    scores = spark.createDataFrame(rows, LINK_SCORES)
    edges = topology.link_edges(scores)
    per_link = {r.linkid: r["count"] for r in edges.groupBy("linkid").count().collect()}
    assert per_link.get("L3", 0) == 0 and per_link.get("L4", 0) == 0 and per_link["L5"] == 6
    live = topology.live_links(edges)
    live_pairs = {(r.src, r.dst) for r in live.collect()}
    assert ("B", "A") in live_pairs and ("A", "B") not in live_pairs
    assert ("D", "C") in live_pairs and ("C", "D") not in live_pairs
    unhealthy = {(r.linkid, r.src, r.dst) for r in topology.unhealthy_links(live).collect()}
    assert unhealthy == {("L6", "a", "a ")}
    names = {r.router for r in topology.routers(live).collect()}
    assert {"a", "a "} <= names and "E" not in names and "F" not in names


@pytest.mark.parametrize("bad", [0, -1, None])
def test_bad_cost_fails(spark, bad):
    rows = [("1", "A", 0, 0, bad), ("1", "B", 0, 0, bad)]
    live = routing.live_graph(spark.createDataFrame(rows, LINK_SCORES))
    with pytest.raises(Exception, match="non-positive cost"):
        paths.all_pairs_routes(live).collect()


def test_connected_routers_and_reachability(spark):
    edges = [("1", "b", "a", 1), ("2", "c", "b", 1), ("3", "x", "y", 1)]
    live = routing.live_graph(scores_from_edges(spark, edges))
    comp = {r.router: (r.component, r.size) for r in routing.connected_routers(live).collect()}
    assert comp == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "x": ("x", 2), "y": ("x", 2)}
    reach = {r.router: (r.reaches, r.reached_by) for r in routing.reachability_counts(live, paths.all_pairs_routes(live)).collect()}
    assert reach == {"a": (0, 2), "b": (1, 1), "c": (2, 0), "x": (1, 0), "y": (0, 1)}


def test_score_updates_latest_non_null_wins(spark):
    from routeflow.schemas import SCORE_UPDATES
    import datetime as dt

    base = spark.createDataFrame([("1", "A", 0, 5, 3), ("1", "B", 0, 5, 3)], LINK_SCORES)
    t1, t2 = dt.datetime(2026, 3, 2, 1), dt.datetime(2026, 3, 2, 2)
    upd = spark.createDataFrame(
        [(t1, "1", "A", 15, 12, None), (t2, "1", "A", None, 11, 7), (t2, "1", "A", None, 13, 6),
         (t1, "2", "C", None, None, 4)],
        SCORE_UPDATES,
    )
    got = {(r.linkid, r.pe_name): (r.link_status_score, r.total_score, r.cost, r.updated_at)
           for r in topology.apply_score_updates(base, upd).collect()}
    assert got == {
        ("1", "A"): (15, 13, 7, t2),
        ("1", "B"): (0, 5, 3, None),
        ("2", "C"): (None, None, 4, t1),
    }


def test_alternate_route_job_with_nothing_unhealthy(spark, tmp_dir):
    scores = scores_from_edges(spark, [("1", "A", "B", 3), ("2", "B", "C", 1)])
    out = routing.alternate_route_job(spark, scores, f"{tmp_dir}/routes", f"{tmp_dir}/alts", 5)
    assert out.count() == 0
    assert out.columns == [f.name for f in routing_schema()]
    current = routing.read_route_table(spark, f"{tmp_dir}/routes", routing.ROUTE_TABLE_KEY)
    assert {(r.sourceRouter, r.destRouter, r.date) for r in current.collect()} == {
        ("A", "B", 5), ("B", "C", 5), ("A", "C", 5)
    }


def routing_schema():
    from routeflow.schemas import ALTERNATE_ROUTE_TABLE

    return ALTERNATE_ROUTE_TABLE.fields


def test_route_table_upserts_without_deleting(spark, tmp_dir):
    first = scores_from_edges(spark, [("1", "A", "B", 3), ("2", "B", "C", 1)])
    second = scores_from_edges(spark, [("1", "A", "B", 3)])
    table = f"{tmp_dir}/routes"
    routing.current_route_job(spark, first, table, 1)
    routing.current_route_job(spark, second, table, 2)
    routing.current_route_job(spark, second, table, 2)
    rows = {(r.sourceRouter, r.destRouter): r.date for r in routing.read_route_table(spark, table, routing.ROUTE_TABLE_KEY).collect()}
    assert rows == {("A", "B"): 2, ("B", "C"): 1, ("A", "C"): 1}


def test_drawn_costs_repeat_per_build(spark):
    live = routing.live_graph(scores_from_edges(spark, SIX, unhealthy=[("3", "B")]))
    costs = [r.cost for r in routing.drawn_costs(live, 1).collect()]
    assert all(1 <= c <= 50 for c in costs)
    one = routing.routes_with_drawn_costs(live, 1)
    again = routing.routes_with_drawn_costs(live, 1)
    assert sorted(one.collect()) == sorted(again.collect())
    assert {r.kind for r in one.collect()} <= {"current", "alternate"}


def simple_routes(edges, source):
    """Every route without loops over ``(linkid, src, dst, cost, latency)``."""
    found, open_routes = [], [(0, 0, (source,), (), 0)]
    while open_routes:
        cost, hops, path, links, latency = open_routes.pop()
        for linkid, a, b, c, l in edges:
            if a == path[-1] and b not in path:
                open_routes.append((cost + c, hops + 1, (*path, b), (*links, linkid), latency + l))
                found.append(open_routes[-1])
    return found


def test_drawn_cost_routes_match_dijkstra(spark):
    live = routing.live_graph(scores_from_edges(spark, SIX, unhealthy=[("3", "B")]))
    drawn = routing.drawn_costs(live, 4)
    edges = [(r.linkid, r.src, r.dst, r.cost) for r in drawn.collect()]
    want = {k: (v[0], "::".join(v[2])) for k, v in best_routes(edges).items()}
    rows = routing.routes_with_drawn_costs(live, 4).where("kind = 'current'").collect()
    assert {(r.sourceRouter, r.destRouter): (r.cost, r.path) for r in rows} == want


def test_relaxation_raises_instead_of_returning_partial_routes(spark):
    live = routing.live_graph(scores_from_edges(spark, SIX))
    edges = topology.graph_edges(live)
    seeds = topology.routers(live).where("router = 'A'").select(
        F.col("router").alias("source"), F.col("router").alias("dest"),
        F.lit(0).cast("long").alias("cost"), F.lit(0).alias("hops"),
        F.array("router").alias("path"), F.array().cast("array<string>").alias("links"),
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        paths.relax(seeds, edges, ["source"], max_rounds=1)


@pytest.mark.parametrize("seed", range(3))
def test_strong_components_of_random_digraphs(spark, seed):
    rng = random.Random(seed)
    names = [f"R{i:02d}" for i in range(14)]
    edges = {(a, b) for a, b in (rng.sample(names, 2) for _ in range(18))}
    live = spark.createDataFrame([(f"{a}{b}", a, b) for a, b in edges], "linkid string, src string, dst string")
    reach = {n: {n} for n in names}
    for _ in names:
        for a, b in edges:
            reach[a] |= reach[b]
    # Reach sets grow along the edges, so as many passes as routers settle them.
    used = {x for e in edges for x in e}
    groups = {n: sorted(m for m in reach[n] if n in reach[m]) for n in used}
    found = {r.router: (r.component, r.size) for r in routing.strongly_connected_routers(live).collect()}
    assert found == {n: (g[0], len(g)) for n, g in groups.items()}
    turned = live.select("linkid", F.col("dst").alias("src"), F.col("src").alias("dst"))
    assert {r.router: (r.component, r.size) for r in routing.strongly_connected_routers(turned).collect()} == found


def test_route_rows_of_an_equal_date_are_kept(spark, tmp_dir):
    full = scores_from_edges(spark, SIX)
    fewer = scores_from_edges(spark, [e for e in SIX if e[0] != "2"])
    for scores in (full, fewer):
        routing.current_route_job(spark, scores, f"{tmp_dir}/routes", 5)
    table = routing.read_route_table(spark, f"{tmp_dir}/routes", routing.ROUTE_TABLE_KEY)
    rows = {(r.sourceRouter, r.destRouter): r.path for r in table.collect()}
    assert rows["A", "C"] == "A::C" and rows["A", "E"] == "A::B::D::E" and len(rows) == 12


def test_rounds_need_one_shuffle_between_stores(spark, monkeypatch):
    names = [f"R{i:02d}" for i in range(12)]
    edges = spark.createDataFrame([(a, b, a + b, 1) for a, b in zip(names, names[1:])], "src string, dst string, linkid string, cost long")
    plans, settle = [], paths.settle

    def watched(df, *measures, **kept):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return settle(df, *measures, **kept)

    monkeypatch.setattr(paths, "settle", watched)
    routes = paths.routes_from(spark.createDataFrame([(n,) for n in names], "router string"), edges)
    assert routes.count() == 66
    rounds = plans[1:]
    assert 1 < len(rounds) <= 3
    assert [p.count("Exchange hashpartitioning(source") for p in rounds] == [1] + [0] * (len(rounds) - 1)


def test_route_changes_move_neither_side(spark):
    live = routing.live_graph(scores_from_edges(spark, SIX))
    changes = routing.route_changes(paths.all_pairs_routes(live), paths.all_pairs_routes(live.where("linkid != '7'")))
    assert "Exchange hashpartitioning" not in changes._jdf.queryExecution().executedPlan().toString()
    assert {(r.source, r.dest): (r.change, r.old_path, r.new_path) for r in changes.collect()} == {
        ("A", "F"): ("changed", "A::B::D::F", "A::B::F"),
        ("B", "F"): ("changed", "B::D::F", "B::F"),
        ("D", "F"): ("removed", "D::F", None),
    }
