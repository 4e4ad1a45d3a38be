"""Small graphs for the routing tests, and a plain Dijkstra to check against."""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from routeflow.schemas import LINK_SCORES


def scores_from_edges(spark: SparkSession, edges, unhealthy=()) -> DataFrame:
    """Link scores for directed edges ``(linkid, src, dst, cost)``.

    Each link gets two endpoint rows; the ``dst`` endpoint is down (status 15)
    unless the reverse edge is listed too, so only the listed directions are
    live. Edges named in ``unhealthy`` (by linkid and src) get total_score 11.
    """
    rows = {}
    listed = {(l, s, d) for l, s, d, _ in edges}
    for linkid, src, dst, cost in edges:
        score = 11 if (linkid, src) in set(unhealthy) else 0
        rows[(linkid, src)] = (linkid, src, 0, score, cost)
        if (linkid, dst, src) not in listed and (linkid, dst) not in rows:
            rows[(linkid, dst)] = (linkid, dst, 15, 0, cost)
    return spark.createDataFrame(list(rows.values()), LINK_SCORES)


def best_routes(edges, removed=None):
    """All-pairs best routes by plain Dijkstra, with the same tie rule.

    edges: ``(linkid, src, dst, cost)``; parallel links keep the least
    ``(cost, linkid)``. Returns ``{(s, t): (cost, hops, path, links)}``.
    """
    best_edge = {}
    for linkid, s, d, c in edges:
        if removed is not None and (linkid, s, d) == removed:
            continue
        if (s, d) not in best_edge or (c, linkid) < best_edge[(s, d)]:
            best_edge[(s, d)] = (c, linkid)
    adj = defaultdict(list)
    nodes = set()
    for (s, d), (c, linkid) in best_edge.items():
        adj[s].append((d, c, linkid))
    for _, s, d, _ in edges:
        nodes.update([s, d])
    out = {}
    for source in nodes:
        best = {source: (0, 0, [source], [])}
        heap = [(0, 0, [source], [])]
        done = set()
        while heap:
            c, h, p, links = heapq.heappop(heap)
            u = p[-1]
            if u in done or best[u] != (c, h, p, links):
                continue
            done.add(u)
            for d, ec, lid in adj[u]:
                cand = (c + ec, h + 1, p + [d], links + [lid])
                if d not in best or cand[:3] < best[d][:3]:
                    best[d] = cand
                    heapq.heappush(heap, cand)
        for t, v in best.items():
            if t != source:
                out[(source, t)] = v
    return out
