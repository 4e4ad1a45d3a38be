"""DuckDB SQL stating what the queries return, used to test them.

Each statement reads the input tables registered as views under their table
names. Routes are computed with DuckDB's keyed recursive CTEs, which keep one
best row per key and feed only the rows that changed into the next
iteration; alternates recompute every route of each failed edge from
scratch, which is simple enough to trust and small enough for test data.
"""

from __future__ import annotations

# Default parameters shared with the queries.
AS_OF = "2026-03-05 03:00:00"
RUN_MS = 1772668800000
RERUN_MS = 1772755200000
STATE_AS_OF = "2026-02-27 00:00:00"
RETAIN_AS_OF = "2026-03-08 12:00:00"


def _edges_from(scores: str) -> str:
    """CTEs ``edges`` and ``live`` over a score relation named ``scores``."""
    return f"""
ls AS (SELECT DISTINCT linkid, pe_name, link_status_score, total_score, cost FROM {scores}),
edges AS (SELECT a.linkid, a.pe_name AS src, b.pe_name AS dst, a.link_status_score,
                 a.total_score, a.cost
          FROM ls a JOIN ls b ON a.linkid = b.linkid AND a.pe_name <> b.pe_name),
live AS (SELECT * FROM edges WHERE link_status_score IS NOT NULL AND link_status_score <> 15),
graph AS (SELECT src, dst, linkid, cost::BIGINT AS cost FROM live
          QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY cost, linkid) = 1),
routers AS (SELECT src AS router FROM live UNION SELECT dst FROM live)"""


# Link scores with the later writes applied: per key and field, the latest
# non-NULL write, the original table oldest, ties to the greater value.
UPDATED_SCORES_CTE = """
w AS (SELECT linkid, pe_name, link_status_score, total_score, cost, 0 AS tier,
             NULL::TIMESTAMPTZ AS updated_at FROM link_scores
      UNION ALL
      SELECT linkid, pe_name, link_status_score, total_score, cost, 1, updated_at FROM score_updates),
updated_scores AS (
  SELECT linkid, pe_name,
    (max([tier, coalesce(epoch_us(updated_at), 0), link_status_score])
       FILTER (WHERE link_status_score IS NOT NULL))[3]::INT AS link_status_score,
    (max([tier, coalesce(epoch_us(updated_at), 0), total_score])
       FILTER (WHERE total_score IS NOT NULL))[3]::INT AS total_score,
    (max([tier, coalesce(epoch_us(updated_at), 0), cost])
       FILTER (WHERE cost IS NOT NULL))[3]::INT AS cost,
    max(updated_at) AS updated_at
  FROM w GROUP BY linkid, pe_name)"""

EDGES_CTE = _edges_from("link_scores")
UPDATED_EDGES_CTE = UPDATED_SCORES_CTE + "," + _edges_from("updated_scores")


def _routes(graph: str = "graph", seeds: str = "SELECT router FROM routers") -> str:
    """Recursive CTE ``best(s, t, cost, hops, path, links)`` from each seed router."""
    return f"""
best(s, t, cost, hops, path, links) USING KEY (s, t) AS (
  SELECT router, router, 0::BIGINT, 0, [router], []::VARCHAR[] FROM ({seeds})
  UNION ALL
  (SELECT f.s, e.dst, f.cost + e.cost AS c, f.hops + 1 AS h,
          list_append(f.path, e.dst) AS p, list_append(f.links, e.linkid) AS l
   FROM best f JOIN {graph} e ON e.src = f.t
   LEFT JOIN recurring.best o ON o.s = f.s AND o.t = e.dst
   WHERE o.s IS NULL OR (c, h, p) < (o.cost, o.hops, o.path)
   QUALIFY row_number() OVER (PARTITION BY f.s, e.dst ORDER BY c, h, p) = 1)),
routes AS (SELECT s AS source, t AS dest, cost, hops, path, links FROM best WHERE s <> t)"""


# Every failed edge with the routes riding it, and the best route without it.
def _reroute(failed: str) -> str:
    return f"""
failed AS ({failed}),
route_hops AS (
  SELECT source, dest, cost, path, links[i] AS linkid, path[i] AS hs, path[i + 1] AS hd
  FROM (SELECT *, unnest(generate_series(1, hops)) AS i FROM routes WHERE hops > 0)),
impacted AS (
  SELECT f.fl, f.fs, f.fd, h.source, h.dest, h.cost, h.path
  FROM failed f JOIN route_hops h ON h.linkid = f.fl AND h.hs = f.fs AND h.hd = f.fd),
scenario_graph AS (
  SELECT f.fl, f.fs, f.fd, e.src, e.dst, e.linkid, e.cost
  FROM (SELECT DISTINCT fl, fs, fd FROM impacted) f
  JOIN (SELECT linkid, src, dst, min(cost)::BIGINT AS cost FROM live GROUP BY ALL) e
    ON NOT (e.linkid = f.fl AND e.src = f.fs AND e.dst = f.fd)
  QUALIFY row_number() OVER (PARTITION BY f.fl, f.fs, f.fd, e.src, e.dst ORDER BY e.cost, e.linkid) = 1),
alt(fl, fs, fd, s, t, cost, hops, path, links) USING KEY (fl, fs, fd, s, t) AS (
  SELECT DISTINCT fl, fs, fd, source, source, 0::BIGINT, 0, [source], []::VARCHAR[] FROM impacted
  UNION ALL
  (SELECT f.fl, f.fs, f.fd, f.s, e.dst, f.cost + e.cost AS c, f.hops + 1 AS h,
          list_append(f.path, e.dst) AS p, list_append(f.links, e.linkid) AS l
   FROM alt f JOIN scenario_graph e ON e.fl = f.fl AND e.fs = f.fs AND e.fd = f.fd AND e.src = f.t
   LEFT JOIN recurring.alt o
     ON o.fl = f.fl AND o.fs = f.fs AND o.fd = f.fd AND o.s = f.s AND o.t = e.dst
   WHERE o.s IS NULL OR (c, h, p) < (o.cost, o.hops, o.path)
   QUALIFY row_number() OVER (PARTITION BY f.fl, f.fs, f.fd, f.s, e.dst ORDER BY c, h, p) = 1)),
rerouted AS (
  SELECT i.fl AS linkid, i.fs AS linkSrc, i.fd AS linkDst, i.source AS sourceRouter,
         i.dest AS destRouter, i.cost AS orig_cost, i.path AS orig_path,
         a.cost AS alt_cost, a.hops AS alt_hops, a.path AS alt_path, a.links AS alt_links
  FROM impacted i LEFT JOIN alt a
    ON a.fl = i.fl AND a.fs = i.fs AND a.fd = i.fd AND a.s = i.source AND a.t = i.dest)"""


UNHEALTHY_FAILED = (
    "SELECT DISTINCT linkid AS fl, src AS fs, dst AS fd FROM live "
    "WHERE total_score IS NOT NULL AND total_score > 10"
)

LINK_EDGES = f"WITH {EDGES_CTE} SELECT linkid, src, dst, link_status_score, total_score, cost FROM edges"
LIVE_LINKS = f"WITH {EDGES_CTE} SELECT linkid, src, dst, link_status_score, total_score, cost FROM live"
UNHEALTHY_LINKS = (
    f"WITH {EDGES_CTE} SELECT linkid, src, dst, total_score, cost FROM live "
    "WHERE total_score IS NOT NULL AND total_score > 10"
)
COLLAPSE_PARALLEL_LINKS = f"WITH {EDGES_CTE} SELECT src, dst, linkid, cost::INT AS cost FROM graph"
ROUTERS = f"WITH {EDGES_CTE} SELECT router FROM routers"
NEIGHBORS = f"""WITH {EDGES_CTE}
SELECT r.router, coalesce(n.neighbors, []::VARCHAR[]) AS neighbors
FROM routers r LEFT JOIN (SELECT src, list_sort(list(DISTINCT dst)) AS neighbors FROM live GROUP BY src) n
  ON n.src = r.router"""
SYMMETRIZE_EDGES = f"""WITH {EDGES_CTE}
SELECT src, dst FROM live UNION SELECT dst, src FROM live"""
ARE_ADJACENT = f"""WITH {EDGES_CTE}
SELECT q.request_id, q.src, q.dst,
       EXISTS (SELECT 1 FROM live e WHERE e.src = q.src AND e.dst = q.dst) AS adjacent
FROM (SELECT DISTINCT request_id, src, dst FROM route_requests) q"""

_OPEN_TICKETS = f"""open_tickets AS (
  SELECT * FROM maintenance
  WHERE starts_at <= TIMESTAMPTZ '{AS_OF}+00' AND (ends_at IS NULL OR TIMESTAMPTZ '{AS_OF}+00' < ends_at))"""
_LINKS_LEFT = """links_left AS (
  SELECT * FROM live e
  WHERE NOT EXISTS (SELECT 1 FROM open_tickets t WHERE t.linkid = e.linkid AND t.pe_name IS NULL)
    AND NOT EXISTS (SELECT 1 FROM open_tickets t WHERE t.linkid = e.linkid AND t.pe_name = e.src))"""
_ROUTERS_LEFT = """routers_left AS (
  SELECT * FROM live e
  WHERE NOT EXISTS (SELECT 1 FROM open_tickets t
                    WHERE t.linkid IS NULL AND (t.pe_name = e.src OR t.pe_name = e.dst)))"""
EXCLUDE_LINKS = f"""WITH {EDGES_CTE}, {_OPEN_TICKETS}, {_LINKS_LEFT}
SELECT linkid, src, dst, total_score, cost FROM links_left"""
EXCLUDE_ROUTERS = f"""WITH {EDGES_CTE}, {_OPEN_TICKETS}, {_ROUTERS_LEFT}
SELECT linkid, src, dst, total_score, cost FROM routers_left"""
LINK_OUTAGES = f"""WITH {UPDATED_SCORES_CTE},
s AS (SELECT linkid, pe_name, tier, updated_at, max(link_status_score) = 15 AS down
      FROM w WHERE link_status_score IS NOT NULL GROUP BY ALL),
o AS (SELECT *, coalesce(lag(down) OVER e <> down, TRUE) AS starts
      FROM s WINDOW e AS (PARTITION BY linkid, pe_name ORDER BY tier, updated_at)),
p AS (SELECT *, lead(updated_at) OVER (PARTITION BY linkid, pe_name ORDER BY tier, updated_at) AS ended_at
      FROM o WHERE starts)
SELECT linkid, pe_name, updated_at AS started_at, ended_at,
       EXISTS (SELECT 1 FROM maintenance t
               WHERE (t.linkid IS NOT NULL OR t.pe_name IS NOT NULL)
                 AND (t.linkid IS NULL OR t.linkid = p.linkid) AND (t.pe_name IS NULL OR t.pe_name = p.pe_name)
                 AND (t.ends_at IS NULL OR t.starts_at < t.ends_at)
                 AND (p.updated_at IS NULL OR t.ends_at IS NULL OR p.updated_at < t.ends_at)
                 AND (p.ended_at IS NULL OR t.starts_at < p.ended_at)) AS planned
FROM p WHERE down"""
STRONGLY_CONNECTED_ROUTERS = f"""WITH RECURSIVE {EDGES_CTE},
reach(a, b) AS (SELECT router, router FROM routers
                UNION SELECT r.a, l.dst FROM reach r JOIN live l ON l.src = r.b),
both_ways AS (SELECT x.a, x.b FROM reach x JOIN reach y ON x.a = y.b AND x.b = y.a)
SELECT a AS router, min(b) AS component, count(*)::BIGINT AS size FROM both_ways GROUP BY a"""
UPSERT_LINK_SCORES = f"""WITH {UPDATED_SCORES_CTE}
SELECT linkid, pe_name, link_status_score, total_score, cost, updated_at FROM updated_scores"""

ALL_PAIRS_ROUTES = f"WITH RECURSIVE {EDGES_CTE}, {_routes()} SELECT * FROM routes"
SHORTEST_PATHS_FROM_FIRST_ROUTER = f"""WITH RECURSIVE {EDGES_CTE},
{_routes(seeds="SELECT min(router) AS router FROM routers")} SELECT * FROM routes"""
ROUTES_AFTER_SCORE_UPDATES = f"WITH RECURSIVE {UPDATED_EDGES_CTE}, {_routes()} SELECT * FROM routes"
ROUTES_AVOIDING_UNHEALTHY = f"""WITH RECURSIVE {EDGES_CTE},
healthy AS (SELECT * FROM live WHERE NOT (total_score IS NOT NULL AND total_score > 10)),
healthy_graph AS (SELECT src, dst, linkid, cost::BIGINT AS cost FROM healthy
                  QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY cost, linkid) = 1),
{_routes("healthy_graph", "SELECT src AS router FROM healthy UNION SELECT dst FROM healthy")}
SELECT * FROM routes"""
ROUTES_AVOIDING_MAINTENANCE = f"""WITH RECURSIVE {EDGES_CTE}, {_OPEN_TICKETS},
kept AS (SELECT * FROM live e
  WHERE NOT EXISTS (SELECT 1 FROM open_tickets t WHERE t.linkid = e.linkid AND t.pe_name IS NULL)
    AND NOT EXISTS (SELECT 1 FROM open_tickets t WHERE t.linkid = e.linkid AND t.pe_name = e.src)
    AND NOT EXISTS (SELECT 1 FROM open_tickets t
                    WHERE t.linkid IS NULL AND (t.pe_name = e.src OR t.pe_name = e.dst))),
kept_graph AS (SELECT src, dst, linkid, cost::BIGINT AS cost FROM kept
               QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY cost, linkid) = 1),
{_routes("kept_graph", "SELECT src AS router FROM kept UNION SELECT dst FROM kept")}
SELECT * FROM routes"""

CURRENT_ROUTE_TABLE = f"""WITH RECURSIVE {EDGES_CTE}, {_routes()}
SELECT source || '_' || dest AS id, {RUN_MS}::BIGINT AS date, source AS sourceRouter,
       dest AS destRouter, array_to_string(path, '::') AS path FROM routes"""

IMPACTED_ROUTES = f"""WITH RECURSIVE {EDGES_CTE}, {_routes()}, {_reroute(UNHEALTHY_FAILED)}
SELECT fl AS linkid, fs AS linkSrc, fd AS linkDst, source AS sourceRouter, dest AS destRouter,
       cost, path FROM impacted"""
ALTERNATE_ROUTES = f"""WITH RECURSIVE {EDGES_CTE}, {_routes()}, {_reroute(UNHEALTHY_FAILED)}
SELECT * FROM rerouted WHERE alt_cost IS NOT NULL"""
ALTERNATES_AFTER_SCORE_UPDATES = f"""WITH RECURSIVE {UPDATED_EDGES_CTE}, {_routes()},
{_reroute(UNHEALTHY_FAILED)} SELECT * FROM rerouted WHERE alt_cost IS NOT NULL"""
STREAMING_REROUTE = f"""WITH RECURSIVE {UPDATED_EDGES_CTE}, {_routes()}, {_reroute(UNHEALTHY_FAILED)}
SELECT linkid, linkSrc, linkDst, sourceRouter, destRouter, orig_cost, alt_cost,
       array_to_string(alt_path, '::') AS alt_path
FROM rerouted WHERE alt_cost IS NOT NULL"""
ALTERNATE_ROUTE_TABLE = f"""WITH RECURSIVE {EDGES_CTE}, {_routes()}, {_reroute(UNHEALTHY_FAILED)}
SELECT linkid || '_' || sourceRouter || '_' || destRouter AS id, {RUN_MS}::BIGINT AS date,
       sourceRouter, destRouter, array_to_string(orig_path, '::') AS originalPath,
       array_to_string(alt_path, '::') AS alternatePath, TRUE AS latencyCriteria,
       TRUE AS bwCriteria, TRUE AS pktRateCriteria, TRUE AS isFeasible, linkid, linkSrc, linkDst
FROM rerouted WHERE alt_cost IS NOT NULL"""
UNROUTABLE_PAIRS = f"""WITH RECURSIVE {EDGES_CTE}, {_routes()}, {_reroute(UNHEALTHY_FAILED)}
SELECT linkid, linkSrc, linkDst, sourceRouter, destRouter, orig_cost,
       array_to_string(orig_path, '::') AS orig_path
FROM rerouted WHERE alt_cost IS NULL"""
LINK_FAILURE_IMPACT = f"""WITH RECURSIVE {EDGES_CTE}, {_routes()}, {_reroute(UNHEALTHY_FAILED)}
SELECT u.fl AS linkid, u.fs AS linkSrc, u.fd AS linkDst,
       count(r.sourceRouter)::BIGINT AS impacted, count(r.alt_cost)::BIGINT AS rerouted,
       (count(r.sourceRouter) - count(r.alt_cost))::BIGINT AS unroutable,
       coalesce(sum(r.alt_cost - r.orig_cost), 0)::BIGINT AS extra_cost
FROM ({UNHEALTHY_FAILED}) u
LEFT JOIN rerouted r ON r.linkid = u.fl AND r.linkSrc = u.fs AND r.linkDst = u.fd
GROUP BY ALL"""
SINGLE_LINK_FAILURE_SCAN = f"""WITH RECURSIVE {EDGES_CTE}, {_routes()},
{_reroute("SELECT DISTINCT links[i] AS fl, path[i] AS fs, path[i + 1] AS fd FROM (SELECT *, unnest(generate_series(1, hops)) AS i FROM routes WHERE hops > 0)")}
SELECT linkid, linkSrc AS src, linkDst AS dst, count(*)::BIGINT AS routes,
       (count(*) - count(alt_cost))::BIGINT AS unroutable,
       max(alt_cost - orig_cost)::BIGINT AS max_extra_cost
FROM rerouted GROUP BY ALL"""

ROUTE_LOOKUP = f"""WITH RECURSIVE {EDGES_CTE}, {_routes()}
SELECT q.request_id, q.src, q.dst, r.source IS NOT NULL AS found, r.cost, r.hops,
       array_to_string(r.path, '::') AS path
FROM (SELECT DISTINCT request_id, src, dst FROM route_requests) q
LEFT JOIN routes r ON r.source = q.src AND r.dest = q.dst"""
EDGE_ROUTE_LOAD = f"""WITH RECURSIVE {EDGES_CTE}, {_routes()},
hop_rows AS (SELECT DISTINCT source, dest, links[i] AS linkid, path[i] AS src, path[i + 1] AS dst
             FROM (SELECT *, unnest(generate_series(1, hops)) AS i FROM routes WHERE hops > 0))
SELECT e.linkid, e.src, e.dst, e.unhealthy, count(h.source)::BIGINT AS routes
FROM (SELECT linkid, src, dst, bool_or(total_score IS NOT NULL AND total_score > 10) AS unhealthy
      FROM live GROUP BY ALL) e
LEFT JOIN hop_rows h ON h.linkid = e.linkid AND h.src = e.src AND h.dst = e.dst
GROUP BY ALL"""
TRANSIT_LOAD = f"""WITH RECURSIVE {EDGES_CTE}, {_routes()},
inner_stops AS (SELECT path[i] AS router FROM (SELECT *, unnest(generate_series(2, hops)) AS i FROM routes WHERE hops > 1))
SELECT r.router,
  (SELECT count(*) FROM inner_stops s WHERE s.router = r.router)::BIGINT AS transit,
  (SELECT count(*) FROM routes x WHERE x.source = r.router)::BIGINT AS originated,
  (SELECT count(*) FROM routes x WHERE x.dest = r.router)::BIGINT AS terminated
FROM routers r"""
REACHABILITY_COUNTS = f"""WITH RECURSIVE {EDGES_CTE},
reach(a, b) AS (SELECT src, dst FROM live UNION SELECT r.a, e.dst FROM reach r JOIN live e ON e.src = r.b)
SELECT r.router,
  (SELECT count(DISTINCT b) FROM reach x WHERE x.a = r.router AND x.b <> r.router)::BIGINT AS reaches,
  (SELECT count(DISTINCT a) FROM reach x WHERE x.b = r.router AND x.a <> r.router)::BIGINT AS reached_by
FROM routers r"""
CONNECTED_ROUTERS = f"""WITH RECURSIVE {EDGES_CTE},
sym AS (SELECT src, dst FROM live UNION SELECT dst, src FROM live),
reach(a, b) AS (SELECT router, router FROM routers UNION SELECT r.a, s.dst FROM reach r JOIN sym s ON s.src = r.b),
comp AS (SELECT a AS router, min(b) AS component FROM reach GROUP BY a)
SELECT router, component, count(*) OVER (PARTITION BY component)::BIGINT AS size FROM comp"""
ROUTE_HOP_HISTOGRAM = f"""WITH RECURSIVE {EDGES_CTE}, {_routes()}
SELECT hops, count(*)::BIGINT AS routes, sum(cost)::BIGINT AS total_cost, max(cost)::BIGINT AS max_cost
FROM routes GROUP BY hops"""
ROUTE_CHANGES = f"""WITH RECURSIVE {EDGES_CTE}, {_routes()},
{UPDATED_SCORES_CTE},
uls AS (SELECT DISTINCT linkid, pe_name, link_status_score, total_score, cost FROM updated_scores),
uedges AS (SELECT a.linkid, a.pe_name AS src, b.pe_name AS dst, a.link_status_score, a.cost
           FROM uls a JOIN uls b ON a.linkid = b.linkid AND a.pe_name <> b.pe_name
           WHERE a.link_status_score IS NOT NULL AND a.link_status_score <> 15),
ugraph AS (SELECT src, dst, linkid, cost::BIGINT AS cost FROM uedges
           QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY cost, linkid) = 1),
ubest(s, t, cost, hops, path) USING KEY (s, t) AS (
  SELECT router, router, 0::BIGINT, 0, [router]
  FROM (SELECT src AS router FROM uedges UNION SELECT dst FROM uedges)
  UNION ALL
  (SELECT f.s, e.dst, f.cost + e.cost AS c, f.hops + 1 AS h, list_append(f.path, e.dst) AS p
   FROM ubest f JOIN ugraph e ON e.src = f.t
   LEFT JOIN recurring.ubest o ON o.s = f.s AND o.t = e.dst
   WHERE o.s IS NULL OR (c, h, p) < (o.cost, o.hops, o.path)
   QUALIFY row_number() OVER (PARTITION BY f.s, e.dst ORDER BY c, h, p) = 1)),
old AS (SELECT source, dest, cost AS old_cost, array_to_string(path, '::') AS old_path FROM routes),
new AS (SELECT s AS source, t AS dest, cost AS new_cost, array_to_string(path, '::') AS new_path
        FROM ubest WHERE s <> t)
SELECT coalesce(o.source, n.source) AS source, coalesce(o.dest, n.dest) AS dest,
       CASE WHEN o.old_path IS NULL THEN 'added' WHEN n.new_path IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       o.old_cost, o.old_path, n.new_cost, n.new_path
FROM old o FULL OUTER JOIN new n ON o.source = n.source AND o.dest = n.dest
WHERE o.old_path IS NULL OR n.new_path IS NULL OR o.old_path <> n.new_path OR o.old_cost <> n.new_cost"""

MATRIX_SHORTEST_PATHS = """WITH RECURSIVE
rows_ AS (SELECT DISTINCT graph_id, vertex, weights FROM adjacency WHERE weights IS NOT NULL),
medges AS (SELECT graph_id, vertex AS src, j - 1 AS dst, min(weights[j])::BIGINT AS cost
           FROM (SELECT *, unnest(generate_series(1, len(weights))) AS j FROM rows_)
           WHERE weights[j] IS NOT NULL AND weights[j] > 0 GROUP BY ALL),
mbest(g, t, cost, hops, path) USING KEY (g, t) AS (
  SELECT DISTINCT graph_id, 0, 0::BIGINT, 0, [0] FROM adjacency
  UNION ALL
  (SELECT f.g, e.dst, f.cost + e.cost AS c, f.hops + 1 AS h, list_append(f.path, e.dst) AS p
   FROM mbest f JOIN medges e ON e.graph_id = f.g AND e.src = f.t
   LEFT JOIN recurring.mbest o ON o.g = f.g AND o.t = e.dst
   WHERE o.g IS NULL OR (c, h, p) < (o.cost, o.hops, o.path)
   QUALIFY row_number() OVER (PARTITION BY f.g, e.dst ORDER BY c, h, p) = 1))
SELECT g AS graph_id, t::INT AS dest, cost, hops, array_to_string(path, '::') AS path
FROM mbest WHERE t <> 0"""

STALE_ROUTES = f"""WITH RECURSIVE {EDGES_CTE}, {_routes()},
{UPDATED_SCORES_CTE},
uls AS (SELECT DISTINCT linkid, pe_name, link_status_score, total_score, cost FROM updated_scores),
uedges AS (SELECT a.linkid, a.pe_name AS src, b.pe_name AS dst, a.link_status_score, a.cost
           FROM uls a JOIN uls b ON a.linkid = b.linkid AND a.pe_name <> b.pe_name
           WHERE a.link_status_score IS NOT NULL AND a.link_status_score <> 15),
ugraph AS (SELECT src, dst, linkid, cost::BIGINT AS cost FROM uedges
           QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY cost, linkid) = 1),
ubest(s, t, cost, hops, path) USING KEY (s, t) AS (
  SELECT router, router, 0::BIGINT, 0, [router]
  FROM (SELECT src AS router FROM uedges UNION SELECT dst FROM uedges)
  UNION ALL
  (SELECT f.s, e.dst, f.cost + e.cost AS c, f.hops + 1 AS h, list_append(f.path, e.dst) AS p
   FROM ubest f JOIN ugraph e ON e.src = f.t
   LEFT JOIN recurring.ubest o ON o.s = f.s AND o.t = e.dst
   WHERE o.s IS NULL OR (c, h, p) < (o.cost, o.hops, o.path)
   QUALIFY row_number() OVER (PARTITION BY f.s, e.dst ORDER BY c, h, p) = 1)),
run2 AS (SELECT s AS sourceRouter, t AS destRouter, {RERUN_MS}::BIGINT AS date,
                array_to_string(path, '::') AS path FROM ubest WHERE s <> t),
run1 AS (SELECT source AS sourceRouter, dest AS destRouter, {RUN_MS}::BIGINT AS date,
                array_to_string(path, '::') AS path FROM routes)
SELECT *, FALSE AS stale FROM run2
UNION ALL
SELECT *, TRUE FROM run1 r
WHERE NOT EXISTS (SELECT 1 FROM run2 x WHERE x.sourceRouter = r.sourceRouter AND x.destRouter = r.destRouter)"""


# --- position reports ---------------------------------------------------------

def _parsed(table: str, cols: str) -> str:
    """CTE ``parsed``: the rows of ``table`` with typed report fields and ``error``."""
    return f"""
p0 AS (SELECT {cols}, value, try(decode(value)) AS txt FROM {table}),
p1 AS (SELECT *, string_split(txt, ',') AS parts FROM p0),
p2 AS (SELECT *, trim(parts[1], ' ') AS f1, trim(parts[2], ' ') AS f2, trim(parts[3], ' ') AS f3,
              trim(parts[4], ' ') AS f4, trim(parts[5], ' ') AS f5 FROM p1),
p3 AS (SELECT *, CASE
    WHEN value IS NULL THEN 'missing_fields'
    WHEN txt IS NULL THEN 'bad_encoding'
    WHEN len(parts) < 5 THEN 'missing_fields'
    WHEN NOT (regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL) THEN 'bad_id'
    WHEN NOT (regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL) THEN 'bad_timestamp'
    WHEN NOT (regexp_full_match(f3, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|[+-]?NaN')
              AND TRY_CAST(f3 AS DOUBLE) IS NOT NULL
              AND regexp_full_match(f4, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|[+-]?NaN')
              AND TRY_CAST(f4 AS DOUBLE) IS NOT NULL) THEN 'bad_coordinate'
    WHEN f5 = '' THEN 'empty_status'
  END AS error FROM p2),
parsed AS (SELECT *,
    CASE WHEN error IS NULL THEN TRY_CAST(f1 AS BIGINT) END AS driverId,
    CASE WHEN error IS NULL THEN TRY_CAST(f2 AS BIGINT) END AS timeStamp,
    CASE WHEN error IS NULL THEN TRY_CAST(f3 AS DOUBLE) END AS longitude,
    CASE WHEN error IS NULL THEN TRY_CAST(f4 AS DOUBLE) END AS latitude,
    CASE WHEN error IS NULL THEN f5 END AS status
  FROM p3)"""


FEED_PARSED_CTE = _parsed("car_feed", 'topic, "partition", "offset", kafka_ts, key')
VALID_FEED_CTE = FEED_PARSED_CTE + """,
valid AS (SELECT DISTINCT topic, "partition", "offset", kafka_ts, key, driverId, timeStamp, longitude,
                 latitude, status FROM parsed WHERE error IS NULL)"""
STATE_CTE = """state AS (SELECT * FROM driver_state
  QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY written_at DESC, batch_id DESC) = 1)"""
_ARRIVAL_DESC = 'kafka_ts DESC, topic DESC, "partition" DESC, "offset" DESC'

PARSE_TELEMETRY = f"""WITH {FEED_PARSED_CTE}
SELECT topic, "partition", "offset", driverId, timeStamp, longitude, latitude, status, error FROM parsed"""
QUARANTINE_BAD_REPORTS = f"""WITH {FEED_PARSED_CTE}
SELECT DISTINCT topic, "partition", "offset", kafka_ts, key, value, error FROM parsed WHERE error IS NOT NULL"""
DEDUP_FEED = 'SELECT DISTINCT topic, "partition", "offset", key, value, kafka_ts FROM car_feed'
LATEST_BY_KEY = f"""WITH {VALID_FEED_CTE}
SELECT driverId, timeStamp, longitude, latitude, status FROM valid
QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY {_ARRIVAL_DESC}) = 1"""
LATEST_BY_EVENT_TIME = f"""WITH {VALID_FEED_CTE}
SELECT driverId, timeStamp, longitude, latitude, status FROM valid
QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY timeStamp DESC, {_ARRIVAL_DESC}) = 1"""
LATE_REPORTS = f"""WITH {VALID_FEED_CTE},
w AS (SELECT *, max(timeStamp) OVER (PARTITION BY driverId ORDER BY kafka_ts, topic, "partition", "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_ts
      FROM valid)
SELECT topic, "partition", "offset", driverId, timeStamp, newer_ts, newer_ts - timeStamp AS lag_ms
FROM w WHERE newer_ts > timeStamp"""
KEY_VALUE_MISMATCH = f"""WITH {VALID_FEED_CTE},
k AS (SELECT *, try(decode(key)) AS key_text FROM valid)
SELECT topic, "partition", "offset", driverId, key_text,
       CASE WHEN key IS NULL THEN 'missing_key' ELSE 'different_key' END AS problem
FROM k
WHERE key IS NULL OR key_text IS NULL OR NOT regexp_full_match(key_text, '[+-]?[0-9]+')
   OR TRY_CAST(key_text AS BIGINT) IS NULL OR TRY_CAST(key_text AS BIGINT) <> driverId"""
DRIVER_STATUS_PERIODS = f"""WITH {VALID_FEED_CTE},
o AS (SELECT *, row_number() OVER d AS n, coalesce(lag(status) OVER d <> status, TRUE) AS starts,
             lead(timeStamp) OVER d AS following
      FROM valid WINDOW d AS (PARTITION BY driverId ORDER BY timeStamp, kafka_ts, topic, "partition", "offset")),
g AS (SELECT *, sum(starts::INT) OVER (PARTITION BY driverId ORDER BY n) AS run FROM o)
SELECT driverId, status, arg_min(timeStamp, n) AS started_at,
       (array_agg(following ORDER BY n))[-1] AS ended_at, count(*)::BIGINT AS reports,
       arg_min(longitude, n) AS start_longitude, arg_min(latitude, n) AS start_latitude,
       arg_max(longitude, n) AS end_longitude, arg_max(latitude, n) AS end_latitude,
       arg_min(topic, n) AS topic, arg_min("partition", n) AS "partition", arg_min("offset", n) AS "offset"
FROM g GROUP BY driverId, run, status"""
DRIVER_REPORT_COUNTS = f"""WITH {VALID_FEED_CTE}
SELECT driverId, count(*)::BIGINT AS reports, min(kafka_ts) AS first_seen, max(kafka_ts) AS last_seen,
       max(timeStamp) AS max_event_ts FROM valid GROUP BY driverId"""
# Exact values of the two approximate reports; the queries estimate them.
EXACT_ACTIVE_DRIVERS = f"""WITH {VALID_FEED_CTE}
SELECT date_trunc('hour', kafka_ts AT TIME ZONE 'UTC') AS hour, count(DISTINCT driverId)::BIGINT AS drivers
FROM valid GROUP BY ALL"""
REPORT_DELAYS = f"""WITH {VALID_FEED_CTE}
SELECT topic, epoch_us(kafka_ts) // 1000 - timeStamp AS delay_ms FROM valid"""

INGEST_TO_TABLE = f"""WITH {VALID_FEED_CTE}, {STATE_CTE},
latest AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY {_ARRIVAL_DESC}) = 1)
SELECT coalesce(f.driverId, s.driverId) AS driverId,
       CASE WHEN f.driverId IS NOT NULL THEN f.timeStamp ELSE s.timeStamp END AS timeStamp,
       CASE WHEN f.driverId IS NOT NULL THEN f.longitude ELSE s.longitude END AS longitude,
       CASE WHEN f.driverId IS NOT NULL THEN f.latitude ELSE s.latitude END AS latitude,
       CASE WHEN f.driverId IS NOT NULL THEN f.status ELSE s.status END AS status
FROM latest f FULL OUTER JOIN state s ON f.driverId = s.driverId"""
INGEST_EVENT_TIME_TO_TABLE = f"""WITH {VALID_FEED_CTE}, {STATE_CTE},
cand AS (
  SELECT driverId, timeStamp, longitude, latitude, status, 1 AS tier, kafka_ts, topic, "partition", "offset"
  FROM valid
  UNION ALL
  SELECT driverId, timeStamp, longitude, latitude, status, 0, NULL, NULL, NULL, NULL FROM state)
SELECT driverId, timeStamp, longitude, latitude, status FROM cand
QUALIFY row_number() OVER (PARTITION BY driverId
                           ORDER BY timeStamp DESC, tier DESC, {_ARRIVAL_DESC}) = 1"""
FLEET_STATUS_COUNTS = f"""WITH i AS ({INGEST_TO_TABLE})
SELECT status, count(*)::BIGINT AS drivers FROM i GROUP BY status"""

READ_KEYED_TABLE = f"WITH {STATE_CTE} SELECT driverId, timeStamp, longitude, latitude, status FROM state"
COMPACT_DRIVER_STATE = f"""WITH {STATE_CTE}
SELECT driverId, timeStamp, longitude, latitude, status, batch_id, written_at FROM state"""
PREVIEW_TABLE = f"""WITH {STATE_CTE}
SELECT driverId, timeStamp, longitude, latitude, status FROM state ORDER BY driverId LIMIT 10"""
DRIVER_STATE_AS_OF = f"""SELECT driverId, timeStamp, longitude, latitude, status, written_at FROM driver_state
WHERE written_at <= TIMESTAMPTZ '{STATE_AS_OF}+00'
QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY written_at DESC, batch_id DESC) = 1"""

LOG_PARSED_CTE = _parsed("(SELECT DISTINCT * FROM car_log)", "shard, seq, ingest_ts, key")
_KEY_DRIVER = """CASE WHEN octet_length(key) = 8 THEN
  (('0x' || hex(key))::UBIGINT::HUGEINT
   - CASE WHEN ('0x' || hex(key))::UBIGINT >= 9223372036854775808 THEN 18446744073709551616 ELSE 0 END
  )::BIGINT END"""
DECODE_TELEMETRY = f"""WITH {LOG_PARSED_CTE}
SELECT shard, seq, ingest_ts, {_KEY_DRIVER} AS key_driver, driverId, timeStamp, longitude, latitude,
       status, error FROM parsed"""
UPSERT_KEYED_TABLE = f"""WITH {LOG_PARSED_CTE}, {STATE_CTE},
latest AS (SELECT * FROM parsed WHERE error IS NULL
           QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY ingest_ts DESC, shard DESC, seq DESC) = 1)
SELECT coalesce(f.driverId, s.driverId) AS driverId,
       CASE WHEN f.driverId IS NOT NULL THEN f.timeStamp ELSE s.timeStamp END AS timeStamp,
       CASE WHEN f.driverId IS NOT NULL THEN f.longitude ELSE s.longitude END AS longitude,
       CASE WHEN f.driverId IS NOT NULL THEN f.latitude ELSE s.latitude END AS latitude,
       CASE WHEN f.driverId IS NOT NULL THEN f.status ELSE s.status END AS status
FROM latest f FULL OUTER JOIN state s ON f.driverId = s.driverId"""
MONITOR_LOG = """SELECT shard, count(*)::BIGINT AS records,
       sum(coalesce(octet_length(value), 0))::BIGINT AS payload_bytes FROM car_log GROUP BY shard"""
RETAIN_LOG = f"""SELECT shard, seq, ingest_ts, key, value FROM car_log
WHERE ingest_ts >= TIMESTAMPTZ '{RETAIN_AS_OF}+00' - INTERVAL 1 HOUR"""

ROUTER_DEGREES = f"""WITH {EDGES_CTE},
d AS (SELECT DISTINCT linkid, src, dst, (total_score IS NOT NULL AND total_score > 10) AS bad FROM live)
SELECT r.router,
  (SELECT count(DISTINCT (linkid, dst)) FROM d WHERE d.src = r.router)::BIGINT AS out_links,
  (SELECT count(DISTINCT (linkid, src)) FROM d WHERE d.dst = r.router)::BIGINT AS in_links,
  (SELECT count(DISTINCT dst) FROM d WHERE d.src = r.router)::BIGINT AS out_neighbors,
  (SELECT count(DISTINCT (linkid, dst)) FROM d WHERE d.src = r.router AND bad)::BIGINT AS unhealthy_out
FROM routers r"""
STATUS_BY_HOUR = f"""WITH {VALID_FEED_CTE}
SELECT date_trunc('hour', kafka_ts AT TIME ZONE 'UTC') AS hour, status, count(*)::BIGINT AS reports,
       count(DISTINCT driverId)::BIGINT AS drivers
FROM valid GROUP BY ALL"""

# Query name -> the SQL above that states its result.
ORACLES: dict[str, str] = {
    "link_edges": LINK_EDGES,
    "live_links": LIVE_LINKS,
    "unhealthy_links": UNHEALTHY_LINKS,
    "collapse_parallel_links": COLLAPSE_PARALLEL_LINKS,
    "routers": ROUTERS,
    "neighbors": NEIGHBORS,
    "symmetrize_edges": SYMMETRIZE_EDGES,
    "are_adjacent": ARE_ADJACENT,
    "exclude_links": EXCLUDE_LINKS,
    "exclude_routers": EXCLUDE_ROUTERS,
    "upsert_link_scores": UPSERT_LINK_SCORES,
    "shortest_paths": SHORTEST_PATHS_FROM_FIRST_ROUTER,
    "all_pairs_routes": ALL_PAIRS_ROUTES,
    "routes_after_score_updates": ROUTES_AFTER_SCORE_UPDATES,
    "routes_avoiding_unhealthy": ROUTES_AVOIDING_UNHEALTHY,
    "routes_avoiding_maintenance": ROUTES_AVOIDING_MAINTENANCE,
    "current_route_table": CURRENT_ROUTE_TABLE,
    "impacted_routes": IMPACTED_ROUTES,
    "alternate_routes": ALTERNATE_ROUTES,
    "alternates_after_score_updates": ALTERNATES_AFTER_SCORE_UPDATES,
    "streaming_reroute": STREAMING_REROUTE,
    "alternate_route_table": ALTERNATE_ROUTE_TABLE,
    "unroutable_pairs": UNROUTABLE_PAIRS,
    "link_failure_impact": LINK_FAILURE_IMPACT,
    "single_link_failure_scan": SINGLE_LINK_FAILURE_SCAN,
    "route_lookup": ROUTE_LOOKUP,
    "edge_route_load": EDGE_ROUTE_LOAD,
    "transit_load": TRANSIT_LOAD,
    "reachability_counts": REACHABILITY_COUNTS,
    "connected_routers": CONNECTED_ROUTERS,
    "route_hop_histogram": ROUTE_HOP_HISTOGRAM,
    "route_changes": ROUTE_CHANGES,
    "matrix_shortest_paths": MATRIX_SHORTEST_PATHS,
    "stale_routes": STALE_ROUTES,
    "parse_telemetry": PARSE_TELEMETRY,
    "quarantine_bad_reports": QUARANTINE_BAD_REPORTS,
    "dedup_feed": DEDUP_FEED,
    "latest_by_key": LATEST_BY_KEY,
    "latest_by_event_time": LATEST_BY_EVENT_TIME,
    "late_reports": LATE_REPORTS,
    "driver_status_periods": DRIVER_STATUS_PERIODS,
    "link_outages": LINK_OUTAGES,
    "strongly_connected_routers": STRONGLY_CONNECTED_ROUTERS,
    "key_value_mismatch": KEY_VALUE_MISMATCH,
    "driver_report_counts": DRIVER_REPORT_COUNTS,
    "ingest_to_table": INGEST_TO_TABLE,
    "ingest_event_time_to_table": INGEST_EVENT_TIME_TO_TABLE,
    "fleet_status_counts": FLEET_STATUS_COUNTS,
    "read_keyed_table": READ_KEYED_TABLE,
    "compact_driver_state": COMPACT_DRIVER_STATE,
    "preview_table": PREVIEW_TABLE,
    "driver_state_as_of": DRIVER_STATE_AS_OF,
    "decode_telemetry": DECODE_TELEMETRY,
    "upsert_keyed_table": UPSERT_KEYED_TABLE,
    "monitor_log": MONITOR_LOG,
    "retain_log": RETAIN_LOG,
    "router_degrees": ROUTER_DEGREES,
    "status_by_hour": STATUS_BY_HOUR,
}
