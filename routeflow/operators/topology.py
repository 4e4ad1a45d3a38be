"""From link endpoint scores to the directed router graph.

A link is a set of endpoint rows ``(linkid, pe_name, link_status_score,
total_score, cost)``. Every ordered pair of its endpoints with different names
is a directed edge that carries the *source* endpoint's scores, so a link may
be usable in one direction and down in the other. Names compare exactly: case
and white space matter.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeflow.operators.periods import periods

# A link endpoint reporting this status is down.
DOWN_STATUS = 15
# An endpoint whose total score is strictly above this is unhealthy.
UNHEALTHY_ABOVE = 10

EDGE_COLUMNS = ["linkid", "src", "dst", "link_status_score", "total_score", "cost"]


def link_edges(link_scores: DataFrame) -> DataFrame:
    """Directed edges of every link: one per ordered pair of endpoint rows.

    Exact repeated rows count once. The edge takes the source row's scores and
    cost; a link with one endpoint name gives no edge.
    """
    rows = link_scores.select(
        "linkid", "pe_name", "link_status_score", "total_score", "cost"
    ).distinct()
    a = rows.alias("a")
    b = rows.select("linkid", "pe_name").alias("b")
    return a.join(
        b,
        (F.col("a.linkid") == F.col("b.linkid")) & (F.col("a.pe_name") != F.col("b.pe_name")),
        "inner",
    ).select(
        F.col("a.linkid").alias("linkid"),
        F.col("a.pe_name").alias("src"),
        F.col("b.pe_name").alias("dst"),
        F.col("a.link_status_score").alias("link_status_score"),
        F.col("a.total_score").alias("total_score"),
        F.col("a.cost").alias("cost"),
    )


def is_live(status: Column) -> Column:
    """Live unless the source endpoint is down; an unknown status is not live."""
    return status.isNotNull() & (status != F.lit(DOWN_STATUS))


def is_unhealthy(total_score: Column) -> Column:
    return total_score.isNotNull() & (total_score > F.lit(UNHEALTHY_ABOVE))


def live_links(edges: DataFrame) -> DataFrame:
    """Edges whose source endpoint is not down (status not NULL and not 15)."""
    return edges.where(is_live(F.col("link_status_score")))


def unhealthy_links(live: DataFrame) -> DataFrame:
    """Live edges whose source endpoint reports total_score above 10."""
    return live.where(is_unhealthy(F.col("total_score"))).select(
        "linkid", "src", "dst", "total_score", "cost"
    )


def checked_cost(cost: Column) -> Column:
    """The cost as BIGINT; a NULL or non-positive cost fails the job."""
    return F.when(
        cost.isNull() | (cost <= F.lit(0)),
        F.raise_error(F.lit("a live edge has a NULL or non-positive cost")),
    ).otherwise(cost).cast("long")


def ranked_parallel_links(live: DataFrame, keep: int = 2) -> DataFrame:
    """The ``keep`` cheapest distinct links of every ordered router pair.

    ``rank`` 1 is the link routes use (least cost, then least linkid); rank 2
    is the twin that replaces it when the first one fails.
    """
    from pyspark.sql import Window

    distinct_links = live.groupBy("linkid", "src", "dst").agg(
        F.min(checked_cost(F.col("cost"))).alias("cost")
    )
    w = Window.partitionBy("src", "dst").orderBy("cost", "linkid")
    return (
        distinct_links.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= keep)
        .select("src", "dst", "linkid", "cost", "rank")
    )


def collapse_parallel_links(live: DataFrame) -> DataFrame:
    """One edge per ordered router pair: least cost, ties to the least linkid."""
    best = live.groupBy("src", "dst").agg(
        F.min(F.struct(checked_cost(F.col("cost")).alias("cost"), F.col("linkid"))).alias("m")
    )
    return best.select("src", "dst", F.col("m.linkid").alias("linkid"), F.col("m.cost").cast("int").alias("cost"))


def graph_edges(live: DataFrame) -> DataFrame:
    """Collapsed edges with BIGINT costs, the input of the route solvers."""
    return collapse_parallel_links(live).select(
        "src", "dst", "linkid", F.col("cost").cast("long").alias("cost")
    )


def routers(live: DataFrame) -> DataFrame:
    """Every name at either end of a live edge."""
    return (
        live.select(F.col("src").alias("router"))
        .union(live.select(F.col("dst").alias("router")))
        .distinct()
    )


def neighbors(live: DataFrame) -> DataFrame:
    """Sorted distinct out-neighbours of every router; empty when it has none."""
    out = live.groupBy(F.col("src").alias("router")).agg(
        F.sort_array(F.collect_set("dst")).alias("neighbors")
    )
    return (
        routers(live)
        .join(out, "router", "left")
        .select(
            "router",
            F.coalesce(F.col("neighbors"), F.array().cast("array<string>")).alias("neighbors"),
        )
    )


def symmetrize_edges(live: DataFrame) -> DataFrame:
    """Distinct router pairs with every edge present in both directions."""
    pairs = live.select("src", "dst")
    return pairs.union(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def router_degrees(live: DataFrame) -> DataFrame:
    """Per router: distinct live links out and in, out-neighbours, unhealthy out-links."""
    links = live.select("linkid", "src", "dst", is_unhealthy(F.col("total_score")).alias("bad"))
    out = links.groupBy(F.col("src").alias("router")).agg(
        F.count_distinct("linkid", "dst").alias("out_links"),
        F.count_distinct("dst").alias("out_neighbors"),
        F.count_distinct(F.when(F.col("bad"), F.struct("linkid", "dst"))).alias("unhealthy_out"),
    )
    inn = links.groupBy(F.col("dst").alias("router")).agg(
        F.count_distinct("linkid", "src").alias("in_links")
    )
    both = routers(live).join(out, "router", "left").join(inn, "router", "left")
    return both.select(
        "router",
        *[
            F.coalesce(c, F.lit(0)).cast("long").alias(c)
            for c in ["out_links", "in_links", "out_neighbors", "unhealthy_out"]
        ],
    )


def are_adjacent(requests: DataFrame, live: DataFrame) -> DataFrame:
    """Whether a direct live edge joins each request's source to its destination."""
    reqs = requests.select("request_id", "src", "dst").distinct()
    pairs = live.select(F.col("src").alias("a_src"), F.col("dst").alias("a_dst")).distinct()
    joined = reqs.join(
        pairs, (reqs["src"] == pairs["a_src"]) & (reqs["dst"] == pairs["a_dst"]), "left"
    )
    return joined.select(
        "request_id", "src", "dst", F.col("a_src").isNotNull().alias("adjacent")
    )


def open_tickets(maintenance: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """Maintenance tickets open at ``as_of``: started, and not yet ended."""
    t = F.lit(as_of).cast("timestamp")
    return maintenance.where(
        (F.col("starts_at") <= t) & (F.col("ends_at").isNull() | (t < F.col("ends_at")))
    )


def exclude_links(live: DataFrame, tickets: DataFrame) -> DataFrame:
    """Live edges minus those of links under the given tickets.

    A ticket naming a link alone removes all its edges; one naming a link and
    an endpoint removes the link's edges leaving that endpoint. Tickets that
    name no link are ignored.
    """
    whole = tickets.where(F.col("linkid").isNotNull() & F.col("pe_name").isNull()).select("linkid").distinct()
    ends = (
        tickets.where(F.col("linkid").isNotNull() & F.col("pe_name").isNotNull())
        .select("linkid", F.col("pe_name").alias("src"))
        .distinct()
    )
    return live.join(whole, "linkid", "left_anti").join(ends, ["linkid", "src"], "left_anti")


def exclude_routers(live: DataFrame, tickets: DataFrame) -> DataFrame:
    """Live edges minus every edge touching a router under the given tickets."""
    names = tickets.where(F.col("linkid").isNull()).select(F.col("pe_name").alias("name")).distinct()
    return live.join(names, live["src"] == names["name"], "left_anti").join(
        names, live["dst"] == names["name"], "left_anti"
    )


def endpoint_tickets(endpoints: DataFrame, maintenance: DataFrame) -> DataFrame:
    """``linkid, pe_name, tickets``: the maintenance windows of every endpoint that has any.

    A ticket for a link counts for all its endpoints, one for a router for all
    endpoints at that router, one for both for that endpoint, and one for neither for none.
    """
    window = F.struct("starts_at", "ends_at").alias("ticket")
    named = lambda link, router: maintenance.where(
        (F.col("linkid").isNotNull() == F.lit(link)) & (F.col("pe_name").isNotNull() == F.lit(router))
    )
    found = [
        endpoints.join(named(True, False).select("linkid", window), "linkid"),
        endpoints.join(named(False, True).select("pe_name", window), "pe_name"),
        endpoints.join(named(True, True).select("linkid", "pe_name", window), ["linkid", "pe_name"]),
    ]
    every = found[0].unionByName(found[1]).unionByName(found[2])
    return every.groupBy("linkid", "pe_name").agg(F.collect_set("ticket").alias("tickets"))


def link_outages(link_scores: DataFrame, score_updates: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Periods in which an endpoint was down, and whether a maintenance ticket covers part of them.

    An endpoint's status is the latest one written that is not NULL; the original
    table is older than every update, and of writes at the same time the greatest counts.
    ``started_at`` is NULL if the original table began the period, ``ended_at`` if none
    has ended it. Periods and tickets include their start but not their end.
    """
    writes = score_writes(link_scores, score_updates).where(F.col("link_status_score").isNotNull())
    writes = writes.groupBy("linkid", "pe_name", "_tier", "updated_at").agg(F.max("link_status_score").alias("status"))
    writes = writes.withColumn("down", F.col("status") == DOWN_STATUS)
    day = F.when(F.col("_tier") == 1, F.to_date("updated_at"))
    found = periods(writes, ["linkid", "pe_name"], ["_tier", "updated_at"], "down", day).where("down")
    outages = found.select(
        "linkid", "pe_name", F.col("first.updated_at").alias("started_at"), F.col("next.updated_at").alias("ended_at")
    )
    tickets = endpoint_tickets(link_scores.select("linkid", "pe_name").union(score_updates.select("linkid", "pe_name")).distinct(), maintenance)
    # Greatest and least pass over NULLs, which stand for no bound.
    shares_time = lambda t: F.coalesce(
        F.greatest(t["starts_at"], F.col("started_at")) < F.least(t["ends_at"], F.col("ended_at")), F.lit(True)
    )
    return outages.join(tickets, ["linkid", "pe_name"], "left").select(
        "linkid", "pe_name", "started_at", "ended_at", F.coalesce(F.exists("tickets", shares_time), F.lit(False)).alias("planned")
    )


SCORE_FIELDS = ["link_status_score", "total_score", "cost"]


def score_writes(link_scores: DataFrame, score_updates: DataFrame | None = None) -> DataFrame:
    """Score writes in one shape: the original table as tier 0, updates as tier 1."""
    base = link_scores.select(
        "linkid", "pe_name", *SCORE_FIELDS,
        F.lit(0).alias("_tier"), F.lit(None).cast("timestamp").alias("updated_at"),
    )
    if score_updates is None:
        return base
    upd = score_updates.select(
        "linkid", "pe_name", *SCORE_FIELDS, F.lit(1).alias("_tier"), "updated_at"
    )
    return base.unionByName(upd)


def resolve_score_writes(writes: DataFrame) -> DataFrame:
    """One current row per link endpoint from its writes.

    Per key ``(linkid, pe_name)`` and per field, the latest write whose value
    is not NULL wins; tier 0 (the original table) is older than every update,
    and ties go to the greater value. ``updated_at`` is the key's latest
    update, NULL when it has none. Repeated writes change nothing.
    """
    aggs = [
        F.max(
            F.when(F.col(f).isNotNull(), F.struct(F.col("_tier"), F.col("updated_at"), F.col(f).alias("v")))
        ).alias(f)
        for f in SCORE_FIELDS
    ]
    out = writes.groupBy("linkid", "pe_name").agg(*aggs, F.max("updated_at").alias("updated_at"))
    return out.select(
        "linkid", "pe_name", *[F.col(f"{f}.v").alias(f) for f in SCORE_FIELDS], "updated_at"
    )


def apply_score_updates(link_scores: DataFrame, score_updates: DataFrame) -> DataFrame:
    """The link score table with later endpoint score writes applied."""
    return resolve_score_writes(score_writes(link_scores, score_updates))
