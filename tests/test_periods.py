"""Periods against plain loops, with the rows of one key cut into many buckets."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from routeflow.operators import fleet, topology
from routeflow.operators.periods import periods
from routeflow.schemas import LINK_SCORES, MAINTENANCE, SCORE_UPDATES


T0 = dt.datetime(2026, 3, 2)


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_periods_equal_a_plain_loop(spark, width):
    rng = random.Random(width)
    rows = [(k, t, n, rng.choice("aaabbc"), t * 2) for k in range(3) for n, t in enumerate(rng.choices(range(100), k=80))]
    rows.append((9, -5, 0, None, 1))
    given = spark.createDataFrame(rows, "k int, t int, n int, s string, v int").repartition(4)
    found = periods(given, ["k"], ["t", "n"], "s", F.floor(F.col("t") / width), ["v"])
    want = []
    for key in {r[0] for r in rows}:
        mine = sorted((t, n, s, v) for k, t, n, s, v in rows if k == key)
        at = 0
        while at < len(mine):
            end = at
            while end < len(mine) and mine[end][2] == mine[at][2]:
                end += 1
            following = mine[end][:2] if end < len(mine) else None
            want.append((key, mine[at][2], mine[at][:2], mine[end - 1][:2], following, end - at))
            at = end
    got = [(r.k, r.s, r["first"][:2], r["last"][:2], r["next"] and tuple(r["next"]), r["rows"]) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_outages_with_open_ends_and_tickets(spark):
    hour = lambda h: dt.datetime(2026, 3, 2, h)
    scores = spark.createDataFrame([("1", "A", 15, 0, 1), ("1", "B", 0, 0, 1), ("2", "C", 0, 0, 1)], LINK_SCORES)
    updates = [
        (hour(2), "1", "A", 0, None, None), (hour(2), "1", "A", None, 3, None), (hour(5), "1", "A", 15, None, None),
        (hour(6), "1", "A", 15, None, None), (hour(3), "1", "B", 15, None, None), (hour(3), "1", "B", 5, None, None),
        (hour(4), "1", "B", 10, None, None), (hour(1), "2", "C", 15, None, None), (hour(2), "2", "C", 0, None, None),
    ]
    tickets = [
        (1, "1", None, hour(0), hour(1), "before the first repair"), (2, None, "B", hour(4), hour(5), "starts as the outage ends"),
        (3, "2", "C", hour(0), hour(1), "ends as the outage starts"), (4, None, None, hour(0), None, "for nothing"),
    ]
    found = topology.link_outages(scores, spark.createDataFrame(updates, SCORE_UPDATES), spark.createDataFrame(tickets, MAINTENANCE))
    got = {(r.linkid, r.pe_name, r.started_at): (r.ended_at, r.planned) for r in found.collect()}
    assert got == {
        ("1", "A", None): (hour(2), True),
        ("1", "A", hour(5)): (None, False),
        ("1", "B", hour(3)): (hour(4), False),
        ("2", "C", hour(1)): (hour(2), False),
    }


def test_mileage_equals_a_plain_loop(spark):
    rng = random.Random(3)
    day = 86_400_000
    rows = [
        ("t", 0, n, T0, driver, rng.randrange(-2 * day, 3 * day), rng.choice([rng.uniform(-180, 180), 181.0, float("nan")] + [5.0] * 6), rng.uniform(-90, 90))
        for n, driver in enumerate(rng.choices([1, 2, 2, 2], k=300))
    ]
    rows += [("t", 0, 900, T0, 3, -1, 0.0, 0.0), ("t", 0, 901, T0, 3, 0, 0.0, 1.0)]
    given = spark.createDataFrame(rows, "topic string, partition int, offset long, kafka_ts timestamp, driverId long, timeStamp long, longitude double, latitude double")

    def distance(a, b):
        """By the angle between two vectors, not by the half-angle formula."""
        v, w = (
            (math.cos(math.radians(lat)) * math.cos(math.radians(lon)), math.cos(math.radians(lat)) * math.sin(math.radians(lon)), math.sin(math.radians(lat)))
            for lon, lat in (a, b)
        )
        return 6371 * math.atan2(math.hypot(v[1] * w[2] - v[2] * w[1], v[2] * w[0] - v[0] * w[2], v[0] * w[1] - v[1] * w[0]), sum(x * y for x, y in zip(v, w)))

    want, last = {}, {}
    for _, _, n, _, driver, at, lon, lat in sorted(rows, key=lambda r: (r[4], r[5], r[2])):
        if -180 <= lon <= 180:
            count, km = want.get((driver, at // day), (0, 0.0))
            want[driver, at // day] = count + 1, km + (distance(last[driver], (lon, lat)) if driver in last else 0)
            last[driver] = lon, lat
    found = {(r.driverId, r.day): (r.reports, r.distance_km) for r in fleet.driver_mileage(given).collect()}
    assert found.keys() == want.keys()
    for key, (count, km) in want.items():
        assert found[key] == (count, pytest.approx(km, abs=1e-6))
    assert found[3, 0][1] == pytest.approx(111.19493, abs=1e-4)
