"""The two approximate reports stay inside their error bounds."""

from collections import defaultdict

from routeflow.plans import fleet_queries
from routeflow.plans.result_sql import EXACT_ACTIVE_DRIVERS, REPORT_DELAYS
from tests import oracle
from tests.conftest import data_dir


def test_active_drivers_within_five_percent(spark):
    d = data_dir("sf0.01")
    exact = {oracle.norm(h): n for h, n in oracle.run_sql(EXACT_ACTIVE_DRIVERS, d)[1]}
    got = {oracle.norm(r.hour): r.drivers for r in fleet_queries.approx_active_drivers(spark, d).collect()}
    assert set(got) == set(exact)
    for hour, n in exact.items():
        assert abs(got[hour] - n) <= 0.05 * n


def test_delay_quantiles_within_one_percent_rank(spark):
    d = data_dir("sf0.01")
    delays = defaultdict(list)
    for topic, delay in oracle.run_sql(REPORT_DELAYS, d)[1]:
        delays[topic].append(delay)
    rows = fleet_queries.report_delay_quantiles(spark, d).collect()
    assert {r.topic for r in rows} == set(delays)
    for r in rows:
        values = sorted(delays[r.topic])
        n = len(values)
        assert r.reports == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, x in enumerate(values, start=1) if x == v]
            assert ranks, f"{v} is not a delay of {r.topic}"
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
