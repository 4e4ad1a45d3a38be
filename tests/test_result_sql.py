"""Every query with result SQL returns the same rows as DuckDB does."""

import pytest

from routeflow.plans import fleet_queries, network_queries
from routeflow.plans.result_sql import ORACLES
from tests import oracle
from tests.conftest import data_dir


def query(name):
    return getattr(network_queries, name, None) or getattr(fleet_queries, name)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, name, dataset):
    d = data_dir(dataset)
    want = oracle.run_sql(ORACLES[name], d)
    got = oracle.spark_rows(query(name)(spark, d))
    assert oracle.diff(got, want) is None
