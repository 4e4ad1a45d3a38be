"""Hard negatives against plain loops over all pairs."""

import math
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from routeflow.llm import hard_negatives


@pytest.mark.parametrize("shape", [(1, 1, 1), (5, 7, 3), (70, 33, 129), (64, 64, 64)])
def test_strassen_is_exact(shape):
    rng = np.random.default_rng(2)
    m, k, n = shape
    a, b = rng.integers(-(1 << 27), 1 << 27, (m, k)), rng.integers(-(1 << 27), 1 << 27, (k, n))
    assert (hard_negatives.strassen(a, b, leaf=4) == a @ b).all()


@pytest.mark.parametrize("size", [1, 2**25, 2**26, 2**27 + 1, 2**40, 2**62, -(2**63)])
def test_products_are_exact_at_every_size(size):
    a, b = np.array([[size, 1, -1], [1, size, size]]), np.array([[size, 3], [1, size], [-1, 1 - size if size > 0 else 1]])
    assert (hard_negatives.strassen(a, b) == a @ b).all()
    assert hard_negatives.strassen(a, b).dtype == np.int64
    assert hard_negatives.strassen(a[:0], b).shape == (0, 2)


def test_positives_are_found_once(spark, monkeypatch, tmp_path):
    found = hard_negatives._tile_positives

    def counted(keep):
        run, folder = found(keep), str(tmp_path)

        def once(table):
            tempfile.mkstemp(dir=folder)
            return run(table)

        return once

    monkeypatch.setattr(hard_negatives, "_tile_positives", counted)
    rows = spark.createDataFrame([(i, [1.0, i / 9], i % 2) for i in range(20)], "vec_id long, embedding array<double>, label int")
    assert hard_negatives.mine(rows, F.col("vec_id") % 5 == 0).count()
    assert len(list(tmp_path.iterdir())) == 1


def brute_force(rows, positives=5, negatives=3):
    whole = {i: (y, [math.floor(256 * x) for x in v]) for i, v, y in rows}
    found = []
    for anchor, (label, v) in whole.items():
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, y) for i, (y, w) in whole.items() if i != anchor)
        for positive, p in [(i, -s) for s, i, y in scored if y == label][:positives]:
            inside = [(i, -s) for s, i, y in scored if y != label and 50 * p <= -100 * s <= 95 * p]
            found += [(anchor, p_id, rank, n, p, score) for p_id in [positive] for rank, (n, score) in enumerate(inside[:negatives], 1)]
    return sorted(found)


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_TILE", 40)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_TILE", 9)
    monkeypatch.setattr(hard_negatives, "STRIP", 4)
    rng = random.Random(4)
    # Few distinct values give many ties.
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.5]) + 0.1 for _ in range(6)], rng.randrange(3)) for i in range(150)]
    rows += [(i + 200, rows[0][1], rows[0][2]) for i in range(12)]
    odd = [(300, None, 1), (305, [0.1, None], 1), (310, [float("nan")] * 6, 1), (315, [float("inf")] * 6, 1), (320, [0.1] * 6, None)]
    schema = "vec_id long, embedding array<double>, label int"
    given = spark.createDataFrame(rows + odd, schema).withColumn("windows", F.lit("other"))
    found = hard_negatives.mine(given, F.col("vec_id") % 5 == 0)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows)
    repeated = hard_negatives.mine(given.union(given), F.col("vec_id") % 5 == 0)
    assert sorted(tuple(r) for r in repeated.collect()) == brute_force(rows)
    assert hard_negatives.mine(spark.createDataFrame([], schema), F.col("vec_id") % 5 == 0).count() == 0
