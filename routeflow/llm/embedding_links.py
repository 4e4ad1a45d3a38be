"""Pairs of embeddings with a high cosine, by tiled comparison in PCA order.

Vectors are rotated so that the directions holding most of their length come
first. Two blocks are compared on the leading coordinates alone; the rest of
the product cannot exceed the product of the two remaining lengths. Pairs whose
bound stays under the threshold stop there, which is nearly all of them. The
others are computed in full, in double precision, from the stored vectors.

Every pair of vectors is covered, so the work grows with the square of the
number of vectors. Only counts and a spanning forest leave a comparison, never
the pairs themselves.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeflow.llm.components import connected_components
from routeflow.session import scratch_dir

BLOCK_ROWS = 4096
TILE_ROWS = 512
LEADING = 16
PCA_SAMPLE = 20_000
_SLACK = 1e-4


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Orthonormal axes as columns, those with most of the vectors' length first."""
    _, axes = np.linalg.eigh(sample.T @ sample)
    return axes[:, ::-1]


def pack_block(dimension: int, table: pa.Table) -> pa.Table:
    """The usable vectors of one block as a single row of bytes, in id order."""
    rows = sorted((i, v) for i, v in zip(table["id"].to_pylist(), table["vector"].to_pylist()) if None not in v)
    data = np.array([v for _, v in rows], dtype=np.float64).reshape(-1, dimension)
    usable = np.isfinite(data).all(axis=1) & (data != 0).any(axis=1)
    ids = np.array([i for i, _ in rows], dtype=np.int64)[usable]
    return pa.table({"block": table["block"][:1], "ids": [ids.tobytes()], "vectors": [data[usable].tobytes()]})


def spread_labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest node in the component of each of ``n`` nodes, over links ``a - b``."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label


def _links(x: np.ndarray, y: np.ndarray, screen: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Those pairs of the screened ones whose full product reaches the threshold."""
    r, c = np.nonzero(screen)
    if len(r) > screen.size // 20:
        return np.nonzero(screen & (x @ y.T >= threshold))
    keep = np.concatenate(
        [np.einsum("ij,ij->i", x[r[k : k + 50_000]], y[c[k : k + 50_000]]) >= threshold for k in range(0, len(r), 50_000)]
        or [np.zeros(0, dtype=bool)]
    )
    return r[keep], c[keep]


def compare_blocks(axes: np.ndarray, threshold: float, table: pa.Table) -> pa.Table:
    """Links between two blocks, or inside one: per vector its count and a representative."""
    blocks = []
    for ids, data in zip(table["ids"].to_pylist(), table["vectors"].to_pylist()):
        x = np.frombuffer(data).reshape(-1, len(axes))
        x = x / np.abs(x).max(axis=1, keepdims=True) if len(x) else x
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        turned = x @ axes
        rest = np.linalg.norm(turned[:, LEADING:], axis=1, keepdims=True)
        blocks.append((np.frombuffer(ids, dtype=np.int64), x, np.hstack([turned[:, :LEADING], rest]).astype(np.float32)))
    same = len(blocks) == 1
    (ids_a, x, lead_x), (ids_b, y, lead_y) = blocks[0], blocks[-1]
    ids = ids_a if same else np.concatenate([ids_a, ids_b])
    shift = 0 if same else len(ids_a)
    counts, ends = np.zeros(len(ids), dtype=np.int64), []
    for at in range(0, len(x), TILE_ROWS):
        screen = lead_x[at : at + TILE_ROWS] @ lead_y.T >= threshold - _SLACK
        r, c = _links(x[at : at + TILE_ROWS], y, screen, threshold)
        r, c = r + at, c + shift
        if same:
            r, c = r[r != c], c[r != c]
        counts += np.bincount(r, minlength=len(ids))
        if not same:
            counts += np.bincount(c, minlength=len(ids))
        label = spread_labels(r, c, len(ids))
        moved = np.flatnonzero(label != np.arange(len(ids)))
        ends.append((moved, label[moved]))
    label = spread_labels(*(np.concatenate([e[k] for e in ends] or [np.zeros(0, dtype=np.int64)]) for k in (0, 1)), len(ids))
    linked = np.flatnonzero(counts)
    return pa.table({"id": ids[linked], "links": counts[linked], "near": ids[label[linked]]})


def _links_of_length(rows: DataFrame, dimension: int, n: int, threshold: float) -> DataFrame:
    """``id, links, near`` for the ``n`` vectors of one length."""
    spark = rows.sparkSession
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < min(1.0, PCA_SAMPLE / n) * (1 << 30)).select("vector").toArrow()
    sample = np.array([v for v in drawn["vector"].to_pylist() if None not in v], dtype=np.float64).reshape(-1, dimension)
    axes = principal_axes(sample[np.isfinite(sample).all(axis=1) & (np.abs(sample) < 1e100).all(axis=1)])

    n_blocks = math.ceil(n / BLOCK_ROWS)
    path = scratch_dir(spark, "vector-blocks")
    rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")).groupBy("block").applyInArrow(
        lambda table: pack_block(dimension, table), "block int, ids binary, vectors binary"
    ).write.parquet(path)
    other = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    pairs = spark.read.parquet(path).withColumn("other", other)
    pairs = pairs.select(F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "ids", "vectors")
    found_path = scratch_dir(spark, "vector-links")
    pairs.groupBy("a", "b").applyInArrow(
        lambda table: compare_blocks(axes, threshold, table), "id long, links long, near long"
    ).write.parquet(found_path)
    return spark.read.parquet(found_path)


def near_duplicates(df: DataFrame, threshold: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col, n_links, component_id`` for every id.

    ``n_links`` counts the other vectors with a cosine of ``threshold`` or
    more; ``component_id`` is the smallest id reachable over such links. Null
    and zero vectors, and vectors with null, NaN or infinite parts, have no
    links. Only vectors of the same length are linked; each length that occurs is
    compared by itself. Ids must be integers and unique.

    The PCA axes only decide how early a comparison stops, so they are fitted
    on about ``PCA_SAMPLE`` rows.
    """
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where("id IS NOT NULL AND size(vector) > 0")
    everything = df.select(id_col).distinct()
    lengths = rows.groupBy(F.size("vector").alias("d")).count().orderBy("d").collect()
    if not lengths:
        return everything.select(id_col, F.lit(0).cast("long").alias("n_links"), F.col(id_col).alias("component_id"))
    found = reduce(DataFrame.union, [_links_of_length(rows.where(F.size("vector") == r["d"]), r["d"], r["count"], threshold) for r in lengths])
    totals = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    return (
        everything.join(totals.withColumnRenamed("id", id_col), id_col, "left")
        .join(groups.select(F.col("node").alias(id_col), "component"), id_col, "left")
        .select(id_col, F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", id_col).alias("component_id"))
    )
