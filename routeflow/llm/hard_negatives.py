"""Hard negatives for contrastive training, by exact integer inner products.

Anchors meet all rows in tiles of bounded size. The inner products of a tile come
from Strassen's recursive multiplication of integer matrices: seven products of
half the size instead of eight. Whole numbers make its additions and
subtractions exact, so ties stay ties.

Every tile keeps a short list of best rows per anchor, and short lists merge into
shorter ones. One round finds the positives of each anchor, a second one the
negatives whose score lies in the window that a positive opens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from routeflow.session import scratch_dir, stored

SCALE = 256
ANCHORS_PER_TILE = 2048
ROWS_PER_TILE = 4096
STRIP = 256
LEAF = 32


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of int64 matrices, by the much faster product of floats if no sum can pass 2**53.

    Up to there floats hold all whole numbers, so the result is the same.
    """
    largest = lambda x: max(int(x.max(initial=0)), -int(x.min(initial=0)))
    if largest(a) * largest(b) * a.shape[1] > 2**53:
        return a @ b
    return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The product of two int64 matrices, exact wherever it fits 64 bits.

    Odd sides get a row or column of zeros, which is cut off again.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= leaf:
        return _product(a, b)
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1 = strassen(a11 + a22, b11 + b22, leaf)
    p2 = strassen(a21 + a22, b11, leaf)
    p3 = strassen(a11, b12 - b22, leaf)
    p4 = strassen(a22, b21 - b11, leaf)
    p5 = strassen(a11 + a12, b22, leaf)
    p6 = strassen(a21 - a11, b11 + b12, leaf)
    p7 = strassen(a12 - a22, b21 + b22, leaf)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def best_per_row(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``keep`` greatest allowed scores of every row, ties by smaller id."""
    masked = np.where(allowed, scores, np.iinfo(np.int64).min)
    if scores.shape[1] > keep:
        allowed = allowed & (masked >= np.partition(masked, -keep, axis=1)[:, -keep, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < keep], column[rank < keep]


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are filled up with zeros."""
    flat = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if len(flat) == width * len(sizes):
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), dtype=np.int64)
    out[np.repeat(np.arange(len(sizes)), sizes), np.concatenate([np.arange(s) for s in sizes])] = flat
    return out


def _tiles(anchors: DataFrame, rows: DataFrame) -> DataFrame:
    """Anchors and rows, each in every tile where it meets the others.

    Tiles are cut by a hash of the id, so their sizes are even whatever the labels are.
    """
    count = lambda df, size: max(1, -(-df.count() // size))
    across, down = count(rows, ROWS_PER_TILE), count(anchors, ANCHORS_PER_TILE)
    place = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    if "windows" not in anchors.columns:
        anchors = anchors.withColumn("windows", F.lit(None).cast("array<struct<positive_id:long,score:long>>"))
    nothing = F.lit(None).cast(anchors.schema["windows"].dataType).alias("windows")
    return anchors.select(F.lit(True).alias("anchor"), "id", "label", "vector", "windows", place(down).alias("down"), every(across).alias("across")).unionAll(
        rows.select(F.lit(False).alias("anchor"), "id", "label", "vector", nothing, every(down).alias("down"), place(across).alias("across"))
    )


def _scored(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.Array]]:
    """Ids and labels of both sides and their scores, a strip of anchors at a time."""
    table = table.combine_chunks()
    is_anchor = table["anchor"].to_numpy()
    vectors = table["vector"].combine_chunks()
    matrix = _matrix(vectors, int(vectors.value_lengths().to_numpy(zero_copy_only=False).max(initial=1)))
    ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
    across = np.ascontiguousarray(matrix[~is_anchor].T)
    down = np.flatnonzero(is_anchor)
    windows = table["windows"].combine_chunks()
    for first in range(0, len(down) if across.shape[1] else 0, STRIP):
        strip = down[first : first + STRIP]
        yield ids[strip], labels[strip], ids[~is_anchor], labels[~is_anchor], strassen(matrix[strip], across), windows.take(pa.array(strip))


def _tile_positives(keep: int):
    def run(table: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        for anchor, label, other, other_label, scores, _ in _scored(table):
            same = (label[:, None] == other_label) & (anchor[:, None] != other)
            row, column = best_per_row(scores, same, other, keep)
            found.append((anchor[row], other[column], scores[row, column]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "score"), map(np.concatenate, zip(*found)))))

    return run


def _tile_negatives(keep: int, low: int, high: int):
    def run(table: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 5]
        for anchor, label, other, other_label, scores, windows in _scored(table):
            differs = label[:, None] != other_label
            owner = np.repeat(np.arange(len(anchor)), windows.value_lengths().fill_null(0).to_numpy())
            opened = windows.flatten()
            positive, score = opened.field("positive_id").to_numpy(), opened.field("score").to_numpy()
            for first in range(0, len(owner), STRIP):
                part = slice(first, first + STRIP)
                theirs, bound = scores[owner[part]], score[part, None]
                inside = differs[owner[part]] & (low * bound <= 100 * theirs) & (100 * theirs <= high * bound)
                row, column = best_per_row(theirs, inside, other, keep)
                found.append((anchor[owner[part]][row], positive[part][row], other[column], score[part][row], theirs[row, column]))
        names = ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")
        return pa.table(dict(zip(names, map(np.concatenate, zip(*found)))))

    return run


def mine(
    df: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows for which ``anchors`` holds. A score is the inner product
    of two vectors whose components x became floor(256 x). An anchor's positives are its
    ``positives`` best other rows of the same label. For each, the ``negatives`` best
    rows of other labels follow whose score is ``low`` to ``high`` hundredths of the
    positive's; fewer, or none, if there are not as many. Ties go to smaller ids.

    Rows with a null id, label or vector, or a component that is null or not finite,
    take no part. Of rows with the same id only the one with the least label and
    vector counts. Shorter vectors count as filled up with zeros. Other columns are
    ignored. Inner products must fit 64 bits.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    used = df.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    used = used.withColumn("_anchor", anchors).groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.min(F.struct(F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"), "_anchor")).alias("row")
    )
    path = scratch_dir(df.sparkSession, "vectors")
    used.select("id", "row.*").write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    chosen = rows.where("_anchor")

    tile = ["down", "across"]
    near = _tiles(chosen, rows).groupBy(*tile).applyInArrow(_tile_positives(positives), "anchor_id long, positive_id long, score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    # Stored, since the next tiles need its number of rows before the rows themselves.
    opened = stored(near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "score")).alias("windows")), "windows")

    found = _tiles(chosen.join(opened, "id"), rows).groupBy(*tile).applyInArrow(
        _tile_negatives(negatives, low, high), "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
