"""Document quality from a factorisation machine.

A document is a sparse vector: hashed words, statistics of its structure, and
metadata columns, the last two as one-hot intervals. The model adds a weight
per feature and an interaction per pair of features, each pair's weight being
the product of two short factor vectors. All pair interactions together cost
only one pass over the features, because

    sum over pairs <v_i, v_j> x_i x_j = (|sum v_i x_i|^2 - sum |v_i x_i|^2) / 2.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeflow.llm.words import find_words, hash_words, text_slices

TRAINING_ROWS = 6000
WORD_BUCKETS = 4096
INTERVALS = 16
FACTORS = 8
STATISTICS = ("words", "word_length", "capitals", "digits", "marks", "symbols", "lines", "distinct_words", "repeats")
_LOWEST = np.array([0, 0, 0, 0, 0, 0, 0, 0, 0.0])
_HIGHEST = np.array([12, 16, 0.6, 0.3, 0.3, 0.3, 0.2, 1, 0.5])


def _byte_class(chars: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=np.int64)
    table[list(chars)] = 1
    return table


_CLASSES = [_byte_class(x) for x in (bytes(range(65, 91)), bytes(range(48, 58)), b".,;:!?'\"()-", b"#*$%&|<>", b"\n")]


def feature_count(n_metadata: int) -> int:
    return WORD_BUCKETS + (len(STATISTICS) + n_metadata) * INTERVALS


def features(texts: pa.Array, metadata: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, feature and value of every non-zero entry, a slice of texts at a time.

    Metadata values are numbers; NaN has an interval of its own.
    """
    for first, data, bounds in text_slices(texts):
        n = len(bounds) - 1
        starts, ends, at = find_words(data, bounds)
        hashes = hash_words(data, starts, ends)
        doc = np.repeat(np.arange(n), np.diff(at))
        key, count = np.unique((doc << 12) | (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), return_counts=True)
        value = np.log1p(count)
        norm = np.sqrt(np.bincount(key >> 12, value**2, minlength=n))
        words = np.maximum(np.diff(at), 1)
        size = np.maximum(np.diff(bounds), 1)
        totals = [np.concatenate([[0], np.cumsum(c[data])]) for c in _CLASSES]
        shares = [(t[bounds[1:]] - t[bounds[:-1]]) / size for t in totals]
        same = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])]) if len(doc) else np.zeros(0, bool)
        lengths = np.bincount(doc, ends - starts, minlength=n) / words
        distinct = np.bincount(key >> 12, minlength=n) / np.minimum(words, WORD_BUCKETS)
        stats = np.stack([np.log1p(np.diff(at)), lengths, *shares, distinct, np.bincount(doc, same, minlength=n) / words], axis=1)
        scaled = np.clip((stats - _LOWEST) / (_HIGHEST - _LOWEST), 0, 0.999)
        levels = [(scaled * INTERVALS).astype(np.int64)]
        for column in metadata:
            x = column[first : first + n]
            level = np.clip(np.log2(np.maximum(np.nan_to_num(x), 0) + 1), 0, INTERVALS - 2).astype(np.int64)
            levels.append(np.where(np.isnan(x), INTERVALS - 1, level)[:, None])
        levels = np.concatenate(levels, axis=1)
        fields = levels.shape[1]
        rows = np.concatenate([key >> 12, np.repeat(np.arange(n), fields)])
        index = np.concatenate([key & (WORD_BUCKETS - 1), (WORD_BUCKETS + np.arange(fields) * INTERVALS + levels).ravel()])
        values = np.concatenate([value / norm[key >> 12], np.full(n * fields, 0.5)])
        order = np.argsort(rows, kind="stable")
        yield rows[order] + first, index[order], values[order].astype(np.float32)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()

    def score(self, rows: np.ndarray, index: np.ndarray, values: np.ndarray, first: int, n: int) -> np.ndarray:
        """Probability of label 1 for texts ``first`` to ``first + n``; every text has features."""
        begin = np.searchsorted(rows, np.arange(first, first + n))
        weighted = self.factors[index] * values[:, None]
        sums = np.add.reduceat(weighted, begin, axis=0)
        squares = np.add.reduceat((weighted**2).sum(axis=1), begin)
        linear = np.add.reduceat(self.weights[index] * values, begin)
        return 1 / (1 + np.exp(-(self.bias + linear + ((sums**2).sum(axis=1) - squares) / 2).astype(np.float64)))


def _metadata(batch: pa.RecordBatch, first: int) -> list[np.ndarray]:
    return [pc.cast(c, pa.float64()).to_numpy(zero_copy_only=False) for c in batch.columns[first:]]


def train(x: np.ndarray, y: np.ndarray, epochs: int = 12, rate: float = 0.02, decay: float = 1e-5) -> FactorisationMachine:
    """Fit by Adam on the log loss; ``x`` is dense, one row per document."""
    rng = np.random.default_rng(7)
    shapes = [(1,), (x.shape[1],), (x.shape[1], FACTORS)]
    bias, w, v = np.zeros(shapes[0], np.float32), np.zeros(shapes[1], np.float32), rng.normal(0, 0.05, shapes[2]).astype(np.float32)
    means, spreads = [np.zeros(s, np.float32) for s in shapes], [np.zeros(s, np.float32) for s in shapes]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
            a, step = x[rows], step + 1
            a2, sums = a**2, a @ v
            raw = bias + a @ w + ((sums**2).sum(axis=1) - a2 @ (v**2).sum(axis=1)) / 2
            error = ((1 / (1 + np.exp(-raw))) - y[rows])[:, None] / len(rows)
            slopes = [error.sum(axis=0), (a.T @ error)[:, 0] + decay * w, a.T @ (error * sums) - v * (a2.T @ error) + decay * v]
            for p, g, m, s in zip((bias, w, v), slopes, means, spreads):
                m += 0.1 * (g - m)
                s += 0.001 * (g**2 - s)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return FactorisationMachine(float(bias[0]), w, v)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    metadata: tuple[str, ...] = (),
    rows: int = TRAINING_ROWS,
) -> FactorisationMachine:
    """Learn from at most ``rows`` labelled documents, drawn by a hash of their id.

    The bound keeps the training matrix small enough for the driver at any
    corpus size. Rows with a null id or label are not used; without any
    labelled document the model scores one half everywhere.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    drawn = known.select(id_col, F.col(label_col).cast("double").alias("_label")).orderBy(F.xxhash64(id_col), id_col).limit(rows)
    chosen = docs.select(id_col, text_col, *metadata).join(F.broadcast(drawn), id_col).select("_label", text_col, *metadata)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(0).to_numpy()
            for row, index, value in features(batch.column(1), _metadata(batch, 2)):
                cuts = np.flatnonzero(np.diff(row)) + 1
                ends = np.concatenate([[0], cuts, [len(row)]]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(labels[row[ends[:-1]]]),
                        pa.ListArray.from_arrays(ends, pa.array(index.astype(np.int32))),
                        pa.ListArray.from_arrays(ends, pa.array(value)),
                    ],
                    names=["label", "index", "value"],
                )

    found = chosen.mapInArrow(extract, "label double, index array<int>, value array<float>").toArrow()
    x = np.zeros((found.num_rows, feature_count(len(metadata))), dtype=np.float32)
    if not len(x):
        return FactorisationMachine(0.0, np.zeros(x.shape[1], np.float32), np.zeros((x.shape[1], FACTORS), np.float32), metadata)
    index = found["index"].combine_chunks()
    x[pc.list_parent_indices(index).to_numpy(), pc.list_flatten(index).to_numpy()] = pc.list_flatten(found["value"].combine_chunks()).to_numpy()
    # Same rows in any order of arrival: sort before the seeded shuffles.
    order = np.lexsort((x @ np.arange(1, x.shape[1] + 1, dtype=np.float32), found["label"].to_numpy()))
    model = train(x[order], found["label"].to_numpy()[order].astype(np.float32))
    model.metadata = metadata
    return model


def score(df: DataFrame, model: FactorisationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score`` for every row: how likely label 1 is, from 0 to 1.

    Null texts count as empty and are scored on their structure; null metadata
    has its own feature; repeated rows are scored each.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for row, index, value in features(batch.column(1), _metadata(batch, 2)):
                first, n = int(row[0]), int(row[-1] - row[0]) + 1
                scores[first : first + n] = shared.value.score(row, index, value, first, n)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=[id_col, "score"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col, *model.metadata).mapInArrow(apply, f"`{id_col}` {kind}, score double")
