"""Toxicity of documents, voted by their nearest labelled examples.

Documents are unit vectors of TF-IDF weights over the terms that tell toxic
examples from others; all others together count as one more term, so that a
long text with a telling one by chance stays near ordinary ones. The examples lie in an inverted index whose posting lists
are cut into blocks. The greatest weight of each term in a block bounds how near any
of its examples can be, so whole blocks are skipped and the nearest examples
are still exact. They vote with weights that fall with their distance, and are
returned as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeflow.llm.words import find_words, hash_words, text_slices
from routeflow.session import scratch_dir

EXAMPLES = 6000
NEIGHBOURS = 15
BLOCK = 64
LEAST_EXAMPLES = 5
# Dependence between a term and the label, as a chi-squared statistic with one
# degree of freedom: 30 is passed by chance once in twenty million terms.
LEAST_DEPENDENCE = 30.0
PRIOR_VOTES = 1.0
NEAREST_DISTANCE = 0.1

# Words are runs of letters and digits, A-Z as a-z; other ASCII characters part them.
# The first bytes of a longer word are a term too, which covers its unseen forms.
STEM_BYTES = 6
_TERM = np.full(256, ord(" "), dtype=np.uint8)
_TERM[128:] = np.arange(128, 256)
for _kept in (range(ord("a"), ord("z") + 1), range(ord("0"), ord("9") + 1)):
    _TERM[list(_kept)] = list(_kept)
_TERM[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def term_counts(texts: pa.Array, known: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row and number of texts, then row, term and count of every distinct term.

    Terms are 64-bit hashes or, with sorted hashes ``known``, places in these; all
    others then have the place after the last.
    """
    for first, data, bounds in text_slices(texts):
        data = _TERM[data]
        starts, ends, at = find_words(data, bounds)
        rows = np.repeat(np.arange(first, first + len(bounds) - 1), np.diff(at))
        longer = np.flatnonzero(ends - starts > STEM_BYTES)
        starts, rows = np.append(starts, starts[longer]), np.append(rows, rows[longer])
        terms = hash_words(data, starts, np.append(ends, starts[len(ends) :] + STEM_BYTES))
        if known is not None:
            place = np.searchsorted(known, terms)
            terms = np.where(np.append(known, 0)[place] == terms, place, len(known))
        order = np.lexsort((terms, rows))
        rows, terms = rows[order], terms[order]
        new = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1])])) if len(rows) else np.zeros(0, int)
        yield first, len(bounds) - 1, rows[new], terms[new], np.diff(np.append(new, len(rows)))


@dataclass
class ExampleIndex:
    """Labelled examples as posting lists in blocks.

    ``example`` and ``weight`` hold the postings by term, then by example.
    ``begin`` says where the postings of a term and block begin, ``top`` is the
    greatest weight among them.
    """

    terms: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    example: np.ndarray
    weight: np.ndarray
    begin: np.ndarray
    top: np.ndarray
    prior: float

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.idf[terms]
        return weights / np.sqrt((weights**2).sum())

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of greatest cosine above zero, ties in the order of the examples."""
        bounds = weights @ self.top[terms]
        found, cosines = np.zeros(0, dtype=np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable").tolist():
            # Cosines count to 9 digits, which rounding does not reach. Among equal ones earlier examples win.
            bound = round(bounds[block], 9)
            if bound <= 0 or (len(found) == k and bound < cosines[-1]):
                break
            if len(found) == k and bound == cosines[-1] and block > found[-1] // BLOCK:
                continue
            sums = np.zeros(BLOCK)
            for term, weight in zip(terms.tolist(), weights.tolist()):
                part = slice(self.begin[term, block], self.begin[term, block + 1])
                sums[self.example[part] - block * BLOCK] += weight * self.weight[part]
            near = np.flatnonzero(sums > 0)
            found, cosines = np.concatenate([found, near + block * BLOCK]), np.concatenate([cosines, np.round(sums[near], 9)])
            best = np.lexsort((found, -cosines))[:k]
            found, cosines = found[best], cosines[best]
        return found, cosines

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic examples by weight; the overall share has the weight of one far example."""
        votes = 1 / (NEAREST_DISTANCE + np.maximum(1 - cosines, 0))
        return float((votes @ self.labels[found] + PRIOR_VOTES * self.prior) / (votes.sum() + PRIOR_VOTES))


def build_index(
    terms: np.ndarray, idf: np.ndarray, ids: np.ndarray, labels: np.ndarray, row: np.ndarray, term: np.ndarray, count: np.ndarray
) -> ExampleIndex:
    """Index the examples ``ids, labels`` from their entries ``row, term, count``.

    Examples whose heaviest term is the same lie together, which keeps the
    bounds of the blocks low. ``prior`` is the share of toxic ones among those
    without a telling term.
    """
    telling = row[term < len(terms)]
    weight = (1 + np.log(count)) * idf[term]
    weight /= np.sqrt(np.bincount(row, weight**2, minlength=len(ids)))[row]
    heaviest = np.full(len(ids), len(idf))
    order = np.argsort(weight, kind="stable")
    heaviest[row[order]] = term[order]
    used = np.flatnonzero(heaviest < len(idf))
    used = used[np.lexsort((ids[used], heaviest[used]))]
    place = np.zeros(len(ids), dtype=np.int64)
    place[used] = np.arange(len(used))
    order = np.lexsort((place[row], term))
    example, weight, term = place[row][order], weight[order], term[order]
    blocks = -(-len(used) // BLOCK)
    borders = np.arange(len(idf))[:, None] * (len(used) + 1) + np.minimum(np.arange(blocks + 1) * BLOCK, len(used))
    top = np.zeros((len(idf), blocks))
    np.maximum.at(top, (term, example // BLOCK), weight)
    rest = labels[~np.isin(np.arange(len(ids)), telling)]
    prior = (rest.sum() + labels.mean()) / (len(rest) + 1) if len(labels) else 0.5
    begin = np.searchsorted(term * (len(used) + 1) + example, borders)
    return ExampleIndex(terms, idf, ids[used], labels[used], example, weight, begin, top, float(prior))


def fit(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text", examples: int = EXAMPLES
) -> ExampleIndex:
    """An index of at most ``examples`` labelled documents, drawn by a hash of their id.

    The bound keeps the index small enough for every executor. Which documents
    hold a term is counted over all of ``docs``. Rows with a null id or label are
    not used; without examples every score is one half.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    drawn = known.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    drawn = drawn.orderBy(F.xxhash64("id"), "id", "label").limit(examples)
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "id")

    path = scratch_dir(docs.sparkSession, "examples")
    chosen.select("id", "label", "text").write.parquet(path)
    sample = docs.sparkSession.read.parquet(path)

    terms = telling_terms(sample)
    idf = _idf(docs.select(text_col), terms)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, row, term, count in term_counts(batch.column(2), terms):
                ends = np.searchsorted(row, np.arange(first, first + n + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int64))) for x in (term, count)]
                yield pa.RecordBatch.from_arrays([*[c[first : first + n] for c in batch.columns[:2]], *lists], names=["id", "label", "terms", "counts"])

    rows = sample.mapInArrow(extract, "id long, label double, terms array<long>, counts array<long>").orderBy("id", "label").toPandas()
    flat = lambda name: np.array([x for found in rows[name] for x in found], dtype=np.int64)
    row = np.repeat(np.arange(len(rows)), rows["terms"].str.len().to_numpy(dtype=np.int64))
    return build_index(terms, idf, rows["id"].to_numpy(), rows["label"].to_numpy(), row, flat("terms"), flat("counts"))


def telling_terms(sample: DataFrame) -> np.ndarray:
    """Sorted hashes of the terms that depend on the ``label``, by the chi-squared statistic of their two-by-two table."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, row, term, _ in term_counts(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(term.view(np.int64))], names=["label", "term"])

    total = sample.agg(F.count("label").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("toxic")).first()
    held = sample.select("label", "text").mapInArrow(distinct, "label double, term long").groupBy("term")
    held = held.agg(F.count("label").alias("n"), F.sum("label").alias("toxic"))
    n, toxic = total["n"], total["toxic"]
    apart = n * F.col("toxic") - F.col("n") * toxic
    depends = n * apart * apart >= LEAST_DEPENDENCE * F.col("n") * (n - F.col("n")) * toxic * (n - toxic)
    telling = held.where((F.col("n") >= LEAST_EXAMPLES) & (apart != 0) & depends).select("term").toPandas()
    return np.sort(telling["term"].to_numpy(dtype=np.int64).view(np.uint64))


def _idf(texts: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Inverse document frequency of the ``terms`` and of any other one, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts = np.zeros(len(terms) + 2, dtype=np.int64), 0
        for batch in batches:
            texts += batch.num_rows
            for _, _, _, term, _ in term_counts(batch.column(0), terms):
                held += np.bincount(term, minlength=len(held))
        held[-1] = texts
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(held))), pa.array(held)], names=["term", "n"])

    counts = texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(len(terms) + 2)
    held[counts["term"].to_numpy()] = counts["n"].to_numpy()
    return np.log((1 + held[-1]) / (1 + held[:-1])) + 1


def score(df: DataFrame, index: ExampleIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score, evidence`` for every row.

    ``score`` says how likely the document is toxic, from 0 to 1. ``evidence``
    lists the examples that voted, nearest first, with their cosine and label. A text
    without any telling term, null and empty ones included, has no evidence and the score
    of the examples without any. Repeated rows are scored each; other columns are ignored.
    """
    shared = df.sparkSession.sparkContext.broadcast(index)
    evidence = pa.list_(pa.struct([("id", pa.int64()), ("cosine", pa.float64()), ("label", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = shared.value
        for batch in batches:
            scores, votes = np.full(batch.num_rows, examples.prior), [[] for _ in range(batch.num_rows)]
            for _, _, row, term, count in term_counts(batch.column(1), examples.terms):
                cuts = np.flatnonzero(np.diff(row)) + 1
                for part in np.split(np.arange(len(row)), cuts):
                    if not len(part) or term[part[0]] == len(examples.terms):
                        continue
                    found, cosines = examples.nearest(term[part], examples.vector(term[part], count[part]))
                    scores[row[part[0]]] = examples.vote(found, cosines)
                    votes[row[part[0]]] = [
                        {"id": i, "cosine": c, "label": int(y)}
                        for i, c, y in zip(examples.ids[found].tolist(), cosines.tolist(), examples.labels[found].tolist())
                    ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(votes, evidence)], names=[id_col, "score", "evidence"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, score double, evidence array<struct<id:long,cosine:double,label:int>>")
