"""Sampled SentencePiece segmentations of whole texts, without repetition.

All segmentations of a text form a lattice. The search keeps a frontier of
unfinished segmentations, each standing for everything that begins with it.
Its key is the largest Gumbel-perturbed log-probability among these, which can
be drawn without listing them because the lattice gives their total
probability exactly. Taking the best key again and again therefore yields the
k best perturbed segmentations: a sample without replacement. The draws are
seeded by the row's key, so a repeated task gives the same sample.

Pieces never reach across a space, so a text is a chain of units and each
unit's lattice is the same wherever it occurs. Lattices are built and walked for
many units together, one array step after another.

Decoding gives back the very text: characters without a piece are spelt in bytes,
and so is the character that stands for a space in pieces, where a text holds it.
"""

from __future__ import annotations

import heapq
import math
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

SPACE = "▁"
# Stands for SPACE as a character of the text. No text can hold it, and it takes as many bytes.
LITERAL_SPACE = "\ud800"
SAMPLES = 2
SLICE_CHARS = 1 << 20
_UNITS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class Lattice(NamedTuple):
    """All pieces of some units. A node is a position in a unit, an edge a piece that starts there."""

    roots: dict[str, int]  # first node of every unit
    first: np.ndarray  # per node: its first edge; one entry more at the end
    bound: np.ndarray  # per edge: node and running share, the share in the low 32 bits
    target: np.ndarray  # per edge: the next node, or -1 at the end of the unit
    log_share: np.ndarray  # per edge: log of its share of the node's probability
    token: np.ndarray  # per edge: its token, or -1 minus the character to spell in bytes


class SegmentSampler:
    """Samples segmentations under a SentencePiece model file.

    Scores of a unigram model are log-probabilities. Those of a BPE model are
    merge ranks; a piece then counts by one over its rank, as word frequencies do.
    """

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        scores = np.array([self.model.get_score(i) for i in ids], dtype=np.float64)
        if scores.min() < -1000:
            scores = -np.log(2.0 - scores)
        scores -= np.log(np.exp(scores).sum())
        self.scores, self.byte_score = scores, float(scores.min())
        self.bytes = {int(self.model.id_to_piece(i)[1:-1], 16): i for i in ids if self.model.is_byte(i)}
        # Pieces by their characters: a prefix and a next character lead to a longer prefix.
        longer, piece_of = {}, {0: -1}
        for i in ids:
            if self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i):
                continue
            piece, prefix = self.model.id_to_piece(i), 0
            if SPACE in piece.lstrip(SPACE):
                raise ValueError(f"{path} has pieces that reach across a space")
            for char in piece:
                prefix = longer.setdefault(prefix << 21 | ord(char), len(longer) + 1)
                piece_of.setdefault(prefix, -1)
            piece_of[prefix] = i
        self.steps = np.array(sorted(longer))
        self.prefix = np.array([longer[x] for x in self.steps.tolist()])
        self.piece_of = np.array([piece_of[x] for x in range(len(piece_of))])

    def lattice(self, units: list[str]) -> Lattice:
        """The lattices of different units, each built from its end.

        The total probability after each position gives the share of every piece there.
        """
        chars = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
        sizes = np.array([len(u) for u in units])
        ends, n = np.cumsum(sizes), len(chars)
        end = np.repeat(ends, sizes)
        at, prefix, length, found = np.arange(n), np.zeros(n, dtype=np.int64), 0, []
        spelt = np.ones(n, dtype=bool)
        while len(at):
            step = prefix << 21 | chars[at + length]
            place = np.searchsorted(self.steps, step).clip(0, len(self.steps) - 1)
            known = self.steps[place] == step
            at, prefix, length = at[known], self.prefix[place[known]], length + 1
            piece = self.piece_of[prefix]
            whole = piece >= 0
            found.append((at[whole], at[whole] + length, piece[whole], self.scores[piece[whole]]))
            if length == 1:
                spelt[at[whole]] = False
            inside = at + length < end[at]
            at, prefix = at[inside], prefix[inside]
        alone = np.flatnonzero(spelt)
        width = 1 + sum((chars[alone] >= x).astype(np.int64) for x in (0x80, 0x800, 0x10000))
        found.insert(0, (alone, alone + 1, -1 - chars[alone], self.byte_score * width))
        start, stop, token, score = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(start, kind="stable")
        start, stop, token, score = start[order], stop[order], token[order], score[order]
        first = np.searchsorted(start, np.arange(n + 1))
        target = np.where(stop < end[start], stop, -1)

        # Positions equally far from the end of their unit are summed up together.
        total = np.zeros(n + 1)  # the last entry stands for the end of every unit
        far = end - np.arange(n)
        nodes = np.argsort(far, kind="stable")
        limits = np.searchsorted(far[nodes], np.arange(1, sizes.max() + 2))
        for low, high in zip(limits[:-1].tolist(), limits[1:].tolist()):
            here = nodes[low:high]
            counts = first[here + 1] - first[here]
            heads = np.cumsum(counts) - counts
            edges = np.repeat(first[here] - heads, counts) + np.arange(heads[-1] + counts[-1])
            logs = score[edges] + total[target[edges]]
            top = np.maximum.reduceat(logs, heads)
            total[here] = top + np.log(np.add.reduceat(np.exp(logs - np.repeat(top, counts)), heads))
        log_share = score + total[target] - total[start]

        running, rank = np.exp(log_share), np.arange(len(start)) - first[start]
        for r in range(1, int(rank.max()) + 1):
            edges = np.flatnonzero(rank == r)
            running[edges] += running[edges - 1]
        bound = (start << 32) + np.minimum(running * (1 << 32), 1 << 32).astype(np.int64)
        bound[first[1:] - 1] = np.arange(1, n + 1) << 32
        return Lattice(dict(zip(units, (ends - sizes).tolist())), first, bound, target, log_share, token)

    def units(self, text: str | None) -> list[str]:
        return _UNITS.findall(SPACE + text.replace(SPACE, LITERAL_SPACE).replace(" ", SPACE)) if text else []

    def sample(self, text: str | None, k: int, seed: int) -> list[tuple[list[int], float, float]]:
        """Up to ``k`` different segmentations: token ids, log-probability, inclusion probability."""
        return self.sample_all([text], k, [seed])[0]

    def sample_all(self, texts: list[str | None], k: int, seeds: list[int]) -> list[list[tuple[list[int], float, float]]]:
        """The samples of several texts, which share one lattice of their different units."""
        units = [self.units(t) for t in texts]
        different = list(dict.fromkeys(chain.from_iterable(units)))
        lattice = self.lattice(different) if different else None
        return [self._search(lattice, u, k, seed) if u else [([], 0.0, 1.0)] for u, seed in zip(units, seeds)]

    def _search(self, lattice: Lattice, units: list[str], k: int, seed: int) -> list[tuple[list[int], float, float]]:
        known, first, bound, target, log_share, token = lattice
        roots = np.array([known[u] for u in units])
        rng = np.random.default_rng(seed)

        def walk(nodes: np.ndarray) -> np.ndarray:
            """Random edges from every node to the end of its unit, unit by unit."""
            at, places, taken = np.arange(len(nodes)), [], []
            while len(nodes):
                edges = np.searchsorted(bound, (nodes << 32) + rng.integers(0, 1 << 32, len(nodes)), side="right")
                places.append(at), taken.append(edges)
                nodes = target[edges]
                inside = nodes >= 0
                at, nodes = at[inside], nodes[inside]
            return np.concatenate(taken)[np.argsort(np.concatenate(places), kind="stable")] if taken else np.zeros(0, dtype=np.int64)

        def token_ids(path: np.ndarray) -> list[int]:
            ids = token[path]
            if (ids >= 0).all():
                return ids.tolist()
            return [t for x in ids.tolist() for t in ([x] if x >= 0 else [self.bytes[b] for b in chr(-1 - x).replace(LITERAL_SPACE, SPACE).encode()])]

        # Frontier: minus the key, order of entry, path so far, its length up to
        # the branch, and the edges at the branch that are used up.
        frontier = [(-float(rng.gumbel()), 0, walk(roots), 0, frozenset())]
        found, entries = [], 1
        while frontier and len(found) < k:
            minus_key, _, path, at, used = heapq.heappop(frontier)
            key = -minus_key
            if used:
                node = int(np.searchsorted(first, path[at], side="right")) - 1
                left = np.array([e for e in range(first[node], first[node + 1]) if e not in used])
                shares = np.cumsum(np.exp(log_share[left] - log_share[left].max()))
                edge = left[np.searchsorted(shares, rng.random() * shares[-1], side="right").clip(0, len(left) - 1)]
                used = used | {int(edge)}
                unit = int((target[path[:at]] < 0).sum())
                rest = roots[unit + 1 :] if target[edge] < 0 else np.concatenate([target[edge : edge + 1], roots[unit + 1 :]])
                path = np.concatenate([path[:at], [edge], walk(rest)])
            logs = log_share[path]
            before = np.concatenate([[0.0], np.cumsum(logs)])
            found.append((path, float(before[-1])))
            # Every other edge along the new part of the path joins the frontier, its
            # key drawn under the bound that the taken branch had the best one.
            others = -np.expm1(np.minimum(logs[at:], 0.0))
            if used:
                others[0] = sum(math.exp(log_share[e]) for e in left.tolist() if e not in used)
            open_at = np.flatnonzero(others > 1e-12)
            mass = before[at + open_at] + np.log(others[open_at])
            keys = mass - np.log(np.exp(np.minimum(mass - key, 700.0)) - np.log(rng.random(len(mass))))
            # No more than the still missing samples can come from here.
            for i in np.argsort(-keys, kind="stable")[: k - len(found) + 1].tolist():
                place = at + int(open_at[i])
                gone = used if used and place == at else frozenset([int(path[place])])
                heapq.heappush(frontier, (-float(keys[i]), entries, path, place, gone))
                entries += 1
        limit = -frontier[0][0] if frontier else -math.inf
        return [(token_ids(path), log, -math.expm1(-math.exp(min(log - limit, 700.0)))) for path, log in found]


@lru_cache(maxsize=1)
def sampler(path: str) -> SegmentSampler:
    """The sampler of this process."""
    return SegmentSampler(path)


def sample_segmentations(df: DataFrame, model: str, samples: int = SAMPLES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, sample, log_prob, inclusion, ids``: up to ``samples`` rows per document.

    A null or empty text has one segmentation, without tokens. A text with
    fewer segmentations than asked for gives all of them, with inclusion 1.
    Repeated rows give the same sample; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = sampler(model)
        for whole in filter(len, batches):
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(whole.column(1)), 0).to_numpy(zero_copy_only=False)) // SLICE_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), whole.num_rows]
            for start, stop in zip(cuts[:-1], cuts[1:]):
                batch = whole.slice(start, stop - start)
                keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                samples_of = draw.sample_all(texts, samples, [zlib.crc32(str(k).encode()) for k in keys])
                rows = [(k, i, *s) for k, found in zip(keys, samples_of) for i, s in enumerate(found)]
                doc, number, ids, log, inclusion = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc, batch.schema.field(0).type), pa.array(number, pa.int32()), pa.array(log, pa.float64()),
                        pa.array(inclusion, pa.float64()), pa.array(ids, pa.list_(pa.int32())),
                    ],
                    names=[id_col, "sample", "log_prob", "inclusion", "ids"],
                )

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, sample int, log_prob double, inclusion double, ids array<int>")


@lru_cache(maxsize=1)
def piece_bytes(path: str) -> pa.Array:
    """What every token of a model file stands for, in bytes; control tokens stand for nothing."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def meaning(i: int) -> bytes:
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[1:-1], 16)])
        if model.is_unknown(i):
            return " \u2047 ".encode()
        return b"" if model.is_control(i) else model.id_to_piece(i).replace(SPACE, " ").encode()

    return pa.array([meaning(i) for i in range(model.get_piece_size())], pa.large_binary())


def decode_ids(pieces: pa.Array, ids: pa.Array) -> pa.Array:
    """The text of every list of token ids, without the space that encoding puts first."""
    tokens = pieces.take(ids.flatten())
    sizes = pc.fill_null(pc.binary_length(tokens), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    bounds = ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
    # The tokens lie one after another, so only the bounds between them change.
    whole = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds), tokens.buffers()[2] or pa.py_buffer(b"")])
    try:
        texts = whole.cast(pa.large_string())
    except pa.ArrowInvalid:  # lists cut inside a spelt character
        texts = pa.array([x.decode("utf-8", "replace") for x in whole.to_pylist()], pa.large_string())
    texts = pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)
    return pc.if_else(ids.is_valid(), texts, None).cast(pa.string())


def decode_segmentations(df: DataFrame, model: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """The same rows with the text of their token ids in a new column; null ids have a null text."""
    at = df.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in filter(len, batches):
            sizes = np.cumsum(pc.fill_null(pc.list_value_length(whole.column(at)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(sizes // SLICE_CHARS)) + 1).tolist(), whole.num_rows]
            for start, stop in zip(cuts[:-1], cuts[1:]):
                batch = whole.slice(start, stop - start)
                texts = decode_ids(piece_bytes(model), batch.column(at))
                yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, text_col])

    return df.mapInArrow(run, StructType([*df.schema.fields, StructField(text_col, StringType())]))
