"""Language of whole texts, span by span.

Every word gets a score per language: the log-probabilities of its letter
triples, word edges included. The script of a word decides which languages
are candidates for it at all. A Viterbi pass over the words then labels spans
of one language; changing language costs a penalty, so a single odd word does
not break a span. The text's language is the one that labels most letters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
SWITCH_PENALTY = 24.0
SAMPLE_PER_LANGUAGE = 3000
BUCKETS = 1 << 15
# First code points of the scripts told apart; each runs up to the next one.
SCRIPT_STARTS = [
    ("latin", 0x0), ("greek", 0x370), ("cyrillic", 0x400), ("armenian", 0x530), ("hebrew", 0x590),
    ("arabic", 0x600), ("indic", 0x900), ("thai", 0xE00), ("other", 0xE80), ("georgian", 0x10A0),
    ("hangul", 0x1100), ("other", 0x1200), ("latin", 0x1E00), ("greek", 0x1F00), ("other", 0x2000),
    ("kana", 0x3040), ("other", 0x3100), ("han", 0x3400), ("hangul", 0xAC00), ("other", 0xD7B0),
    ("han", 0x20000), ("other", 0x323B0),
]
SCRIPTS = sorted({name for name, _ in SCRIPT_STARTS})
_STARTS = np.array([at for _, at in SCRIPT_STARTS])
_SCRIPT_OF_RANGE = np.array([SCRIPTS.index(name) for name, _ in SCRIPT_STARTS])
SCRIPT_SHARE = 0.01
SLICE_CHARS = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of every letter; 0 for all other characters."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for i in range(0x323B0):
        c = chr(i)
        if c.isalpha():
            lower = c.lower()
            table[i] = ord(lower) if len(lower) == 1 else i
    return table


@dataclass
class Letters:
    """Letter words of consecutive texts, with the hashed triple at every letter."""

    triples: np.ndarray
    word_starts: np.ndarray
    word_lengths: np.ndarray
    word_scripts: np.ndarray
    text_words: np.ndarray


def read_letters(texts: list[str]) -> Letters:
    """Words are runs of letters; texts are kept apart by a separator."""
    codes = np.frombuffer("\0".join(texts).encode("utf-32-le"), dtype=np.uint32)
    letters = np.concatenate([[0], _letters()[codes], [0]]).astype(np.uint32)
    at = np.flatnonzero(letters)
    a, b, c = (letters[at + d].astype(np.uint64) for d in (-1, 0, 1))
    mixed = (a * np.uint64(0x9E3779B1) + b * np.uint64(0x85EBCA77) + c * np.uint64(0xC2B2AE3D)) * np.uint64(0x9E3779B97F4A7C15)
    triples = (mixed >> np.uint64(49)).astype(np.int64)
    word_starts = np.flatnonzero(a == 0)
    lengths = np.diff(np.append(word_starts, len(at)))
    scripts = _SCRIPT_OF_RANGE[np.searchsorted(_STARTS, b[word_starts].astype(np.int64), side="right") - 1]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    text_words = np.searchsorted(at[word_starts], np.concatenate([[0], text_ends]), side="right")
    text_words[0] = 0
    return Letters(triples, word_starts, lengths, scripts, text_words)


def _slices(texts: list[str | None]) -> Iterator[list[str]]:
    part, size = [], 0
    for t in texts:
        part.append(t or "")
        size += len(part[-1])
        if size >= SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


@dataclass
class LanguageModel:
    """Log-probabilities of letter triples per language, and each script's candidates."""

    languages: list[str]
    triples: np.ndarray  # BUCKETS x languages
    candidates: np.ndarray  # scripts x languages, boolean

    def word_scores(self, letters: Letters) -> np.ndarray:
        if not len(letters.word_starts):
            return np.zeros((0, len(self.languages)), dtype=np.float32)
        scores = np.add.reduceat(self.triples[letters.triples], letters.word_starts, axis=0)
        scores[~self.candidates[letters.word_scripts]] -= 1000.0
        return scores


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """Language index of each word on the best path through ``scores``.

    If no stretch of words favours another language over the best single one
    by more than half the penalty, a switch cannot pay and that language labels
    every word. Only other texts need the word-by-word pass.
    """
    best = int(scores.sum(axis=0).argmax())
    gain = np.cumsum(scores - scores[:, best : best + 1], axis=0, dtype=np.float64)
    lowest = np.minimum(np.minimum.accumulate(gain, axis=0), 0.0)
    if (gain - lowest).max() <= penalty / 2:
        return np.full(len(scores), best)
    n = scores.shape[1]
    total, came_from = [0.0] * n, []
    for row in scores.tolist():
        top = max(range(n), key=total.__getitem__)
        reach = total[top] - penalty
        back = [i if total[i] >= reach else top for i in range(n)]
        total = [max(total[i], reach) + row[i] for i in range(n)]
        came_from.append(back)
    path, at = np.empty(len(scores), dtype=np.int64), max(range(n), key=total.__getitem__)
    for i in range(len(scores) - 1, -1, -1):
        path[i] = at
        at = came_from[i][at]
    return path


def fit(df: DataFrame, lang_col: str = "lang", text_col: str = "text", key_col: str = "doc_id",
        sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn letter triples from about ``sample`` texts of each language.

    Rows are drawn by a hash of ``key_col``, so a rerun learns the same model.
    Rows with a null text or language are not used.
    """
    rows = df.select(key_col, text_col, lang_col).where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPTS), 0), bool))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample / n))])
    drawn = rows.where(F.pmod(F.xxhash64(key_col), F.lit(1 << 30)) < F.element_at(share, F.col(lang_col)) * (1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lang in set(langs):
                for part in _slices([t for t, x in zip(texts, langs) if x == lang]):
                    letters = read_letters(part)
                    seen = totals.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS), dtype=np.int64))
                    seen[:BUCKETS] += np.bincount(letters.triples, minlength=BUCKETS)
                    scripts = np.bincount(letters.word_scripts, letters.word_lengths, minlength=len(SCRIPTS))
                    seen[BUCKETS:] += scripts.astype(np.int64)
        for lang, seen in totals.items():
            used = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(seen[used])],
                names=["lang", "bucket", "n"],
            )

    counted = (
        drawn.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
        .mapInArrow(count, "lang string, bucket bigint, n bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(str(k) for k in sizes)
    table = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    table[counted["bucket"], [languages.index(x) for x in counted["lang"]]] = counted["n"]
    triples, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    candidates = scripts > SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    return LanguageModel(languages, np.log(triples / triples.sum(axis=0)).astype(np.float32), candidates)


def label_texts(model: LanguageModel, texts: list[str | None], penalty: float = SWITCH_PENALTY) -> list[dict]:
    """``lang_pred``, ``score`` and ``spans`` of each text.

    ``score`` is the share of letters labelled with the predicted language.
    A text without letters is ``und`` with score 0. One whose letters all belong to
    scripts of no learned language gets the nearest one, with score 0 and no
    spans. Spans count letter words: language and word count.
    """
    out = []
    for part in _slices(texts):
        letters = read_letters(part)
        scores = model.word_scores(letters)
        known = model.candidates.any(axis=1)[letters.word_scripts]
        for a, b in zip(letters.text_words[:-1], letters.text_words[1:]):
            use = known[a:b]
            if not use.any():
                nearest = model.languages[int(scores[a:b].sum(axis=0).argmax())] if a < b and model.languages else UNDETERMINED
                out.append({"lang_pred": nearest, "score": 0.0, "spans": []})
                continue
            path = best_path(scores[a:b][use], penalty)
            share = np.bincount(path, letters.word_lengths[a:b][use], minlength=len(model.languages))
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(path)) + 1, [len(path)]])
            top = int(share.argmax())
            out.append({
                "lang_pred": model.languages[top],
                "score": float(share[top] / letters.word_lengths[a:b].sum()),
                "spans": [{"lang": model.languages[path[s]], "words": int(e - s)} for s, e in zip(cuts[:-1], cuts[1:])],
            })
    return out


def identify(df: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score, spans`` for every row, over whole texts.

    Null and empty texts give ``und``; repeated rows are labelled each; ties go
    to the first language by name; other columns are ignored.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())]))
        for batch in batches:
            found = label_texts(shared.value, batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([x["lang_pred"] for x in found], pa.string()),
                    pa.array([x["score"] for x in found], pa.float64()),
                    pa.array([x["spans"] for x in found], span),
                ],
                names=[id_col, "lang_pred", "score", "spans"],
            )

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(
        label, f"`{id_col}` {kind}, lang_pred string, score double, spans array<struct<lang:string,words:bigint>>"
    )


def keep_labelled(df: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows with letters of a learned language's script, and the nearest such language in ``lang_col``.

    Texts without letters, or in scripts of no learned language, are dropped. All columns are kept.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    text_at, lang_at = df.columns.index(text_col), df.columns.index(lang_col)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = label_texts(shared.value, batch.column(text_at).to_pylist())
            columns = batch.columns
            columns[lang_at] = pa.array([x["lang_pred"] for x in found], batch.schema.field(lang_at).type)
            labelled = pa.RecordBatch.from_arrays(columns, schema=batch.schema)
            yield labelled.filter(pa.array([x["score"] > 0 for x in found], pa.bool_()))

    return df.mapInArrow(label, df.schema)
