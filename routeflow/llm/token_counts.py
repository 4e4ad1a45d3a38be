"""Token counts of whole texts under a byte-level BPE vocabulary.

Most pre-tokens are themselves one token. Which vocabulary strings the merges
leave whole is proven once per vocabulary, not per text; pre-tokens found
among them count as one, and only the rest goes through the merges.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from routeflow.llm import byte_bpe


class TokenCounter:
    """Counts tokens as the library's ``encode(text, add_special_tokens=False)`` gives them."""

    def __init__(self, path: str):
        self.bpe = byte_bpe.load(path)
        self.whole = self.bpe.whole_tokens()
        self.lengths = byte_bpe.Memo(self._count_stretch)

    def _count_stretch(self, stretch: str) -> int:
        if stretch in self.whole:
            return 1
        if not stretch.isascii():
            return len(self.bpe.encode(stretch))
        merge = self.bpe.merges.encode_ordinary
        if stretch[1:].isalpha():
            return len(merge(stretch))
        return sum(1 if p in self.whole else len(merge(p)) for p in self.bpe.split(stretch))

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        stretches = self.bpe.stretches(text)
        if stretches is None:
            return len(self.bpe.encode(text))
        return sum(map(self.lengths.__getitem__, stretches))


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """The counter of this process."""
    return TokenCounter(path)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(
    df: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 1024
) -> DataFrame:
    """``id_col, n_bytes, n_tokens, over_limit`` for every row.

    A null text counts as empty: no bytes, no tokens. Repeated rows are counted
    each; other columns are ignored. Texts are read whole, without truncation.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(vocabulary)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            counts = [tokens.count(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(t.encode()) if t else 0 for t in texts], pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array([n > limit for n in counts], pa.bool_()),
                ],
                names=[id_col, "n_bytes", "n_tokens", "over_limit"],
            )

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(
        count, f"`{id_col}` {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean"
    )
