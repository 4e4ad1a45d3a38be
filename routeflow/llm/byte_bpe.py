"""Byte-level BPE of whole texts, one remembered stretch at a time.

A single space between two other characters always starts a new pre-token, so
a text can be cut there and each stretch be encoded alone. Stretches repeat
across texts; their results are kept in a bounded memo.

The vocabulary file belongs to the ``tokenizers`` library. Its merges are run
by ``tiktoken``, which is faster on single pre-tokens and gives the same ids,
since a token's id is its rank. Texts that hold a special string, and
stretches with characters beyond Latin, go to the file's own library, so that
differences in Unicode tables cannot change a result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

MEMO_ENTRIES = 600_000
# The pre-token pattern of byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_OTHER_SPACE = re.compile(r" \s|\s ")
_FIRST_NOT_LATIN = "ɐ"


def byte_of_symbol() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Stretch encoder for a byte-level BPE file without normaliser."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        if self.library.normalizer is not None or type(self.library.pre_tokenizer).__name__ != "ByteLevel":
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        symbols = byte_of_symbol()
        added = self.library.get_added_tokens_decoder()
        ranks = {
            bytes(symbols[c] for c in token): number
            for token, number in self.library.get_vocab(with_added_tokens=False).items()
            if number not in added
        }
        self.merges = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.token_sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.token_sizes[list(ranks.values())] = [len(t) for t in ranks]
        self.split = regex.compile(PATTERN).findall
        self.added = re.compile("|".join(re.escape(t.content) for t in added.values())) if added else None

    def stretches(self, text: str) -> list[str] | None:
        """The stretches of a text; None if it holds a special string, which cuts it elsewhere."""
        if self.added and self.added.search(text):
            return None
        if "\0" in text:
            return self._spaced(text)
        plain = text[:1] != " " and text[-1:] != " " and not _OTHER_SPACE.search(text)
        return (text.replace(" ", "\0 ") if plain else _SAFE_SPACE.sub("\0 ", text)).split("\0")

    @staticmethod
    def _spaced(text: str) -> list[str]:
        head, *rest = _SAFE_SPACE.split(text)
        return [head, *(" " + x for x in rest)]

    def encode(self, text: str) -> list[int]:
        """Ids of a stretch, or of a whole text that cannot be cut."""
        if text and max(text) < _FIRST_NOT_LATIN and not (self.added and self.added.search(text)):
            return self.merges.encode_ordinary(text)
        return self.library.encode(text, add_special_tokens=False).ids

    def learn(self, texts: Iterable[list[str]], known: dict[str, bytes]) -> None:
        """Add the ids of the texts' new stretches to ``known``, as little-endian 32-bit numbers.

        Stretches after a text's first one start at a safe space, also when they are
        strung together, so one call encodes all of them. The bytes that each token
        stands for tell where a stretch ends.
        """
        new = set().union(*texts).difference(known)
        strung = [s for s in new if s[:1] == " " and not s[1:2].isspace() and not s[-1].isspace() and (s.isascii() or max(s) < _FIRST_NOT_LATIN)]
        if strung:
            ids = np.array(self.merges.encode_ordinary("".join(strung)), dtype="<u4")
            ends = np.cumsum([len(s.encode()) for s in strung])
            cuts = [0, *(4 * (np.searchsorted(np.cumsum(self.token_sizes[ids]), ends) + 1)).tolist()]
            raw = ids.tobytes()
            known.update(zip(strung, [raw[a:b] for a, b in zip(cuts[:-1], cuts[1:])]))
        for stretch in new.difference(strung):
            known[stretch] = np.array(self.encode(stretch), dtype="<u4").tobytes()

    def whole_tokens(self) -> frozenset[str]:
        """Vocabulary strings that the merges leave as one token.

        A string of the vocabulary need not encode as itself: the merges may
        stop at two other tokens. Each one is therefore run through them.
        """
        proven = set()
        for token in self.merges.token_byte_values():
            text = token.decode("utf-8", "ignore")
            if text.encode() == token and self.split(text) == [text] and len(self.encode(text)) == 1:
                proven.add(text)
        return frozenset(proven)


class Memo(dict):
    """Results by stretch, made on first use and dropped when too many."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        value = self[key] = self.make(key)
        return value


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The encoder of this process."""
    return ByteBpe(path)
