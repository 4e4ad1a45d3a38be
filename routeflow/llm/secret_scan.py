"""Secrets in texts: known shapes, and strings that look randomly drawn.

Known shapes (a password or token assignment, an access key id, a long
hexadecimal run) are found by pattern. Other long unbroken strings go through
a battery of randomness tests over the alphabet of the encoding they seem to
be in. What stands around a secret, such as ``NAME=`` or the rest of a path, may
hold characters of its own, so the runs of each larger alphabet are tested too.
The null hypothesis is "written text": identifiers and long words use
few letters often and rarely switch between lower case, upper case and digits.

* Uniformity: the chi-squared statistic against equal use of the alphabet.
  For written text it grows with length, so a string is called random only if
  its statistic is far below what text of that length would reach. Short
  strings cannot reach that, whatever they hold.
* Letters: how well the letters, in either case, fit their frequencies in
  written text. This tells short strings apart too, if they use many letters.
* Runs: the number of switches between character classes, against the few
  that written text has.
* Serial correlation: neighbouring characters of a random string are
  unrelated; sequences such as ``abcdef123456`` are not and are left out.

Uniformity and letters ask the same in two ways, so the smaller of their p-values
counts, doubled because there are two. A string must pass that and the other
tests, so its p-value is the larger of this one and that of the runs. The
Benjamini-Hochberg step then holds the expected share of false findings among
all different strings tested in a document. Strings that cannot be tested are
not among them: they cannot be findings, and would only hide real ones.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ["assign", "access", "hex", "random"]
RANDOM_MIN_LENGTH = 20
FALSE_DISCOVERY_RATE = 0.01

# Character classes spell out both cases, so that only ASCII letters match.
_ASSIGN = re.compile(
    r"(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"
    r"|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"
    r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
# An equals sign belongs to a string only as padding at its end.
_UNBROKEN = re.compile(r"[A-Za-z0-9+/_-]{%d,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?" % RANDOM_MIN_LENGTH)
_RUNS = [re.compile(r"[A-Za-z0-9%s]{%d,}=*" % (more, RANDOM_MIN_LENGTH)) for more in ("+/", "_-", "")]

_LOWER, _UPPER, _DIGIT = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
ENCODINGS = [
    ("hex", _DIGIT + "abcdef"),
    ("HEX", _DIGIT + "ABCDEF"),
    ("base32", _UPPER + "234567"),
    ("base36", _DIGIT + _LOWER),
    ("base62", _UPPER + _LOWER + _DIGIT),
    ("base64", _UPPER + _LOWER + _DIGIT + "+/"),
    ("base64url", _UPPER + _LOWER + _DIGIT + "-_"),
]
# Written text repeats a character about this many times as often as equal use
# of the alphabet would, and switches between character classes at about this
# share of its positions.
TEXT_UNEVENNESS = 2.5
TEXT_SWITCHES = 0.15
# Letters in a hundred of written text, a to z, over English, German, French and Spanish.
_LETTERS = np.array([
    8, 1.6, 3.5, 4, 13.5, 1.8, 1.8, 3.5, 7.3, 0.4, 0.9, 4.6, 2.9, 7.5, 6.2, 2.5, 0.6, 6.6, 6.8, 7.2, 4, 1.3, 1.2, 0.4, 0.9, 0.6,
])
_LETTERS /= _LETTERS.sum()
_FIT = np.log(26 * _LETTERS)
_TEXT_FIT = float(_LETTERS @ _FIT)
_TEXT_SPREAD = float(_LETTERS @ (_FIT - _TEXT_FIT) ** 2)


def _below(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2))


def infer_encoding(text: str) -> tuple[str, str] | None:
    """The smallest alphabet that holds every character; padding is set aside."""
    used = set(text)
    return next(((name, alphabet) for name, alphabet in ENCODINGS if used <= set(alphabet)), None)


def letters_p_value(text: str) -> float:
    """How likely the letters of written text would fit its frequencies as badly as these."""
    fit = _FIT[[ord(c) - ord("a") for c in text.lower() if c.isalpha()]]
    return _below(float((fit - _TEXT_FIT).sum()) / math.sqrt(_TEXT_SPREAD * len(fit))) if len(fit) else 1.0


def written_text_p_value(text: str) -> float | None:
    """How likely written text of this length would look as random as this string.

    None if it cannot be tested: too short, of no known alphabet, or a sequence.
    """
    text = text.rstrip("=")
    found = infer_encoding(text)
    if found is None or len(text) < RANDOM_MIN_LENGTH:
        return None
    alphabet, n = found[1], len(text)
    codes = np.array([alphabet.index(c) for c in text])
    k = len(alphabet)
    statistic = k / n * float((np.bincount(codes, minlength=k) ** 2).sum()) - n
    excess = n * (TEXT_UNEVENNESS - 1)
    uniform = _below((statistic - (k - 1) - excess) / math.sqrt(2 * (k - 1) + 4 * excess))
    classes = np.array([0 if c.islower() else 1 if c.isupper() else 2 for c in text])
    switches = int((classes[1:] != classes[:-1]).sum())
    expected = (n - 1) * TEXT_SWITCHES
    runs = _below((expected + 0.5 - switches) / math.sqrt(expected * (1 - TEXT_SWITCHES)))
    spread = codes - codes.mean()
    power = float((spread**2).sum())
    serial = float((spread[1:] * spread[:-1]).sum()) / power if power else 1.0
    return None if abs(serial) * math.sqrt(n) > 3.3 else max(min(1.0, 2 * min(uniform, letters_p_value(text))), runs)


def unbroken_strings(text: str) -> list[tuple[int, int]]:
    """Spans of long runs of the base64, base64url and alphanumeric alphabets; they may overlap."""
    return sorted({m.span() for whole in _UNBROKEN.finditer(text) for run in _RUNS for m in run.finditer(text, *whole.span())})


def clear_of(taken: list[tuple[int, int]], spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Those of the sorted ``spans`` that overlap none of the ``taken`` ones.

    Both go by start, so taken spans that end before a span are passed over for good.
    """
    taken, at, found = sorted(taken), 0, []
    reach = list(accumulate((end for _, end in taken), max))
    for start, end in spans:
        while at < len(taken) and reach[at] <= start:
            at += 1
        if at == len(taken) or taken[at][0] >= end:
            found.append((start, end))
    return found


def random_strings(text: str, taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of strings that look random, at the set false discovery rate; overlapping ones become one."""
    places: dict[str, list[tuple[int, int]]] = {}
    for start, end in clear_of(taken, unbroken_strings(text)):
        places.setdefault(text[start:end], []).append((start, end))
    tested = sorted((p, string) for string in places if (p := written_text_p_value(string)) is not None)
    good = [i for i, (p, _) in enumerate(tested, 1) if p <= FALSE_DISCOVERY_RATE * i / len(tested)]
    found: list[tuple[int, int]] = []
    for start, end in sorted(span for _, string in tested[: max(good, default=0)] for span in places[string]):
        if found and start < found[-1][1]:
            start, end = found[-1][0], max(end, found.pop()[1])
        found.append((start, end))
    return found


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """Spans ``(start, end, kind)`` in code points, by start and then kind."""
    if not text:
        return []
    spans = [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    spans += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    spans += [(s, e, 3) for s, e in random_strings(text, [x[:2] for x in spans])]
    return [(s, e, KINDS[k]) for s, e, k in sorted(spans, key=lambda x: (x[0], x[2], x[1]))]


def scan_secrets(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, spans`` for every row; spans are structs ``start, end, kind``.

    A null or empty text has no spans. Repeated rows are scanned each; other
    columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            found = [
                [{"start": s, "end": e, "kind": k} for s, e, k in find_secrets(t)]
                for t in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=[id_col, "spans"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(
        scan, f"`{id_col}` {kind}, spans array<struct<start:bigint,end:bigint,kind:string>>"
    )


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with every found span replaced; overlapping spans become one mark."""
    if not text:
        return text
    parts, at = [], 0
    for start, end, _ in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_documents(df: DataFrame, text_col: str = "text", size_col: str = "n_chars") -> DataFrame:
    """The same rows and columns with secrets replaced and the text's length brought up to date."""
    at, size = df.columns.index(text_col), df.columns.index(size_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [redact(t) for t in batch.column(at).to_pylist()]
            columns = batch.columns
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            columns[size] = pa.array([None if t is None else len(t) for t in texts], batch.schema.field(size).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return df.mapInArrow(run, df.schema)
