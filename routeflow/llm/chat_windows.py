"""Conversations as training windows of a token budget.

A window holds whole turns. Running sums of turn tokens tell how far it can
reach. Every window repeats the system turn, if there is one, and a few turns
of history, so that no answer lacks its context. The loss mask covers each
assistant text once, where it is new; repeated turns are context only.

One turn is written ``<s>[INST] role [/INST]text</s>``. A backslash is put into
control strings that occur inside a role or a text, and backslashes are
doubled, so formatted text can always be read back.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeflow.llm.token_counts import counter

BUDGET = 1024
HISTORY_TURNS = 4
HISTORY_SHARE = 0.25
ROWS_PER_BATCH = 256

_CONTROL = re.compile(r"([<\[])(/?(?:s>|INST\]))")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"<s>\[INST\] (.*?) \[/INST\](.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, str]:
    """What stands before the text, and the text with its end mark."""
    return f"<s>[INST] {escape(role)} [/INST]", f"{escape(text)}</s>"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a window."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


@dataclass
class Turn:
    role: str
    head: str
    body: str
    total: int  # tokens of the conversation up to and with this turn


def cut_windows(turns: Iterable[tuple[str, str]], tokens, budget: int) -> Iterator[tuple[list[Turn], int]]:
    """Windows of one conversation: their turns, and how many of them are repeated.

    Reads the turns once and remembers only the open window and the possible
    history. A turn longer than the budget gets a window without history.
    """
    system: list[Turn] = []
    past: deque[Turn] = deque(maxlen=HISTORY_TURNS + 1)
    window: list[Turn] = []
    repeated = total = fixed = before = 0
    for role, text in turns:
        head, body = format_turn(role, text)
        total += tokens(head + body)
        turn = Turn(role, head, body, total)
        if window and fixed + total - before > budget:
            yield window, repeated
            # The first turn of the history is the earliest that leaves room for this
            # one and stays within its share; ``past`` also holds the turn before it.
            sums = [t.total for t in past]
            least = max(fixed + total - budget, sums[-1] - int(budget * HISTORY_SHARE))
            first = bisect_left(sums, least) if len(sums) > 1 else 0
            before = sums[min(first, len(sums) - 1)]
            history = list(past)[first + 1 :]
            window, repeated = [*system, *history], len(system) + len(history)
        if not past and role == "system":
            system, fixed, before = [turn], total, total
        window.append(turn)
        past.append(turn)
    if window:
        yield window, repeated


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches, so that a very long conversation is passed on piece by piece."""
    part: list[tuple] = []
    for row in rows:
        part.append(row)
        if len(part) == ROWS_PER_BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_WINDOWS = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("n_repeated", pa.int64()), ("loss", _SPANS)])


def format_conversations(df: DataFrame, vocabulary: str, budget: int = BUDGET) -> DataFrame:
    """``conv_id, window, text, n_repeated, loss`` from rows ``conv_id, turn, role, text``.

    ``loss`` lists the spans, in code points of ``text``, that are trained on:
    new assistant texts. ``n_repeated`` leading turns were in an earlier window.
    Turns go by ``turn``, a null one last, then by role and text; repeated rows
    are turns of their own; a null role or text is empty. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(vocabulary).count

        def rows() -> Iterator[tuple]:
            for conv_id, turns in groupby(_rows(batches), key=lambda r: r[0]):
                for number, (window, repeated) in enumerate(cut_windows(((r or "", t or "") for _, r, t in turns), tokens, budget)):
                    parts, loss, at = [], [], 0
                    for i, turn in enumerate(window):
                        start = at + len(turn.head)
                        at = start + len(turn.body)
                        parts += [turn.head, turn.body]
                        if i >= repeated and turn.role == "assistant":
                            loss.append({"start": start, "end": at - len("</s>")})
                    yield conv_id, number, "".join(parts), repeated, loss

        yield from _batches(rows(), _WINDOWS)

    ordered = df.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("turn"), "role", "text"
    )
    return ordered.select("conv_id", "role", "text").mapInArrow(
        write, "conv_id long, window long, text string, n_repeated long, loss array<struct<start:long,end:long>>"
    )


_DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])


def digest_windows(windows: DataFrame) -> DataFrame:
    """Per conversation, what its windows say when read back.

    Turns and their digest (role, line feed, text, line feed), repeated turns
    left out; characters and digest of the text under the loss mask; characters
    of all windows. Digests are updated window by window.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv_id, parts in groupby(_rows(batches), key=lambda r: r[0]):
                turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
                for _, text, repeated, spans in parts:
                    chars += len(text)
                    for role, said in read_turns(text)[repeated:]:
                        turns.update(f"{role}\n{said}\n".encode())
                        n_turns += 1
                    for span in spans:
                        trained = unescape(text[span["start"] : span["end"]])
                        loss.update(trained.encode())
                        loss_chars += len(trained)
                yield conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        yield from _batches(rows(), _DIGESTS)

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.select("conv_id", "text", "n_repeated", "loss").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
