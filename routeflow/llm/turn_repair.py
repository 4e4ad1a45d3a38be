"""Repairs conversations at the least cost of edits.

A repaired conversation is empty, or has user and assistant turns by turns, with
a system turn before them at most. Turns are kept, given another role, deleted
or inserted. Each conversation is a shortest path through four states (the role
of the last turn so far), found by Viterbi's method from its end:

1. Turns are sorted and cut into chunks of bounded length, so that one very long
   conversation is spread over many tasks.
2. Every chunk starts from a guess of what the turns after it cost in each state.
   Only differences between states matter, and these soon stop depending on
   the guess. Passes over the chunks whose guess was wrong go on until every
   chunk has started from its successor's costs, up to a constant.
3. With these costs, every chunk lists its edits for each state that it may be
   entered in. Stringing the chunks together picks one list of each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from routeflow.session import scratch_dir

DELETE, INSERT, RENAME, UNFINISHED = 4, 3, 3, 3
CHUNK_BITS = 16
ROWS_PER_BATCH = 2000
FAULTS = ["", "truncated", "blank", "duplicate"]
WHITE_SPACE = " \t\n\x0b\x0c\r"

# The states are the initials of the last role so far; "-" before the first turn.
STATES = "-sua"
FOLLOWS = {("-", "s"), ("-", "u"), ("s", "u"), ("a", "u"), ("u", "a")}
DUE = {"-": "u", "s": "u", "a": "u", "u": "a"}

Costs = tuple[int, ...]


def _with_inserts(direct: list[int]) -> Costs:
    """Let every state also insert the turn due; two in a row are the most that can help."""
    for _ in range(2):
        direct = [min(c, INSERT + direct[STATES.index(DUE[s])]) for s, c in zip(STATES, direct)]
    return tuple(direct)


NEVER = 1 << 30
AT_END = _with_inserts([0, NEVER, NEVER, 0])


def _choices(after: Costs, initial: str, fault: str, state: str) -> dict[str, tuple[int, str]]:
    """Cost and next state of each edit of one turn; ``U`` and ``A`` give it that role."""
    cost = lambda s: after[STATES.index(s)]
    found = {"D": (DELETE + cost(state), state)}
    if fault in ("", "truncated"):
        extra, due = UNFINISHED if fault else 0, DUE[state]
        if (state, initial) in FOLLOWS:
            found["K"] = (extra + cost(initial), initial)
        found[due.upper()] = (extra + RENAME + cost(due), due)
    return found


@lru_cache(maxsize=None)
def step_back(after: Costs, initial: str, fault: str) -> Costs:
    """Costs before a turn, less the smallest of them, from those after it."""
    costs = _with_inserts([min(c for c, _ in _choices(after, initial, fault, s).values()) for s in STATES])
    return tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=None)
def edit(after: Costs, initial: str, fault: str, state: str) -> tuple[str, str]:
    """The cheapest edits at a turn and the state they lead to.

    Of equally cheap ones, those whose letters (delete, insert, keep, rename)
    come first. Inserted turns are written in lower case, before the turn.
    """
    direct = {s: _choices(after, initial, fault, s) for s in STATES}
    costs = dict(zip(STATES, _with_inserts([min(c for c, _ in direct[s].values()) for s in STATES])))
    inserted = ""
    while True:
        options = direct[state]
        if options["D"][0] == costs[state]:
            return inserted + "D", state
        if INSERT + costs[DUE[state]] == costs[state]:
            state = DUE[state]
            inserted += state
            continue
        letter = next(x for x in ("K", "U", "A") if x in options and options[x][0] == costs[state])
        return inserted + letter, options[letter][1]


def turns_of(codes: str) -> list[tuple[str, str]]:
    """Initial and fault of every turn of a chunk, written as two characters each."""
    return [(codes[i], FAULTS[int(codes[i + 1])]) for i in range(0, len(codes), 2)]


def sweep(codes: str, end: Costs, before: tuple[Costs, Costs] | None = None) -> Costs:
    """Costs at the start of a chunk, from those at its end.

    With the end and start of an earlier sweep ``before``, it stops at the first
    turn where both sweeps agree.
    """
    old = before[0] if before else None
    for turn in reversed(turns_of(codes)):
        if end == old:
            return before[1]
        end = step_back(end, *turn)
        old = step_back(old, *turn) if before else None
    return end


def trace(codes: str, end: Costs, state: str, last: bool) -> tuple[str, str]:
    """Edits of every turn of a chunk entered in ``state``, and the state it is left in."""
    turns = turns_of(codes)
    after = [end]
    for turn in turns[:0:-1]:
        after.append(step_back(after[-1], *turn))
    found = []
    for turn, costs in zip(turns, reversed(after)):
        letters, state = edit(costs, *turn, state)
        found.append(letters)
    while last and state in "su":
        state = DUE[state]
        found[-1] += state
    return " ".join(found), state


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _by_row(df: DataFrame, run: Callable[[dict], dict], schema: str) -> DataFrame:
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pylist([run(row) for row in batch.to_pylist()], schema=target)

    target = df.sparkSession.createDataFrame([], schema).toArrow().schema
    return df.mapInArrow(apply, schema)


def judged_turns(df: DataFrame) -> DataFrame:
    """``place, conv_id, turn, role, text, fault``: all turns in order, with their first fault.

    A blank turn has nothing but white space, a duplicate says what an earlier
    turn of the same role and conversation said, and a truncated one does not end in ``.``,
    ``!`` or ``?``. ``place`` orders the turns of all conversations.
    """
    said = df.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    order = [F.col("conv_id"), F.asc_nulls_first("turn"), F.col("role")]
    rows = said.repartitionByRange(*order, F.substring("text", 1, 32)).sortWithinPartitions(*order, "text")
    rows = _stored(
        rows.select(
            F.monotonically_increasing_id().alias("place"), "*",
            F.when(F.length(trimmed) == 0, "blank").when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("").alias("fault"),
            F.sha2(F.concat_ws(":", F.octet_length("role"), "role", "text"), 256).alias("said"),
        ),
        "turns",
    )
    first = rows.groupBy("conv_id", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    repeated = F.col("first").isNull() & (F.col("fault") != "blank")
    return rows.join(first, "place", "left").select(
        "place", "conv_id", "turn", "role", "text", F.when(repeated, "duplicate").otherwise(F.col("fault")).alias("fault")
    )


def _chunks(turns: DataFrame) -> DataFrame:
    """``conv_id, place, codes, first, last``: the turns of each conversation in chunks."""
    initial = F.substring("role", 1, 1)
    number = F.array_position(F.array(*[F.lit(x) for x in FAULTS]), F.col("fault")) - 1
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), number.cast("string"))
    grouped = turns.groupBy("conv_id", F.shiftright("place", CHUNK_BITS).alias("chunk")).agg(
        F.min("place").alias("place"), F.sort_array(F.collect_list(F.struct("place", code.alias("code")))).alias("codes")
    )
    order = Window.partitionBy("conv_id").orderBy("place")
    return grouped.select(
        "conv_id", "place", F.array_join("codes.code", "").alias("codes"),
        F.lag("place").over(order).isNull().alias("first"), F.lead("place").over(order).isNull().alias("last"),
    )


_CHUNK = "conv_id long, place long, codes string, first boolean, last boolean"


def _settled_costs(chunks: DataFrame) -> DataFrame:
    """Every chunk with the costs at its ``end``, which are those at its successor's start."""

    def guess(row: dict) -> dict:
        end = AT_END if row["last"] else (0,) * len(STATES)
        return {**row, "end": end, "start": sweep(row["codes"], end)}

    def correct(row: dict) -> dict:
        end, old = tuple(row.pop("due")), (tuple(row["end"]), tuple(row["start"]))
        return row if end == old[0] else {**row, "end": end, "start": sweep(row["codes"], end, old)}

    schema = f"{_CHUNK}, end array<int>, start array<int>"
    found = _stored(_by_row(chunks, guess, schema), "chunk-costs")
    order = Window.partitionBy("conv_id").orderBy("place")
    while found.where("NOT last").limit(1).count():
        due = found.withColumn("due", F.coalesce(F.lead("start").over(order), "end"))
        if not due.where("due <> end").limit(1).count():
            break
        found = _stored(_by_row(due, correct, schema), "chunk-costs")
    return found.drop("start")


def repair_turns(df: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation, one row per given turn.

    ``df`` has ``conv_id, turn, role, text``. Turns go by ``turn``, null first, then
    by role and text; repeated rows are turns of their own; a null role or text
    counts as one space. Other columns are ignored; an empty table gives none.
    Roles are told apart by their initial: ``s``, ``u`` or ``a``; any other role
    has to change. Blank and duplicate turns have to go.

    Returns the columns of :func:`judged_turns`, the ``edits`` (one letter each: D, I,
    K or R, for delete, insert, keep and rename) and ``turns``, the turns that
    take the row's place.
    """
    judged = _stored(judged_turns(df), "judged-turns")

    def list_edits(row: dict) -> dict:
        entered = "-" if row["first"] else STATES
        found = [trace(row["codes"], tuple(row["end"]), state, row["last"]) for state in entered]
        return {"conv_id": row["conv_id"], "place": row["place"], "entered": entered, "edits": [f[0] for f in found], "left": [f[1] for f in found]}

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = object(), "-"
        for batch in batches:
            places, edits = [], []
            for row in batch.to_pylist():
                if row["conv_id"] != conversation:
                    conversation, state = row["conv_id"], "-"
                at = row["entered"].index(state)
                state = row["left"][at]
                places.append(row["place"])
                edits.append(row["edits"][at])
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(edits, pa.string())], names=["place", "edits"])

    lists = _by_row(_settled_costs(_chunks(judged)), list_edits, "conv_id long, place long, entered string, edits array<string>, left array<string>")
    chosen = lists.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(choose, "place long, edits string")
    steps = chosen.select("place", F.posexplode(F.split("edits", " ")).alias("at", "steps"))
    steps = steps.select((F.col("place") + F.col("at")).alias("place"), "steps")

    role = lambda x: F.when(x == "K", F.col("role")).when(F.lower(x) == "u", "user").otherwise("assistant")
    turn = lambda x: F.struct(role(x).alias("role"), F.when(x == F.upper(x), F.col("text")).otherwise("").alias("text"))
    kept = F.filter(F.split("steps", ""), lambda x: ~x.isin("D", ""))
    return judged.join(steps, "place").select(
        *judged.columns, F.translate("steps", "UAua", "RRII").alias("edits"), F.transform(kept, turn).alias("turns")
    )


_SUMMARY = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def summarise(repaired: DataFrame) -> DataFrame:
    """Faults, cost, edits and digest of every conversation of :func:`repair_turns`.

    ``gaps`` counts whole numbers missing between the least and greatest ``turn``,
    ``illegal`` the neighbours whose roles may not follow each other. The digest is that of the
    repaired turns as ``role:text`` lines. Rows stream by in order, so a
    conversation need not fit in memory.
    """
    prices = {"D": DELETE, "I": INSERT, "K": 0, "R": RENAME}
    schema = repaired.sparkSession.createDataFrame([], _SUMMARY).toArrow().schema

    def summary(conv_id: int | None, rows: Iterator[dict]) -> dict:
        found = {"conv_id": conv_id, "gaps": 0, **dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)}
        digest, audit, lines, last, first, turn, distinct = hashlib.sha256(), [], 0, None, None, None, 0
        for row in rows:
            if row["fault"]:
                found[row["fault"]] += 1
            initial = row["role"][:1]
            found["illegal"] += last is not None and (last, initial) not in FOLLOWS
            last = initial
            if row["turn"] is not None and row["turn"] != turn:
                turn, distinct = row["turn"], distinct + 1
                first = turn if first is None else first
            found["cost"] += sum(prices[x] for x in row["edits"]) + (UNFINISHED if row["fault"] == "truncated" and "D" not in row["edits"] else 0)
            audit.append(row["edits"])
            for said in row["turns"]:
                digest.update(("\n" if lines else "").encode() + f"{said['role']}:{said['text']}".encode())
                lines += 1
        if distinct:
            found["gaps"] = turn - first + 1 - distinct
        return {**found, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, found = (row for batch in batches for row in batch.to_pylist()), []
        for conv_id, turns in groupby(rows, key=lambda r: r["conv_id"]):
            found.append(summary(conv_id, turns))
            if len(found) == ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(found, schema=schema)
                found = []
        if found:
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.select("conv_id", "turn", "role", "fault", "edits", "turns").mapInArrow(run, _SUMMARY)
