"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from routeflow.llm import turn_repair

WORD = re.compile(r"[^\x20\x09-\x0D]")


def faults_of(rows):
    seen, found = set(), []
    for role, text in rows:
        words = WORD.findall(text)
        if not words:
            found.append("blank")
        elif (role, text) in seen:
            found.append("duplicate")
        else:
            found.append("" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest_repair(rows):
    """Edits in order of cost and letters; the first that gives an allowed order of roles."""
    faults = faults_of(rows)
    queue = [(0, "", 0, (), 0)]
    while queue:
        cost, audit, at, turns, inserted = heapq.heappop(queue)
        roles = "".join(r[:1] for r, _ in turns)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(f"{r}:{t}" for r, t in turns)
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        if inserted < 2:
            for role in ("user", "assistant"):
                heapq.heappush(queue, (cost + 3, audit + "I", at, (*turns, (role, "")), inserted + 1))
        if at < len(rows):
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, turns, 0))
            if faults[at] in ("", "truncated"):
                extra, (role, text) = 3 * (faults[at] == "truncated"), rows[at]
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, (*turns, (role, text)), 0))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (cost + extra + 3, audit + "R", at + 1, (*turns, (other, text)), 0))


@pytest.mark.parametrize("chunk_bits", [1, 16])
def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch, chunk_bits):
    monkeypatch.setattr(turn_repair, "CHUNK_BITS", chunk_bits)
    rng = random.Random(5)
    roles, texts = ["user", "assistant", "system", "tool"], ["Yes.", "No!", "So what", "", " \t", "Why?  "]
    talks = {i: [(rng.choices(roles, [5, 5, 1, 1])[0], rng.choice(texts) + rng.choice(["", "1.", "2."])) for _ in range(rng.randrange(1, 7))] for i in range(60)}
    rows = [(i, turn * 2, *said) for i, talk in talks.items() for turn, said in enumerate(talk)]
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    found = {r.conv_id: r for r in turn_repair.summarise(turn_repair.repair_turns(given)).collect()}
    assert found.keys() == talks.keys()
    for i, talk in talks.items():
        cost, audit, text = cheapest_repair(talk)
        faults = faults_of(talk)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(talk, talk[1:])]
        assert (found[i].cost, found[i].audit) == (cost, audit), talk
        assert found[i].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert (found[i].blank, found[i].duplicate, found[i].truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert found[i].illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert found[i].gaps == len(talk) - 1


def test_one_long_conversation_is_cut_into_chunks(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "CHUNK_BITS", 3)
    rows = [(1, i, "user" if i % 2 else "assistant", f"Line {i}.", "x") for i in range(500)]
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    (found,) = turn_repair.summarise(turn_repair.repair_turns(given)).collect()
    # The first turn has no question before it and the last one no answer after it.
    assert (found.cost, found.audit) == (6, "I" + "K" * 500 + "I")


def test_sweeps_stop_where_costs_agree():
    codes = "u0a1" * 50
    guess = (0, 0, 0, 0)
    start = turn_repair.sweep(codes, guess)
    assert turn_repair.sweep(codes, turn_repair.AT_END, (guess, start)) == turn_repair.sweep(codes, turn_repair.AT_END)


def test_nulls_ties_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, "user", "Hi."), (1, 3, None, "Ho."), (1, 3, "user", None), (2, 1, "user", "a."), (2, 1, "user", "a."), (2, 2, "assistant", "b.")]
    found = {r.conv_id: r for r in turn_repair.summarise(turn_repair.repair_turns(spark.createDataFrame(rows, schema))).collect()}
    assert (found[1].gaps, found[1].blank, found[1].cost, found[1].audit) == (0, 1, 7, "KRD")
    assert (found[2].duplicate, found[2].cost, found[2].audit) == (1, 4, "KDK")
    assert turn_repair.summarise(turn_repair.repair_turns(spark.createDataFrame([], schema))).count() == 0
