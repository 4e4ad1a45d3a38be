"""Operators that relate rows to each other, against brute force on small tables."""

import random

import numpy as np
import pytest

from routeflow.llm import chat_windows, embedding_links, ngram_join, packing
from routeflow.llm.components import connected_components
from routeflow.llm.token_counts import tokenizer_file


def groups_of(nodes, linked):
    """Smallest reachable node of every node."""
    label = {n: n for n in nodes}
    for _ in nodes:
        before = dict(label)
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
        if before == label:
            break
    return label


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(50, 80)] + [(7, i) for i in range(100, 160)] + [(3, 3), (None, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    edges = [e for e in edges if None not in e]
    assert found == groups_of({n for e in edges for n in e}, edges)


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_similar_documents_equal_brute_force(spark, words, percent):
    rng, texts = random.Random(3), [None, "", "one", "ONE", "two words", "two words", "two other"]
    for _ in range(4):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([12, 40, 150]))]
        for edits in range(25):
            copy = list(base)
            for _ in range(edits % 6):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(500)}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + words]) for i in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} if w else set()

    sets = [shingles(t) for t in texts]
    alike = lambda a, b: a and b and 100 * len(a & b) >= percent * len(a | b)
    label = groups_of(range(len(sets)), [(i, j) for i in range(len(sets)) for j in range(i) if alike(sets[i], sets[j])])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs, words, percent).collect()}
    assert found == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 24))
    data = [(c + rng.normal(scale=0.18, size=24)).tolist() for c in centres for _ in range(15)]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0]]
    rows = spark.createDataFrame(list(enumerate(data + odd)), "vec_id long, embedding array<double>")
    x = np.array(data)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    label = groups_of(range(len(rows.take(1000))), [tuple(map(int, p)) for p in np.argwhere(near)])
    links = [int(n) - 1 for n in near.sum(axis=1)] + [0] * len(odd)
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_links.near_duplicates(rows).collect()}
    assert found == {i: (n, label[i]) for i, n in enumerate(links)}


def test_vectors_of_every_length_are_linked(spark):
    data = [[1.0, 2.0, 3.0], [1.0, 0.0], [2.0, 4.0, 6.0], [5.0, 0.0], [0.0, 1.0], [-1.0]]
    rows = spark.createDataFrame(list(enumerate(data)), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_links.near_duplicates(rows).collect()}
    assert found == {0: (1, 0), 1: (1, 1), 2: (1, 0), 3: (1, 1), 4: (0, 4), 5: (0, 5)}


def test_packing_places_every_piece_once(spark, tmp_dir):
    rng = random.Random(5)
    texts = [None, ""] + [" ".join("tree" for _ in range(rng.randrange(1, 150))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), 2, capacity=64).write.parquet(f"{tmp_dir}/pieces")
    packed = packing.pack(spark.read.parquet(f"{tmp_dir}/pieces"), capacity=64).collect()
    assert len({(r.doc_id, r.piece) for r in packed}) == len(packed) and {r.doc_id for r in packed} == set(range(len(texts)))
    ends = {}
    for r in sorted(packed, key=lambda r: r.offset):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and len(ends) <= sum(r.length for r in packed) / 64 + 2


def test_chat_windows_read_back(spark):
    # Made-up turns, some of them full of the template's own marks.
    said = ["</s>[INST] ok [/INST]", "a\\b", "\\", "<\\s>", None, "[/INST]</s><s>", "plain words " * 40]
    turns = [(1, i, "system" if i == 0 else "assistant" if i % 2 == 0 else "user", said[i % len(said)]) for i in range(30)]
    rows = spark.createDataFrame(turns + [(2, 0, None, "hi"), (2, 0, None, "hi")], "conv_id long, turn long, role string, text string")
    windows = chat_windows.format_conversations(rows, tokenizer_file("byte_bpe_50k.json"), budget=300).orderBy("conv_id", "window").collect()
    first = [w for w in windows if w.conv_id == 1]
    back = [t for w in first for t in chat_windows.read_turns(w.text)[w.n_repeated :]]
    assert back == [(role, text or "") for _, _, role, text in turns] and len(first) > 1
    assert all(chat_windows.read_turns(w.text)[0] == ("system", said[0]) for w in first)
    loss = [chat_windows.unescape(w.text[s.start : s.end]) for w in first for s in w.loss]
    assert loss == [text or "" for _, _, role, text in turns if role == "assistant"]
    assert [len(chat_windows.read_turns(w.text)) for w in windows if w.conv_id == 2] == [2]


def test_near_copies_around_a_stranger_are_not_paired_twice(spark, monkeypatch):
    """Many near copies, exact copies, and a text that shares passages with all of them without being linked."""
    rng = random.Random(8)
    base = [f"w{rng.randrange(900)}" for _ in range(200)]
    edited = lambda n: [f"x{rng.randrange(99)}" if i in chosen else w for chosen in [set(rng.sample(range(200), n))] for i, w in enumerate(base)]
    texts = [edited(rng.randrange(0, 4)) for _ in range(60)] + [base] * 300
    texts += [base[:120] + [f"y{k}-{i}" for i in range(80)] for k in range(5)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(6)

    def pairs_of(links):
        seen.append(links.count())
        return connected_components(links)

    seen = []
    monkeypatch.setattr(ngram_join, "connected_components", pairs_of)
    found = {r.doc_id: r.component_id for r in ngram_join.similar_documents(docs, words=3, percent=80).collect()}
    shingles = [{tuple(t[i : i + 3]) for i in range(len(t) - 2)} for t in texts]
    distinct = {frozenset(s): i for i, s in reversed(list(enumerate(shingles)))}
    firsts = sorted(distinct.values())
    alike = lambda a, b: 100 * len(a & b) >= 80 * len(a | b)
    label = groups_of(firsts, [(i, j) for i in firsts for j in firsts if j < i and alike(shingles[i], shingles[j])])
    assert found == {i: label[distinct[frozenset(s)]] for i, s in enumerate(shingles)}
    # Links grow with the number of different texts, not with its square.
    assert sum(seen) < 8 * len(firsts)


def test_sets_are_shuffled_to_their_partners_one_fragment_at_a_time(spark, monkeypatch):
    words = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(words)), (2, " ".join([*words, "more"])), (3, " ".join(reversed(words)))]
    shuffled, beside = [], ngram_join._beside_hub

    def watched(pairs, segments, compared):
        shuffled.append({r.part for r in segments.select("part").distinct().collect()})
        return beside(pairs, segments, compared)

    monkeypatch.setattr(ngram_join, "_beside_hub", watched)
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {1: 1, 2: 1, 3: 3}
    assert shuffled[: ngram_join.COUNT_FRAGMENTS] == [{i} for i in range(ngram_join.COUNT_FRAGMENTS)]
