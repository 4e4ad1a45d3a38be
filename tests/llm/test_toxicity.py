"""Nearest labelled examples against brute force, and scores of made-up insults."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from routeflow.llm import toxicity


def test_terms_are_words_and_stems():
    ((_, n, rows, _, counts),) = toxicity.term_counts(pa.array(["Du, du DU!", None, "abcdefgh abcdefxy"]))
    assert n == 3
    assert sorted(zip(rows.tolist(), counts.tolist())) == [(0, 3), (2, 1), (2, 1), (2, 2)]


def test_nearest_examples_equal_brute_force():
    rng = random.Random(1)
    n_terms, idf = 12, np.linspace(1, 4, 13)
    examples = [Counter(rng.choices(range(13), k=rng.randrange(1, 6))) for _ in range(400)]
    entries = [(i, t, c) for i, e in enumerate(examples) for t, c in sorted(e.items())]
    row, term, count = (np.array(x) for x in zip(*entries))
    labels = np.array([float(i % 3 == 0) for i in range(400)])
    index = toxicity.build_index(np.arange(n_terms, dtype=np.uint64), idf, np.arange(400) + 1000, labels, row, term, count)

    def unit(counts):
        v = np.zeros(13)
        for t, c in counts.items():
            v[t] = (1 + math.log(c)) * idf[t]
        return v / np.linalg.norm(v)

    vectors = {i + 1000: unit(e) for i, e in enumerate(examples)}
    place = {i: at for at, i in enumerate(index.ids.tolist())}
    for _ in range(100):
        query = Counter(rng.choices(range(13), k=rng.randrange(1, 8)))
        terms = np.array(sorted(query))
        found, cosines = index.nearest(terms, index.vector(terms, np.array([query[t] for t in terms.tolist()])), k=9)
        scored = sorted((-round(float(unit(query) @ v), 9), place[i]) for i, v in vectors.items())
        wanted = [(at, -c) for c, at in scored if c < 0][:9]
        assert found.tolist() == [at for at, _ in wanted]
        assert np.allclose(cosines, [c for _, c in wanted])


def test_scores_and_evidence(spark):
    rng = random.Random(2)
    plain = lambda n: [f"w{rng.randrange(300)}" for _ in range(n)]
    # Made-up insults mark the toxic texts.
    bad = ["grumblefish", "snotling", "mudbrain"]
    rows = [(i, " ".join(plain(40) + (rng.sample(bad, 2) if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 400] + [(None, 1), (5000, 1), (1, None)], "doc_id long, toxic int")
    index = toxicity.fit(docs, labels)
    odd = [(9001, None), (9002, ""), (9003, "MUDBRAIN, you!"), (9003, "MUDBRAIN, you!"), (None, "w1")]
    given = docs.union(spark.createDataFrame(odd, docs.schema)).selectExpr("*", "'x' AS evidence")
    found = [(r.doc_id, r.score, r.evidence) for r in toxicity.score(given, index).collect()]
    assert len(found) == 605
    for i, score, evidence in found:
        if i is not None and 400 <= i < 600:
            assert (score >= 0.3) == (i % 4 == 0)
        if i in (9001, 9002):
            assert score < 0.1 and not evidence
        if i == 9003:
            assert score > 0.8 and evidence[0].label == 1
    nothing = toxicity.fit(docs, labels.limit(0))
    assert {r.score for r in toxicity.score(given, nothing).collect()} == {0.5}
    assert toxicity.score(docs.limit(0), index).count() == 0
