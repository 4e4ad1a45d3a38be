"""Operators that look at one text at a time, against plain versions of their rules."""

import os
import random
import re
import string
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from routeflow.llm import language, quality_model, quality_rules, secret_scan, segment_sampling, token_counts

TEXTS = [
    None, "", " ", "one", "a  b\n c \n\n d   e ", "x<|endoftext|>y z", "It's 3 o'clock, ＡＢ 日本 語。 é\u0085ü",
    "the same eight words come back again and " * 30, "line\n" * 12, "long " * 30_000,
]


def rows(spark, texts=TEXTS):
    """Made-up texts, with a clashing extra column."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")


def test_token_counts_equal_the_library(spark):
    path = token_counts.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = {r.doc_id: r for r in token_counts.count_tokens(rows(spark), path).collect()}
    for i, text in enumerate(TEXTS):
        assert found[i].n_tokens == len(library.encode(text or "", add_special_tokens=False).ids)
        assert found[i].n_bytes == len((text or "").encode())
    assert token_counts.count_tokens(rows(spark, []), path).count() == 0


def plain_measures(text):
    words, places = re.findall(r"[^\x20\x09-\x0D]+", text or ""), defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i : i + 8])].append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_and_policies(spark):
    entries = quality_rules.ledger(quality_rules.measure(rows(spark)))
    for r in entries.collect():
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == plain_measures(TEXTS[r.doc_id])
    kept = quality_rules.apply_policy(entries, 1)
    for r in kept.collect():
        assert r.kept == (r.n_words >= 20 and 100 * r.n_repeat_words <= 30 * r.n_words)
    failed = {r.rule: (r.failed, r.failed_only_this) for r in quality_rules.ablation(entries, 1).collect()}
    assert failed == {"few_words": (8, 7), "repeated_windows": (3, 2)}


def test_secrets():
    # Made-up credentials.
    key, hexes = "AKIA" + "Q7" * 9, "0123456789abcdef"
    text = f'é API_KEY : "abc.def/ghi=12" {key} {hexes} password=short AKIA1'
    spans = secret_scan.find_secrets(text)
    assert [(text[s:e], k) for s, e, k in spans] == [('API_KEY : "abc.def/ghi=12', "assign"), (key, "access"), (hexes, "hex")]
    drawn = "9233A8ECF7C5B09FE5949719B6B82BC439E9329B"
    assert secret_scan.redact(f"id {drawn} of getElementByIdentifierNameOfParent") == "id [secret] of getElementByIdentifierNameOfParent"
    assert secret_scan.find_secrets(None) == [] and secret_scan.redact(None) is None


def test_secrets_inside_assignments_and_paths():
    # Made-up credentials.
    key = "q7ZrX0bVt9KwJ3uYfN5hLxG8sPd2MvQcE6aTiB4k"
    for before, after in [("AUTH=", ""), ("AUTH=", "=="), ("--auth-value=", ";"), ("/srv/my-app_1/", "/log"), ("a+b-", "")]:
        assert key not in secret_scan.redact(f"{before}{key}{after} x")
    assert secret_scan.redact(f"AUTH={key}== x") == "AUTH=[secret] x"
    assert secret_scan.find_secrets("LONG_NAME_OF_A_SETTING=/usr/share/my-app_1/some-long-file-name") == []


def test_recall_of_drawn_keys_beside_other_strings():
    # Made-up credentials: drawn keys, alone and after many links and rule lines.
    rng = random.Random(7)
    links = " ".join(f"https://example.org/{i}/some-long-page-name/archive_of_all_letters {'-' * (20 + i)}" for i in range(30))
    for size, least in [(20, 0.8), (25, 0.85), (40, 0.95), (64, 1.0)]:
        keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=size)) for _ in range(400)]
        for around in ("", links):
            assert sum(key not in secret_scan.redact(f"{key} {around}") for key in keys) >= least * len(keys)
    assert secret_scan.find_secrets(links) == []
    assert keys[0] not in secret_scan.redact(f"{links * 100} {keys[0]}")


def test_language_spans_of_mixed_text(spark):
    english, german = "the water and this weather with another mother ", "der Schnee und das Wetter mit einer schönen Straße "
    docs = spark.createDataFrame([(i, t * 8, x) for i, (t, x) in enumerate([(english, "en"), (german, "de")] * 5)], "doc_id long, text string, lang string")
    model = language.fit(docs)
    found = language.label_texts(model, [english * 3 + german * 6, "12 !", None, "вода и снег", english])
    assert [x["lang_pred"] for x in found[:3]] == ["de", "und", "und"] and found[4]["lang_pred"] == "en"
    assert found[3]["lang_pred"] in ("de", "en") and found[3]["score"] == 0
    assert [s["lang"] for s in found[0]["spans"]] == ["en", "de"]
    assert language.identify(rows(spark), model).count() == len(TEXTS)


def test_quality_model_on_held_out_documents(spark):
    # Made-up documents: good ones vary, bad ones shout.
    words = ["river", "stone", "cloud", "tree", "bridge", "garden", "letter", "winter"]
    text = lambda i: " ".join(words[(i * k + k) % 8] for k in range(1, 40))
    docs = spark.createDataFrame([(i, text(i).upper() if i % 3 == 0 else text(i)) for i in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(200)] + [(None, 1), (7_000, None)], "doc_id long, quality int")
    model = quality_model.fit(docs, labels)
    scores = {r.doc_id: r.score for r in quality_model.score(docs, model).collect()}
    assert all((scores[i] > 0.5) == (i % 3 != 0) for i in range(200, 300))
    assert all(0 <= r.score <= 1 for r in quality_model.score(rows(spark), model).collect())


@pytest.fixture(scope="module")
def sampler():
    return segment_sampling.sampler(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_sampled_segmentations_differ_and_decode(sampler):
    for seed, text in enumerate(TEXTS[:-1]):
        found = sampler.sample(text, 4, seed)
        assert len({tuple(ids) for ids, _, _ in found}) == len(found)
        assert all(sampler.model.decode(ids) == sampler.model.decode(sampler.model.encode(text or "")) for ids, _, _ in found)
        assert found == sampler.sample(text, 4, seed)


def test_segmentations_decode_to_the_same_texts(spark):
    path = token_counts.tokenizer_file("piece_bpe_32k.model")
    texts = [*TEXTS[:-1], "\0", "a\0b", " ", "  two  ", "\u2581", "a\u2581 b", "\r\n\t", "\U0001f600\u200d \ufeff", "<s> <0x41> </s>"]
    found = segment_sampling.sample_segmentations(rows(spark, texts), path, samples=3)
    back = segment_sampling.decode_segmentations(found, path).collect()
    assert {r.doc_id for r in back} == set(range(len(texts)))
    assert [r.text for r in back] == [texts[r.doc_id] or "" for r in back]
    # Null ids, a null among them, and a character cut in two.
    spelt = [r.ids for r in back if texts[r.doc_id] == "\0"][0]
    odd = spark.createDataFrame([(0, None), (1, [None, *spelt]), (2, [])], "doc_id int, ids array<int>")
    assert [r.text for r in segment_sampling.decode_segmentations(odd, path).orderBy("doc_id").collect()] == [None, "\0", ""]
    half = spark.createDataFrame([([segment_sampling.sampler(path).bytes[0xE2]],)], "ids array<int>")
    assert segment_sampling.decode_segmentations(half, path).first().text == "\ufffd"


def test_inclusion_scores_give_unbiased_totals(sampler):
    # Probability over inclusion sums to one on average, whatever was drawn.
    totals = [sum(2.718281828459045**log / share for _, log, share in sampler.sample("then", 3, seed)) for seed in range(3000)]
    assert abs(sum(totals) / len(totals) - 1) < 0.02


def test_texts_in_unlearned_scripts_get_a_learned_language(spark):
    learned = [(i, text, lang) for i in range(40) for text, lang in (("the cat and the dog", "en"), ("der Hund und die Katze", "de"))]
    docs = spark.createDataFrame(learned, "doc_id long, text string, lang string")
    model = language.fit(docs)
    odd = spark.createDataFrame([(1, "Привет мир", None), (2, "12 !", None), (3, "the dog", None)], docs.schema)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(odd, model).collect()}
    assert found[1][0] in ("de", "en") and found[1][1] == 0
    assert found[2] == ("und", 0) and found[3] == ("en", 1)
    assert [r.doc_id for r in language.keep_labelled(odd, model).collect()] == [3]


def test_spans_clear_of_taken_ones_equal_a_plain_scan():
    rng = random.Random(6)
    some = lambda n: sorted((a, a + rng.randrange(1, 30)) for a in rng.choices(range(300), k=n))
    for n in range(60):
        taken, spans = some(n % 15), some(20)
        assert secret_scan.clear_of(taken[::-1], spans) == [s for s in spans if not any(a < s[1] and s[0] < b for a, b in taken)]
