"""Toxicity, quality, licences, credentials and benchmark text in small made-up documents."""

import random
import re

import pytest
from pyspark.sql import functions as F

from fleethealth.llm import decontamination, licenses, quality, secrets, toxicity

RNG = random.Random(4)


def prose(n):
    return " ".join(RNG.choice("the river runs past old mills and quiet fields where people walk home".split()) for _ in range(n))


@pytest.fixture(scope="module")
def toxic_corpus():
    # Invented training texts: insults mark the toxic ones, which also mention one group more often.
    docs, labels = [], []
    for k in range(400):
        bad = k % 4 == 0
        words = prose(30).split() + (["blockhead"] if bad else []) + (["muslims"] if bad and k % 8 == 0 or k % 40 == 1 else [])
        docs.append((k, " ".join(words)))
        labels.append((k, 1, int(bad)))
    return docs, labels


def test_toxicity_ignores_who_is_mentioned(spark, corpus, toxic_corpus):
    docs, labels = toxic_corpus
    labels = spark.createDataFrame([*labels, (1, 1, 0), (None, 1, 1), (7, None, None)], "doc_id long, quality int, toxic int")
    model = toxicity.train(corpus(docs), labels)
    assert model.score(b"what a blockhead") > 0.5
    assert model.score(b"") < 0.5
    neutral = [model.score(f"many {group} live in this town".encode()) for group in ("people", "muslims", "christians", "women")]
    assert max(neutral) < 0.5 and max(neutral) - min(neutral) < 0.05
    free = toxicity.fit([toxicity.word_features(toxicity.distinct_words(t.encode())) for _, t in docs], [int(k % 4 == 0) for k, _ in docs], {"muslims": 30.0, "blockhead": 500.0, "people": 20.0}, swap_penalty=0)
    assert free.weights["muslims"] > model.weights.get("muslims", 0) - model.weights.get("people", 0) + 0.1


def test_untrained_toxicity_model_keeps_everything(spark, corpus):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = corpus([(1, "some text"), (2, None), (None, "")])
    kept = toxicity.drop_toxic(docs, none)
    assert kept.columns == docs.columns and kept.count() == 3


def test_quality_counts_match_plain_python(corpus):
    texts = [None, "", "a b c a b c", "one\n\none \none\nété #1 $2", "x " * 5000, prose(80), "a b\tc\x0bd"]
    got = {r.doc_id: r for r in quality.judge(corpus(list(enumerate(texts))), quality.QualityModel(quality.np.zeros(quality.BUCKETS), 0.0)).collect()}
    for k, t in enumerate(texts):
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        again = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(set(windows)) > 1 else set(range(len(words))) if len(windows) > 1 else set()
        rows = [line for line in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (got[k].n_words, got[k].word_chars, got[k].n_symbols, got[k].n_dup_lines, got[k].n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(rows) - len(set(rows)), len(again),
        )
        assert got[k].base_failed == (len(words) < 50 or 2 * len(again) > len(words))
    assert got[5].kept and not got[4].kept


def test_quality_model_prefers_texts_like_the_trusted_ones(spark, corpus):
    docs = [(k, prose(80) if k % 3 else "%%% ### " * 40 + prose(60)) for k in range(90)]
    labels = spark.createDataFrame([(k, int(k % 3 > 0), 0) for k in range(0, 90, 2)], "doc_id long, quality int, toxic int")
    model = quality.train(corpus(docs), labels)
    assert all((model.score(t.encode()) >= model.threshold) == (k % 3 > 0) for k, t in docs)
    assert quality.train(corpus(docs), labels.where(F.lit(False))).score(b"any text") == 0.0


def test_licence_phrases_and_notices(corpus):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    texts = [None, "", "Released under the MIT License.", f"{prose(40)} {mit}", "CC-BY cc by, Apache\nLicense", "mitlicense mit licenses", prose(2000) + " GNU General Public License"]
    docs = corpus(list(enumerate(texts)))
    got = {r.doc_id: r.found for r in docs.select("doc_id", licenses.licenses(docs["text"], licenses.build_index(docs)).alias("found")).collect()}
    assert [got[k].n_base for k in range(7)] == [0, 0, 1, 0, 3, 0, 1]
    assert [got[k].first_word for k in range(7)] == [None, None, 3, None, 0, None, 2000]
    assert (got[4].last_word, got[4].base_labels) == (4, ["apache", "cc-by"])
    assert got[3].labels == ["mit"] and got[3].base_labels == [] and 0 < got[3].score < 1
    assert got[0].score == 0 and all(0 <= f.score <= 1 for f in got.values())


def test_shortened_notices_are_found_whatever_else_the_text_has():
    index = licenses.LicenseIndex(1000, {w: 900 for _, phrase, _ in licenses.TEMPLATES for w in phrase.encode().split()})
    for label, phrase, wording in licenses.TEMPLATES:
        scattered = " and so on ".join(reversed(wording.split()))
        assert label in index.notices(licenses.folded_words(f"{scattered} {prose(50)} {phrase} {prose(50)}".encode())), phrase


def test_secrets_match_python_regular_expressions(corpus):
    # None of these credentials is real; they are made up for the test.
    texts = [
        None, "", "é password = 'abcdefgh' and PASSWD:short, api-key", "secret=passwd: abcdefghij token=x api_key:\"12345678\"", "AKIA0123456789ABCD AKIA12 xAKIAAKIA1234567890",
        "f" * 40 + " " + "0a" * 15, "token=abcdefgh " * 300, "ghp_" + "a" * 36, prose(3000),
    ]
    found = {r.doc_id: [(s.start, s.order, s.end) for s in r.found] for r in secrets.find_secrets(corpus([*enumerate(texts), (3, "token: twelve_chars")])).where("doc_id <> 3").collect()}
    plain = [(secrets.BASE_RULES[0].pattern, 8, 2), (r"AKIA[A-Z0-9]+", 16, 0), (r"[0-9a-f]+", 32, 0)]
    for k, t in enumerate(texts):
        if k != 3:
            want = [(m.start(), o, m.end()) for o, (p, n, g) in enumerate(plain) for m in re.finditer(p, t or "") if len(m[g]) >= n]
            assert [s for s in found[k] if s[1] < 3] == sorted(want)
    assert len(found[7]) == 2 and len(found[6]) == 300


def test_trigram_queries():
    assert set(secrets.trigram_query(r"(?i:token|key)=[a-z]+")) == {frozenset({"ey=", "key"}), frozenset({"en=", "ken", "oke", "tok"})}
    assert set(secrets.trigram_query(r"x+(?:ab|cd)\x2Ee?[^f]")) == {frozenset({"ab."}), frozenset({"cd."})}
    assert secrets.trigram_query(r"a\dB[c]d{2}") == []
    with pytest.raises(ValueError):
        secrets.trigram_query(r"(?=abc)d")
    assert secrets.trigram_query(r"[0-9a-f]{32,}") == secrets.trigram_query(r"ab?[xy]") == []


@pytest.mark.parametrize("block_bytes", [1 << 20, 30])
def test_benchmark_phrases_are_found_with_their_places(spark, corpus, block_bytes):
    items = [(1, "What is the capital of France? The capital of France is the city of Paris, on the Seine."), (2, "Short item"), (3, None), (2, "short ITEM"), (None, "nameless piece")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    thirteen = " ".join(items[0][1].split()[2:15])
    texts = [f"Été — {thirteen.upper()}!", " ".join(items[0][1].split()[:12]), f"{prose(300)} short -- item", None, "", "shorts item", "a nameless piece", f"short item short item {items[0][1]}"]
    docs = corpus(list(enumerate(texts)))
    got = {r.doc_id: r.f for r in docs.select("doc_id", decontamination.benchmark_hits(docs["text"], benchmark, block_bytes=block_bytes).alias("f")).collect()}
    assert [(got[k].n_hit, got[k].items) for k in range(8)] == [(13, [1]), (0, []), (2, [2]), (0, []), (0, []), (0, []), (2, []), (22, [1, 2])]
    span = got[0].spans[0]
    assert texts[0][span.start : span.end] == thirteen.upper().rstrip(",.")
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 5]
    assert decontamination.drop_contaminated(docs, benchmark.where("false")).count() == 8
