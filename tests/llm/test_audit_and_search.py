"""The filter audit, the set-similarity join and ranked search against brute force on small made-up corpora."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from fleethealth.llm import audit, jaccard, search
from fleethealth.llm.storage import identified
from fleethealth.llm.text import utf8

RNG = random.Random(11)
WORDS = [f"w{k}é" for k in range(300)]


def text(n, words=WORDS):
    return " ".join(RNG.choice(words) for _ in range(n))


def edited(base, n):
    """A text with ``n`` words changed."""
    words = base.split()
    for at in RNG.sample(range(len(words)), n):
        words[at] = RNG.choice(WORDS)
    return " ".join(words)


ODD = [None, "", " \n\t", "One", "one", "two words", "A\x00b\x1c c"]


def expected_audit(rows, labels):
    first = {}
    for i, t, _ in rows:
        first[t or ""] = min(first.get(t or "", (True, 0)), (i is None, i or 0))
    cells = Counter()
    for i, t, lang in rows:
        value = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", value)
        fails = "".join(
            letter for letter, failed in {
                "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                "C": 100 * len(re.findall("[A-Z]", value)) > 10 * len(value), "D": bool(re.search(r"[#$%&*|]", value)),
                "E": (i is None, i or 0) > first[value],
            }.items() if failed
        )
        cells[lang or "", fails, *labels.get(i, (0, 0))] += 1
    out = defaultdict(Counter)
    removed = Counter()
    for (part, fails, good, toxic), n in cells.items():
        for order in permutations("ABCDE"):
            gone = False
            for step, f in enumerate(order, 1):
                row = out[part, "".join(order), step]
                now = f in fails and not gone
                row.update(kept=n * (not gone and f not in fails), removed=n * now, redundant=n * (f in fails and gone), unique_fails=n * (fails == f), good_lost=n * (now and good), toxic_lost=n * (now and toxic))
                removed[part, f] += n * now
                gone |= f in fails
    return {(p, o, s, *[c[x] for x in audit.COUNTS], removed[p, o[s - 1]]) for (p, o, s), c in out.items()}


def test_filter_audit_matches_brute_force(spark, corpus):
    texts = [*ODD, *(text(RNG.choice([20, 99, 100, 150]), WORDS * 9 + ["ÉA", "ABC", "#"]) for _ in range(60)), text(120, [f"u{k}" for k in range(9999)])]
    rows = [(k, t, RNG.choice(["en", "de", None])) for k, t in enumerate(texts * 2)]
    rows += [rows[-1], (None, texts[-1], "en"), (None, "x", "")]
    labels = {k: (RNG.randrange(2), RNG.randrange(2)) for k in range(0, 100, 2)}
    docs = corpus([(i, t) for i, t, _ in rows]).drop("lang").limit(0).unionByName(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"), allowMissingColumns=True
    )
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    got = audit.audit_filters(docs, marks).collect()
    assert len(got) == 3 * 600
    assert {(r.part, r.filter_order, r.step, *[r[c] for c in audit.COUNTS], r.shapley) for r in got} == expected_audit(rows, labels)


def shingles(value):
    words = (value or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def expected_components(rows, percent=80):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    first = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    return Counter((i, len(s), first[g]) for (i, _), s, g in zip(rows, sets, group))


@pytest.mark.parametrize("least_frequent", [3, 64])
def test_similar_documents_match_brute_force(corpus, monkeypatch, least_frequent):
    monkeypatch.setattr(jaccard, "LEAST_FREQUENT", least_frequent)
    base, common = text(130), text(60)
    family = [edited(base, RNG.randrange(8)) for _ in range(90)]
    mixed = [f"{text(RNG.randrange(4, 40))} {common} {text(RNG.randrange(1, 20))}" for _ in range(40)]
    short = [" ".join(WORDS[k : k + n]) for k in range(3) for n in (3, 4, 5, 6, 8, 9, 10, 14, 15, 30, 34, 36)]
    texts = [*ODD, *family, *mixed, *short, base, base.upper(), *(text(50) for _ in range(20)), text(20_000)]
    rows = list(enumerate(texts))
    RNG.shuffle(rows)
    rows += [rows[0], (None, base), (None, None), (5, base), (5, short[0])]
    got = Counter((r.doc_id, r.n_shingles, r.component_id) for r in jaccard.similar_documents(corpus(rows)).collect())
    assert got == expected_components(rows)


def test_near_copies_are_paired_about_once(corpus, monkeypatch):
    monkeypatch.setattr(jaccard, "LEAST_FREQUENT", 3)
    base = text(600)
    rows = list(enumerate(edited(base, 8) for _ in range(30)))
    docs = identified(corpus(rows)).select("doc_id", "id", "copy", utf8(F.col("text")).alias("data"))
    similar = jaccard.Similar(docs, 5, 80)
    nobody = similar.sets.select(F.struct(*jaccard.SET).alias("node"), F.struct(*jaccard.SET).alias("root")).limit(0)
    pairs = Counter((r.a, r.b) for r in similar.between_groups(similar.frequent_keys(), nobody).collect())
    assert len(pairs) > 100
    assert sum(pairs.values()) < 2 * len(pairs)


def test_prefixes_let_all_similar_sets_meet():
    rng = random.Random(5)
    import numpy as np

    for _ in range(3000):
        pool = [rng.getrandbits(64) for _ in range(rng.choice([6, 20, 70]))]
        often = np.array(sorted(x & 0xFFFFFFFF for x in pool if rng.random() < 0.9), np.uint64)
        a = {x for x in pool if rng.random() < 0.95} | {rng.getrandbits(64) for _ in range(rng.randrange(3))}
        b = {x for x in pool if rng.random() < 0.95} | {rng.getrandbits(64) for _ in range(rng.randrange(3))}
        if a and b and a != b and 100 * len(a & b) >= 80 * len(a | b):
            x, y = (jaccard.signature(np.array(sorted(s), np.uint64), often, 1, 80) for s in (a, b))
            assert set(x["rare"].tolist()) & set(y["rare"].tolist()) or set(x["pairs"].tolist()) & set(y["pairs"].tolist())


def expected_ranking(rows, items, k=10):
    terms = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate({c: c + 32 for c in range(65, 91)})) for _, t in rows]
    n_docs, total = sum(map(bool, terms)), sum(map(len, terms))
    df = Counter(w for found in terms for w in set(found))
    weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for w, n in df.items()}
    out = []
    for item, query in items:
        wanted = set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (query or "").translate({c: c + 32 for c in range(65, 91)})))
        scored = []
        for (i, _), found in zip(rows, terms):
            tf = Counter(w for w in found if w in wanted)
            m = 10 + 90 * len(found) * n_docs // total
            score = sum(weight[w] * (1_000_000_000 * c // (1000 * c + 8 * m)) for w, c in tf.items())
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out += [(item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def test_ranked_search_matches_brute_force(spark, corpus):
    texts = [*ODD, *(text(RNG.choice([3, 30, 300])) for _ in range(150)), text(20_000), "Zebra-crossing w1é", "zebra", "zebra", "zebra"]
    rows = [*enumerate(texts), (None, "zebra"), (3, "zebra crossing")]
    items = [(k, text(RNG.randrange(1, 25))) for k in range(30)] + [(30, "ZEBRA"), (31, None), (32, "unheard of"), (30, "crossing"), (None, "zebra w2é w2é")]
    queries = spark.createDataFrame(items, "item_id int, text string")
    got = search.rank_documents(corpus(rows), queries, queries_per_block=20)
    assert sorted(((r.item_id, r["rank"], r.doc_id, r.score) for r in got.collect()), key=str) == expected_ranking(rows, items)


def test_empty_tables(spark, corpus):
    docs, some = corpus([]), corpus([(1, "a b c")])
    items = spark.createDataFrame([(1, "a")], "item_id int, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit.audit_filters(docs, labels).isEmpty()
    assert jaccard.similar_documents(docs).isEmpty()
    assert search.rank_documents(docs, items).isEmpty()
    assert search.rank_documents(some, items.limit(0)).isEmpty()
