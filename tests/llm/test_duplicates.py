"""Near duplicates, repeated passages and repeated lines against brute force on small made-up corpora."""

import random

import xxhash
from pyspark.sql import functions as F

from fleethealth.llm import lines, repeats, simhash
from fleethealth.llm.components import component_roots

RNG = random.Random(3)
WORDS = [f"w{k}é" for k in range(400)]


def text(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def family(base, copies):
    """Copies of a text with one word changed each."""
    out = []
    for _ in range(copies):
        words = base.split()
        words[RNG.randrange(len(words))] = RNG.choice(WORDS)
        out.append(" ".join(words))
    return out


def odd_corpus():
    base = text(400)
    texts = [None, "", " \n\t", "One", "one", "two words", text(30_000), *family(base, 25), base, base, *(text(60) for _ in range(20))]
    rows = list(enumerate(texts))
    return [*rows, rows[-1], (None, base), (None, None)]


def plain_simhash(value):
    words = (value or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected_groups(prints):
    """Smallest id reachable from each fingerprint over links of two bits at most."""
    groups = {f: {f} for f in set(prints.values())}
    for a in groups:
        for b in groups:
            if (a ^ b).bit_count() <= 2 and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for f in groups[a]:
                    groups[f] = groups[a]
    ids = {f: [i for (i, _), g in prints.items() if g == f and i is not None] for f in groups}
    return {f: min((i for g in groups[f] for i in ids[g]), default=None) for f in groups}


def test_near_duplicates_match_brute_force(corpus):
    rows = odd_corpus()
    prints = {(i, t): plain_simhash(t) for i, t in rows}
    first = expected_groups(prints)
    got = sorted((r.doc_id is None, r.doc_id or 0, r.fingerprint, r.component_id) for r in simhash.near_duplicates(corpus(rows)).collect())
    assert got == sorted((i is None, i or 0, f"{prints[i, t]:016x}", first[prints[i, t]]) for i, t in rows)


def test_crowded_blocks_give_the_same_groups(spark):
    centre = 0x0123456789ABCDEF
    values = {centre ^ (1 << a) ^ (1 << b) for a in range(0, 60, 7) for b in range(3, 60, 5)} | {RNG.getrandbits(63) for _ in range(50)}
    table = spark.createDataFrame([(v,) for v in values], "fp long")
    roots = [
        {r.node: r.root for r in component_roots(simhash.links_within(table, dense=dense)).collect()} for dense in (1, 10_000)
    ]
    assert roots[0] == roots[1] and len(roots[0]) > 50


def test_one_document_of_each_group_stays(corpus):
    rows = odd_corpus()
    docs = corpus(rows)
    kept = simhash.keep_first_of_groups(docs)
    assert kept.columns == docs.columns
    groups = {r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)


def test_groups_with_null_or_shared_ids_keep_a_document_each(corpus):
    own = [text(300) for _ in range(5)]
    rows = [(None, own[0]), (None, own[0]), (None, own[1]), (7, own[2]), (7, own[3]), (7, own[3]), (3, own[3]), (8, own[4]), (None, own[4])]
    kept = simhash.keep_first_of_groups(corpus(rows)).collect()
    assert sorted(((r.doc_id or 0, r.text) for r in kept)) == sorted([(0, own[0]), (0, own[1]), (7, own[2]), (3, own[3]), (8, own[4])])


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(5, k) for k in range(200, 260)] + [(7, 7), (9, 8), (8, 9)]
    got = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 100 for k in range(101, 161)} | {k: 5 for k in range(200, 260)} | {9: 8}


def test_repeated_passages_are_removed_to_the_word(corpus):
    shared = text(70)
    rows = [
        (5, f"{text(15)} {shared} {text(9)}"), (2, f"{shared} {text(30)}"), (9, " ".join(["x"] * 60)), (1, text(19)), (3, text(19)),
        (4, None), (6, ""), (7, f"{text(10)}\n{' '.join(shared.split()[:20])}\t{text(3)}"), (8, " ".join(shared.split()[:19])), (None, shared),
    ]
    seen, expected = {}, {}
    for i, t in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        words = (t or "").split()
        gone = [False] * len(words)
        for s in range(len(words) - 19):
            if seen.setdefault(tuple(words[s : s + 20]), (i, s)) != (i, s):
                gone[s : s + 20] = [True] * 20
        expected[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.remove_repeats(corpus(rows)).collect()}
    assert got == expected
    assert got[5][1] == 70 and got[2][1] == 0 and got[9][1] == 59 and got[None][1] == 70


def test_rows_that_share_an_id_keep_their_own_words(corpus):
    shared = text(40)
    rows = [(1, shared), (2, text(50)), (2, f"{text(5)} {shared}"), (2, f"{text(5)} {shared}")]
    got = sorted((r.n_words, r.n_removed) for r in repeats.remove_repeats(corpus(rows)).collect())
    assert got == [(40, 0), (45, 40), (45, 40), (50, 0)]


def test_repeated_rows_keep_a_word_between_two_passages(corpus):
    one, two = text(30), text(30)
    rows = [(1, f"{one} {two}"), *[(2, f"{one} own {two}")] * 15]
    got = sorted((r.doc_id, r.n_removed, r.kept) for r in repeats.remove_repeats(corpus(rows)).collect())
    assert got == [(1, 0, rows[0][1]), *[(2, 60, "own")] * 15]


def test_repeated_line_runs_are_deleted(corpus):
    run = [text(6) for _ in range(5)]
    long_line, short = text(20), "only three words"
    rows = [
        (1, "\n".join(["first", *run, short])), (2, "\n".join(["own line", *run[1:4], "", run[4], short, "end"])), (3, f"{long_line}\nx\n{long_line}"),
        (4, "\n".join(["first", *run, short])), (5, None), (6, ""), (7, f"\n\n{long_line}\n"), (None, long_line),
    ]
    docs = corpus(rows)
    got = lines.remove_repeated_lines(docs)
    assert got.columns == docs.columns
    counts = {r.doc_id: (r.n_lines, r.n_removed) for r in lines.clean_lines(docs).select("document.doc_id", "cleaned.*").collect()}
    assert counts[1] == (7, 0) and counts[2] == (7, 5) and counts[4] == (7, 7) and counts[5] == counts[6] == (0, 0)
    texts = {r.doc_id: r.text for r in got.collect()}
    assert texts == {
        1: rows[0][1], 2: "own line\nend", 3: f"{long_line}\nx", 4: "", 5: "", 6: "", 7: "\n\n", None: "",
    }


def test_repeated_rows_count_as_one_document_of_lines(corpus):
    long = "\n".join(text(4) for _ in range(45))
    rows = [(1, long), (1, long), (1, long), (2, f"own line\n{long}"), (2, f"own line\n{long}"), (2, "another text")]
    got = sorted((r.doc_id, r.text) for r in lines.remove_repeated_lines(corpus(rows)).collect())
    assert got == [(1, long)] * 3 + [(2, "another text"), (2, "own line"), (2, "own line")]


def test_empty_tables_give_empty_results(corpus):
    docs = corpus([(1, "x")]).where(F.lit(False))
    assert simhash.near_duplicates(docs).count() == repeats.remove_repeats(docs).count() == lines.remove_repeated_lines(docs).count() == 0
    assert simhash.keep_first_of_groups(docs).count() == 0
