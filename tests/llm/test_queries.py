"""Every corpus job on a small folder of tables: its exactly defined columns against plain Python."""

import hashlib
import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from fleethealth.llm import queries
from test_audit_and_search import expected_components, expected_ranking

RNG = random.Random(23)
WORDS = [f"w{k}" for k in range(200)] + ["é", "cc", "by", "mit", "license", "Apache", "gnu", "general", "public"]
SPACED, FOLDED = r"[^\x20\x09-\x0D]+", r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def lower(value):
    return (value or "").translate({c: c + 32 for c in range(65, 91)})


def sha(value):
    return hashlib.sha256(value.encode()).hexdigest()


BENCHMARK = [(3, text(30)), (20, "short item"), (1, None), (100, text(13))]
SHARED, LINES = text(45), [text(7) for _ in range(6)]
TEXTS = [
    None, "", " \n ", "MIT License", "mit license, cc-by CC BY gnu general public license", f"{text(9)} {SHARED} {text(5)}", f"{text(30)} {SHARED}", SHARED,
    f"{BENCHMARK[0][1]} {text(12)}", f"A short  ITEM! {text(8)}", f"{text(700)} {BENCHMARK[3][1]}", text(5000), text(60), text(60),
    "\n".join(LINES), "\n".join([text(9), *LINES[1:4], "", LINES[0], text(8)]), "\n".join([LINES[5], LINES[5], text(3)]), f"{text(80)} # * $ | {text(4)}",
    # Credentials made up for this test.
    'Password = "abcdefgh1" token:short api-key: x secret=' + "Z" * 9, "AKIA" + "Q" * 12 + " AKIAQ " + "0af" * 12 + " " + "0" * 31, "password=token=abcdefghi " + "f" * 40,
]
ROWS = list(enumerate([*TEXTS, *TEXTS[5:9]]))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, t, RNG.choice(["en", "de"]), RNG.choice(["web", "books", None]), len(t or "")) for i, t in ROWS]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(BENCHMARK, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, int(i % 7 == 0)) for i, _ in ROWS], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(i, f"http://a.example/{i % 5}", t) for i, t in ROWS], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def rows_of(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def matches(rows):
    return sorted(rows, key=str)


def test_repeated_passages(spark, tables):
    seen, expected = set(), []
    for i, t in ROWS:
        words = re.findall(SPACED, t or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        expected.append((i, len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone))))
    assert rows_of(queries.repeated_passages(spark, tables), "doc_id", "n_words", "n_removed", "kept_sha256") == matches(expected)


def test_license_notices(spark, tables):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    expected = []
    for i, t in ROWS:
        words = re.findall(FOLDED, lower(t))
        places = [(k, label) for phrase, label in phrases.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        expected.append((i, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))))
    found = queries.license_notices(spark, tables)
    assert rows_of(found, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == matches(expected)
    assert all(0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in found.collect())


def test_secret_spans(spark, tables):
    rules = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
    }
    expected = []
    for i, t in ROWS:
        spans = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, (rule, long)) in enumerate(rules.items()) for m in re.finditer(rule, t or "") if long(m)]
        counts = Counter(n for _, n, _ in spans)
        expected.append((i, counts[0], counts[1], counts[2], sha(",".join(s for *_, s in sorted(spans)))))
    assert rows_of(queries.secret_spans(spark, tables), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == matches(expected)


def test_quality_verdicts(spark, tables):
    expected = []
    for i, t in ROWS:
        words, lines = re.findall(SPACED, t or ""), [x for x in (t or "").split("\n") if re.search(SPACED, x)]
        windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        repeated = {k + d for k in range(len(words) - 2) for d in range(3) if windows[tuple(words[k : k + 3])] > 1}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated), failed))
    got = queries.quality_verdicts(spark, tables)
    assert rows_of(got, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == matches(expected)
    assert not any(r.kept and r.base_failed for r in got.collect())


def test_benchmark_contamination(spark, tables):
    items = {i: re.findall(FOLDED, lower(t)) for i, t in BENCHMARK}
    windows = {i: {tuple(w[k : k + 13]) for k in range(max(1, len(w) - 12))} for i, w in items.items() if w}
    expected = []
    for i, t in ROWS:
        words, hit, found = re.findall(FOLDED, lower(t)), set(), set()
        for item, own in windows.items():
            size = min(13, len(items[item]))
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in own:
                    hit.update(range(k, k + size))
                    found.add(str(item))
        expected.append((i, len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(words)))
    assert rows_of(queries.benchmark_contamination(spark, tables), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == matches(expected)


def test_repeated_line_runs(spark, tables):
    """A line goes if it stands earlier, with the neighbours it has there too, and the run has ten words."""
    first, expected = {}, []
    worded = {i: [x for x in (t or "").split("\n") if x.strip()] for i, t in ROWS}
    for i, lines in worded.items():
        for k in range(len(lines)):
            for run in (tuple(lines[k : k + 1]), tuple(lines[k : k + 2])):
                first.setdefault(run, (i, k))
    for i, lines in worded.items():
        runs = []
        for k in range(len(lines)):
            if first[lines[k],] < (i, k):
                joined = runs and runs[-1][-1] == k - 1 and first[lines[k - 1], lines[k]] < (i, k - 1)
                runs[-1].append(k) if joined else runs.append([k])
        expected.append((i, len(lines), sum(len(r) for r in runs if sum(len(lines[k].split()) for k in r) >= 10)))
    assert rows_of(queries.repeated_line_runs(spark, tables), "doc_id", "n_lines", "n_removed") == matches(expected)


def test_archives_and_scores_cover_every_row(spark, tables):
    sizes = matches((i, len((t or "").encode()), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in ROWS)
    assert rows_of(queries.archived_pages(spark, tables), "page_id", "payload_bytes", "payload_digest") == sizes
    scores = queries.toxicity_scores(spark, tables).collect()
    assert len(scores) == len(ROWS) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scores)
    assert queries.near_duplicate_groups(spark, tables).count() == len(ROWS)


def test_similar_and_ranked_documents_and_filters(spark, tables):
    got = Counter((r.doc_id, r.n_shingles, r.component_id) for r in queries.similar_documents(spark, tables).collect())
    assert got == expected_components(ROWS)
    assert rows_of(queries.ranked_documents(spark, tables), "item_id", "rank", "doc_id", "score") == expected_ranking(ROWS, BENCHMARK)
    assert queries.filter_interactions(spark, tables).count() == 1200


def test_the_pipeline_keeps_clean_documents_and_ends_in_a_mix(spark, tables):
    mix = corpus_pipeline.run(spark, tables)
    assert mix.columns == ["doc_id", "text", "lang", "source", "n_chars", "taken"]
    rows = mix.collect()
    assert len({r.doc_id for r in rows}) == len(rows) and all(0 < r.taken <= 2 * len(r.text.split()) and r.n_chars == len(r.text) for r in rows)
    assert not {8, 9} & {r.doc_id for r in rows}  # they repeat the benchmark
