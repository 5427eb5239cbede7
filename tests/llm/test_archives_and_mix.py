"""Exact round trips through web archives, and word budgets of source mixes."""

import gzip
import hashlib
import random
from collections import defaultdict
from pathlib import Path

import pytest

from fleethealth.llm import mixing, warc

RNG = random.Random(5)


def test_pages_come_back_from_the_archives(spark, scratch):
    page, record = "<p>é</p>" * 40, "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 5
    rows = [(9, "http://b.example/x", page), (3, "http://a.example/", page), (4, None, page), (5, "http://a.example/?q=1\n", "tiny"), (6, "http://a.example/", "tiny"),
            (7, "http://[bad", None), (8, "http://c.example", ""), (10, "http://c.example", record), (None, "http://c.example", page), (3, "http://a.example/", page)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string").repartition(3)
    warc.write_archives(pages, f"{scratch}/archives", records_per_file=2)
    got = warc.capture_history(spark, f"{scratch}/archives", captures_per_range=3).collect()
    expected = [
        (str(i), len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(), "revisit" if h == page and i != 3 else "response", "3" if h == page and i != 3 else "None")
        for i, _, h in rows
    ]
    assert sorted((str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, str(r.refers_to)) for r in got) == sorted(expected)
    assert [(r.url_key, r.captured) for r in got] == sorted((r.url_key, r.captured) for r in got)


def test_capture_times_come_from_the_named_column_only(spark, scratch):
    rows = spark.sql("select id page_id, 'http://a.example' url, 'x' html, 'not a time' captured, if(id = 1, null, timestamp'2020-01-01') seen from range(3)")
    for name, column, years in (("by id", None, [2000, 2000, 2000]), ("by column", "seen", [2000, 2020, 2020])):
        warc.write_archives(rows, f"{scratch}/{name}", captured=column)
        assert sorted(r.captured.year for r in warc.capture_history(spark, f"{scratch}/{name}").collect()) == years


def test_records_are_read_from_their_offsets_and_broken_archives_are_refused(spark, scratch):
    pages = spark.sql("select id page_id, 'http://a.example' url, repeat('é\\r\\n', 60 * cast(id as int)) html from range(4)").coalesce(1)
    warc.write_archives(pages, f"{scratch}/archives")
    (path,) = Path(f"{scratch}/archives").glob("part-*")
    captures = list(warc.read_archive("x", path.read_bytes()))
    assert len(captures) == 4
    with path.open("rb") as archive:
        for c in reversed(captures):
            record, _ = warc.read_record(archive, c["offset"])
            assert f"<urn:page:{c['page_id']}>" in record.decode().split("\r\n")[2] and record.endswith("é\r\n".encode() * 60 * c["page_id"] + b"\r\n\r\n")
    whole = gzip.decompress(path.read_bytes())
    assert whole.count(b"WARC/1.1\r\n") == 4
    for broken in (path.read_bytes()[:-30], gzip.compress(whole[:-30])):
        with pytest.raises(ValueError):
            list(warc.read_archive("x", broken))
    assert list(warc.read_archive("x", b"")) == []


@pytest.mark.parametrize("k", [0, 1, 2, 3, 5, 8])
def test_loser_tree_merges_any_number_of_runs(k):
    capture = lambda: {"url_key": RNG.choice("abc"), "captured": RNG.randrange(9), "page_id": RNG.choice([None, 1, 2]), "archive": "x", "offset": RNG.randrange(99)}
    runs = [sorted((capture() for _ in range(RNG.randrange(7))), key=warc._sort_key) for _ in range(k)]
    assert list(map(warc._sort_key, warc.merge_runs(runs))) == sorted(warc._sort_key(c) for run in runs for c in run)


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Divide by weight, fix what is over its limit, and divide the rest again until nothing is."""
    left, fixed = share * sum(sizes.values()), {}
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % 3] for k, s in enumerate(order)}
    while True:
        free = [s for s in order if s not in fixed]
        part = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if part[s] > most * sizes[s]]
        if not over:
            return fixed | part
        for s in over:
            fixed[s] = most * sizes[s]
            left -= fixed[s]


def test_sources_give_their_exact_budgets(corpus):
    rows = [(k, " ".join(["w"] * RNG.randrange(0, 60)), RNG.choice(["a", "a", "a", "b", "é", "Z", None])) for k in range(300)]
    rows += [(900, None, "a"), (901, "", "only empty"), (902, "w " * 20_000, "b"), rows[0], rows[0]]
    docs = corpus(rows)
    sized = mixing.sized_documents(docs)
    mixed = mixing.mix(sized, mixing.source_cuts(sized)).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in mixed:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    expected = targets(sizes)
    for r in mixed:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
    assert len(mixed) == len(rows) and all(abs(taken[s] - expected[s]) <= 3 for s in sizes)
    assert sorted(mixed, key=str) == sorted(mixing.mix(sized, mixing.source_cuts(sized)).collect(), key=str)
    kept = mixing.mix_documents(docs)
    assert sorted(kept.columns) == sorted(docs.columns) and kept.count() == sum(r.taken > 0 for r in mixed)


def test_an_empty_corpus_mixes_to_nothing(corpus):
    assert mixing.mix_documents(corpus([(1, "x")]).where("false")).count() == 0
