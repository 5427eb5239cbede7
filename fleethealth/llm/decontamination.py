"""Finding benchmark questions and answers inside documents with one Aho-Corasick automaton."""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fleethealth.llm.text import folded, folded_words, utf8

FOUND = "struct<n_words:bigint, n_hit:bigint, items:array<bigint>, spans:array<struct<start:bigint, end:bigint>>>"
_FOUND_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.int64())),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ]
)


def benchmark_phrases(items: list[tuple[int, bytes]], window: int) -> dict[str, tuple[int, frozenset[int]]]:
    """Every run of ``window`` words of an item (a shorter item as a whole), with its length and items.

    Phrases are keyed by their words between single spaces, one character per UTF-8 byte.
    """
    phrases: dict[str, set[int]] = defaultdict(set)
    lengths: dict[str, int] = {}
    for item_id, data in items:
        words = folded_words(data)
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            phrase = f" {b' '.join(words[at : at + size]).decode('latin-1')} "
            phrases[phrase] |= {item_id} - {None}
            lengths[phrase] = size
    return {p: (lengths[p], frozenset(ids)) for p, ids in phrases.items()}


@functools.lru_cache(maxsize=2)
def _automaton(items: tuple[tuple[int, bytes], ...], window: int) -> ahocorasick.Automaton:
    """The automaton of a benchmark; one per Python worker, whatever number of tasks it runs."""
    machine = ahocorasick.Automaton()
    for phrase, found in benchmark_phrases(list(items), window).items():
        machine.add_word(phrase, found)
    if len(machine):
        machine.make_automaton()
    return machine


def scan(data: bytes, machine: ahocorasick.Automaton, before: dict | None = None) -> dict:
    """Words of a text that lie in benchmark phrases, and their character spans in the original.

    ``before`` is what an earlier automaton found in the same text; its findings are merged in.
    """
    normal = folded(data)
    words = normal.split()
    before = before or {"items": [], "spans": []}
    hits = list(machine.iter(f" {b' '.join(words).decode('latin-1')} ")) if words and len(machine) else []
    if not hits and not before["spans"]:
        return {"n_words": len(words), "n_hit": 0, "items": [], "spans": []}

    # Where each word stands in the original, in characters.
    raw = np.frombuffer(normal, np.uint8)
    inside = np.concatenate(([False], raw != 0x20, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    characters = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    starts, ends = characters[edges[::2]], characters[edges[1::2]]

    # A phrase ends at the space that follows its last word.
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    depth = np.zeros(len(words) + 1, np.int64)
    items = set(before["items"])
    for last, (end, (size, ids)) in zip(np.searchsorted(stops, [end for end, _ in hits]), hits, strict=True):
        depth[last - size + 1] += 1
        depth[last + 1] -= 1
        items |= ids
    for span in before["spans"]:
        depth[np.searchsorted(starts, span["start"])] += 1
        depth[np.searchsorted(ends, span["end"]) + 1] -= 1
    hit = np.cumsum(depth[:-1]) > 0
    turns = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
    spans = [{"start": int(starts[a]), "end": int(ends[b - 1])} for a, b in zip(turns[::2], turns[1::2], strict=True)]
    return {"n_words": len(words), "n_hit": int(hit.sum()), "items": sorted(items), "spans": spans}


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[tuple[tuple[int, bytes], ...]]:
    """The benchmark's items in blocks of about ``block_bytes`` of text."""
    block, size = [], 0
    for row in benchmark.select("item_id", utf8(F.col("text")).alias("data")).orderBy("item_id", "data").toLocalIterator():
        block.append((row["item_id"], bytes(row["data"])))
        size += len(block[-1][1])
        if size >= block_bytes:
            yield tuple(block)
            block, size = [], 0
    if block:
        yield tuple(block)


def benchmark_hits(text: Column, benchmark: DataFrame, window: int = 13, block_bytes: int = 1 << 20) -> Column:
    """What of ``benchmark`` stands in a text column, as a struct.

    ``n_words`` and ``n_hit`` count the text's folded words and those inside an occurrence of a
    benchmark phrase; ``items`` lists the ids of the items concerned; ``spans`` gives the merged
    occurrences as character offsets in the original text, end exclusive. Null texts and items
    have no words. Benchmarks are small, stated query sets: one automaton takes ``block_bytes`` of
    text, and a larger benchmark is scanned for in several blocks, each adding to the last one's
    findings, so no worker ever holds more than one block's automaton.
    """

    def scanner(items: tuple[tuple[int, bytes], ...]):
        @arrow_udf(FOUND)
        def scanned(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            machine = _automaton(items, window)
            for texts, before in batches:
                yield pa.array([scan(x.as_py(), machine, y.as_py()) for x, y in zip(texts, before, strict=True)], _FOUND_TYPE)

        return scanned

    found = F.lit(None).cast(FOUND)
    for items in list(_blocks(benchmark, block_bytes)) or [()]:
        found = scanner(items)(utf8(text), found)
    return found


def is_contaminated(found: Column) -> Column:
    """True if any word is hit and the hit words make up at least a twentieth of the text."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Keep the documents that don't repeat benchmark text; all columns are returned as they came.

    Texts are scanned whole, whatever their length. Repeated rows stay or go together; null and empty
    texts stay. An empty benchmark keeps everything, and an empty table gives an empty result.
    """
    return docs.where(~is_contaminated(benchmark_hits(docs["text"], benchmark, window)))
