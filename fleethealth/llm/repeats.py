"""Removing passages of a corpus that an earlier document already has, to the word.

A passage is judged by its windows of 20 consecutive words. Comparing all windows of all documents
would move several times the corpus, so the work is narrowed in two steps, neither of which can
miss a repetition:

1. Each window names one short phrase inside it, its minimizer: the phrase with the smallest hash.
   Equal windows name equal phrases, and neighbouring windows mostly name the same one, so a
   document yields about one phrase for every eight words. Phrases of a single document are dropped.
2. Only windows whose phrase recurs are compared, by a 64-bit hash of their words. The document with
   the smallest id keeps the window; all others lose its words.

Nothing is gathered by key: frequent windows are counted before they are shuffled, and the join that
hands the verdicts back splits hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from fleethealth.llm.storage import distinct_documents, identified, looked_up, written
from fleethealth.llm.text import plain_words, utf8

WINDOW = 20
PHRASE = 6
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WINDOWS = pa.struct([("hash", pa.int64()), ("start", pa.int32())])
_STRIPPED = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Hashes:
    """Hashes of a text's runs of words, any length, from one pass over the words."""

    def __init__(self, words: list[bytes]) -> None:
        digests = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(digests * _powers(_BASE, len(words)), dtype=np.uint64)))
        self.shift = _powers(_INVERSE, len(words))

    def runs(self, size: int) -> np.ndarray:
        """The hash of the ``size`` words that start at each word where so many are left."""
        n = len(self.sums) - size
        mixed = (self.sums[size:] - self.sums[:n]) * self.shift[:n]
        mixed ^= mixed >> np.uint64(32)
        return mixed * np.uint64(0xD6E8FEB86659FD93)


def named_phrases(hashes: Hashes) -> np.ndarray:
    """For each window, the hash of the phrase it names."""
    phrases = hashes.runs(PHRASE)
    return np.lib.stride_tricks.sliding_window_view(phrases, WINDOW - PHRASE + 1).min(axis=1)


def _lists(parts: list[np.ndarray], values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, parts)]).astype(np.int32), values)


@arrow_udf(T.ArrayType(T.LongType()))
def _phrases(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        parts = [np.empty(0, np.uint64)]
        for x in texts:
            words = plain_words(x.as_py())
            parts.append(np.unique(named_phrases(Hashes(words))) if len(words) >= WINDOW else parts[0])
        yield _lists(parts[1:], pa.array(np.concatenate(parts).view(np.int64)))


@arrow_udf(T.ArrayType(T.StructType([T.StructField("hash", T.LongType()), T.StructField("start", T.IntegerType())])))
def _windows(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The distinct windows whose phrase recurs, with their first start in the text."""
    for texts, recurring in batches:
        found, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for x, phrases in zip(texts, recurring, strict=True):
            hashes = Hashes(plain_words(x.as_py()))
            shared = np.flatnonzero(np.isin(named_phrases(hashes), phrases.values.to_numpy(zero_copy_only=False).view(np.uint64)))
            distinct, first = np.unique(hashes.runs(WINDOW)[shared], return_index=True)
            found.append(distinct)
            starts.append(shared[first])
        flat = pa.StructArray.from_arrays(
            [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(starts).astype(np.int32))], fields=list(_WINDOWS)
        )
        yield _lists(found[1:], flat)


def strip(data: bytes, runs: list[dict] | None) -> dict:
    """Remove the words of all windows that start in ``runs`` or that the text itself has before."""
    words = plain_words(data)
    if len(words) < WINDOW:
        return {"n_words": len(words), "n_removed": 0, "kept": b" ".join(words).decode("utf-8", "replace")}
    windows = Hashes(words).runs(WINDOW)
    again = np.ones(len(windows), bool)
    again[np.unique(windows, return_index=True)[1]] = False
    for run in runs or ():
        again[run["first"] : run["first"] + run["windows"]] = True
    starts = np.flatnonzero(again)
    depth = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + WINDOW, minlength=len(words) + 1)
    gone = np.cumsum(depth)[: len(words)] > 0
    kept = b" ".join(w for w, out in zip(words, gone.tolist(), strict=True) if not out) if gone.any() else b" ".join(words)
    return {"n_words": len(words), "n_removed": int(gone.sum()), "kept": kept.decode("utf-8", "replace")}


@arrow_udf(T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())]))
def _stripped(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, runs in batches:
        yield pa.array([strip(x.as_py(), r.as_py()) for x, r in zip(texts, runs, strict=True)], _STRIPPED)


def repeated_runs(rows: DataFrame) -> DataFrame:
    """Windows that an earlier document has, per row: ``runs`` of the first start and how many follow.

    ``rows`` has ``id``, which orders the documents, ``copy``, which tells apart rows that share an
    id, and ``data``. Rows alike in ``id`` and ``copy`` count once.
    """
    rows = distinct_documents(rows)
    phrases = rows.select("id", "copy", F.explode(_phrases("data")).alias("phrase"))
    counted = phrases.groupBy("phrase").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    recurring = phrases.join(counted.where("low < high").select("phrase"), "phrase")
    named = written(recurring.groupBy("id", "copy").agg(F.collect_list("phrase").alias("phrases")), "phrases")

    same = (F.col("id") == F.col("of")) & (F.col("copy") == F.col("of_copy"))
    named = named.withColumnsRenamed({"id": "of", "copy": "of_copy"})
    found = looked_up(rows, named, same, "inner", broadcast_rows=200_000, entries=F.size("phrases")).select("id", "copy", F.explode(_windows("data", "phrases")).alias("w"))
    windows = written(found.select("id", "copy", "w.hash", "w.start"), "windows")
    first = windows.groupBy("hash").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("hash", "low")
    later = windows.join(first, "hash").where(F.col("id") > F.col("low")).select("id", "copy", "start")

    # Starts that follow one another differ from their rank by the same number.
    rank = F.row_number().over(Window.partitionBy("id", "copy").orderBy("start"))
    runs = later.withColumn("run", F.col("start") - rank).groupBy("id", "copy", "run").agg(F.min("start").alias("first"), F.count("*").cast("int").alias("windows"))
    return written(runs.groupBy("id", "copy").agg(F.collect_list(F.struct("first", "windows")).alias("runs")), "runs")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every word of a 20-word window that starts earlier in the corpus.

    Earlier means in a document with a smaller id, or before in the same text. Windows are judged on
    the texts as they are, not on what is left of them. Returns ``doc_id``, ``n_words``, ``n_removed``
    and ``kept``, the remaining words joined by single spaces, for every row of ``docs``. Only
    ``doc_id`` and ``text`` are read. Null texts have no words; texts under 20 words keep all. Null
    ids come after all others; rows that share an id take nothing from each other.
    """
    rows = identified(docs).withColumn("data", utf8(F.col("text"))).drop("text", "document")
    runs = repeated_runs(rows.select("id", "copy", "data")).withColumnsRenamed({"id": "of", "copy": "of_copy"})
    marked = looked_up(rows, runs, (F.col("id") == F.col("of")) & (F.col("copy") == F.col("of_copy")), "left", entries=F.size("runs"))
    return marked.select("doc_id", _stripped("data", "runs").alias("s")).select("doc_id", "s.*")
