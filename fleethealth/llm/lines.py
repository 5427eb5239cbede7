"""Deleting runs of lines that stand earlier in the corpus, with a suffix array over line numbers.

Every document is a sequence of lines, and every line starts a suffix of it. Prefix doubling ranks
the suffixes by their first line, then by their first 2, 4, 8, ... lines, each round sorting pairs of
ranks of the one before. Suffixes that share a rank at some length form an interval of the suffix
array whose longest common prefix has at least that many lines: a run of lines that repeats. Suffixes
that share a rank with no other leave the rounds, so these work on repeated text only and end after
as many rounds as the longest repeated run has binary digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from fleethealth.llm.storage import distinct_documents, identified, looked_up, written
from fleethealth.llm.text import PLAIN_WORD, plain_words, utf8

_CLEANED = pa.struct([("n_lines", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


def _ranked(places: DataFrame, by: list[str]) -> DataFrame:
    """Rank suffixes by the columns ``by``, dropping those that share their rank with no other.

    Ranks grow in sort order but aren't consecutive: rows are numbered within the ranges of a
    distributed sort, and the range number leads. ``later`` marks suffixes whose lines stand earlier
    in the corpus.
    """
    place = F.struct("id", "copy", "pos")
    shared = places.groupBy(*by).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    ranks = written(shared.orderBy(*by).select(*by, "first", F.monotonically_increasing_id().alias("new_rank")), "line_ranks")
    return written(places.join(ranks, by).select("id", "copy", "pos", F.col("new_rank").alias("rank"), (place > F.col("first")).alias("later")), "line_suffixes")


def repeated_lines(rows: DataFrame) -> DataFrame:
    """Where runs of lines start that stand earlier in the corpus, and how long they are.

    ``rows`` has ``id``, ``copy`` and ``text``; rows alike in ``id`` and ``copy`` count once. Lines
    without a word don't count. Returns ``id``,
    ``copy``, ``pos`` and ``lines``, the largest power of two by which the run at ``pos`` repeats; a
    longer run shows as several overlapping ones that cover it exactly.
    """
    worded = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(PLAIN_WORD))
    once = distinct_documents(rows.select("id", "copy", "text"))
    # Text is deleted on these hashes, so lines are told apart by two: one of 64 bits would mistake some among billions.
    hashes = F.transform(worded, lambda line: F.struct(F.xxhash64(line).alias("line"), F.xxhash64(F.lit(1), line).alias("check")))
    lines = once.select("id", "copy", F.posexplode(hashes).alias("pos", "hashes")).select("id", "copy", "pos", "hashes.*")
    suffixes, length, found = _ranked(lines, ["line", "check"]), 1, []
    while not suffixes.isEmpty():
        found.append(suffixes.where("later").select("id", "copy", "pos", F.lit(length).alias("lines")))
        following = suffixes.select("id", "copy", (F.col("pos") - length).alias("pos"), F.col("rank").alias("next_rank"))
        suffixes = _ranked(suffixes.join(following, ["id", "copy", "pos"]), ["rank", "next_rank"])
        length *= 2
    if not found:
        return suffixes.select("id", "copy", "pos", F.lit(0).alias("lines"))
    return reduce(DataFrame.unionByName, found).groupBy("id", "copy", "pos").agg(F.max("lines").alias("lines"))


def merged(runs: DataFrame) -> DataFrame:
    """A document's overlapping runs (``pos``, ``lines``) as one run each."""
    order = Window.partitionBy("id", "copy").orderBy("pos")
    reached = F.max(F.col("pos") + F.col("lines")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.withColumn("starts", F.coalesce(F.col("pos") >= reached, F.lit(True)).cast("int"))
    numbered = starts.withColumn("run", F.sum("starts").over(order))
    return numbered.groupBy("id", "copy", "run").agg(F.min("pos").alias("pos"), (F.max(F.col("pos") + F.col("lines")) - F.min("pos")).alias("lines"))


def delete_runs(data: bytes, runs: list[tuple[int, int]], min_words: int) -> dict:
    """Delete runs of lines, given by first line and length, where they have ``min_words`` words.

    Runs don't overlap. Lines without a word inside a deleted run go with it.
    """
    lines = data.split(b"\n")
    worded = [k for k, line in enumerate(lines) if line.strip()]
    gone: set[int] = set()
    removed = 0
    for first, n in runs:
        if sum(len(plain_words(lines[k])) for k in worded[first : first + n]) >= min_words:
            gone.update(range(worded[first], worded[first + n - 1] + 1))
            removed += n
    kept = b"\n".join(line for k, line in enumerate(lines) if k not in gone)
    return {"n_lines": len(worded), "n_removed": removed, "text": kept.decode("utf-8", "replace")}


def clean_lines(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """Find and delete later copies of repeated line runs in every document.

    The first copy, in the document with the smallest id or earliest in one document, stays. Runs
    with fewer than ``min_words`` words are left alone, since short lines repeat by chance. Returns
    for every row of ``docs`` the row itself as ``document`` and ``cleaned``, a struct of ``n_lines``
    (lines with a word), ``n_removed`` and the remaining ``text``. A document that is a copy as a whole
    is left with an empty text; null texts become empty. Null ids come last; rows alike in id and text
    count as one document. An empty table gives an empty result.
    """

    @arrow_udf(T.StructType([T.StructField("n_lines", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("text", T.StringType())]))
    def cleaned(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, runs in batches:
            yield pa.array(
                [delete_runs(x.as_py(), [(r["pos"], r["lines"]) for r in found.as_py() or ()], min_words) for x, found in zip(texts, runs, strict=True)], _CLEANED
            )

    rows = identified(docs)
    runs = merged(repeated_lines(rows)).groupBy("id", "copy").agg(F.collect_list(F.struct("pos", "lines")).alias("runs"))
    runs = written(runs.withColumnsRenamed({"id": "of", "copy": "of_copy"}), "line_runs")
    marked = looked_up(rows, runs, (F.col("id") == F.col("of")) & (F.col("copy") == F.col("of_copy")), "left", entries=F.size("runs"))
    return marked.select("document", cleaned(utf8(F.col("text")), "runs").alias("cleaned"))


def remove_repeated_lines(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """Documents without later copies of repeated line runs; all columns but ``text`` are returned as they came."""
    return clean_lines(docs, min_words).select(*[F.col("cleaned.text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])
