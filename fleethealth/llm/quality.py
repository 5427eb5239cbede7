"""Document quality: simple counts, and the likelihood ratio of a trusted corpus to the raw one."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from fleethealth.llm.storage import looked_up, written
from fleethealth.llm.text import plain_words, utf8

BUCKETS = 1 << 16
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_WINDOW = 3

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COUNTED = T.StructType([*[T.StructField(n, T.LongType()) for n in _COUNTS], T.StructField("score", T.DoubleType())])


def repeated_words(words: list[bytes]) -> int:
    """Words in three-word windows that the text has twice or more, first occurrences included."""
    n = len(words) - _WINDOW + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    # Pairs are numbered anew before the third word joins them, so no number can overflow.
    _, pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)
    _, which, times = np.unique(pairs[:n] * len(numbers) + ids[_WINDOW - 1 :], return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    inside = np.zeros(len(words), bool)
    for k in range(_WINDOW):
        inside[starts + k] = True
    return int(inside.sum())


def text_counts(data: bytes) -> dict[str, int]:
    raw = np.frombuffer(data, np.uint8)
    words = plain_words(data)
    lines = [line for line in data.split(b"\n") if line.strip()]
    characters = int(((raw & 0xC0) != 0x80).sum())
    spaces = len(raw) - sum(map(len, words))
    return {
        "n_words": len(words), "word_chars": characters - spaces, "n_symbols": int(_SYMBOL[raw].sum()),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": repeated_words(words),
    }


def ngram_buckets(data: bytes) -> np.ndarray:
    """The hash buckets of a text's byte trigrams; a shorter text has none."""
    raw = np.frombuffer(data, np.uint8).astype(np.uint32)
    code = (raw[:-2] << 16) | (raw[1:-1] << 8) | raw[2:] if len(raw) > 2 else raw[:0]
    return (code * np.uint32(2654435761)) >> np.uint32(16)


@dataclass(frozen=True)
class QualityModel:
    """Log-likelihood ratio of each bucket, trusted to raw, and the least mean ratio of a kept text."""

    ratio: np.ndarray
    threshold: float

    def score(self, data: bytes) -> float:
        buckets = ngram_buckets(data)
        return float(self.ratio[buckets].mean()) if len(buckets) else 0.0


def _bucket_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigrams per bucket in all texts and in trusted ones, summed over a task's documents."""
    totals = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for data, trusted in zip(batch.column("data"), batch.column("trusted").to_pylist(), strict=True):
            counts = np.bincount(ngram_buckets(data.as_py()), minlength=BUCKETS)
            totals[0] += counts
            if trusted:
                totals[1] += counts
    seen = np.flatnonzero(totals[0])
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[0][seen]), pa.array(totals[1][seen])], ["bucket", "raw", "trusted"])


def train(docs: DataFrame, labels: DataFrame, lenience: float = 0.005, slack: float = 0.5) -> QualityModel:
    """Learn what sets trusted documents, those labelled ``quality`` 1, apart from the whole corpus.

    Both multinomials are counted over all their documents. The threshold lies ``slack`` below the
    mean ratio that all but the share ``lenience`` of the trusted documents reach, so that ordinary
    texts of a rarer kind pass too. Without trusted documents every
    ratio is zero and every text passes.
    """
    trusted = written(labels.where("quality = 1 and doc_id is not null").select(F.col("doc_id").alias("of")).distinct(), "trusted")
    marked = looked_up(docs.select("doc_id", utf8(docs["text"]).alias("data")), trusted, F.col("doc_id") == F.col("of"), "left").select(
        "data", F.col("of").isNotNull().alias("trusted")
    )
    sums = marked.mapInArrow(_bucket_totals, "bucket long, raw long, trusted long").groupBy("bucket").agg(F.sum("raw"), F.sum("trusted"))
    totals = np.zeros((2, BUCKETS))
    for bucket, raw, own in sums.collect():
        totals[:, bucket] = raw, own
    if not totals[1].any():
        return QualityModel(np.zeros(BUCKETS), 0.0)
    smooth = totals + 1.0
    ratio = np.log(smooth[1] / smooth[1].sum()) - np.log(smooth[0] / smooth[0].sum())
    scores = marked.where("trusted").select(quality(F.col("data"), QualityModel(ratio, 0.0))["score"].alias("score"))
    low = scores.agg(F.percentile_approx("score", lenience, 100_000)).first()[0]
    return QualityModel(ratio, float(low) - slack)


def quality(data: Column, model: QualityModel) -> Column:
    """Counts over a text given as UTF-8 bytes, and its mean log-likelihood ratio as ``score``."""

    @arrow_udf(COUNTED)
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([*[(n, pa.int64()) for n in _COUNTS], ("score", pa.float64())])
        for texts in batches:
            yield pa.array([text_counts(x.as_py()) | {"score": model.score(x.as_py())} for x in texts], kind)

    return counted(data)


def judge(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Judge every document.

    Returns ``doc_id``, the counts, ``score``, ``base_failed`` (under 50 words, or over half of the
    words in repeated three-word windows) and ``kept`` (it didn't fail and its score reaches the
    model's threshold). Null texts have no words. Only ``doc_id`` and ``text`` are read, the texts whole.
    Every row is judged by itself, repeated ones alike. An empty table gives an empty result.
    """
    counted = docs.select("doc_id", quality(utf8(docs["text"]), model).alias("q")).select("doc_id", "q.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= model.threshold))
