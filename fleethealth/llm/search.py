"""Ranking a corpus for a set of queries, exactly, without scoring most documents.

A document's score for a query is an inner product: the query has the weights of its terms, the
document the impact of each term in it. Both sides are scaled by the square root of the weight, which
leaves the product as it is and makes rare terms count in the lengths of the vectors. Documents are
ordered by length and searched in buckets of similar length:

1. By the Cauchy-Schwarz inequality no document of a bucket can score more than the query's length
   times the longest vector. If that is below what the query's tenth best document has, the bucket
   is passed over.
2. Inside a bucket, each document's coordinates at the query's heaviest terms bound its score more
   closely, as the rest of both vectors can at best point the same way.
3. What survives is scored in 64-bit integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fleethealth.llm.storage import written
from fleethealth.llm.text import folded_words, utf8

#: Terms whose coordinates bound a document's score before it is computed.
FOCUS = 4
#: The bounds are computed in doubles; this much slack keeps rounding from dropping a document.
_SLACK = 1 + 1e-9
_COUNTED = pa.struct([("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))])
_VECTORS = pa.schema([("doc_id", pa.int64()), ("length", pa.float64()), ("terms", pa.list_(pa.int32())), ("impacts", pa.list_(pa.int64()))])
_BEST = pa.schema([("item", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])
#: Stands for a null id, which comes after all others.
_NAMELESS = (1 << 63) - 1


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: ``n``, its terms with repeats, and how often each term of ``vocabulary`` stands in it."""

    @arrow_udf("struct<n:bigint, terms:array<int>, counts:array<bigint>>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = []
            for x in texts:
                words = folded_words(x.as_py())
                found = Counter(w for w in words if w in vocabulary)
                out.append({"n": len(words), "terms": [vocabulary[w] for w in found], "counts": list(found.values())})
            yield pa.array(out, _COUNTED)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), counted(utf8(docs["text"])).alias("c")).select("doc_id", "c.*")


def impact_vectors(counted: DataFrame, weights: np.ndarray, n_docs: int, n_terms: int) -> DataFrame:
    """Documents with the ``impacts`` of their ``terms`` and the ``length`` of the scaled vector.

    Long documents are damped: ``n_terms`` over ``n_docs`` is the mean number of terms. Documents
    without a term of the vocabulary go, as they can't score.
    """

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            terms, tf = (batch.column(c).flatten().to_numpy() for c in ("terms", "counts"))
            sizes = batch.column("terms").value_lengths().to_numpy()
            damping = 10 + 90 * batch.column("n").to_numpy() * n_docs // n_terms
            impacts = 1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(damping, sizes))
            starts = np.concatenate(([0], np.cumsum(sizes)))
            lengths = np.sqrt(np.add.reduceat(weights[terms] * impacts.astype(float) ** 2, starts[:-1]))
            offsets = pa.array(starts.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths), pa.ListArray.from_arrays(offsets, pa.array(terms)), pa.ListArray.from_arrays(offsets, pa.array(impacts))],
                schema=_VECTORS,
            )

    return counted.where(F.size("terms") > 0).mapInArrow(vectors, "doc_id long, length double, terms array<int>, impacts array<long>")


class Bucket:
    """Documents of similar length, with their impacts listed by term."""

    def __init__(self, batch: pa.RecordBatch, n_terms: int) -> None:
        self.ids = batch.column("doc_id").fill_null(_NAMELESS).to_numpy()
        self.lengths = batch.column("length").to_numpy()
        terms = batch.column("terms").flatten().to_numpy()
        by_term = np.argsort(terms, kind="stable")
        self.rows = np.repeat(np.arange(len(self.ids)), batch.column("terms").value_lengths().to_numpy())[by_term]
        self.impacts = batch.column("impacts").flatten().to_numpy()[by_term]
        self.starts = np.searchsorted(terms[by_term], np.arange(n_terms + 1)).tolist()

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that have a term, each once, and its impact in them."""
        span = slice(self.starts[term], self.starts[term + 1])
        return self.rows[span], self.impacts[span]

    def survivors(self, terms: list[int], weights: np.ndarray, least: int) -> np.ndarray:
        """Which documents may score ``least`` or more, judged by their coordinates at the first terms."""
        product, seen = np.zeros(len(self.ids)), np.zeros(len(self.ids))
        for t in terms[:FOCUS]:
            rows, impacts = self.postings(t)
            product[rows] += weights[t] * impacts
            seen[rows] += weights[t] * impacts.astype(float) ** 2
        # The slack also covers what summing squares in another order can change.
        rest = np.sqrt(np.maximum(self.lengths**2 * _SLACK - seen, 0)) * math.sqrt(weights[terms[FOCUS:]].sum())
        return (product + rest) * _SLACK >= least

    def scores(self, terms: list[int], weights: np.ndarray, among: np.ndarray) -> np.ndarray:
        """Exact scores of the documents ``among``, zero for all others."""
        total = np.zeros(len(self.ids), np.int64)
        for t in terms:
            rows, impacts = self.postings(t)
            wanted = among[rows]
            total[rows[wanted]] += weights[t] * impacts[wanted]
        return total


def best_in_partition(batches: Iterator[pa.RecordBatch], queries: list[list[int]], weights: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of a partition for each query. Batches come longest vectors first."""
    best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]
    reach = [math.sqrt(weights[terms].sum()) for terms in queries]
    for batch in batches:
        bucket = Bucket(batch, len(weights))
        longest = bucket.lengths.max(initial=0)
        for q, terms in enumerate(queries):
            scores, ids = best[q]
            least = int(scores[-1]) if len(scores) == k else 1
            if reach[q] * longest * _SLACK < least:
                continue
            among = bucket.survivors(terms, weights, least)
            if not among.any():
                continue
            found = bucket.scores(terms, weights, among)
            new = np.flatnonzero(found >= least)
            scores, ids = np.concatenate((scores, found[new])), np.concatenate((ids, bucket.ids[new]))
            top = np.lexsort((ids, -scores))[:k]
            best[q] = scores[top], ids[top]
    items = np.repeat(np.arange(len(queries), dtype=np.int32), [len(scores) for scores, _ in best])
    ids = np.concatenate([ids for _, ids in best])
    yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(ids, mask=ids == _NAMELESS), pa.array(np.concatenate([scores for scores, _ in best]))], schema=_BEST)


def _ranked_for(docs: DataFrame, items: list, k: int) -> DataFrame:
    """Rank the documents for one block of queries."""
    spark = docs.sparkSession
    words = [sorted(set(folded_words(bytes(item["data"])))) for item in items]
    vocabulary = {w: n for n, w in enumerate(sorted(set().union(*words)))}
    counted = written(count_terms(docs, vocabulary), "term_counts")
    corpus = counted.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * corpus["docs"] + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)
    queries = [sorted((vocabulary[w] for w in found), key=lambda t: -weights[t]) for found in words]

    vectors = impact_vectors(counted, weights, corpus["docs"], corpus["terms"] or 1)
    by_length = [F.col("length").desc(), F.col("doc_id")]
    buckets = vectors.repartitionByRange(*by_length).sortWithinPartitions(*by_length)
    best = buckets.mapInArrow(lambda batches: best_in_partition(batches, queries, weights, k), "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(n, item["item_id"]) for n, item in enumerate(items)], f"item int, item_id {items[0]['kind']}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, queries_per_block: int = 1000) -> DataFrame:
    """The ``k`` best documents for each query text, with ``rank`` from 1 and their exact integer ``score``.

    A term of weight ``floor(1000 ln((2N + 2) / (2 df + 1)))`` adds its weight times its impact, which
    grows with its count in the document and shrinks with the document's length over the mean. Only
    documents with a score above zero are listed; equal scores go by the smaller ``doc_id``, null last.

    ``queries`` has ``item_id`` and ``text``. Each of its rows is a query of its own, even if ids
    repeat. They are a stated set, worked off in blocks of ``queries_per_block``, which bounds what is
    sent to the workers. Of ``docs``, ``doc_id`` and ``text`` are read, the texts whole. Null texts
    have no terms. Rows that share an id are ranked each by itself. Without documents or queries the
    result is empty.
    """
    kind = queries.schema["item_id"].dataType.simpleString()
    rows = queries.select("item_id", utf8(F.col("text")).alias("data"), F.lit(kind).alias("kind")).toLocalIterator()
    found = [_ranked_for(docs, list(block), k) for block in batched(rows, queries_per_block)]
    if not found:
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)
