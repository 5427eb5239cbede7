"""Groups of documents that share most of their word sequences, by an exact set-similarity join.

A document is the set of its five-word shingles, its tokens. Two sets alike enough share many tokens,
so they must meet among the first tokens of each, whatever order all sets are sorted in. Tokens that
stand in many documents come last in the order, and are indexed in another way than the rest:

* *Rare tokens* are indexed one by one, up to the length at which two similar sets must have met. A
  rare token has few documents, so its postings are compared directly.
* *Frequent tokens* would have long postings. Two sets whose first common token is frequent have only
  frequent tokens in common, and few others, so that in a somewhat longer prefix some two common tokens
  must follow one another in both. Hence pairs of neighbours are indexed there, as one key each.

Candidates are then verified: first by bitmaps, of about one bit a token, that bound from below how many
tokens two sets don't share, then on the sets themselves.

Families of thousands of near copies share keys all over. There, every key's documents are first
compared with one of them, and from then on only documents of different groups are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fleethealth.llm.components import component_roots
from fleethealth.llm.repeats import Hashes
from fleethealth.llm.storage import distinct_documents, identified, looked_up, written
from fleethealth.llm.text import plain_words, utf8

#: Tokens in fewer documents than this are always rare.
LEAST_FREQUENT = 64
#: The most tokens that are told apart as frequent: 8 MB sent to every executor.
MOST_FREQUENT = 1_000_000
#: Tokens that one task counts at once.
_RANGE_TOKENS = 1 << 21
_SKETCH_WORDS = 8
#: Keys before each frequent one by which two sets tell whether they have met already.
_EARLIER_KEYS = 8
_SIGNATURE = "struct<n:int, hash:bigint, bits:binary, sketch:array<bigint>, n_rare:int, rare:array<bigint>, pairs:array<bigint>>"
_SIGNATURE_TYPE = pa.struct(
    [("n", pa.int32()), ("hash", pa.int64()), ("bits", pa.binary()), ("sketch", pa.list_(pa.int64())), ("n_rare", pa.int32()), ("rare", pa.list_(pa.int64())), ("pairs", pa.list_(pa.int64()))]
)
SET = ["n", "hash"]


def tokens(data: bytes, shingle_words: int) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles; a shorter text is one shingle, one without words none."""
    words = plain_words(data.lower())
    if len(words) >= shingle_words:
        return np.unique(Hashes(words).runs(shingle_words))
    return np.array([xxhash.xxh64_intdigest(b" ".join(words))] if words else [], np.uint64)


def _counted_part(found: np.ndarray, ranges: int) -> np.ndarray:
    """The bits of tokens by which they are counted: 32 and those that name the range."""
    return found & np.uint64((ranges << 32) - 1)


def frequent_tokens(docs: DataFrame, shingle_words: int) -> tuple[np.ndarray, int]:
    """Tokens that stand in many documents, as far as they are told apart, and the number of ranges.

    All tokens of all documents are counted. They travel as packed arrays of 32 bits a token, one
    array for each batch of texts and range of hashes, and each range is counted by itself. ``docs``
    has ``data``. If more tokens are frequent than can be sent to every executor, the bar is raised.
    """
    # Words take three bytes or more on average, so this bounds the tokens of a range.
    size = docs.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    ranges = 1 << max(0, math.ceil(math.log2(max(1, size / 6 / _RANGE_TOKENS))))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.empty(0, np.uint64), *(tokens(x.as_py(), shingle_words) for x in batch.column("data"))])
            found = np.sort(_counted_part(found, ranges))
            cuts = np.searchsorted(found >> np.uint64(32), np.arange(ranges + 1, dtype=np.uint64))
            parts = [found[a:b].astype(np.uint32).tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
            yield pa.RecordBatch.from_pydict({"range": pa.array(range(ranges), pa.int32()), "tokens": pa.array(parts, pa.binary())})

    def counted(key: tuple, table: pa.Table) -> pa.Table:
        found = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table.column("tokens")])
        values, counts = np.unique(found, return_counts=True)
        often = counts >= LEAST_FREQUENT
        named = values[often].astype(np.int64) | (key[0].as_py() << 32)
        return pa.table({"token": pa.array(named, pa.int64()), "docs": pa.array(counts[often], pa.int64())})

    exchange = docs.select("data").mapInArrow(packed, "range int, tokens binary")
    often = written(exchange.groupBy("range").applyInArrow(counted, "token long, docs long"), "frequent_tokens")
    doublings = often.groupBy(F.floor(F.log2("docs")).alias("power")).count().orderBy(F.desc("power")).collect()
    bar, total = 1 << 62, 0
    for row in doublings:
        total += row["count"]
        if total > MOST_FREQUENT:
            break
        bar = 1 << row["power"]
    found = often.where(F.col("docs") >= bar).select("token").toArrow().column("token").to_numpy()
    return np.sort(found.astype(np.uint64)), ranges


def bitmap(found: np.ndarray) -> np.ndarray:
    """Bits that tell for each class of hashes whether a set has an odd number of tokens in it.

    Two sets' bitmaps differ in no more bits than the sets do in tokens. There are as many bits as
    tokens, rounded up to a power of two.
    """
    size = max(64 * _SKETCH_WORDS, 1 << max(0, len(found) - 1).bit_length())
    odd = np.bincount((found & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def folded_to(bits: np.ndarray, words: int) -> np.ndarray:
    """A bitmap as it would be with fewer bits."""
    return np.bitwise_xor.reduce(bits.reshape(-1, words), axis=0)


def signature(found: np.ndarray, frequent: np.ndarray, ranges: int, percent: int) -> dict:
    """What is indexed and compared of a token set.

    Rare tokens come first, then frequent ones, each by hash. Sets of ``n`` and ``m`` tokens alike by
    ``percent`` or more have at least ``percent`` per cent of ``n`` in common, so one common token is
    among the first ``first``. They differ in ``(100 - percent) * n / percent`` tokens at most. Each of
    these can part two neighbouring common tokens, so if two more are in common, two stay neighbours.
    """
    n = len(found)
    part = _counted_part(found, ranges)
    at = np.minimum(np.searchsorted(frequent, part), len(frequent) - 1)
    often = frequent[at] == part if len(frequent) else np.zeros(n, bool)
    rare, common = found[~often], found[often]
    alone = n - -(-percent * n // 100)
    first, reach = alone + 1, alone + (100 - percent) * n // percent + 2
    common = common[: max(0, reach - len(rare))] if len(rare) < first else common[:0]
    bits = bitmap(found)
    return {
        "n": n, "hash": xxhash.xxh64_intdigest(found.tobytes()) - (1 << 63), "bits": bits.tobytes(),
        "sketch": folded_to(bits, _SKETCH_WORDS).view(np.int64), "n_rare": len(rare),
        "rare": rare[:first].view(np.int64), "pairs": (common[:-1] * np.uint64(0x9E3779B97F4A7C15) + common[1:]).view(np.int64),
    }


def _differ(a: str, b: str, percent: int) -> Column:
    """How many tokens sets alike by ``percent`` can have that the other lacks, counted for both."""
    return F.expr(f"({100 - percent} * ({a}.n + {b}.n)) div {100 + percent}")


def _within(percent: int) -> Column:
    """Whether rows ``x`` and ``y`` may be alike by their sizes and by ``pos``, the tokens that only one of them has."""
    sizes = 100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")
    return sizes & (F.col("x.pos") + F.col("y.pos") <= _differ("x", "y", percent))


def _sketches_near(a: str, b: str, percent: int) -> Column:
    """Whether sketches allow two sets to be alike: a bit differs only where the sets do."""
    bits = [F.bit_count(F.get(f"{a}.sketch", F.lit(k)).bitwiseXOR(F.get(f"{b}.sketch", F.lit(k)))) for k in range(_SKETCH_WORDS)]
    return sum(bits[1:], bits[0]) <= _differ(a, b, percent)


def _pair(a: str, b: str) -> list[Column]:
    """Two sets as columns ``a`` and ``b``, the smaller first."""
    sets = [F.struct(*[F.col(f"{side}.{c}").alias(c) for c in SET]) for side in (a, b)]
    return [F.least(*sets).alias("a"), F.greatest(*sets).alias("b")]


class Similar:
    """The sets of a corpus, and which of them are alike by ``percent``."""

    def __init__(self, rows: DataFrame, shingle_words: int, percent: int) -> None:
        self.rows, self.shingle_words, self.percent = rows, shingle_words, percent
        frequent, ranges = frequent_tokens(rows, shingle_words)

        @arrow_udf(_SIGNATURE)
        def signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array([signature(tokens(x.as_py(), shingle_words), frequent, ranges, percent) for x in texts], _SIGNATURE_TYPE)

        self.documents = written(rows.select("doc_id", "id", "copy", signed("data").alias("s")).select("doc_id", "id", "copy", "s.*"), "signatures")
        place = F.struct("id", "copy")
        distinct = self.documents.where("n > 0").groupBy(*SET).agg(F.any_value("bits").alias("bits"), F.min(place).alias("place"), F.min("doc_id").alias("first"), F.count("*").alias("docs"))
        self.sets = written(distinct, "token_sets")

    def sharing_rare_tokens(self) -> DataFrame:
        """Pairs of sets that may be alike and share a rare token early on."""
        postings = self.documents.select(*SET, F.posexplode("rare").alias("pos", "key"))
        shared = postings.withColumn("members", F.count("*").over(Window.partitionBy("key"))).where("members > 1")
        shared = written(shared.drop("members"), "rare_tokens")
        met = F.col("x.key") == F.col("y.key")
        ordered = F.struct("x.n", "x.hash") < F.struct("y.n", "y.hash")
        return shared.alias("x").join(shared.alias("y"), met & ordered & _within(self.percent)).select(*_pair("x", "y")).distinct()

    def frequent_keys(self) -> DataFrame:
        """Sets listed under their pairs of frequent tokens, with the set that has the fewest rare ones as ``centre``."""
        listed = self.documents.where(F.size("pairs") > 0).select(*SET, "sketch", "n_rare", "pairs").dropDuplicates(SET)
        keys = listed.select(F.posexplode("pairs").alias("at", "key"), *SET, "sketch", F.col("n_rare").alias("pos"), "pairs")
        earlier = F.slice("pairs", F.greatest(F.col("at") - _EARLIER_KEYS, F.lit(0)) + 1, F.least("at", F.lit(_EARLIER_KEYS)))
        members = written(keys.select("key", *SET, "sketch", "pos", earlier.alias("earlier")), "frequent_keys")
        centres = members.groupBy("key").agg(F.min(F.struct("pos", *SET, "sketch")).alias("centre"), F.count("*").alias("members")).where("members > 1")
        return written(members.join(centres.drop("members"), "key"), "frequent_members")

    def near_centres(self, members: DataFrame) -> DataFrame:
        """Pairs of each key's centre and the other sets under the key."""
        sides = members.select(F.struct("pos", *SET, "sketch").alias("x"), F.col("centre").alias("y"))
        other = F.struct("x.n", "x.hash") != F.struct("y.n", "y.hash")
        return sides.where(other & _within(self.percent) & _sketches_near("x", "y", self.percent)).select(*_pair("x", "y")).distinct()

    def between_groups(self, members: DataFrame, roots: DataFrame) -> DataFrame:
        """Pairs of sets under one key that aren't known to belong to one group.

        In each key, the sets of all groups but the centre's are compared with everything else. Near copies
        share hundreds of keys, in the same order. They are paired only where none of the keys just before
        is shared too, which always holds for the first key that two sets have in common.
        """
        own = F.struct(*SET)
        named = looked_up(members, roots, own == F.col("node"), "left").select("key", *SET, "sketch", "pos", "earlier", F.coalesce("root", own).alias("group"))
        named = written(named, "frequent_groups")
        mixed = named.groupBy("key").agg(F.min_by("group", F.struct("pos", *SET)).alias("main"), F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
        sided = written(named.join(mixed.select("key", "main"), "key"), "mixed_keys")
        x, y = sided.where("group <> main").alias("x"), sided.alias("y")
        once = (F.col("y.group") == F.col("y.main")) | (F.struct("x.n", "x.hash") < F.struct("y.n", "y.hash"))
        apart = (F.col("x.key") == F.col("y.key")) & (F.col("x.group") != F.col("y.group")) & once
        first = ~F.arrays_overlap("x.earlier", "y.earlier")
        return x.join(y, apart & _within(self.percent) & _sketches_near("x", "y", self.percent) & first).select(*_pair("x", "y"))

    def verified(self, pairs: DataFrame) -> DataFrame:
        """The pairs whose sets are alike by ``percent``, counted token by token."""
        shingle_words = self.shingle_words

        @arrow_udf("long")
        def differing(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for left, right in batches:
                sides = ((np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)) for x, y in zip(left, right, strict=True))
                shorter = ((x, y, min(len(x), len(y))) for x, y in sides)
                yield pa.array([int(np.bitwise_count(folded_to(x, n) ^ folded_to(y, n)).sum()) for x, y, n in shorter], pa.int64())

        @arrow_udf("binary")
        def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array([tokens(x.as_py(), shingle_words).tobytes() for x in texts], pa.binary())

        @arrow_udf("long")
        def shared(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for left, right in batches:
                sides = ((np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)) for x, y in zip(left, right, strict=True))
                yield pa.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in sides], pa.int64())

        sets = self.sets.select(F.struct(*SET).alias("node"), "bits", "place")
        x, y = (sets.withColumnsRenamed({c: f"{s}_{c}" for c in sets.columns}) for s in "xy")
        known = pairs.join(x, F.col("a") == F.col("x_node")).join(y, F.col("b") == F.col("y_node"))
        near = known.where(differing("x_bits", "y_bits") <= _differ("a", "b", self.percent))
        near = written(near.select("a", "b", "x_place", "y_place"), "near_sets")

        wanted = near.select(F.col("x_place").alias("place")).union(near.select("y_place")).distinct()
        wanted = written(wanted.select(F.col("place.id").alias("of"), F.col("place.copy").alias("of_copy")), "wanted_sets")
        found = looked_up(self.rows, wanted, (F.col("id") == F.col("of")) & (F.col("copy") == F.col("of_copy")), "inner")
        full = written(distinct_documents(found).select(F.struct("id", "copy").alias("place"), packed("data").alias("tokens")), "full_sets")
        x, y = (full.withColumnsRenamed({"place": f"{s}_of", "tokens": f"{s}_tokens"}) for s in "xy")
        both = near.join(x, F.col("x_place") == F.col("x_of")).join(y, F.col("y_place") == F.col("y_of"))
        counted = both.select("a", "b", shared("x_tokens", "y_tokens").alias("shared"))
        union = F.col("a.n") + F.col("b.n") - F.col("shared")
        return written(counted.where(100 * F.col("shared") >= self.percent * union).select("a", "b"), "alike")

    def groups(self) -> DataFrame:
        """Map sets to the ``root`` of their group, for every set that has a link and isn't the root."""
        members = self.frequent_keys()
        links = self.verified(self.sharing_rare_tokens().union(self.near_centres(members)).distinct())
        roots = component_roots(links)
        more = self.verified(self.between_groups(members, roots).distinct())
        return roots if more.isEmpty() else component_roots(links.union(more))


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by steps of a Jaccard similarity of ``percent`` per cent or more.

    A document's set are its distinct runs of ``shingle_words`` words, A-Z in lower case; a shorter text
    is one such run. The join is exact: no link between different texts is lost, and none is made up,
    but for collisions of 64-bit hashes within two sets that are nearly alike already. Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the document's group, for every
    row of ``docs``. Only ``doc_id`` and ``text`` are read, the texts whole. Texts without words, null
    ones included, are linked with nothing. Rows that share an id stay separate rows. Null ids never
    name a group that has another id. An empty table gives an empty result. ``percent`` is 75 at least,
    since sets less alike may have no two common tokens next to each other.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must be from 75 to 100")
    similar = Similar(identified(docs).select("doc_id", "id", "copy", utf8(F.col("text")).alias("data")), shingle_words, percent)
    roots = similar.groups()
    sets = similar.sets.select(F.struct(*SET).alias("set"), "first", "docs")
    rooted = sets.join(roots, F.col("set") == F.col("node"), "left").withColumn("root", F.coalesce("root", "set"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"), F.sum("docs").alias("docs")).where("docs > 1")
    grouped = rooted.select("set", F.col("root").alias("of")).join(named, F.col("of") == F.col("root"))
    grouped = written(grouped.select("set", "component_id"), "similar_groups")
    found = looked_up(similar.documents, grouped, F.struct(*SET) == F.col("set"), "left")
    return found.select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
