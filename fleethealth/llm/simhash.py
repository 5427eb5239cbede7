"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fleethealth.llm.components import component_roots
from fleethealth.llm.storage import written
from fleethealth.llm.text import plain_words, utf8

BITS = 64
#: Shingles whose bits are counted at once; bounds the memory a very long text takes.
_CHUNK = 1 << 16


def simhash(data: bytes, shingle_words: int, seed: int) -> int:
    """The 64-bit SimHash of a text: each bit is set if over half of the shingle hashes have it."""
    words = plain_words(data.lower())
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    n = len(words) - size + 1
    for at in range(0, n, _CHUNK):
        to = min(n, at + _CHUNK)
        spans = zip(starts[at:to].tolist(), ends[at + size - 1 : to + size - 1].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """SimHash of a text column as a signed 64-bit integer; zero for null and for texts without words."""

    @arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([simhash(x.as_py(), shingle_words, seed) for x in texts], pa.int64())

    return hashed(utf8(text))


def _block_keys(value: Column, max_distance: int) -> Column:
    """Keys of which two fingerprints within ``max_distance`` bits share at least one.

    The bits are cut into ``max_distance + 2`` blocks. Differing bits spoil at most
    ``max_distance`` of them, so two blocks agree; each pair of blocks makes one key.
    """
    cuts = np.linspace(0, BITS, max_distance + 3).astype(int).tolist()
    blocks = [
        F.shiftrightunsigned(value, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)) for lo, hi in zip(cuts, cuts[1:], strict=False)
    ]
    pairs = list(combinations(range(len(blocks)), 2))
    return F.array(*[F.struct(F.lit(k).alias("pair"), blocks[i].alias("x"), blocks[j].alias("y")) for k, (i, j) in enumerate(pairs)])


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def links_within(fingerprints: DataFrame, max_distance: int = 2, dense: int = 100) -> DataFrame:
    """Links that join all fingerprints within ``max_distance`` bits into the right components.

    ``fingerprints`` holds distinct values in column ``fp``. Blocks with up to ``dense`` members
    are joined with themselves and each pair is verified by its Hamming distance. The members of
    fuller blocks, such as families of thousands of near copies, are linked without forming
    pairs: each value is listed under everything within ``max_distance / 2`` bits of it. Two
    values share such a centre exactly when they are within ``max_distance`` bits, so a chain
    through the centre's members links them all, and no centre has more members than it has
    neighbours. Returns columns ``a`` and ``b``. The distance must be even.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    keyed = fingerprints.select("fp", F.explode(_block_keys(F.col("fp"), max_distance)).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    placed = written(keyed.join(shared, "key"), "blocks")

    sparse = placed.where(F.col("members") <= dense)
    other = sparse.select("key", F.col("fp").alias("b"))
    pairs = (
        sparse.select("key", F.col("fp").alias("a"))
        .join(other, "key")
        .where(F.col("a") < F.col("b"))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
        .select("a", "b")
    )

    masks = [_signed(sum(1 << i for i in on)) for k in range(max_distance // 2 + 1) for on in combinations(range(BITS), k)]
    crowded = placed.where(F.col("members") > dense).select("fp").distinct()
    stars = (
        crowded.select("fp", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
        .groupBy(F.col("fp").bitwiseXOR(F.col("mask")).alias("centre"))
        .agg(F.collect_list("fp").alias("near"))
        .where(F.size("near") > 1)
        .select(F.array_min("near").alias("a"), F.explode("near").alias("b"))
        .where("a <> b")
    )
    return pairs.unionByName(stars).distinct()


def _rooted(hashed: DataFrame, first: Column, max_distance: int) -> DataFrame:
    """Every fingerprint ``fp`` with its group's ``root`` and ``first``, an aggregate over its documents."""
    values = written(hashed.groupBy("fp").agg(first.alias("first")), "values")
    roots = component_roots(links_within(values.select("fp"), max_distance))
    return written(values.join(roots, values["fp"] == roots["node"], "left").select("fp", "first", F.coalesce("root", "fp").alias("root")), "rooted")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of few differing bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id in
    the document's group, for every row of ``docs``. Only ``doc_id`` and ``text`` are read. Null
    and empty texts have fingerprint zero and are linked like any other; texts with fewer words
    than a shingle count as one shingle. Rows that share an id stay separate rows. Null ids never
    name a group that has another id. An empty table gives an empty result.
    """
    hashed = written(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    rooted = _rooted(hashed, F.min("doc_id"), max_distance)
    # Fingerprints without links, the most by far, need no second look-up.
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("fp", "component_id")
    return hashed.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first_of_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    All columns are returned as they came. Null ids come last; of different texts that share the
    smallest id, the one with the smallest hash stays. Of rows alike in id and text, one stays.
    """
    text_hash = F.xxhash64(docs["text"])
    hashed = written(docs.select("doc_id", text_hash.alias("text_hash"), fingerprint(docs["text"], shingle_words).alias("fp")), "fingerprints")
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")
    firsts = _rooted(hashed, F.min(place), max_distance).groupBy("root").agg(F.min("first").alias("kept"))
    kept = firsts.select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash"))
    same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (text_hash == kept["kept_hash"])
    firsts = docs.join(kept, same, "left_semi")
    # Only rows alike in id and text can be left twice; texts are shuffled again only if there are any.
    alike = hashed.groupBy("doc_id", "text_hash").count().where("count > 1").limit(1).count() > 0
    return firsts.dropDuplicates(["doc_id", "text"]) if alike else firsts
