"""Mixing the sources of a corpus to target weights, cut at each source's exact word budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleethealth.llm.storage import looked_up, written
from fleethealth.llm.text import PLAIN_WORD

#: Bits of a document's random key that name its range; sums over ranges come before sums over rows.
_RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Number of plain words, as a long; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(PLAIN_WORD)), F.lit(0)).cast("long")


def random_key(docs: DataFrame, seed: int = 0) -> Column:
    """A hash of a document's id and text that orders documents at random, the same way in every run."""
    return F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])


def source_targets(totals: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most_epochs: float = 2) -> DataFrame:
    """How many words to take from each source.

    ``totals`` has one row per ``source`` with its ``source_size`` in words. Sources in code-point
    order, null last, weigh as ``weights`` says, repeating. They divide ``share`` times all words by
    weight; no source gives more than ``most_epochs`` times its size, and what it can't give is
    divided among the others. Adds ``target``.

    The sources that reach their limit are those with the smallest limit for their weight. Going
    through them in that order, a source reaches it if its limit per weight is at most what is left
    for each unit of weight after all sources before it gave theirs.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    listed = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
    limited = listed.withColumn("limit", most_epochs * F.col("source_size"))
    tightest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = tightest.rowsBetween(Window.unboundedPreceding, -1)
    after = tightest.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levelled = limited.withColumn("level", level).withColumn("free", F.col("limit") / F.col("weight") > F.col("level"))
    common = F.max(F.when(F.col("free"), F.col("level"))).over(everything)
    return levelled.withColumn("target", F.when(F.col("free"), F.col("weight") * common).otherwise(F.col("limit")).cast("double")).select(
        "source", "source_size", "target"
    )


def source_cuts(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most_epochs: float = 2) -> DataFrame:
    """Where each source's budget runs out in the random order of its documents.

    ``sized`` has ``source``, ``size`` and ``key``. Words are summed over key ranges first; only
    the range in which a budget ends is then summed document by document, so no task sees a
    source whole. Returns, per source: ``epochs`` taken in full, and for the last one the ``cut_key``
    up to which documents are taken, with ``last_words`` from each of the documents that have it.
    """
    key_range = F.shiftright("key", 64 - _RANGE_BITS)
    ranges = written(sized.groupBy("source", key_range.alias("key_range")).agg(F.sum("size").alias("words")), "mix_ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    wanted = targets.withColumn("epochs", epochs).withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
    wanted = written(wanted, "mix_targets")

    upto = Window.partitionBy("source").orderBy("key_range")
    summed = ranges.withColumn("upto", F.sum("words").over(upto)).withColumnRenamed("source", "of")
    ending = (
        wanted.join(summed, F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("words") < F.col("rest")))
        .select("of", "key_range", (F.col("rest") - F.col("upto") + F.col("words")).alias("left"))
    )
    within = looked_up(
        sized.select("source", "key", "size"), written(ending, "mix_ending"), F.col("source").eqNullSafe(F.col("of")) & (key_range == F.col("key_range")), "inner"
    )
    keys = within.groupBy("of", "left", "key").agg(F.sum("size").alias("words"), F.count("*").alias("copies"))
    keys = keys.withColumn("upto", F.sum("words").over(Window.partitionBy("of").orderBy("key")))
    cuts = keys.where((F.col("upto") >= F.col("left")) & (F.col("upto") - F.col("words") < F.col("left"))).select(
        "of", F.col("key").alias("cut_key"), F.floor((F.col("left") - F.col("upto") + F.col("words")) / F.col("copies")).alias("last_words")
    )
    return written(wanted.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "rest"), "mix_cuts")


def mix(sized: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken``, the words the mix takes from each document.

    ``sized`` has ``source``, ``size`` and ``key`` beside any other columns. Every epoch but the
    last takes all documents; the last takes them in key order up to the source's exact budget,
    and part of the document in which it ends. Documents without words give none. Copies of one
    row share what is taken of them evenly.
    """
    cuts = cuts.withColumnRenamed("source", "of")
    last = F.when(F.col("key") < F.col("cut_key"), F.col("size")).when(F.col("key") == F.col("cut_key"), F.col("last_words")).otherwise(0)
    found = looked_up(sized, cuts, F.col("source").eqNullSafe(F.col("of")), "left")
    return found.withColumn("taken", (F.col("epochs") * F.col("size") + last).cast("long")).drop("of", "epochs", "cut_key", "last_words")


def sized_documents(docs: DataFrame) -> DataFrame:
    """Documents as the mix needs them: id, source, size in words and random key."""
    return docs.select("doc_id", "source", word_count(docs["text"]).alias("size"), random_key(docs).alias("key"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most_epochs: float = 2) -> DataFrame:
    """The documents that the mix takes, with ``taken`` words each; above a document's size it repeats.

    All columns are returned as they came, but for one already named ``taken``, which is replaced.
    Texts are measured whole, null ones as empty. An empty table gives an empty result.
    """
    cuts = source_cuts(written(sized_documents(docs), "mix_sizes"), weights, share, most_epochs)
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), "source", word_count(docs["text"]).alias("size"), random_key(docs).alias("key"))
    taken = mix(packed, cuts).where("taken > 0")
    return taken.select(*[F.col("document")[c].alias(c) for c in docs.columns if c != "taken"], "taken")
