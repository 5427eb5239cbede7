"""How filters overlap: what each would remove at every place in every order of applying them.

Documents that fail the same filters behave alike in every order, so the corpus is first counted into
cells, one for each set of failed filters. Each cell then folds across the array of all orders, a
constant that every task has, and gives one struct for each step of each order. The structs of all
cells are added element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleethealth.llm.text import SPACE

#: Text filters by letter, in the order of their bits; E finds copies and is judged over the whole table.
FILTERS = "ABCDE"
COPY = FILTERS.index("E")
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> Column:
    """Which filters a text fails by itself, as bits: A too short, B repetitive, C upper case, D symbols."""
    words = F.array_remove(F.split(text, SPACE), "")
    capitals = F.char_length(text) - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    failed = (
        F.size(words) < 100,
        100 * F.size(F.array_distinct(words)).cast("long") < 80 * F.size(words).cast("long"),
        100 * capitals.cast("long") > 10 * F.char_length(text).cast("long"),
        text.rlike(r"[#$%&*|]"),
    )
    return sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(failed)), F.lit(0))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count documents by ``part`` (their language), ``failed`` (bits of failed filters), ``good`` and ``toxic``.

    A document fails the copy filter if one with a smaller id has the same text, whatever language
    either is said to have. Texts are reduced to what the filters say and a digest before anything is
    shuffled, and rows are counted by digest before the first id of each text is looked for, so a text
    with very many copies costs no more than any other.
    """
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    facts = docs.select(
        docs["doc_id"], F.coalesce(docs["lang"].cast("string"), F.lit("")).alias("part"),
        text_failures(text).alias("failed"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
    )
    marks = labels.groupBy(F.col("doc_id").alias("of")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = facts.join(marks, F.col("doc_id") == F.col("of"), "left").na.fill(False, ["good", "toxic"])

    kind = ["digest", "part", "failed", "good", "toxic"]
    rank = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id")
    rows = marked.groupBy("doc_id", *kind).agg(F.count("*").alias("rows"))
    texts = rows.groupBy(*kind).agg(F.sum("rows").alias("rows"), F.min(rank).alias("first"), F.min_by("rows", rank).alias("first_rows"))
    originals = F.when(F.col("first") == F.min("first").over(Window.partitionBy("digest")), F.col("first_rows")).otherwise(0)
    split = texts.withColumn("originals", originals).select(
        "part", "good", "toxic",
        F.explode(F.array(
            F.struct(F.col("failed"), F.col("originals").alias("rows")),
            F.struct(F.col("failed").bitwiseOR(F.lit(1 << COPY)).alias("failed"), (F.col("rows") - F.col("originals")).alias("rows")),
        )).alias("cell"),
    )
    return split.groupBy("part", "cell.failed", "good", "toxic").agg(F.sum("cell.rows").alias("rows"))


def _steps(order: Column, failed: Column, rows: Column, good: Column, toxic: Column) -> Column:
    """One struct of counts for each step of an order: what it does to ``rows`` documents alike."""

    def apply(state: Column, bit: Column) -> Column:
        fails = failed.bitwiseAND(bit) != 0
        removed = fails & ~state["gone"]
        counts = {
            "kept": ~fails & ~state["gone"], "removed": removed, "redundant": fails & state["gone"],
            "unique_fails": failed == bit, "good_lost": removed & good, "toxic_lost": removed & toxic,
        }
        step = F.struct(*[F.when(counts[c], rows).otherwise(F.lit(0).cast("long")).alias(c) for c in COUNTS])
        return F.struct((state["gone"] | fails).alias("gone"), F.concat(state["steps"], F.array(step)).alias("steps"))

    none = F.array().cast(f"array<struct<{', '.join(f'{c}: bigint' for c in COUNTS)}>>")
    return F.aggregate(order, F.struct(F.lit(False).alias("gone"), none.alias("steps")), apply, lambda state: state["steps"])


def interactions(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Replay every order of the filters over the cells of failed filters.

    ``cells`` has ``part``, ``failed`` (bits in the order of ``filters``), ``good``, ``toxic`` and
    ``rows``. Returns, for each part, order and step (from 1), how many documents that step's filter
    leaves (``kept``), removes, would have removed (``redundant``), and is alone in rejecting
    (``unique_fails``); how many good and toxic documents it removes; and ``shapley``, what it
    removes summed over all orders. A part has a row for every step of every order, zeros included.
    """
    orders = ["".join(o) for o in permutations(filters)]
    bits = F.array(*[F.lit([1 << filters.index(f) for f in o]) for o in orders])
    steps = F.flatten(F.transform(bits, lambda order: _steps(order, F.col("failed"), F.col("rows"), F.col("good"), F.col("toxic"))))
    added = cells.select("part", F.posexplode(steps).alias("at", "step")).groupBy("part", "at").agg(*[F.sum(f"step.{c}").alias(c) for c in COUNTS])
    named = added.select(
        "part", F.element_at(F.lit(orders), (F.floor(F.col("at") / len(filters)) + 1).cast("int")).alias("filter_order"),
        (F.col("at") % len(filters) + 1).alias("step"), *COUNTS,
    )
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    return named.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the five filters over a corpus, by language.

    Null texts count as empty; a null language is the part named by an empty string. Texts of any
    length are judged whole.
    Null ids come after all others. Rows alike in id and text are each counted, and none is a copy of
    the other. Documents without a label are neither good nor toxic; of several labels one is enough.
    Only ``doc_id``, ``text`` and ``lang`` are read. An empty table gives an empty result.
    """
    return interactions(failure_cells(docs, labels))
