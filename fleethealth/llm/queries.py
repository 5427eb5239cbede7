"""Jobs over a corpus folder: each takes a Spark session and the folder and returns a DataFrame.

The folder holds the tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleethealth.llm import audit, decontamination, jaccard, licenses, lines, mixing, quality, repeats, search, secrets, simhash, toxicity, warc
from fleethealth.llm.storage import documents, new_folder, written


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by fingerprints of three-word shingles."""
    return simhash.near_duplicates(documents(spark, tables_dir))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the ids is held out of the training."""
    docs, labels = documents(spark, tables_dir), documents(spark, tables_dir, "labels")
    model = toxicity.train(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", toxicity.held_out(docs["doc_id"]).alias("held_out"), toxicity.toxicity(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    docs = documents(spark, tables_dir)
    found = docs.select("doc_id", licenses.licenses(docs["text"], licenses.build_index(docs)).alias("found"))
    return found.select(
        "doc_id", "found.n_words", "found.n_base", "found.first_word", "found.last_word",
        F.array_join("found.base_labels", ",").alias("base_labels"), F.array_join("found.labels", ",").alias("labels"), "found.score",
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts of the base kinds, a digest of their places, and all places."""
    found = secrets.find_secrets(documents(spark, tables_dir))
    base = F.filter("found", lambda s: s["order"] < len(secrets.BASE_RULES))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}") for r in secrets.BASE_RULES]
    return found.select("doc_id", *counts, _digest(secrets.span_list(base)).alias("base_sha256"), secrets.span_list(F.col("found")).alias("spans"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is worth keeping."""
    docs = documents(spark, tables_dir)
    return quality.judge(docs, quality.train(docs, documents(spark, tables_dir, "labels")))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    docs = documents(spark, tables_dir)
    found = docs.select("doc_id", decontamination.benchmark_hits(docs["text"], documents(spark, tables_dir, "benchmark")).alias("found"))
    ids = F.array_join(F.array_sort(F.col("found.items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        _digest(ids).alias("items_sha256"), decontamination.is_contaminated(F.col("found")).alias("contaminated"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    sized = written(mixing.sized_documents(documents(spark, tables_dir)), "mix_sizes")
    return mixing.mix(sized, mixing.source_cuts(sized)).select("doc_id", "size", "source_size", "target", "taken")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 20-word windows that start earlier in the corpus."""
    stripped = repeats.remove_repeats(documents(spark, tables_dir))
    return stripped.select("doc_id", "n_words", "n_removed", _digest(F.col("kept")).alias("kept_sha256"))


def repeated_line_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that stand earlier in the corpus."""
    return lines.clean_lines(documents(spark, tables_dir)).select("document.doc_id", "cleaned.*")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list the captures by URL and time."""
    path = new_folder(spark, "archives")
    warc.write_archives(documents(spark, tables_dir, "pages"), path)
    return warc.capture_history(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "archive", "offset"
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five text filters removes at every step of every order, by language."""
    return audit.audit_filters(documents(spark, tables_dir), documents(spark, tables_dir, "labels"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document by links of 80 per cent common five-word shingles."""
    return jaccard.similar_documents(documents(spark, tables_dir))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return search.rank_documents(documents(spark, tables_dir), documents(spark, tables_dir, "benchmark"))
