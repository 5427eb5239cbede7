"""From raw documents to a training mix: filter, clean, deduplicate, decontaminate and weigh sources.

Each stage takes the documents that the last one kept and returns documents with the same columns;
the last one adds ``taken``, how many words the mix takes of each. Between stages the documents are
written to the shared folder, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleethealth.llm import decontamination, lines, mixing, simhash, toxicity
from fleethealth.llm.storage import documents, written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    return toxicity.drop_toxic(docs, documents(spark, sf_dir, "labels"))


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that an earlier document has; a full copy keeps its row with an empty text."""
    cleaned = lines.remove_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.keep_first_of_groups(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark questions or answers."""
    return decontamination.drop_contaminated(docs, documents(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents up to each source's word budget."""
    return mixing.mix_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", delete_repeated_lines),
    ("near dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the training mix."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
