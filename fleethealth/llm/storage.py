"""Cutting lineage with tables in the shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleethealth import session


#: Rows that Python takes at once. Texts can be long, so a batch must hold far fewer than the default.
BATCH_ROWS = 1000
#: Array elements, of 8 bytes each, that a table sent to every executor may have.
BROADCAST_ENTRIES = 10_000_000


def prepare(spark: SparkSession) -> None:
    """Apply the session settings that the jobs rely on."""
    session.configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    # Executors hold texts as well, so less memory goes to tables that joins keep in full.
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "4MB")
    # Small tables between rounds become a few files of the advised size, not one for every core.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")


def new_folder(spark: SparkSession, name: str) -> str:
    """A new path under the shared work folder."""
    return f"{session.work_root(spark)}/llm/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table under the shared work folder and read it back."""
    prepare(df.sparkSession)
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """A stored table of the corpus."""
    prepare(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def looked_up(df: DataFrame, table: DataFrame, on: Column, how: str, broadcast_rows: int = 500_000, entries: Column | None = None) -> DataFrame:
    """Join ``df`` with a written table, which is sent to every executor only if its size allows it.

    Where rows hold arrays, ``entries`` counts a row's elements, and all rows together may have
    ``BROADCAST_ENTRIES``. A larger table is joined by shuffling both sides, where adaptive execution
    splits hot keys.
    """
    small = table.limit(broadcast_rows + 1).count() <= broadcast_rows
    if small and entries is not None:
        small = (table.agg(F.sum(entries)).first()[0] or 0) <= BROADCAST_ENTRIES
    return df.join(F.broadcast(table) if small else table, on, how)


def identified(docs: DataFrame) -> DataFrame:
    """Documents with ``id``, which orders the documents, and ``copy``, which tells apart rows that share one.

    Null ids come after all others. ``copy`` is a hash of the text where ids repeat, else zero. The
    columns ``doc_id`` and ``text`` are kept, null texts as empty ones, and ``document`` has the whole
    row as it came.
    """
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    repeated = docs.groupBy(ids.alias("id")).count().where("count > 1").limit(1).count() > 0
    return docs.select(
        "doc_id", ids.alias("id"), (F.xxhash64("text") if repeated else F.lit(0)).alias("copy"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.struct(*docs.columns).alias("document"),
    )


def distinct_documents(rows: DataFrame) -> DataFrame:
    """Identified documents with rows alike in id and text reduced to one; texts are shuffled only if there are any."""
    alike = rows.groupBy("id", "copy").count().where("count > 1").limit(1).count() > 0
    return rows.dropDuplicates(["id", "copy"]) if alike else rows
