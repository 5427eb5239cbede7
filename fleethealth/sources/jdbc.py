"""Exchanging logs and summaries with a relational database over JDBC.

Reads are split into ``partitions`` parallel range queries on the numeric ``id`` key, bounded by
the table's own min and max id, so a large log is read by many tasks instead of one connection.
Summaries are written back with batched inserts; ``overwrite`` truncates instead of dropping so
the table keeps its indexes and grants. The JDBC driver jar must be on the Spark classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _options(url: str, properties: dict[str, str] | None) -> dict[str, str]:
    return {"url": url, **(properties or {})}


def id_bounds(spark: SparkSession, url: str, table: str, id_col: str = "id", properties: dict[str, str] | None = None) -> tuple[int, int]:
    """The smallest and largest id of ``table``, asked of the database itself."""
    query = f"(SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {table}) bounds"
    row = spark.read.format("jdbc").options(**_options(url, properties), dbtable=query).load().first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_by_id_ranges(spark: SparkSession, url: str, table: str, partitions: int = 64, id_col: str = "id",
                      properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` as ``partitions`` range queries over ``id_col``."""
    lo, hi = id_bounds(spark, url, table, id_col, properties)
    return (
        spark.read.format("jdbc")
        .options(**_options(url, properties))
        .option("dbtable", table)
        .option("partitionColumn", id_col)
        .option("lowerBound", lo)
        .option("upperBound", hi + 1)
        .option("numPartitions", max(1, partitions))
        .option("fetchsize", fetch_size)
        .load()
    )


def write_table(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict[str, str] | None = None,
                batch_size: int = 10_000, connections: int = 8) -> None:
    """Write ``df`` to ``table`` with at most ``connections`` concurrent writers."""
    out = df.coalesce(connections) if df.rdd.getNumPartitions() > connections else df
    (
        out.write.format("jdbc")
        .options(**_options(url, properties))
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("truncate", "true")
        .mode(mode)
        .save()
    )


def export_health(spark: SparkSession, url: str, summary: DataFrame, table: str = "machine_health_summary",
                  properties: dict[str, str] | None = None) -> None:
    """Replace the database's health summary with ``summary`` (one row per unit)."""
    write_table(summary.select(*[F.col(c) for c in summary.columns]), url, table, mode="overwrite", properties=properties)
