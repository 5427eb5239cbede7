"""Headed CSV sources: run-to-failure histories and remaining-life truth files, one per dataset.

Files are read with a fixed schema (never inferred), tagged with their dataset taken from the
file path, and split into accepted rows and a quarantine of rows missing a key column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleethealth.sources.tables import clean_values
from fleethealth.schemas import CYCLE, DATASET, HISTORY_COLUMNS, HISTORY_SCHEMA, TRUTH_CSV_SCHEMA, UNIT

# By default the dataset is the file name without its extension.
FILE_STEM = r"([^/]+?)(?:\.[^./]*)?$"


@dataclass
class IngestResult:
    accepted: DataFrame
    quarantined: DataFrame
    tagged: DataFrame

    def report(self) -> DataFrame:
        """One row: rows read, written and quarantined, counted in a single pass."""
        return self.tagged.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col("_keys_ok")).alias("rows_written"),
            F.count_if(~F.col("_keys_ok")).alias("rows_quarantined"),
        )


def _unescaped(text: Column) -> Column:
    """Undo percent-escaping; unlike in form data, a plus sign stands for itself."""
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _read_csv(spark: SparkSession, paths: str | Sequence[str], schema, dataset_pattern: str) -> DataFrame:
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .option("nanValue", "NaN")
        .csv(paths)
    )
    # File paths are URLs; names of partition folders are escaped once more when they are written.
    name = _unescaped(F.regexp_extract(F.col("_metadata.file_path"), dataset_pattern, 1))
    if "=" in dataset_pattern:
        name = F.coalesce(_unescaped(name), name)
    return df.withColumn(DATASET, F.when(name == "", F.lit(None)).otherwise(name))


def read_history_csv(spark: SparkSession, paths: str | Sequence[str], dataset_pattern: str = FILE_STEM) -> IngestResult:
    """Typed history rows (NaN as NULL) and the rows lacking unit, cycle or dataset.

    Repeated lines and repeated cycles are kept as they are; nothing is merged.
    """
    df = clean_values(_read_csv(spark, paths, HISTORY_SCHEMA, dataset_pattern)).select(*HISTORY_COLUMNS)
    keys_ok = F.col(UNIT).isNotNull() & F.col(CYCLE).isNotNull() & F.col(DATASET).isNotNull()
    return IngestResult(df.filter(keys_ok), df.filter(~keys_ok), df.withColumn("_keys_ok", keys_ok))


def read_rul_truth(spark: SparkSession, paths: str | Sequence[str], dataset_pattern: str = FILE_STEM) -> DataFrame:
    """Truth rows (dataset, unit_number, rul) from one file per dataset."""
    df = _read_csv(spark, paths, TRUTH_CSV_SCHEMA, dataset_pattern)
    return df.select(DATASET, UNIT, F.col("rul").cast("int").alias("rul"))


def truth_violations(truth: DataFrame) -> DataFrame:
    """Truth rows that break the table's rules: a repeated (dataset, unit) key, or a NULL or negative rul."""
    dup = truth.groupBy(DATASET, UNIT).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    j = truth.join(dup, [DATASET, UNIT], "left")
    problem = (
        F.when(F.col("_n").isNotNull(), F.lit("duplicate_key"))
        .when(F.col("rul").isNull(), F.lit("null_rul"))
        .when(F.col("rul") < 0, F.lit("negative_rul"))
    )
    return j.select(DATASET, UNIT, "rul", problem.alias("problem")).filter(F.col("problem").isNotNull())


def write_csv_per_dataset(df: DataFrame, path: str) -> None:
    """Write one headed CSV folder per dataset (``dataset=<name>``), the layout the readers accept."""
    df.write.mode("errorifexists").option("header", True).partitionBy(DATASET).csv(path)
