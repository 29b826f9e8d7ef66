"""The input tables, one Parquet file (or folder) per table under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCREENING = "screening_responses"
RECORD_LINES = "record_lines"
TEXT_LINES = "text_lines"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
