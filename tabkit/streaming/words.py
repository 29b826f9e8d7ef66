"""Streaming word counts over arriving text lines (Parquet batches of ``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabkit.operators.words import word_counts
from tabkit.streaming.sinks import latest, start_update_log


def start_word_count(
    spark: SparkSession,
    source: str,
    schema,
    out: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Keep every token's count current.  The state holds one row per distinct token;
    each batch is aggregated partially before its shuffle, like the batch job."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.parquet(source).select("line")
    counts = word_counts(lines)
    return [start_update_log(counts, out, checkpoint, trigger=trigger)]


def current_word_counts(spark: SparkSession, out: str) -> DataFrame:
    """The newest count of every token published by the stream."""
    return latest(spark, out, ["word"])
