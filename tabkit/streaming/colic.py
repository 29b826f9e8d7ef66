"""Streaming colic jobs over arriving record lines (Parquet batches of
``record_lines``): continuous preparation with a quarantine, and scoring with the
kept model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.plans.classify import score_with
from tabkit.plans.colic import PREPARED_COLUMNS, labeled_columns, labeled_rows, parse_record_lines, with_drop_reason
from tabkit.streaming.sinks import start_file_sink


def record_line_stream(spark: SparkSession, source: str, schema, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving record lines (Parquet files under ``source``) under the declared columns."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source).select(*[f.name for f in _fields(schema)])


def _fields(schema):
    from pyspark.sql.types import StructType

    return (schema if isinstance(schema, StructType) else StructType.fromDDL(schema)).fields


STATUS = "status"
PREPARED = "prepared"


def start_record_ingest(
    spark: SparkSession,
    source: str,
    schema,
    out: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Append every arriving line to ``out`` with its prepared columns, partitioned by
    ``status``: ``prepared`` for lines that give a labeled row, otherwise the reason
    they are dropped (``empty``, ``outcome`` or ``temperature``).  One query reads
    each file once; :func:`prepared_table` and :func:`quarantine_table` read the
    parts."""
    lines = record_line_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    parsed = with_drop_reason(lines)
    rows = parsed.select(
        "line", *labeled_columns(), F.coalesce(F.col("drop_reason"), F.lit(PREPARED)).alias(STATUS)
    )
    return [start_file_sink(rows, out, checkpoint, trigger=trigger, partition_by=[STATUS])]


def prepared_table(spark: SparkSession, out: str) -> DataFrame:
    """The labeled rows prepared so far, as ``prepare_labeled`` gives them."""
    return spark.read.parquet(out).filter(F.col(STATUS) == PREPARED).select(*PREPARED_COLUMNS)


def quarantine_table(spark: SparkSession, out: str) -> DataFrame:
    """The dropped lines so far: line id, raw line and the reason."""
    dropped = spark.read.parquet(out).filter(F.col(STATUS) != PREPARED)
    return dropped.select("line_id", "line", F.col(STATUS).alias("drop_reason"))


def start_record_scoring(
    spark: SparkSession,
    source: str,
    schema,
    model: PipelineModel,
    out: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Score arriving records with ``model`` (loaded once by the caller) and append
    line_id, p1 and the predicted outcome code to ``out``."""
    lines = record_line_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    scores = score_with(model, labeled_rows(parse_record_lines(lines, keep=("line_id",))))
    return [start_file_sink(scores, out, checkpoint, trigger=trigger)]
