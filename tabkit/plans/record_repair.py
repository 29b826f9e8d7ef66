"""Colic records as a typed table that later analyses can trust.

Stray spaces, tabs and line-break remnants don't shift the fields, numbers are read with a
decimal point or comma, and a record that was sent again counts once.  Whatever can't be
used is kept in tables of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit import storage
from tabkit.functions.text import single_spaced, trimmed
from tabkit.plans.colic import FIELD_COLUMNS
from tabkit.sources.records import MISSING
from tabkit.sources.tables import RECORD_LINES, read_table

# A field that isn't a number: a sign, digits, and more digits after a point or comma.
NO_NUMBER = r"(?<![^ ])(?![+-]?[0-9]+([.,][0-9]+)?(?![^ ]))[^ ]+"
# Fields that aren't small whole-number codes.
FIELD_TYPES = {
    "hospital_number": "bigint",
    "rectal_temperature": "double",
    "pulse": "double",
    "respiratory_rate": "double",
    "nasogastric_reflux_ph": "double",
    "packed_cell_volume": "double",
    "total_protein": "double",
    "abdomcentesis_total_protein": "double",
}


def number_texts(fields: Column) -> Column:
    """The numbers of a line of ``fields`` parted by single spaces, with decimal points and
    without zeros that only follow them.  Any other field becomes the mark for missing ones.
    The whole line is rewritten at once, which takes a fraction of the time per field."""
    numbers = F.translate(F.regexp_replace(fields, NO_NUMBER, MISSING), ",", ".")
    return F.split(F.regexp_replace(numbers, r"\.0+(?![^ ])", ""), " ")


def number_value(text: Column, kind: str) -> Column:
    """The value of one of :func:`number_texts` in a column of type ``kind``, or null if it
    is missing or the column can't hold it."""
    text = F.nullif(text, F.lit(MISSING))
    if kind == "double":
        value = text.try_cast("double") + F.lit(0.0)  # no negative zero
        return F.when(F.abs(value) < float("inf"), value)
    return F.when(~text.contains("."), text.try_cast(kind))


def read_fields(lines: DataFrame) -> DataFrame:
    """Every non-blank ``line`` with its ``line_id``, ``fields`` (how many it has), the
    typed record columns, and in ``unreadable`` the ``column`` and ``value`` of each field
    that became null without being marked as missing.  Only lines with all fields are
    records; the others have nulls in the record columns."""
    spaced = lines.where(trimmed(F.col("line")) != "").select("line_id", "line", single_spaced(F.col("line")).alias("spaced"))
    split = spaced.select("line_id", "line", F.split("spaced", " ").alias("texts"), number_texts(F.col("spaced")).alias("numbers"))
    whole = F.size("texts") == len(FIELD_COLUMNS)
    numbers = split.withColumn("numbers", F.when(whole, F.col("numbers")))
    typed = numbers.select(
        "line_id",
        "line",
        "texts",
        *(number_value(F.col("numbers")[k], FIELD_TYPES.get(c, "int")).alias(c) for k, c in enumerate(FIELD_COLUMNS)),
    )
    lost = [
        F.when(F.col(c).isNull() & (F.col("texts")[k] != MISSING), F.struct(F.lit(c).alias("column"), F.col("texts")[k].alias("value")))
        for k, c in enumerate(FIELD_COLUMNS)
    ]
    return typed.select(
        "line_id",
        "line",
        F.size("texts").alias("fields"),
        *FIELD_COLUMNS,
        F.when(whole, F.array_compact(F.array(*lost))).alias("unreadable"),
    )


def write_repaired_records(lines: DataFrame, folder: str) -> dict[str, str]:
    """Write the repaired records and what couldn't be used as tables under ``folder`` (a
    new folder), and return the path of each.

    ``records`` has one row per distinct record: the lowest ``line_id``, the typed fields
    and ``copies``, how many lines hold it.  ``unusable`` has the non-blank lines with too
    few or too many fields, ``unreadable`` the ``line_id``, ``column`` and ``value`` of each
    field that isn't a number its column can hold.  The input is read once.
    """
    spark = lines.sparkSession
    paths = {name: f"{folder}/{name}" for name in ("lines", "records", "unusable", "unreadable")}
    read_fields(lines).write.parquet(paths["lines"])
    read = spark.read.parquet(paths["lines"])
    whole = F.col("fields") == len(FIELD_COLUMNS)
    read.where(~whole).select("line_id", "line", "fields").write.parquet(paths["unusable"])
    read.where(whole).select("line_id", F.inline("unreadable")).write.parquet(paths["unreadable"])
    (
        read.where(whole)
        .groupBy(*FIELD_COLUMNS)
        .agg(F.min("line_id").alias("line_id"), F.count(F.lit(1)).alias("copies"))
        .select("line_id", *FIELD_COLUMNS, "copies")
        .write.parquet(paths["records"])
    )
    return paths


def repaired_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The colic records, typed and one row each.  Lines and values that couldn't be used
    are in the tables beside the written records, in a new folder of the session's shared
    folder."""
    folder = storage.fresh_folder(spark, "tables", "repaired-records")
    return spark.read.parquet(write_repaired_records(read_table(spark, tables_dir, RECORD_LINES), folder)["records"])
