"""Headerless, space-separated colic records.

A record line holds 28 fields separated by single spaces; ``?`` marks a missing
value.  Parsing is exact: the line is split at every single space, field *k* goes
under the *k*-th name, fields after the last name are ignored, absent fields of
short lines are null, an empty field (from a double or leading space) or ``?`` is
null, and every other field keeps its text unchanged (``'NA'``, ``'1.0'``,
``'38,5'`` and tabs stay as written).  Columns are named in snake form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tabkit import storage
from tabkit.functions.names import snake_names
from tabkit.functions.text import strip_one_cr
from tabkit.sources.csv import read_csv, write_csv
from tabkit.sources.text import read_text_lines

# The 28 field names of a colic record, in file order, as the data set documents them.
RECORD_FIELDS = [
    "surgery?", "Age", "Hospital Number", "rectal temperature", "pulse",
    "respiratory rate", "temperature of extremities", "peripheral pulse",
    "mucous membranes", "capillary refill time", "pain", "peristalsis",
    "abdominal distension", "nasogastric tube", "nasogastric reflux",
    "nasogastric reflux PH", "rectal examination - feces", "abdomen",
    "packed cell volume", "total protein", "abdominocentesis appearance",
    "abdomcentesis total protein", "outcome", "surgical lesion?", "lesion_1",
    "lesion_2", "lesion_3", "cp_data",
]

MISSING = "?"
KINDS = ("data_file", "csv_file")


def _field(parts, position: int):
    """Field ``position`` (from 1) of a split line: null when absent, empty or ``?``."""
    value = F.try_element_at(parts, F.lit(position))
    return F.nullif(F.nullif(value, F.lit("")), F.lit(MISSING))


def parse_record_lines(
    lines: DataFrame,
    *,
    line_col: str = "line",
    names=RECORD_FIELDS,
    keep=("line_id",),
    drop_empty: bool = True,
) -> DataFrame:
    """Parse a DataFrame of raw record lines into one string column per field.

    ``keep`` lists columns of ``lines`` carried in front of the fields.  A line that
    is empty after removing one trailing CR gives no record, unless ``drop_empty``
    is false, in which case it gives a record with every field null.
    """
    columns = snake_names(names)
    text = strip_one_cr(F.col(line_col))
    split = lines.select(*keep, text.alias("_text"))
    if drop_empty:
        split = split.filter(F.col("_text") != "")
    split = split.select(*keep, F.split(F.col("_text"), " ", -1).alias("_parts"))
    # The record comes out of a generator (one row per line): filters on its fields
    # are not pushed below it and so never repeat the split, which keeps the
    # generated code small enough to compile however many fields they test.
    record = F.struct(*[_field(F.col("_parts"), i + 1).alias(c) for i, c in enumerate(columns)])
    return split.select(*keep, F.explode(F.array(record)).alias("_record")).select(*keep, "_record.*")


def read_record_file(spark: SparkSession, path: str, names=RECORD_FIELDS) -> DataFrame:
    """Read headerless space-separated record files under ``names`` (snake form)."""
    lines = read_text_lines(spark, path)
    return parse_record_lines(lines, line_col="value", names=names, keep=())


def load_by_kind(spark: SparkSession, kind: str, path: str, names=RECORD_FIELDS, *, schema=None) -> DataFrame:
    """Load a record file by kind.

    ``'data_file'`` parses headerless space-separated records under ``names``;
    ``'csv_file'`` reads CSV with a header, inferring types unless ``schema`` is given.
    Any other kind is an error.
    """
    if kind == "data_file":
        return read_record_file(spark, path, names)
    if kind == "csv_file":
        return read_csv(spark, path, schema=schema)
    raise ValueError(f"unknown kind {kind!r}; expected one of {KINDS}")


def records_to_csv(records: DataFrame, target: str, names=RECORD_FIELDS) -> str:
    """Write parsed records as CSV under ``target`` and return the folder written.

    The header row holds ``names`` exactly as given (``'surgery?'``,
    ``'Hospital Number'``, ...), lines end in CR LF, and missing fields are empty
    cells.  Each call publishes a new version folder under ``target``, which replaces
    the earlier output for readers of :func:`read_records_csv`; nothing is deleted.
    """
    columns = snake_names(names)
    out = storage.new_version(target)
    named = records.select(*[F.col(c).alias(n) for c, n in zip(columns, names)])
    write_csv(named, out, line_sep="\r\n")
    return out


def read_records_csv(spark: SparkSession, folder: str, names=RECORD_FIELDS) -> DataFrame:
    """Read a CSV record folder back with its header, every column as text, under
    snake-form names."""
    schema = StructType([StructField(n, StringType()) for n in names])
    df = read_csv(spark, folder, schema=schema)
    return df.toDF(*snake_names(names))


def rewrite_line_as_csv(line) -> "F.Column":
    """Rewrite a raw record line as a comma-separated line: every space becomes a
    comma, then every ``?`` becomes a space.  The length never changes."""
    # Both replacements act on disjoint characters, so one translate does them in order.
    return F.translate(line, " ?", ", ")
