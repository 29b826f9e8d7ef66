"""Colic record preparation: parse raw lines, profile them and build labeled rows.

Records come from ``record_lines`` (one row per physical line) and are parsed as
:mod:`tabkit.sources.records` describes.  Labeled rows keep the outcomes 1 (lived)
and 2 (died), drop four fields, turn the rectal temperature into a number and the
outcome into an integer ``label``, and drop rows without a temperature; gaps in
the other fields keep the row (a missing category is a category of its own later).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit import storage
from tabkit.functions.casts import decimal_or_null, integer_or_null
from tabkit.functions.names import snake_names
from tabkit.functions.text import strip_one_cr
from tabkit.operators.aggregates import group_count
from tabkit.operators.cleaning import complete_rows, missing_profile
from tabkit.operators.ordering import preview
from tabkit.operators.profiling import schema_table
from tabkit.operators.selection import filter_in_values
from tabkit.operators.splits import with_split
from tabkit.sources.records import RECORD_FIELDS, parse_record_lines, rewrite_line_as_csv
from tabkit.sources.tables import RECORD_LINES, read_table

FIELD_COLUMNS = snake_names(RECORD_FIELDS)
OUTCOME = "outcome"
TEMPERATURE = "rectal_temperature"
KEPT_OUTCOMES = (1, 2)
DROPPED_FIELDS = ("hospital_number", "lesion_2", "lesion_3", "cp_data")
LABEL = "label"
PREPARED_COLUMNS = ["line_id"] + [c for c in FIELD_COLUMNS if c not in DROPPED_FIELDS and c != OUTCOME] + [LABEL]
SPLIT_SEED = 1234
TRAIN_PERCENT = 70


def outcome_code():
    """The outcome as an integer when its text is one, else null."""
    return integer_or_null(F.col(OUTCOME))


def outcome_kept():
    """True for records whose outcome is the integer 1 (lived) or 2 (died)."""
    return F.coalesce(outcome_code().isin(*KEPT_OUTCOMES), F.lit(False))


def labeled_columns() -> list:
    """The prepared columns of a parsed record: the kept fields as text, the
    temperature as a number and the outcome as the integer ``label``."""
    columns = []
    for c in PREPARED_COLUMNS:
        if c == TEMPERATURE:
            columns.append(decimal_or_null(F.col(c)).alias(c))
        elif c == LABEL:
            columns.append(outcome_code().alias(LABEL))
        else:
            columns.append(F.col(c))
    return columns


def labeled_rows(records: DataFrame, *, required=(TEMPERATURE,), keep=()) -> DataFrame:
    """Prepared rows from parsed records: the outcome filter, the four dropped fields,
    the temperature cast and the ``label``, then rows missing any ``required`` column
    removed.  Further columns named in ``keep`` stay."""
    kept = records.filter(outcome_kept())
    return complete_rows(kept.select(*labeled_columns(), *keep), list(required))


@dataclass
class Preparation:
    """Labeled rows with the diagnostics of their preparation, all lazy."""

    records: DataFrame
    preview: DataFrame
    outcome_values: DataFrame
    rows_removed: DataFrame
    prepared: DataFrame


def prepare(records: DataFrame) -> Preparation:
    """Labeled rows from parsed records, with the preparation's diagnostics."""
    prepared = labeled_rows(records)
    return Preparation(
        records=records,
        preview=preview(records, 10),
        outcome_values=group_count(records.select(OUTCOME), OUTCOME, count_col="records"),
        rows_removed=removal_counts(records),
        prepared=prepared,
    )


def write_diagnostics(records: DataFrame, folder: str) -> dict[str, str]:
    """Write what a preparation reports about its parsed records as tables under
    ``folder`` (a new folder), and return the path of each: ``schema``, a ten-row
    ``preview``, ``outcomes`` (records and prepared rows per outcome text) and
    ``rows_removed``.  The records are counted once; the totals come from ``outcomes``."""
    spark = records.sparkSession
    paths = {name: f"{folder}/{name}" for name in ("schema", "preview", "outcomes", "rows_removed")}
    schema_table(records).write.parquet(paths["schema"])
    preview(records, 10).write.parquet(paths["preview"])
    prepared = outcome_kept() & decimal_or_null(F.col(TEMPERATURE)).isNotNull()
    records.groupBy(OUTCOME).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(prepared).alias("prepared")
    ).write.parquet(paths["outcomes"])
    total = lambda column: F.coalesce(F.sum(column), F.lit(0).cast("long"))
    kept = total(F.when(outcome_kept(), F.col("records")))
    spark.read.parquet(paths["outcomes"]).agg(
        total("records").alias("records"),
        kept.alias("outcome_kept"),
        (total("records") - kept).alias("removed_by_outcome"),
        total("prepared").alias("prepared"),
        (kept - total("prepared")).alias("removed_by_gaps"),
    ).write.parquet(paths["rows_removed"])
    return paths


def removal_counts(records: DataFrame) -> DataFrame:
    """Records, those kept by the outcome filter and those left after the temperature
    check, with the rows each step removes, in one pass."""
    n = F.count(F.lit(1))
    kept = F.count_if(outcome_kept())
    prepared = F.count_if(outcome_kept() & decimal_or_null(F.col(TEMPERATURE)).isNotNull())
    return records.agg(
        n.alias("records"),
        kept.alias("outcome_kept"),
        (n - kept).alias("removed_by_outcome"),
        prepared.alias("prepared"),
        (kept - prepared).alias("removed_by_gaps"),
    )


# Why a raw line yields no labeled row, checked in this order.
DROP_EMPTY = "empty"
DROP_OUTCOME = "outcome"
DROP_TEMPERATURE = "temperature"


def with_drop_reason(lines: DataFrame, *, line_col: str = "line", keep=("line_id",)) -> DataFrame:
    """Every raw line parsed, with ``drop_reason``: why :func:`labeled_rows` drops it
    (empty line, outcome not 1 or 2, temperature not a number), null when kept."""
    records = parse_record_lines(lines, line_col=line_col, keep=(*keep, line_col), drop_empty=False)
    reason = (
        F.when(strip_one_cr(F.col(line_col)) == "", F.lit(DROP_EMPTY))
        .when(~outcome_kept(), F.lit(DROP_OUTCOME))
        .when(decimal_or_null(F.col(TEMPERATURE)).isNull(), F.lit(DROP_TEMPERATURE))
    )
    return records.withColumn("drop_reason", reason)


def load_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty record line parsed into its 28 fields, with its ``line_id``."""
    lines = read_table(spark, tables_dir, RECORD_LINES)
    return parse_record_lines(lines, keep=("line_id",))


def delimited_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty record line parsed into its 28 fields, with its ``line_id``."""
    return load_records(spark, tables_dir)


def outcome_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per distinct outcome text, null included: what the outcome filter will see."""
    return prepare(load_records(spark, tables_dir)).outcome_values


def outcome_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose outcome is 1 or 2, with the outcome text and its integer code."""
    records = load_records(spark, tables_dir)
    kept = filter_in_values(records, OUTCOME, KEPT_OUTCOMES)
    return kept.select("line_id", OUTCOME, outcome_code().alias("code"))


def temperature_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rectal temperature text of each record and its value when it is a plain decimal."""
    records = load_records(spark, tables_dir)
    return records.select(
        "line_id", F.col(TEMPERATURE).alias("raw"), decimal_or_null(F.col(TEMPERATURE)).alias("temperature")
    )


def prepared_rows_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each preparation step removes, from one pass over the records."""
    return removal_counts(load_records(spark, tables_dir))


def load_prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labeled colic rows, without reports on how they came about."""
    return labeled_rows(load_records(spark, tables_dir))


def prepare_labeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labeled colic rows the classifier trains and tests on.  What the preparation
    reports is written to a new folder of the session's shared folder."""
    records = load_records(spark, tables_dir)
    write_diagnostics(records, storage.fresh_folder(spark, "reports", "colic-preparation"))
    return labeled_rows(records)


def complete_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with no missing value in any of the 28 fields."""
    records = load_records(spark, tables_dir)
    return complete_rows(records, FIELD_COLUMNS)


def record_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per record field (named as the data set names it), one pass."""
    records = load_records(spark, tables_dir)
    return missing_profile(
        records, FIELD_COLUMNS, labels=RECORD_FIELDS, name_col="field", missing_col="missing", rows_col="records"
    )


def record_line_rewrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw line rewritten comma-separated: spaces to commas, then ``?`` to spaces."""
    lines = read_table(spark, tables_dir, RECORD_LINES)
    return lines.select("line_id", rewrite_line_as_csv(F.col("line")).alias("csv_line"))


def split_rows(prepared: DataFrame) -> DataFrame:
    """Prepared rows with ``bucket`` and ``is_train`` from the keyed split."""
    return with_split(prepared, "line_id", seed=SPLIT_SEED, train_percent=TRAIN_PERCENT)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed bucket and side (training or test) of every prepared row."""
    return split_rows(load_prepared(spark, tables_dir)).select("line_id", "bucket", "is_train")


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows per label with their share; the majority share is the accuracy a
    classifier must beat."""
    train = split_rows(load_prepared(spark, tables_dir)).filter("is_train")
    counts = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.select(F.sum("rows")).scalar()
    return counts.select(LABEL, "rows", (F.col("rows") / total).cast("double").alias("share"))


# Model features and the names the data set gives them.
FEATURE_FIELDS = {"surgery": "surgery?", "age": "Age", "abdomen": "abdomen"}


def outcome_by_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each category of the three model features among prepared rows: rows,
    how many lived (label 1) and died (label 2), and the share that died.  A missing
    value is the category ' ', as the model sees it.  One pass: the three features
    are unpivoted and counted together."""
    prepared = load_prepared(spark, tables_dir)
    long = prepared.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("feature"), F.coalesce(F.col(c), F.lit(" ")).alias("category"), F.col(LABEL).alias("label"))
                    for c, name in FEATURE_FIELDS.items()
                ]
            )
        )
    )
    counts = long.groupBy("feature", "category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).alias("lived"),
        F.count_if(F.col("label") == 2).alias("died"),
    )
    return counts.withColumn("died_share", (F.col("died") / F.col("rows")).cast("double"))
