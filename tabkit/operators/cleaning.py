"""Completeness, rows removed, table shape and missing-value profiles.

A row is complete when none of the checked columns is null (NaN in a floating
column also counts as missing).  Empty or blank strings are values, not gaps.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _missing(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_complete(df: DataFrame, columns=None) -> Column:
    """A predicate that is true when no checked column is missing."""
    columns = list(columns or df.columns)
    return reduce(and_, [~_missing(df, c) for c in columns])


def complete_rows(df: DataFrame, columns=None) -> DataFrame:
    """Keep rows with no missing value in ``columns`` (all columns by default)."""
    return df.dropna(how="any", subset=list(columns) if columns else None)


def rows_removed(df: DataFrame, keep: Column, *, loaded: str = "loaded_rows", removed: str = "removed_rows") -> DataFrame:
    """One row: rows loaded and rows a filter on ``keep`` removes, in one pass.

    A null ``keep`` counts as removed."""
    return df.agg(
        F.count(F.lit(1)).alias(loaded),
        (F.count(F.lit(1)) - F.count_if(F.coalesce(keep, F.lit(False)))).alias(removed),
    )


def table_shape(df: DataFrame, *, rows: str = "rows", columns: str = "columns") -> DataFrame:
    """One row: the number of rows and of columns of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(rows), F.lit(len(df.columns)).cast("int").alias(columns))


def missing_profile(
    df: DataFrame,
    columns=None,
    *,
    labels=None,
    name_col: str = "column_name",
    missing_col: str = "nulls",
    rows_col: str = "rows",
) -> DataFrame:
    """One row per column: position (from 1), its label, missing count and row count.

    All counts come from a single aggregation pass; the one-row result is then
    unpivoted, so the work does not grow with the number of columns beyond the
    aggregation itself.
    """
    columns = list(columns or df.columns)
    labels = list(labels or columns)
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(columns)],
    )
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(label).alias(name_col),
            F.col(f"_m{i}").alias(missing_col),
        )
        for i, label in enumerate(labels)
    ]
    return counts.select(F.inline(F.array(*entries)), F.col("_rows").alias(rows_col))
