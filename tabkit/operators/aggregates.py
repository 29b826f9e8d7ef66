"""Grouped counts, value counts across columns and means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_count(df: DataFrame, key: str, *, count_col: str = "count") -> DataFrame:
    """Rows per distinct value of ``key`` (null is a group of its own).

    Spark aggregates partially before the shuffle, so a hot key costs one row per
    partition on the wire, not one per input row."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))


def value_counts(
    df: DataFrame,
    columns,
    *,
    name_col: str = "column_name",
    value_col: str = "value",
    count_col: str = "rows",
) -> DataFrame:
    """Rows per (column, stored value) over several columns in one pass.

    The columns are unpivoted into (column, value) pairs and counted together, so the
    table is scanned and shuffled once however many columns there are."""
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast("string").alias(value_col)) for c in columns]))
    )
    return long.groupBy(name_col, value_col).agg(F.count(F.lit(1)).alias(count_col))


def row_count(df: DataFrame, alias: str = "rows") -> DataFrame:
    """One row: the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def distinct_values(df: DataFrame, column: str, *, ascending: bool = True) -> DataFrame:
    """The distinct values of ``column`` (null is one of them), sorted."""
    values = df.select(column).distinct()
    return values.orderBy(F.col(column).asc() if ascending else F.col(column).desc())


def mean(df: DataFrame, column: str, alias: str) -> DataFrame:
    """One row: the mean of ``column``; null when there are no rows."""
    return df.agg(F.avg(F.col(column)).cast("double").alias(alias))
