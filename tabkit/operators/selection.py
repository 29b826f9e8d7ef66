"""Projections, renames and equality filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabkit.functions.flags import YES, all_equal, any_flag_set, flag_set


def project(df: DataFrame, columns) -> DataFrame:
    """Keep and reorder the named columns."""
    return df.select(*[F.col(c) for c in columns])


def rename(df: DataFrame, mapping: dict, *, keep_first=()) -> DataFrame:
    """Select ``keep_first`` unchanged, then each ``mapping`` key renamed to its value."""
    return df.select(*[F.col(c) for c in keep_first], *[F.col(old).alias(new) for old, new in mapping.items()])


def filter_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows where ``column`` equals ``value`` exactly (case-sensitive; null never matches)."""
    return df.filter(F.col(column) == F.lit(value))


def filter_any_flag(df: DataFrame, columns, value: str = YES) -> DataFrame:
    """Rows where at least one of ``columns`` equals ``value``."""
    return df.filter(any_flag_set(columns, value))


def filter_all(df: DataFrame, pairs: dict) -> DataFrame:
    """Rows meeting every ``column == value`` equality."""
    return df.filter(all_equal(pairs))


def filter_in_values(df: DataFrame, column: str, values, *, as_integer: bool = True) -> DataFrame:
    """Rows whose column is one of ``values``.  With ``as_integer`` the text is read
    leniently as an integer first (optional sign and digits; anything else never
    matches), so a text column compares with numeric codes without raising."""
    from tabkit.functions.casts import integer_or_null

    value = integer_or_null(F.col(column)) if as_integer else F.col(column)
    return df.filter(value.isin(*values))


def flag(column: str, value: str = YES) -> Column:
    """True when ``column`` holds exactly ``value``."""
    return flag_set(column, value)
