"""Yes/no flags stored as text."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The survey stores "yes" as the exact text below; any other spelling is not set.
YES = "Si"


def flag_set(column: str, value: str = YES) -> Column:
    """True when the column holds exactly ``value``, false for other text, null for
    null.  Filters and ``count_if`` treat null as not set; a plain equality also
    reaches the Parquet scan as a pushed filter."""
    return F.col(column) == F.lit(value)


def any_flag_set(columns, value: str = YES) -> Column:
    """True when at least one of ``columns`` holds exactly ``value``."""
    return reduce(or_, [flag_set(c, value) for c in columns])


def all_equal(pairs: dict) -> Column:
    """True when every column equals its literal (null never matches)."""
    return reduce(and_, [F.col(c) == F.lit(v) for c, v in pairs.items()])
