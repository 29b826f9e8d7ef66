"""Lenient casts: text that is not a plain number becomes null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def integer_or_null(text: Column) -> Column:
    """The integer value of ``text`` when it is an optional sign and ASCII digits.

    ``'1.0'``, ``'NA'``, ``' 1'`` and values outside the int range give null.
    """
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def decimal_or_null(text: Column) -> Column:
    """The double value of ``text`` when it is a plain decimal number (optional sign,
    digits, optional point and digits); anything else, such as ``'38,5'``, gives null."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
