"""Person-name normalization."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _nfc_udf():
    # Spark SQL has no Unicode normalization, so this one step runs in Python, on
    # Arrow batches.  Defined in a factory, the function travels to the executors
    # by value and needs no installed package there.
    def nfc(names: pd.Series) -> pd.Series:
        import unicodedata

        return names.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)

    return F.pandas_udf(nfc, StringType())


def composed(text: Column) -> Column:
    """The text in Unicode NFC, so that composed and decomposed accents are equal."""
    return _nfc_udf()(text)


def normalized_name(name: Column) -> Column:
    """A name as typed, made comparable: composed accents (NFC), runs of whitespace
    made one space, ends trimmed, lower case."""
    collapsed = F.regexp_replace(name, r"\s+", " ")
    return F.lower(F.trim(_nfc_udf()(collapsed)))
