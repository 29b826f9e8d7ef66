"""Table profiles that describe structure rather than values."""

from __future__ import annotations

from pyspark.sql import DataFrame


def schema_table(df: DataFrame) -> DataFrame:
    """One row per column of ``df``, in order: position (from 1), column name, type as
    a lower-case SQL type name and nullability.  Built from the schema alone (for an
    inferred CSV, inference has already read the files)."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), bool(f.nullable))
        for i, f in enumerate(df.schema.fields)
    ]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")
