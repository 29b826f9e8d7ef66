"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

Each runs as a mergeable partial aggregate (HyperLogLog++ registers, quantile
summaries), so the data is scanned once and only small sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, *, rsd: float = 0.01, alias: str = "distinct_estimate"):
    """HyperLogLog++ estimate of distinct values; ``rsd`` is the relative standard
    deviation (0.01 keeps the error well inside 5%)."""
    return F.approx_count_distinct(F.col(column), rsd).cast("bigint").alias(alias)


def approx_quantiles(
    df: DataFrame,
    column: str,
    quantiles,
    *,
    accuracy: int = 10000,
    value_col: str = "value",
    quantile_col: str = "quantile",
) -> DataFrame:
    """One row per quantile: a stored value whose rank is within ``n / accuracy`` of
    ``q * n``; null values when there are no rows."""
    values = F.percentile_approx(F.col(column), list(quantiles), accuracy)
    entries = [
        F.struct(F.lit(float(q)).alias(quantile_col), F.element_at(F.col("_v"), i + 1).alias(value_col))
        for i, q in enumerate(quantiles)
    ]
    return df.agg(values.alias("_v")).select(F.inline(F.array(*entries)))


def heavy_hitters(df: DataFrame, column: str, *, share: float, tracked: int = 100_000, estimate_col: str = "estimate") -> DataFrame:
    """Values holding about ``share`` of all rows or more, with estimated counts.

    Each task keeps at most ``tracked`` values, and only these sketches are merged; an
    estimate is off by about ``3.5 / tracked`` of all rows at most."""
    found = df.agg(F.count(F.lit(1)).alias("_rows"), F.expr(f"approx_top_k(`{column}`, {round(2 / share)}, {tracked})").alias("_top"))
    return (
        found.select("_rows", F.inline("_top"))
        .filter(F.col("count") >= F.lit(share) * F.col("_rows"))
        .select(F.col("item").alias(column), F.col("count").cast("bigint").alias(estimate_col))
    )
