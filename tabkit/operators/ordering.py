"""Top-k and previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabkit.storage import written


def top_k(df: DataFrame, k: int, order) -> DataFrame:
    """The first ``k`` rows in ``order`` (a list of columns or sort expressions).

    Sort plus limit plans as a per-partition top-k merged once, not a full sort.
    Give a unique tie-break column last to make the result deterministic."""
    return df.orderBy(*order).limit(k)


def ranked(df: DataFrame, k: int, order, rank_col: str = "rank") -> DataFrame:
    """Like :func:`top_k`, adding a 1-based rank column; the window runs over at most
    ``k`` rows."""
    head = top_k(df, k, order)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), "*")


def grouped_ranks(df: DataFrame, group: str, order, rank_col: str = "rank") -> DataFrame:
    """``df`` with each row's rank in its ``group``, from 1 on and without gaps.

    Rows are dealt out by ranges of group and order, so a very large group is ranked in
    several tasks: each ranks its own part, behind all rows in earlier parts.  ``order``
    must leave no ties."""
    ranges = df.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id())
    # written, so that the parts stay as they are whatever has to run again
    ranges = written(ranges, "ranges")
    sizes = ranges.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(group, "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    placed = ranges.withColumn("_rank", rank).withColumnsRenamed({group: "_group", "_part": "_in"})
    same = F.col("_group").eqNullSafe(F.col(group)) & (F.col("_in") == F.col("_part"))
    return placed.join(before, same).select(*df.columns, (F.col("_rank") + F.col("_before")).alias(rank_col))


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Some ``n`` rows of ``df`` (all if fewer), whichever come first."""
    return df.limit(n)


def sort_rows(df: DataFrame, *order: Column | str) -> DataFrame:
    """Rows sorted ascending by ``order``, nulls first."""
    return df.orderBy(*order)
