"""Ranks of all rows of a table by a distributed radix sort.

Keys are split into digits.  From the least digit to the greatest, every row moves to the
place that a stable counting sort gives it: behind all rows with smaller digits and those
with the same digit that stood before it.  Places are dealt out in blocks, so a task ranks
the rows of one block and digit only, however often a key repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import written

#: Most bits of one digit, and rows in a block of places.
BITS = 14
BLOCK = 1 << 20


def _digits(name: str, low: int, high: int) -> list:
    """The digits of a key between ``low`` and ``high``, the least first."""
    spread = high - low
    key = F.col(name) - low
    if spread >= 1 << 63:  # the difference wouldn't fit: turn the sign bit instead
        spread, key = (1 << 64) - 1, F.col(name).bitwiseXOR(F.lit(-(1 << 63)))
    passes = -(-spread.bit_length() // BITS)
    bits = -(-spread.bit_length() // passes) if passes else 0
    return [F.shiftrightunsigned(key, k * bits).bitwiseAND((1 << bits) - 1) for k in range(passes)]


def radix_ranks(rows: DataFrame, row: str, keys: list[str], name: str = "rank") -> DataFrame:
    """``row`` with its ``rank`` from 1 on, in ascending order of the ``keys``.

    ``row`` numbers the rows in any way; the ``keys`` are whole numbers without nulls,
    the most important first.  Rows with equal keys are ranked in the order of ``row``.
    """
    bounds = rows.agg(*(F.struct(F.min(k).cast("long"), F.max(k).cast("long")) for k in keys)).first()
    ranges = [tuple(b) for b in bounds]
    if ranges[0][0] is None:
        return rows.select(row, F.lit(0).cast("long").alias(name))
    by_row = Window.partitionBy("block", "digit").orderBy("place")
    # first blocks follow from the numbers, which may have gaps
    now = rows.select(row, *(F.col(k).cast("long").alias(k) for k in keys), F.col(row).cast("long").alias("place"))
    for key, (low, high) in reversed(list(zip(keys, ranges))):
        for digit in _digits(key, low, high):
            dealt = now.withColumns({"block": F.floor(F.col("place") / BLOCK), "digit": digit})
            counts = dealt.groupBy("digit", "block").agg(F.count("*").alias("n"))
            earlier = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
            # at most 2 ** BITS digits
            smaller = (
                counts.groupBy("digit")
                .agg(F.sum("n").alias("n"))
                .select("digit", F.sum("n").over(Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)).alias("smaller"))
            )
            offsets = counts.withColumn("before", F.sum("n").over(earlier)).join(F.broadcast(smaller), "digit")
            start = F.coalesce("smaller", F.lit(0)) + F.coalesce("before", F.lit(0))
            moved = (
                dealt.withColumn("nth", F.row_number().over(by_row) - 1)
                .join(offsets.select("digit", "block", start.alias("start")), ["block", "digit"])
                .select(row, *keys, (F.col("start") + F.col("nth")).alias("place"))
            )
            now = written(moved, "ranks")
    return now.select(row, (F.col("place") + 1).alias(name))
