"""A sieve for rows by their id, to leave most rows of a large table out of a join.

It is a Bloom filter of a fixed size: every listed id passes, and so do a few others.  The
join that follows is exact, so those cost a little work and change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The sieve has two to this power bits: 2 MB.
BITS = 24
_PROBES = (0, BITS)


def _bit(place: Column) -> Column:
    """The number with the one bit that stands for a place within its word."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))


def sieve(ids: DataFrame) -> Callable[[Column], Column]:
    """A test of ids that holds for all in the only column of ``ids`` and for few others;
    it never holds for null.  What reaches the driver is no larger than the sieve."""
    digest = lambda key: F.xxhash64(key.cast("string"))
    key = F.col(ids.columns[0])
    places = [F.shiftrightunsigned(digest(key), probe).bitwiseAND((1 << BITS) - 1) for probe in _PROBES]
    found = (
        ids.where(key.isNotNull())
        .select(F.explode(F.array(*places)).alias("place"))
        .groupBy(F.shiftright("place", 6).alias("word"))
        .agg(F.bit_or(_bit(F.col("place"))).alias("bits"))
        .toArrow()
    )
    words = np.zeros(1 << BITS - 6, np.int64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy()
    # one row, which every task gets as a constant
    table = ids.sparkSession.createDataFrame(pa.table({"words": pa.array([words])})).scalar()

    def listed(column: Column) -> Column:
        places = [F.shiftrightunsigned(digest(column), probe).bitwiseAND((1 << BITS) - 1) for probe in _PROBES]
        found = [F.get(table, F.shiftright(p, 6).cast("int")).bitwiseAND(_bit(p)) != 0 for p in places]
        return column.isNotNull() & found[0] & found[1]

    return listed


def without(rows: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """The ``rows`` whose ``key`` isn't in the only column of ``dropped``; those with a null
    key stay.  Only rows that may be dropped are moved to find out."""
    suspect = sieve(dropped)(F.col(key))
    doubtful = rows.where(suspect).join(dropped.toDF(key), key, "left_anti").select(rows.columns)
    return rows.where(~suspect).unionAll(doubtful)
