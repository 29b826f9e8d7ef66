"""Reproducible keyed splits.

A row's side depends only on its key: the first 8 hex digits of the MD5 of
``'<seed>:<key>'``, read as an unsigned integer, modulo 100, give a bucket, and the
bucket decides the side.  Unlike ``randomSplit``, the result never depends on row
order or partitioning, and no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_bucket(key: Column, seed: int | str) -> Column:
    """Bucket 0..99 of ``key`` under ``seed``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def with_split(df: DataFrame, key: str, *, seed: int | str = 1234, train_percent: int = 70) -> DataFrame:
    """Append ``bucket`` and ``is_train`` (bucket below ``train_percent``)."""
    bucket = key_bucket(F.col(key), seed)
    return df.withColumn("bucket", bucket).withColumn("is_train", F.col("bucket") < train_percent)
