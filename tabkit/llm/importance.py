"""Resampling of documents towards a target distribution.

Runs of one to three words are hashed into buckets.  How much commoner a bucket is in
the target texts than in all documents is its gain, and the gains of its runs add up to
a document's weight.  Adding Gumbel noise to the weights and taking the highest draws
documents without replacement, each as likely as its weight says.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .ranks import radix_ranks
from .tables import written
from .words import ALPHANUMERIC, bounded, split_words

BUCKETS = 10_000
LONGEST = 3
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def _zero_byte_table() -> np.ndarray:
    """What a CRC-32 becomes by a zero byte more, for each value of its lowest byte."""
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = (crc >> np.uint32(1)) ^ (crc & np.uint32(1)) * np.uint32(0xEDB88320)
    return crc


def _shift_tables() -> np.ndarray:
    """``[j, d, k]``: what byte ``k`` of a CRC-32 adds after ``d * 16**j`` more bytes."""
    zero = _zero_byte_table()
    tables = np.zeros((8, 16, 4, 256), np.uint32)
    for j in range(8):
        for k in range(4):
            tables[j, 0, k] = np.arange(256, dtype=np.uint32) << np.uint32(8 * k)
        for d in range(1, 16):
            last = tables[j, d - 1]
            if j == 0:
                tables[j, d] = zero[last & 255] ^ (last >> np.uint32(8))
            else:  # sixteen steps of the level below are fifteen and one
                tables[j, d] = _through(tables[j - 1, 1], _through(tables[j - 1, 15], last))
    return tables


def _through(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


_SHIFT = _shift_tables()


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings on end from that of each and the second one's length."""
    for j in range(8):
        rest = length >> 4 * j
        if not rest.any():
            break
        table = _SHIFT[j].reshape(-1)
        at = (rest & 15).astype(np.int64) << 10
        parts = (table[at + (k << 8) + (first >> np.uint32(8 * k) & np.uint32(255))] for k in range(4))
        first = next(parts) ^ next(parts) ^ next(parts) ^ next(parts)
    return first ^ second


def _buckets(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Bounds of each text's words, and for runs of one, two and three words the bucket
    of the run from each word on (-1 where it would leave the text)."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    data = _LOWER[words.data].tobytes()
    starts, ends = words.starts[first], words.ends[first]
    crcs = [zlib.crc32(data[i:j]) for i, j in zip(starts.tolist(), ends.tolist())]
    alone = np.array(crcs, np.uint32)
    space = np.full(len(alone), zlib.crc32(b" "), np.uint32)
    behind = joined_crc(space, alone, ends - starts)[which]
    length = (ends - starts + 1)[which]
    left = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(len(which))
    run, found = alone[which], []
    for n in range(1, LONGEST + 1):
        if n > 1:
            run = joined_crc(run[:-1], behind[n - 1 :], length[n - 1 :])
        bucket = np.full(len(which), -1, np.int64)
        bucket[: len(run)] = run % np.uint32(BUCKETS)
        bucket[left < n] = -1
        found.append(bucket)
    return words.bounds, found


def _count(batches):
    total = np.zeros(BUCKETS + 1, np.int64)
    for batch in bounded(batches):
        for bucket in _buckets(batch.column("text"))[1]:
            total += np.bincount(bucket + 1, minlength=BUCKETS + 1)
    some = np.flatnonzero(total[1:])
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[1:][some])], names=["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of words fall into each bucket, over all rows of ``text``."""
    counts = np.zeros(BUCKETS, np.int64)
    for r in texts.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much commoner each bucket is in the target than in
    the documents, in whole numbers; every bucket counts one more than it holds."""
    s_all, t_all = (float(c.sum() + BUCKETS) for c in (documents, target))
    pairs = zip(documents.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in pairs], np.int64)


def _weigh(gain: np.ndarray):
    padded = np.r_[gain, 0]  # runs that would leave the text are in bucket -1

    def weigh(batches):
        for batch in bounded(batches):
            bounds, buckets = _buckets(batch.column("text"))
            total = np.zeros(bounds[-1] + 1, np.int64)
            np.cumsum(sum(padded[b] for b in buckets), out=total[1:])
            n = np.diff(bounds)
            runs = sum(np.maximum(0, n - k) for k in range(LONGEST))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array(runs), pa.array(total[bounds[1:]] - total[bounds[:-1]])],
                names=["doc_id", "n_words", "n_features", "weight"],
            )

    return weigh


def gumbel_noise(seed: int, key: Column) -> Column:
    """A thousand times a Gumbel-distributed number that follows from ``seed`` and ``key``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw documents that read like the target texts.

    ``docs`` has an integer ``doc_id`` and ``text``, ``target`` has ``text``; other
    columns are ignored.  Of the documents with ``least_words`` words or more, ``percent``
    in a hundred are drawn: those with the highest scores, the smaller id first if scores
    are equal and rows without an id last.

    Returns per row ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and the
    ``rank`` of drawn ones, from 1 on.  Null and empty texts have no words and a weight
    of 0.  Repeated rows can each be drawn.  An empty target makes rare words count more.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    weighed = narrow.mapInArrow(_weigh(gain), "doc_id long, n_words long, n_features long, weight long")
    scored = weighed.withColumns(
        {"score": F.col("weight") + gumbel_noise(seed, F.col("doc_id")), "row": F.monotonically_increasing_id()}
    )
    scored = written(scored, "scores")
    able = scored.where(F.col("n_words") >= least_words)
    wanted = percent * able.count() // 100
    keyed = able.select("row", (-F.col("score")).alias("falling"), F.col("doc_id").isNull().cast("int").alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"))
    drawn = radix_ranks(keyed, "row", ["falling", "unnamed", "doc_id"]).where(F.col("rank") <= wanted)
    return scored.join(drawn, "row", "left").drop("row")


def document_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents drawn by their likeness to the benchmark's texts."""
    docs, target = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target).drop("n_words")
