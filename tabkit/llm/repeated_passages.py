"""Removal of passages that repeat across documents.

The search doubles the length that must repeat.  It begins with short windows: of those
inside each full window the one with the smallest hash stands for it, so equal full windows
have equal representatives and a few places of each text are enough.  Representatives found
in one document only are dropped; where others stand, windows of twice the length are
compared, and so on until the full length is reached or nothing repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .sieve import sieve
from .tables import written
from .words import GRAPHIC, Words, bounded, lists, mixed, split_words, windows


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from each place on."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values, np.r_[values[size:], np.full(min(size, len(values)), 2**64 - 1, np.uint64)][: len(values)])
        size *= 2
    shift = width - size
    return np.minimum(values, np.r_[values[shift:], np.full(min(shift, len(values)), 2**64 - 1, np.uint64)][: len(values)])


def window_lengths(window: int, shortest: int) -> list[int]:
    """The lengths to compare, each at most twice the one before; the last is ``window``."""
    lengths = [window]
    while len(lengths) < 2 or -(-lengths[0] // 2) >= shortest:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _representatives(words: Words, length: int, window: int) -> np.ndarray:
    """For each place: what stands for its full window among the windows of ``length``."""
    return _least(mixed(windows(words, length)[0]), window - length + 1)


def _kept(words: Words, i: int, removed: np.ndarray) -> str:
    """Hash of a text's remaining words, joined by one space."""
    lo, hi = words.bounds[i], words.bounds[i + 1]
    stay = np.flatnonzero(~removed[lo:hi]) + lo
    return hashlib.sha256(b" ".join([words.data[a:b].tobytes() for a, b in zip(words.starts[stay], words.ends[stay])])).hexdigest()


def _first_level(length: int, window: int):
    def scan(batches):
        for batch in bounded(batches):
            words = split_words(batch.column("text"), GRAPHIC)
            n = batch.num_rows
            _, whole = windows(words, window)
            text = np.repeat(np.arange(n), np.diff(words.bounds))[whole]
            short = _representatives(words, length, window)[whole]
            new = np.ones(len(short), bool)
            new[1:] = (short[1:] != short[:-1]) | (text[1:] != text[:-1])
            # what tells two texts apart: the sum of their words' hashes by place
            place = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], np.diff(words.bounds))
            at = words.bounds[:-1][np.diff(words.bounds) > 0]
            prints = np.zeros((2, n), np.uint64)
            for k in (0, 1):
                if len(at):
                    turned = mixed(words.hashes + mixed(place.astype(np.uint64) * np.uint64(2) + np.uint64(k)))
                    prints[k, np.diff(words.bounds) > 0] = np.add.reduceat(turned, at)
            none = np.zeros(len(words.hashes), bool)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(words.bounds)),
                    pa.array(prints[0].view(np.int64)),
                    pa.array(prints[1].view(np.int64)),
                    pa.array([_kept(words, i, none) for i in range(n)]),
                    lists(short[new].view(np.int64), np.searchsorted(text[new], np.arange(n + 1)), pa.int64()),
                ],
                names=["doc_id", "n_words", "print_a", "print_b", "kept_sha256", "keys"],
            )

    return scan


def _next_level(before: int, length: int, window: int):
    """Windows of ``length`` where the representatives of length ``before`` are among the
    text's ``keys``; those of full length with every place, shorter ones once per text."""

    def scan(batches):
        for batch in bounded(batches):
            words = split_words(batch.column("text"), GRAPHIC)
            full, whole = windows(words, window)
            short = _representatives(words, before, window)
            key = full if length == window else _representatives(words, length, window)
            for i in range(batch.num_rows):
                lo, hi = words.bounds[i], words.bounds[i + 1]
                again = batch.column("keys")[i].values.to_numpy().view(np.uint64)
                at = np.flatnonzero(whole[lo:hi] & np.isin(short[lo:hi], again))
                if length < window:
                    at = at[np.unique(key[lo + at], return_index=True)[1]]
                if len(at):
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(batch.column("doc_id")[i], len(at)), pa.array(key[lo + at].view(np.int64)), pa.array(at.astype(np.int32))],
                        names=["doc_id", "key", "start"],
                    )

    return scan


def _shared(rows: DataFrame, parts: int = 64) -> DataFrame:
    """The rows whose ``key`` stands in several documents, with the ``first`` of these.

    The rows of each key are dealt into parts by document, so that those of a very common
    one are neither counted nor joined in one task.
    """
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    ends = dealt.groupBy("key", "part").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    several = (
        ends.groupBy("key")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.collect_list("part").alias("parts"))
        .where("first < last")
        .select("key", "first", F.explode("parts").alias("part"))
    )
    return dealt.join(several, ["key", "part"]).drop("part")


def _remove(window: int):
    def scan(batches):
        for batch in bounded(batches):
            words = split_words(batch.column("text"), GRAPHIC)
            change = np.zeros(len(words.hashes) + 1, np.int32)
            for lo, starts in zip(words.bounds[:-1], batch.column("starts")):
                at = np.unique(starts.values.to_numpy()) + lo
                change[at] += 1
                change[at + window] -= 1
            removed = np.cumsum(change[:-1]) > 0
            total = np.r_[0, np.cumsum(removed)][words.bounds]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(total)), pa.array([_kept(words, i, removed) for i in range(batch.num_rows)])],
                names=["doc_id", "n_removed", "left_sha256"],
            )

    return scan


def remove_repeated_passages(docs: DataFrame, window: int = 50, shortest: int = 12) -> DataFrame:
    """What is left of each document without passages that an earlier one has.

    ``docs`` has an integer ``doc_id``, which names one text, and ``text``; other columns
    are ignored.  A word is removed if it lies in ``window`` consecutive words that also
    stand in a document with a smaller id.  Repeats within one document stay.  The search
    begins with windows of ``shortest`` words or a few more, which doesn't change the result.

    Returns for every row ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``, the
    hash of the words left, joined by one space.  Null and empty texts have no words;
    rows without an id are neither searched nor changed.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lengths = window_lengths(window, shortest)
    schema = "doc_id long, n_words long, print_a long, print_b long, kept_sha256 string, keys array<long>"
    base = written(texts.mapInArrow(_first_level(lengths[0], window), schema), "passages")
    # of equal texts only the first is searched; the others go as a whole
    same = ["n_words", "print_a", "print_b"]
    long_enough = base.where((F.col("n_words") >= window) & F.col("doc_id").isNotNull())
    first = long_enough.groupBy(*same).agg(F.min(F.struct("doc_id", "keys")).alias("first")).select("first.*")
    found = written(first.select("doc_id", F.explode("keys").alias("key")), "windows")
    candidates = texts
    for before, length in zip(lengths, lengths[1:]):
        again = written(_shared(found).groupBy("doc_id").agg(F.collect_list("key").alias("keys")), "repeated")
        # only texts that may hold a repeated window are moved
        suspect = candidates.where(sieve(again.select("doc_id"))(F.col("doc_id"))).select("doc_id", "text")
        candidates = written(suspect.join(again, "doc_id"), "candidates")
        found = written(candidates.mapInArrow(_next_level(before, length, window), "doc_id long, key long, start int"), "windows")
        if found.isEmpty():
            break
    covered = _shared(found).where("doc_id > first").groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
    cut = candidates.select("doc_id", "text").join(covered, "doc_id").mapInArrow(_remove(window), "doc_id long, n_removed long, left_sha256 string")
    firsts = long_enough.groupBy(*same).agg(F.min("doc_id").alias("first")).select(F.col("first"), *(F.col(c).alias(f"_{c}") for c in same))
    copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    return (
        base.drop("keys")
        .join(firsts, [F.col(c) == F.col(f"_{c}") for c in same], "left")
        .join(cut.dropDuplicates(["doc_id"]), "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0).cast("long"))).alias("n_removed"),
            F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("left_sha256", "kept_sha256")).alias("kept_sha256"),
        )
    )


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages of fifty words that an earlier one has."""
    return remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
