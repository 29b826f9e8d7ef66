"""Benchmark decontamination: find passages of test items in documents.

A Wu-Manber search with words as its alphabet.  A shift table over blocks of two words
tells how far the search may skip ahead, buckets over the last words of each test
passage select the passages that can end at a position, and a word-by-word comparison
confirms each occurrence.  The search advances through many texts side by side.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import written
from .words import ALPHANUMERIC, Words, bounded, lists, mixed, split_words

_TABLE_BITS = 20
_SUFFIX = 6
_STRIDE = 512
_ODD = np.uint64(0xD6E8FEB86659FD93)


class PassageIndex:
    """Shift table and suffix buckets for distinct passages of ``length`` words."""

    def __init__(self, passages: np.ndarray, items: list[list[str]]):
        self.passages, self.items = passages, items
        self.length = passages.shape[1]
        self.block = min(2, self.length)
        self.shift = np.full(1 << _TABLE_BITS, self.length - self.block + 1, np.uint16)
        for end in range(self.block - 1, self.length):
            np.minimum.at(self.shift, self._block(passages, end), self.length - 1 - end)
        suffix = self._suffix(passages, self.length - 1)
        self.order = np.argsort(suffix, kind="stable")
        self.suffix = suffix[self.order]

    def _block(self, words: np.ndarray, end) -> np.ndarray:
        """Table slot of the block that ends at word ``end``."""
        total = words[..., end]
        if self.block == 2:
            total = total + words[..., end - 1] * _ODD
        return (mixed(total) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def _suffix(self, words: np.ndarray, end) -> np.ndarray:
        total = words[..., end].copy()
        for k in range(1, min(_SUFFIX, self.length)):
            total = total * _ODD + words[..., end - k]
        return mixed(total)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and passage number of every occurrence."""
        first, last = words.bounds[:-1] + self.length - 1, words.bounds[1:]
        counts = np.maximum(0, -((first - last) // _STRIDE))
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(first, counts) + nth * _STRIDE
        stop = np.minimum(at + _STRIDE, np.repeat(last, counts))
        ends = [np.zeros(0, np.int64)]
        while len(at):
            skip = self.shift[self._block(words.hashes, at)]
            ends.append(at[skip == 0])
            at = at + np.maximum(skip, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        end = np.concatenate(ends)
        if not len(end):
            return end, end
        suffix = self._suffix(words.hashes, end)
        low, high = (np.searchsorted(self.suffix, suffix, side) for side in ("left", "right"))
        many = high - low
        end, low = np.repeat(end, many), np.repeat(low, many)
        passage = self.order[low + np.arange(len(end)) - np.repeat(np.cumsum(many) - many, many)]
        same = np.ones(len(end), bool)
        for k in range(self.length):
            same &= words.hashes[end - k] == self.passages[passage, self.length - 1 - k]
        return end[same] - self.length + 1, passage[same]


def build_index(items: list[tuple[str, str]], window: int) -> list[PassageIndex]:
    """Indexes for the passages of the items: every ``window`` consecutive words, or all
    words of an item that has fewer."""
    words = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC, lower=True)
    found: dict[int, dict[bytes, set[str]]] = {}
    for (item, _), lo, hi in zip(items, words.bounds[:-1], words.bounds[1:]):
        size = min(window, hi - lo)
        for i in range(lo, hi - size + 1 if size else lo):
            found.setdefault(int(size), {}).setdefault(words.hashes[i : i + size].tobytes(), set()).add(item)
    return [
        PassageIndex(np.frombuffer(b"".join(group), np.uint64).reshape(-1, size), [sorted(x) for x in group.values()])
        for size, group in sorted(found.items())
    ]


def _search(index_of, id_type: pa.DataType | None = None):
    def search(batches):
        indexes = index_of.value
        for batch in bounded(batches):
            words = split_words(batch.column("text"), ALPHANUMERIC, lower=True)
            change = np.zeros(len(words.hashes) + 1, np.int64)
            items: list[set[str]] = [set() for _ in range(batch.num_rows)]
            for index in indexes:
                at, passage = index.find(words)
                np.add.at(change, at, 1)
                np.add.at(change, at + index.length, -1)
                doc = np.searchsorted(words.bounds, at, "right") - 1
                for pair in np.unique(doc * len(index.items) + passage):
                    items[pair // len(index.items)].update(index.items[pair % len(index.items)])
            hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
            # a span ends where the next hit word isn't its neighbour or is in another text
            doc = np.searchsorted(words.bounds, hit, "right") - 1
            new = np.ones(len(hit), bool)
            new[1:] = (np.diff(hit) > 1) | (np.diff(doc) > 0)
            begin = np.flatnonzero(new)
            begin_doc = doc[begin]
            offset = words.bounds[begin_doc]
            end = np.r_[begin[1:], len(hit)][: len(begin)] - 1
            bounds = np.searchsorted(begin_doc, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array(np.diff(words.bounds), pa.int64()),
                    lists(hit[begin] - offset, bounds, pa.int64()),
                    lists(hit[end] + 1 - offset, bounds, pa.int64()),
                    pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                ],
                names=["doc_id", "text_key", "n_words", "starts", "ends", "item_ids"],
            )

    return search


def find_test_passages(
    docs: DataFrame, items: DataFrame, window: int = 13, block_chars: int = 8_000_000
) -> DataFrame:
    """Where passages of test items occur in documents.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored.  Words are runs of letters, digits and non-ASCII characters,
    with A-Z in lower case.  A passage is ``window`` consecutive words of an item, or
    all its words if it has fewer.

    Returns a row per document row: ``doc_id``, ``n_words``, the word spans that lie in
    a passage as ``starts`` and ``ends`` (merged, end exclusive), and the sorted
    ``item_ids`` found.  Null and empty texts have no words; an item with a null id
    counts under the id ``''``.  An empty item table finds nothing.

    Items are searched for in blocks of about ``block_chars`` characters, one after the
    other, so neither what a task holds nor what the driver builds grows with the number of
    items.  A million characters take about 90 MB while their index is built.
    """
    spark = docs.sparkSession
    items = items.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.coalesce("text", F.lit("")).alias("text")
    )
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n_blocks = total // block_chars + 1
    narrow = docs.select("doc_id", "text", (F.xxhash64("text") if n_blocks > 1 else F.lit(0).cast("long")).alias("text_key"))
    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, text_key long, n_words long, starts array<long>, ends array<long>, item_ids array<string>"
    parts = []
    for k in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == k).collect()
        index = spark.sparkContext.broadcast(build_index([(r.item_id, r.text) for r in block], window))
        found = narrow.mapInArrow(_search(index), schema)
        if n_blocks == 1:
            return found.drop("text_key")
        # the first block's rows stand for all documents, later ones add what they find
        parts.append(written(found if k == 0 else found.where(F.size("item_ids") > 0), "test_passages"))
        index.destroy()
    return _merged(parts)


def _merged(parts: list[DataFrame]) -> DataFrame:
    """One row per document row from the results of several item blocks."""
    rest = (
        reduce(DataFrame.unionAll, parts[1:])
        .groupBy("doc_id", "text_key")
        .agg(
            F.flatten(F.collect_set(F.arrays_zip("starts", "ends"))).alias("more"),
            F.flatten(F.collect_set("item_ids")).alias("more_ids"),
        )
        .withColumnsRenamed({"doc_id": "rest_id", "text_key": "rest_key"})
    )
    same = F.col("doc_id").eqNullSafe(F.col("rest_id")) & F.col("text_key").eqNullSafe(F.col("rest_key"))
    spans = F.array_sort(F.concat(F.arrays_zip("starts", "ends"), F.coalesce("more", F.array())))

    def join_last(done, span):
        last = F.element_at(done, -1)
        grown = F.struct(last["starts"].alias("starts"), F.greatest(last["ends"], span["ends"]).alias("ends"))
        return F.when(
            (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["ends"] >= span["starts"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(grown)),
        ).otherwise(F.concat(done, F.array(span)))

    none = F.array().cast("array<struct<starts:bigint,ends:bigint>>")
    return (
        parts[0]
        .join(rest, same, "left")
        .withColumn("spans", F.aggregate(spans, none, join_last))
        .select(
            "doc_id",
            "n_words",
            F.col("spans.starts").alias("starts"),
            F.col("spans.ends").alias("ends"),
            F.array_sort(F.array_distinct(F.concat("item_ids", F.coalesce("more_ids", F.array())))).alias("item_ids"),
        )
    )


def contamination(passages: DataFrame) -> DataFrame:
    """Per document: hit words, items found, and whether a twentieth of its words or
    more are hit."""
    n_hit = F.aggregate(
        F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda total, n: total + n
    )
    return passages.withColumn("n_hit", n_hit).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark's items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return contamination(find_test_passages(docs, items))
