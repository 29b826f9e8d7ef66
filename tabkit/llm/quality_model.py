"""A quality classifier on subword embeddings.

A document is the mean of learned vectors of its words and character n-grams, all
hashed into one table; a softmax over two classes follows.  The table is fitted with
stochastic gradient descent on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import held_out_column, labelled_sample
from .words import bounded, lists, split_words

_BITS = 16
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Lengths of the character n-grams, in bytes of UTF-8.
GRAMS = (3, 5)


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Table slots of the words and of each length of n-gram, with each text's bounds."""
    words = split_words(texts)
    yield (words.hashes >> np.uint64(64 - _BITS)).astype(np.int32), words.bounds
    # n-grams stay within words, so every text has them in proportion to its words
    size = words.ends - words.starts
    for n in GRAMS:
        count = np.maximum(0, size - n + 1)
        total = np.concatenate([[0], np.cumsum(count)])
        at = np.arange(total[-1]) + np.repeat(words.starts - total[:-1], count)
        code = np.full(len(at), n, np.uint64)
        for k in range(n):
            code = code * np.uint64(257) + words.data[at + k]
        yield ((code * _ODD) >> np.uint64(64 - _BITS)).astype(np.int32), total[words.bounds]


def _counted(batches):
    """For each text, the slots it uses and the share of its features in each."""
    for batch in bounded(batches, max_bytes=1 << 20):
        found = list(_features(batch.column("text")))
        slots, shares, bounds = [], [], [0]
        for i in range(batch.num_rows):
            slot, n = np.unique(np.concatenate([ids[b[i] : b[i + 1]] for ids, b in found]), return_counts=True)
            slots.append(slot)
            shares.append((n / max(1, n.sum())).astype(np.float32))
            bounds.append(bounds[-1] + len(slot))
        at = np.array(bounds)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("label"),
                lists(np.concatenate(slots), at, pa.int32()),
                lists(np.concatenate(shares), at, pa.float32()),
            ],
            names=["label", "slots", "shares"],
        )


def fit_embeddings(
    examples: list[tuple[int, np.ndarray, np.ndarray]], dims: int = 8, epochs: int = 3, rate: float = 4.0, seed: int = 7
) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of all slots and the softmax weights, from (label, slots, shares)."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-0.5, 0.5, (1 << _BITS, dims)).astype(np.float32)
    weights = np.zeros((dims, 2), np.float32)
    steps, step = epochs * len(examples), 0
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            label, slots, shares = examples[i]
            if len(slots):
                mean = shares @ vectors[slots]
                odds = mean @ weights
                error = np.exp(odds - odds.max())
                error /= error.sum()
                error[label] -= 1
                now = rate * (1 - step / steps)
                back = weights @ error
                weights -= now * 0.1 * np.outer(mean, error)
                vectors[slots] -= now * shares[:, None] * back * min(len(slots), 100)
            step += 1
    return vectors, weights


def train_quality(docs: DataFrame, labels: DataFrame, held_out: int = 0, parts: int = 5, per_class: int = 2500) -> tuple[np.ndarray, float]:
    """A value for each slot, and an offset; a text's log odds are the mean value of its
    features plus the offset.

    At most ``per_class`` documents of each label are used.  The offset carries how
    common the labels are.  Without labels of both kinds, all values are 0.
    """
    sample, counts = labelled_sample(labels, "quality", held_out, parts, per_class)
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("label", "text")
        .mapInArrow(_counted, "label int, slots array<int>, shares array<float>")
        .toArrow()
    )
    examples = [
        (label, slots.values.to_numpy(), shares.values.to_numpy())
        for label, slots, shares in zip(rows["label"].to_pylist(), rows["slots"], rows["shares"])
    ]
    prior = float(np.log((counts[1] + 0.5) / (counts[0] + 0.5)))
    seen = [sum(label == y for label, *_ in examples) for y in (0, 1)]
    if not all(seen):
        return np.zeros(1 << _BITS, np.float32), prior
    vectors, weights = fit_embeddings(examples)
    return vectors @ (weights[:, 1] - weights[:, 0]), prior - float(np.log(seen[1] / seen[0]))


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; texts without words get the score
    that the model's offset gives."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        values, offset = shared.value
        for batch in bounded(batches):
            total, count = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for slots, bounds in _features(batch.column("text")):
                sums = np.concatenate([[0.0], np.cumsum(values[slots], dtype=np.float64)])
                total += sums[bounds[1:]] - sums[bounds[:-1]]
                count += np.diff(bounds)
            odds = total / np.maximum(count, 1) + offset
            scores = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return score_quality(docs, train_quality(docs, labels)).select(
        "doc_id", held_out_column(0, 5).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
