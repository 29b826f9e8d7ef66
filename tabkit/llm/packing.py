"""Packing of tokenized documents into sequences of a fixed length.

Lengths are counted in small steps.  All combinations of up to three lengths that fill a
sequence are enumerated, and non-negative least squares finds how often to repeat each
so that together they use up the histogram of lengths.  The repeats are rounded to what
is there, and what is left is packed greedily.  Only the histogram reaches the driver;
each piece finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import written
from .words import bounded, split_words

TOKENIZER = "word_bpe_49k.json"


#: Stands for a space among ids; no id is that large.
_BREAK = b"\xff" * 4
#: Words encoded at once, and how many of their parts are remembered: the tokenizer's
#: answers and Python strings take far more memory than the ids.
_LEARNT, _PARTS = 10_000, 100_000


class TokenIds:
    """Ids of texts as little-endian 32-bit numbers, each distinct word encoded once.

    For tokenizers that first split texts by a pattern and drop what lies between its
    matches: their ids follow from those of the matches alone.
    """

    def __init__(self, path: str, remembered: int = 1_500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        with open(path, encoding="utf-8") as file:
            split = json.load(file)["pre_tokenizer"]["pretokenizers"][0]
        if (split["type"], split["behavior"], split["invert"]) != ("Split", "Removed", True):
            raise ValueError(f"{path} doesn't split texts by a pattern")
        self.pattern = regex.compile(split["pattern"]["Regex"] + "|[ ]")
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        # hashes of the known words in order, and where each one's ids lie
        self.words = np.zeros(0, np.uint64)
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")
        self.parts: dict[str, bytes] = {" ": _BREAK}

    def encode(self, texts: pa.Array) -> list[bytes]:
        # special tokens may stand within a word, so texts with one are encoded whole
        whole = np.zeros(len(texts), bool)
        for token in self.special:
            whole |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        ids = self._by_words(pc.if_else(pa.array(whole), None, texts) if whole.any() else texts)
        for i in np.flatnonzero(whole).tolist():
            ids[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, "<u4").tobytes()
        return ids

    def _by_words(self, texts: pa.Array) -> list[bytes]:
        found = split_words(texts)
        distinct, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
        if len(self.words) > self.remembered:
            self._forget()
        place = np.searchsorted(self.words, distinct)
        new = place == len(self.words)
        new[~new] = self.words[place[~new]] != distinct[~new]
        if new.any():
            data, at = found.data.tobytes(), first[new]
            spans = zip(found.starts[at].tolist(), found.ends[at].tolist())
            self._learn(distinct[new], [data[i:j].decode() for i, j in spans])
            place = np.searchsorted(self.words, distinct)
        starts, sizes = self.starts[place][which], self.sizes[place][which]
        ends = np.cumsum(np.r_[0, sizes])
        ids = self.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = ends[found.bounds].tolist()
        return [ids[i:j].tobytes() for i, j in zip(bounds, bounds[1:])]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        coded: list[bytes] = []
        for i in range(0, len(words), _LEARNT):
            some = words[i : i + _LEARNT]
            found = self._coded(" ".join(some))
            if len(found) != len(some):  # a word holds white space beyond ASCII
                found = [b"".join(self._coded(w)) for w in some]
            coded += found
        sizes = np.array([len(c) // 4 for c in coded], np.int64)
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(coded), "<u4")])
        at = np.searchsorted(self.words, hashes)
        self.words = np.insert(self.words, at, hashes)
        self.starts = np.insert(self.starts, at, starts)
        self.sizes = np.insert(self.sizes, at, sizes)

    def _coded(self, text: str) -> list[bytes]:
        """Ids of what stands between spaces."""
        if len(self.parts) > _PARTS:
            self.parts = {" ": _BREAK}
        found = self.pattern.findall(self.tokenizer.normalizer.normalize_str(text))
        new = [part for part in set(found) if part not in self.parts]
        blocks = [new[i : i + 500] for i in range(0, len(new), 500)]
        for block, coded in zip(blocks, self.tokenizer.encode_batch([" ".join(b) for b in blocks], add_special_tokens=False)):
            ids, at = np.array(coded.ids, "<u4").tobytes(), np.array(coded.word_ids)
            ends = (4 * np.searchsorted(at, np.arange(len(block) + 1))).tolist()
            if at[-1] + 1 != len(block):
                raise ValueError("the tokenizer splits a part again")
            self.parts.update((part, ids[i:j]) for part, i, j in zip(block, ends, ends[1:]))
        return b"".join(map(self.parts.__getitem__, found)).split(_BREAK)


_ENCODERS: dict[str, TokenIds] = {}


def _pieces(tokenizer: str, size: int, end: int):
    """Each text's ids with ``end`` after them, cut into pieces of ``size`` at most."""
    stop = np.array([end], "<u4").tobytes()

    def cut(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if tokenizer not in _ENCODERS:  # a worker process serves many tasks
            _ENCODERS[tokenizer] = TokenIds(tokenizer)
        for batch in bounded(batches, max_bytes=4 << 20):
            rows = []
            for i, ids in enumerate(_ENCODERS[tokenizer].encode(batch.column("text"))):
                ids += stop
                rows += [(i, at // 4, ids[at : at + 4 * size], len(ids) // 4) for at in range(0, len(ids), 4 * size)]
            doc, start, ids, total = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(doc)),
                    pa.array(start, pa.int64()),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                    pa.array(total, pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"],
            )

    return cut


class Slot(NamedTuple):
    """``repeats`` sequences from ``sequence`` on hold ``times`` pieces of length ``step``
    each: those of rank ``rank`` and up among the pieces of that length."""

    step: int
    rank: int
    sequence: int
    repeats: int
    times: int


def combinations(steps: int) -> list[tuple[int, ...]]:
    """Up to three lengths, in any order but counted once, that add up to ``steps``."""
    pairs = [(a, steps - a) for a in range(1, steps // 2 + 1)]
    return [(steps,), *pairs, *((a, b, steps - a - b) for a in range(1, steps // 3 + 1) for b in range(a, (steps - a) // 2 + 1))]


def least_squares(combos: list[tuple[int, ...]], histogram: np.ndarray, rounds: int = 400) -> np.ndarray:
    """How often to repeat each combination, zero or more, to come closest to the
    histogram (by multiplicative updates, which keep all numbers non-negative)."""
    row = np.concatenate([np.array(c) for c in combos])
    column = np.repeat(np.arange(len(combos)), [len(c) for c in combos])
    used = lambda x: np.bincount(row, x[column], minlength=len(histogram))
    gathered = lambda h: np.bincount(column, h[row], minlength=len(combos))
    x = np.full(len(combos), max(1e-9, histogram.sum() / len(combos)))
    target = gathered(histogram.astype(float))
    for _ in range(rounds):
        x *= target / np.maximum(gathered(used(x)), 1e-12)
    return x


def plan_sequences(histogram: np.ndarray) -> list[Slot]:
    """Places for all pieces; ``histogram[s]`` of them are ``s`` steps long, and a
    sequence has ``len(histogram) - 1`` steps."""
    steps = len(histogram) - 1
    left, rank = histogram.astype(np.int64).copy(), np.zeros(steps + 1, np.int64)
    slots: list[Slot] = []
    sequence = 0

    def place(combo: Counter, repeats: int) -> None:
        nonlocal sequence
        for step, times in combo.items():
            slots.append(Slot(int(step), int(rank[step]), sequence, repeats, times))
            rank[step] += repeats * times
            left[step] -= repeats * times
        sequence += repeats

    combos = combinations(steps)
    while True:
        # what rounding leaves over is solved for again while that still places something
        placed = sequence
        wanted = np.rint(least_squares(combos, left)).astype(np.int64)
        for k in np.argsort(-wanted, kind="stable")[: np.count_nonzero(wanted)]:
            combo = Counter(combos[k])
            repeats = min(int(wanted[k]), *(int(left[s]) // n for s, n in combo.items()))
            if repeats > 0:
                place(combo, repeats)
        if sequence == placed:
            break
    while left.any():
        # the longest piece left, then again and again the longest that still fits
        combo, room = Counter(), steps
        for step in np.flatnonzero(left)[::-1]:
            if times := min(room // int(step), int(left[step])):
                combo[int(step)] = times
                room -= times * int(step)
        place(combo, min(int(left[s]) // n for s, n in combo.items()))
    return slots


def pack_documents(
    docs: DataFrame, tokenizer: str, size: int = 4096, end: int = 2, step: int = 16, with_ids: bool = False
) -> DataFrame:
    """Where each piece of each document goes.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A document is its
    token ids followed by ``end``; null and empty texts are just that.  Documents longer
    than ``size`` are cut every ``size`` tokens.

    Returns a row per piece: ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, and its ``offset`` in the sequence
    ``sequence_id``; with ``with_ids`` also the ids, as little-endian 32-bit numbers.
    Repeated rows are packed once each.  ``tokenizer`` is a file that every executor has.
    """
    spark = docs.sparkSession
    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
    pieces = docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer, size, end), schema)
    pieces = pieces.withColumns(
        {
            "piece": F.monotonically_increasing_id(),
            "step": F.ceil(F.col("length") / step).cast("int"),
            # parts of one length's pieces, so that none is ranked in one task
            "part": F.pmod(F.xxhash64("doc_id", "start", F.monotonically_increasing_id()), F.lit(256)).cast("int"),
        }
    )
    pieces = written(pieces if with_ids else pieces.drop("ids"), "pieces")
    counts = pieces.groupBy("step", "part").count()
    before = Window.partitionBy("step").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = written(counts.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))), "counts")
    histogram = np.zeros(size // step + 1, np.int64)
    for r in counts.groupBy("step").agg(F.sum("count").alias("n")).collect():
        histogram[r.step] = r.n
    slots = spark.createDataFrame(
        [tuple(s) for s in plan_sequences(histogram)], "slot_step int, first long, sequence long, repeats long, times long"
    )
    rank = F.col("before") + F.row_number().over(Window.partitionBy("step", "part").orderBy("piece")) - 1
    nth = F.col("rank") - F.col("first")
    placed = (
        pieces.drop("ids")
        .join(F.broadcast(counts.drop("count")), ["step", "part"])
        .withColumn("rank", rank)
        # a slot for each length of each combination in use: a number set by the steps
        .join(
            F.broadcast(slots),
            (F.col("step") == F.col("slot_step")) & (nth >= 0) & (nth < F.col("repeats") * F.col("times")),
        )
        .withColumn("sequence_id", F.col("sequence") + F.floor(nth / F.col("times")))
    )
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("step"), "piece").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0).cast("long")))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    if with_ids:
        return placed.join(pieces.select("piece", "ids"), "piece").select(*columns, "ids")
    return placed.select(*columns)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as pieces of sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_tokenizer())
