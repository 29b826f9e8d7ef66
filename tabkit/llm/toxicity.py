"""Toxicity scores that see through obfuscated spelling.

Obfuscation is treated as a noisy channel: letters may have been written as digits or
symbols, set apart by spaces or marks, or repeated.  Each suspicious word becomes a
lattice of the letters it may stand for, and Viterbi decoding finds the likeliest path
under a character model of the corpus.  The restored text is then scored by its words.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import held_out_column, labelled_sample
from .words import GRAPHIC, LETTERS, bounded, split_words, text_bytes

#: Letters that digits and symbols stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
#: Marks that may be put between the letters of a word.
FILLERS = ".-_*~"
#: Log probability of leaving a symbol out of the restored word.
_DROP = -2.0
#: The same of writing a doubled letter once; high enough to leave common words alone.
_SINGLE = -3.0

# The character model knows a to z as 1 to 26, any other letter as 27, all else as 0.
_SYMBOLS = 28
_CLASS = np.zeros(256, np.int64)
_CLASS[0x61:0x7B] = _CLASS[0x41:0x5B] = np.arange(1, 27)
_CLASS[0xC0:] = 27
_CLASS[0x80:0xC0] = -1  # the rest of a character that has been counted

_IS_LETTER = _CLASS > 0
_IS_LOOKALIKE = np.zeros(256, bool)
_IS_LOOKALIKE[[ord(c) for c in LOOKALIKES]] = True
_IS_FILLER = np.zeros(256, bool)
_IS_FILLER[[ord(c) for c in FILLERS]] = True


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each symbol after two others, from all texts."""

    def count(batches):
        total = np.zeros(_SYMBOLS**3, np.int64)
        for batch in bounded(batches):
            data, _ = text_bytes(batch.column("text"))
            code = _CLASS[data]
            code = code[code >= 0]
            code = code[np.r_[True, (code[1:] > 0) | (code[:-1] > 0)]] if len(code) else code
            code = np.r_[0, 0, code, 0]
            total += np.bincount((code[:-2] * _SYMBOLS + code[1:-1]) * _SYMBOLS + code[2:], minlength=_SYMBOLS**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["gram", "n"])

    counts = np.full(_SYMBOLS**3, 0.1)
    for r in docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        counts[r.gram] += r.n
    counts = counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    return np.log(counts / counts.sum(2, keepdims=True))


def _lattice(word: str) -> list[list[tuple[str, float]]]:
    """For each run of one character, what it may stand for and at what cost."""
    steps = []
    for run in re.finditer(r"(.)\1*", word, re.DOTALL):
        char, n = run[1], len(run[0])
        letters = LOOKALIKES.get(char, "" if char in FILLERS else char)
        options = [(c * k, -0.5 * (k - 1)) for c in letters for k in ((n,) if n < 3 and char.isalpha() else (1, 2)) if k <= n]
        if not char.isalpha():
            options.append(("", _DROP))
        elif n == 2:
            options.append((char, _SINGLE))
        steps.append(options or [("", 0.0)])
    return steps


def decode(word: str, model: np.ndarray) -> str:
    """The likeliest spelling of a word under the character model."""
    symbol = lambda c: ord(c) - 96 if "a" <= c <= "z" else 27
    best: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
    for options in _lattice(word.lower()):
        after: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in best.items():
            for letters, cost in options:
                x, y, total = a, b, score + cost
                for c in letters:
                    z = symbol(c)
                    total += model[x, y, z]
                    x, y = y, z
                if (x, y) not in after or total > after[x, y][0]:
                    after[x, y] = total, text + letters
        best = after
    return max((score + model[a, b, 0], text) for (a, b), (score, text) in best.items())[1]


def _doubled(data: np.ndarray, model: np.ndarray) -> np.ndarray:
    """Places of second letters that the model would rather leave out."""
    code = np.r_[0, 0, _CLASS[data], 0]
    code[code < 0] = 27
    at = np.flatnonzero((code[1:-2] == code[2:-1]) & (code[2:-1] > 0) & (code[2:-1] < 27))
    before, letter, after = code[at], code[at + 1], code[at + 3]
    return at[model[before, letter, letter] + model[letter, letter, after] < model[before, letter, after] + _SINGLE]


def _suspicious(texts: pa.Array, model: np.ndarray):
    """Runs of words that look obfuscated: text, first byte and byte past the last one."""
    words = split_words(texts, GRAPHIC)
    data = words.data
    if not len(words.starts):
        return
    letter, odd = _IS_LETTER[data], _IS_LOOKALIKE[data] | _IS_FILLER[data]
    mark = np.zeros(len(data), bool)
    # symbols between letters, a lookalike beside a letter, an unlikely doubled letter, or
    # three of one letter
    edge = np.flatnonzero(np.diff(np.r_[False, odd, False].astype(np.int8)))
    first, past = edge[::2], edge[1::2]
    mark[first[(first > 0) & (past < len(data)) & letter[first - 1] & letter[np.minimum(past, len(data) - 1)]]] = True
    mark[1:] |= _IS_LOOKALIKE[data[:-1]] & letter[1:] | letter[:-1] & _IS_LOOKALIKE[data[1:]]
    mark[_doubled(data, model)] = True
    mark[2:] |= letter[2:] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2])
    marked = np.zeros(len(words.starts), bool)
    where = np.flatnonzero(mark)
    word = np.searchsorted(words.starts, where, "right") - 1
    marked[word[(words.starts[word] < where) & (where < words.ends[word])]] = True
    # three single letters or more in a row are one word set apart, also with marks between
    characters = np.concatenate([[0], np.cumsum(_CLASS[data] >= 0)])
    width = characters[words.ends] - characters[words.starts]
    single = (words.ends - words.starts <= 4) & (width == 1) & (letter | _IS_LOOKALIKE[data])[words.starts]
    letters = np.concatenate([[0], np.cumsum(single)])
    fillers = np.concatenate([[0], np.cumsum(_IS_FILLER[data])])
    single |= fillers[words.ends] - fillers[words.starts] == words.ends - words.starts
    text = np.searchsorted(words.bounds, np.arange(len(single)), "right") - 1
    edge = np.flatnonzero(np.r_[True, (single[1:] != single[:-1]) | (text[1:] != text[:-1])])
    for i, j in zip(edge.tolist(), [*edge[1:].tolist(), len(single)]):
        if single[i] and letters[j] - letters[i] >= 3:
            yield int(text[i]), int(words.starts[i]), int(words.ends[j - 1])
        else:
            for k in (np.flatnonzero(marked[i:j]) + i).tolist():
                yield int(text[k]), int(words.starts[k]), int(words.ends[k])


def restorer(model: np.ndarray, remembered: int = 200_000) -> Callable[[pa.Array], pa.Array]:
    """A function that restores obfuscated words in texts (nulls become empty)."""
    known: dict[bytes, bytes] = {}

    def restored(word: bytes) -> bytes:
        if word not in known:
            if len(known) >= remembered:
                known.clear()
            known[word] = decode(re.sub(r"\s+", "", word.decode(errors="replace")), model).encode()
        return known[word]

    def restore(texts: pa.Array) -> pa.Array:
        data, at = text_bytes(texts)
        parts: dict[int, list[bytes]] = {}
        done: dict[int, int] = {}
        for text, start, end in _suspicious(texts, model):
            parts.setdefault(text, []).extend((data[done.get(text, at[text]) : start].tobytes(), restored(data[start:end].tobytes())))
            done[text] = end
        if not parts:
            return texts
        for text, pieces in parts.items():
            pieces.append(data[done[text] : at[text + 1]].tobytes())
        return pa.array(
            [b"".join(parts[i]) if i in parts else data[at[i] : at[i + 1]].tobytes() for i in range(len(texts))], pa.binary()
        ).cast(pa.string())

    return restore


def _telling(counts: DataFrame, clean: int, toxic: int) -> DataFrame:
    """Words that tell, with the share of toxic and of clean texts that have them.

    Standard errors are taken from the likelihood ratio.  The difference of the shares
    would let chance finds pass: where few texts are toxic, a word in three of them.
    """
    p1, p0 = (F.col("toxic") + 0.5) / (toxic + 1), (F.col("clean") + 0.5) / (clean + 1)
    mean = (F.col("toxic") + F.col("clean") + 1) / (toxic + clean + 2)
    apart = lambda p: p * F.log(p / mean) + (1 - p) * F.log((1 - p) / (1 - mean))
    ratio = 2 * ((toxic + 1) * apart(p1) + (clean + 1) * apart(p0))
    return counts.where((ratio > 5**2) & (p1 > 3 * p0)).select("word", p1.alias("p1"), p0.alias("p0"))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, characters: np.ndarray, held_out: int = 2, parts: int = 4, per_class: int = 5000
) -> tuple[np.ndarray, np.ndarray, float]:
    """Sorted hashes of telling words, what each adds to the log odds, and the log odds
    of a text without any.

    Words are counted once per document, over at most ``per_class`` documents of each
    label and one of each set of exact copies.  A word tells if it is clearly (five
    standard errors) more common in toxic texts, however rare it is.
    """
    sample, totals = labelled_sample(labels, "toxic", held_out, parts, per_class)
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .groupBy(F.xxhash64("text"))
        .agg(F.min(F.struct("doc_id", "label", "text")).alias("row"))
        .select("row.label", "row.text")
    )

    def count(batches):
        restore = restorer(characters)
        for batch in bounded(batches):
            words = split_words(restore(batch.column("text")), LETTERS, lower=True)
            text = np.repeat(np.arange(batch.num_rows), np.diff(words.bounds))
            label = batch.column("label").to_numpy()
            for y in (0, 1):
                each = [np.unique(words.hashes[text == i]) for i in np.flatnonzero(label == y)]
                word, n = np.unique(np.concatenate([np.zeros(1, np.uint64), *each]), return_counts=True)
                n[0] = len(each)  # slot 0 counts the texts
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word.view(np.int64)), pa.array(n * (y == 0)), pa.array(n * (y == 1))], names=["word", "clean", "toxic"]
                )

    found = rows.mapInArrow(count, "word long, clean long, toxic long").groupBy("word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    prior = float(np.log((totals[1] + 0.5) / (totals[0] + 0.5)))
    texts = found.where("word = 0").first()
    if not texts or not texts.clean or not texts.toxic:
        return np.zeros(0, np.uint64), np.zeros(0), prior
    telling = _telling(found.where("word <> 0"), texts.clean, texts.toxic).toPandas()
    word, p1, p0 = telling.word.to_numpy(np.int64).view(np.uint64), telling.p1.to_numpy(), telling.p0.to_numpy()
    absent = np.log((1 - p1) / (1 - p0))
    order = np.argsort(word)
    return word[order], (np.log(p1 / p0) - absent)[order], prior + float(absent.sum())


def score_toxicity(docs: DataFrame, characters: np.ndarray, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row, from its restored text.  Texts
    without words, empty or null, get the score of a text without telling words."""
    shared = docs.sparkSession.sparkContext.broadcast((characters, model))

    def score(batches):
        characters, (known, adds, base) = shared.value
        restore = restorer(characters)
        for batch in bounded(batches):
            words = split_words(restore(batch.column("text")), LETTERS, lower=True)
            odds = np.full(batch.num_rows, base)
            if len(known):
                slot = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
                at = np.flatnonzero(known[slot] == words.hashes)
                text = np.searchsorted(words.bounds, at, "right") - 1
                pairs = np.unique(text * len(known) + slot[at])
                np.add.at(odds, pairs // len(known), adds[pairs % len(known)])
            scores = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labelled
    ones and a character model of all."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    characters = character_model(docs)
    return score_toxicity(docs, characters, train_toxicity(docs, labels, characters)).select(
        "doc_id", held_out_column(2, 4).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
