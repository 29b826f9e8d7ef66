"""Words of many texts at once, straight from Arrow's string buffers.

Every function here works on bytes: all separators are ASCII, so no byte inside a
multi-byte character can be taken for one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 20
_RNG = np.random.default_rng(20)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _members(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Bytes that belong to words parted by white space.
GRAPHIC = ~_members((0x09, 0x0D), (0x20, 0x20))
#: Bytes that belong to words of letters and digits; every non-ASCII byte does.
ALPHANUMERIC = _members((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: The same without digits.
LETTERS = _members((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


class Words(NamedTuple):
    """Words of a run of texts: 64-bit hashes, first byte and byte past the last one
    (counted in ``data``), and for text ``i`` its words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes with every bit depending on all others."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts on end, and the offset of each text (nulls are empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def split_words(texts: pa.Array, members: np.ndarray = GRAPHIC, lower: bool = False) -> Words:
    """Words of each text: the longest runs of ``members`` bytes.

    ``lower`` hashes A-Z as a-z.  Equal words have equal hashes in every process.
    """
    data, at = text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = members[data]
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    last = inside[:-1] & ~inside[1:]
    inner = at[(at > 0) & (at < len(data))]  # a text's end also ends its last word
    first[inner] = inside[inner]
    last[inner - 1] = inside[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    table = _BYTE
    if lower:
        table = _BYTE.copy()
        table[0x41:0x5B] = _BYTE[0x61:0x7B]
    return Words(_hashed(data, starts, ends, table), starts, ends, np.searchsorted(starts, at), data)


def _hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Polynomial hash of each word, over blocks that end between words."""
    out = np.empty(len(starts), np.uint64)
    power = np.ones(1, np.uint64)
    inverse = power
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK, "right")))
        lo, size = starts[i], int(ends[j - 1] - starts[i])
        if size > len(power):
            power, inverse = (
                np.cumprod(np.r_[np.uint64(1), np.full(max(size, _BLOCK), base, np.uint64)])
                for base in (_BASE, _INVERSE)
            )
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(table[data[lo : lo + size]] * power[:size], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - lo] - sums[starts[i:j] - lo]) * inverse[starts[i:j] - lo]
        i = j
    return mixed(out)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of ``size`` words from each word on, and whether they lie in one text."""
    n = len(words.hashes)
    hashes = np.zeros(n, np.uint64)
    whole = np.zeros(n, bool)
    if n >= size:
        total = np.zeros(n - size + 1, np.uint64)
        for k in range(size):
            total = total * np.uint64(_BASE) + words.hashes[k : n - size + 1 + k]
        hashes[: n - size + 1] = mixed(total)
    for_text = np.repeat(words.bounds[1:], np.diff(words.bounds))
    whole[:] = np.arange(n) + size <= for_text
    return hashes, whole


def bounded(batches: Iterator[pa.RecordBatch], text: str = "text", max_bytes: int = 6 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts take ``max_bytes`` at most, or one text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(size)
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(ends, ends[i] - size[i] + max_bytes, "right")))
            yield batch.slice(i, j - i)
            i = j


def lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """One list per text from values on end."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values, kind))
