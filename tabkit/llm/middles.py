"""Fill-in-the-middle training texts, arranged in a piece table.

A document is a piece of an immutable text buffer, and the marks between its parts are
pieces of another.  Cutting splits a piece, arranging puts pieces in another order, and
restoring puts them back.  Hashes read the pieces one after the other, so no arrangement
has to be copied together for them.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import bounded, text_bytes

#: What stands before the prefix, the middle and the suffix.
MARKS = (b"<P>", b"<M>", b"<S>")
#: Forms of output: which part stands where (0 prefix, 1 middle, 2 suffix).
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
PLAIN = "plain"
_MARK_BUFFER = b"".join(MARKS)
_MARK_ENDS = np.cumsum([0, *map(len, MARKS)]).tolist()


class Piece(NamedTuple):
    """Bytes ``start`` to ``end`` of a buffer."""

    buffer: bytes
    start: int
    end: int

    def bytes(self) -> memoryview:
        return memoryview(self.buffer)[self.start : self.end]

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(end=at), self._replace(start=at)

    def find(self, mark: bytes) -> int:
        """Where ``mark`` first stands in the piece, or -1."""
        return self.buffer.find(mark, self.start, self.end)


_MARK_PIECES = [Piece(_MARK_BUFFER, a, b) for a, b in zip(_MARK_ENDS, _MARK_ENDS[1:])]


def arranged(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each behind its mark."""
    return [piece for part in ORDERS[form] for piece in (_MARK_PIECES[part], parts[part])]


def restored(text: Piece, form: str) -> list[Piece]:
    """The parts of an arranged text in their first order, without marks."""
    if form == PLAIN:
        return [text]
    order = ORDERS[form]
    starts = [text.find(MARKS[part]) for part in order]
    parts = {
        part: text._replace(start=at + len(MARKS[part]), end=end) for part, at, end in zip(order, starts, [*starts[1:], text.end])
    }
    return [parts[part] for part in sorted(parts)]


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of the pieces on end."""
    found = hashlib.sha256()
    for piece in pieces:
        found.update(piece.bytes())
    return found.hexdigest()


def _characters(piece: Piece) -> int:
    """How many characters a piece of UTF-8 has."""
    return int(np.count_nonzero(np.frombuffer(piece.bytes(), np.uint8) & 0xC0 != 0x80))


def _as_texts(arrangements: list[list[Piece]]) -> pa.Array:
    return pa.array([b"".join(p.bytes() for p in pieces) for pieces in arrangements], pa.binary()).view(pa.string())


def _pieces(texts: pa.Array) -> list[Piece]:
    """Each text as one piece of the column's own buffer."""
    data, at = text_bytes(texts)
    buffer, at = data.tobytes(), at.tolist()
    return [Piece(buffer, a, b) for a, b in zip(at, at[1:])]


def _arrange(batches):
    for batch in bounded(batches):
        texts = _pieces(batch.column("text"))
        breaks = np.flatnonzero(np.frombuffer(texts[0].buffer, np.uint8) == 10) + 1
        first = np.searchsorted(breaks, [t.start for t in texts], "right").tolist()
        last = np.searchsorted(breaks, [t.end for t in texts], "right").tolist()
        rows = []
        for text, lo, hi, form, one, two in zip(texts, first, last, *(batch.column(c).to_pylist() for c in ("form", "cut_a", "cut_b"))):
            # a text that doesn't end in a line break has a line more than it has breaks
            n = hi - lo + (text.end > (breaks[hi - 1] if hi > lo else text.start))
            if not n or any(text.find(m) >= 0 for m in MARKS):
                form = PLAIN
            if form == PLAIN:
                rows.append((n, PLAIN, None, None, [text]))
                continue
            ends = [text.start, *breaks[lo:hi].tolist(), text.end]
            early, late = sorted((one % (n + 1), two % (n + 1)))
            prefix, rest = text.cut(ends[early])
            middle, suffix = rest.cut(ends[late])
            rows.append((n, form, _characters(prefix), _characters(middle), arranged([prefix, middle, suffix], form)))
        n, form, prefix, middle, pieces = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(n, pa.int64()),
                pa.array(form, pa.string()),
                pa.array(prefix, pa.int64()),
                pa.array(middle, pa.int64()),
                pa.array(map(digest, pieces), pa.string()),
                _as_texts(pieces),
            ],
            names=["doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "sha256", "text"],
        )


def arrange_middles(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Documents with a middle part moved to their end, to train filling it in.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Texts are cut
    between lines, at two places that follow from ``seed`` and the id, so neither the
    order of rows nor a second run changes them.  ``percent`` of the documents are
    arranged, of which ``suffix_first`` in a hundred as ``spm`` (suffix, prefix, middle)
    and the others as ``psm``.  The rest stay ``plain``, and so do texts that are null,
    empty or hold one of the marks already.

    Returns per row ``doc_id``, ``n_lines``, ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain), the new ``text`` and its ``sha256``.  Rows without
    an id are cut like one whose id is empty text; repeated rows are cut alike.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    number = lambda k: F.conv(F.substring(key, 8 * k + 1, 8), 16, 10).cast("long")
    form = (
        F.when(number(2) % 100 >= percent, F.lit(PLAIN)).when(number(3) % 100 < suffix_first, F.lit("spm")).otherwise(F.lit("psm"))
    )
    kind = dict(docs.select("doc_id").dtypes)["doc_id"]
    return docs.select("doc_id", "text", form.alias("form"), number(0).alias("cut_a"), number(1).alias("cut_b")).mapInArrow(
        _arrange,
        f"doc_id {kind}, n_lines long, form string, prefix_chars long, middle_chars long, sha256 string, text string",
    )


def _restore(batches):
    for batch in bounded(batches):
        forms = batch.column("form").to_pylist()
        pieces = [restored(text, form) for text, form in zip(_pieces(batch.column("text")), forms)]
        yield batch.set_column(batch.schema.get_field_index("text"), "text", _as_texts(pieces))


def restore_documents(rows: DataFrame) -> DataFrame:
    """The same rows with ``text`` as it was before :func:`arrange_middles` gave it its
    ``form``; all other columns stay."""
    return rows.mapInArrow(_restore, rows.schema)


def document_middles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document arranged for filling in its middle, then restored from that."""
    rows = arrange_middles(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return restore_documents(rows).select(
        "doc_id",
        F.col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.col("sha256").alias("output_sha256"),
        F.sha2("text", 256).alias("restored_sha256"),
    )
