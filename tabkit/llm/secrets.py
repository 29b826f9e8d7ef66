"""Secret scans with a trigram index.

Each rule is a regular expression.  From it follows which character trigrams every
match must hold, as a Boolean query.  Documents are indexed by the trigrams that the
queries name, postings are intersected and united as the query says, and only the
documents left are searched with the expression itself.  A rule without mandatory
trigrams is searched for in every document.
"""

from __future__ import annotations

import itertools
import re
from re import _constants as ops
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import bounded, text_bytes


class Rule(NamedTuple):
    """A kind of secret: its expression, and the fewest characters that ``group`` of a
    match must have (shorter matches are passed over, not searched again)."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False


#: The order is that of spans with equal starts.
RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=6,
        group=2,
        any_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]+", least=24),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("bearer", r"bearer\x20+[A-Za-z0-9._~+/-]+=*", least=27, any_case=True),
)

_MOST_STRINGS = 64
Query = tuple  # ("all",) | ("has", trigram) | ("and" | "or", (query, ...))
_ALL: Query = ("all",)


def _joined(kind: str, parts) -> Query:
    parts = tuple(dict.fromkeys(parts))
    if kind == "or" and (_ALL in parts or not parts):
        return _ALL
    parts = tuple(p for p in parts if p != _ALL)
    return _ALL if not parts else parts[0] if len(parts) == 1 else (kind, parts)


def _strings(node) -> set[str] | None:
    """All strings that a piece of an expression matches, or None if they are many."""
    op, arg = node
    if op is ops.LITERAL:
        return {chr(arg).lower()}
    if op is ops.SUBPATTERN:
        return _sequence_strings(arg[3])
    if op is ops.BRANCH:
        each = [_sequence_strings(x) for x in arg[1]]
        return None if None in each else set().union(*each)
    if op is ops.MAX_REPEAT and arg[1] == 1 and (once := _sequence_strings(arg[2])) is not None:
        return once | ({""} if arg[0] == 0 else set())
    if op is ops.IN and len(arg) <= 4 and all(x[0] is ops.LITERAL for x in arg):
        return {chr(x[1]).lower() for x in arg}
    return None


def _sequence_strings(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        more = _strings(node)
        if more is None or len(found) * len(more) > _MOST_STRINGS:
            return None
        found = {a + b for a, b in itertools.product(found, more)}
    return found


def _needs(strings: set[str]) -> Query:
    """A text that holds one of the strings has these trigrams."""
    return _joined("or", (_joined("and", (("has", s[i : i + 3]) for i in range(len(s) - 2))) for s in sorted(strings)))


def _query(nodes) -> Query:
    """What trigrams a text with a match of the sequence has."""
    parts, run = [], {""}
    for op, arg in nodes:
        more = _strings((op, arg))
        if more is not None and len(run) * len(more) <= _MOST_STRINGS:
            run = {a + b for a, b in itertools.product(run, more)}
            continue
        parts.append(_needs(run))
        run = more if more is not None and len(more) <= _MOST_STRINGS else {""}
        if more is None:
            if op is ops.SUBPATTERN:
                parts.append(_query(arg[3]))
            elif op is ops.BRANCH:
                parts.append(_joined("or", map(_query, arg[1])))
            elif op is ops.MAX_REPEAT and arg[0] >= 1:
                parts.append(_query(arg[2]))
    return _joined("and", [*parts, _needs(run)])


def trigram_query(pattern: str) -> Query:
    """The Boolean query over lower-case trigrams that every text with a match meets;
    ``("all",)`` if no trigram is mandatory."""
    return _query(parser.parse(pattern))


def _trigrams(query: Query) -> set[str]:
    if query[0] == "has":
        return {query[1]}
    return set().union(*map(_trigrams, query[1])) if len(query) > 1 else set()


def _postings(data: np.ndarray, at: np.ndarray, slots: np.ndarray, n_grams: int) -> np.ndarray:
    """For each indexed trigram (a row), which texts have it."""
    has = np.zeros((n_grams + 1, len(at) - 1), bool)
    lower = np.arange(256, dtype=np.uint32)
    lower[0x41:0x5B] += 32
    for lo in range(0, max(0, len(data) - 2), 1 << 20):
        code = lower[data[lo : lo + (1 << 20) + 2]]
        slot = slots[(code[:-2] << 16) | (code[1:-1] << 8) | code[2:]]
        where = np.flatnonzero(slot)
        text = np.searchsorted(at, where + lo, "right") - 1
        inside = where + lo + 3 <= at[text + 1]
        has[slot[where][inside], text[inside]] = True
    return has


def _selected(query: Query, has: np.ndarray, rows: dict[str, int]) -> np.ndarray:
    if query == _ALL:
        return np.ones(has.shape[1], bool)
    if query[0] == "has":
        # trigrams beyond ASCII aren't indexed, so any text may have them
        return has[rows[query[1]]] if query[1] in rows else np.ones(has.shape[1], bool)
    each = [_selected(q, has, rows) for q in query[1]]
    return (np.logical_and if query[0] == "and" else np.logical_or).reduce(each)


def _scanner(rules: tuple[Rule, ...]):
    """Batches with the spans of each row's secrets."""

    def scan(batches):
        queries = [trigram_query(r.pattern) for r in rules]
        grams = sorted({g for q in queries for g in _trigrams(q) if g.isascii()})
        rows = {g: i + 1 for i, g in enumerate(grams)}
        slots = np.zeros(1 << 24, np.uint8 if len(grams) < 256 else np.uint16)
        for gram, row in rows.items():
            a, b, c = gram.encode()
            slots[a << 16 | b << 8 | c] = row
        found = [re.compile(r.pattern, re.ASCII | re.IGNORECASE * r.any_case) for r in rules]
        for batch in bounded(batches):
            column = batch.column("text")
            has = _postings(*text_bytes(column), slots, len(grams))
            spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            texts: dict[int, str] = {}
            for rule, query, pattern in zip(rules, queries, found):
                for i in np.flatnonzero(_selected(query, has, rows)).tolist():
                    if i not in texts:
                        texts[i] = column[i].as_py() or ""
                    for m in pattern.finditer(texts[i]):
                        if m.end(rule.group) - m.start(rule.group) >= rule.least:
                            spans[i].append({"kind": rule.kind, "start": m.start(), "end": m.end()})
            order = {r.kind: i for i, r in enumerate(rules)}
            for each in spans:
                each.sort(key=lambda s: (s["start"], order[s["kind"]]))
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield batch, pa.array(spans, kind)

    return scan


_SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in each document: ``doc_id`` and ``spans`` of ``kind``, ``start``, ``end``
    (in characters, end exclusive), by start and then by the order of the rules.

    Matches of one rule don't overlap; those of different rules may.  Null and empty
    texts have no spans.  Each row gets a row, also where ids repeat.
    """
    def find(batches):
        for batch, spans in _scanner(rules)(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), spans], names=["doc_id", "spans"])

    narrow = docs.select("doc_id", "text")
    return narrow.mapInArrow(find, f"doc_id {dict(narrow.dtypes)['doc_id']}, spans {_SPANS}")


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mask``.

    All columns stay; overlapping spans are masked together.  Null texts stay null.
    """
    def masked(text: str | None, spans: list[dict]) -> str | None:
        parts, done = [], 0
        for s in spans:
            if s["start"] >= done:
                parts += [text[done : s["start"]], mask]
            done = max(done, s["end"])
        return "".join([*parts, text[done:]]) if spans else text

    def redact(batches):
        for batch, spans in _scanner(rules)(batches):
            at = batch.schema.get_field_index("text")
            hit = pc.list_value_length(spans).to_numpy(zero_copy_only=False) > 0
            if hit.any():
                texts = [masked(t.as_py(), s.as_py()) if h else t.as_py() for t, s, h in zip(batch.column(at), spans, hit)]
                batch = batch.set_column(at, "text", pa.array(texts, batch.schema.field(at).type))
            yield batch

    return docs.mapInArrow(redact, docs.schema)


def secret_report(spans: DataFrame, base: tuple[str, ...] = ("assign", "access", "hex")) -> DataFrame:
    """Counts per base kind and the positions of all spans as text."""
    text = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    listed = lambda column: F.array_join(F.transform(column, text), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return spans.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(listed(of(*base)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passwords, keys and tokens left in documents, with their positions."""
    return secret_report(find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet")))
