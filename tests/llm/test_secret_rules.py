"""Secret rules beyond ASCII, tables with clashing columns, and a plain search to compare with.
All credentials here are made up for the test."""

import hashlib
import re

from tabkit.llm import secrets
from tests.llm.odd_rows import documents, saved

TEXTS = [
    "Password = 'hunter2hunter2' and api_key:abc",
    "AKIA" + "ABCDEFGH12345678" + " AKIASHORT",
    "0123456789abcdef" * 4 + " token=deadbeefdeadbeefdeadbeef00",
    "é secret: zzzzzz\nclave señal 123",
]
BASE = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
)


def _expected(doc_id, text):
    found = [(m.start(), k, kind, m.end()) for k, (kind, rule, group, least) in enumerate(BASE) for m in rule.finditer(text or "") if len(m[group]) >= least]
    listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
    counts = [sum(kind == f[2] for f in found) for kind, *_ in BASE]
    return doc_id, *counts, hashlib.sha256(listed.encode()).hexdigest()


def test_every_document_equals_a_plain_search(spark, tmp_path):
    docs = documents(spark, TEXTS)
    got = secrets.document_secrets(spark, saved(tmp_path, documents=docs)).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted((_expected(r.doc_id, r.text) for r in docs.collect()), key=str)
    assert sum(r.n_assign for r in got) == 3 and sum(r.n_access for r in got) == 1


def test_masking_keeps_a_column_named_spans(spark):
    docs = documents(spark, TEXTS)
    masked = secrets.redact_secrets(docs)
    assert masked.columns == docs.columns and "spans" in masked.columns
    assert {r.doc_id: r.text for r in masked.collect()}[103] == "é [secret]\nclave señal 123"


def test_rules_beyond_ascii(spark):
    rule = secrets.Rule("clave", "señal [0-9]+")
    found = {r.doc_id: r.spans for r in secrets.find_secrets(documents(spark, TEXTS), (rule,)).collect()}
    assert [(s.kind, s.start, s.end) for s in found[103]] == [("clave", 23, 32)] and not found[100]
