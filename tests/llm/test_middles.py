"""Texts arranged for filling in their middle."""

import hashlib
import re

from tabkit.llm import middles
from tests.llm.odd_rows import documents, saved

TEXTS = ["one line", "a\nb\nc\n", "\n\n\n", "é\nüber\n日本\nend", "has <S> inside\nx", "\r\nx\r\n", "<\n<P\nS>\n" * 3, "line\n" * 40_000]


def _expected(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n, key = len(lines), hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, _, d = (int(key[8 * k : 8 * k + 8], 16) for k in range(4))
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    if not text or re.search("<[PSM]>", text):
        return doc_id, n, "plain", None, None, sha(text), sha(text)
    a, b = sorted((a % (n + 1), b % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    form = "spm" if d % 100 < 50 else "psm"
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, n, form, len(prefix), len(middle), sha(out), sha(text)


def test_every_document_equals_a_plain_version(spark, tmp_path):
    docs = documents(spark, TEXTS)
    got = middles.document_middles(spark, saved(tmp_path, documents=docs)).collect()
    expected = [_expected(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_restoring_keeps_other_columns_and_gives_back_the_text(spark):
    docs = documents(spark, TEXTS)
    restored = middles.restore_documents(middles.arrange_middles(docs, seed=3))
    key = lambda r: (str(r.doc_id), r.text or "")
    assert sorted(map(key, restored.collect())) == sorted(map(key, docs.collect()))
    assert "prefix_chars" in restored.columns


def test_share_of_arranged_documents(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "'a\nb' as text")
    forms = {r.form: r["count"] for r in middles.arrange_middles(docs, percent=30, suffix_first=0).groupBy("form").count().collect()}
    assert set(forms) == {"plain", "psm"} and 500 < forms["psm"] < 700


def test_empty_table(spark):
    assert middles.arrange_middles(documents(spark).limit(0)).isEmpty()
