"""Documents drawn by their likeness to target texts, and the radix sort behind it."""

import hashlib
import math
import random
import zlib
from collections import Counter

import pytest

from tabkit.llm import importance, ranks
from tests.llm.odd_rows import documents, plain_words, saved


def _features(text):
    words = plain_words(text)
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def _expected(docs, target, percent=5):
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(_features(text))
    for text in target:
        t.update(_features(text))
    s_all, t_all = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all)))
    rows = []
    for doc_id, text in docs:
        key = f"42:{'' if doc_id is None else doc_id}"
        h = int(hashlib.sha256(key.encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, _features(text)))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(_features(text)), weight, score, len(plain_words(text))))
    able = sorted((-r[3], r[0] is None, r[0] or 0) for r in rows if r[4] >= 20)
    drawn = {(None if unnamed else i): n for n, (_, unnamed, i) in enumerate(able[: percent * len(able) // 100], 1)}
    return [(*r[:4], drawn.get(r[0]) if r[4] >= 20 else None) for r in rows]


def test_every_document_equals_a_plain_version(spark, tmp_path):
    pick = random.Random(4)
    texts = [" ".join(pick.choices(["Red", "green", "blue", "ocre", "É", "x1"], k=pick.randrange(60))) for _ in range(150)]
    docs = documents(spark, texts)
    target = [" ".join(["blue ocre"] * 20), None, "Red"]
    folder = saved(tmp_path, documents=docs, benchmark=spark.createDataFrame([("a", t) for t in target], "item_id string, text string"))
    got = importance.document_importance(spark, folder).select("doc_id", "n_features", "weight", "score", "rank").collect()
    expected = _expected([(r.doc_id, r.text) for r in docs.collect()], target)
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert any(r[4] for r in expected)


def test_empty_tables(spark):
    docs = documents(spark)
    assert importance.resample(docs.limit(0), docs).isEmpty()
    assert importance.resample(docs, docs.limit(0), percent=100).where("rank is null and n_words >= 20").isEmpty()


@pytest.mark.parametrize("most", [0, 3, 70_000, 2**62])
def test_radix_ranks_equal_a_sort(spark, monkeypatch, most):
    monkeypatch.setattr(ranks, "BLOCK", 50)  # many blocks
    pick = random.Random(most)
    rows = [(7 * i, pick.randint(-most, most), pick.randint(0, 2)) for i in range(700)]
    frame = spark.createDataFrame(rows, "row long, a long, b int")
    got = {r.row: r.rank for r in ranks.radix_ranks(frame, "row", ["a", "b"]).collect()}
    assert got == {row: n for n, (_, _, row) in enumerate(sorted((a, b, row) for row, a, b in rows), 1)}
