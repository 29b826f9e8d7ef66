"""License notices in documents."""

from tabkit.llm import licenses
from tests.llm.odd_rows import documents, plain_words, saved

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
MIT = next(n.text for n in licenses.NOTICES if n.label == "mit" and not n.phrase)
TEXTS = [
    "Released under the MIT License.",
    "under the mit license; UNDER THE MIT LICENSE, under the mit licence",
    "cc-by-nc cc by nc CC BY-NC 4.0, apache license (version 2.0)",
    "under the\nmit\tlicense",
    "by nc",
    "cc by nc " * 5000,
    MIT,
    MIT.replace("without restriction", "with no restriction at all").replace("copy, modify, ", ""),
    "it " + " ".join(MIT.split()[:9]),
]


def _expected(doc_id, text):
    words = plain_words(text)
    starts, labels = [], set()
    for phrase, label in PHRASES.items():
        phrase = phrase.split()
        here = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        starts += here
        labels |= {label} if here else set()
    return doc_id, len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))


def test_phrases_equal_a_plain_search(spark, tmp_path):
    docs = documents(spark, TEXTS)
    got = licenses.document_licenses(spark, saved(tmp_path, documents=docs)).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted((_expected(r.doc_id, r.text) for r in docs.collect()), key=str)
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} for r in got)


def test_changed_notices_are_found(spark):
    found = {r.doc_id: r.spans for r in licenses.find_licenses(documents(spark, TEXTS)).collect()}
    (whole,), (changed,) = found[106], found[107]
    assert (whole.label, whole.first, whole.last, whole.found) == ("mit", 0, len(plain_words(MIT)) - 1, 1.0)
    assert changed.label == "mit" and 0.6 <= changed.found < 1
    assert not found[108]  # too little of the notice


def test_every_copy_of_a_notice_is_one_span(spark):
    docs = spark.createDataFrame([(1, f"{MIT} and then {MIT}")], "doc_id long, text string")
    (row,) = licenses.find_licenses(docs).collect()
    n = len(plain_words(MIT))
    assert [(s.first, s.last) for s in row.spans] == [(0, n - 1), (n + 2, 2 * n + 1)]


def test_empty_table(spark):
    assert licenses.find_licenses(documents(spark).limit(0)).isEmpty()
