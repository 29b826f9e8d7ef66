"""Odd documents, made up for the tests, and plain versions of what words are."""

import re

from tests.llm.test_operators import DOCS

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_words(text):
    return re.findall(WORDS, (text or "").translate(_LOWER))


def documents(spark, texts=(), extra="n_words string, row string, spans string, form string, label int"):
    """The odd rows and more ``texts``, with further columns named like the operators' own."""
    rows = [*((i, t) for i, t in DOCS), *((100 + i, t) for i, t in enumerate(texts))]
    width = len(extra.split(","))
    return spark.createDataFrame([(i, t, *[None] * width) for i, t in rows], f"doc_id long, text string, {extra}")


def saved(folder, **tables):
    """The folder with the tables written to it."""
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
