"""Phrases and keywords of small made-up texts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabkit import storage
from tabkit.plans import phrases


def test_phrases_equal_a_plain_count(spark):
    pick = random.Random(3)
    vocabulary = ["la"] * 30 + ["buen", "día", "a", "Ñu", "x"] * 3
    lines = [" - ".join(pick.choices(vocabulary, k=pick.randrange(12))) + ", buen día 12" * (i % 4 == 0) for i in range(200)]
    lines += ["a a a", "", None, "4 5"]
    pairs = Counter()
    for line in lines:
        words = [w for w in (line or "").lower().replace("í", "í").replace(",", "").replace("-", "").split() if w.isalpha()]
        pairs.update(zip(words, words[1:]))
    n, first, second = sum(pairs.values()), Counter(), Counter()
    for (a, b), count in pairs.items():
        first[a] += count
        second[b] += count
    expected = {}
    for (a, b), k in pairs.items():
        if k >= 5 and k > first[a] * second[b] / n:
            rows, columns = (first[a], n - first[a]), (second[b], n - second[b])
            seen = ((k, first[a] - k), (second[b] - k, n - first[a] - second[b] + k))
            terms = (o * math.log(o * n / (rows[i] * columns[j])) for i, x in enumerate(seen) for j, o in enumerate(x) if o)
            expected[a, b] = (k, round(2 * sum(terms), 3))
    got = phrases.phrases(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert {(r["first"], r["second"]): (r["count"], r["score"]) for r in got} == expected and expected
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    assert got[0]["first"] == "buen" and got[0]["second"] == "día"


def test_no_phrases_in_an_empty_table(spark):
    assert phrases.phrases(spark.createDataFrame([], "line string")).isEmpty()


def test_keywords_of_files_in_a_folder(spark, tmp_path):
    texts = {3: "el pez pez\nEL sol", 12: "el gato, gato", 7: "el sol\n"}
    for number, text in texts.items():
        (tmp_path / f"story-{number}.txt").write_text(text)
    got = {(r.file_id, r["rank"]): (r.word, r["count"], r.files, r.score) for r in phrases.folder_keywords(spark, str(tmp_path)).collect()}
    assert got == {
        (3, 1): ("pez", 2, 1, round(2 * math.log(3), 6)),
        (3, 2): ("sol", 1, 2, round(math.log(1.5), 6)),
        (7, 1): ("sol", 1, 2, round(math.log(1.5), 6)),
        (12, 1): ("gato", 2, 1, round(2 * math.log(3), 6)),
    }


def test_a_file_without_an_id_is_an_error(spark):
    folder = storage.fresh_folder(spark, "test", "unnamed")
    spark.createDataFrame([("x",)], "value string").write.text(folder)
    with pytest.raises(Exception, match="no file id"):
        phrases.folder_keywords(spark, folder, r"story-([0-9]+)").collect()


def test_lines_are_split_into_words_once(spark):
    lines = spark.createDataFrame([(1, "Sí, no"), (1, "7"), (2, None)], "file_id long, line string")
    words = phrases.file_words(lines)
    assert {tuple(r) for r in words.collect()} == {(1, "sí"), (1, "no")}
    assert words._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_keywords_read_the_lines_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(number):
        read.add(1)
        return number

    # made-up lines: one file has no id, one has no word, one line comes twice
    rows = [(1, "pez sol"), (1, "pez sol"), (None, "sol"), (2, None), (2, "7"), (2, "")]
    lines = spark.createDataFrame(rows, "file_id long, line string").withColumn("file_id", counted("file_id"))
    got = {(r.file_id, r["rank"]): (r.word, r["count"], r.files, r.score) for r in phrases.keywords(lines).collect()}
    assert got == {
        (1, 1): ("pez", 2, 1, round(2 * math.log(3), 6)),
        (1, 2): ("sol", 2, 2, round(2 * math.log(1.5), 6)),
        (None, 1): ("sol", 1, 2, round(math.log(1.5), 6)),
    }
    assert read.value == len(rows)


def test_no_keywords_in_an_empty_table(spark):
    assert phrases.keywords(spark.createDataFrame([], "file_id long, line string")).isEmpty()
