"""Rows left out by their id."""

from pyspark.sql import functions as F

from tabkit.llm.sieve import sieve, without


def test_listed_ids_pass_and_few_others(spark):
    ids = spark.range(0, 30_000, 3)
    passed = spark.range(30_000).where(sieve(ids)(F.col("id")))
    assert ids.join(passed, "id", "left_anti").isEmpty()
    assert passed.count() < 10_100


def test_without_keeps_rows_that_have_no_id(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d"), (-5, None)], "doc_id long, text string")
    left = lambda *ids: sorted((r.text or "") for r in without(rows, spark.createDataFrame([(i,) for i in ids], "other long")).collect())
    assert left(2, -5, None, 99) == ["a", "d"]
    assert left() == ["", "a", "b", "c", "d"]
