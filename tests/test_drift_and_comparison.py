"""Drift of colic records and the comparison of classifiers, on made-up records."""

import datetime as dt
import math
import random

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql import functions as F
from tabkit.plans import compare, drift
from tabkit.sources.records import RECORD_FIELDS

MAY, JUNE = dt.date(2021, 5, 1), dt.date(2021, 6, 1)


def test_absent_and_unseen_categories(spark):
    rows = [(MAY, True, "1")] * 3 + [(MAY, True, None)] + [(JUNE, False, "1")] * 1 + [(JUNE, False, "9")] * 1
    frame = spark.createDataFrame(rows, "month date, is_train boolean, code string")
    got = {r.month: r for r in drift.stability(frame, {"code": "Code"}).collect()}
    assert (got[MAY].rows, got[MAY].unseen, got[MAY].psi) == (4, 0, 0.0)
    term = lambda p, q: (p - q) * math.log(p / q)
    assert (got[JUNE].rows, got[JUNE].unseen, got[JUNE].feature) == (2, 1, "Code")
    assert got[JUNE].psi == pytest.approx(term(0.5, 0.75) + term(0.0001, 0.25) + term(0.5, 0.0001))


def test_no_index_without_training_rows(spark):
    frame = spark.createDataFrame([(MAY, False, "1")], "month date, is_train boolean, code string")
    assert [tuple(r) for r in drift.stability(frame, {"code": "Code"}).collect()] == [(MAY, "Code", 1, 1, None)]


def _record(pick, outcome):
    """A made-up record line in which a fast pulse goes with death."""
    fields = {name: str(pick.randint(1, 3)) for name in RECORD_FIELDS}
    fields |= {"rectal temperature": "38.1", "outcome": str(outcome), "pulse": str(pick.randint(40, 60) + 50 * (outcome == 2)), "total protein": "?"}
    return " ".join(fields[name] for name in RECORD_FIELDS)


def test_models_score_after_an_observed_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    rows = [(float(i % 2), Vectors.dense(i % 2, i % 5)) for i in range(40)]
    train = spark.createDataFrame(rows, [compare.TARGET, "features"])
    for name in compare.RIVALS:
        assert compare.fitted(name, train).transform(train).where(f"prediction = {compare.TARGET}").count() == 40


def test_training_rows_are_dealt_out_evenly(spark):
    """Also from a single file, and if one line makes up half of them."""
    rows = spark.range(1000).selectExpr("if(id < 500, 'same', cast(id as string)) as line_id", "id < 0 as is_train").coalesce(1)
    parts = [len(p) for p in compare.dealt(rows, task_rows=100).rdd.glom().collect()]
    assert len(parts) == 11 and sum(parts) == 1000 and max(parts) < 200
    assert compare.dealt(rows).exceptAll(rows).count() == 0


def test_categories_and_medians_come_from_training_rows(spark):
    pick = random.Random(2)
    lines = spark.createDataFrame([(_record(pick, 1 + i % 2),) for i in range(40)], "line string").selectExpr("line", "line as line_id")
    rows = compare.numbers_and_codes(compare.split_rows(compare.labeled_rows(compare.parse_record_lines(lines))))
    size = lambda df: len(compare.with_features(df).where("not is_train").first()["features"])
    odd = rows.where("not is_train").withColumn("abdomen", compare.F.lit("77"))
    assert size(rows.where("is_train").unionByName(odd)) == size(rows)
