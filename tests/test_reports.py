"""What the survey and the record preparation deliver beside their returned rows."""

from tabkit import storage
from tabkit.plans import colic, survey


def test_preparation_reports(spark, tables_small):
    records = colic.load_records(spark, tables_small)
    paths = colic.write_diagnostics(records, storage.fresh_folder(spark, "test", "reports"))
    read = lambda name: spark.read.parquet(paths[name])
    assert read("rows_removed").collect() == colic.removal_counts(records).collect()
    assert {r["outcome"] for r in read("outcomes").collect()} == {r["outcome"] for r in records.select("outcome").distinct().collect()}
    assert read("preview").count() == 10 and read("schema").count() == len(records.columns)


def test_sorted_answers_are_in_order(spark, tables_small):
    ages = [r["age"] for r in survey.diabetic_women_ages(spark, tables_small).collect()]
    assert ages == sorted(ages)
    youngest = [(r["age"], r["response_id"]) for r in survey.youngest_fifty(spark, tables_small).collect()]
    assert youngest == sorted(youngest)


def test_deduplicated_report_shuffles_short_rows(spark, tables_small):
    plan = survey.screening_dedup_report(spark, tables_small)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
