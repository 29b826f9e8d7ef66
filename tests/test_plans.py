"""The physical plans keep the properties the jobs rely on at scale."""

import re


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_record_lines_are_split_once(spark, tables_small):
    from tabkit.plans import colic

    for job in (colic.prepare_labeled, colic.complete_records, colic.outcome_filter):
        plan = _plan(job(spark, tables_small))
        assert plan.count("split(") == 1, job.__name__


def test_flag_filters_reach_the_scan(spark, tables_small):
    from tabkit.plans import survey

    plan = _plan(survey.contact_names(spark, tables_small))
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(contact,Si\)", plan)


def test_top_k_is_not_a_full_sort(spark, tables_small):
    from tabkit.plans import survey

    assert "TakeOrderedAndProject" in _plan(survey.youngest_fifty(spark, tables_small))


def test_group_counts_aggregate_before_the_shuffle(spark, tables_small):
    from tabkit.plans import survey

    plan = _plan(survey.people_by_clinic(spark, tables_small))
    assert "partial_count" in plan


def test_answers_from_written_complete_rows_read_only_their_columns(spark, tables_small):
    from tabkit import storage
    from tabkit.plans import survey

    loaded = survey.load_screening(spark, tables_small)
    paths = survey.write_answers(spark, loaded, storage.fresh_folder(spark, "test", "narrow"))
    answers = survey.survey_questions(loaded, complete=spark.read.parquet(paths["complete_rows"]))
    plan = _plan(answers.contact_names)
    assert "ReadSchema: struct<response_id:bigint,name:string,contact:string>" in plan
    assert "EqualTo(contact,Si)" in plan
