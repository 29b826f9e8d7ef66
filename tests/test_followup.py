"""Repair, alerts, follow-up and call lists on small made-up surveys."""

import datetime as dt

from tabkit import storage
from tabkit.plans import outbreaks, repair
from tabkit.plans.survey import SCREENING_COLUMNS, SCREENING_SCHEMA

MONDAY = dt.datetime(2021, 3, 1)


def _survey(spark, *answers):
    """Complete responses of made-up people; each answer changes some columns."""
    plain = {c: "No" for c in SCREENING_COLUMNS} | {"name": "Ana", "age": 30, "sex": "F", "clinic": "Norte"}
    rows = []
    for i, answer in enumerate(answers):
        row = plain | {"response_id": i, "submitted_at": MONDAY, "received_at": MONDAY} | answer
        rows.append([row[c] for c in SCREENING_COLUMNS])
    return spark.createDataFrame(rows, SCREENING_SCHEMA)


def test_spellings_are_united_and_unreadable_values_kept(spark):
    spellings = {"Si": True, "sí": True, " SÍ ": True, "S": True, "N ": False, "ño": False, "quizá": None, "": None, " \t": None, None: None}
    rows = [{"fever": text, "response_id": i} for i, text in enumerate(spellings)]
    rows += [{"response_id": 50, "sex": "\xa0f", "age": 999, "name": " José  　Paz ", "clinic": "policlínico  a"}] * 2
    rows += [{"response_id": 51, "sex": "X", "age": None, "name": " ", "clinic": None, "cough": "tal vez"}]
    paths = repair.write_repaired(_survey(spark, *rows), storage.fresh_folder(spark, "test", "repair"))
    got = {r.response_id: r for r in spark.read.parquet(paths["responses"]).collect()}
    assert len(got) == len(spellings) + 2 == spark.read.parquet(paths["responses"]).count()
    assert [got[i].fever for i in range(len(spellings))] == list(spellings.values())
    assert (got[50].name, got[50].clinic, got[50].sex, got[50].age) == ("José Paz", "POLICLÍNICO A", "F", None)
    assert (got[51].name, got[51].clinic, got[51].sex, got[51].cough) == (None, None, None, None)
    lost = {tuple(r) for r in spark.read.parquet(paths["unreadable"]).collect()}
    assert lost == {(list(spellings).index("quizá"), "fever", "quizá"), (51, "sex", "X"), (51, "cough", "tal vez")}


def _week(n, cases, clinic="Norte"):
    return [{"submitted_at": MONDAY + dt.timedelta(weeks=n, days=k % 7), "fever": "Si", "clinic": clinic} for k in range(cases)]


def test_weeks_without_responses_count_as_zero(spark):
    # eight weeks with one case in all, then a gap, then two cases
    got = outbreaks.alerts(_survey(spark, *_week(0, 1), *_week(12, 2), *_week(13, 2))).collect()
    assert [(r.week, r.cases, r.usual, r.threshold) for r in got] == [
        (dt.date(2021, 5, 24), 2, 0.0, 0.0),
        (dt.date(2021, 5, 31), 2, 0.25, 1.664214),
    ]


def test_no_alert_if_cases_equal_the_threshold_or_a_clinic_is_new(spark):
    steady = [row for n in range(9) for row in _week(n, 3)]
    assert outbreaks.alerts(_survey(spark, *steady)).isEmpty()
    assert outbreaks.alerts(_survey(spark, *_week(0, 1), *_week(7, 50))).isEmpty()
    alert = outbreaks.alerts(_survey(spark, *steady, *_week(8, 1, " norte "))).collect()
    assert [(r.clinic, r.cases, r.threshold) for r in alert] == [("NORTE", 4, 3.0)]


def test_both_ends_of_the_fourteen_days_count(spark):
    after = lambda **gap: MONDAY + dt.timedelta(**gap)
    micro = dt.timedelta(microseconds=1)
    got = outbreaks.follow_up(
        _survey(
            spark,
            {"name": "Ana  Paz", "contact": "Si"},
            {"name": " ANA PAZ", "submitted_at": after(days=14), "cough": "Si"},
            {"name": "ana paz", "submitted_at": after(days=14) + micro, "fever": "Si"},
            {"name": "ana paz", "submitted_at": MONDAY - micro, "fever": "Si"},
            {"name": "Eva", "contact": "Si", "fever": "Si"},
            {"name": "Luz", "contact": "Si", "submitted_at": after(days=3)},
            {"name": "Luz", "contact": "si", "submitted_at": MONDAY, "fever": "Si"},
            {"name": " ", "contact": "Si"},
        )
    ).collect()
    assert sorted(map(tuple, got)) == [
        ("ana paz", MONDAY, 2, after(days=14), 14),
        ("eva", MONDAY, 1, MONDAY, 0),
        ("luz", after(days=3), 1, None, None),
    ]


def test_people_with_a_contact_do_not_pass_through_the_driver(spark):
    got = outbreaks.follow_up(_survey(spark, {"name": "Ana", "contact": "Si"}, {"name": "Eva"}))
    assert len(got.collect()) == 1
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()
