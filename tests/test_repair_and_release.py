"""Repaired records, the word index, risk factors, the shared survey and the worth of
fields, on small made-up rows."""

import datetime as dt
import math
import random

import pytest

from tabkit import storage
from tabkit.plans import record_repair, release, risks, search_index, worth
from tabkit.plans.colic import FIELD_COLUMNS, PREPARED_COLUMNS
from tabkit.plans.survey import SCREENING_COLUMNS, SCREENING_SCHEMA

MAY = dt.datetime(2021, 5, 31, 23, 59, 59)


def _survey(spark, answers):
    plain = {c: "No" for c in SCREENING_COLUMNS} | {"name": "Ana", "age": 30, "sex": "F", "clinic": "Norte"}
    plain |= {"submitted_at": MAY, "received_at": MAY}
    return spark.createDataFrame([[(plain | {"response_id": i} | a)[c] for c in SCREENING_COLUMNS] for i, a in enumerate(answers)], SCREENING_SCHEMA)


def test_records_are_realigned_and_counted_once(spark):
    good = ["1", "9", "530101", "38,50"] + ["?"] * 24
    odd = ["1.5", "1,0", "9" * 30, "NA"] + ["-0", "9" * 400] + ["?"] * 22
    lines = ["\t".join(good) + "\r", " " + "  ".join(good).replace("38,50", "38.5"), " ".join(odd), "", " \t", " ".join(good[:27]), " ".join([*good, "?"])]
    frame = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    paths = record_repair.write_repaired_records(frame, storage.fresh_folder(spark, "test", "records"))
    rows = {r.line_id: r for r in spark.read.parquet(paths["records"]).collect()}
    assert set(rows) == {0, 2} and (rows[0].copies, rows[2].copies) == (2, 1)
    assert [rows[0][c] for c in FIELD_COLUMNS[:5]] == [1, 9, 530101, 38.5, None]
    assert [rows[2][c] for c in FIELD_COLUMNS[:6]] == [None, 1, None, None, 0.0, None]
    assert math.copysign(1, rows[2].pulse) == 1
    lost = {(r.line_id, r.column, r.value) for r in spark.read.parquet(paths["unreadable"]).collect()}
    assert lost == {(2, FIELD_COLUMNS[k], odd[k]) for k in (0, 2, 3, 5)}
    assert {(r.line_id, r.fields) for r in spark.read.parquet(paths["unusable"]).collect()} == {(5, 27), (6, 29)}


def test_sections_of_a_file_are_put_together(spark):
    lines = [(1, n, "Sí, sí no" if n % 2 else "no. 7") for n in range(25)] + [(1, 3, "no"), (2, 0, "7 !")]
    frame = spark.createDataFrame(lines, "file_id long, line_no long, line string")
    index = search_index.write_index(frame, storage.fresh_folder(spark, "test", "index"), section_lines=10)
    assert index.where("word = 'no'").count() == 3
    got = {(r.word, r.file_id): (r["count"], r.lines) for r in search_index.places(index).collect()}
    assert got == {("no", 1): (26, list(range(25))), ("sí", 1): (24, list(range(1, 25, 2)))}
    assert [r.lines for r in search_index.find_word(index, "sí").collect()] == [list(range(1, 25, 2))]


def test_words_are_grouped_where_their_section_is(spark, capsys):
    # made-up rows, some without a text or a number and one that comes twice
    rows = [(1, 0, "a b a"), (1, 0, "a b a"), (1, 1, None), (1, 2, ""), (1, None, "b"), (1, 12, "b"), (None, 5, "a"), (2, 30, "a")]
    frame = spark.createDataFrame(rows, "file_id long, line_no long, line string")
    search_index.section_words(frame, section_lines=10).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "hashpartitioning(file_id" in plan
    index = search_index.write_index(frame, storage.fresh_folder(spark, "test", "index"), section_lines=10)
    stored = {(r.word, r.file_id, r.section): r.sections for r in index.collect()}
    assert stored == {("a", None, 0): 1, ("a", 1, 0): 1, ("a", 2, 3): 1, ("b", 1, None): 3, ("b", 1, 0): 3, ("b", 1, 1): 3}
    got = {(r.word, r.file_id): (r["count"], r.lines) for r in search_index.places(index).collect()}
    assert got == {("a", None): (1, [5]), ("a", 1): (4, [0]), ("a", 2): (1, [30]), ("b", 1): (4, [0, 12])}


def test_a_confounded_factor_loses_its_effect(spark):
    """Travellers are older, and only age goes with symptoms."""
    groups = [(20, "Si", 1, 9), (20, "No", 10, 90), (70, "Si", 50, 50), (70, "No", 5, 5)]
    answers = [{"age": age, "travelled": t, "fever": "Si" if k < ill else "no"} for age, t, ill, well in groups for k in range(ill + well)]
    got = {r.factor: r for r in risks.odds_ratios(risks.counts_by_stratum(_survey(spark, answers))).collect()}
    row = got["travelled"]
    assert (row.with_ill, row.with_well, row.without_ill, row.without_well) == (51, 59, 15, 95)
    assert row.crude == pytest.approx(51 * 95 / (59 * 15)) and row.adjusted == pytest.approx(1.0)
    assert row.low < 1 < row.high and row.low * row.high == pytest.approx(1.0)
    assert (got["hiv"].with_ill, got["hiv"].crude, got["hiv"].adjusted, got["hiv"].low) == (0, None, None, None)


def test_details_that_few_people_share_are_left_out(spark):
    people = lambda n, prefix="p", **other: [{"name": f"{prefix}{k}"} | other for k in range(n)]
    answers = people(10) + people(9, clinic="Sur") + people(1, "q", clinic="Este") + people(9, age=999) + people(9, sex="M")
    answers += people(3, "r", sex="M", submitted_at=MAY + dt.timedelta(seconds=1)) + [{"name": " P0 ", "age": 999}]
    survey = _survey(spark, answers)
    paths = release.write_release(survey.unionAll(survey), storage.fresh_folder(spark, "test", "release"))
    rows = spark.read.parquet(paths["release"]).groupBy("level", *release.DETAILS).count().collect()
    month = dt.date(2021, 5, 1)
    assert {tuple(r) for r in rows} == {(1, month, "NORTE", "F", 30, 10), (2, month, None, "F", 30, 10), (3, None, None, "M", 30, 12)}
    assert {tuple(r) for r in spark.read.parquet(paths["report"]).collect()} == {(1, 10), (2, 10), (3, 12), (None, 10)}


def _records(spark, n, label):
    """Made-up prepared rows in which only the pulse tells the outcome."""
    pick = random.Random(5)
    rows = []
    for i in range(n):
        row = {c: str(pick.randint(1, 3)) for c in PREPARED_COLUMNS} | {"line_id": i, "rectal_temperature": 38.0, "label": label(i), "pain": None}
        rows.append([(row | {"pulse": str(40 + 60 * (label(i) == 2))})[c] for c in PREPARED_COLUMNS] + [i % 3 > 0])
    kinds = {"line_id": "long", "rectal_temperature": "double", "label": "int"}
    return spark.createDataFrame(rows, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in PREPARED_COLUMNS) + ", is_train boolean")


def test_only_the_telling_field_is_worth_something(spark):
    got = {r.field: r for r in worth.worth(_records(spark, 300, lambda i: 1 + i % 2)).collect()}
    assert len(got) == 23 and {(r.test_rows, r.right) for r in got.values()} == {(100, 100)}
    assert got["pulse"].lost > 0.3 and got["rectal_temperature"].lost == got["pain"].lost == 0
    assert max(r.lost for f, r in got.items() if f != "pulse") < 0.05


def test_worth_without_a_choice_or_rows(spark):
    assert {tuple(r)[1:] for r in worth.worth(_records(spark, 30, lambda i: 2)).collect()} == {(10, 10, 10, 0.0)}
    assert {tuple(r)[1:] for r in worth.worth(_records(spark, 1, lambda i: 2).limit(0)).collect()} == {(0, 0, 0, None)}


def test_shuffled_values_are_all_handed_on(spark):
    rows = _records(spark, 200, lambda i: 1)
    got = worth.shuffled_fields(rows, block_rows=30).where("field = 'abdomen'")
    assert got.count() == 200
    assert sorted(r.value for r in got.collect()) == sorted(r.abdomen for r in rows.collect())
