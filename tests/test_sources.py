"""Readers and writers: exact round trips on small made-up tables."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tabkit import storage
from tabkit.sources.records import (
    RECORD_FIELDS,
    load_by_kind,
    parse_record_lines,
    read_records_csv,
    records_to_csv,
    rewrite_line_as_csv,
)


def _lines(spark, lines):
    return spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id bigint, line string")


def test_record_parsing_edge_cases(spark):
    lines = ["2 ? 5", "1  3", "", "\r", "a b\r", " x", "1.0 NA 38,5 ?? a\tb", " ".join(str(i) for i in range(30)), "1 2 "]
    got = {r["line_id"]: r for r in parse_record_lines(_lines(spark, lines)).collect()}
    assert set(got) == {0, 1, 4, 5, 6, 7, 8}  # empty lines give no record
    assert (got[0]["surgery"], got[0]["age"], got[0]["hospital_number"]) == ("2", None, "5")
    assert (got[1]["surgery"], got[1]["age"], got[1]["hospital_number"]) == ("1", None, "3")
    assert (got[4]["surgery"], got[4]["age"], got[4]["hospital_number"]) == ("a", "b", None)
    assert (got[5]["surgery"], got[5]["age"]) == (None, "x")
    assert [got[6][c] for c in ("surgery", "age", "hospital_number", "rectal_temperature", "pulse")] == [
        "1.0", "NA", "38,5", "??", "a\tb"
    ]
    assert got[7]["cp_data"] == "27"  # fields after the 28th are ignored
    assert (got[8]["surgery"], got[8]["age"], got[8]["hospital_number"]) == ("1", "2", None)


def test_line_rewrite_keeps_length(spark):
    rows = _lines(spark, ["1 ? 3", "a,b ?\t", ""]).select(rewrite_line_as_csv(F.col("line")).alias("c")).collect()
    assert [r["c"] for r in rows] == ["1, ,3", "a,b, \t", ""]


def test_records_csv_round_trip_with_header_and_crlf(spark):
    lines = ["1 2 3 ? 5", "1  3", "x 38,5 a\tb", ""]
    records = parse_record_lines(_lines(spark, lines)).drop("line_id")
    target = storage.job_path(spark, "test", "records-csv")
    first = records_to_csv(records, target)
    second = records_to_csv(records, target)
    assert first != second and storage.latest_version(spark, target) == second
    raw = [r["value"] for r in spark.read.option("lineSep", "\n").text(second).collect()]
    assert all(v.endswith("\r") for v in raw)
    assert any(v.startswith(",".join(RECORD_FIELDS[:3])) for v in raw)
    back = read_records_csv(spark, second)
    assert sorted(back.collect(), key=str) == sorted(records.collect(), key=str)


def test_load_by_kind(spark):
    folder = tempfile.mkdtemp(prefix="tabkit-kind-")
    with open(os.path.join(folder, "part.data"), "w") as f:
        f.write("1 2 ? 4\n\n2 1 3 5\r\n")
    rows = load_by_kind(spark, "data_file", folder).collect()
    assert len(rows) == 2 and rows[0]["hospital_number"] is None and rows[1]["rectal_temperature"] == "5"
    with pytest.raises(ValueError):
        load_by_kind(spark, "excel_file", folder)
