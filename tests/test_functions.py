"""Column expressions on small hand-made rows, odd ones included."""

from pyspark.sql import functions as F

from tabkit.functions.casts import decimal_or_null, integer_or_null
from tabkit.functions.names import snake_name
from tabkit.functions.text import split_tokens, strip_one_cr


def _tokens(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    rows = df.select("i", split_tokens(F.col("line")).alias("t")).orderBy("i").collect()
    return [list(r["t"]) for r in rows]


def test_split_follows_the_classic_rule(spark):
    lines = ["a  b", " a", "a  ", "", "   ", "a\tb", "A a, a", "x\r", "x\r\r", "a b c", "a b \r"]
    assert _tokens(spark, lines) == [
        ["a", "", "b"],
        ["", "a"],
        ["a"],
        [""],
        [],
        ["a\tb"],
        ["A", "a,", "a"],
        ["x"],
        ["x\r"],
        ["a b", "c"],
        ["a", "b"],
    ]


def test_strip_one_cr_removes_only_one_trailing_cr(spark):
    df = spark.createDataFrame([("a\r",), ("a\r\r",), ("a\rb",), ("",)], "s string")
    assert [r[0] for r in df.select(strip_one_cr(F.col("s"))).collect()] == ["a", "a\r", "a\rb", ""]


def test_lenient_casts(spark):
    values = ["1", "+2", "-3", "01", "1.0", "NA", "??", " 1", "38,5", "38.5", "38.", ".5", None, "99999999999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(integer_or_null(F.col("v")).alias("i"), decimal_or_null(F.col("v")).alias("d")).collect()
    assert [r["i"] for r in got] == [1, 2, -3, 1, None, None, None, None, None, None, None, None, None, None]
    assert [r["d"] for r in got] == [1.0, 2.0, -3.0, 1.0, 1.0, None, None, None, None, 38.5, None, None, None, 99999999999.0]


def test_snake_names():
    assert snake_name("surgery?") == "surgery"
    assert snake_name("rectal examination - feces") == "rectal_examination_feces"
    assert snake_name("Hospital Number") == "hospital_number"
    assert snake_name("nasogastric reflux PH") == "nasogastric_reflux_ph"
    assert snake_name("lesion_1") == "lesion_1"
