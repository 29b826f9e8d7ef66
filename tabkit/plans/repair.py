"""Survey responses as a typed table that later analyses can trust.

Copies of a response collapse, spelling variants are united and codes that stand for "not
known" become null.  No response is dropped for its gaps.  Values that can't be read are
kept in a table of their own, so that nothing typed by hand is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit import storage
from tabkit.functions.names_text import composed
from tabkit.functions.text import single_spaced, trimmed, without_accents
from tabkit.plans.survey import FLAG_COLUMNS, load_screening

# The age that was entered when it wasn't known.
UNKNOWN_AGE = 999
YES_WORDS = ("si", "s")
NO_WORDS = ("no", "n")
SEXES = ("F", "M")


def flag_value(answer: Column) -> Column:
    """A yes/no answer in lower case without accents as a boolean; null if it can't be read."""
    return F.when(answer.isin(*YES_WORDS), True).when(answer.isin(*NO_WORDS), False)


def repaired(rows: DataFrame) -> DataFrame:
    """One typed row per ``response_id``, with the values that couldn't be read in
    ``unreadable``: an array of their ``column`` and ``value``.

    Rows with the same id are copies, so whichever comes first stays.
    """
    tidy = lambda column: F.nullif(single_spaced(composed(F.col(column))), F.lit(""))
    answer = {"sex": F.upper(trimmed(F.col("sex"))), **{c: without_accents(trimmed(F.col(c))) for c in FLAG_COLUMNS}}
    # each answer is made comparable once, whatever is then asked of it
    spelled = rows.withColumns({f"{c}_answer": value for c, value in answer.items()})
    read = {c: flag_value(F.col(f"{c}_answer")) for c in FLAG_COLUMNS}
    read["sex"] = F.when(F.col("sex_answer").isin(*SEXES), F.col("sex_answer"))
    lost = [
        F.when(read[c].isNull() & (F.col(f"{c}_answer") != ""), F.struct(F.lit(c).alias("column"), F.col(c).alias("value")))
        for c in answer
    ]
    typed = spelled.select(
        "response_id",
        "submitted_at",
        "received_at",
        tidy("name").alias("name"),
        F.nullif(F.col("age"), F.lit(UNKNOWN_AGE)).alias("age"),
        read["sex"].alias("sex"),
        F.upper(tidy("clinic")).alias("clinic"),
        *(read[c].alias(c) for c in FLAG_COLUMNS),
        F.array_compact(F.array(*lost)).alias("unreadable"),
    )
    return typed.dropDuplicates(["response_id"])


def write_repaired(rows: DataFrame, folder: str) -> dict[str, str]:
    """Write the repaired responses and the values that couldn't be read as tables under
    ``folder`` (a new folder), and return the path of each.  The input is read once."""
    spark = rows.sparkSession
    paths = {name: f"{folder}/{name}" for name in ("responses", "unreadable")}
    repaired(rows).write.parquet(paths["responses"])
    lost = spark.read.parquet(paths["responses"]).select("response_id", F.inline("unreadable"))
    lost.write.parquet(paths["unreadable"])
    return paths


def repaired_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The survey's responses, typed and one row each.  Sex and yes/no values that
    couldn't be read are in the table ``unreadable`` beside the written responses, in a
    new folder of the session's shared folder."""
    folder = storage.fresh_folder(spark, "tables", "repaired-responses")
    return spark.read.parquet(write_repaired(load_screening(spark, tables_dir), folder)["responses"]).drop("unreadable")
