"""A copy of the survey that can be shared, in which nobody can be recognised.

Names, ids and exact times are left out.  What remains of a person's details is shown only
if enough differently named people share it; otherwise the clinic is left out, then the
month, and at last the response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit import storage
from tabkit.functions.flags import flag_set
from tabkit.functions.names_text import composed
from tabkit.functions.text import single_spaced, trimmed
from tabkit.operators.cleaning import complete_rows
from tabkit.plans.outbreaks import MICROS_PER_DAY, clinic_name
from tabkit.plans.repair import UNKNOWN_AGE
from tabkit.plans.survey import FLAG_COLUMNS, load_screening

LEAST_PEOPLE = 10
DETAILS = ("month", "clinic", "sex", "age_from")
# The details that are shown at each level.
LEVELS = {1: DETAILS, 2: ("month", "sex", "age_from"), 3: ("sex", "age_from")}
# Stands for an unknown age while responses are grouped; no age is rounded to it.
_NO_AGE = -1


def month_start(time: Column) -> Column:
    """The first day of the month (UTC)."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(time) / MICROS_PER_DAY).cast("int")), "month")


def details(responses: DataFrame) -> DataFrame:
    """Each complete response once, with its details made coarse, the ``person`` who gave it
    and the flags as booleans."""
    return responses.dropDuplicates(["response_id"]).select(
        "response_id",
        F.lower(single_spaced(composed(F.col("name")))).alias("person"),
        month_start(F.col("submitted_at")).alias("month"),
        clinic_name(F.col("clinic")).alias("clinic"),
        F.upper(trimmed(composed(F.col("sex")))).alias("sex"),
        F.when(F.col("age") == UNKNOWN_AGE, _NO_AGE).otherwise(F.floor(F.col("age") / 10) * 10).cast("int").alias("age_from"),
        *(flag_set(c).alias(c) for c in FLAG_COLUMNS),
    )


def levels(people: DataFrame, least: int = LEAST_PEOPLE) -> DataFrame:
    """The level at which each combination of details can be shown; those without a level
    are withheld.  ``people`` has the details and the ``person``, each combination once."""
    left, found = people, []
    for level, shown in LEVELS.items():
        safe = left.groupBy(*shown).agg(F.count_distinct("person").alias("n")).where(F.col("n") >= least).select(*shown)
        found.append(left.select(*DETAILS).distinct().join(safe, list(shown)).select(*DETAILS, F.lit(level).alias("level")))
        left = left.join(safe, list(shown), "left_anti")
    return found[0].unionAll(found[1]).unionAll(found[2])


def write_release(responses: DataFrame, folder: str, least: int = LEAST_PEOPLE) -> dict[str, str]:
    """Write the ``release`` and a ``report`` as tables under ``folder`` (a new folder), and
    return the path of each.

    ``responses`` are complete rows of the survey.  A combination of details is shown if at
    least ``least`` different names share it.  The release is sorted by what it shows, so its
    order tells nothing about the input's.  The report has the ``responses`` released per
    ``level``; those withheld have no level.
    """
    rows = storage.written(details(responses), "survey_details")
    people = storage.written(rows.select(*DETAILS, "person").distinct(), "survey_people")
    level_of = storage.written(levels(people, least), "survey_levels")
    placed = rows.join(level_of, list(DETAILS), "left")
    shown = lambda c: F.when(F.col("level").isin(*(n for n, names in LEVELS.items() if c in names)), F.col(c))
    columns = ["level", *DETAILS, *FLAG_COLUMNS]
    paths = {name: f"{folder}/{name}" for name in ("release", "report")}
    (
        placed.where("level is not null")
        .withColumns({c: shown(c) for c in DETAILS})
        .withColumn("age_from", F.nullif("age_from", F.lit(_NO_AGE)))
        # rows that show the same are dealt over several tasks
        .orderBy(*columns, F.xxhash64("response_id"))
        .select(columns)
        .write.parquet(paths["release"])
    )
    placed.groupBy("level").agg(F.count(F.lit(1)).alias("responses")).write.parquet(paths["report"])
    return paths


def anonymous_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The survey's complete responses as they can be shared.  The report on what was
    withheld is beside the written release, in a new folder of the session's shared folder."""
    folder = storage.fresh_folder(spark, "tables", "anonymous-release")
    return spark.read.parquet(write_release(complete_rows(load_screening(spark, tables_dir)), folder)["release"])
