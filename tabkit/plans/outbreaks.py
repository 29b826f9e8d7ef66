"""Follow-up of the survey: local outbreaks, people after a contact, and whom to call.

All three read the complete responses, each response once; a flag is set only by the
exact text that the form stores for "yes".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabkit import storage
from tabkit.functions.flags import any_flag_set, flag_set
from tabkit.functions.names_text import composed
from tabkit.functions.text import single_spaced, trimmed
from tabkit.operators.cleaning import complete_rows
from tabkit.operators.ordering import grouped_ranks
from tabkit.plans.survey import FORM_NAMES, RISK_CONDITIONS, SYMPTOMS, load_screening
from tabkit.sources.csv import read_csv_by_header, write_csv

MICROS_PER_DAY = 86_400_000_000
# Weeks that tell what is usual, and standard deviations above it that give an alert.
USUAL_WEEKS = 8
DEVIATIONS = 2
FOLLOW_UP_DAYS = 14


def clinic_name(clinic: Column) -> Column:
    """A clinic's name in one spelling: composed accents, trimmed, upper case."""
    return F.upper(trimmed(composed(clinic)))


def week_number(time: Column) -> Column:
    """Weeks since the one that began on Monday, 29 December 1969 (UTC)."""
    day = F.floor(F.unix_micros(time) / MICROS_PER_DAY)
    return F.floor((day + 3) / 7)


def week_start(number: Column) -> Column:
    """The Monday on which a week began."""
    return F.date_add(F.lit("1969-12-29").cast("date"), (7 * number).cast("int"))


def alerts(responses: DataFrame, weeks: int = USUAL_WEEKS, deviations: float = DEVIATIONS) -> DataFrame:
    """Weeks in which a clinic has clearly more cases than in the ``weeks`` before.

    ``responses`` are complete rows of the survey.  A case is a response with a symptom.
    A week counts if its clinic's first response came at least ``weeks`` weeks earlier.
    What is usual is the mean of the weeks before; the threshold lies ``deviations``
    sample standard deviations above it, and only more cases than that give an alert.

    Only weeks with responses need a row: the sums over the weeks before go by the
    week's number, so weeks without any count as zero cases.
    """
    once = responses.select(
        "response_id", "clinic", week_number(F.col("submitted_at")).alias("number"), any_flag_set(SYMPTOMS).alias("case")
    ).dropDuplicates(["response_id"])
    # few rows are left once spellings as typed are counted, and only those are normalized
    typed = once.groupBy("clinic", "number").agg(F.count_if("case").alias("cases"))
    weekly = typed.groupBy(clinic_name(F.col("clinic")).alias("clinic"), "number").agg(F.sum("cases").alias("cases"))
    clinic = Window.partitionBy("clinic").orderBy("number")
    before = clinic.rangeBetween(-weeks, -1)
    total = F.coalesce(F.sum("cases").over(before), F.lit(0))
    squares = F.coalesce(F.sum(F.col("cases") * F.col("cases")).over(before), F.lit(0))
    spread = F.sqrt((weeks * squares - total * total) / (weeks * (weeks - 1)))
    return (
        weekly.withColumns({"first": F.min("number").over(clinic), "usual": total / weeks, "spread": spread})
        .where(F.col("number") - F.col("first") >= weeks)
        .withColumn("threshold", F.round(F.col("usual") + deviations * F.col("spread"), 6))
        .where("cases > threshold")
        .select("clinic", week_start(F.col("number")).alias("week"), "cases", "usual", "threshold")
    )


def symptom_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks in which a clinic had clearly more people with symptoms than usual."""
    return alerts(complete_rows(load_screening(spark, tables_dir)))


def follow_up(responses: DataFrame, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """What became of everyone who reported a contact, within ``days`` days.

    ``responses`` are complete rows of the survey; those whose names agree but for case,
    white space and how accents are stored belong to one person.  Returns per person
    with a contact: the ``first_contact``, the ``responses`` from then on, both ends of
    the span included, and the ``onset`` of symptoms with the whole ``days`` until then.
    """
    answers = (
        responses.select("response_id", "submitted_at", "name", flag_set("contact").alias("contact"), any_flag_set(SYMPTOMS).alias("ill"))
        .dropDuplicates(["response_id"])
        .select("response_id", "submitted_at", "contact", "ill", F.lower(single_spaced(composed(F.col("name")))).alias("person"))
        .where("person <> ''")
    )
    contacts = answers.where("contact").groupBy("person").agg(F.min("submitted_at").alias("first_contact"))
    later = F.unix_micros("submitted_at") - F.unix_micros("first_contact")
    followed = (
        # merged: people with a contact grow with the survey, too many to broadcast
        answers.join(contacts.hint("merge"), "person")
        .where(later.between(0, days * MICROS_PER_DAY))
        # dealt out anew, so that Spark may split the join of a very common name
        .repartition("person", "response_id")
    )
    onset = F.min(F.when(F.col("ill"), F.col("submitted_at")))
    return (
        followed.groupBy("person")
        .agg(F.min("first_contact").alias("first_contact"), F.count("*").alias("responses"), onset.alias("onset"))
        .withColumn("days", F.floor((F.unix_micros("onset") - F.unix_micros("first_contact")) / MICROS_PER_DAY).cast("int"))
    )


def onset_after_contact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who had symptoms within 14 days of a contact, and after how many days."""
    return follow_up(complete_rows(load_screening(spark, tables_dir)))


# ---- call lists ---------------------------------------------------------------------


def read_form_export(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export headed as the form spells its questions, in any order of columns,
    under the survey's column names."""
    export = read_csv_by_header(spark, path)
    return export.select(
        F.col("response_id").cast("long").alias("response_id"),
        *(F.col(f"`{label}`").cast("int" if c == "age" else "string").alias(c) for c, label in FORM_NAMES.items()),
    )


def call_lists(responses: DataFrame) -> DataFrame:
    """Everyone with a contact or symptoms, per clinic in the ``turn`` in which to call
    them: more risk conditions first, then more symptoms, then the earlier response.

    ``responses`` are rows of the survey; incomplete ones and copies don't count.
    """
    count = lambda flags: sum(flag_set(c).cast("int") for c in flags)
    people = (
        complete_rows(responses)
        .dropDuplicates(["response_id"])
        .select(
            clinic_name(F.col("clinic")).alias("clinic"),
            "response_id",
            "name",
            "age",
            flag_set("contact").alias("contact"),
            count(SYMPTOMS).alias("symptoms"),
            count(RISK_CONDITIONS).alias("risks"),
        )
        .where("contact or symptoms > 0")
    )
    order = [F.desc("risks"), F.desc("symptoms"), F.asc("response_id")]
    ranked = grouped_ranks(people, "clinic", order, "turn")
    return ranked.select("clinic", F.col("turn").cast("int").alias("turn"), "response_id", "name", "age", "contact", "symptoms", "risks")


def write_call_lists(spark: SparkSession, export: str, folder: str) -> DataFrame:
    """Write one call list per clinic from a CSV export, and return all of them.

    Each list is a folder ``clinic=...`` of CSV files under ``folder`` (a new one); read
    by file name, they are in turn order."""
    rows = call_lists(read_form_export(spark, export))
    ordered = rows.repartitionByRange("clinic", "turn").sortWithinPartitions("clinic", "turn")
    write_csv(ordered, folder, partition_by=["clinic"])
    return rows
