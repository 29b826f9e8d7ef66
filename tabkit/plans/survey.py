"""Cohort questions over the health self-screening survey.

Every question after the first two reads the *complete* rows: rows with no null in
any of the 21 columns (blank strings are values).  A yes/no flag is set only by the
exact text ``'Si'``.  Exact repeated rows count every time.

:func:`survey_questions` builds every answer lazily from one DataFrame; the
``*_job`` style functions below (named after their answers) read the table from a
folder and return one answer each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tabkit import storage
from tabkit.functions.flags import any_flag_set, flag_set
from tabkit.operators.aggregates import distinct_values, group_count, mean, row_count, value_counts
from tabkit.operators.cleaning import complete_rows, is_complete, missing_profile, rows_removed, table_shape
from tabkit.operators.ordering import preview, top_k
from tabkit.operators.profiling import schema_table
from tabkit.operators.selection import project, rename
from tabkit.sources.tables import SCREENING, read_table

# Survey columns, in table order.
SCREENING_COLUMNS = [
    "response_id", "submitted_at", "received_at", "name", "age", "sex", "clinic", "contact",
    "heart_failure", "hypertension", "coronary", "cancer", "diabetes", "hiv",
    "fever", "sore_throat", "headache", "cough", "short_breath", "diarrhea", "travelled",
]
SCREENING_SCHEMA = StructType(
    [
        StructField("response_id", LongType()),
        StructField("submitted_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("name", StringType()),
        StructField("age", IntegerType()),
        *[StructField(c, StringType()) for c in SCREENING_COLUMNS[5:]],
    ]
)
RISK_CONDITIONS = ["heart_failure", "hypertension", "coronary", "cancer", "diabetes", "hiv"]
SYMPTOMS = ["fever", "sore_throat", "headache", "cough", "short_breath", "diarrhea"]
FLAG_COLUMNS = ["contact", *RISK_CONDITIONS, *SYMPTOMS, "travelled"]
FEMALE = "F"

# The original form's column names for the 18 survey columns, in form order.
FORM_NAMES = {
    "name": "Nombre",
    "age": "Edad",
    "sex": "Sexo",
    "clinic": "Policlinico",
    "contact": "Contacto con Positivo",
    "heart_failure": "Insuficiencia Cardiaca",
    "hypertension": "Hipertension",
    "coronary": "Enfermedad Coronaria",
    "cancer": "Cancer",
    "diabetes": "Diabetes",
    "hiv": "VIH",
    "fever": "Fiebre",
    "sore_throat": "Dolor de Garganta",
    "headache": "Dolor de Cabeza",
    "cough": "Tos",
    "short_breath": "Falta de aire",
    "diarrhea": "Diarrea",
    "travelled": "Han viajado",
}
# The form's label for the mean age of diabetic women.
MEAN_AGE_LABEL = "Promedio de edad"


def _column_label(label: str) -> str:
    return label.lower().replace(" ", "_")


def diabetic_women(df: DataFrame):
    """True for rows with diabetes set and sex exactly ``F``."""
    return flag_set("diabetes") & (F.col("sex") == F.lit(FEMALE))


def answer_flags(df: DataFrame) -> DataFrame:
    """Each row's ``response_id`` and what the scalar answers need of it, in columns of
    fixed width."""
    return df.select(
        "response_id",
        is_complete(df).alias("complete"),
        flag_set("contact").alias("contact"),
        any_flag_set(RISK_CONDITIONS).alias("at_risk"),
        any_flag_set(SYMPTOMS).alias("symptomatic"),
        flag_set("travelled").alias("travelled"),
        F.when(diabetic_women(df), F.col("age")).alias("diabetic_woman_age"),
    )


def report_totals(flags: DataFrame, columns: int) -> DataFrame:
    """The scalar answers from :func:`answer_flags` of a table with so many columns."""
    complete = F.col("complete")
    n = F.count(F.lit(1))
    clean = F.count_if(complete)
    return flags.agg(
        n.alias("loaded_rows"),
        (n - clean).alias("removed_rows"),
        clean.alias("clean_rows"),
        F.lit(columns).cast("int").alias("clean_columns"),
        F.count_if(complete & F.col("contact")).alias("contact_count"),
        F.count_if(complete & F.col("at_risk")).alias("risk_people"),
        F.count_if(complete & F.col("symptomatic")).alias("symptom_people"),
        F.count_if(complete & F.col("travelled")).alias("travellers"),
        F.avg(F.when(complete, F.col("diabetic_woman_age"))).cast("double").alias("diabetic_women_mean_age"),
    )


def report_row(df: DataFrame) -> DataFrame:
    """The scalar answers in one aggregation pass over the loaded table."""
    return report_totals(answer_flags(df), len(df.columns))


@dataclass
class SurveyAnswers:
    """Every answer of the survey, as lazy DataFrames over one loaded table."""

    loaded: DataFrame
    schema: StructType
    preview: DataFrame
    report: DataFrame
    rows_removed: DataFrame
    complete: DataFrame
    shape: DataFrame
    youngest_fifty: DataFrame
    contact_names: DataFrame
    contact_count: DataFrame
    risk_condition_people: DataFrame
    diabetic_women_ages: DataFrame
    diabetic_women_mean_age: DataFrame
    symptomatic_people: DataFrame
    travellers_by_sex: DataFrame


def survey_questions(loaded: DataFrame, complete: DataFrame | None = None, loaded_rows: int | None = None) -> SurveyAnswers:
    """Build every survey answer from the loaded table (nothing runs until an answer
    is used).  ``complete`` may supply the complete rows already computed (for
    example a table written by :func:`write_answers`); otherwise they are derived
    from ``loaded``.  If ``loaded_rows`` says how many rows were loaded, no answer but the
    preview reads ``loaded`` again."""
    clean = complete if complete is not None else complete_rows(loaded)
    report, removed = report_row(loaded), rows_removed(loaded, is_complete(loaded))
    if loaded_rows is not None:
        n = F.lit(loaded_rows).cast("long")
        report = report_row(clean).withColumns({"loaded_rows": n, "removed_rows": n - F.col("clean_rows")})
        removed = clean.agg(n.alias("loaded_rows"), (n - F.count(F.lit(1))).alias("removed_rows"))
    contacts = clean.filter(flag_set("contact"))
    women = clean.filter(diabetic_women(clean))
    return SurveyAnswers(
        loaded=loaded,
        schema=loaded.schema,
        preview=preview(loaded, 10),
        report=report,
        rows_removed=removed,
        complete=clean,
        shape=table_shape(clean),
        youngest_fifty=project(
            top_k(clean, 50, [F.col("age").asc(), F.col("response_id").asc()]),
            ["response_id", "name", "age", "sex", "clinic"],
        ),
        contact_names=contacts.select("response_id", "name"),
        contact_count=row_count(contacts, "contacts"),
        risk_condition_people=clean.filter(any_flag_set(RISK_CONDITIONS)).select("response_id", "name", *RISK_CONDITIONS),
        diabetic_women_ages=distinct_values(women, "age"),
        diabetic_women_mean_age=mean(women, "age", _column_label(MEAN_AGE_LABEL)),
        symptomatic_people=clean.filter(any_flag_set(SYMPTOMS)).select("response_id", "name", *SYMPTOMS),
        travellers_by_sex=group_count(clean.filter(flag_set("travelled")).select("sex"), "sex", count_col="travellers"),
    )


ANSWER_TABLES = (
    "report",
    "rows_removed",
    "shape",
    "youngest_fifty",
    "contact_names",
    "contact_count",
    "risk_condition_people",
    "diabetic_women_ages",
    "diabetic_women_mean_age",
    "symptomatic_people",
    "travellers_by_sex",
)


def write_answers(spark: SparkSession, loaded: DataFrame, folder: str) -> dict[str, str]:
    """Write every survey answer as a Parquet table under ``folder`` (a new folder), with
    the loaded table's ``schema`` and a ten-row ``preview``, and return the path of each.

    The complete rows are written once first, and the loaded rows are counted on the
    way.  Every later answer reads that table, so it scans only the columns it uses and
    the input is read in full once; the written table also ends the lineage back to it."""
    clean_path = f"{folder}/complete_rows"
    seen = Observation()
    complete_rows(loaded.observe(seen, F.count(F.lit(1)).alias("rows"))).write.parquet(clean_path)
    answers = survey_questions(loaded, complete=spark.read.parquet(clean_path), loaded_rows=seen.get["rows"])
    paths = {"complete_rows": clean_path}
    tables = {"schema": schema_table(loaded), "preview": answers.preview}
    for name, table in (tables | {name: getattr(answers, name) for name in ANSWER_TABLES}).items():
        paths[name] = f"{folder}/{name}"
        table.write.parquet(paths[name])
    return paths


def load_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The survey table under ``tables_dir``."""
    return read_table(spark, tables_dir, SCREENING)


def load_export(spark: SparkSession, path: str, *, infer: bool = False) -> DataFrame:
    """Read a survey export written as CSV with a header: under the declared column
    types by default, or with inferred types (one extra pass) when ``infer``."""
    from tabkit.sources.csv import read_csv

    return read_csv(spark, path, schema=None if infer else SCREENING_SCHEMA)


def answer_export(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Answer the whole survey from a CSV export: every answer becomes a table under
    ``folder`` (see :func:`write_answers`), and the scalar answers are returned."""
    return spark.read.parquet(write_answers(spark, load_export(spark, path), folder)["report"])


def _answers(spark: SparkSession, tables_dir: str) -> SurveyAnswers:
    return survey_questions(load_screening(spark, tables_dir))


def screening_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded, removed and kept, columns, contacts, risk and symptom counts,
    travellers and the mean age of diabetic women, as one row.  Every other answer is
    written beside it in a new folder of the session's shared folder."""
    folder = storage.fresh_folder(spark, "answers", "screening")
    return spark.read.parquet(write_answers(spark, load_screening(spark, tables_dir), folder)["report"])


def screening_rows_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded and rows removed for a missing value."""
    return _answers(spark, tables_dir).rows_removed


def screening_complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The complete rows, the base of every later question."""
    return _answers(spark, tables_dir).complete


def screening_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the complete-row table."""
    return _answers(spark, tables_dir).shape


def screening_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten rows of the loaded table, whichever."""
    return _answers(spark, tables_dir).preview


def youngest_fifty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, age, sex and clinic of the fifty youngest complete rows, ties by response id."""
    return _answers(spark, tables_dir).youngest_fifty


def contact_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows with contact with a positive case: response id and name."""
    return _answers(spark, tables_dir).contact_names


def contact_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of complete rows with contact with a positive case."""
    return _answers(spark, tables_dir).contact_count


def risk_condition_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows with at least one of six risk conditions, with the six flags."""
    return _answers(spark, tables_dir).risk_condition_people


def diabetic_women_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ages of diabetic women among complete rows, ascending."""
    return _answers(spark, tables_dir).diabetic_women_ages


def diabetic_women_mean_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean age of diabetic women over complete rows (every row counts)."""
    return _answers(spark, tables_dir).diabetic_women_mean_age


def symptomatic_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows with at least one of six symptoms, with the six flags."""
    return _answers(spark, tables_dir).symptomatic_people


def travellers_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows with travelled set, per stored sex value."""
    return _answers(spark, tables_dir).travellers_by_sex


def people_by_clinic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows per clinic, as stored.  One clinic holds a large share of rows;
    the partial aggregation before the shuffle absorbs that skew."""
    clean = complete_rows(load_screening(spark, tables_dir))
    return group_count(clean.select("clinic"), "clinic", count_col="people")


def screening_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per column of the survey table, in table order, from one pass."""
    return missing_profile(load_screening(spark, tables_dir))


def flag_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per stored value of each yes/no column, spelling variants and null kept
    apart."""
    return value_counts(load_screening(spark, tables_dir), FLAG_COLUMNS)


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, age, sex and clinic of every row."""
    return project(load_screening(spark, tables_dir), ["name", "age", "sex", "clinic"])


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``response_id`` and the 18 survey columns under the form's names (lower case,
    spaces as underscores)."""
    mapping = {c: _column_label(label) for c, label in FORM_NAMES.items()}
    return rename(load_screening(spark, tables_dir), mapping, keep_first=["response_id"])


def age_quantiles_approx(spark: SparkSession, tables_dir: str, *, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and median of age over complete rows."""
    from tabkit.operators.sketches import approx_quantiles

    clean = complete_rows(load_screening(spark, tables_dir))
    return approx_quantiles(clean, "age", [0.25, 0.5, 0.75], accuracy=accuracy, value_col="age")


def distinct_names_approx(spark: SparkSession, tables_dir: str, *, rsd: float = 0.01) -> DataFrame:
    """Complete rows and a HyperLogLog++ estimate of their distinct names."""
    clean = complete_rows(load_screening(spark, tables_dir))
    return clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("name", rsd).cast("bigint").alias("distinct_estimate"),
    )



def duplicate_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response ids stored more than once, with their number of copies: the repeat
    rate of the export before any deduplication."""
    counts = group_count(load_screening(spark, tables_dir).select("response_id"), "response_id", count_col="copies")
    return counts.filter(F.col("copies") > 1)


MICROS_PER_DAY = 86_400_000_000


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses per whole number of days between submission and arrival: how late
    rows come, and so how long a stream must keep a day open."""
    rows = load_screening(spark, tables_dir)
    late = F.floor((F.unix_micros("received_at") - F.unix_micros("submitted_at")) / MICROS_PER_DAY).cast("int")
    return group_count(rows.select(late.alias("days_late")), "days_late", count_col="responses")


def people_by_normalized_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names (composed accents, single spaces, trimmed, lower case) that complete rows
    file under more than one response id: likely one person answering several
    times."""
    from tabkit.functions.names_text import normalized_name

    clean = complete_rows(load_screening(spark, tables_dir))
    keyed = clean.select(normalized_name(F.col("name")).alias("normalized_name"), "response_id")
    per_name = keyed.groupBy("normalized_name").agg(
        F.count_distinct("response_id").alias("response_ids"), F.count(F.lit(1)).alias("rows")
    )
    return per_name.filter(F.col("response_ids") > 1)


def screening_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scalar answers with each response counted once: exact repeats of a
    response (rows sharing a response id are copies) are removed first.  Compared
    with :func:`screening_report`, it shows how much the repeats inflate each count.
    Rows shrink to an id, an age and flags first, and the deduplication aggregates
    partially, so even a much-repeated id shuffles one short row per partition."""
    loaded = load_screening(spark, tables_dir)
    return report_totals(answer_flags(loaded).dropDuplicates(["response_id"]), len(loaded.columns))
