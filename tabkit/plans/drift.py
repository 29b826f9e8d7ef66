"""How far newly loaded colic records have moved from those the classifier learned from.

For each month and model feature, the population stability index compares the shares of
the feature's categories with those among the training rows.  By a common rule of thumb,
over 0.1 is worth a look and over 0.25 a new training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.operators.features import MISSING_CATEGORY
from tabkit.plans.colic import FEATURE_FIELDS, labeled_rows, split_rows
from tabkit.sources.records import parse_record_lines
from tabkit.sources.tables import RECORD_LINES, read_table
from tabkit.storage import written

# Stands for a share of zero, whose logarithm there is none of.
LEAST_SHARE = 0.0001


def month_of(time):
    """The first day of a timestamp's calendar month in UTC."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))
    return F.trunc(day, "month")


def stability(rows: DataFrame, features: dict[str, str] = FEATURE_FIELDS) -> DataFrame:
    """Per ``month`` and feature: the rows, those with a category ``unseen`` in training,
    and the population stability index ``psi`` (null without training rows).

    ``rows`` has a ``month``, ``is_train`` and the ``features``, columns with their names
    in the result.  The table is read once; everything else works on its counts.
    """
    categories = [
        F.struct(F.lit(name).alias("feature"), F.coalesce(F.col(c), F.lit(MISSING_CATEGORY)).alias("category"))
        for c, name in features.items()
    ]
    counts = (
        rows.select("month", "is_train", F.inline(F.array(*categories)))
        .groupBy("feature", "category", "month")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_train").alias("trained"))
    )
    counts = written(counts, "category_counts")
    trained = counts.groupBy("feature", "category").agg(F.sum("trained").alias("trained"))
    monthly = counts.groupBy("feature", "month").agg(F.sum("rows").alias("month_rows"))
    all_trained = trained.groupBy("feature").agg(F.sum("trained").alias("all_trained"))
    # categories of the month, and those of training that the month lacks
    pairs = monthly.join(trained.where("trained > 0"), "feature").select("feature", "category", "month", F.lit(0).cast("long").alias("rows"))
    cells = (
        pairs.unionByName(counts.select("feature", "category", "month", "rows"))
        .groupBy("feature", "category", "month")
        .agg(F.sum("rows").alias("rows"))
        .join(trained, ["feature", "category"])
        .join(monthly, ["feature", "month"])
        .join(all_trained, "feature")
    )
    share = lambda part, whole: F.when(part == 0, LEAST_SHARE).otherwise(part / whole)
    p, q = share(F.col("rows"), F.col("month_rows")), share(F.col("trained"), F.col("all_trained"))
    return (
        cells.withColumns({"p": p, "q": F.when(F.col("all_trained") > 0, q)})
        .groupBy("month", "feature")
        .agg(
            F.sum("rows").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("trained") == 0, F.col("rows"))), F.lit(0)).alias("unseen"),
            F.sum((F.col("p") - F.col("q")) * F.log(F.col("p") / F.col("q"))).alias("psi"),
        )
    )


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, how far each model feature of the prepared rows has drifted from
    the training rows."""
    lines = read_table(spark, tables_dir, RECORD_LINES)
    prepared = labeled_rows(parse_record_lines(lines, keep=("line_id", "loaded_at")), keep=("loaded_at",))
    return stability(split_rows(prepared).withColumn("month", month_of(F.col("loaded_at"))))
