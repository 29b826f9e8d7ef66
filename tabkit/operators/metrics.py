"""Evaluation of scored rows: ROC AUC, accuracy and the confusion matrix."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _auc_and_counts(scored: DataFrame, label_col: str, score_col: str):
    rows = scored.filter(F.col(label_col).isin(0.0, 1.0)).select(
        F.col(score_col).cast("double").alias("score"), F.col(label_col).cast("double").alias("label")
    )
    # two small columns, read by the count and again by the evaluator
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = rows.agg(F.count_if(F.col("label") == 1.0).alias("p"), F.count_if(F.col("label") == 0.0).alias("n")).first()
        positives, negatives = counts["p"], counts["n"]
        if not positives or not negatives:
            return None, positives, negatives
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=0)
        return float(evaluator.evaluate(rows)), positives, negatives
    finally:
        rows.unpersist()


def roc_auc(scored: DataFrame, *, label_col: str, score_col: str) -> float | None:
    """Exact area under the ROC curve (no binning) of ``score_col`` against a 0/1
    label, ties counting one half; None when either class is absent.

    The evaluator sorts distinct scores across the cluster, so no single task sees
    every score."""
    return _auc_and_counts(scored, label_col, score_col)[0]


def auc_row(spark: SparkSession, scored: DataFrame, *, label_col: str, score_col: str) -> DataFrame:
    """One row: ``auc``, ``positives`` and ``negatives``."""
    auc, positives, negatives = _auc_and_counts(scored, label_col, score_col)
    return spark.createDataFrame([(auc, positives, negatives)], "auc double, positives bigint, negatives bigint")


def accuracy(scored: DataFrame, *, label_col: str, prediction_col: str = "prediction") -> DataFrame:
    """One row: the share of rows predicted correctly (null without rows) and the
    row count."""
    hit = (F.col(prediction_col) == F.col(label_col)).cast("double")
    return scored.agg(F.avg(hit).alias("accuracy"), F.count(F.lit(1)).alias("rows"))


def confusion_counts(
    scored: DataFrame,
    *,
    label_col: str,
    prediction_col: str = "prediction",
    actual_values=(0.0, 1.0),
    predicted_values=(0.0, 1.0),
    actual_name: str = "actual",
    predicted_name: str = "predicted",
    count_name: str = "n",
) -> DataFrame:
    """Rows per (actual, predicted), zero cells included.

    Cells are the listed actual values plus any other actual value present, crossed
    with the listed predicted values.  Counting is one aggregation with a column per
    predicted value, unpivoted afterwards, so zero cells need no join."""
    per_actual = scored.groupBy(F.col(label_col).alias(actual_name)).agg(
        *[F.count_if(F.col(prediction_col) == F.lit(p)).alias(f"_p{i}") for i, p in enumerate(predicted_values)]
    )
    spark = scored.sparkSession
    zeros = spark.createDataFrame(
        [(float(a), *[0] * len(predicted_values)) for a in actual_values],
        [actual_name, *[f"_p{i}" for i in range(len(predicted_values))]],
    )
    merged = per_actual.unionByName(zeros).groupBy(actual_name).agg(
        *[F.sum(f"_p{i}").alias(f"_p{i}") for i in range(len(predicted_values))]
    )
    cells = [
        F.struct(F.lit(float(p)).alias(predicted_name), F.col(f"_p{i}").cast("bigint").alias(count_name))
        for i, p in enumerate(predicted_values)
    ]
    return merged.select(F.col(actual_name).cast("double").alias(actual_name), F.inline(F.array(*cells)))
