"""Feature stages for the colic classifier, as ``pyspark.ml`` pipeline stages.

Three categorical inputs and the label are mapped to indexes by falling frequency in
the training rows (ties by text in code-point order); a missing value is the
category ``' '`` and is ranked like any other, and a value not seen in training gets
the category count.  The three feature indexes are packed into a vector in order
and scaled to unit L1 norm (a zero vector stays zero).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Normalizer, SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Model inputs: the columns of the record fields 'surgery?', 'Age' and 'abdomen', and the label.
FEATURE_COLUMNS = ("surgery", "age", "abdomen")
FEATURE_NAMES = ("surgery?", "Age", "abdomen")
LABEL_COLUMN = "label"
MISSING_CATEGORY = " "


FEATURES_VECTOR = "features"
FEATURES_SCALED = "features_l1"
LABEL_INDEX = "label_idx"


def category_column(column: str) -> str:
    """Name of the text column a category input is indexed from."""
    return f"{column}_cat"


def index_column(column: str) -> str:
    """Name of the index column of an input."""
    return f"{column}_idx"


def _category_inputs() -> SQLTransformer:
    """Categories as text: missing values become ``' '``, the label its decimal text."""
    parts = [f"coalesce(`{c}`, '{MISSING_CATEGORY}') AS `{category_column(c)}`" for c in FEATURE_COLUMNS]
    parts.append(
        f"coalesce(CAST(`{LABEL_COLUMN}` AS STRING), '{MISSING_CATEGORY}') AS `{category_column(LABEL_COLUMN)}`"
    )
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def feature_stages(normalize: bool = True) -> list:
    """Category text, one multi-column indexer (one pass over the training rows for
    all four inputs), the feature vector and its L1 scaling."""
    inputs = [*FEATURE_COLUMNS, LABEL_COLUMN]
    stages = [
        _category_inputs(),
        StringIndexer(
            inputCols=[category_column(c) for c in inputs],
            outputCols=[index_column(c) for c in inputs],
            handleInvalid="keep",
            stringOrderType="frequencyDesc",
        ),
        VectorAssembler(inputCols=[index_column(c) for c in FEATURE_COLUMNS], outputCol=FEATURES_VECTOR),
    ]
    if normalize:
        stages.append(Normalizer(inputCol=FEATURES_VECTOR, outputCol=FEATURES_SCALED, p=1.0))
    return stages


def fit_features(train: DataFrame, normalize: bool = True) -> PipelineModel:
    """Fit the feature stages (category text, indexers, vector, L1 scaling) on ``train``."""
    return Pipeline(stages=feature_stages(normalize)).fit(train)


def indexer_of(model: PipelineModel) -> StringIndexerModel:
    """The fitted multi-column category indexer of a feature or chain model."""
    return next(s for s in model.stages if isinstance(s, StringIndexerModel))


def label_codes(model: PipelineModel) -> list[str]:
    """Label texts by index: entry *i* is the label whose index is *i*."""
    return list(indexer_of(model).labelsArray[-1])


def category_table(spark: SparkSession, model: PipelineModel, train: DataFrame) -> DataFrame:
    """One row per (feature, category) the indexer learned: its index and the number
    of training rows holding it.  The labels come from the fitted model (already on
    the driver and bounded by the number of categories); the counts come from one
    aggregation over the training rows."""
    names = [*FEATURE_NAMES, LABEL_COLUMN]
    inputs = [*FEATURE_COLUMNS, LABEL_COLUMN]
    learned = [
        (name, category, float(i))
        for name, labels in zip(names, indexer_of(model).labelsArray)
        for i, category in enumerate(labels)
    ]
    index = spark.createDataFrame(learned, "feature string, category string, idx double")
    prepared = model.stages[0].transform(train)
    long = prepared.select(
        F.inline(
            F.array(*[F.struct(F.lit(n).alias("feature"), F.col(category_column(c)).alias("category")) for n, c in zip(names, inputs)])
        )
    )
    counts = long.groupBy("feature", "category").agg(F.count(F.lit(1)).alias("train_rows"))
    return index.join(counts, ["feature", "category"], "left").select(
        "feature", "category", "idx", F.coalesce("train_rows", F.lit(0)).cast("bigint").alias("train_rows")
    )
