"""The network against its usual rivals, judged on the same test rows.

The network keeps its three indexed features and its tuning; the rivals get every prepared
column.  Codes become one feature per category, measurements stay numbers, with gaps filled
by the median and marked.  Categories, medians and models all come from training rows.
Nothing is kept, so the model that scoring uses stays as it is.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit import storage
from tabkit.functions.casts import decimal_or_null
from tabkit.operators.features import MISSING_CATEGORY, label_codes
from tabkit.operators.metrics import roc_auc
from tabkit.operators.network import SEED
from tabkit.plans.classify import NETWORK_INPUTS, decoded_label, tune
from tabkit.plans.colic import KEPT_OUTCOMES, LABEL, PREPARED_COLUMNS, labeled_rows, split_rows
from tabkit.sources.records import parse_record_lines
from tabkit.sources.text import read_text_lines
from tabkit.storage import written

LIVED, DIED = KEPT_OUTCOMES
MEASURED = (
    "rectal_temperature", "pulse", "respiratory_rate", "nasogastric_reflux_ph", "packed_cell_volume", "total_protein",
    "abdomcentesis_total_protein",
)
CODES = tuple(c for c in PREPARED_COLUMNS if c not in (*MEASURED, "line_id", LABEL))
MAJORITY = "majority"
NETWORK = "network"
TARGET = "died"
# Training rows that one task reads, and the fewest tasks of a fit.
TASK_ROWS = 50_000
LEAST_TASKS = 8

_INPUTS = {"featuresCol": "features", "labelCol": TARGET}
RIVALS = {
    "logistic_regression": lambda: LogisticRegression(regParam=0.001, **_INPUTS),
    "decision_tree": lambda: DecisionTreeClassifier(maxDepth=5, seed=SEED, **_INPUTS),
    "random_forest": lambda: RandomForestClassifier(numTrees=50, maxDepth=8, seed=SEED, **_INPUTS),
    "boosted_trees": lambda: GBTClassifier(maxIter=20, maxDepth=3, seed=SEED, **_INPUTS),
}


def read_split_records(spark: SparkSession, path: str) -> DataFrame:
    """Prepared rows of raw record files with their side of the split.  A row's side
    follows from its line, so equal lines stand on the same side."""
    lines = read_text_lines(spark, path).select(F.col("value").alias("line"), F.col("value").alias("line_id"))
    return split_rows(labeled_rows(parse_record_lines(lines)))


def numbers_and_codes(rows: DataFrame, keep=()) -> DataFrame:
    """``line_id``, side and label with the measurements as numbers and the codes as text.
    Further columns named in ``keep`` stay."""
    number = lambda c: F.col(c) if dict(rows.dtypes)[c] == "double" else decimal_or_null(F.col(c))
    return rows.select(
        "line_id",
        "is_train",
        LABEL,
        (F.col(LABEL) == DIED).cast("double").alias(TARGET),
        *(number(c).alias(c) for c in MEASURED),
        *(F.coalesce(F.col(c), F.lit(MISSING_CATEGORY)).alias(c) for c in CODES),
        *keep,
    )


def dealt(rows: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """The same rows, about ``task_rows`` to a task however their files are cut.

    A row's place follows from its ``line_id`` and, among equal rows, its number, so a line
    that occurs very often is spread as well, and a fit sees the same rows in the same order
    each time."""
    parts = max(LEAST_TASKS, rows.count() // task_rows + 1)
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    each = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    return each.repartition(parts, "line_id", "_copy").sortWithinPartitions("line_id", "_copy").select(*rows.columns)


def learned_features(train: DataFrame):
    """A function that gives rows of :func:`numbers_and_codes` a vector of ``features``, by the
    medians and categories of ``train``.  Columns named in its second argument stay."""
    medians = train.agg(*(F.percentile_approx(c, 0.5).alias(c) for c in MEASURED)).first().asDict()
    gaps = {f"{c}_missing": F.col(c).isNull().cast("double") for c in MEASURED}
    filled = lambda df: df.withColumns(gaps).fillna({c: m if m is not None else 0.0 for c, m in medians.items()})
    indexes, vectors = [f"{c}_index" for c in CODES], [f"{c}_vector" for c in CODES]
    stages = Pipeline(
        stages=[
            StringIndexer(inputCols=list(CODES), outputCols=indexes, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexes, outputCols=vectors, handleInvalid="keep"),
            VectorAssembler(inputCols=[*MEASURED, *gaps, *vectors], outputCol="features"),
        ]
    )
    fit = stages.fit(filled(train))
    return lambda rows, keep=(): fit.transform(filled(rows)).select("is_train", LABEL, TARGET, "features", *keep)


def with_features(rows: DataFrame) -> DataFrame:
    """The rows of :func:`numbers_and_codes` with a vector of ``features``; medians and
    categories are those of training rows."""
    return learned_features(rows.where("is_train"))(rows)


def _scores(name: str, scored: DataFrame, predicted, score) -> DataFrame:
    """What a model says about test rows: the predicted label, and the chance of death."""
    return scored.select(F.lit(name).alias("model"), LABEL, predicted.alias("predicted"), score.alias("score"))


def _network_scores(train: DataFrame, test: DataFrame) -> DataFrame:
    model = tune(train.select("line_id", *NETWORK_INPUTS)).model
    codes = [int(float(c)) for c in label_codes(model)]
    died = F.element_at(vector_to_array(F.col("probability")), codes.index(DIED) + 1)
    return _scores(NETWORK, model.transform(test.select(*NETWORK_INPUTS)), decoded_label(model, "prediction"), died)


def fitted(name: str, train: DataFrame):
    """The rival ``name`` trained on ``train``, saved and loaded again.  Some models come out
    of training with a summary that refers to the session, and Spark can't send that to its
    tasks once the session has observed a query; a loaded model has none."""
    model = RIVALS[name]().fit(train)
    folder = storage.fresh_folder(train.sparkSession, "work", name)
    model.write().save(folder)
    return type(model).load(folder)


def _rival_scores(name: str, train: DataFrame, test: DataFrame) -> DataFrame:
    scored = fitted(name, train).transform(test)
    predicted = F.when(F.col("prediction") == 1.0, DIED).otherwise(LIVED)
    return _scores(name, scored, predicted, F.element_at(vector_to_array(F.col("probability")), 2))


def compare(rows: DataFrame) -> DataFrame:
    """One row per model with its results on the test rows among ``rows``, prepared rows
    with ``is_train``: how many ``lived`` and ``died``, how many of them it got right, its
    ``accuracy`` (null without test rows) and the area under the ROC curve for death
    (null if a label is absent).

    If all training rows have the same label there is nothing to learn, and every model
    answers as the majority does.
    """
    spark = rows.sparkSession
    rows = written(rows, "split_records")
    counts = {r[LABEL]: r["count"] for r in rows.where("is_train").groupBy(LABEL).count().collect()}
    commonest = max(KEPT_OUTCOMES, key=lambda label: (counts.get(label, 0), label == LIVED))
    constant = lambda name: _scores(name, rows.where("not is_train"), F.lit(commonest), F.lit(0.5))
    scores = [constant(MAJORITY)]
    if len(counts) < 2:
        scores += [constant(name) for name in (NETWORK, *RIVALS)]
    else:
        coded = numbers_and_codes(rows)
        features = learned_features(coded.where("is_train"))
        train = features(dealt(coded.where("is_train"))).persist(StorageLevel.MEMORY_AND_DISK)
        test = features(coded.where("not is_train"))
        side = lambda condition: rows.where(condition).drop("is_train", "bucket")
        fits = [lambda: _network_scores(side("is_train"), side("not is_train"))]
        fits += [lambda name=name: _rival_scores(name, train, test) for name in RIVALS]
        try:
            with ThreadPoolExecutor(len(fits)) as pool:
                run = inheritable_thread_target(spark)
                scores += [f.result() for f in [pool.submit(run(fit)) for fit in fits]]
        finally:
            train.unpersist()
    every = scores[0]
    for more in scores[1:]:
        every = every.unionAll(more)
    every = written(every, "test_scores")
    right = lambda label: F.count_if((F.col(LABEL) == label) & (F.col("predicted") == label))
    of = lambda label: F.count_if(F.col(LABEL) == label)
    totals = {r[0]: tuple(r)[1:] for r in every.groupBy("model").agg(of(LIVED), of(DIED), right(LIVED), right(DIED)).collect()}
    results = []
    for name in (MAJORITY, NETWORK, *RIVALS):
        lived, died, lived_right, died_right = totals.get(name, (0, 0, 0, 0))
        scored = every.where(F.col("model") == name).select("score", (F.col(LABEL) == DIED).cast("double").alias(TARGET))
        auc = roc_auc(scored, label_col=TARGET, score_col="score") if lived and died else None
        accuracy = (lived_right + died_right) / (lived + died) if lived + died else None
        results.append((name, lived, died, lived_right, died_right, accuracy, auc))
    return spark.createDataFrame(
        results, "model string, lived long, died long, lived_right long, died_right long, accuracy double, auc double"
    )


def compare_record_files(spark: SparkSession, path: str) -> DataFrame:
    """Train all classifiers on the raw record files under ``path`` and compare them."""
    return compare(read_split_records(spark, path))
