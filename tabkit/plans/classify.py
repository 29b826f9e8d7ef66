"""Classification of colic outcomes with a tuned feed-forward network.

From prepared rows (:mod:`tabkit.plans.colic`) and their keyed 70/30 split, the
chain of feature stages and the network is fitted on training rows only.  Tuning
splits the training rows again by key, about 75/25, fits one candidate per step
size on the larger part and scores it on the smaller by ROC AUC of the class-1
probability against the label *index*; the best candidate (the earlier one on a
tie) is refitted on all training rows and kept as a versioned model, which the
scoring jobs load.  Test rows are scored once at the end.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit import storage
from tabkit.operators.features import (
    FEATURE_COLUMNS,
    FEATURES_SCALED,
    FEATURES_VECTOR,
    LABEL_INDEX,
    category_table,
    feature_stages,
    fit_features,
    index_column,
    label_codes,
)
from tabkit.operators.metrics import accuracy as accuracy_of
from tabkit.operators.metrics import auc_row, confusion_counts, roc_auc
from tabkit.operators.network import (
    LAYERS,
    MAX_ITER,
    SEED,
    SOLVER,
    STEP_SIZE,
    example_weights,
    network,
    score_with_weights,
)
from tabkit.operators.splits import key_bucket
from tabkit.sources.records import read_record_file
from tabkit.plans.colic import KEPT_OUTCOMES, LABEL, Preparation, load_prepared, load_records, prepare, split_rows, write_diagnostics

# Step sizes tried when tuning the network.
STEP_SIZES = (0.01, 0.001, 0.0015)
VALIDATION_PERCENT = 25
MODEL_FOLDER = ("models", "colic-outcome")
SEARCH_FOLDER = ("models", "colic-step-size-search")
# Columns the chain reads.
NETWORK_INPUTS = (*FEATURE_COLUMNS, LABEL)


def _persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def split_prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared colic rows with their keyed ``bucket`` and ``is_train``."""
    return split_rows(load_prepared(spark, tables_dir))


def written_split(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Write what training needs of split prepared rows (key, side, features and label)
    to a new folder in the shared working folder and read it back.  Training reads the
    rows several times without parsing the raw lines again, and a lost executor costs a
    re-read, not a re-parse."""
    folder = storage.fresh_folder(spark, "work", "colic-split")
    rows.select("line_id", "is_train", *NETWORK_INPUTS).write.parquet(folder)
    return spark.read.parquet(folder)


def chain(
    step_size: float = STEP_SIZE, *, layers=LAYERS, max_iter: int = MAX_ITER, seed: int = SEED, solver: str = SOLVER
) -> Pipeline:
    """The whole chain: category text, indexers, feature vector, L1 scaling, network."""
    net = network(layers=layers, step_size=step_size, max_iter=max_iter, seed=seed, solver=solver)
    return Pipeline(stages=[*feature_stages(), net])


def fit_chain(train: DataFrame, step_size: float = STEP_SIZE, **kwargs) -> PipelineModel:
    """Fit the whole chain on ``train`` (kept in memory while the network iterates)."""
    train = _persisted(train.select(*NETWORK_INPUTS))
    try:
        return chain(step_size, **kwargs).fit(train)
    finally:
        train.unpersist()


def network_of(model: PipelineModel) -> MultilayerPerceptronClassificationModel:
    """The fitted network, the last stage of a chain model."""
    return model.stages[-1]


def network_weights(model: PipelineModel) -> list[float]:
    """The fitted network's weights in the documented layout, ready for scoring with
    given weights (:func:`mlp_predict`)."""
    return [float(w) for w in network_of(model).weights.toArray()]


@dataclass
class Tuning:
    """Outcome of tuning: the candidates with their validation AUC, the chosen step size and the refitted chain."""
    candidates: DataFrame  # step_size, validation_auc, chosen
    best_step_size: float
    model: PipelineModel  # the best candidate refitted on all training rows


def tune(
    train: DataFrame,
    step_sizes=STEP_SIZES,
    *,
    key: str = "line_id",
    seed: int = SEED,
    validation_percent: int = VALIDATION_PERCENT,
    layers=LAYERS,
    max_iter: int = MAX_ITER,
    solver: str = SOLVER,
) -> Tuning:
    """Pick the step size by validation AUC and refit it on all of ``train``.

    The candidates share one fit of the feature stages on the fitting part (the
    stages do not depend on the step size).  Every candidate is trained and scored,
    the networks concurrently as separate Spark jobs."""
    spark = train.sparkSession
    bucket = key_bucket(F.col(key), f"{seed}:validation")
    marked = train.withColumn("_validation", bucket >= 100 - validation_percent)
    fitting = marked.filter(~F.col("_validation")).drop("_validation")
    holdout = marked.filter(F.col("_validation")).drop("_validation")

    features = fit_features(fitting)
    fit_rows = _persisted(features.transform(fitting).select(FEATURES_SCALED, LABEL_INDEX))
    holdout_rows = _persisted(features.transform(holdout).select(FEATURES_SCALED, LABEL_INDEX))
    try:

        def evaluate(step_size: float) -> float | None:
            net = network(layers=layers, step_size=step_size, max_iter=max_iter, seed=seed, solver=solver).fit(fit_rows)
            return roc_auc(
                net.transform(holdout_rows).select(LABEL_INDEX, F.element_at(_probability(), 2).alias("p1")),
                label_col=LABEL_INDEX,
                score_col="p1",
            )

        run = inheritable_thread_target(spark)
        with ThreadPoolExecutor(max_workers=len(step_sizes)) as pool:
            aucs = list(pool.map(run(evaluate), step_sizes))
    finally:
        fit_rows.unpersist()
        holdout_rows.unpersist()

    scores = [a if a is not None else float("-inf") for a in aucs]
    best = max(range(len(step_sizes)), key=lambda i: (scores[i], -i))
    rows = [(float(s), a, i == best) for i, (s, a) in enumerate(zip(step_sizes, aucs))]
    candidates = spark.createDataFrame(rows, "step_size double, validation_auc double, chosen boolean")
    model = fit_chain(train, step_sizes[best], layers=layers, max_iter=max_iter, seed=seed, solver=solver)
    return Tuning(candidates=candidates, best_step_size=step_sizes[best], model=model)


def _probability():
    return vector_to_array(F.col("probability"))


def decoded_label(model: PipelineModel, index_col: str) -> F.Column:
    """The outcome code (int) whose label index is in ``index_col``."""
    known = [int(float(c)) for c in label_codes(model)]
    # an outcome that no training row had takes the next index
    codes = F.array(*[F.lit(c) for c in (*known, *(c for c in KEPT_OUTCOMES if c not in known))])
    return F.try_element_at(codes, F.col(index_col).cast("int") + 1).cast("int")


# ---- keeping the tuned model ------------------------------------------------------


def model_home(spark: SparkSession, tables_dir: str, folder=MODEL_FOLDER) -> str:
    """Where the model trained on the tables under ``tables_dir`` is kept."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return storage.job_path(spark, *folder, key)


def keep_model(spark: SparkSession, model: PipelineModel, home: str) -> str:
    """Save ``model`` as a new version under ``home`` and mark it complete; returns its folder."""
    folder = storage.new_version(home)
    model.write().save(folder)
    storage.mark_committed(spark, folder)
    return folder


def kept_model(spark: SparkSession, home: str) -> PipelineModel | None:
    """The newest complete model kept under ``home``, or None."""
    folder = storage.latest_version(spark, home)
    return PipelineModel.load(folder) if folder else None


# ---- jobs -------------------------------------------------------------------------


@dataclass
class Classification:
    """Everything the end-to-end classification produced, lazily where possible."""
    preparation: Preparation
    tuning: Tuning
    model_path: str
    test_scored: DataFrame
    confusion: DataFrame


def classify(spark: SparkSession, tables_dir: str, step_sizes=STEP_SIZES) -> Classification:
    """Classify the records of the tables under ``tables_dir``."""
    return classify_records(load_records(spark, tables_dir), model_home(spark, tables_dir), step_sizes)


def classify_record_file(spark: SparkSession, path: str, home: str, step_sizes=STEP_SIZES) -> Classification:
    """Classify the records of a raw record file and keep the model under ``home``.
    Equal lines fall on the same side of the split."""
    records = read_record_file(spark, path)
    keyed = records.withColumn("line_id", F.concat_ws(" ", *(F.coalesce(F.col(c), F.lit("?")) for c in records.columns)))
    return classify_records(keyed, home, step_sizes)


def classify_records(records: DataFrame, home: str, step_sizes=STEP_SIZES) -> Classification:
    """Prepare parsed records (and write the preparation's diagnostics), split, tune,
    refit, keep the model under ``home`` and score the test rows."""
    spark = records.sparkSession
    write_diagnostics(records, storage.fresh_folder(spark, "reports", "colic-preparation"))
    preparation = prepare(records)
    rows = written_split(spark, split_rows(preparation.prepared))
    train = rows.filter("is_train").drop("is_train")
    test = rows.filter(~F.col("is_train")).drop("is_train")
    tuning = tune(train, step_sizes)
    path = keep_model(spark, tuning.model, home)
    scored = tuning.model.transform(test)
    outcomes = [float(code) for code in KEPT_OUTCOMES]
    cells = confusion_counts(
        scored.select(F.col(LABEL).cast("double").alias("a"), decoded_label(tuning.model, "prediction").cast("double").alias("p")),
        label_col="a",
        prediction_col="p",
        actual_values=outcomes,
        predicted_values=outcomes,
        actual_name="actual_label",
        predicted_name="predicted_label",
        count_name="rows",
    )
    hits = F.sum(F.when(F.col("actual_label") == F.col("predicted_label"), F.col("rows")).otherwise(0))
    totals = cells.agg(F.try_divide(hits, F.sum("rows")).alias("accuracy"))
    confusion = cells.select(
        F.col("actual_label").cast("int").alias("actual_label"),
        F.col("predicted_label").cast("int").alias("predicted_label"),
        "rows",
        totals.select("accuracy").scalar().cast("double").alias("accuracy"),
    )
    return Classification(preparation=preparation, tuning=tuning, model_path=path, test_scored=scored, confusion=confusion)


def classify_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test confusion matrix of the tuned network, in outcome codes, with accuracy."""
    return classify(spark, tables_dir).confusion


def grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation AUC of each step size and the one chosen; the chosen candidate is
    refitted on all training rows and kept apart from the model that scoring uses."""
    rows = written_split(spark, split_prepared(spark, tables_dir))
    train = rows.filter("is_train").drop("is_train")
    tuning = tune(train)
    keep_model(spark, tuning.model, model_home(spark, tables_dir, SEARCH_FOLDER))
    return tuning.candidates


def score_with(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    """line_id, probability of class index 1 and the decoded outcome code."""
    scored = model.transform(prepared)
    return scored.select(
        "line_id",
        F.element_at(_probability(), 2).alias("p1"),
        decoded_label(model, "prediction").alias("predicted_label"),
    )


def score_records(spark: SparkSession, tables_dir: str, home: str | None = None) -> DataFrame:
    """Score every prepared row with the newest model kept under ``home``, by default the
    one that :func:`classify_end_to_end` kept for these tables."""
    return score_with(model_for(spark, home or model_home(spark, tables_dir)), load_prepared(spark, tables_dir))


def model_for(spark: SparkSession, home: str) -> PipelineModel:
    """The newest model kept under ``home``; an error if there is none."""
    model = kept_model(spark, home)
    if model is None:
        raise FileNotFoundError(f"no trained model under {home}; run classify_end_to_end first")
    return model


def outcome_by_feature_test(spark: SparkSession, tables_dir: str, home: str | None = None) -> DataFrame:
    """Where the kept model errs: per category of surgery?, Age and abdomen among
    test rows, the rows, how many died (label 2), how many the model predicts to
    die and how many it gets right.  One scoring pass; the three features are
    unpivoted and counted together."""
    from tabkit.plans.colic import FEATURE_FIELDS

    model = model_for(spark, home or model_home(spark, tables_dir))
    test = split_prepared(spark, tables_dir).filter(~F.col("is_train"))
    scored = model.transform(test).withColumn("predicted_label", decoded_label(model, "prediction"))
    long = scored.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("feature"),
                        F.coalesce(F.col(c), F.lit(" ")).alias("category"),
                        F.col(LABEL).alias("label"),
                        F.col("predicted_label").alias("predicted"),
                    )
                    for c, name in FEATURE_FIELDS.items()
                ]
            )
        )
    )
    return long.groupBy("feature", "category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 2).alias("died"),
        F.count_if(F.col("predicted") == 2).alias("predicted_died"),
        F.count_if(F.col("predicted") == F.col("label")).alias("correct"),
    )


# ---- deterministic stages, and scoring with given weights --------------------------


def _fitted_features(spark: SparkSession, tables_dir: str):
    rows = split_prepared(spark, tables_dir)
    train = rows.filter("is_train")
    return rows, train, fit_features(train)


def category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index of each category of the three features and the label, learned from the
    training rows, with its training row count."""
    _, train, model = _fitted_features(spark, tables_dir)
    return category_table(spark, model, train)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category indexes of every prepared row (training and test), learned from the training rows, with the label index."""
    rows, _, model = _fitted_features(spark, tables_dir)
    packed = vector_to_array(F.col(FEATURES_VECTOR))
    return model.transform(rows).select(
        "line_id",
        "is_train",
        packed[0].alias(index_column("surgery")),
        packed[1].alias(index_column("age")),
        packed[2].alias(index_column("abdomen")),
        F.col(LABEL_INDEX),
    )


def normalize_l1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three feature indexes of every prepared row scaled to unit L1 norm (a zero vector stays zero)."""
    rows, _, model = _fitted_features(spark, tables_dir)
    scaled = vector_to_array(F.col(FEATURES_SCALED))
    return model.transform(rows).select("line_id", scaled[0].alias("f1"), scaled[1].alias("f2"), scaled[2].alias("f3"))


def _scored_with_weights(spark: SparkSession, tables_dir: str, weights=None) -> DataFrame:
    """Every prepared row scored by a network of given weights (by default
    :func:`example_weights`), with ``is_train`` and ``label_idx``."""
    rows, _, features = _fitted_features(spark, tables_dir)
    scaled = vector_to_array(F.col(FEATURES_SCALED))
    featured = features.transform(rows).select(
        "line_id", "is_train", LABEL_INDEX, *[scaled[i].alias(f"f{i + 1}") for i in range(LAYERS[0])]
    )
    return score_with_weights(
        featured, [f"f{i + 1}" for i in range(LAYERS[0])], weights or example_weights(), keep=("line_id", "is_train", LABEL_INDEX)
    )


def mlp_predict(spark: SparkSession, tables_dir: str, weights=None) -> DataFrame:
    """Raw scores, probabilities and predicted index of every prepared row under a
    network of given weights."""
    return _scored_with_weights(spark, tables_dir, weights).select("line_id", "raw0", "raw1", "p0", "p1", "prediction")


def _test_scored(spark: SparkSession, tables_dir: str, weights=None) -> DataFrame:
    return _scored_with_weights(spark, tables_dir, weights).filter(~F.col("is_train"))


def area_under_roc(spark: SparkSession, tables_dir: str, weights=None) -> DataFrame:
    """Exact ROC AUC of the class-1 probability on test rows under given weights, with class counts."""
    return auc_row(spark, _test_scored(spark, tables_dir, weights), label_col=LABEL_INDEX, score_col="p1")


def accuracy(spark: SparkSession, tables_dir: str, weights=None) -> DataFrame:
    """Share of test rows whose predicted index equals the label index, under given weights."""
    return accuracy_of(_test_scored(spark, tables_dir, weights), label_col=LABEL_INDEX)


def confusion_matrix(spark: SparkSession, tables_dir: str, weights=None) -> DataFrame:
    """Test rows per (label index, predicted index) under given weights, zero cells included."""
    return confusion_counts(_test_scored(spark, tables_dir, weights), label_col=LABEL_INDEX)


def mlp_train(spark: SparkSession, tables_dir: str, step_size: float = STEP_SIZE) -> DataFrame:
    """Fit the network on the training rows; one row describing the fit."""
    train = _persisted(split_prepared(spark, tables_dir).filter("is_train").select(*NETWORK_INPUTS))
    try:
        model = chain(step_size).fit(train)
        summary = accuracy_of(model.transform(train), label_col=LABEL_INDEX).first()
    finally:
        train.unpersist()
    net = network_of(model)
    return spark.createDataFrame(
        [(",".join(str(n) for n in net.getLayers()), len(net.weights), summary["rows"], summary["accuracy"])],
        "layers string, weights int, train_rows bigint, train_accuracy double",
    )


CHAIN_FOLDER = ("models", "colic-chain")


def mlp_chain_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the whole chain on the training rows, keep it as a reusable model (loadable
    with ``PipelineModel.load``) and describe each fitted stage, with the folder it
    was kept in."""
    rows = split_prepared(spark, tables_dir)
    model = fit_chain(rows.filter("is_train"))
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    kept_at = keep_model(spark, model, storage.job_path(spark, *CHAIN_FOLDER, key))
    details = []
    for i, stage in enumerate(model.stages):
        kind = type(stage).__name__
        if hasattr(stage, "labelsArray"):
            detail = "; ".join(f"{c}: {list(l)}" for c, l in zip(stage.getInputCols(), stage.labelsArray))
        elif kind == "VectorAssembler":
            detail = ", ".join(stage.getInputCols())
        elif kind == "Normalizer":
            detail = f"p={stage.getP()}"
        elif kind == "MultilayerPerceptronClassificationModel":
            detail = f"layers={stage.getLayers()} weights={len(stage.weights)}"
        else:
            detail = getattr(stage, "getStatement", lambda: "")()
        details.append((i, kind, detail, kept_at))
    return spark.createDataFrame(details, "stage int, kind string, detail string, model_path string")
