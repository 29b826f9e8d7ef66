"""Operators on small made-up tables."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tabkit.operators.aggregates import group_count, value_counts
from tabkit.operators.cleaning import complete_rows, missing_profile, rows_removed
from tabkit.operators.features import category_table, fit_features
from tabkit.operators.metrics import accuracy, auc_row, confusion_counts
from tabkit.operators.network import example_weights, layer_weights, network_with_weights, score_with_weights
from tabkit.operators.sketches import heavy_hitters
from tabkit.operators.splits import with_split


def test_complete_rows_keep_blank_strings_and_drop_nan(spark):
    df = spark.createDataFrame(
        [(1, "", 1.0), (2, " ", float("nan")), (3, None, 2.0), (4, "NaN", 3.0)], "id int, s string, d double"
    )
    assert sorted(r["id"] for r in complete_rows(df).collect()) == [1, 4]
    removed = rows_removed(df, F.col("s").isNotNull()).first()
    assert (removed["loaded_rows"], removed["removed_rows"]) == (4, 1)
    profile = {r["column_name"]: r["nulls"] for r in missing_profile(df).collect()}
    assert profile == {"id": 0, "s": 1, "d": 1}


def test_value_counts_keep_spellings_and_null(spark):
    df = spark.createDataFrame([("Si", "No"), ("si", None), ("Sí", "No"), (" Si", "No"), ("", "No")], "a string, b string")
    got = {(r["column_name"], r["value"]): r["rows"] for r in value_counts(df, ["a", "b"]).collect()}
    assert got == {("a", "Si"): 1, ("a", "si"): 1, ("a", "Sí"): 1, ("a", " Si"): 1, ("a", ""): 1, ("b", "No"): 4, ("b", None): 1}
    assert {r["k"]: r["count"] for r in group_count(df.select(F.col("b").alias("k")), "k").collect()} == {"No": 4, None: 1}


def test_heavy_hitters_use_the_total(spark):
    words = spark.createDataFrame([(w,) for w in "a" * 50 + "b" * 30 + "c" * 20], "word string")
    got = {r["word"]: r["estimate"] for r in heavy_hitters(words, "word", share=0.3).collect()}
    assert got == {"a": 50, "b": 30}


def test_keyed_split_ignores_partitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "line_id")
    one = {r["line_id"]: r["is_train"] for r in with_split(df.coalesce(1), "line_id").collect()}
    many = {r["line_id"]: r["is_train"] for r in with_split(df.repartition(7), "line_id").collect()}
    assert one == many
    assert 0.65 < sum(one.values()) / len(one) < 0.75


def _prepared(spark, rows):
    return spark.createDataFrame(rows, "line_id bigint, surgery string, age string, abdomen string, label int")


def test_category_indexes_rank_by_count_then_text(spark):
    train = _prepared(
        spark,
        [(1, "2", "1", None, 1), (2, "2", "1", "5", 2), (3, "10", "9", "5", 1), (4, "10", "1", None, 1),
         (5, "3", "1", "4", 2), (6, None, "1", "4", 1)],
    )
    model = fit_features(train)
    table = {(r["feature"], r["category"]): (r["idx"], r["train_rows"]) for r in category_table(spark, model, train).collect()}
    assert table[("surgery?", "10")] == (0.0, 2) and table[("surgery?", "2")] == (1.0, 2)
    assert table[("surgery?", " ")] == (2.0, 1) and table[("surgery?", "3")] == (3.0, 1)
    assert table[("abdomen", " ")][0] == 0.0  # a missing value is a category of its own
    unseen = _prepared(spark, [(9, "7", "1", "4", 1)])
    row = model.transform(unseen).first()
    assert row["surgery_idx"] == 4.0  # the category count


def test_l1_scaling_keeps_zero_vectors(spark):
    train = _prepared(spark, [(1, "a", "x", "p", 1), (2, "b", "x", "p", 2), (3, "a", "y", "q", 1)])
    rows = fit_features(train).transform(train).select("line_id", "features", "features_l1").collect()
    for r in rows:
        v, s = r["features"].toArray(), r["features_l1"].toArray()
        total = np.abs(v).sum()
        assert np.allclose(s, v / total if total else v)


def test_forward_pass_matches_mllib_and_numpy(spark):
    weights = example_weights()
    rng = np.random.default_rng(7)
    x = rng.random((40, 3))
    x[0] = 0
    x = x / np.maximum(x.sum(axis=1, keepdims=True), 1e-300)
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "id int, f1 double, f2 double, f3 double")
    ours = {r["id"]: r for r in score_with_weights(df, ["f1", "f2", "f3"], weights, keep=("id",)).collect()}

    vec = spark.createDataFrame([(i, Vectors.dense(r), float(i % 2)) for i, r in enumerate(x)], ["id", "features_l1", "label_idx"])
    model = network_with_weights(vec, weights)
    assert np.allclose(model.weights.toArray(), weights)
    theirs = {r["id"]: r for r in model.transform(vec).collect()}

    a = x
    for depth, (m, b) in enumerate(layer_weights(weights), start=1):
        z = a @ np.array(m).T + np.array(b)
        a = z if depth == 3 else 1 / (1 + np.exp(-z))
    p = np.exp(a - a.max(axis=1, keepdims=True))
    p = p / p.sum(axis=1, keepdims=True)
    for i in range(len(x)):
        assert np.allclose([ours[i]["raw0"], ours[i]["raw1"]], theirs[i]["rawPrediction"].toArray(), atol=1e-12)
        assert np.allclose([ours[i]["p0"], ours[i]["p1"]], theirs[i]["probability"].toArray(), atol=1e-12)
        assert np.allclose([ours[i]["raw0"], ours[i]["raw1"]], a[i], atol=1e-12)
        assert np.allclose([ours[i]["p0"], ours[i]["p1"]], p[i], atol=1e-12)
        assert ours[i]["prediction"] == theirs[i]["prediction"]


@pytest.mark.parametrize(
    "scores, labels, want",
    [
        ([0.1, 0.4, 0.35, 0.8], [0, 0, 1, 1], 0.75),
        ([0.9, 0.8, 0.2, 0.1], [1, 1, 0, 0], 1.0),
        ([0.1, 0.2, 0.8, 0.9], [1, 1, 0, 0], 0.0),
        ([0.5, 0.5, 0.5, 0.5], [1, 0, 1, 0], 0.5),
        ([0.3, 0.3, 0.7, 0.1], [1, 0, 1, 0], 0.875),
    ],
)
def test_auc_is_exact_with_half_credit_for_ties(spark, scores, labels, want):
    df = spark.createDataFrame([(float(s), float(l)) for s, l in zip(scores, labels)], "p1 double, label_idx double")
    row = auc_row(spark, df, label_col="label_idx", score_col="p1").first()
    assert row["auc"] == pytest.approx(want)
    assert (row["positives"], row["negatives"]) == (labels.count(1), labels.count(0))


def test_auc_is_null_without_both_classes(spark):
    df = spark.createDataFrame([(0.2, 1.0), (0.9, 1.0), (0.5, 2.0)], "p1 double, label_idx double")
    row = auc_row(spark, df, label_col="label_idx", score_col="p1").first()
    assert row["auc"] is None and (row["positives"], row["negatives"]) == (2, 0)


def test_confusion_counts_include_zero_cells_and_other_labels(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (2.0, 1.0)], "label_idx double, prediction double")
    cells = {(r["actual"], r["predicted"]): r["n"] for r in confusion_counts(df, label_col="label_idx").collect()}
    assert cells == {(0.0, 0.0): 2, (0.0, 1.0): 0, (1.0, 0.0): 0, (1.0, 1.0): 0, (2.0, 0.0): 0, (2.0, 1.0): 1}
    acc = accuracy(df, label_col="label_idx").first()
    assert acc["accuracy"] == pytest.approx(2 / 3) and acc["rows"] == 3


def test_step_size_matters_only_to_gradient_descent(spark):
    from tabkit.operators.network import network

    rng = np.random.default_rng(3)
    rows = [(Vectors.dense(rng.random(3)), float(i % 2)) for i in range(200)]
    df = spark.createDataFrame(rows, ["features_l1", "label_idx"])
    lbfgs = [network(step_size=s, max_iter=5).fit(df).weights.toArray() for s in (0.01, 0.5)]
    assert np.array_equal(lbfgs[0], lbfgs[1])
    gd = [network(step_size=s, max_iter=5, solver="gd").fit(df).weights.toArray() for s in (0.01, 0.5)]
    assert not np.array_equal(gd[0], gd[1])
