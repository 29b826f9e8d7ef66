"""Tuning on small made-up labeled rows."""

from tabkit.plans.classify import tune


def _rows(spark):
    # invented prepared colic rows: outcome follows surgery, with some noise
    rows = []
    for i in range(300):
        surgery = "1" if i % 5 < 3 else "2"
        label = (1 if surgery == "1" else 2) if i % 7 else (2 if surgery == "1" else 1)
        rows.append((i, surgery, "9" if i % 11 == 0 else "1", str(1 + i % 5), label))
    return spark.createDataFrame(rows, "line_id bigint, surgery string, age string, abdomen string, label int")


def test_every_candidate_is_fitted(spark, monkeypatch):
    from pyspark.ml.classification import MultilayerPerceptronClassifier as Network

    fitted, fit = [], Network.fit
    monkeypatch.setattr(Network, "fit", lambda self, *args: fitted.append(self.getStepSize()) or fit(self, *args))
    result = tune(_rows(spark), (0.01, 0.001, 0.0015), max_iter=20)
    rows = result.candidates.orderBy("step_size").collect()
    assert len({r["validation_auc"] for r in rows}) == 1
    assert [r["step_size"] for r in rows if r["chosen"]] == [0.01]  # the earliest on a tie
    assert sorted(fitted) == [0.001, 0.0015, 0.01, 0.01]  # the last is the refit


def test_gradient_descent_candidates_train_apart(spark):
    result = tune(_rows(spark), (0.5, 0.0001), max_iter=10, solver="gd")
    got = {r["step_size"]: r["validation_auc"] for r in result.candidates.collect()}
    assert set(got) == {0.5, 0.0001}
    chosen = [r for r in result.candidates.collect() if r["chosen"]]
    assert len(chosen) == 1 and chosen[0]["validation_auc"] == max(got.values())


def test_fitted_weights_score_alike_in_both_paths(spark):
    from pyspark.ml.functions import vector_to_array
    from pyspark.sql import functions as F

    from tabkit.operators.network import score_with_weights
    from tabkit.plans.classify import fit_chain, network_weights

    rows = _rows(spark)
    model = fit_chain(rows, max_iter=15)
    fitted = model.transform(rows).select(
        "line_id",
        vector_to_array("features_l1").alias("f"),
        vector_to_array("probability")[1].alias("p1_model"),
    )
    features = fitted.select("line_id", "p1_model", *[F.col("f")[i].alias(f"f{i + 1}") for i in range(3)])
    ours = score_with_weights(features, ["f1", "f2", "f3"], network_weights(model), keep=("line_id", "p1_model"))
    worst = ours.select(F.max(F.abs(F.col("p1") - F.col("p1_model")))).first()[0]
    assert worst < 1e-12


def _record_lines(outcomes):
    # invented colic records: 28 fields, of which the third is unique
    return [f"{1 + i % 2} 1 {i} 38.5 " + "3 " * 13 + f"{1 + i % 5} " + "4 " * 4 + f"{o} " + "1 " * 4 + "2" for i, o in enumerate(outcomes)]


def test_a_record_file_goes_to_a_whole_confusion_matrix(spark, tmp_path):
    from tabkit.plans.classify import classify_record_file, model_for

    (tmp_path / "records.data").write_text("\n".join(_record_lines([1] * 120)))
    home = f"{tmp_path}/models"
    done = classify_record_file(spark, str(tmp_path / "records.data"), home, step_sizes=(0.01,))
    cells = {(r["actual_label"], r["predicted_label"]): r["rows"] for r in done.confusion.collect()}
    assert set(cells) == {(1, 1), (1, 2), (2, 1), (2, 2)}
    assert sum(cells.values()) == done.test_scored.count() > 0
    assert set(done.test_scored.columns) & {"pulse", "pain"} == set()
    assert model_for(spark, home).stages


def test_scoring_without_a_model_is_an_error(spark, tmp_path):
    import pytest

    from tabkit.plans.classify import model_for

    with pytest.raises(FileNotFoundError):
        model_for(spark, f"{tmp_path}/none")
