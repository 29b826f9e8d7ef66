"""The feed-forward network classifier (``pyspark.ml`` multilayer perceptron).

Layers default to 3-11-5-2: three scaled feature indexes in, sigmoid hidden layers
of 11 and 5 units, a softmax over two classes, trained with L-BFGS on the
cross-entropy loss.  The weights vector holds, for each layer in turn, an
``out x in`` matrix stored column-major followed by ``out`` biases.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabkit.operators.features import FEATURES_SCALED, LABEL_INDEX

LAYERS = (3, 11, 5, 2)
MAX_ITER = 100
SEED = 1234
BLOCK_SIZE = 128
STEP_SIZE = 0.01
SOLVER = "l-bfgs"


def weight_count(layers=LAYERS) -> int:
    """Number of weights of a network with these layer sizes (116 for 3-11-5-2)."""
    return sum((a + 1) * b for a, b in zip(layers[:-1], layers[1:]))


def example_weights(layers=LAYERS) -> list[float]:
    """A fixed, reproducible weight vector (``sin(k + 1) / 2`` for weight *k*), for
    scoring with given weights when no trained vector is supplied."""
    return [math.sin(k + 1) / 2 for k in range(weight_count(layers))]


def network(
    *,
    layers=LAYERS,
    step_size: float = STEP_SIZE,
    max_iter: int = MAX_ITER,
    seed: int = SEED,
    block_size: int = BLOCK_SIZE,
    solver: str = SOLVER,
    features_col: str = FEATURES_SCALED,
    label_col: str = LABEL_INDEX,
) -> MultilayerPerceptronClassifier:
    """The network estimator, reading the scaled features and predicting the label index."""
    return MultilayerPerceptronClassifier(
        layers=list(layers),
        solver=solver,
        stepSize=step_size,
        maxIter=max_iter,
        seed=seed,
        blockSize=block_size,
        featuresCol=features_col,
        labelCol=label_col,
    )


def network_with_weights(
    train: DataFrame, weights, *, layers=LAYERS, features_col: str = FEATURES_SCALED, label_col: str = LABEL_INDEX
) -> MultilayerPerceptronClassificationModel:
    """A network model holding exactly ``weights``: fitting with them as initial
    weights and no iteration leaves them unchanged."""
    weights = list(weights)
    if len(weights) != weight_count(layers):
        raise ValueError(f"expected {weight_count(layers)} weights, got {len(weights)}")
    estimator = MultilayerPerceptronClassifier(
        layers=list(layers),
        maxIter=0,
        initialWeights=Vectors.dense(weights),
        featuresCol=features_col,
        labelCol=label_col,
    )
    return estimator.fit(train.select(features_col, label_col))


def layer_weights(weights, layers=LAYERS):
    """Split a weight vector into ``(matrix, biases)`` per layer, where ``matrix[j][i]``
    is the weight from input *i* to output *j* (stored column-major)."""
    weights = list(weights)
    if len(weights) != weight_count(layers):
        raise ValueError(f"expected {weight_count(layers)} weights, got {len(weights)}")
    out, offset = [], 0
    for n_in, n_out in zip(layers[:-1], layers[1:]):
        block = weights[offset : offset + n_in * n_out]
        matrix = [[block[i * n_out + j] for i in range(n_in)] for j in range(n_out)]
        biases = weights[offset + n_in * n_out : offset + n_in * n_out + n_out]
        out.append((matrix, biases))
        offset += n_in * n_out + n_out
    return out


def score_with_weights(df: DataFrame, inputs, weights, *, layers=LAYERS, keep=()) -> DataFrame:
    """Score ``df`` with a two-class network of given weights, as built-in column
    expressions: ``keep`` columns, ``raw0``, ``raw1`` (last layer before softmax),
    ``p0``, ``p1`` (softmax) and ``prediction`` (the larger probability, 0 on a tie).

    Hidden layers are sigmoid.  Each layer is its own projection, so every unit is
    computed once per row and the whole pass stays in generated code."""
    if layers[-1] != 2:
        raise ValueError("scoring columns are defined for two classes")
    current = df.select(*keep, *[F.col(c).cast("double").alias(f"_a0_{i}") for i, c in enumerate(inputs)])
    params = layer_weights(weights, layers)
    for depth, (matrix, biases) in enumerate(params, start=1):
        names = [f"_a{depth - 1}_{i}" for i in range(len(matrix[0]))]
        units = []
        for j, (row, bias) in enumerate(zip(matrix, biases)):
            z = F.lit(float(bias))
            for name, w in zip(names, row):
                z = z + F.col(name) * F.lit(float(w))
            last = depth == len(params)
            units.append((z if last else 1.0 / (1.0 + F.exp(-z))).alias(f"_a{depth}_{j}"))
        current = current.select(*keep, *units)
    depth = len(params)
    raw0, raw1 = F.col(f"_a{depth}_0"), F.col(f"_a{depth}_1")
    top = F.greatest(raw0, raw1)
    e0, e1 = F.exp(raw0 - top), F.exp(raw1 - top)
    return current.select(
        *keep,
        raw0.alias("raw0"),
        raw1.alias("raw1"),
        (e0 / (e0 + e1)).alias("p0"),
        (e1 / (e0 + e1)).alias("p1"),
    ).withColumn("prediction", F.when(F.col("p1") > F.col("p0"), 1.0).otherwise(0.0))


def score_columns(scored: DataFrame) -> list:
    """Raw scores, probabilities and the predicted index of a two-class network as
    plain double columns."""
    raw = vector_to_array(F.col("rawPrediction"))
    prob = vector_to_array(F.col("probability"))
    return [
        raw[0].alias("raw0"),
        raw[1].alias("raw1"),
        prob[0].alias("p0"),
        prob[1].alias("p1"),
        F.col("prediction").cast("double").alias("prediction"),
    ]
