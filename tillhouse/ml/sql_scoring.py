"""Saved classifiers as SQL functions.

An MLlib model can transform a DataFrame, but cannot be called from inside a query. So its weights or trees are taken
out as arrays and applied to Arrow batches, while its preprocessing is inlined into the calling query.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

from tillhouse.functions.sql_text import identifier
from tillhouse.functions.user_defined import (
    define_sql_function,
    register_pickle_by_value,
)
from tillhouse.ml import trees
from tillhouse.ml.models import Classifier, load_family, load_preprocessor

Scorer = Callable[[np.ndarray], np.ndarray]


def register_classifier(spark: SparkSession, name: str, path: str) -> list[str]:
    """Define the SQL function ``name(inputs...)`` for a saved classifier's probability; return its inputs in order."""
    preprocessor = load_preprocessor(spark, path)
    width = len(preprocessor.feature_names)
    score = _SCORER_LOADERS[load_family(spark, path)](spark, path)
    register_pickle_by_value(__name__)
    register_pickle_by_value(trees.__name__)

    @arrow_udf("double")
    def probability(vectors: pa.Array) -> pa.Array:
        return pa.array(score(vectors.flatten().to_numpy().reshape(-1, width)))

    spark.udf.register(f"{name}_of_vector", probability)
    parameters = [
        f"{identifier(column)} {data_type}"
        for column, data_type in preprocessor.input_types.items()
    ]
    define_sql_function(
        spark, name, ", ".join(parameters), f"{name}_of_vector({preprocessor.sql})"
    )
    return list(preprocessor.input_types)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _logistic(spark: SparkSession, path: str) -> Scorer:
    model = Classifier.load(spark, path).model
    coefficients = model.coefficients.toArray()
    intercept = model.intercept
    return lambda vectors: _sigmoid(vectors @ coefficients + intercept)


def _averaged_trees(spark: SparkSession, path: str) -> Scorer:
    forest = trees.load_trees(spark, path)
    return lambda vectors: sum(tree.predict(vectors) for tree in forest) / len(forest)


def _boosted(spark: SparkSession, path: str) -> Scorer:
    """The trees add up to half the log odds."""
    weighted = list(
        zip(
            Classifier.load(spark, path).model.treeWeights,
            trees.load_trees(spark, path, "prediction"),
        )
    )
    return lambda vectors: _sigmoid(
        2 * sum(weight * tree.predict(vectors) for weight, tree in weighted)
    )


def _network(spark: SparkSession, path: str) -> Scorer:
    """MLlib keeps all weights in one vector: for each layer its matrix, input by input, and then its biases."""
    model = Classifier.load(spark, path).model
    shapes = [(inputs + 1, outputs) for inputs, outputs in pairwise(model.getLayers())]
    pieces = np.split(
        model.weights.toArray(), np.cumsum([rows * columns for rows, columns in shapes])
    )
    *hidden_layers, output_layer = [
        piece.reshape(shape) for piece, shape in zip(pieces, shapes)
    ]

    def score(activations: np.ndarray) -> np.ndarray:
        for layer in hidden_layers:
            activations = _sigmoid(activations @ layer[:-1] + layer[-1])
        negative, positive = (activations @ output_layer[:-1] + output_layer[-1]).T
        return _sigmoid(positive - negative)

    return score


_SCORER_LOADERS = {
    "logistic": _logistic,
    "tree": _averaged_trees,
    "forest": _averaged_trees,
    "boosted": _boosted,
    "network": _network,
}
