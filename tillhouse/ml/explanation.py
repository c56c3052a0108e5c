"""Why a random forest gave each row its score."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    broadcast,
    col,
    desc,
    inline,
    lit,
    row_number,
)

from tillhouse.functions.user_defined import register_pickle_by_value
from tillhouse.ml import trees
from tillhouse.ml.models import load_family, load_preprocessor
from tillhouse.workspace import materialize

# The lookup tables of the trees are filled anew for each block of vectors, so blocks are far larger than batches.
BLOCK_BYTES = 16 << 20


def _batch_matrices(matrices: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    block, size = [], 0
    for matrix in matrices:
        block.append(matrix)
        size += matrix.nbytes
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def explain_forest(rows: DataFrame, key: str, path: str) -> DataFrame:
    """The exact Shapley ``attribution`` of every input (``feature``) to every row's score under a saved forest.

    ``base_value`` is the mean score of the training rows, and a row's attributions add up to its ``probability``
    less that. ``feature_rank`` orders the inputs by their mean absolute attribution.
    """
    spark = rows.sparkSession
    if load_family(spark, path) not in ("forest", "tree"):
        raise ValueError(f"{path} holds neither a forest nor a single tree")
    preprocessor = load_preprocessor(spark, path)
    inputs = list(preprocessor.input_types)
    players = np.array([inputs.index(name) for name in preprocessor.feature_inputs])
    forest = trees.load_trees(spark, path)
    register_pickle_by_value(__name__)
    register_pickle_by_value(trees.__name__)

    @arrow_udf("struct<probability: double, attribution: array<double>>")
    def explained(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = len(forest)
        for block in _batch_matrices(
            vectors.flatten().to_numpy().reshape(-1, len(players))
            for vectors in batches
        ):
            by_column = np.asfortranarray(np.concatenate(block))
            together = (
                sum(tree.shapley_values(by_column, players) for tree in forest).T
                / count
            )
            for matrix, values in zip(
                block, np.split(together, np.cumsum([*map(len, block)]))
            ):
                scores = sum(tree.predict(matrix) for tree in forest) / count
                offsets = np.arange(len(matrix) + 1, dtype=np.int32) * values.shape[1]
                lists = pa.ListArray.from_arrays(offsets, values.ravel())
                yield pa.StructArray.from_arrays(
                    [pa.array(scores), lists], ["probability", "attribution"]
                )

    explanations = rows.select(
        key, explained(preprocessor.vector(rows)).alias("explanation")
    )
    stored = materialize(explanations.select(key, "explanation.*"), "shapley")
    attributions = stored.withColumn("feature", lit(inputs)).select(
        key,
        inline(arrays_zip("feature", "attribution")),
        "probability",
        lit(float(np.mean([tree.value[0] for tree in forest]))).alias("base_value"),
    )
    ranks = (
        attributions.groupBy("feature")
        .agg(avg(F.abs("attribution")).alias("weight"))
        .select(
            "feature",
            row_number()
            .over(Window.orderBy(desc("weight"), "feature"))
            .alias("feature_rank"),
        )
    )
    return attributions.join(broadcast(ranks), "feature").select(
        *attributions.columns, "feature_rank"
    )


def get_dependence_data(
    explanations: DataFrame, rows: DataFrame, key: str, rank: int
) -> DataFrame:
    """What a dependence plot shows: each row's ``value`` of the input of that rank, beside its attribution."""
    chosen = explanations.filter(col("feature_rank") == rank).select(
        key, "feature", "attribution"
    )
    feature = chosen.agg(F.max("feature")).first()[0]
    value = col(feature) if feature else lit(None).cast("double")
    return chosen.join(rows.select(key, value.alias("value")), key)
