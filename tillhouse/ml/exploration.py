"""Exploratory data analysis. Inputs are double columns with missing values represented as null."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    expr,
    first,
    inline,
    lit,
    percentile_approx,
    skewness,
    stddev_pop,
    try_divide,
    var_samp,
    when,
)

from tillhouse.functions.numbers import equal_width_bin
from tillhouse.sources.tables import literal_rows


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], variable_col: str, by: Sequence[str] = ()
) -> DataFrame:
    return df.unpivot(list(by), list(columns), variable_col, "value")


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null and distinct counts, range, mean, sample variance, and whether it is constant."""
    is_constant = F.min("value") == F.max("value")
    stats = (
        _unpivot_columns(df, columns, "column_name")
        .groupBy("column_name")
        .agg(
            count_if(col("value").isNull()).alias("missing_count"),
            count("value").alias("value_count"),
            count_distinct("value").alias("distinct_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean"),
            when(is_constant & (count("value") > 1), 0.0)
            .otherwise(var_samp("value"))
            .alias("variance"),
            is_constant.alias("is_constant"),
        )
    )
    names_df = literal_rows(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    defaults = {
        "missing_count": 0,
        "value_count": 0,
        "distinct_count": 0,
        "is_constant": False,
    }
    return names_df.join(broadcast(stats), "column_name", "left").fillna(defaults)


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles per column and group, as observed values with relative rank error up to ``1 / accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        _unpivot_columns(df, columns, "column_name", by)
        .dropna(subset="value")
        .groupBy("column_name", *by)
        .agg(
            count("*").alias("value_count"),
            percentile_approx("value", probabilities, accuracy).alias("estimate"),
        )
        .withColumn("percent", lit(list(percentiles)))
        .select(
            "column_name", *by, "value_count", inline(arrays_zip("percent", "estimate"))
        )
        .select("column_name", *by, "percent", "value_count", "estimate")
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson correlations over pairwise complete rows; null if either column is constant in those rows."""
    names = sorted(columns)
    pairs = list(combinations(range(len(names)), 2))
    pair_indices = expr(
        f"array({', '.join(f'struct({a} AS a, {b} AS b)' for a, b in pairs)})"
    )
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    correlations = (
        df.select(array(*names).alias("values"))
        .select("values", inline(pair_indices))
        .selectExpr("a", "b", "values[a] AS x", "values[b] AS y")
        .dropna()
        .groupBy("a", "b")
        .agg(
            count("*").alias("pair_count"),
            when(has_variance, pearson).alias("correlation"),
        )
    )
    named_pairs = [(a, b, names[a], names[b]) for a, b in pairs]
    pairs_df = literal_rows(
        df.sparkSession, named_pairs, "a int, b int, feature_a string, feature_b string"
    )
    return (
        pairs_df.join(broadcast(correlations), ["a", "b"], "left")
        .drop("a", "b")
        .fillna({"pair_count": 0})
    )


def compute_scatter_counts(
    df: DataFrame, x: str, y: str, label: str, bins: int = 20
) -> DataFrame:
    """Count rows per label and grid cell for a binned scatter plot, skipping rows where ``x`` or ``y`` is missing."""
    points = df.dropna(subset=[x, y])
    x_min, x_max, y_min, y_max = map(
        lit, points.agg(F.min(x), F.max(x), F.min(y), F.max(y)).first()
    )
    return points.groupBy(
        equal_width_bin(col(x), x_min, x_max, bins).alias(f"{x}_bin"),
        equal_width_bin(col(y), y_min, y_max, bins).alias(f"{y}_bin"),
        label,
    ).agg(count("*").alias("sample_count"))


def compute_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = 20
) -> DataFrame:
    """Compute each column's histogram over ``bins`` equal-width bins, along with its skewness."""
    values = _unpivot_columns(df, columns, "feature").dropna(subset="value")
    stats = values.groupBy("feature").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        when(F.min("value") < F.max("value"), skewness("value")).alias("skewness"),
    )
    return (
        values.join(broadcast(stats), "feature")
        .groupBy(
            "feature",
            equal_width_bin(col("value"), col("low"), col("high"), bins).alias("bin"),
        )
        .agg(count("*").alias("sample_count"), first("skewness").alias("skewness"))
    )
