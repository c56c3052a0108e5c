"""Exploratory analysis and feature engineering for the orange samples."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode

from tillhouse.ml import exploration, oranges
from tillhouse.ml.features import (
    FeatureSource,
    binary_label,
    inputs_by_type,
    random_split,
)
from tillhouse.ml.oranges import CATEGORIES, DERIVED_FEATURES, KEY, MEASUREMENTS
from tillhouse.ml.preprocessing import Preprocessor
from tillhouse.sources.catalog import Database
from tillhouse.sources.tables import load_table

SPLIT_SHARES = {"train": 0.7, "validation": 0.2, "test": 0.1}


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "orange_samples")


def _load_clean_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return oranges.with_clean_measurements(_samples(spark, data_dir))


def sample_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measurement before modelling, to find missing values to impute and constant columns."""
    return exploration.profile_columns(
        _load_clean_samples(spark, data_dir), MEASUREMENTS
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate quantiles of each measurement per quality rating, in one pass with bounded memory."""
    return exploration.approximate_quantiles(
        _load_clean_samples(spark, data_dir), MEASUREMENTS, percents, by=["quality"]
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between measurements to identify redundant features."""
    return exploration.compute_correlations(
        _load_clean_samples(spark, data_dir), MEASUREMENTS
    )


def feature_bins_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples per rating on a 20 by 20 grid of vitamin C and enzyme bins, for plotting at any table size."""
    return exploration.compute_scatter_counts(
        _load_clean_samples(spark, data_dir), "vitamin_c", "enzymes", "quality"
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the derived features, showing how the log transform reduces acidity ratio skewness."""
    features = oranges.with_derived_features(_samples(spark, data_dir)).withColumn(
        "raw_ratio", oranges.acid_to_sugar_ratio()
    )
    return exploration.compute_histograms(features, [*DERIVED_FEATURES, "raw_ratio"])


def orange_feature_table(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Write the derived features once per respondent, so that training and scoring use identical values."""
    features = oranges.store_features(
        database or Database.fresh(spark, "features"), _samples(spark, data_dir)
    )
    return features.table.select(
        KEY, "ph", "citric_acid", "residual_sugar", *DERIVED_FEATURES
    )


def dataset_split(
    spark: SparkSession,
    data_dir: str,
    shares: Mapping[str, float] = SPLIT_SHARES,
    seed: int = 42,
) -> DataFrame:
    """Split the samples into training, validation and test sets in the given proportions, reproducibly for a seed."""
    return random_split(
        _samples(spark, data_dir).select(KEY, "quality"), KEY, shares, seed
    )


def training_set_lookup(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    names: Sequence[str] = DERIVED_FEATURES,
    key: str = KEY,
) -> DataFrame:
    """Write a labelled training set, looking up the features in ``names`` for samples with a non-null pH.

    Other samples are kept, with null features and ``found`` set to false. The saved table omits the key so that a
    model cannot use it as a feature.
    """
    samples = _samples(spark, data_dir)
    database = database or Database.fresh(spark, "features")
    feature_table = oranges.store_features(
        database, samples.filter("ph IS NOT NULL")
    ).table
    enriched = FeatureSource(feature_table, key, names).attach(
        samples, found_column="found"
    )
    labelled = enriched.withColumn("label", binary_label("quality", "Good")).drop(
        "quality"
    )

    training_set = labelled.drop(key, "found")
    numeric, categorical = inputs_by_type(
        oranges.with_clean_measurements(training_set), leave_out=["label"]
    )
    database.save(
        "training_set",
        training_set,
        numeric=",".join(numeric),
        categorical=",".join(categorical),
    )
    return labelled.select(key, "variety", "vitamin_c", *names, "found", "label")


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's preprocessed feature vector, with one row per vector element.

    Categories, means and standard deviations are fitted on the training split only, to avoid data leakage.
    """
    samples = _samples(spark, data_dir)
    preprocessor = Preprocessor.fit(
        samples.filter(oranges.assign_split_by_respondent() == "train"),
        MEASUREMENTS,
        CATEGORIES,
    )
    exploded = samples.select(
        KEY, posexplode(preprocessor.vector(samples)).alias("position", "value")
    )
    feature_name = lit(preprocessor.feature_names)[col("position")]
    return exploded.select(
        KEY,
        "position",
        feature_name.alias("feature"),
        F.round("value", 8).alias("value"),
    )
