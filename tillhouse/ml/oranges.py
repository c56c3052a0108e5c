"""Measurements, derived features and training tables for the orange tasting study."""

from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, try_divide, when

from tillhouse.functions.numbers import finite, parse_number
from tillhouse.ml.features import FeatureSource, binary_label, write_feature_table
from tillhouse.ml.models import Classifier
from tillhouse.ml.run_log import RunLog
from tillhouse.ml.training import TrainedRun, Trainer
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import Database

KEY = "customer_id"
MEASUREMENTS = (
    "chlorides",
    "citric_acid",
    "density",
    "enzymes",
    "octyl_acetate",
    "ph",
    "residual_sugar",
    "sample_ml",
    "sulfur_dioxide",
    "vitamin_c",
)
DERIVED_FEATURES = ("h_concentration", "acidity_ratio")
CATEGORIES = ("variety",)


def with_clean_measurements(samples: DataFrame) -> DataFrame:
    """Convert the measurements to doubles. NaN, infinities and strings that are not decimal numbers become null."""
    types = dict(samples.dtypes)
    return samples.withColumns(
        {
            name: (parse_number if types[name] == "string" else finite)(col(name))
            for name in MEASUREMENTS
        }
    )


def acid_to_sugar_ratio() -> Column:
    """Return the ratio of citric acid to residual sugar, or null if it is undefined or not finite."""
    return finite(try_divide(finite(col("citric_acid")), finite(col("residual_sugar"))))


def with_derived_features(samples: DataFrame) -> DataFrame:
    """Add the hydrogen ion concentration and the acid-to-sugar ratio, which is log-transformed to reduce skewness."""
    return samples.withColumns(
        {
            "h_concentration": finite(F.pow(10.0, -finite(col("ph")))),
            "acidity_ratio": F.log(acid_to_sugar_ratio()),
        }
    )


def store_features(database: Database, samples: DataFrame) -> FeatureSource:
    """Write the samples with their derived features as a feature table."""
    description = (
        "Tasted oranges with their hydrogen concentration and log acidity ratio"
    )
    table = write_feature_table(
        database, "orange_features", with_derived_features(samples), KEY, description
    )
    return FeatureSource(table, KEY, DERIVED_FEATURES)


def assign_split_by_respondent() -> Column:
    """Assign train, validation or test by the respondent ID's last digit, so splits stay stable as data is added."""
    digit = pmod(KEY, lit(10))
    return when(digit < 7, "train").when(digit < 9, "validation").otherwise("test")


@dataclass(frozen=True)
class Study:
    """Labelled samples with their features, persisted training and validation tables, and a run log."""

    database: Database
    features: FeatureSource
    labelled: DataFrame
    training: DataFrame
    validation: DataFrame
    log: RunLog

    @classmethod
    def prepare(
        cls,
        database: Database,
        samples: DataFrame,
        target: str = "quality",
        positive_class: str = "Good",
    ) -> "Study":
        """Write and join the features, label and split the samples, and save the training and validation sets."""
        features = store_features(database, samples)
        label_and_split = {
            "label": binary_label(target, positive_class),
            "split": assign_split_by_respondent(),
        }
        labelled = features.attach(samples.withColumns(label_and_split).drop(target))
        writes = [
            partial(
                database.save,
                f"{split}_samples",
                labelled.filter(col("split") == split),
            )
            for split in ("train", "validation")
        ]
        training, validation = run_concurrently(database.spark, writes)
        return cls(
            database,
            features,
            labelled,
            training,
            validation,
            RunLog(database.spark, database.path("runs")),
        )

    def trainer(self) -> AbstractContextManager[Trainer]:
        """Create a trainer that uses the variety, measurements and derived features, excluding the target column."""
        numeric = [
            name
            for name in (*MEASUREMENTS, *DERIVED_FEATURES)
            if name in self.training.columns
        ]
        categorical = [name for name in CATEGORIES if name in self.training.columns]
        return Trainer.on(
            self.log, self.training, self.validation, KEY, numeric, categorical
        )

    def train(self, family: str) -> TrainedRun:
        """Train one model of the given family with default hyperparameters."""
        with self.trainer() as trainer:
            return trainer.train(family)


def publish_scores(
    database: Database,
    classifier: Classifier,
    inputs: Mapping[str, DataFrame],
    table: str,
) -> DataFrame:
    """Overwrite a scoring job's gold tables: each input, its scores, and the union of all scores."""

    def score_and_save(name: str) -> DataFrame:
        input_df = database.save(f"{name}_inputs", inputs[name], quality="gold")
        return database.save(
            f"{name}_scores", classifier.score(input_df), quality="gold"
        )

    scored = run_concurrently(
        database.spark, [partial(score_and_save, name) for name in inputs]
    )
    return database.save(table, reduce(DataFrame.unionByName, scored), quality="gold")
