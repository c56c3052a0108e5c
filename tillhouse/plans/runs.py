"""Reports on training runs and model versions from the experiment tracking log."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.ml.run_reports import current_stages, extreme_runs, summarize_runs
from tillhouse.sources.tables import load_table


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per training run with its experiment, parent run, status, hyperparameters and final metrics."""
    events_df = load_table(spark, data_dir, "tracking_events")
    return summarize_runs(
        events_df,
        parameters=["max_depth", "learning_rate"],
        metrics=["loss", "val_roc_auc"],
    )


def best_and_worst_runs(
    spark: SparkSession, data_dir: str, metric: str = "val_roc_auc"
) -> DataFrame:
    """Return the finished runs with the highest and lowest value of ``metric`` in each experiment."""
    return extreme_runs(load_table(spark, data_dir, "tracking_events"), metric)


def model_current_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current stage of each model version and whether it is serving in production."""
    return current_stages(load_table(spark, data_dir, "tracking_events")).drop("run_id")
