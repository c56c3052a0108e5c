"""Input readers shared by several job modules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.sources.tables import load_table


def read_landing_lines(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Return the raw lines of all files in the given landing folder."""
    return (
        load_table(spark, data_dir, "landing_lines")
        .filter(col("folder") == folder)
        .drop("folder")
    )
