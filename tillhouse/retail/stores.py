"""Store schema, data quality rules and country mapping."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tillhouse.operators.quality import Rule

STORE_KEY = "slocation_skey"
STORE_SCHEMA = (
    "slocation_skey bigint, id string, name string, email string, city string, hq_address string, "
    "phone_number string, current_record string, start_date string, end_date string"
)

ID_LENGTH = Rule("id_length", "length(id) = 5")
STORE_RULES = (ID_LENGTH,)

# The first letter of a store id identifies its country.
COUNTRY_CODE = "CASE left(id, 1) WHEN 'A' THEN 'AUS' WHEN 'N' THEN 'NZL' END"


def with_country(stores: DataFrame) -> DataFrame:
    """Add ``country_code``, which is null if the id prefix is not recognized."""
    return stores.withColumn("country_code", expr(COUNTRY_CODE))


def with_id_check(stores: DataFrame) -> DataFrame:
    """Add an ``id_ok`` flag so consumers can identify rows that violate the id length rule."""
    return stores.withColumn("id_ok", ~ID_LENGTH.is_broken)


def count_per_country(
    stores: DataFrame, country_column: str = "country_code"
) -> DataFrame:
    """Count store rows per country, treating null as its own group."""
    return stores.groupBy(country_column).agg(count("*").alias("number_of_stores"))
