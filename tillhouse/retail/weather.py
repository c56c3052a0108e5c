"""Parse weather archive API responses. The caller fetches them and supplies a DataFrame of statuses and bodies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    regexp_replace,
    struct,
    substr,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from tillhouse.functions.documents import (
    integer_at,
    number_at,
    parse_object,
    parse_typed,
    string_at,
    extract_typed,
    extract_value,
)
from tillhouse.functions.numbers import finite
from tillhouse.functions.sharing import let, with_shared_column
from tillhouse.functions.times import parse_iso_minute
from tillhouse.operators.cdc import ChangeRules, apply_changes

HTTP_OK = 200

_NUMERIC_FIELDS = ("latitude", "longitude", "generationtime_ms")
_SERIES_TYPES = {
    "time": StringType(),
    "temperature_2m": DoubleType(),
    "rain": DoubleType(),
}
_HOURLY_SCHEMA = StructType(
    [
        StructField(name, ArrayType(element_type))
        for name, element_type in _SERIES_TYPES.items()
    ]
)
_NUMERIC_FIELDS_DDL = ", ".join(f"{name} double" for name in _NUMERIC_FIELDS)
_BODY_TYPE = f"struct<{_NUMERIC_FIELDS_DDL}, timezone variant, hourly {_HOURLY_SCHEMA.simpleString()}>"

# Expected fields of a landed document, mapped to their parsers. Nested fields stay JSON regardless of content.
DOCUMENT_FIELDS = {
    "response_id": integer_at,
    "batch_no": integer_at,
    **dict.fromkeys((*_NUMERIC_FIELDS, "elevation"), number_at),
    "timezone": string_at,
    "hourly_units": to_json,
    "hourly": to_json,
}
HAS_LOCATION_AND_TIME = (
    "latitude IS NOT NULL AND longitude IS NOT NULL AND time IS NOT NULL"
)

# Responses overlap and may have missing readings, so each column takes its latest non-null value.
READING_CDC_RULES = ChangeRules(
    keys=["latitude", "longitude", "time"],
    sequence_by=["generationtime_ms", "response_id", "position"],
    columns=["timezone", "generationtime_ms", "temperature_2m", "rain"],
    ignore_nulls=True,
)


def _parse_body(body: Column) -> Column:
    """Parse a response body (null unless a JSON object), falling back to per-field parsing on a type mismatch."""

    def parse_fields(document: Column) -> Column:
        numeric_values = [number_at(document, f"$.{name}") for name in _NUMERIC_FIELDS]
        hourly = extract_typed(extract_value(document, "$.hourly"), _HOURLY_SCHEMA)
        return when(
            document.isNotNull(),
            struct(*numeric_values, extract_value(document, "$.timezone"), hourly),
        )

    return coalesce(
        parse_typed(body, _BODY_TYPE),
        let(parse_object(body), parse_fields).cast(_BODY_TYPE),
    )


def with_response_outcome(responses: DataFrame) -> DataFrame:
    """Add an ``outcome`` column classifying each response as ``ok``, ``http_error`` or ``bad_body``."""
    body_outcome = when(parse_object(col("body")).isNull(), "bad_body").otherwise("ok")
    return with_shared_column(
        responses,
        "outcome",
        when(col("status") == HTTP_OK, body_outcome).otherwise("http_error"),
    )


def to_json_lines(classified_df: DataFrame) -> DataFrame:
    """Convert each ``ok`` body to a JSON ``line``, keeping its fields verbatim and appending the id and batch number."""
    unclosed_body = regexp_replace("body", r"[\r\n]|\}\s*+\z", "")
    separator = when(col("body").rlike(r"\A\s*+\{\s*+\}"), "").otherwise(",")
    metadata_suffix = substr(to_json(struct("response_id", "batch_no")), lit(2))
    return classified_df.filter("outcome = 'ok'").select(
        "batch_no", concat(unclosed_body, separator, metadata_suffix).alias("line")
    )


def failed(classified_df: DataFrame) -> DataFrame:
    """Return failed responses with the details needed to retry the requests."""
    return classified_df.filter("outcome != 'ok'").select(
        "response_id", "url", "status", "outcome"
    )


def parse_weather_responses(responses: DataFrame) -> DataFrame:
    """Parse successful responses into typed documents. Non-numeric readings become null and keep their array index."""
    parsed = col("parsed")
    ok_responses = with_shared_column(
        responses.filter(col("status") == HTTP_OK), "parsed", _parse_body(col("body"))
    )
    return ok_responses.filter(parsed.isNotNull()).select(
        "response_id",
        "batch_no",
        *[finite(parsed[name]).alias(name) for name in _NUMERIC_FIELDS],
        string_at(parsed["timezone"]).alias("timezone"),
        "parsed.hourly",
    )


def parse_bronze_documents(bronze: DataFrame) -> DataFrame:
    """Parse bronze rows with ``DOCUMENT_FIELDS`` into the same typed documents as ``parse_weather_responses``."""
    raw_json = col("hourly")
    hourly = coalesce(
        parse_typed(raw_json, _HOURLY_SCHEMA.simpleString()),
        extract_typed(parse_object(raw_json), _HOURLY_SCHEMA),
    )
    return with_shared_column(
        bronze.select(
            "response_id", "batch_no", *_NUMERIC_FIELDS, "timezone", raw_json
        ),
        "hourly",
        hourly,
    )


def explode_hourly_readings(documents: DataFrame) -> DataFrame:
    """Zip and explode the hourly arrays into one row per ``position``, padding short or missing arrays with nulls."""
    series = [coalesce(f"hourly.{name}", array()).alias(name) for name in _SERIES_TYPES]
    readings = documents.select(
        "*", posexplode(arrays_zip(*series)).alias("position", "reading")
    )
    return readings.select("*", "reading.*").drop("hourly", "reading")


def get_timestamped_readings(documents: DataFrame) -> DataFrame:
    """Return hourly readings with ``time`` parsed as a timestamp (null if invalid), without time zone conversion."""
    return explode_hourly_readings(documents).withColumn(
        "time", parse_iso_minute(col("time"))
    )


def get_latest_readings(documents: DataFrame, *columns: str) -> DataFrame:
    """Return the latest non-null value of the given columns for each location and hour."""
    return apply_changes(
        get_timestamped_readings(documents).filter(HAS_LOCATION_AND_TIME),
        READING_CDC_RULES.only(*columns),
    )
