"""Sales coverage during trading hours and peak-hour analysis."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    lit,
    minute,
    month,
    sequence,
    size,
    substring,
    timestamp_add,
    to_date,
    weekday,
    when,
)

from tillhouse.functions.text import translate_code
from tillhouse.functions.times import lookback_start

# Trading hours and the POS upload interval.
OPENING_HOUR = 7
CLOSING_HOUR = 21
SLOT_MINUTES = 10
SLOTS_PER_DAY = (CLOSING_HOUR - OPENING_HOUR) * 60 // SLOT_MINUTES

# Lunch and after-work peak hours, which are extended on weekends, on holidays and in the Southern Hemisphere summer.
BUSY_HOURS = (11, 12, 16, 17)
LONGER_BUSY_HOURS = (10, 11, 12, 13, 14, 16, 17, 18, 19)
SUMMER_MONTHS = (12, 1, 2)

_SATURDAY = 5


def slot_coverage(
    sales: DataFrame, stores: DataFrame, as_of_date: date, lookback_months: int = 3
) -> DataFrame:
    """Count sales and idle slots during trading hours for each store and day in the lookback window.

    Idle slots are never materialized as rows. They are the complement of each day's small array of slots with sales.
    """
    start_date = lookback_start(lit(as_of_date), lookback_months)
    end_date = lit(as_of_date)
    slot = floor(
        ((F.hour("ts") - OPENING_HOUR) * 60 + minute("ts")) / SLOT_MINUTES
    ).cast("int")
    daily_sales = (
        sales.select("store_id", to_date("ts").alias("day"), slot.alias("slot"))
        .filter(
            col("day").between(start_date, end_date)
            & col("slot").between(0, SLOTS_PER_DAY - 1)
        )
        .groupBy("store_id", "day")
        .agg(count("*").alias("sale_count"), collect_set("slot").alias("slots"))
    )
    store_ids = stores.select(col("id").alias("store_id")).distinct()
    store_days = store_ids.withColumn("day", explode(sequence(start_date, end_date)))
    idle_slots = array_except(
        sequence(lit(0), lit(SLOTS_PER_DAY - 1)), coalesce("slots", array())
    )
    first_idle_minute = OPENING_HOUR * 60 + SLOT_MINUTES * array_min(idle_slots)
    return store_days.join(daily_sales, ["store_id", "day"], "left").select(
        "store_id",
        "day",
        coalesce("sale_count", lit(0)).alias("sale_count"),
        size(idle_slots).alias("idle_slots"),
        timestamp_add("minute", first_idle_minute, col("day").cast("timestamp")).alias(
            "first_idle_slot"
        ),
    )


def calendar_country(store_id: Column) -> Column:
    """Return the country of a store's holiday calendar: ``NZ`` if its id starts with ``N``, otherwise ``AU``."""
    return translate_code(substring(store_id, 1, 1), {"N": "NZ"}, default="AU")


def with_holiday_flag(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday``, which is true if the row's ``country`` and ``day`` are in the holiday calendar."""
    holiday_lookup = holidays.select(
        "country", "day", lit(True).alias("is_holiday")
    ).distinct()
    return df.join(holiday_lookup, ["country", "day"], "left").fillna(
        {"is_holiday": False}
    )


def is_busy(day: Column, hour: Column, is_holiday: Column) -> Column:
    """Return whether ``hour`` is a peak hour on the given day."""
    has_extended_peak = (
        is_holiday | (weekday(day) >= _SATURDAY) | month(day).isin(*SUMMER_MONTHS)
    )
    return when(has_extended_peak, hour.isin(*LONGER_BUSY_HOURS)).otherwise(
        hour.isin(*BUSY_HOURS)
    )


def sales_by_busy_time(sales: DataFrame, holidays: DataFrame) -> DataFrame:
    """Count sales by country, hour of day, holiday flag and peak-hour flag."""
    hourly_counts = sales.groupBy(
        calendar_country(col("store_id")).alias("country"),
        to_date("ts").alias("day"),
        F.hour("ts").alias("hour"),
    ).count()
    is_peak_hour = is_busy(col("day"), col("hour"), col("is_holiday"))
    return (
        with_holiday_flag(hourly_counts, holidays)
        .groupBy("country", "hour", "is_holiday", is_peak_hour.alias("is_busy"))
        .agg(F.sum("count").alias("sale_count"))
    )
