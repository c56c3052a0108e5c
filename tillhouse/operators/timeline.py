"""Skew-resistant forward fill and as-of joins over per-key time series.

A window partitioned only by key would send a hot key's entire history to one task, so rows are partitioned by key
and hour. One window runs within each hour, another runs over one summary row per hour, and a join carries values
across hour boundaries. Given few rows per key and timestamp, both are bounded by the time range, not the data volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_trunc,
    last,
    lead,
    max_by,
    struct,
    when,
)

from tillhouse.workspace import materialize

NEXT_TIME = "_next_time"


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    columns: Sequence[str],
    ties: Sequence[str] = (),
) -> DataFrame:
    """Forward-fill nulls in ``columns`` per key, and add ``_next_time``, the timestamp of the key's next row.

    Rows are ordered by ``time_column`` and then the tiebreakers in ``ties``, which together must be unique per key.
    """
    order_by = [time_column, *ties]
    hour_key = ["_key", "_hour"]
    keyed_df = df.withColumns(
        {"_key": struct(*keys), "_hour": date_trunc("hour", time_column)}
    )

    hourly_summaries = keyed_df.groupBy(*hour_key).agg(
        F.min(time_column).alias("_first_time"),
        *[
            max_by(name, when(col(name).isNotNull(), struct(*order_by))).alias(name)
            for name in columns
        ],
    )
    key_window = Window.partitionBy("_key").orderBy("_hour")
    preceding_hours = key_window.rowsBetween(Window.unboundedPreceding, -1)
    boundary_values = hourly_summaries.select(
        *hour_key,
        lead("_first_time").over(key_window).alias("_after_hour"),
        struct(
            *[
                last(name, ignorenulls=True).over(preceding_hours).alias(name)
                for name in columns
            ]
        ).alias("_before"),
    )

    hour_window = Window.partitionBy(*hour_key).orderBy(*order_by)
    frame = hour_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = {
        name: coalesce(last(name, ignorenulls=True).over(frame), col("_before")[name])
        for name in columns
    }
    next_time = coalesce(lead(time_column).over(hour_window), "_after_hour")
    return keyed_df.join(boundary_values, hour_key, "left").select(
        *[filled[name].alias(name) if name in filled else name for name in df.columns],
        next_time.alias(NEXT_TIME),
    )


def as_of_join(
    facts: DataFrame, states: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Join each fact to its key's latest state at or before its timestamp. Unmatched facts get nulls.

    Both sides must have ``keys`` and ``time_column``, with one row per key and timestamp, so aggregate the facts
    first. The inputs are unioned and forward-filled rather than joined, so a fact never matches more than one state.
    The union is materialized because it is read twice.
    """
    value_columns = [
        name for name in states.columns if name not in (*keys, time_column)
    ]
    state_rows = states.dropna(subset=[*keys, time_column]).select(
        *keys, time_column, struct(*value_columns).alias("_state")
    )
    timeline = facts.unionByName(state_rows, allowMissingColumns=True).withColumn(
        "_is_fact", col("_state").isNull()
    )
    filled = forward_fill(
        materialize(timeline, "timeline"),
        keys,
        time_column,
        ["_state"],
        ties=["_is_fact"],
    )
    return filled.filter("_is_fact").select(*facts.columns, "_state.*")
