"""Global row numbering without a single-partition window over the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillhouse.workspace import materialize


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str = "position"
) -> DataFrame:
    """Add consecutive row numbers, starting at 1 and ordered by ``order_by``.

    Rows are range-partitioned, sorted, numbered within each partition and materialized, then offset by the row count
    of the preceding partitions. The offset table is bounded at one row per shuffle partition. Tied rows share a
    partition, so end ``order_by`` with a tiebreaker column if there may be very many ties.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    numbered = materialize(sorted_df.withColumns(id_columns), "numbered")
    cumulative_count = F.sum("rows").over(Window.orderBy("_range"))
    offsets = (
        numbered.groupBy("_range")
        .agg(count("*").alias("rows"), F.max("_serial").alias("last_serial"))
        .select("_range", (cumulative_count - col("last_serial")).alias("_shift"))
    )
    row_number = col("_serial") + col("_shift")
    return numbered.join(broadcast(offsets), "_range").select(
        row_number.alias(output_column), *df.columns
    )
