"""Build row-level change feeds for inserts, updates, deletes and merges.

An insert or delete produces one change row, and an update produces two: its preimage and postimage. Unchanged rows
produce none, using null-safe equality. Columns named in ``carry`` are excluded from the row image and passed through
from the old row to its change rows, which lets a persisted table distinguish duplicate rows.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    first,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.operators.columns import column
from tillhouse.operators.distribution import KEY_HASH, as_lookup

CHANGE_TYPE = "_change_type"
INSERT = "insert"
DELETE = "delete"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"

Expression = Column | str


def _as_column(expression: Expression) -> Column:
    return expr(expression) if isinstance(expression, str) else expression


def _build_row_image(
    df: DataFrame,
    carry: Sequence[str] = (),
    assignments: Mapping[str, Expression] | None = None,
) -> Column:
    """Return the row as a struct. Each assignment is evaluated against the old values and cast to its column's type."""
    assignments = assignments or {}
    unknown_cols = set(assignments) - set(df.columns)
    if unknown_cols:
        raise ValueError(f"The table has no column {', '.join(sorted(unknown_cols))}")
    return struct(
        *[
            (
                _as_column(assignments[field.name])
                .cast(field.dataType)
                .alias(field.name)
                if field.name in assignments
                else column(field.name)
            )
            for field in df.schema
            if field.name not in carry
        ]
    )


def build_change_rows(pairs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Build change rows from pairs of ``old`` and ``new`` structs, either of which may be null."""
    old = col("old")
    new = col("new")
    before = struct(
        old.alias("image"),
        when(new.isNull(), DELETE).otherwise(PREIMAGE).alias(CHANGE_TYPE),
    )
    after = struct(
        new.alias("image"),
        when(old.isNull(), INSERT).otherwise(POSTIMAGE).alias(CHANGE_TYPE),
    )
    images = pairs.select(
        *carry, inline(when(~old.eqNullSafe(new), array(before, after)))
    )
    return images.filter(col("image").isNotNull()).select(
        "image.*", CHANGE_TYPE, *carry
    )


def build_update_changes(
    target: DataFrame,
    assignments: Mapping[str, Expression],
    where: Expression = "true",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build the changes that apply ``assignments`` to rows matching ``where``."""
    old = _build_row_image(target, carry)
    new = _build_row_image(target, carry, assignments)
    return build_change_rows(
        target.filter(where).select(*carry, old.alias("old"), new.alias("new")), carry
    )


def build_delete_changes(target: DataFrame, where: Expression = "true") -> DataFrame:
    """Build the changes that delete rows matching ``where``. Rows for which it is null are not deleted."""
    return target.filter(where).withColumn(CHANGE_TYPE, lit(DELETE))


def build_insert_changes(df: DataFrame) -> DataFrame:
    """Build the changes that insert every row, including duplicates."""
    return df.withColumn(CHANGE_TYPE, lit(INSERT))


def build_merge_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    on_update: Mapping[str, Expression] | None = None,
    delete_when: Expression = "false",
    carry: Sequence[str] = (),
    split_hot_keys: bool = False,
) -> DataFrame:
    """Build the changes for an upsert: replace all target rows that match a source key, and insert unmatched rows.

    The source must have the target's columns and unique keys; null keys never match. ``on_update`` overrides
    columns of matched source rows. A source row that satisfies ``delete_when`` deletes its matches instead.

    A single outer join finds matched and unmatched rows, but Spark cannot split skewed target keys in that join.
    ``split_hot_keys`` uses an inner join and an anti join so that it can, at the cost of rescanning the target's keys.
    """
    key_names = [f"_key_{position}" for position in range(len(keys))]
    key_columns = [column(key).alias(name) for key, name in zip(keys, key_names)]
    is_upsert = ~coalesce(_as_column(delete_when), lit(False))
    incoming = source.select(
        *key_columns,
        when(is_upsert, _build_row_image(source)).alias("new"),
        *[
            _build_row_image(source, assignments=on_update)[name].alias(f"_set_{name}")
            for name in on_update or {}
        ],
    )
    existing = target.select(
        *key_columns, *carry, _build_row_image(target, carry).alias("old")
    )
    pairs = incoming.join(existing, key_names, "inner" if split_hot_keys else "left")
    if split_hot_keys:
        unmatched = incoming.join(
            as_lookup(existing.select(key_names).distinct()), key_names, "left_anti"
        )
        pairs = pairs.unionByName(unmatched, allowMissingColumns=True)
    for name in on_update or {}:
        updated = col("new").withField(name, column(f"_set_{name}"))
        pairs = pairs.withColumn(
            "new", when(col("old").isNull(), col("new")).otherwise(updated)
        )
    return build_change_rows(pairs, carry)


def fold_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    carry: Sequence[str] = (),
    partitioner: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build the changes that aggregate any number of source rows into a target with one row per key.

    ``aggregates`` maps each non-key column to an aggregate over the key's target row and source rows. This runs as one
    aggregation with a map-side combine, so skewed source keys need no special handling.

    ``partitioner`` replaces that aggregation's shuffle and has no map-side combine: it adds a ``KEY_HASH`` derived from
    the keys and partitions the rows by it. The output keeps that partitioning.
    """
    combined = target.withColumn("_stored", lit(True)).unionByName(
        source, allowMissingColumns=True
    )
    image_cols = [name for name in target.columns if name not in carry]
    grouped = (
        partitioner(combined).groupBy(KEY_HASH, *keys)
        if partitioner
        else combined.groupBy(*keys)
    )
    pairs = grouped.agg(
        first(
            when(col("_stored"), _build_row_image(target, carry)), ignorenulls=True
        ).alias("old"),
        struct(
            *[
                column(name) if name in keys else aggregates[name].alias(name)
                for name in image_cols
            ]
        ).alias("new"),
        *[F.max(name).alias(name) for name in carry],
    )
    return build_change_rows(pairs, carry)


def diff_snapshots(
    old: DataFrame, new: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Return the changes from ``old`` to ``new``. Keys must be unique in each snapshot; null keys match each other."""
    before = old.select(*keys, *carry, _build_row_image(old, carry).alias("old"))
    after = new.select(*keys, _build_row_image(old, carry).alias("new"))
    aggs = [
        first(name, ignorenulls=True).alias(name) for name in (*carry, "old", "new")
    ]
    return build_change_rows(
        before.unionByName(after, allowMissingColumns=True).groupBy(*keys).agg(*aggs),
        carry,
    )
