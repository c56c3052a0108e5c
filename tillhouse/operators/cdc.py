"""Apply a change data capture (CDC) feed to get the current row per key (SCD type 1) or its history (SCD type 2).

Each event is converted to a *state*, and the states of a key are merged using max aggregates. The merge therefore
supports partial aggregation before the shuffle, is idempotent and order-independent, and lets a stream keep a single
row per key without dropping late events.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tillhouse.operators.timeline import NEXT_TIME, forward_fill

_SEQUENCE = "_sequence"
_DELETED_AT = "_deleted_at"


@dataclass(frozen=True)
class ChangeRules:
    """Rules for applying CDC events to a keyed table.

    Events are ordered by ``sequence_by``, nulls first. On a tie, deletes take precedence, then the greater value.
    With ``ignore_nulls``, a null preserves the column's previous value. An event that matches the SQL condition
    ``delete_when`` deletes its key and clears its values. A persisted table is clustered by the ``cluster_by``
    columns, which must be functionally dependent on the keys.
    """

    keys: Sequence[str]
    sequence_by: Sequence[str]
    columns: Sequence[str]
    ignore_nulls: bool = False
    delete_when: str | None = None
    cluster_by: Sequence[str] = ()

    def only(self, *columns: str) -> "ChangeRules":
        """Return a copy restricted to ``columns``, so that other columns are neither read nor shuffled."""
        return replace(self, columns=columns)

    @property
    def is_live(self) -> str:
        """SQL predicate that is true if a state's latest event is not a delete."""
        return f"NOT ({_SEQUENCE} <=> {_DELETED_AT})" if self.delete_when else "true"

    def states(self, events: DataFrame) -> DataFrame:
        """Convert each event to a state row holding its values and the sequence at which they were set or deleted."""
        sequence = struct(*self.sequence_by)
        metadata_cols = {_SEQUENCE: sequence}
        if self.delete_when:
            metadata_cols[_DELETED_AT] = when(F.expr(self.delete_when), sequence)
        if self.ignore_nulls:
            metadata_cols |= {
                _set_at(name): when(col(name).isNotNull(), sequence)
                for name in self.columns
            }
        return events.select(
            *self.keys,
            *self.columns,
            *[expr.alias(name) for name, expr in metadata_cols.items()],
        )

    def folds(self) -> dict[str, Column]:
        """Return the aggregate expressions that merge a key's states into one."""
        aggregates = {_DELETED_AT: F.max(_DELETED_AT)} if self.delete_when else {}
        if not self.ignore_nulls:
            latest = F.max(struct(_SEQUENCE, *self.columns))
            return aggregates | {
                name: latest[name] for name in (_SEQUENCE, *self.columns)
            }
        aggregates[_SEQUENCE] = F.max(_SEQUENCE)
        for name in self.columns:
            latest = F.max(when(col(name).isNotNull(), struct(_set_at(name), name)))
            if self.delete_when:
                deleted_at = aggregates[_DELETED_AT]
                latest = when(
                    deleted_at.isNull() | (latest[_set_at(name)] > deleted_at), latest
                )
            aggregates |= {name: latest[name], _set_at(name): latest[_set_at(name)]}
        return aggregates


def _set_at(name: str) -> str:
    return f"_{name}_set_at"


def _aggregate_key_states(events: DataFrame, rules: ChangeRules) -> DataFrame:
    return (
        rules.states(events)
        .groupBy(*rules.keys)
        .agg(*[expr.alias(name) for name, expr in rules.folds().items()])
    )


def apply_changes(events: DataFrame, rules: ChangeRules) -> DataFrame:
    """Return the current row for each key, excluding keys whose latest event is a delete."""
    return (
        _aggregate_key_states(events, rules)
        .filter(rules.is_live)
        .select(*rules.keys, *rules.columns)
    )


def compute_net_changes(events: DataFrame, rules: ChangeRules) -> DataFrame:
    """Compute the net change per key and timestamp, using the first ``sequence_by`` column as the timestamp.

    ``is_live`` indicates whether the key exists after the change. Each value column is a struct holding the new
    ``value`` (null after a delete), or is itself null if the column is not set at that timestamp.
    """
    time_col = rules.sequence_by[0]
    is_reset = col(_DELETED_AT).isNotNull() if rules.delete_when else lit(False)

    def wrap_value(name: str) -> Column:
        is_set = col(name).isNotNull() | is_reset | lit(not rules.ignore_nulls)
        return when(is_set, struct(col(name).alias("value"))).alias(name)

    states = _aggregate_key_states(events, replace(rules, keys=(*rules.keys, time_col)))
    return states.select(
        *rules.keys,
        time_col,
        F.expr(rules.is_live).alias("is_live"),
        *map(wrap_value, rules.columns),
    )


def change_history(
    events: DataFrame, rules: ChangeRules, prior_versions: DataFrame | None = None
) -> DataFrame:
    """Build SCD type 2 history, with one version per key and event time after which the key exists.

    A version is valid from ``start_date`` until the key's next event time, ``end_date``, so intervals never overlap or
    have zero length. ``current_record`` is ``Y`` when ``end_date`` is null. ``prior_versions`` holds, for some keys,
    the history row in effect just before their first event in ``events``; it represents all their earlier events.
    """
    time_col = rules.sequence_by[0]
    changes = compute_net_changes(events, rules)
    if prior_versions is not None:
        values = [struct(col(name).alias("value")) for name in rules.columns]
        changes = changes.union(
            prior_versions.select(*rules.keys, "start_date", lit(True), *values)
        )
    # is_live has no nulls to fill, but including it lets both consumers of changes read the same columns in one scan.
    filled = forward_fill(changes, rules.keys, time_col, [*rules.columns, "is_live"])
    return filled.filter("is_live").select(
        *rules.keys,
        *[col(name)["value"].alias(name) for name in rules.columns],
        col(time_col).alias("start_date"),
        col(NEXT_TIME).alias("end_date"),
        when(col(NEXT_TIME).isNull(), "Y").otherwise("N").alias("current_record"),
    )
