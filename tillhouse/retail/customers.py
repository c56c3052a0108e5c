"""Maintain the customer table from numbered exports, the first of which is a full snapshot."""

import re
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.operators.cdc import ChangeRules, apply_changes
from tillhouse.sources.history import CommitOptions, Version
from tillhouse.sources.landing import iter_deliveries
from tillhouse.sources.versioned import VersionedTable

CUSTOMER_SCHEMA = (
    "id bigint, creation_date string, customer_firstname string, customer_lastname string, country string, "
    "customer_email string, address string, gender double, age_group double"
)
PROFILE_CDC_RULES = ChangeRules(
    keys=["id"],
    sequence_by=["export_no"],
    columns=[
        "creation_date",
        "customer_firstname",
        "customer_lastname",
        "country",
        "customer_email",
        "address",
        "gender",
        "age_group",
    ],
)

# Deleted customers still appear in the exports, with a null country.
IS_DELETED = "country IS NULL"

CommitTime = Callable[[int], datetime | None]


def email_slug(address: str | None) -> str | None:
    """Return the part before the last ``@``, replacing each run of non-word characters with an underscore."""
    return address and re.sub(r"\W+", "_", address.rpartition("@")[0] or address)


def get_latest_profiles(exports: DataFrame) -> DataFrame:
    """Return the latest record for each customer across the given exports."""
    return apply_changes(exports, PROFILE_CDC_RULES)


def get_customer_table(exports: DataFrame, path: str) -> VersionedTable:
    """Return the versioned customer table at ``path``, with its schema derived from ``exports``."""
    return VersionedTable(
        exports.sparkSession, path, get_latest_profiles(exports).schema
    )


def merge_all_exports(
    exports: DataFrame,
    table: VersionedTable,
    commit_time: CommitTime = lambda export_no: None,
    renamed_from: Mapping[int, Mapping[str, str]] | None = None,
) -> Iterator[Version]:
    """Merge each pending export's upserts and deletes, using its export number as the table version.

    Yields after each commit. ``renamed_from`` maps a version to the column renames that apply from that version on.
    """
    latest_version = table.record().version
    pending = (
        exports
        if latest_version is None
        else exports.filter(exports["export_no"] > latest_version)
    )
    for export_no, batch_df in iter_deliveries(pending, "export_no"):
        active_renames = [
            renames
            for version, renames in (renamed_from or {}).items()
            if version <= export_no
        ]
        column_mapping = {
            old: new for renames in active_renames for old, new in renames.items()
        }
        yield table.merge(
            get_latest_profiles(batch_df).withColumnsRenamed(column_mapping),
            keys=[column_mapping.get("id", "id")],
            delete_when=IS_DELETED,
            renames={
                old: new
                for old, new in column_mapping.items()
                if old in table.record().names
            },
            stamp=CommitOptions(export_no, commit_time(export_no)),
        )


def store_exports(
    exports: DataFrame,
    path: str,
    commit_time: CommitTime = lambda export_no: None,
    renamed_from: Mapping[int, Mapping[str, str]] | None = None,
) -> VersionedTable:
    """Merge all pending exports into the table at ``path``, and return the table."""
    table = get_customer_table(exports, path)
    list(merge_all_exports(exports, table, commit_time, renamed_from))
    return table
