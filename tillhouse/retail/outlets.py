"""Build and maintain the franchise outlets table from CSV exports."""

from pyspark.sql import DataFrame

from tillhouse.operators.cdc import ChangeRules, apply_changes
from tillhouse.retail.stores import COUNTRY_CODE, count_per_country
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import Database
from tillhouse.sources.csv_lines import parse_csv
from tillhouse.sources.versioned import VersionedTable
from tillhouse.workspace import cached, make_unique_name

OUTLET_CDC_RULES = ChangeRules(
    keys=["id"],
    sequence_by=["batch_no", "file_name", "line_no"],
    columns=["name", "email", "city", "hq_address", "phone_number"],
)


def parse_outlet_exports(lines: DataFrame) -> DataFrame:
    """Parse the CSV exports into records with their sequencing columns, dropping malformed rows and null ids."""
    records = parse_csv(
        lines, expected=[*OUTLET_CDC_RULES.keys, *OUTLET_CDC_RULES.columns]
    )
    return records.select(*OUTLET_CDC_RULES.sequence_by, "record.*").filter(
        "id IS NOT NULL"
    )


def rebuild_outlets(database: Database, lines: DataFrame) -> VersionedTable:
    """Rebuild the ``outlets`` table: load the first export, upsert the later exports, and clean the result.

    Each step commits a version of the returned table. Also writes ``outlets_per_country`` and ``outlet_cleanup``, the
    change feed of the address cleanup. Parsed records are registered as the temp view ``<database>_outlet_export``.
    """
    spark = database.spark
    parse_outlet_exports(lines).createOrReplaceTempView(
        f"{database.name}_outlet_export"
    )

    with cached(spark.sql(f"SELECT * FROM {database.name}_outlet_export")) as exports:
        first_export = apply_changes(exports.filter("batch_no = 0"), OUTLET_CDC_RULES)
        table = VersionedTable(
            spark, database.path(make_unique_name("outlets")), first_export.schema
        )
        table.insert(first_export)
        table.add_columns("store_country string")
        table.merge(
            apply_changes(exports.filter("batch_no != 0"), OUTLET_CDC_RULES), ["id"]
        )
    table.update({"store_country": COUNTRY_CODE})
    table.rename_column("id", "store_id")
    table.require_not_null("store_id")
    cleanup_commit = table.update(
        {"hq_address": "'unknown'"}, where="hq_address IS NULL"
    )
    table.delete("email IS NULL")

    run_concurrently(
        spark,
        [
            lambda: table.shallow_clone(database, "outlets"),
            lambda: database.save(
                "outlets_per_country", count_per_country(table.read(), "store_country")
            ),
            lambda: database.save(
                "outlet_cleanup", table.read_changes(cleanup_commit.version)
            ),
        ],
    )
    return table
