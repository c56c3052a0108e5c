"""Manage tables and views in the Spark catalog."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, current_catalog, inline, lit, struct
from pyspark.sql.types import StructType

from tillhouse.functions.sql_text import identifier, format_identifiers, string_literal
from tillhouse.operators.columns import conform_to_schema, find_missing_fields
from tillhouse.operators.distribution import estimate_size_bytes
from tillhouse.sources.storage import Folder
from tillhouse.workspace import get_checkpoint_dir, make_unique_name

BUCKET_BYTES = 256 << 20
MAX_BUCKETS = 100_000
# View property that records the location of the underlying data files.
DATA_LOCATION = "data_location"


def _format_columns_ddl(schema: StructType | str) -> str:
    return schema if isinstance(schema, str) else schema.toNullable().toDDL()


def _format_table_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{string_literal(name)} = {string_literal(value)}"
        for name, value in properties.items()
    )


@dataclass(frozen=True)
class Database:
    """A database of external Parquet tables: dropping a table or the database never deletes their files."""

    spark: SparkSession
    name: str
    folder: str

    @classmethod
    def open(
        cls, spark: SparkSession, name: str, root: str, reset: bool = False
    ) -> "Database":
        """Open the database, creating it in a new subdirectory of ``root`` if it does not exist.

        ``reset`` drops it first, or raises ``ValueError`` if that could delete data, as with managed tables.
        """
        quoted_name = identifier(name)
        if reset and spark.catalog.databaseExists(quoted_name):
            managed_tables = [
                table.name
                for table in spark.catalog.listTables(quoted_name)
                if table.tableType == "MANAGED"
            ]
            if managed_tables or not spark.catalog.getDatabase(
                quoted_name
            ).locationUri.endswith("/_catalog"):
                raise ValueError(
                    f"Dropping {name} could delete files that were not written through this class"
                )
            spark.sql(f"DROP DATABASE {quoted_name} CASCADE")
        location = string_literal(
            f"{Folder(spark, root).path}/{make_unique_name(name)}/_catalog"
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted_name} LOCATION {location}")
        return cls(
            spark,
            name,
            unquote(spark.catalog.getDatabase(quoted_name).locationUri).removesuffix(
                "/_catalog"
            ),
        )

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Database":
        """Create a uniquely named database in the shared checkpoint directory."""
        return cls.open(spark, make_unique_name(label), get_checkpoint_dir(spark))

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified name of a table, view or function."""
        return f"{identifier(self.name)}.{identifier(table)}"

    def path(self, name: str) -> str:
        """Return the path for a table or other files under the database directory."""
        return f"{self.folder}/{name}"

    def location(self, table: str) -> str | None:
        """Return the data location recorded in the catalog for a table or view."""
        metadata_rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(table)}"
        ).collect()
        details = {row.col_name: row.data_type for row in metadata_rows}
        return (
            self.properties(table).get(DATA_LOCATION)
            if details["Type"] == "VIEW"
            else details["Location"]
        )

    def has(self, table: str) -> bool:
        """Return whether the table or view exists."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def tables(self) -> list[str]:
        """Return the sorted names of all non-temporary tables and views."""
        table_rows = self.spark.sql(f"SHOW TABLES IN {identifier(self.name)}").collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def read(self, table: str) -> DataFrame:
        """Return a table or view as a DataFrame."""
        return self.spark.table(self.qualified(table))

    def declare(
        self,
        table: str,
        schema: StructType | str,
        path: str | None = None,
        partition_by: Sequence[str] = (),
        bucket_by: str | None = None,
        num_buckets: int = 0,
    ) -> None:
        """Create an external table if it does not exist, then refresh its metadata to pick up existing files.

        If the table is registered at a location other than ``path``, it is recreated. The old files are preserved.
        """
        name = self.qualified(table)
        location_changed = (
            path
            and self.has(table)
            and self.location(table) != Folder(self.spark, path).path
        )
        if location_changed:
            self.forget(table)
        if partition_by:
            layout = f"PARTITIONED BY ({format_identifiers(partition_by)})"
        else:
            layout = "OPTIONS (recursiveFileLookup true)"
        if num_buckets:
            layout += (
                f" CLUSTERED BY ({identifier(bucket_by)}) INTO {num_buckets} BUCKETS"
            )
        self.spark.sql(
            f"CREATE TABLE {'' if location_changed else 'IF NOT EXISTS'} {name} ({_format_columns_ddl(schema)}) "
            f"USING parquet {layout} LOCATION {string_literal(path or self.path(table))}"
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(name)
        else:
            self.spark.catalog.refreshTable(name)

    def forget(self, table: str) -> None:
        """Drop an external table from the catalog without deleting its files."""
        if (
            self.has(table)
            and self.spark.catalog.getTable(self.qualified(table)).tableType
            == "EXTERNAL"
        ):
            self.spark.sql(f"DROP TABLE {self.qualified(table)}")

    def save(
        self,
        table: str,
        df: DataFrame,
        path: str | None = None,
        bucket_by: str | None = None,
        **properties: str,
    ) -> DataFrame:
        """Create or replace a table and return it as a DataFrame. The ``comment`` property sets its description.

        Data is written to a staging table in a new numbered subdirectory, and the table is renamed only on success.
        A failed write therefore leaves the old table intact, and ``df`` may be derived from it. A table too large to
        broadcast is bucketed and sorted by ``bucket_by``, so joins on that column do not shuffle it.
        """
        num_buckets = (
            min(MAX_BUCKETS, estimate_size_bytes(df) // BUCKET_BYTES)
            if bucket_by
            else 0
        )
        if num_buckets > 1:
            writer = (
                df.repartition(num_buckets, bucket_by)
                .write.bucketBy(num_buckets, bucket_by)
                .sortBy(bucket_by)
            )
        else:
            writer = df.write
        folder = Folder(self.spark, path or self.path(table))
        staging_table = make_unique_name(table)
        writer.saveAsTable(
            self.qualified(staging_table),
            "parquet",
            path=f"{folder.path}/{folder.last_number() + 1}",
        )
        self.annotate(staging_table, **properties)
        self.forget(table)
        self.spark.sql(
            f"ALTER TABLE {self.qualified(staging_table)} RENAME TO {self.qualified(table)}"
        )
        return self.read(table)

    def save_if_absent(self, table: str, df: DataFrame, **properties: str) -> DataFrame:
        """Return the table as a DataFrame, first creating it from ``df`` if it does not exist."""
        return (
            self.read(table) if self.has(table) else self.save(table, df, **properties)
        )

    def widen(self, table: str, source_schema: StructType) -> StructType:
        """Create the table if needed, add any columns it lacks from ``source_schema``, and return the evolved schema."""
        if not self.has(table):
            self.declare(table, source_schema)
        if new_fields := find_missing_fields(self.read(table).schema, source_schema):
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} ADD COLUMNS ({_format_columns_ddl(StructType(new_fields))})"
            )
        return self.read(table).schema

    def insert(self, table: str, df: DataFrame, overwrite: bool = False) -> None:
        """Insert rows by column name, creating the table or evolving its schema as needed.

        New columns are null for existing rows. ``overwrite`` replaces the data but keeps the table definition.
        """
        conform_to_schema(df, self.widen(table, df.schema)).write.insertInto(
            self.qualified(table), overwrite
        )

    def create_view(
        self, view: str, query: str, replace: bool = False, **properties: str
    ) -> None:
        """Create a view. An existing view is left unchanged unless ``replace`` is set."""
        create_clause = (
            "CREATE OR REPLACE VIEW" if replace else "CREATE VIEW IF NOT EXISTS"
        )
        comment_clause = (
            f"COMMENT {string_literal(properties.pop('comment'))}"
            if "comment" in properties
            else ""
        )
        properties_clause = (
            f"TBLPROPERTIES ({_format_table_properties(properties)})"
            if properties
            else ""
        )
        self.spark.sql(
            f"{create_clause} {self.qualified(view)} {comment_clause} {properties_clause} AS {query}"
        )

    def annotate(
        self,
        table: str,
        column_comments: Mapping[str, str] | None = None,
        **properties: str,
    ) -> None:
        """Set column comments and table properties. This is a metadata-only operation."""
        name = self.qualified(table)
        if properties:
            self.spark.sql(
                f"ALTER TABLE {name} SET TBLPROPERTIES ({_format_table_properties(properties)})"
            )
        for column, comment in (column_comments or {}).items():
            self.spark.sql(
                f"ALTER TABLE {name} ALTER COLUMN {identifier(column)} COMMENT {string_literal(comment)}"
            )

    def properties(self, table: str) -> dict[str, str]:
        """Return the properties of a table or view."""
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()
        )

    def describe(self, table: str) -> DataFrame:
        """Return one metadata row per column, with the table's comment, quality tier, row count, catalog and location."""
        if table.lower() not in self.tables():
            raise LookupError(
                f"{self.name} has no table {table}, only {', '.join(self.tables())}"
            )
        df = self.read(table)
        columns = [
            struct(
                lit(field.name).alias("column_name"),
                lit(position).alias("position"),
                lit(field.dataType.simpleString()).alias("data_type"),
                lit(field.metadata.get("comment"))
                .cast("string")
                .alias("column_comment"),
            )
            for position, field in enumerate(df.schema)
        ]
        comment = self.spark.catalog.getTable(self.qualified(table)).description
        return df.agg(count("*").alias("row_count")).select(
            inline(array(*columns)),
            lit(comment).cast("string").alias("table_comment"),
            lit(self.properties(table).get("quality")).cast("string").alias("quality"),
            "row_count",
            current_catalog().alias("catalog_name"),
            lit(self.location(table)).cast("string").alias("location"),
        )
