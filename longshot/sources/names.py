"""Spark catalog entries that make the tables queryable in place with SQL.

A partitioned table is registered as an external Parquet table whose partitions point to their
current locations. A table that is overwritten along with its schema is registered as a view, so one
statement updates both data and schema. No data is copied, and dropping an entry deletes no rows.
Treat catalog entries as read-only; write through the jobs.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField

from longshot.sources.versions import BUCKET_COLUMN, TableVersion

_FOLDER = "longshot.folder"
_VERSION = "longshot.version"


def quoted(identifier: str) -> str:
    """Quote and escape an identifier for Spark SQL."""
    return "`" + identifier.replace("`", "``") + "`"


def _sql_string_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class CatalogEntry:
    """The catalog entry for ``table`` in ``database``. A missing database is created at ``home``.

    ``defaults`` maps column names to SQL default expressions; columns not in the table are ignored.
    """

    spark: SparkSession
    database: str
    table: str
    home: str
    defaults: Mapping[str, str] = field(default_factory=dict)

    def __str__(self) -> str:
        return f"{quoted(self.database)}.{quoted(self.table)}"

    def show(
        self, table_path: str, version: TableVersion, hidden_columns: Collection[str]
    ) -> None:
        """Point this entry to ``version`` of the table at ``table_path``.

        Partitioned tables are registered without ``hidden_columns``. If the name belongs to
        another table, leave it unchanged and raise ``ValueError``.
        """
        registered_version = self._shown_version(table_path)
        locations = version.locations(table_path)
        if registered_version == version.number:
            return
        if version.buckets:
            self._create(
                table_path,
                [
                    column
                    for column in version.schema
                    if column.name not in hidden_columns
                ],
            )
            updated_buckets = {
                bucket
                for bucket, number in version.copies.items()
                if number > registered_version
            }
            self._show_partitions(version.number, locations, updated_buckets)
        else:
            self._show_whole(table_path, version.number, locations[0])

    def _shown_version(self, table_path: str) -> int:
        if not self.spark.catalog.tableExists(str(self)):
            database_spec = (
                f"{quoted(self.database)} LOCATION {_sql_string_literal(self.home)}"
            )
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database_spec}")
            return 0
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self}").collect())
        if properties.get(_FOLDER) != table_path:
            raise ValueError(
                f"{self} is taken by a table other than the one in {table_path}"
            )
        return int(properties.get(_VERSION, 0))

    def _show_whole(self, table_path: str, version: int, location: str) -> None:
        query = f"SELECT * FROM parquet.{quoted(location)}"
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self} {_tblproperties_clause(_FOLDER, table_path)} AS {query}"
        )
        self.spark.sql(f"ALTER VIEW {self} AS {query}")
        self.spark.sql(
            f"ALTER VIEW {self} SET {_tblproperties_clause(_VERSION, version)}"
        )

    def _create(self, table_path: str, schema: list[StructField]) -> None:
        columns_ddl = ", ".join(map(self._declared, schema))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self} ({columns_ddl}, {BUCKET_COLUMN} BIGINT) USING parquet"
            f" PARTITIONED BY ({BUCKET_COLUMN}) LOCATION {_sql_string_literal(f'{table_path}/named')}"
            f" {_tblproperties_clause(_FOLDER, table_path)}"
        )

    def _show_partitions(
        self, version: int, locations: Mapping[int, str], updated_buckets: set[int]
    ) -> None:
        """Sync the catalog's partitions with ``locations``, repointing ``updated_buckets``."""

        def partition_spec(bucket: int) -> str:
            return f"PARTITION ({BUCKET_COLUMN} = {bucket})"

        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self}").collect()
        partition_values = (row[0].partition("=")[2] for row in partition_rows)
        registered_buckets = {
            int(value) for value in partition_values if value.lstrip("-").isdigit()
        }
        if new_buckets := locations.keys() - registered_buckets:
            clauses = (
                f"{partition_spec(bucket)} LOCATION {_sql_string_literal(locations[bucket])}"
                for bucket in new_buckets
            )
            self._alter(f"ADD IF NOT EXISTS {' '.join(clauses)}")
        for bucket in updated_buckets & registered_buckets:
            self._alter(
                f"{partition_spec(bucket)} SET LOCATION {_sql_string_literal(locations[bucket])}"
            )
        if stale_buckets := registered_buckets - locations.keys():
            self._alter(
                f"DROP IF EXISTS {', '.join(map(partition_spec, stale_buckets))}"
            )
        self._alter(f"SET {_tblproperties_clause(_VERSION, version)}")

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self} {clause}")

    def _declared(self, column: StructField) -> str:
        default_clause = (
            f" DEFAULT {self.defaults[column.name]}"
            if column.name in self.defaults
            else ""
        )
        return f"{quoted(column.name)} {column.dataType.simpleString()}{default_clause}"


def _tblproperties_clause(key: str, value: object) -> str:
    return f"TBLPROPERTIES ({_sql_string_literal(key)} = {_sql_string_literal(value)})"
