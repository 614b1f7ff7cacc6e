"""A JDBC serving store backed by PostgreSQL or Derby.

Spark's JDBC writer cannot upsert and commits each task separately. Executors therefore load a
uniquely named staging table in parallel, and a single transaction applies it to the target table.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from longshot.retries import retry_with_backoff
from longshot.sources.serving import IS_ORPHAN
from longshot.sources.tables import Table

_SQL_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "float": "REAL",
    "double": "DOUBLE PRECISION",
    "timestamp_ntz": "TIMESTAMP",
}
_TEXT_TYPES = {"postgresql": "TEXT", "derby": "VARCHAR(32672)"}
# A driver supplied through --jars is only found if it is explicitly named and registered.
_JDBC_CLASSES = {
    "postgresql": "org.postgresql.Driver",
    "derby": "org.apache.derby.iapi.jdbc.AutoloadedDriver",
}
# SQLSTATE codes for concurrent write conflicts, such as duplicate keys or tables and deadlocks.
_CONFLICT_SQL_STATES = {"23505", "40001", "40P01", "40XL1", "42P07", "X0Y32"}
_MAX_ATTEMPTS = 5
# Map a string to an integer for partitioned reads. Derby has no hash function.
_PARTITION_EXPRESSIONS = {
    "postgresql": "(hashtext({}) & 2147483647)",
    "derby": "LENGTH({})",
}


class _TransactionConflictError(Exception):
    """A transaction failed only because it conflicted with a concurrent transaction."""


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _quote_identifiers(names: Sequence[str]) -> str:
    return ", ".join(map(_quote_identifier, names))


@dataclass(frozen=True)
class JdbcStore:
    """A serving store for the database at ``url``. Its JDBC driver must be on Spark's classpath.

    ``properties`` are connection properties such as ``user`` and ``password``. At most
    ``connections`` tasks read or write concurrently. If ``run`` is set, staging table names are
    derived from it so that a retry can drop the tables left behind by a killed attempt.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    run: str | None = None

    def __post_init__(self):
        if not self.url.startswith(
            tuple(f"jdbc:{dialect}:" for dialect in _TEXT_TYPES)
        ):
            raise ValueError(f"the JDBC URL must name one of: {', '.join(_TEXT_TYPES)}")

    def has(self, name: str) -> bool:
        """Return whether a table has been published."""
        with self._transaction() as connection:
            return _table_exists(connection, name)

    def for_run(self, run_id: str) -> "JdbcStore":
        """Return a copy scoped to ``run_id``, which must be stable across retries."""
        return replace(self, run=run_id)

    def retaining(self, retention: timedelta) -> "JdbcStore":
        """Return this store unchanged; the database retains old rows while readers need them."""
        return self

    def tables(self) -> list[Table]:
        """Return an empty list, since JDBC tables do not keep superseded versions."""
        return []

    def read(self, name: str, partition_columns: Sequence[str] = ()) -> DataFrame:
        """Read a published table, in parallel if string ``partition_columns`` are given."""
        options = {**self._options, "preferTimestampNTZ": "true", "fetchsize": "10000"}
        partition_expr = _PARTITION_EXPRESSIONS[self._database].format(
            " || ".join(map(_quote_identifier, partition_columns))
        )
        partition_filters = [
            f"MOD({partition_expr}, {self.connections}) = {n}"
            for n in range(self.connections)
        ]
        predicates = partition_filters if partition_columns else None
        reader = self.spark.read
        return reader.jdbc(
            self.url, _quote_identifier(name), predicates=predicates, properties=options
        )

    def merge(self, name: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` in one transaction, preserving ``inserted_at`` for existing keys."""

        def apply_changes(connection, staging_table: str) -> None:
            if not _table_exists(connection, name):
                _execute(connection, self._create_statement(name, df.schema, keys))
            _execute(
                connection, self.upsert_statement(name, staging_table, df.schema, keys)
            )

        self._stage_and_apply(name, df, apply_changes)

    def repair(self, name: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Delete the rows flagged as orphans in ``df`` and upsert the rest, in one transaction."""
        schema = df.drop(IS_ORPHAN).schema
        target_table = _quote_identifier(name)
        staged_exprs = self._staged_values(schema)
        join_condition = " AND ".join(
            f"{target_table}.{_quote_identifier(key)} = {staged_exprs[key]}"
            for key in keys
        )

        def apply_changes(connection, staging_table: str) -> None:
            if not _table_exists(connection, name):
                _execute(connection, self._create_statement(name, schema, keys))
            orphans_clause = f"FROM {_quote_identifier(staging_table)} staged WHERE staged.{_quote_identifier(IS_ORPHAN)}"
            for statement in (
                f"DELETE FROM {target_table} WHERE EXISTS (SELECT 1 {orphans_clause} AND {join_condition})",
                f"DELETE {orphans_clause}",
                self.upsert_statement(name, staging_table, schema, keys),
            ):
                _execute(connection, statement)

        self._stage_and_apply(name, df, apply_changes)

    def upsert_statement(
        self, name: str, staging_table: str, schema: StructType, keys: Sequence[str]
    ) -> str:
        """Build the SQL statement that upserts a staging table into the target table.

        PostgreSQL uses ``ON CONFLICT``, which unlike ``MERGE`` handles concurrent inserts of the
        same key, and writes rows in key order to avoid deadlocks.
        """
        staged_exprs = self._staged_values(schema)
        columns = _quote_identifiers(schema.names)
        values = ", ".join(staged_exprs.values())
        update_columns = [
            column for column in staged_exprs if column not in (*keys, "inserted_at")
        ]
        if self._database == "postgresql":
            set_clause = ", ".join(
                f"{column} = EXCLUDED.{column}"
                for column in map(_quote_identifier, update_columns)
            )
            return (
                f"INSERT INTO {_quote_identifier(name)} ({columns})"
                f" SELECT {values} FROM {_quote_identifier(staging_table)} staged"
                f" ORDER BY {', '.join(staged_exprs[key] for key in keys)}"
                f" ON CONFLICT ({_quote_identifiers(keys)}) DO UPDATE SET {set_clause}"
            )
        join_condition = " AND ".join(
            f"served.{_quote_identifier(key)} = {staged_exprs[key]}" for key in keys
        )
        set_clause = ", ".join(
            f"{_quote_identifier(column)} = {staged_exprs[column]}"
            for column in update_columns
        )
        return (
            f"MERGE INTO {_quote_identifier(name)} served USING {_quote_identifier(staging_table)} staged ON {join_condition}"
            f" WHEN MATCHED THEN UPDATE SET {set_clause}"
            f" WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({values})"
        )

    def replace(self, name: str, df: DataFrame) -> None:
        """Drop, recreate and load a table in one transaction, so readers never find it missing."""
        values = ", ".join(self._staged_values(df.schema).values())

        def apply_changes(connection, staging_table: str) -> None:
            _drop_if_exists(connection, name)
            _execute(connection, self._create_statement(name, df.schema))
            _execute(
                connection,
                f"INSERT INTO {_quote_identifier(name)} SELECT {values} FROM {_quote_identifier(staging_table)} staged",
            )

        self._stage_and_apply(name, df, apply_changes)

    def _stage_and_apply(
        self, target_table: str, df: DataFrame, apply_changes: Callable
    ) -> None:
        """Load a staging table and run ``apply_changes`` in a transaction, retrying on conflict."""
        sql_exception_class = self.spark._jvm.java.lang.Class.forName(
            "java.sql.SQLException"
        )

        def run_transaction() -> None:
            try:
                with self._transaction() as connection:
                    apply_changes(connection, staging_table)
            except Py4JJavaError as error:
                cause = error.java_exception
                if (
                    sql_exception_class.isInstance(cause)
                    and cause.getSQLState() in _CONFLICT_SQL_STATES
                ):
                    raise _TransactionConflictError from error
                raise

        with self._staging_table(target_table, df) as staging_table:
            try:
                retry_with_backoff(
                    run_transaction, _MAX_ATTEMPTS, _TransactionConflictError
                )
            except _TransactionConflictError as conflict:
                raise conflict.__cause__ from None

    @property
    def _database(self) -> str:
        return self.url.split(":")[1]

    @property
    def _options(self) -> dict[str, str]:
        return {"driver": _JDBC_CLASSES[self._database], **self.properties}

    def _sql_types(self, schema: StructType) -> dict[str, str]:
        type_mapping = {**_SQL_TYPES, "string": _TEXT_TYPES[self._database]}
        return {
            column.name: type_mapping[column.dataType.simpleString()]
            for column in schema
        }

    def _staged_values(self, schema: StructType) -> dict[str, str]:
        """Build casts to the target column types, as Spark may stage other types such as CLOB."""
        return {
            column: f"CAST(staged.{_quote_identifier(column)} AS {sql_type})"
            for column, sql_type in self._sql_types(schema).items()
        }

    def _create_statement(
        self, name: str, schema: StructType, keys: Sequence[str] = ()
    ) -> str:
        definitions = [
            f"{_quote_identifier(column)} {sql_type}"
            for column, sql_type in self._sql_types(schema).items()
        ]
        if keys:
            definitions.append(f"PRIMARY KEY ({_quote_identifiers(keys)})")
        return f"CREATE TABLE {_quote_identifier(name)} ({', '.join(definitions)})"

    @contextmanager
    def _staging_table(self, target_table: str, df: DataFrame) -> Iterator[str]:
        attempt_id = uuid.uuid4().hex
        run_hash = hashlib.sha256(
            f"{self.run or attempt_id} {target_table}".encode()
        ).hexdigest()
        prefix = f"staging_{run_hash[:16]}_"
        name = prefix + attempt_id
        options = {
            **self._options,
            "numPartitions": str(self.connections),
            "batchsize": "10000",
        }
        try:
            df.write.jdbc(self.url, _quote_identifier(name), properties=options)
            yield name
        finally:
            with self._transaction() as connection:
                _drop_if_exists(connection, name)
        with self._transaction() as connection:
            for stale_table in _list_tables_with_prefix(connection, prefix):
                _drop_if_exists(connection, stale_table)

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self.spark._jvm.java
        spark_sql = self.spark._jvm.org.apache.spark.sql
        spark_sql.execution.datasources.jdbc.DriverRegistry.register(
            _JDBC_CLASSES[self._database]
        )
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def _execute(connection, sql: str) -> None:
    with closing(connection.createStatement()) as statement:
        statement.executeUpdate(sql)


def _list_tables_with_prefix(connection, prefix: str) -> list[str]:
    # getTables takes a LIKE pattern in which '_' matches any character, so recheck the prefix.
    result_set = connection.getMetaData().getTables(
        None, connection.getSchema(), f"{prefix}%", None
    )
    with closing(result_set):
        names = [
            result_set.getString("TABLE_NAME") for _ in iter(result_set.next, False)
        ]
    return [name for name in names if name.startswith(prefix)]


def _table_exists(connection, name: str) -> bool:
    return name in _list_tables_with_prefix(connection, name)


def _drop_if_exists(connection, name: str) -> None:
    if _table_exists(connection, name):
        _execute(connection, f"DROP TABLE {_quote_identifier(name)}")
