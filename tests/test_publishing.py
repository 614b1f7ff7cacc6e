"""Tests for publishing to both store types. The database is embedded, in-memory Derby."""

import uuid
from datetime import datetime

import duckdb
import pytest
from longshot.schemas import INT, TEXT, struct_of
from longshot.sources.jdbc import JdbcStore
from longshot.sources.warehouse import ODDS_TABLE
from tests.support.tables import fixture, odds

FIRST = datetime(2026, 2, 1, 6)
SECOND = datetime(2026, 3, 2, 1, 0, 0, 123456)


def embedded_database(spark):
    return JdbcStore(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


def test_postgresql_upsert_statement_on_duckdb(spark):
    schema = struct_of(id=TEXT, value=INT, inserted_at=INT)
    store = JdbcStore(spark, "jdbc:postgresql:unused")
    with duckdb.connect() as conn:
        conn.sql(
            "CREATE TABLE served (id TEXT PRIMARY KEY, value INT, inserted_at INT)"
        )
        conn.sql("CREATE TABLE staging AS FROM served")
        conn.sql("INSERT INTO served VALUES ('a', 1, 1), ('b', 1, 1)")
        conn.sql("INSERT INTO staging VALUES ('b', NULL, 2), ('c', 2, 2)")
        conn.sql(store.upsert_statement("served", "staging", schema, ["id"]))
        published_rows = conn.sql("FROM served ORDER BY id").fetchall()
    assert published_rows == [("a", 1, 1), ("b", None, 1), ("c", 2, 2)]


def test_jdbc_store_rejects_unsupported_database_and_hides_credentials(spark):
    with pytest.raises(ValueError, match="postgresql"):
        JdbcStore(spark, "jdbc:other://host/db")
    # The host and password are dummy values; no connection is opened.
    store = JdbcStore(spark, "jdbc:postgresql://db.example/x", {"password": "made-up"})
    assert "made-up" not in repr(store)
