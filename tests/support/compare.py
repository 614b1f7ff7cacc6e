"""Helpers for comparing DataFrame results regardless of row order."""

import math
import tomllib
from pathlib import Path

from pyspark.sql.pandas.types import from_arrow_schema

QUERY_COLUMNS = tomllib.loads(
    Path(__file__).with_name("query_columns.toml").read_text()
)


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns or ["*"]))]
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_query_schema(query_name, df):
    """Assert that column names, order and types match the query's schema contract."""
    assert [f"{column} {dtype}" for column, dtype in df.dtypes] == QUERY_COLUMNS[
        query_name
    ]


def assert_same_table(df, expected):
    """Assert that ``df`` has the same columns, types and rows as the ``expected`` Arrow table."""
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]
    assert_same_rows(df, expected.to_pylist())


def assert_same_rows(df, expected, tolerance=1e-9):
    """Assert that the rows of ``df`` match the ``expected`` dicts, ignoring any extra dict keys."""
    dtypes_floats_last = sorted(
        df.dtypes, key=lambda column: column[1] in ("double", "float")
    )
    columns = [name for name, _ in dtypes_floats_last]

    def project_and_sort(rows):
        projected = [{name: row[name] for name in columns} for row in rows]
        return sorted(
            projected, key=lambda row: [_sort_key(value) for value in row.values()]
        )

    actual_rows = project_and_sort(collect_rows(df))
    expected_rows = project_and_sort(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatched = [
            c
            for c in columns
            if not _values_match(actual_row[c], expected_row[c], tolerance)
        ]
        assert (
            not mismatched
        ), f"{mismatched} differ:\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _sort_key(value):
    if value is None or value != value:
        return (0, str(value))
    return (1, value)


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
