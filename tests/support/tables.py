"""Builders for small input tables. All clubs, prices and results in the tests are synthetic."""

from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from longshot.definitions import render_definition
from longshot.schemas import CLOSING, GOALS, INPUT_TABLES, OPENING, SCORES

LOADED_AT = datetime(2026, 1, 1)
KICK_OFF = datetime(2025, 8, 15, 19)


def write_table(path, name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[name])), path
    )


def write_dataset(data_dir, **tables):
    """Write all input tables as Parquet and return the directory; omitted tables are empty."""
    for name in INPUT_TABLES:
        write_table(Path(data_dir) / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables
    return str(data_dir)


def frame_of(spark, schema, rows):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, statement, **table_overrides):
    """Run SQL in DuckDB over ``data_dir``, replacing the rows of tables in ``table_overrides``."""
    with duckdb.connect() as connection:
        for name, schema in INPUT_TABLES.items():
            if name in table_overrides:
                table = pa.Table.from_pylist(
                    table_overrides[name], to_arrow_schema(schema)
                )
            else:
                table = pq.read_table(f"{data_dir}/{name}.parquet")
            connection.from_arrow(table).create(name)
        return connection.sql(statement).to_arrow_table()


def run_reference_query(data_dir, name, **table_overrides):
    return run_sql(data_dir, render_definition(name), **table_overrides).to_pylist()


def fixture(home, away, round_=1, goals=(None, None), **overrides):
    return {
        "weekday": "Fri",
        "round": f"Regular Season - {round_}" if isinstance(round_, int) else round_,
        "date": KICK_OFF,
        "home_team": home,
        "away_team": away,
        "league": "EPL",
        "season": "2025-2026",
        "inserted_at": LOADED_AT,
        "updated_at": LOADED_AT,
        **dict(zip(GOALS, goals)),
        **overrides,
    }


def odds(
    id_,
    home,
    away,
    prices=(2.0, 3.5, 3.5),
    score=(None, None),
    closing=None,
    **overrides,
):
    return {
        "id": id_,
        "bookie": "book-a",
        "competition": "premier-league",
        "season": "2025-2026",
        "home_team": home,
        "away_team": away,
        "opening_time": datetime(2025, 8, 1),
        "closing_time": KICK_OFF,
        "inserted_at": LOADED_AT,
        "updated_at": LOADED_AT,
        **dict(zip(OPENING, prices)),
        **dict(zip(CLOSING, closing or prices)),
        **{name: as_text(goals) for name, goals in zip(SCORES, score)},
        **overrides,
    }


def batch_record(seq, batch_at, *arguments, **overrides):
    record = odds(*arguments, **overrides)
    prices = {name: as_text(record[name]) for name in OPENING + CLOSING}
    return {**record, **prices, "seq": seq, "batch_at": batch_at}


def as_text(value):
    return None if value is None else str(value)
