"""The tables maintained by the jobs, stored under one warehouse directory."""

import re
from dataclasses import dataclass, field
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from longshot.functions.times import week_number
from longshot.operators.keyed import feed_metadata_schema
from longshot.schemas import (
    FIXTURE_KEY,
    FIXTURES,
    INT,
    LONG,
    ODDS,
    ODDS_KEY,
    SCORES,
    TEXT,
    TIME,
    struct_of,
)
from longshot.session import scratch_folder
from longshot.sources.dataset import Dataset
from longshot.sources.files import Folder
from longshot.sources.names import CatalogEntry
from longshot.sources.tables import KeyedTable, TableLayout, Table, list_table_names
from longshot.sources.versions import DEFAULT_RETENTION

FIXTURES_TABLE = "fixtures"
ODDS_TABLE = "historical_odds"

REJECTED_FIXTURES = "quarantine/rejected_fixtures"
UNDECODABLE_PAYLOADS = "quarantine/undecodable_payloads"
DROPPED_MATCHES = "quarantine/dropped_matches"

# Directories for batch run state and streaming checkpoints; they contain no tables.
RUNS, STREAMS = "runs", "streams"

_COLUMN_DEFAULTS = {"inserted_at": "convert_timezone('UTC', localtimestamp())"}

_FIXTURE_VERSION = struct_of(fetched_at=TIME, response_id=LONG, position=INT)
_ODDS_VERSION = struct_of(updated_at=TIME, seq=LONG)
FIXTURES_LAYOUT = TableLayout(
    StructType([*FIXTURES, *feed_metadata_schema(_FIXTURE_VERSION)]),
    FIXTURE_KEY,
    clustered_by=["league"],
)
ODDS_LAYOUT = TableLayout(
    StructType([*ODDS, *feed_metadata_schema(_ODDS_VERSION)]),
    ODDS_KEY,
    clustered_by=["season", "competition"],
)

_REJECTED_SCHEMA = struct_of(
    response_id=LONG,
    position=INT,
    league=TEXT,
    year=INT,
    reason=TEXT,
    fetched_at=TIME,
    raw=TEXT,
)
_UNDECODABLE_SCHEMA = struct_of(
    seq=LONG,
    match_url=TEXT,
    response_url=TEXT,
    captured_at=TIME,
    reason=TEXT,
    body=TEXT,
)
_DROPPED_SCHEMA = struct_of(
    match_url=TEXT,
    reason=TEXT,
    competition=TEXT,
    season=TEXT,
    odds_seq=LONG,
    score_seq=LONG,
)
# The sequence number determines the timestamp. Adding the timestamp to the key lets a load skip
# the partitions of earlier weeks.
_QUARANTINE_LAYOUTS = {
    REJECTED_FIXTURES: TableLayout(
        _REJECTED_SCHEMA,
        ["response_id", "position", "fetched_at"],
        "fetched_at",
        week_number,
    ),
    UNDECODABLE_PAYLOADS: TableLayout(
        _UNDECODABLE_SCHEMA, ["seq", "captured_at"], "captured_at", week_number
    ),
    DROPPED_MATCHES: TableLayout(
        _DROPPED_SCHEMA, ["match_url", "reason"], hashed_by=["match_url"]
    ),
}


@dataclass(frozen=True)
class Warehouse:
    """Base, staging, fact and quarantine tables under ``folder``.

    The two base tables are initialized from ``seed`` where available and otherwise start empty.
    The seed is never modified. If ``database`` is set, every written table is also registered in
    the Spark catalog. Superseded snapshots stay readable for the ``retention`` period.
    """

    spark: SparkSession
    folder: str
    seed: Dataset | None = None
    database: str | None = None
    retention: timedelta = DEFAULT_RETENTION

    @classmethod
    def trial(cls, dataset: Dataset) -> "Warehouse":
        """Create a warehouse seeded from ``dataset`` in shared scratch space, for trial runs."""
        return cls(dataset.spark, scratch_folder(dataset.spark, "warehouse"), dataset)

    def path(self, name: str) -> str:
        """Return the path of ``name`` within this warehouse."""
        return f"{self.folder.rstrip('/')}/{name}"

    def catalog_name(self, name: str) -> CatalogEntry | None:
        """Return a table's catalog entry, prefixed with its layer as in ``stg__surprises``."""
        if self.database is None:
            return None
        table_name = re.sub("^(stg|fct)_", r"\1/", name).replace("/", "__")
        return CatalogEntry(
            self.spark,
            self.database,
            table_name,
            self.path("database"),
            _COLUMN_DEFAULTS,
        )

    @cached_property
    def fixtures(self) -> KeyedTable:
        """The table holding the latest state of each fixture."""
        seed_df = self.seed.fixtures if self._is_seeded(FIXTURES_TABLE) else None
        return self.keyed_table(FIXTURES_TABLE, FIXTURES_LAYOUT, seed_df)

    @cached_property
    def odds(self) -> KeyedTable:
        """The table holding the latest odds record for each match."""
        seed_df = self.seed.odds if self._is_seeded(ODDS_TABLE) else None
        return self.keyed_table(ODDS_TABLE, ODDS_LAYOUT, seed_df)

    @property
    def base_tables(self) -> dict[str, KeyedTable]:
        """Both base tables by name."""
        return {FIXTURES_TABLE: self.fixtures, ODDS_TABLE: self.odds}

    def table(self, name: str) -> Table:
        """Return a staging, fact or report table. Can also be used to read any other table."""
        return Table(
            self.spark, self.path(name), self.retention, self.catalog_name(name)
        )

    def keyed_table(
        self, name: str, layout: TableLayout, seed_df: DataFrame | None = None
    ) -> KeyedTable:
        """Return a table that is updated by merges."""
        path = self.path(name)
        catalog_entry = self.catalog_name(name)
        return KeyedTable(
            self.spark, path, layout, seed_df, self.retention, catalog_entry
        )

    def quarantine(self, name: str) -> KeyedTable:
        """Return a quarantine table, which stores rejected input for inspection."""
        return self.keyed_table(name, _QUARANTINE_LAYOUTS[name])

    def tables(self) -> list[Table]:
        """List all tables in this warehouse, including those written by other processes."""
        return list(
            map(
                self.table,
                list_table_names(Folder(self.spark, self.folder), (RUNS, STREAMS)),
            )
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table's data and schema, then read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def beside(self, dataset: Dataset) -> Dataset:
        """Return a view of ``dataset`` that reads its base tables from this warehouse."""
        dataset_args = (
            dataset.spark,
            dataset.folder,
            dataset.file_format,
            dataset.landed_before,
        )
        return _WarehouseDataset(*dataset_args, warehouse=self)

    def _is_seeded(self, name: str) -> bool:
        return self.seed is not None and self.seed.has(name)


@dataclass(frozen=True)
class _WarehouseDataset(Dataset):
    warehouse: Warehouse = field(kw_only=True)

    def has(self, name: str) -> bool:
        return name in (FIXTURES_TABLE, ODDS_TABLE) or super().has(name)

    @property
    def fixtures(self) -> DataFrame:
        return self.warehouse.fixtures.read()

    @property
    def odds(self) -> DataFrame:
        return self.warehouse.odds.read()

    @property
    def odds_without_scores(self) -> DataFrame:
        return self.odds.drop(*SCORES)
