"""Register warehouse tables in the catalog and profile them by their catalog names."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from longshot.plans.daily import daily_run
from longshot.plans.refresh import DERIVED_TABLES, refresh_facts
from longshot.quality.profiles import profile_columns
from longshot.session import run_concurrently
from longshot.settings import DEFAULT_RULES, OddsSite, Rules
from longshot.sources.dataset import Dataset
from longshot.sources.names import quoted
from longshot.sources.versions import BUCKET_COLUMN
from longshot.sources.warehouse import Warehouse


def name_tables(warehouse: Warehouse) -> list[str]:
    """Register every existing table in the warehouse's database and return the table names.

    No data is copied. Run this in a session with a new catalog, or after a job has written to the
    warehouse without a configured database.
    """
    if warehouse.database is None:
        raise ValueError("the warehouse has no database to name its tables in")
    tables = warehouse.tables()
    for table in tables:
        table.give_name()
    return [table.name.table for table in tables]


def create_named_tables(
    warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> list[str]:
    """Create any missing base, staging and fact tables and return all eight table names.

    Existing tables keep their rows.
    """
    name_tables(warehouse)
    run_concurrently(*(table.create for table in warehouse.base_tables.values()))
    if not all(warehouse.table(name).exists() for name in DERIVED_TABLES):
        refresh_facts(warehouse, rules)
    names = map(warehouse.catalog_name, (*warehouse.base_tables, *DERIVED_TABLES))
    return [name.table for name in names]


def profile_named(
    spark: SparkSession, database: str, tables: Sequence[str]
) -> DataFrame:
    """Run ``profile_columns`` on catalog tables, excluding their partition column."""
    dfs = {name: spark.table(f"{quoted(database)}.{quoted(name)}") for name in tables}
    return profile_columns(
        spark, {name: df.drop(BUCKET_COLUMN) for name, df in dfs.items()}
    )


def maintain_named_tables(
    dataset: Dataset,
    warehouse: Warehouse,
    run_time: datetime,
    site: OddsSite,
    time_zone: str = "UTC",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Create the eight catalog tables, run the daily job without publishing, and profile them."""
    table_names = create_named_tables(warehouse, rules)
    daily_run(dataset, warehouse, run_time, site, None, time_zone, rules)
    return profile_named(warehouse.spark, warehouse.database, table_names)
