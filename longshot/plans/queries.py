"""Trial runs of the batch jobs on a data folder.

Each run uses a new warehouse and serving store under ``spark.checkpoint.dir``, seeded from the
folder's stored tables, and returns what it wrote. The folder itself is never modified.
"""

import uuid
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from longshot.defaults import (
    FIRST_PUBLISHED_AT,
    LEAGUE_KEY,
    NEXT_SECRET,
    OTHER_BOOKMAKER_SITE,
    PUBLISHED_AT,
    REPLAYED_AT,
    RUN_TIME,
    SCHEDULED_DAYS,
    SITE,
    STRICTER_RULES,
)
from longshot.operators.reshape import unpivot_counts, stack_columns, union_all
from longshot.plans import (
    leagues,
    naming,
    odds,
    reconcile,
    repair,
    replay,
    reports,
)
from longshot.schemas import FIXTURES, ODDS
from longshot.session import run_concurrently, empty_frame
from longshot.settings import DEFAULT_RULES, OddsSite, Rules, Secret
from longshot.sources.dataset import Dataset, Source
from longshot.sources.warehouse import FIXTURES_TABLE, ODDS_TABLE, Warehouse

# Maps each report in ``report_from_warehouse`` to its competition column and measure columns.
_REPORTED = {
    "league_standings": ("league", ["played", "points"]),
    "flag_matches": ("competition", ["surprise", "favourite_won"]),
    "odds_capture_funnel": ("competition", ["complete"]),
}


def _create_trial_warehouse(
    spark: SparkSession, source: Source
) -> tuple[Dataset, Warehouse]:
    data = Dataset.of(spark, source)
    return data, Warehouse.trial(data)


def _with_trial_database(warehouse: Warehouse) -> Warehouse:
    return replace(warehouse, database=f"trial_{uuid.uuid4().hex}")


def catalog_warehouse_tables(
    spark: SparkSession,
    source: Source,
    site: OddsSite = SITE,
    time_zone: str = "UTC",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain the eight tables in the catalog and profile every column via their catalog names."""
    data, warehouse = _create_trial_warehouse(spark, source)
    return naming.maintain_named_tables(
        data, _with_trial_database(warehouse), RUN_TIME, site, time_zone, rules
    )


def build_repaired_matches(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per match, resolving misspelt names, swapped sides and duplicate ids."""
    data, warehouse = _create_trial_warehouse(spark, source)
    return repair.repair_matches(data.team_aliases, warehouse, rules)


def create_base_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Create both base tables from the stored data and count rows per season via the catalog."""
    tables = _with_trial_database(_create_trial_warehouse(spark, source)[1]).base_tables
    run_concurrently(*(table.create for table in tables.values()))
    table_dfs = (
        spark.table(str(table.name)).withColumn("table_name", F.lit(name))
        for name, table in tables.items()
    )
    combined = union_all(spark, table_dfs, "table_name string, season string")
    return combined.groupBy("table_name", "season").agg(F.count("*").alias("row_count"))


def load_odds(spark: SparkSession, source: Source, site: OddsSite = SITE) -> DataFrame:
    """Load the landed pages and payloads of all leagues and return the odds table."""
    data, warehouse = _create_trial_warehouse(spark, source)
    odds.load_odds(data, warehouse, RUN_TIME, site)
    return warehouse.odds.read()


def replay_quarantined_payloads(
    spark: SparkSession,
    source: Source,
    site: OddsSite = SITE,
    new_secret: Secret = NEXT_SECRET,
) -> DataFrame:
    """Load odds, replay the quarantined payloads with ``new_secret`` and return the odds table."""
    data, warehouse = _create_trial_warehouse(spark, source)
    odds.load_odds(data, warehouse, RUN_TIME, site)
    replay.replay_quarantine(data, warehouse, REPLAYED_AT, site, [new_secret])
    return warehouse.odds.read()


def backfill_archive_odds(
    spark: SparkSession, source: Source, site: OddsSite = SITE
) -> DataFrame:
    """Backfill past seasons from their archive pages and return the load counts for each."""
    data, warehouse = _create_trial_warehouse(spark, source)
    return odds.backfill(data, warehouse, RUN_TIME, site)


def upsert_odds(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert the landed record batches and return the odds table."""
    data, warehouse = _create_trial_warehouse(spark, source)
    odds.upsert_batches(data.odds_batches, warehouse)
    return warehouse.odds.read()


def upsert_odds_guarded(spark: SparkSession, source: Source) -> DataFrame:
    """Like ``upsert_odds``, but sentinel and scoreless records never erase prices or results."""
    data, warehouse = _create_trial_warehouse(spark, source)
    odds.upsert_batches_guarded(data.odds_batches, warehouse)
    return warehouse.odds.read()
