"""Reconciliation of the serving store against the base tables.

Publishing only inserts and updates. A fixture that has since been renamed or merged into another
stays in the store under its old key until this job deletes it.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.functions.times import timestamp_literal
from longshot.operators.differences import ORPHAN, diff_by_key
from longshot.operators.reshape import conform
from longshot.schemas import FIXTURE_KEY, ODDS_KEY
from longshot.session import run_concurrently, empty_frame, materialize
from longshot.sources.serving import IS_ORPHAN, ServingStore
from longshot.sources.tables import KeyedTable
from longshot.sources.warehouse import Warehouse

REPORT_TABLE = "reports/serving_differences"

# The store keeps its own audit timestamps, and reloading a row does not count as a change.
_IGNORED_COLUMNS = ("inserted_at", "updated_at")


class ReconciliationError(RuntimeError):
    """Raised when the serving store still differs from a base table after a repair."""


def reconcile(
    warehouse: Warehouse, store: ServingStore, repaired_at: datetime | None = None
) -> DataFrame:
    """Write and return a report with one row per base table and differing key.

    If ``repaired_at`` is set, each serving table is also repaired in a single operation: missing
    rows are inserted with that timestamp, changed rows are overwritten except for ``inserted_at``,
    and orphans are deleted. The tables are then compared again, and any remaining difference (for
    example from a concurrent write) raises ``ReconciliationError``. The base tables are never
    modified. An interrupted repair can be rerun; its report then lists the remaining differences.
    """
    tables = warehouse.base_tables

    def compare(name: str) -> DataFrame:
        return materialize(_differences(name, tables[name], store))

    diffs = dict(
        zip(tables, run_concurrently(*(partial(compare, name) for name in tables)))
    )
    first, second = (
        df.drop("original").withColumn("table_name", F.lit(name))
        for name, df in diffs.items()
    )
    combined = first.unionByName(second, allowMissingColumns=True)
    columns = ("table_name", *ODDS_KEY, *FIXTURE_KEY, "difference", "changed_columns")
    report = warehouse.replace(REPORT_TABLE, combined.select(*columns))

    def repair(name: str) -> None:
        if diffs[name].isEmpty():
            return
        keys = tables[name].layout.keys
        is_orphan = (F.col("difference") == ORPHAN).alias(IS_ORPHAN)
        changes = diffs[name].select(*keys, "original.*", is_orphan)
        timestamped = changes.withColumn("inserted_at", timestamp_literal(repaired_at))
        store.repair(
            name, timestamped.select(*tables[name].read().columns, IS_ORPHAN), keys
        )
        if remaining := _differences(name, tables[name], store).count():
            raise ReconciliationError(
                f"{remaining} keys of {name} differ after the repair"
            )

    if repaired_at is not None:
        run_concurrently(*(partial(repair, name) for name in tables))
    return report


def _differences(name: str, table: KeyedTable, store: ServingStore) -> DataFrame:
    base_df, keys = table.read(), table.layout.keys
    empty_df = empty_frame(store.spark, base_df.schema)
    serving_df = (
        conform(store.read(name, keys), base_df.schema) if store.has(name) else empty_df
    )
    return diff_by_key(base_df, serving_df, keys, _IGNORED_COLUMNS)
