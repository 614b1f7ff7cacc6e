"""Jobs that write to the odds table."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.functions.matches import has_result
from longshot.functions.times import timestamp_literal
from longshot.ingest import batches, listings, odds, payloads
from longshot.operators.keyed import (
    join_lookup,
    latest_per_key,
    never_broadcast,
    with_audit_timestamps,
    upsert,
    upsert_newer,
)
from longshot.schemas import ODDS_KEY, SCORES, SENTINEL_TIME
from longshot.session import run_concurrently, materialize
from longshot.settings import OddsSite
from longshot.sources.dataset import Dataset
from longshot.sources.tables import KeyedTable
from longshot.sources.warehouse import DROPPED_MATCHES, UNDECODABLE_PAYLOADS, Warehouse

_SEASON_KEY = ("competition", "season")


@dataclass(frozen=True)
class OddsLoad:
    """Result of a load: the pages read, their links and records, and the deduplicated batch."""

    pages: DataFrame
    links: DataFrame
    records: DataFrame
    batch: DataFrame


def load_odds(
    landed: Dataset,
    warehouse: Warehouse,
    run_time: datetime,
    site: OddsSite,
    mode: str | None = None,
    competitions: Sequence[str] | None = None,
) -> OddsLoad:
    """Upsert a record for every match that the landed pages link to, stamped with ``run_time``.

    ``mode`` and ``competitions`` filter the pages, in which case only the payloads they link to
    are decrypted. Competitions are treated as loaded sequentially in name order, so the last one
    wins when several list the same id. Undecodable payloads and dropped matches are quarantined,
    and a dropped match leaves its stored row unchanged. Previously quarantined rows are released
    if this load can process them, for example because ``site`` has an additional secret.
    """
    pages, raw_payloads = landed.listing_pages, landed.payloads
    if mode is not None:
        pages = listings.filter_pages_by_mode(pages, mode)
    competition_key = [] if competitions is None else ["competition"]
    if competition_key:
        pages = pages.where(F.col("competition").isin(list(competitions)))

    def read_links() -> DataFrame:
        return materialize(listings.extract_match_links(pages, site.base_url))

    def decrypt(df: DataFrame) -> DataFrame:
        return materialize(payloads.extract_documents_and_failures(df, site.secret))

    if mode is None and competitions is None:
        links, decoded = run_concurrently(read_links, partial(decrypt, raw_payloads))
    else:
        links = read_links()
        linked_urls = links.select("match_url").distinct()
        raw_payloads = join_lookup(raw_payloads, linked_urls, ["match_url"], "semi")
        decoded = decrypt(raw_payloads)

    latest_links = latest_per_key(
        links, [*competition_key, "match_url"], listings.LINK_ORDER
    )
    joined = odds.join_documents(latest_links, payloads.select_documents(decoded))
    matches = materialize(
        odds.with_ids(odds.classify_matches(joined, site.bookmaker), site.bookmaker)
    )
    records, dropped = matches.where(F.isnull("reason")), odds.dropped_matches(matches)
    batch = latest_per_key(records, ODDS_KEY, [*competition_key, *listings.LINK_ORDER])
    if competition_key:
        dropped = latest_per_key(dropped, ["match_url"], competition_key)
    upsert_by_id = partial(upsert, keys=ODDS_KEY)
    run_concurrently(
        lambda: warehouse.odds.merge(
            with_audit_timestamps(batch, run_time), upsert_by_id, made_from=links
        ),
        lambda: _quarantine(
            warehouse.quarantine(UNDECODABLE_PAYLOADS),
            payloads.select_failures(decoded),
            raw_payloads.select("seq", "captured_at"),
        ),
        lambda: _quarantine(
            warehouse.quarantine(DROPPED_MATCHES), dropped, records.select("match_url")
        ),
    )
    return OddsLoad(pages, links, records, batch)


def _quarantine(table: KeyedTable, rejected: DataFrame, processed: DataFrame) -> None:
    """Quarantine ``rejected`` rows and release those that were ``processed`` successfully."""
    if table.exists():
        keys = processed.columns

        def find_recovered_keys(quarantined: DataFrame) -> DataFrame:
            retried = join_lookup(
                processed, quarantined.select(*keys).distinct(), keys, "semi"
            ).distinct()
            return retried.join(rejected, keys, "anti")

        table.drop_keys(table.extract(find_recovered_keys))
    table.insert_new(rejected)


def backfill(
    landed: Dataset,
    warehouse: Warehouse,
    run_time: datetime,
    site: OddsSite,
    mode: str = listings.HISTORIC,
) -> DataFrame:
    """Load the pages of one crawl mode and return load counts per competition and season."""
    was_stored = F.lit(True).alias("was_stored")
    existing_ids = warehouse.odds.extract(
        lambda stored: stored.select("id", was_stored)
    )
    load = load_odds(landed, warehouse, run_time, site, mode=mode)
    counts = [
        load.links.groupBy(*_SEASON_KEY).agg(
            F.count_distinct("match_url").alias("urls")
        ),
        load.batch.join(never_broadcast(existing_ids), "id", "left")
        .groupBy(*_SEASON_KEY)
        .agg(
            F.count_if(F.isnull("was_stored")).alias("inserted"),
            F.count("was_stored").alias("updated"),
        ),
        warehouse.odds.read()
        .groupBy(*_SEASON_KEY)
        .agg(F.count("*").alias("stored_rows")),
    ]
    report = load.pages.groupBy(*_SEASON_KEY).agg(
        F.count_distinct("listing_id").alias("pages")
    )
    for count in counts:
        report = report.join(count, list(_SEASON_KEY), "left")
    return report.fillna(0)


def batch_changes(odds_batches: DataFrame) -> DataFrame:
    """Return the latest cleaned record per id, with its first-seen time as ``inserted_at``."""
    return batches.get_latest_records(odds_batches).withColumnRenamed(
        "first_seen_at", "inserted_at"
    )


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``batch_changes`` to the stored odds. An older batch never overwrites a newer one."""
    return upsert_newer(stored, changes, ODDS_KEY, batches.BATCH_ORDER)


def upsert_batches(odds_batches: DataFrame, warehouse: Warehouse) -> None:
    """Upsert landed records into the odds table. Idempotent and independent of batch order.

    The latest record for an id replaces the whole row, even if it is a sentinel or has no score.
    """
    warehouse.odds.merge(batch_changes(odds_batches), apply_changes)


def upsert_batches_guarded(odds_batches: DataFrame, warehouse: Warehouse) -> None:
    """Upsert odds records without letting sentinel or scoreless ones overwrite valid data.

    Incoming records are treated as newer than stored rows, so batches must be applied in order.
    """
    warehouse.odds.merge(batches.clean_batches(odds_batches), _upsert_best_records)


def _upsert_best_records(stored: DataFrame, records: DataFrame) -> DataFrame:
    versions = stored.withColumn("is_record", F.lit(False)).unionByName(
        records.withColumn("is_record", F.lit(True)), allowMissingColumns=True
    )
    version_order = ("is_record", *batches.BATCH_ORDER)
    has_prices = ~F.col("opening_time").eqNullSafe(timestamp_literal(SENTINEL_TIME))
    best_records = latest_per_key(
        versions.withColumn("has_prices", has_prices),
        ODDS_KEY,
        ["has_prices", *version_order],
        result=F.max_by(
            F.struct(*SCORES), F.when(has_result(), F.struct(*version_order))
        ),
        inserted_at=F.coalesce(F.min("inserted_at"), F.min("updated_at")),
        updated_at=F.max_by("updated_at", F.struct(*version_order)),
    )
    return best_records.withColumns(
        {name: F.coalesce(f"result.{name}", name) for name in SCORES}
    )
