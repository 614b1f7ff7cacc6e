"""Recovery of quarantined payloads after the site rotates its secret."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.functions.urls import match_id
from longshot.ingest import listings, odds, payloads
from longshot.operators.keyed import (
    join_lookup,
    latest_per_key,
    side_by_side,
    with_audit_timestamps,
)
from longshot.schemas import ODDS_KEY, PAYLOADS
from longshot.session import materialize
from longshot.settings import OddsSite, Secrets
from longshot.sources.dataset import Dataset
from longshot.sources.warehouse import DROPPED_MATCHES, UNDECODABLE_PAYLOADS, Warehouse


def replay_quarantine(
    landed: Dataset,
    warehouse: Warehouse,
    replay_time: datetime,
    site: OddsSite,
    new_secrets: Secrets,
) -> int:
    """Retry the quarantined payloads with ``new_secrets`` and return the number recovered.

    Affected matches are re-extracted from all their payloads using all secrets, so an older
    document never overrides a newer one. Only changed rows are written. Payloads are released
    from quarantine last, so an interrupted replay can be rerun. Pass
    ``site.with_secrets(new_secrets)`` to later loads so they can decrypt the same payloads.
    """
    quarantine = warehouse.quarantine(UNDECODABLE_PAYLOADS)
    if not quarantine.exists():
        return 0
    retried = payloads.decode(quarantine.read().select(*PAYLOADS.names), new_secrets)
    recovered = materialize(retried.where(F.isnull("reason")).select(*PAYLOADS.names))
    if not (count := recovered.count()):
        return 0

    def filter_affected(df: DataFrame) -> DataFrame:
        id_column = match_id(F.col("match_url")).alias("id")
        return join_lookup(
            df.select("*", id_column),
            recovered.select(id_column).distinct(),
            ["id"],
            "semi",
        )

    raw_payloads = filter_affected(landed.payloads).drop("id").unionByName(recovered)
    documents = payloads.get_latest_documents(
        raw_payloads, site.with_secrets(new_secrets).secret
    )
    links = filter_affected(
        listings.extract_match_links(landed.listing_pages, site.base_url)
    ).drop("id")
    joined = odds.join_documents(listings.get_latest_links(links), documents)
    matches = odds.with_ids(
        odds.classify_matches(joined, site.bookmaker), site.bookmaker
    )
    records = materialize(matches.where(F.isnull("reason")))

    latest_records = latest_per_key(records, ODDS_KEY, listings.LINK_ORDER)
    warehouse.odds.merge(
        with_audit_timestamps(latest_records, replay_time), _upsert_if_different
    )
    if (dropped := warehouse.quarantine(DROPPED_MATCHES)).exists():
        dropped.drop_keys(records.select("match_url"))
    quarantine.drop_keys(recovered.select("seq", "captured_at"))
    return count


def _upsert_if_different(stored: DataFrame, batch: DataFrame) -> DataFrame:
    old, new = F.col("old"), F.col("new")
    value_columns = [name for name in odds.RECORD_COLUMNS if name not in ODDS_KEY]
    before, after = (
        F.struct(*(row[name].alias(name) for name in value_columns))
        for row in (old, new)
    )
    upserted = new.withField(
        "inserted_at", F.coalesce(old["inserted_at"], new["inserted_at"])
    )
    row = F.coalesce(F.when(before == after, old), upserted, old).alias("row")
    return (
        side_by_side(stored, batch, ODDS_KEY)
        .select(*ODDS_KEY, row)
        .select(*ODDS_KEY, "row.*")
    )
