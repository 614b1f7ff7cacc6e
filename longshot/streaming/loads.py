"""Streaming jobs that incrementally update fixtures, odds records and round totals."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from longshot.facts.matches import (
    aggregate_match_counts,
    aggregate_by_label,
    round_totals,
)
from longshot.functions.urls import ODDS as ODDS_KIND
from longshot.ingest import listings, odds, payloads
from longshot.operators.keyed import join_lookup
from longshot.plans.fixtures import fold_responses
from longshot.plans.odds import apply_changes, batch_changes, upsert_batches
from longshot.schemas import INT, LONG, ODDS, TEAMS, TEXT, struct_of
from longshot.session import materialize
from longshot.settings import DEFAULT_RULES, OddsSite, Rules
from longshot.sources.tables import KeyedTable, TableLayout
from longshot.sources.warehouse import Warehouse
from longshot.streaming.landing import Landing

_SEASON_KEY = ["competition", "season"]

_RECORDS_LAYOUT = TableLayout(
    StructType(
        [
            *struct_of(match_url=TEXT, status=TEXT),
            *(ODDS[n] for n in odds.RECORD_COLUMNS),
        ]
    ),
    ["match_url"],
)
_ROUND_TOTALS_LAYOUT = TableLayout(
    struct_of(
        competition=TEXT,
        season=TEXT,
        round=INT,
        matches=LONG,
        surprises=LONG,
        favourite_wins=LONG,
    ),
    [*_SEASON_KEY, "round"],
    hashed_by=_SEASON_KEY,
)


def records_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of odds records per linked match URL, maintained by ``extract_odds``."""
    return warehouse.keyed_table("odds_records", _RECORDS_LAYOUT)


def round_totals_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of match, surprise and favourite win counts per round.

    It is maintained by ``keep_round_totals``.
    """
    return warehouse.keyed_table("round_totals", _ROUND_TOTALS_LAYOUT)


def _compute_round_totals(
    odds_df: DataFrame, fixtures_df: DataFrame, rules: Rules
) -> DataFrame:
    return round_totals(
        aggregate_by_label(aggregate_match_counts(odds_df, fixtures_df, rules))
    )


def load_fixtures(
    landing: Landing, aliases: DataFrame, warehouse: Warehouse, time_zone: str = "UTC"
) -> StreamingQuery:
    """Merge incoming feed responses into the fixtures table, quarantining invalid records."""
    process_batch = partial(
        fold_responses, aliases=aliases, warehouse=warehouse, time_zone=time_zone
    )
    return landing.start(
        "load_fixtures", landing.stream("fixture_responses"), warehouse, process_batch
    )


def upsert_odds(landing: Landing, warehouse: Warehouse) -> StreamingQuery:
    """Upsert incoming batches of odds records into the odds table."""
    process_batch = partial(upsert_batches, warehouse=warehouse)
    return landing.start(
        "upsert_odds", landing.stream("odds_batches"), warehouse, process_batch
    )


def extract_odds(
    landing: Landing, warehouse: Warehouse, site: OddsSite
) -> StreamingQuery:
    """Build odds records from listing pages and payloads, regardless of arrival order.

    The two streams are unioned and aggregated rather than joined, so state is limited to one link
    and two document summaries per URL, however often it is visited. If a match is later classified
    as dropped, its record is deleted.
    """
    links_df = listings.extract_match_links(
        landing.stream("listing_pages"), site.base_url
    )
    link_struct = F.struct(*listings.LINK_ORDER, *_SEASON_KEY, *TEAMS).alias("link")
    is_odds = F.col("kind") == ODDS_KIND
    plaintext = F.col("plaintext")
    documents_df = payloads.documents(landing.stream("payloads"), site.secret).select(
        "match_url",
        "seq",
        F.when(is_odds, plaintext).alias("odds_doc"),
        F.when(~is_odds, plaintext).alias("score_doc"),
    )
    latest_summary_exprs = (
        F.max_by(kind, F.when(F.isnotnull(kind), F.col("seq"))).alias(kind)
        for kind in ("odds", "score")
    )
    latest_df = (
        odds.summarize_documents(documents_df, site.bookmaker)
        .unionByName(
            links_df.select("match_url", link_struct), allowMissingColumns=True
        )
        .groupBy("match_url")
        .agg(F.max("link").alias("link"), *latest_summary_exprs)
        .where(F.isnotnull("link"))
        .select("match_url", "link.*", "odds", "score")
    )
    matches_df = odds.with_ids(odds.classify_summaries(latest_df), site.bookmaker)

    def replace_records(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return existing_df.join(changes_df, "match_url", "anti").unionByName(
            odds.odds_records(changes_df)
        )

    process_batch = partial(records_table(warehouse).merge, combine=replace_records)
    return landing.start_stateful("extract_odds", matches_df, warehouse, process_batch)


def keep_round_totals(
    landing: Landing, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Upsert odds like ``upsert_odds`` and keep the round totals in sync.

    Each batch recomputes the competition seasons that its matches move into or out of, which
    retracts the counts of superseded records. Totals are committed before the odds, so after a
    failure in between, the old odds still identify the seasons affected by the retried batch.
    """
    odds_table = warehouse.odds
    totals_table = round_totals_table(warehouse)
    if not totals_table.exists():
        totals_table.rewrite(
            lambda _: _compute_round_totals(
                odds_table.read(), warehouse.fixtures.read(), rules
            )
        )

    def update_totals(
        changes_df: DataFrame, old_odds_df: DataFrame, new_odds_df: DataFrame
    ) -> None:
        def recompute_seasons(
            old_totals_df: DataFrame, seasons_df: DataFrame
        ) -> DataFrame:
            fixtures_df = warehouse.fixtures.read_parts_of(seasons_df)
            # Odds are sorted by season, so this range filter lets the scan skip other seasons.
            in_season_range = F.col("season").between(
                *seasons_df.agg(F.min("season"), F.max("season")).first()
            )
            season_odds_df = join_lookup(
                new_odds_df.where(in_season_range), seasons_df, _SEASON_KEY, "semi"
            )
            new_totals_df = _compute_round_totals(season_odds_df, fixtures_df, rules)
            return old_totals_df.join(seasons_df, _SEASON_KEY, "anti").unionByName(
                new_totals_df
            )

        affected_seasons_df = (
            old_odds_df.select(*_SEASON_KEY)
            .union(changes_df.select(*_SEASON_KEY))
            .distinct()
        )
        totals_table.merge(affected_seasons_df, recompute_seasons)

    def process_batch(batch_df: DataFrame) -> None:
        changes_df = materialize(batch_changes(batch_df))
        odds_table.merge(
            changes_df,
            apply_changes,
            partial(update_totals, changes_df),
            are_stored=True,
        )

    return landing.start(
        "round_totals", landing.stream("odds_batches"), warehouse, process_batch
    )
