"""Data quality reports for a data directory."""

from pyspark.sql import DataFrame, SparkSession

from longshot.defaults import SITE
from longshot.ingest import batches
from longshot.ingest.fixtures import extract_fixtures
from longshot.quality import captures, history, matching, names, schedules
from longshot.schemas import PAIRING_KEY
from longshot.settings import DEFAULT_RULES, OddsSite, Rules
from longshot.sources.dataset import Dataset, Source
from longshot.sources.warehouse import Warehouse


def unmatched_odds(spark: SparkSession, source: Source) -> DataFrame:
    """Return odds rows that match no fixture and so silently get no round, with the reason."""
    dataset = Dataset.of(spark, source)
    return matching.unmatched_odds(dataset.odds_without_scores, dataset.fixtures)


def odds_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count played fixtures with usable odds per season, to help plan backfills."""
    dataset = Dataset.of(spark, source)
    return matching.odds_coverage(dataset.odds, dataset.fixtures)


def resolve_repeated_pairings(spark: SparkSession, source: Source) -> DataFrame:
    """Match each odds row to the single fixture nearest in time, even if the pairing repeats."""
    dataset = Dataset.of(spark, source)
    odds = dataset.odds_without_scores.select("id", *PAIRING_KEY, "closing_time")
    resolved = matching.with_nearest_fixture(odds, dataset.fixtures, "league")
    return resolved.select("id", "candidates", "league", "round", "date")


def reconcile_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return matches whose score differs between the odds site and the fixture feed."""
    dataset = Dataset.of(spark, source)
    return matching.score_disagreements(dataset.odds, dataset.fixtures)


def duplicate_odds_records(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ids of duplicate odds records, which double-count a match in its round."""
    return matching.duplicate_records(Dataset.of(spark, source).odds, rules)


def swapped_side_odds(spark: SparkSession, source: Source) -> DataFrame:
    """Return odds rows with home and away swapped, which are counted in the return leg's round."""
    dataset = Dataset.of(spark, source)
    return matching.swapped_sides(dataset.odds_without_scores, dataset.fixtures)


def audit_season_schedules(spark: SparkSession, source: Source) -> DataFrame:
    """Count the schedule anomalies that distort round and club tables, per league and season."""
    return schedules.audit_schedules(Dataset.of(spark, source).fixtures)


def fixture_change_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return new fixtures, rescheduled kick-offs, results and corrections in landed responses."""
    dataset = Dataset.of(spark, source)
    fixture_snapshots = extract_fixtures(
        dataset.fixture_responses, dataset.team_aliases
    )
    return history.fixture_changes(dataset.fixtures, fixture_snapshots)


def odds_version_history(spark: SparkSession, source: Source) -> DataFrame:
    """Write and return the version history of each match's latest prices and score."""
    dataset = Dataset.of(spark, source)
    versions = history.odds_versions(
        dataset.odds, batches.clean_batches(dataset.odds_batches)
    )
    return Warehouse.trial(dataset).replace(history.ODDS_HISTORY, versions)


def suggest_team_aliases(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest aliases from unmatched fixtures and odds rows that share a date and an opponent."""
    dataset = Dataset.of(spark, source)
    return names.suggest_aliases(dataset.odds_without_scores, dataset.fixtures)


def approx_similar_team_names(spark: SparkSession, source: Source) -> DataFrame:
    """Fuzzy-match unmatched fixture teams to odds team names. No qualifying pair is missed."""
    dataset = Dataset.of(spark, source)
    return names.similar_team_names(dataset.odds_without_scores, dataset.fixtures)


def odds_capture_funnel(
    spark: SparkSession, source: Source, site: OddsSite = SITE
) -> DataFrame:
    """Report match drop-off from listing page to odds record, per competition and season."""
    dataset = Dataset.of(spark, source)
    return captures.capture_funnel(dataset.listing_pages, dataset.payloads, site)


def approx_captured_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Write a sketch per day and estimate daily, weekly and cumulative captured match counts."""
    dataset = Dataset.of(spark, source)
    return captures.captured_matches(
        captures.update_sketches(dataset.payloads, Warehouse.trial(dataset))
    )


def approx_hot_match_urls(spark: SparkSession, source: Source) -> DataFrame:
    """Return the heavy hitters: match URLs that account for at least 1% of all captures."""
    return captures.hot_match_urls(Dataset.of(spark, source).payloads)
