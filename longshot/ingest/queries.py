"""Query the output of each extraction step for a data directory without modifying stored data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.defaults import RUNNING_SEASON, SITE
from longshot.functions.urls import match_id
from longshot.ingest import batches, fixtures, listings, odds, payloads, quotes
from longshot.operators.keyed import join_lookup
from longshot.schemas import PRICES
from longshot.session import materialize
from longshot.settings import OddsSite, Secrets
from longshot.sources.dataset import Dataset, Source
from longshot.sources.warehouse import DROPPED_MATCHES, REJECTED_FIXTURES, Warehouse


def scan_fixture_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Count the elements in each feed response to help detect truncated responses.

    An unreadable response reports its failure reason instead. An empty one produces no row.
    """
    records = fixtures.scan_fixture_responses(
        Dataset.of(spark, source).fixture_responses
    )
    return records.groupBy("response_id", "league", "year", "fetched_at", "reason").agg(
        F.max("position").alias("elements")
    )


def flatten_fixtures(
    spark: SparkSession, source: Source, time_zone: str = "UTC"
) -> DataFrame:
    """Return all valid fixtures with the feed's team names, before aliases are resolved."""
    records = fixtures.validate_fixture_records(
        Dataset.of(spark, source).fixture_responses, time_zone
    )
    return fixtures.flatten_fixtures(records).distinct()


def extract_fixtures(
    spark: SparkSession, source: Source, time_zone: str = "UTC"
) -> DataFrame:
    """Return the valid fixtures from all readable feed responses, with normalised team names."""
    dataset = Dataset.of(spark, source)
    return fixtures.extract_fixtures(
        dataset.fixture_responses, dataset.team_aliases, time_zone
    )


def rejected_fixture_records(spark: SparkSession, source: Source) -> DataFrame:
    """Quarantine invalid responses and fixtures, and return them with their rejection reasons."""
    dataset = Dataset.of(spark, source)
    warehouse = Warehouse.trial(dataset)
    rejected = fixtures.get_rejected_records(
        fixtures.validate_fixture_records(dataset.fixture_responses)
    )
    warehouse.quarantine(REJECTED_FIXTURES).insert_new(materialize(rejected))
    return warehouse.table(REJECTED_FIXTURES).read().drop("fetched_at", "raw")


def build_listing_urls(
    spark: SparkSession,
    source: Source,
    base_url: str = SITE.base_url,
    current_season: str = RUNNING_SEASON,
) -> DataFrame:
    """Build the listing URLs to crawl for each league and season, with landed page statistics."""
    dataset = Dataset.of(spark, source)
    urls = listings.build_crawl_urls(
        dataset.leagues, dataset.fixtures, base_url, current_season
    )
    return listings.with_landed_pages(urls, dataset.table("listing_pages"))


def enumerate_listing_pages(spark: SparkSession, source: Source) -> DataFrame:
    """List the pages expected from each listing's pagination and whether each has landed."""
    return listings.enumerate_pages(Dataset.of(spark, source).listing_pages)


def collect_match_links(
    spark: SparkSession, source: Source, base_url: str = SITE.base_url
) -> DataFrame:
    """Return the match links from all listing pages, with home and away team names."""
    pages = Dataset.of(spark, source).listing_pages
    return listings.extract_match_links(pages, base_url).distinct()


def route_payloads(spark: SparkSession, source: Source) -> DataFrame:
    """Return each captured data feed with its document kind, or null if the kind is unknown."""
    return (
        payloads.route_feeds(Dataset.of(spark, source).payloads).drop("body").distinct()
    )


def match_id_from_url(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each visited URL's id and count URLs per id. Colliding URLs overwrite each other."""
    urls = Dataset.of(spark, source).payloads.select("match_url").distinct()
    url_ids = urls.withColumn("id", match_id(F.col("match_url")))
    return join_lookup(
        url_ids, url_ids.groupBy("id").agg(F.count("*").alias("urls")), ["id"]
    )


def decode_payloads(
    spark: SparkSession, source: Source, secret: Secrets = SITE.secret
) -> DataFrame:
    """Return the plaintext of each captured body, or the reason decoding failed."""
    return (
        payloads.decode(Dataset.of(spark, source).payloads, secret)
        .select("seq", F.isnull("reason").alias("decoded"), "plaintext", "reason")
        .distinct()
    )


def decode_payloads_lenient(
    spark: SparkSession, source: Source, secret: Secrets = SITE.secret
) -> DataFrame:
    """Return the best-effort plaintext of each captured body."""
    decoded = payloads.decode_leniently(Dataset.of(spark, source).payloads, secret)
    return decoded.select("seq", "plaintext").distinct()


def pair_match_payloads(
    spark: SparkSession, source: Source, site: OddsSite = SITE
) -> DataFrame:
    """Return each linked match with its latest decodable odds and score documents."""
    dataset = Dataset.of(spark, source)
    matches = odds.build_linked_matches(dataset.listing_pages, dataset.payloads, site)
    return matches.select("match_url", *payloads.DOCUMENT_COLUMNS)


def classify_odds_records(
    spark: SparkSession, source: Source, site: OddsSite = SITE
) -> DataFrame:
    """Return the status of each linked match and quarantine dropped matches with their reason."""
    dataset = Dataset.of(spark, source)
    matches = odds.build_linked_matches(dataset.listing_pages, dataset.payloads, site)
    classified = materialize(
        odds.classify_matches(matches, site.bookmaker).select(
            "status", *odds.DROPPED_COLUMNS
        )
    )
    Warehouse.trial(dataset).quarantine(DROPPED_MATCHES).insert_new(
        odds.dropped_matches(classified)
    )
    return classified.select("match_url", "status")


def extract_odds(
    spark: SparkSession, source: Source, site: OddsSite = SITE
) -> DataFrame:
    """Return one typed odds record per linked match, excluding dropped matches."""
    dataset = Dataset.of(spark, source)
    matches = odds.build_linked_matches(dataset.listing_pages, dataset.payloads, site)
    return odds.odds_records(
        odds.with_ids(odds.classify_matches(matches, site.bookmaker), site.bookmaker)
    )


def clean_odds_batches(spark: SparkSession, source: Source) -> DataFrame:
    """Return deduplicated landed odds records that have an id, with numeric strings parsed."""
    return batches.clean_batches(Dataset.of(spark, source).odds_batches).distinct()


def all_bookmaker_prices(
    spark: SparkSession, source: Source, secret: Secrets = SITE.secret
) -> DataFrame:
    """Return all bookmakers' opening and closing prices from each match's latest odds document."""
    dataset = Dataset.of(spark, source)
    named_quotes = quotes.get_latest_quotes(dataset.payloads, secret).join(
        dataset.bookmakers, "bookie_id", "left"
    )
    return named_quotes.select("match_url", "bookie_id", "bookie", *PRICES)
