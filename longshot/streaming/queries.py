"""Trial runs of the streaming jobs against a data directory.

Each query replays the directory's landing tables in several micro-batches into a new warehouse
under ``spark.checkpoint.dir``, and returns the job's output table once all input is processed.
"""

from pyspark.sql import DataFrame, SparkSession

from longshot.defaults import SITE
from longshot.settings import DEFAULT_RULES, OddsSite, Rules, Secrets
from longshot.sources.dataset import Dataset, Source
from longshot.sources.warehouse import Warehouse
from longshot.streaming import loads, monitors
from longshot.streaming.landing import Landing


def _prepare_replay(
    spark: SparkSession, source: Source, *table_names: str
) -> tuple[Landing, Warehouse]:
    dataset = Dataset.of(spark, source)
    return Landing.replay(dataset, *table_names), Warehouse.trial(dataset)


def stream_load_fixtures(
    spark: SparkSession, source: Source, time_zone: str = "UTC"
) -> DataFrame:
    """Stream feed responses into the fixtures table and return its contents."""
    landing, warehouse = _prepare_replay(spark, source, "fixture_responses")
    aliases = Dataset.of(spark, source).team_aliases
    loads.load_fixtures(landing, aliases, warehouse, time_zone).awaitTermination()
    return warehouse.fixtures.read()


def stream_upsert_odds(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert streamed record batches into the odds table and return its contents."""
    landing, warehouse = _prepare_replay(spark, source, "odds_batches")
    loads.upsert_odds(landing, warehouse).awaitTermination()
    return warehouse.odds.read()


def stream_extract_odds(
    spark: SparkSession, source: Source, site: OddsSite = SITE
) -> DataFrame:
    """Extract one odds record per linked match from the listing page and payload streams."""
    landing, warehouse = _prepare_replay(spark, source, "listing_pages", "payloads")
    loads.extract_odds(landing, warehouse, site).awaitTermination()
    return loads.records_table(warehouse).read()


def stream_round_totals(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count surprises and favourite wins per round, updating the totals as odds are corrected."""
    landing, warehouse = _prepare_replay(spark, source, "odds_batches")
    loads.keep_round_totals(landing, warehouse, rules).awaitTermination()
    return loads.round_totals_table(warehouse).read()


def stream_decode_health(
    spark: SparkSession, source: Source, secret: Secrets = SITE.secret
) -> DataFrame:
    """Return the hourly decode failure rate of the feeds, with an alert flag for high rates."""
    landing, warehouse = _prepare_replay(spark, source, "payloads")
    monitors.monitor_decode_health(landing, warehouse, secret).awaitTermination()
    return monitors.read_monitor_results(warehouse, "decode_health")


def stream_uncaptured_links(
    spark: SparkSession, source: Source, base_url: str = SITE.base_url
) -> DataFrame:
    """Return the queue of listed matches whose odds or score was not captured within an hour."""
    landing, warehouse = _prepare_replay(spark, source, "listing_pages", "payloads")
    monitors.monitor_uncaptured_links(landing, warehouse, base_url).awaitTermination()
    return monitors.read_monitor_results(warehouse, "uncaptured_links")


def stream_price_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Return one alert per match and outcome whose price shortened by 10% or more since opening."""
    landing, warehouse = _prepare_replay(spark, source, "odds_batches")
    monitors.watch_prices(landing, warehouse).awaitTermination()
    return monitors.read_monitor_results(warehouse, "price_alerts")


def stream_capture_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize captured responses into page visits, flagging those with both odds and score."""
    landing, warehouse = _prepare_replay(spark, source, "payloads")
    monitors.watch_visits(landing, warehouse).awaitTermination()
    return monitors.read_monitor_results(warehouse, "capture_visits")
