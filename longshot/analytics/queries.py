"""Analytics queries that run against a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from longshot.analytics import bookmakers, clubs, prices, surprises
from longshot.defaults import SITE, STORED_AS_OF
from longshot.facts.matches import (
    aggregate_match_counts,
    aggregate_with_surprise_details,
    aggregate_by_label,
)
from longshot.ingest import batches
from longshot.ingest.payloads import get_latest_documents
from longshot.ingest.quotes import get_latest_quotes
from longshot.settings import DEFAULT_RULES, OddsSite, Rules, Secrets
from longshot.sources.dataset import Dataset, Source


def surprise_rollup(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare observed and expected surprises by competition, by season, by both and overall."""
    return surprises.surprise_rollup(Dataset.of(spark, source).odds, rules)


def threshold_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Count each competition's surprises and favourite wins across a range of thresholds."""
    return surprises.threshold_sweep(Dataset.of(spark, source).odds)


def biggest_surprises(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ten highest-priced surprises in each competition, across all seasons."""
    return surprises.biggest_surprises(Dataset.of(spark, source).odds, rules=rules)


def surprises_by_rest_days(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the surprise rate by the favourite's rest days, to show the effect of short rest."""
    dataset = Dataset.of(spark, source)
    return surprises.surprises_by_rest_days(dataset.odds, dataset.fixtures, rules)


def next_fixtures(
    spark: SparkSession, source: Source, as_of: datetime = STORED_AS_OF, count: int = 50
) -> DataFrame:
    """Return the upcoming fixtures for each league and season."""
    return clubs.next_fixtures(Dataset.of(spark, source).fixtures, as_of, count)


def league_standings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the league standings after each round."""
    return clubs.league_standings(Dataset.of(spark, source).fixtures)


def club_form(spark: SparkSession, source: Source) -> DataFrame:
    """Compute both clubs' form (last five results) before each played or upcoming fixture."""
    return clubs.club_form(Dataset.of(spark, source).fixtures)


def favourite_streaks(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each club's record as clear favourite, with its longest and current win streaks."""
    return clubs.favourite_streaks(Dataset.of(spark, source).odds, rules)


def price_movement(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise price movement between opening and closing, per competition and season."""
    return prices.price_movement(Dataset.of(spark, source).odds_without_scores)


def price_calibration(spark: SparkSession, source: Source) -> DataFrame:
    """Compare implied probabilities with hit rates by price band, to reveal long-shot bias."""
    return prices.price_calibration(Dataset.of(spark, source).odds)


def forecast_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Score opening and closing prices as forecasts, per competition and season."""
    return prices.forecast_accuracy(Dataset.of(spark, source).odds)


def flat_stake_returns(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute returns and maximum drawdown from backing every favourite, underdog or long shot."""
    return prices.flat_stake_returns(Dataset.of(spark, source).odds, rules)


def fair_probabilities(spark: SparkSession, source: Source) -> DataFrame:
    """Compute margin-free probabilities per match, removing the margin mostly from long shots."""
    return prices.fair_probabilities(Dataset.of(spark, source).odds_without_scores)


def approx_price_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate opening price quantiles per competition and overall, to show how rare 4.0 is."""
    return prices.price_quantiles(Dataset.of(spark, source).odds_without_scores)


def prices_before_kickoff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the prices as of one, three and seven days before each kick-off."""
    dataset = Dataset.of(spark, source)
    return prices.prices_before_kickoff(
        batches.clean_batches(dataset.odds_batches), dataset.fixtures
    )


def best_prices(
    spark: SparkSession, source: Source, secret: Secrets = SITE.secret
) -> DataFrame:
    """Return the best closing price per outcome across bookmakers, with an arbitrage flag."""
    return bookmakers.best_prices(
        get_latest_quotes(Dataset.of(spark, source).payloads, secret)
    )


def bookmaker_margins(
    spark: SparkSession, source: Source, secret: Secrets = SITE.secret
) -> DataFrame:
    """Compute each bookmaker's opening and closing margins, to help choose which one to ingest."""
    dataset = Dataset.of(spark, source)
    return bookmakers.bookmaker_margins(
        get_latest_quotes(dataset.payloads, secret), dataset.bookmakers
    )


def consensus_surprises(
    spark: SparkSession,
    source: Source,
    site: OddsSite = SITE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Flag whether each result was a surprise market-wide or only at the configured bookmaker."""
    documents = get_latest_documents(Dataset.of(spark, source).payloads, site.secret)
    return bookmakers.consensus_surprises(documents, site.bookmaker.id, rules)
