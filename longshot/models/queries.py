"""Query entry points that fit ratings and models to a data folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from longshot.defaults import GOALS_KNOWN_UNTIL, RUNNING_SEASON
from longshot.ingest import batches
from longshot.models import (
    anomalies,
    elo,
    forecasts,
    goals,
    graphs,
    market,
    name_links,
    profiles,
    projections,
    significance,
)
from longshot.settings import DEFAULT_RULES, Rules
from longshot.sources.dataset import Dataset, Source


def club_elo_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each club's Elo rating per league from all its results in chronological order."""
    return elo.elo_ratings(Dataset.of(spark, source).fixtures)


def market_club_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate club strengths and home advantage per season from opening prices."""
    return market.market_ratings(Dataset.of(spark, source).odds_without_scores)


def giant_killer_rank(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank giant killers by PageRank, so that upsetting another giant killer counts for more."""
    return graphs.giant_killer_rank(Dataset.of(spark, source).odds, rules)


def fallen_giant_significance(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Test whether each club suffered significantly more surprises than opening prices imply."""
    return significance.fall_significance(Dataset.of(spark, source).odds, rules)


def simulate_season_outcomes(
    spark: SparkSession, source: Source, season: str = RUNNING_SEASON
) -> DataFrame:
    """Project each club's expected final points and probabilities of finishing first and last."""
    return projections.project_season(Dataset.of(spark, source).fixtures, season)


def club_pools(spark: SparkSession, source: Source) -> DataFrame:
    """Group clubs connected by matches into pools, within which ratings are comparable."""
    return graphs.club_pools(Dataset.of(spark, source).fixtures)


def predict_surprises(
    spark: SparkSession,
    source: Source,
    from_season: str = RUNNING_SEASON,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the surprise probability of each current-season match, training on past seasons."""
    return forecasts.predict_surprises(
        Dataset.of(spark, source).odds, from_season, rules
    )


def predict_goals(
    spark: SparkSession, source: Source, known_until: datetime = GOALS_KNOWN_UNTIL
) -> DataFrame:
    """Predict expected goals for later fixtures from attack and defence in earlier results."""
    return goals.expected_goals(Dataset.of(spark, source).fixtures, known_until)


def predict_closing_prices(
    spark: SparkSession, source: Source, from_season: str = RUNNING_SEASON
) -> DataFrame:
    """Predict the current season's closing prices, to help decide whether to bet early or late."""
    return forecasts.predict_closing_prices(Dataset.of(spark, source).odds, from_season)


def recalibrate_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a monotonic calibration curve from opening price to each outcome's probability."""
    return forecasts.recalibrate_prices(Dataset.of(spark, source).odds)


def cluster_club_seasons(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster club seasons into five profiles by implied probability, win rate and fall rate."""
    seasons = profiles.club_seasons(Dataset.of(spark, source).odds, rules=rules)
    return profiles.with_profiles(seasons)


def detect_suspicious_prices(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find stored and landed odds records with typos, swapped sides or abnormal drift."""
    dataset = Dataset.of(spark, source)
    records = batches.clean_batches(dataset.odds_batches).distinct()
    return anomalies.suspicious_prices(dataset.odds, records, rules=rules)


def learn_team_name_links(spark: SparkSession, source: Source) -> DataFrame:
    """Learn an alias table for both sources, to replace the manually maintained one."""
    dataset = Dataset.of(spark, source)
    fixtures = name_links.feed_fixtures(dataset.fixtures, dataset.fixture_responses)
    return name_links.learn_name_links(
        fixtures, dataset.odds_without_scores, dataset.team_aliases
    )
