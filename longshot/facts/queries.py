"""Queries that build the staging tables, fact tables and intermediate results from stored data.

The six tables are written to a scratch warehouse and read back. Fact tables are returned
unpivoted, so their schemas do not depend on the data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from longshot.facts.matches import (
    aggregate_match_counts,
    build_flagged_matches,
    aggregate_with_surprise_details,
    join_rounds,
    aggregate_by_label,
    round_totals,
    with_round_surprises,
)
from longshot.operators.reshape import unpivot_counts
from longshot.schemas import ODDS
from longshot.session import materialize
from longshot.settings import DEFAULT_RULES, Rules
from longshot.sources.dataset import Dataset, Source
from longshot.sources.warehouse import Warehouse


def _get_match_counts(dataset: Dataset, rules: Rules) -> DataFrame:
    return aggregate_match_counts(dataset.odds, dataset.fixtures, rules)


def join_odds_fixtures(spark: SparkSession, source: Source) -> DataFrame:
    """Every odds row, prices included, with the round of each fixture that it pairs with."""
    dataset = Dataset.of(spark, source)
    return join_rounds(dataset.odds, dataset.fixtures).select(
        *ODDS.names, "round_label", "round"
    )


def flag_matches(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Every match with its round, its flags, its fallen giant and the surprises of its round."""
    dataset = Dataset.of(spark, source)
    return with_round_surprises(
        build_flagged_matches(dataset.odds, dataset.fixtures, rules)
    ).select(
        "id",
        "round_label",
        "competition",
        "season",
        "round",
        "surprise",
        "fallen_giant",
        "favourite_won",
        "round_surprises",
    )


def sum_per_round(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Matches, surprises and favourite wins per round number, summed over parallel groups."""
    return round_totals(
        aggregate_by_label(_get_match_counts(Dataset.of(spark, source), rules))
    )
