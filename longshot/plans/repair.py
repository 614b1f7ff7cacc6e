"""The job that rebuilds the table of repaired matches."""

from pyspark.sql import DataFrame

from longshot.plans.fixtures import merge_twins
from longshot.quality.repairs import (
    repaired_matches,
    match_odds_to_fixtures,
    unrepaired_odds,
)
from longshot.settings import DEFAULT_RULES, Rules
from longshot.sources.warehouse import Warehouse

MATCHES_TABLE = "repaired_matches"
UNREPAIRED_ODDS = "quarantine/unrepaired_odds"


def repair_matches(
    aliases: DataFrame, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite the table of repaired matches and return it as written.

    Fixtures are deduplicated using the current ``aliases``. This job's quarantine table is
    overwritten with every rejected odds id and its reason. The base tables are never modified.
    """
    odds = warehouse.odds.read()
    matched_odds = match_odds_to_fixtures(
        odds, merge_twins(warehouse.fixtures.read(), aliases)
    )
    matches = warehouse.replace(
        MATCHES_TABLE, repaired_matches(odds, matched_odds, rules)
    )
    warehouse.replace(UNREPAIRED_ODDS, unrepaired_odds(odds, matched_odds, matches))
    return matches
