"""Extract prices for all bookmakers in an odds document, not just the one whose odds are stored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.functions.documents import at, parse_document
from longshot.functions.numbers import parse_price
from longshot.functions.urls import ODDS
from longshot.ingest.odds import MARKET_PATH, OUTCOME_KEYS, PRICE_OBJECTS
from longshot.ingest.payloads import get_latest_documents
from longshot.operators.reshape import with_computed
from longshot.settings import Secrets

_QUOTE_SCHEMA = ", ".join(f"`{key}`: string" for key in OUTCOME_KEYS)
_MARKET_SCHEMA = ", ".join(
    f"{key}: map<string, struct<{_QUOTE_SCHEMA}>>" for key in PRICE_OBJECTS
)


def explode_bookmaker_quotes(documents: DataFrame) -> DataFrame:
    """Explode ``odds_doc`` into one row per ``bookie_id``, with its six prices.

    A malformed entry nulls only its own prices. A match's rows stay in the same partition as
    its document, so regrouping them by match needs no shuffle.
    """
    market = F.col("market")
    parsed = parse_document(F.col("odds_doc"), documents.sparkSession)
    market_struct = at(parsed, *MARKET_PATH, as_type=f"struct<{_MARKET_SCHEMA}>")
    bookie_ids = (
        F.coalesce(F.map_keys(market[key]), F.array()) for key in PRICE_OBJECTS
    )
    quotes = {key: F.try_element_at(market[key], "bookie_id") for key in PRICE_OBJECTS}
    prices = {
        name: parse_price(F.col(key)[outcome])
        for key, names in PRICE_OBJECTS.items()
        for outcome, name in zip(OUTCOME_KEYS, names)
    }
    exploded = (
        documents.withColumn("market", market_struct)
        .withColumn("bookie_id", F.explode(F.array_union(*bookie_ids)))
        .withColumns(quotes)
    )
    return with_computed(exploded, **prices).drop("odds_doc", "market", *quotes)


def get_latest_quotes(payloads: DataFrame, secret: Secrets) -> DataFrame:
    """Return bookmaker quotes from the latest odds document of each match URL, linked or not."""
    documents = get_latest_documents(payloads, secret, [ODDS])
    return explode_bookmaker_quotes(documents.select("match_url", "odds_doc"))
