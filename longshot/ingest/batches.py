"""Clean and deduplicate odds records already extracted by another crawl."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.functions.numbers import parse_price, parse_score
from longshot.operators.keyed import latest_per_key
from longshot.operators.reshape import with_computed
from longshot.schemas import ODDS_KEY, PRICES, SCORES

# Ordering columns for a match's cleaned records; the highest values identify the latest record.
BATCH_ORDER = ("updated_at", "seq")


def filter_valid_ids(df: DataFrame) -> DataFrame:
    """Drop records whose id is null or empty. Ids are not trimmed."""
    return df.where(F.col("id") != "")


def coerce_numerics(df: DataFrame) -> DataFrame:
    """Parse each price and score string independently. Invalid values become null."""
    parsed_prices = {name: parse_price(F.col(name)) for name in PRICES}
    return with_computed(
        df, **parsed_prices, **{name: parse_score(F.col(name)) for name in SCORES}
    )


def clean_batches(batches_df: DataFrame) -> DataFrame:
    """Drop records without an id, parse numeric columns and use the batch time as ``updated_at``.

    This is stateless, so it also works on streams and does not deduplicate.
    """
    cleaned_df = coerce_numerics(filter_valid_ids(batches_df))
    return cleaned_df.withColumn("updated_at", F.col("batch_at")).drop("batch_at")


def get_latest_records(batches_df: DataFrame) -> DataFrame:
    """Return the latest cleaned record for each match, with its ``first_seen_at``."""
    return latest_per_key(
        clean_batches(batches_df),
        ODDS_KEY,
        BATCH_ORDER,
        first_seen_at=F.min("updated_at"),
    )
