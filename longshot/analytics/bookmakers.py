"""Bookmaker comparisons. Quotes per match are bounded because they come from a single document."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from longshot.functions.documents import parse_document
from longshot.functions.matches import outcome, outcome_price
from longshot.functions.numbers import parse_score
from longshot.functions.prices import book_sum, are_valid_prices
from longshot.ingest.odds import extract_score_strings
from longshot.ingest.quotes import explode_bookmaker_quotes
from longshot.operators.ranking import exact_median
from longshot.operators.reshape import stack_columns, with_computed
from longshot.schemas import CLOSING, OUTCOMES, SCORES, SNAPSHOTS
from longshot.session import materialize
from longshot.settings import DEFAULT_RULES, Rules

# Just under 1, so that rounding error in 32-bit prices is not flagged as arbitrage.
ARBITRAGE_THRESHOLD = 0.9999


def best_prices(quotes: DataFrame) -> DataFrame:
    """Return each match's best closing price and bookmaker per outcome, with an arbitrage flag.

    Only bookmakers that price all three outcomes are included. Ties go to the lexicographically
    smallest id.
    """
    best_price_aggs = []
    for name, price in zip(OUTCOMES, CLOSING):
        best_bookie = F.min_by("bookie_id", F.struct(-F.col(price), "bookie_id"))
        best_price_aggs += [
            F.max(price).alias(f"best_{name}"),
            best_bookie.alias(f"{name}_bookie_id"),
        ]
    return (
        quotes.where(are_valid_prices(*CLOSING))
        .groupBy("match_url")
        .agg(F.count("*").alias("quotes"), *best_price_aggs)
        .withColumn("book_sum", book_sum([f"best_{name}" for name in OUTCOMES]))
        .withColumn("arbitrage", F.col("book_sum") < ARBITRAGE_THRESHOLD)
    )


def bookmaker_margins(quotes: DataFrame, bookmakers: DataFrame) -> DataFrame:
    """Aggregate book sums by bookmaker and snapshot, absolute and relative to each match's mean."""
    book_sums = [
        F.when(are_valid_prices(*prices), book_sum(prices))
        for prices in SNAPSHOTS.values()
    ]
    market_mean = F.avg("book_sum").over(Window.partitionBy("match_url", "snapshot"))
    margins = materialize(
        quotes.select(
            "match_url",
            "bookie_id",
            stack_columns(snapshot=list(SNAPSHOTS), book_sum=book_sums),
        )
        .where(F.isnotnull("book_sum"))
        .withColumn("relative_cost", F.col("book_sum") / market_mean)
        .drop("match_url")
    )
    keys = ["bookie_id", "snapshot"]
    return (
        margins.groupBy(*keys)
        .agg(
            F.count("*").alias("quotes"),
            F.avg("book_sum").alias("mean_book_sum"),
            F.avg("relative_cost").alias("relative_cost"),
        )
        .join(exact_median(margins, keys, "book_sum"), keys)
        .join(bookmakers, "bookie_id", "left")
        .withColumnRenamed("median", "median_book_sum")
        .select(
            *keys,
            "bookie",
            "quotes",
            "mean_book_sum",
            "median_book_sum",
            "relative_cost",
        )
    )


def consensus_surprises(
    documents: DataFrame, bookie_id: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag whether each result was a surprise at most bookmakers, and at ``bookie_id``."""
    parsed_score = parse_document(F.col("score_doc"), documents.sparkSession)
    parsed_docs = documents.withColumn("score", parsed_score)
    docs_with_scores = with_computed(
        parsed_docs.withColumns(extract_score_strings(F.col("score"))).select(
            "match_url", "odds_doc", *SCORES
        ),
        **{name: parse_score(F.col(name)) for name in SCORES},
    )
    is_surprise = F.col("price") >= rules.surprise_price
    is_bookie_surprise = F.max(F.when(F.col("bookie_id") == bookie_id, is_surprise))
    return (
        with_computed(
            explode_bookmaker_quotes(docs_with_scores.dropna()),
            outcome=outcome(),
            price=outcome_price(),
        )
        .where(are_valid_prices("price"))
        .groupBy("match_url", "outcome")
        .agg(
            F.count("*").alias("quotes"),
            F.count_if(is_surprise).alias("surprised"),
            F.median(F.col("price").cast("double")).alias("median_price"),
            (F.count_if(is_surprise) * 2 > F.count("*")).alias("consensus"),
            is_bookie_surprise.alias(f"surprise_at_{bookie_id}"),
        )
    )
