"""Build one bookmaker's odds record for each linked match from its odds and score documents."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshot.functions.documents import (
    ROOT,
    at,
    json_number,
    parse_document,
    path_fault,
)
from longshot.functions.times import epoch_to_timestamp, timestamp_literal
from longshot.functions.urls import match_id
from longshot.ingest.batches import coerce_numerics
from longshot.ingest.listings import extract_match_links, get_latest_links
from longshot.ingest.payloads import get_latest_documents
from longshot.operators.reshape import with_computed
from longshot.schemas import CLOSING, ODDS, OPENING, PRICES, SCORES, SENTINEL_TIME
from longshot.settings import Bookmaker, OddsSite

COMPLETE, NO_SCORE, SENTINEL, DROPPED = STATUSES = (
    "complete",
    "no_score",
    "sentinel",
    "dropped",
)

# JSON keys in the site's documents: the path to the full-time home/draw/away market, its
# per-bookmaker price and timestamp objects, the outcomes, the outcome whose timestamps are
# stored, and the two scores.
MARKET_PATH = (ROOT, "d", "oddsdata", "back", "E-1-2-0-0-0")
PRICE_OBJECTS = {"openingOdd": OPENING, "odds": CLOSING}
TIME_OBJECTS = {"changeTime": "closing_time", "openingChangeTime": "opening_time"}
OUTCOME_KEYS = ("0", "1", "2")
TIMED_OUTCOME = "0"
RESULT_PATH = (ROOT, "d")
RESULT_KEYS = dict(zip(SCORES, ("homeResult", "awayResult")))

RECORD_COLUMNS = tuple(
    name for name in ODDS.names if name not in ("inserted_at", "updated_at")
)
DROPPED_COLUMNS = (
    "match_url",
    "reason",
    "competition",
    "season",
    "odds_seq",
    "score_seq",
)


def join_documents(links: DataFrame, documents: DataFrame) -> DataFrame:
    """Left join links to documents. Both sides are unique per URL, so there is no key skew."""
    return links.join(documents, "match_url", "left")


def build_linked_matches(
    pages: DataFrame, payloads: DataFrame, site: OddsSite
) -> DataFrame:
    """Return the latest link for each match, joined to its latest documents, if any."""
    links = get_latest_links(extract_match_links(pages, site.base_url))
    return join_documents(links, get_latest_documents(payloads, site.secret))


def extract_score_strings(score_document: Column) -> dict[str, Column]:
    """Extract both scores from a parsed document as strings, accepting JSON strings or numbers."""
    return {
        name: at(score_document, *RESULT_PATH, key, as_type="string")
        for name, key in RESULT_KEYS.items()
    }


def classify_matches(matches: DataFrame, bookmaker: Bookmaker) -> DataFrame:
    """Replace ``odds_doc`` and ``score_doc`` with a ``status``, timestamps, prices and scores.

    The status depends on document structure, not values. A match with a missing document or key
    is ``DROPPED`` with a ``reason``, unless only the result is missing (``NO_SCORE``). A type
    mismatch where an object or timestamp is expected produces a ``SENTINEL`` record.
    """
    return classify_summaries(summarize_documents(matches, bookmaker))


def summarize_documents(documents: DataFrame, bookmaker: Bookmaker) -> DataFrame:
    """Replace ``odds_doc`` and ``score_doc`` with compact ``odds`` and ``score`` structs.

    Each struct holds the values needed for a record and the first validation error (``fault``).
    It is null when its document is null, and is independent of the other document.
    """
    prices = {
        name: at(F.col(f"{key}_quote"), outcome, as_type="string")
        for key, names in PRICE_OBJECTS.items()
        for outcome, name in zip(OUTCOME_KEYS, names)
    }
    timestamps = {name: F.col(name) for name in TIME_OBJECTS.values()}
    fields_by_kind = {
        "odds": {"fault": _odds_error(bookmaker.id), "content_fault": _content_error()}
        | timestamps
        | prices,
        "score": {"fault": _score_error()} | extract_score_strings(F.col("score")),
    }
    summaries = {
        kind: F.when(F.isnotnull(f"{kind}_doc"), _named_struct(fields))
        for kind, fields in fields_by_kind.items()
    }
    passthrough_columns = (
        name for name in documents.columns if name not in ("odds_doc", "score_doc")
    )
    parsed = with_computed(
        _with_parsed_documents(documents, bookmaker.id), market=F.col("market")
    )
    return with_computed(parsed, **summaries).select(*passthrough_columns, *summaries)


def classify_summaries(summaries: DataFrame) -> DataFrame:
    """Classify the output of ``summarize_documents``, as described in ``classify_matches``."""
    status_or_reason = F.col("verdict")
    values = {name: F.col("odds")[name] for name in (*TIME_OBJECTS.values(), *PRICES)}
    values |= {name: F.col("score")[name] for name in SCORES}
    classified = with_computed(summaries, verdict=_status_or_drop_reason()).withColumns(
        values
    )

    has_prices = status_or_reason.isin(COMPLETE, NO_SCORE)
    is_retained = has_prices | (status_or_reason == SENTINEL)
    sentinel_time = F.when(
        status_or_reason == SENTINEL, timestamp_literal(SENTINEL_TIME)
    )
    return coerce_numerics(classified).select(
        *(name for name in summaries.columns if name not in ("odds", "score")),
        F.when(is_retained, status_or_reason).otherwise(DROPPED).alias("status"),
        F.when(~is_retained, status_or_reason).alias("reason"),
        *(
            F.when(has_prices, F.col(name)).otherwise(sentinel_time).alias(name)
            for name in TIME_OBJECTS.values()
        ),
        *(F.when(has_prices, F.col(name)).alias(name) for name in PRICES),
        *(
            F.when(status_or_reason == COMPLETE, F.col(name)).alias(name)
            for name in SCORES
        ),
    )


def _named_struct(fields: dict[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _with_parsed_documents(matches: DataFrame, bookie_id: str) -> DataFrame:
    """Add parsed ``odds``, ``score`` and ``market``, plus the bookmaker's quotes and timestamps."""
    market = F.col("market")
    spark = matches.sparkSession
    documents = {
        kind: parse_document(F.col(f"{kind}_doc"), spark) for kind in ("odds", "score")
    }
    quotes = {f"{key}_quote": at(market, key, bookie_id) for key in PRICE_OBJECTS}
    epoch_seconds = {
        name: json_number(at(market, key, bookie_id, TIMED_OUTCOME))
        for key, name in TIME_OBJECTS.items()
    }
    return (
        matches.withColumns(documents)
        .withColumn("market", at(F.col("odds"), *MARKET_PATH))
        .withColumns(quotes | epoch_seconds)
        .withColumns({name: epoch_to_timestamp(F.col(name)) for name in epoch_seconds})
    )


def _status_or_drop_reason() -> Column:
    """Return a match's status, or its drop reason if dropped. The first error takes precedence."""
    odds_error = F.col("odds.fault")
    content_error = F.col("odds.content_fault")
    score_error = F.col("score.fault")
    return F.coalesce(
        F.when(F.isnull("odds"), "no_odds_document")
        .when(F.isnull("score"), "no_score_document")
        .when(score_error == "not_json", score_error),
        odds_error,
        F.when(
            (score_error == NO_SCORE) & content_error.isNotNull(),
            "no_result_and_bad_prices",
        ),
        score_error,
        content_error,
        F.lit(COMPLETE),
    )


def _odds_error(bookie_id: str) -> Column:
    """Return the first parse or path error for the bookmaker's prices and timestamps, or null."""
    odds, market = F.col("odds"), F.col("market")
    check_path = partial(path_fault, misshapen=SENTINEL)
    return F.coalesce(
        F.when(odds.isNull(), "not_json"),
        F.when(market.isNull(), check_path(odds, *MARKET_PATH, absent="no_market")),
        *(
            check_path(market, key, bookie_id, absent="no_bookmaker")
            for key in reversed(PRICE_OBJECTS)
        ),
        *(
            check_path(market, key, bookie_id, TIMED_OUTCOME, absent="no_time")
            for key in TIME_OBJECTS
        ),
    )


def _score_error() -> Column:
    """Return the first parse or path error for the two scores, or null."""
    score = F.col("score")
    check_path = partial(path_fault, misshapen=SENTINEL)
    return F.coalesce(
        F.when(score.isNull(), "not_json"),
        check_path(score, *RESULT_PATH, absent="no_score_data"),
        *(
            check_path(score, *RESULT_PATH, key, absent=NO_SCORE)
            for key in RESULT_KEYS.values()
        ),
    )


def _content_error() -> Column:
    """Check the bookmaker's timestamps, then its six prices, and return the first error or null."""
    check_path = partial(path_fault, absent="no_outcome_price", misshapen=SENTINEL)
    return F.coalesce(
        F.when(F.isnull("opening_time") | F.isnull("closing_time"), SENTINEL),
        *(
            check_path(F.col(f"{key}_quote"), outcome)
            for key in PRICE_OBJECTS
            for outcome in OUTCOME_KEYS
        ),
    )


def with_ids(classified: DataFrame, bookmaker: Bookmaker) -> DataFrame:
    """Add ``id`` and ``bookie``. If the URL has no id, a null ``reason`` becomes ``no_id``."""
    matches_with_ids = classified.withColumns(
        {"id": match_id(F.col("match_url")), "bookie": F.lit(bookmaker.name)}
    )
    return matches_with_ids.withColumn(
        "reason", F.coalesce("reason", F.when(F.col("id") == "", "no_id"))
    )


def odds_records(matches_with_ids: DataFrame) -> DataFrame:
    """Select the odds table columns for matches from ``with_ids`` that have no drop reason."""
    return matches_with_ids.where(F.isnull("reason")).select(
        "match_url", "status", *RECORD_COLUMNS
    )


def dropped_matches(classified: DataFrame) -> DataFrame:
    """Return dropped matches with their reason and payload sequence numbers for debugging."""
    return classified.where(F.isnotnull("reason")).select(*DROPPED_COLUMNS)
