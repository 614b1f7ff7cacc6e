"""Parse and classify the odds site's URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ODDS = "odds"
SCORE = "score"

# Response URL substrings that identify data feeds, and the odds and score feeds in particular.
_FEED_URL_MARKER = ".dat"
_ODDS_URL_MARKER = "match-event"
_SCORE_URL_MARKER = "postmatch-score"


def is_feed(response_url: Column) -> Column:
    """Return whether a captured response is one of the site's encrypted data feeds."""
    return response_url.contains(_FEED_URL_MARKER)


def document_kind(response_url: Column) -> Column:
    """Classify a feed URL as ``ODDS`` or ``SCORE``; null for any other URL."""
    kind = F.when(response_url.contains(_ODDS_URL_MARKER), ODDS)
    return F.when(
        is_feed(response_url),
        kind.when(response_url.contains(_SCORE_URL_MARKER), SCORE),
    )


def match_id(match_url: Column) -> Column:
    """Extract the id: 'Ab12Cd34' from 'https://host/football/country/league/home-away-Ab12Cd34/'.

    Returns an empty string if the URL ends at the league path.
    """
    page = F.element_at(F.split(match_url, "/", 7), -1)
    return F.substring_index(F.substring_index(page, "-", -1), "/", 1)
