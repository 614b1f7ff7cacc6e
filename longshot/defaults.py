"""Default parameters for the built-in ``(spark, source)`` queries.

They describe the example site and calendar. Jobs in ``longshot.plans`` and
``longshot.streaming`` take all of these as arguments instead.
"""

from datetime import date, datetime

from longshot.settings import Bookmaker, OddsSite, Rules, Secret

# The host, secrets and bookmakers are dummy values that only work with the example data.
SITE = OddsSite(
    base_url="https://odds.example",
    secret=Secret("fixture-password", "fixture-salt"),
    bookmaker=Bookmaker("16", "book-a"),
)
NEXT_SECRET = Secret("another-password", "fixture-salt", known_from=date(2026, 3, 1))
OTHER_BOOKMAKER_SITE = OddsSite(SITE.base_url, SITE.secret, Bookmaker("3", "book-b"))
STRICTER_RULES = Rules(surprise_price=5.0, favourite_gap=1.0)
LEAGUE_KEY = "openshires"
RUNNING_SEASON = "2025-2026"

STORED_AS_OF = datetime(2026, 2, 1)
FIRST_PUBLISHED_AT = datetime(2026, 2, 1, 6)
RUN_TIME = datetime(2026, 3, 2)
PUBLISHED_AT = datetime(2026, 3, 2, 1)
SCHEDULED_DAYS = (date(2026, 2, 27), date(2026, 3, 2))
REPLAYED_AT = datetime(2026, 3, 3)
GOALS_KNOWN_UNTIL = datetime(2025, 11, 1)
