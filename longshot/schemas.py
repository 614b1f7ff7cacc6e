"""Schemas and keys for the lookup, stored and landing tables."""

from datetime import datetime

from pyspark.sql.types import (
    DataType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
TIME = TimestampNTZType()

OUTCOMES = ("home", "draw", "away")
OPENING = ("home_win_opening", "draw_opening", "away_win_opening")
CLOSING = ("home_win_closing", "draw_closing", "away_win_closing")
SNAPSHOTS = {"opening": OPENING, "closing": CLOSING}
WIN_PRICES = ("home_win_opening", "away_win_opening")
PRICES = OPENING + CLOSING
SCORES = ("home_score", "away_score")
GOALS = ("home_goals", "away_goals")
TEAMS = ("home_team", "away_team")

FIXTURE_KEY = ("season", "round", "home_team", "away_team")
ODDS_KEY = ("id",)
# Join key between the fixture feed and the odds site, which share no other match identifier.
PAIRING_KEY = ("season", "home_team", "away_team")

# Placeholder opening and closing time for odds records with malformed source documents.
SENTINEL_TIME = datetime(1899, 1, 1)


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _odds_record(price_type: DataType, score_type: DataType) -> dict[str, DataType]:
    return {
        **dict.fromkeys(("id", "bookie", "competition", "season", *TEAMS), TEXT),
        **dict.fromkeys(("opening_time", "closing_time"), TIME),
        **dict.fromkeys(PRICES, price_type),
        **dict.fromkeys(SCORES, score_type),
    }


LEAGUES = struct_of(league_key=TEXT, league=TEXT, competition=TEXT, country=TEXT)
BOOKMAKERS = struct_of(bookie_id=TEXT, bookie=TEXT)
TEAM_ALIASES = struct_of(alias=TEXT, team=TEXT)

FIXTURES = struct_of(
    weekday=TEXT,
    round=TEXT,
    date=TIME,
    home_team=TEXT,
    home_goals=INT,
    away_goals=INT,
    away_team=TEXT,
    league=TEXT,
    season=TEXT,
    inserted_at=TIME,
    updated_at=TIME,
)
ODDS = struct_of(**_odds_record(FLOAT, INT), inserted_at=TIME, updated_at=TIME)
# Imported odds tables store scores as strings.
IMPORTED_ODDS = struct_of(
    **_odds_record(FLOAT, TEXT), inserted_at=TIME, updated_at=TIME
)

FIXTURE_RESPONSES = struct_of(
    response_id=LONG, league=TEXT, year=INT, fetched_at=TIME, http_status=INT, body=TEXT
)
LISTING_PAGES = struct_of(
    listing_id=LONG,
    competition=TEXT,
    season=TEXT,
    url=TEXT,
    page_no=INT,
    fetched_at=TIME,
    html=TEXT,
)
PAYLOADS = struct_of(
    seq=LONG, match_url=TEXT, response_url=TEXT, captured_at=TIME, body=TEXT
)
ODDS_BATCHES = struct_of(seq=LONG, batch_at=TIME, **_odds_record(TEXT, TEXT))

# Fetch timestamp column of each landing table.
LANDED_AT = {
    "fixture_responses": "fetched_at",
    "listing_pages": "fetched_at",
    "payloads": "captured_at",
    "odds_batches": "batch_at",
}
INPUT_TABLES = {
    "leagues": LEAGUES,
    "bookmakers": BOOKMAKERS,
    "team_aliases": TEAM_ALIASES,
    "fixtures": FIXTURES,
    "historical_odds": IMPORTED_ODDS,
    "fixture_responses": FIXTURE_RESPONSES,
    "listing_pages": LISTING_PAGES,
    "payloads": PAYLOADS,
    "odds_batches": ODDS_BATCHES,
}
