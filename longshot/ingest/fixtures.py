"""Extract fixture rows from feed responses. Invalid records are rejected without failing the job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.functions.documents import (
    ROOT,
    at,
    json_integer,
    json_string,
    parse_document,
)
from longshot.functions.labels import season_label
from longshot.functions.times import epoch_to_timestamp, weekday_name
from longshot.operators.keyed import latest_per_key
from longshot.operators.reshape import with_computed
from longshot.schemas import FIXTURE_KEY, GOALS, TEAMS
from longshot.session import is_small

RECORD_KEY = ("response_id", "position")
# Ordering columns for records of the same fixture; the highest value is the latest.
FEED_ORDER = ("fetched_at", "response_id", "position")

_RESPONSE_COLUMNS = ("response_id", "league", "year", "fetched_at")
# JSON path of each field within an element of the response array.
_FIELD_PATHS = {
    "round": ("league", "round"),
    "date": ("fixture", "timestamp"),
    "home_team": ("teams", "home", "name"),
    "away_team": ("teams", "away", "name"),
    "home_goals": ("goals", "home"),
    "away_goals": ("goals", "away"),
}


def scan_fixture_responses(responses: DataFrame) -> DataFrame:
    """Explode each response array into one row per ``element``, with a 1-based ``position``.

    An unreadable response produces a single row at position 0, with a ``reason`` and its
    ``raw`` body. An empty array produces no rows.
    """
    succeeded = F.col("http_status").eqNullSafe(200)
    document = F.col("document")
    elements = F.col("elements")
    reason = F.col("reason")
    response_error = (
        F.when(~succeeded, "bad_status")
        .when(document.isNull(), "not_json")
        .when(elements.isNull(), "no_array")
    )
    parsed = parse_document(F.when(succeeded, F.col("body")), responses.sparkSession)
    return (
        responses.withColumn("document", parsed)
        .withColumn(
            "elements", at(document, ROOT, "response", as_type="array<variant>")
        )
        .withColumn("reason", response_error)
        .withColumn("raw", F.when(reason.isNotNull(), F.col("body")))
        .select(
            *_RESPONSE_COLUMNS,
            "reason",
            "raw",
            F.posexplode_outer(elements).alias("index", "element"),
        )
        .where(F.col("index").isNotNull() | reason.isNotNull())
        .withColumn("position", F.coalesce(F.col("index") + 1, F.lit(0)))
        .drop("index")
    )


def validate_fixture_records(responses: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Parse and validate the fields of each record from ``scan_fixture_responses``.

    ``reason`` is null for a valid fixture; otherwise it names the first validation error and
    ``raw`` holds the offending text. Duplicate responses produce duplicate rows.
    """
    element = F.col("element")
    fields = {name: at(element, *path) for name, path in _FIELD_PATHS.items()}
    typed = with_computed(
        scan_fixture_responses(responses).withColumns(fields),
        **{name: json_string(F.col(name)) for name in ("round", *TEAMS)},
        **{name: json_integer(F.col(name), "int") for name in GOALS},
        date=json_integer(F.col("date")),
    ).withColumn("date", epoch_to_timestamp(F.col("date"), time_zone))
    field_error = (
        F.when(F.isnull("round"), "bad_round")
        .when(F.isnull("date"), "bad_time")
        .when(F.isnull("home_team") | F.isnull("away_team"), "bad_team")
    )
    raw = F.coalesce("raw", F.when(field_error.isNotNull(), F.to_json(element)))
    return typed.withColumns(
        {"reason": F.coalesce("reason", field_error), "raw": raw}
    ).drop("element")


def flatten_fixtures(records: DataFrame) -> DataFrame:
    """Return records that passed validation as fixture rows, keeping the feed's team names."""
    return records.where(F.isnull("reason")).select(
        *RECORD_KEY,
        "fetched_at",
        weekday_name(F.col("date")).alias("weekday"),
        "round",
        "date",
        "home_team",
        "home_goals",
        "away_goals",
        "away_team",
        "league",
        season_label(F.col("year")).alias("season"),
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return deduplicated records that failed validation, with their reason and raw text."""
    return (
        records.where(F.isnotnull("reason"))
        .select(*RECORD_KEY, "league", "year", "reason", "fetched_at", "raw")
        .dropDuplicates(list(RECORD_KEY))
    )


def normalize_team_names(
    fixtures: DataFrame, aliases: DataFrame, team_columns: Sequence[str] = TEAMS
) -> DataFrame:
    """Replace team aliases with canonical names. Aliases are not resolved transitively."""
    columns = fixtures.columns
    for team_column in team_columns:
        lookup = aliases.select(
            F.col("alias").alias(team_column), F.col("team").alias("known_as")
        )
        fixtures = (
            fixtures.join(lookup, team_column, "left")
            .withColumn(team_column, F.coalesce("known_as", team_column))
            .select(*columns)
        )
    return fixtures


def extract_fixtures(
    responses: DataFrame, aliases: DataFrame, time_zone: str = "UTC"
) -> DataFrame:
    """Extract the valid fixtures from every response, with normalised team names.

    Responses are deduplicated after parsing, to shuffle narrow rows instead of response bodies.
    """
    fixtures = flatten_fixtures(
        validate_fixture_records(responses, time_zone)
    ).distinct()
    return normalize_team_names(fixtures, aliases)


def latest_fixtures(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the latest valid record for each fixture, with its ``first_seen_at``.

    Two spellings may map to the same team, so deduplication runs after the alias joins. The feed
    resends whole seasons daily, so it also runs before the joins when they require a shuffle.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return latest_per_key(
            df, FIXTURE_KEY, FEED_ORDER, first_seen_at=F.min("first_seen_at")
        )

    fixtures = flatten_fixtures(records).withColumn(
        "first_seen_at", F.col("fetched_at")
    )
    if is_small(aliases):
        return deduplicate(normalize_team_names(fixtures, F.broadcast(aliases)))
    return deduplicate(normalize_team_names(deduplicate(fixtures), aliases))
