"""Round labels, seasons, competition names and surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from longshot.functions.numbers import parse_integer

_LABEL_SEPARATOR = " - "

# Leagues whose competition slug on the odds site differs from their lowercased name.
_RENAMED_LEAGUES = {"epl": "premier-league", "ligue1": "ligue-1", "seriea": "serie-a"}


def round_stage(label: Column) -> Column:
    """Extract the stage, e.g. 'Group 12' from 'Group 12 - 07'."""
    return F.split_part(label, F.lit(_LABEL_SEPARATOR), F.lit(1))


def round_token(label: Column) -> Column:
    """Extract the round token, e.g. '07' from 'Group 12 - 07'; empty if there is no separator."""
    return F.split_part(label, F.lit(_LABEL_SEPARATOR), F.lit(2))


def round_number(label: Column) -> Column:
    """7 of 'Group 12 - 07'; null for 'Relegation Round' and 'Play-offs - Final'."""
    return parse_integer(round_token(label))


def season_label(year: Column) -> Column:
    """Format a start year as a season label, e.g. '2025-2026' for 2025."""
    return F.concat(
        year.cast("string"), F.lit("-"), (year.cast("long") + 1).cast("string")
    )


def season_start(season: Column) -> Column:
    """Extract the start year, e.g. 2025 from '2025-2026'; 0 if there is no leading year."""
    return F.coalesce(
        F.regexp_extract(season, "^[0-9]{4}", 0).try_cast("int"), F.lit(0)
    )


def competition_slug(league: Column) -> Column:
    """Map a league name from the fixture feed to the odds site's competition slug."""
    lowercase_name = F.lower(league)
    slug_overrides = F.create_map(
        *(F.lit(name) for pair in _RENAMED_LEAGUES.items() for name in pair)
    )
    return F.coalesce(F.try_element_at(slug_overrides, lowercase_name), lowercase_name)


def surrogate_key(*columns: str) -> Column:
    """Hash the string ``columns`` into a deterministic, non-negative surrogate key.

    The key is the first 60 bits of an MD5 digest, which any database can reproduce. Values are
    length-prefixed so that ('ab', 'c'), ('a', 'bc') and nulls do not collide.
    """
    parts = (
        F.coalesce(F.concat(F.length(name), F.lit(":"), name), F.lit("-"))
        for name in columns
    )
    return F.conv(F.substring(F.md5(F.concat(*parts)), 1, 15), 16, 10).cast("long")
