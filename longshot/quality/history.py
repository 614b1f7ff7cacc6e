"""Change history that upserts overwrite, reconstructed from the landed data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.functions.prices import known
from longshot.ingest.fixtures import FEED_ORDER, RECORD_KEY
from longshot.operators.keyed import latest_per_key
from longshot.operators.ordered import following, ordered_groups, previous, running_sum
from longshot.schemas import CLOSING, FIXTURE_KEY, GOALS, SCORES
from longshot.session import materialize

ODDS_HISTORY = "odds_version_history"


def fixture_changes(stored: DataFrame, feed_records: DataFrame) -> DataFrame:
    """Return the feed records that add a fixture or change its kick-off or goals.

    Each includes the previous values. A fixture's stored row, if any, precedes its feed records.
    """
    tracked = ("date", *GOALS)
    incoming = materialize(feed_records.select(*FIXTURE_KEY, *FEED_ORDER, *tracked))
    min_season, max_season = incoming.agg(F.min("season"), F.max("season")).first()
    baseline = stored.where(F.col("season").between(min_season, max_season)).select(
        *FIXTURE_KEY, *tracked
    )
    versions = incoming.unionByName(baseline, allowMissingColumns=True)
    histories = ordered_groups(versions, FIXTURE_KEY, FEED_ORDER)
    with_previous = histories.scan(old=previous(F.struct(*tracked)))

    old = F.col("old")
    goals_differ = F.array(*GOALS) != F.array(*(old[name] for name in GOALS))
    change_type = (
        F.when(old.isNull(), "added")
        .when(
            goals_differ & F.coalesce(*(old[name] for name in GOALS)).isNull(), "scored"
        )
        .when(goals_differ, "corrected")
        .when(F.col("date") != old["date"], "rescheduled")
    )
    return with_previous.rows.select(
        *RECORD_KEY,
        *FIXTURE_KEY,
        "fetched_at",
        change_type.alias("change_type"),
        old["date"].alias("old_date"),
        "date",
        *(old[name].alias(f"old_{name}") for name in GOALS),
        *GOALS,
    ).dropna(subset=["response_id", "change_type"])


def odds_versions(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Build a versioned (SCD Type 2) history of each match's closing prices and score.

    The stored row comes first, then the last cleaned record of each batch. An unchanged state
    does not start a new version. ``valid_to`` is null for the current version.
    """
    tracked = F.struct(*(known(name).alias(name) for name in CLOSING), *SCORES).alias(
        "tracked"
    )
    state_columns = ("id", F.col("updated_at").alias("valid_from"), tracked)
    per_batch = latest_per_key(
        records.select(*state_columns, "seq"), ["id", "valid_from"], ["seq"]
    )
    states = stored.select(*state_columns, F.lit(False).alias("is_record")).unionByName(
        per_batch.drop("seq").withColumn("is_record", F.lit(True))
    )
    versions = (
        ordered_groups(states, ["id"], ["is_record", "valid_from"])
        .scan(before=previous(F.col("tracked")))
        .where(~F.equal_null("before", "tracked"))
        .scan(version=running_sum(F.lit(1)), valid_to=following(F.col("valid_from")))
    )
    return versions.rows.select(
        "id",
        F.col("version").cast("int").alias("version"),
        "valid_from",
        "valid_to",
        "tracked.*",
    )
