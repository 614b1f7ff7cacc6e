"""Entity resolution for team names across the fixture feed and the odds site."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshot.functions.names import fold, jaccard, trigrams
from longshot.ingest.fixtures import (
    validate_fixture_records,
    flatten_fixtures,
    normalize_team_names,
)
from longshot.models.features import fit_probability
from longshot.operators.keyed import (
    KeySet,
    join_lookup,
    latest_per_key,
    never_broadcast,
)
from longshot.operators.overlaps import overlaps
from longshot.operators.reshape import with_computed
from longshot.quality.names import MEETING_KEY, find_similar_names, meetings
from longshot.schemas import PAIRING_KEY
from longshot.session import run_concurrently, materialize

_PAIR_KEY = ["fixture_name", "odds_name"]
_FEATURES = ("spelling", "schedule")
_SIMILARITY_THRESHOLD = 0.5


def feed_fixtures(stored: DataFrame, responses: DataFrame) -> DataFrame:
    """Union stored and landed fixtures. Only landed ones still contain aliases to train on."""
    landed = flatten_fixtures(validate_fixture_records(responses))
    return stored.select(*PAIRING_KEY, "date").union(
        landed.select(*PAIRING_KEY, "date")
    )


def learn_name_links(
    fixtures: DataFrame,
    odds: DataFrame,
    aliases: DataFrame,
    min_probability: float = 0.5,
) -> DataFrame:
    """Extend ``aliases`` with learned links, one row per ``alias`` with its canonical ``team``.

    Two names are candidates if they are spelt similarly or fill the same slot in both schedules.
    A logistic regression trained on the known ``aliases`` scores each pair on ``spelling``
    (trigram overlap) and ``schedule`` (shared meetings as a fraction of those the rarer name could
    share). If a name has no meeting present in both sources, a second regression uses spelling only.

    A club's canonical name is its most frequent name on the odds site. ``source`` is 'known' for
    the input aliases, 'fixtures' for a newly linked feed name and 'odds' for a misspelling on
    the site.
    """
    occurrences = materialize(_names_by_meeting(fixtures, odds, aliases))
    name_counts = materialize(
        occurrences.groupBy("name").agg(
            F.count_if("on_site").alias("in_odds"),
            F.count_if(~F.col("on_site")).alias("in_fixtures"),
        )
    )
    pairs = materialize(
        _label_pairs(
            _build_candidate_pairs(occurrences, _with_clubs(name_counts, aliases))
        )
    )
    probabilities = run_concurrently(
        lambda: _learn_probability(pairs, _FEATURES),
        lambda: _learn_probability(pairs, ["spelling"]),
    )
    accepted = pairs.withColumn("probability", F.coalesce(*probabilities)).where(
        F.coalesce("same_club", F.col("probability") >= min_probability)
    )

    canonical_pairs = latest_per_key(
        accepted, ["fixture_name"], ["same_club", "in_odds", "odds_name"]
    )
    teams = canonical_pairs.select("fixture_name", F.col("odds_name").alias("team"))
    is_canonical = F.col("odds_name") == F.col("team")
    learned_aliases = join_lookup(accepted, teams, ["fixture_name"], "inner").select(
        F.when(is_canonical, F.col("fixture_name"))
        .otherwise(F.col("odds_name"))
        .alias("alias"),
        "team",
        F.when(is_canonical, "fixtures").otherwise("odds").alias("source"),
        "probability",
        *_FEATURES,
    )
    existing_names = aliases.select(F.explode(F.array("alias", "team")).alias("alias"))
    new_aliases = learned_aliases.join(
        existing_names.union(teams.select("team")), "alias", "anti"
    )
    known_aliases = aliases.withColumns(
        {"source": F.lit("known"), "probability": F.lit(1.0)}
    )
    deduplicated = latest_per_key(
        new_aliases, ["alias"], ["probability", "team", "source"]
    )
    return deduplicated.unionByName(known_aliases, allowMissingColumns=True)


def _names_by_meeting(
    fixtures: DataFrame, odds: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return the distinct names per meeting and source, normalising opponents by known aliases."""
    feed_meetings = normalize_team_names(
        meetings(fixtures, "date"), aliases, ["opponent"]
    )
    odds_meetings = meetings(odds, "closing_time").withColumn("on_site", F.lit(True))
    combined = feed_meetings.withColumn("on_site", F.lit(False)).unionByName(
        odds_meetings
    )
    return combined.select(
        F.xxhash64(*MEETING_KEY).alias("meeting"), "on_site", "name"
    ).distinct()


def _build_candidate_pairs(occurrences: DataFrame, names: DataFrame) -> DataFrame:
    """Build candidate pairs and their features, using exact counts of shared meetings.

    A meeting with several names in both sources is ambiguous. It gets full weight for similarly
    spelt names and is otherwise weighted by the probability that a random match is correct.
    Dissimilar names that share only such meetings have a ``schedule`` of at most 0.5 and are
    excluded, whether the meeting has two names per source or thousands.

    Pairs far outnumber names, so each name's attributes are combined first and joined once. They
    are returned as ``left_name`` for the fixtures and ``right_name`` for the odds.
    """
    is_odds = F.col("on_site")
    feed_names, odds_names = (
        names.where(F.col(count_col) > 0) for count_col in ("in_fixtures", "in_odds")
    )
    (one_to_one, contested), similar_names = run_concurrently(
        lambda: _common_meetings(occurrences),
        lambda: find_similar_names(feed_names, odds_names, _SIMILARITY_THRESHOLD),
    )
    sources = {"left": contested.where(~is_odds), "right": contested.where(is_odds)}
    shared = overlaps(
        *(
            source_df.select("name", "meeting", F.lit(1))
            for source_df in sources.values()
        )
    )
    null_similarity = F.lit(None).cast("double")
    pair_evidence = (
        one_to_one.select(*sources, "count", F.lit(True), null_similarity)
        .union(shared.direct.select(*sources, "overlap", F.lit(False), null_similarity))
        .union(
            _unambiguous_pairs(contested).select(
                *sources, F.lit(0), F.lit(True), null_similarity
            )
        )
        .union(similar_names.select(*_PAIR_KEY, F.lit(0), F.lit(True), "similarity"))
        .toDF(*sources, "shared", "proposed", "spelling")
    )
    pairs = pair_evidence.groupBy(*sources).agg(
        F.sum("shared").alias("shared"),
        *(F.max(column).alias(column) for column in ("proposed", "spelling")),
    )
    pairs = pairs.where("proposed")
    for (side, source_df), source_names in zip(
        sources.items(), (feed_names, odds_names)
    ):
        name_lookup = join_lookup(
            source_names,
            _compute_name_stats(one_to_one.select(side, "count"), source_df),
            ["name"],
        )
        attributes = F.struct(
            *(column for column in name_lookup.columns if column != "name")
        )
        name_lookup = name_lookup.select(
            F.col("name").alias(side), attributes.alias(f"{side}_name")
        )
        if shared.crowds:
            name_lookup = join_lookup(name_lookup, getattr(shared.crowds, side), [side])
        pairs = join_lookup(pairs, name_lookup, [side])
    overlap = F.col("shared")
    if shared.crowds:
        pairs = join_lookup(
            pairs, shared.crowds.between, [f"{side}_profile" for side in sources]
        )
        overlap += F.coalesce("in_crowds", F.lit(0))

    name_stats = [F.col(f"{side}_name.record") for side in sources]
    rarer_stats = F.when(
        name_stats[0].isNotNull() & name_stats[1].isNotNull(), F.least(*name_stats)
    )
    weight = F.when(F.col("spelling") >= _SIMILARITY_THRESHOLD, 1.0).otherwise(
        rarer_stats["clarity"]
    )
    spelling = F.coalesce(
        "spelling", jaccard(*(trigrams(fold(F.col(side))) for side in sources))
    )
    return with_computed(pairs, spelling=spelling).select(
        *(F.col(side).alias(name) for side, name in zip(sources, _PAIR_KEY)),
        "spelling",
        (weight * overlap / rarer_stats["meetings"]).alias("schedule"),
        *(f"{side}_name" for side in sources),
    )


def _common_meetings(occurrences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the meetings present in both sources into one-to-one and contested DataFrames.

    Most have one name per source and are aggregated to a ``count`` per ``left`` and ``right``
    name. The rest keep one row per name occurrence, with ``rivals`` holding the smaller of the two
    sources' name counts for that meeting.
    """
    is_odds, name = F.col("on_site"), F.col("name")
    meeting_stats = occurrences.groupBy("meeting").agg(
        F.least(F.count_if(is_odds), F.count_if(~is_odds)).alias("rivals"),
        (F.count("*") > 2).alias("is_contested"),
        F.max(F.when(~is_odds, name)).alias("left"),
        F.max(F.when(is_odds, name)).alias("right"),
    )
    contested_key = F.when(F.col("is_contested"), F.col("meeting")).alias("meeting")
    counts = (
        meeting_stats.where(F.col("rivals") > 0)
        .groupBy("left", "right", contested_key, "rivals")
        .count()
    )
    counts = materialize(counts)
    contested = counts.where(F.isnotnull("meeting")).select("meeting", "rivals")
    prefiltered = KeySet(contested.select("meeting"), contested.count()).matching(
        occurrences
    )
    contested_occurrences = join_lookup(
        prefiltered, never_broadcast(contested), ["meeting"], "inner"
    )
    return counts.where(F.isnull("meeting")), materialize(contested_occurrences)


def _compute_name_stats(one_to_one: DataFrame, contested: DataFrame) -> DataFrame:
    """Return a ``record`` per name with its count of common ``meetings`` and its ``clarity``.

    Clarity is the mean probability that a random match at those meetings is correct.
    """
    meeting_counts = contested.select("name", F.lit(1).alias("count"), "rivals")
    meeting_counts = meeting_counts.union(one_to_one.select("*", F.lit(1)))
    clarity = F.sum(F.col("count") / F.col("rivals")) / F.sum("count")
    stats = F.struct(F.sum("count").alias("meetings"), clarity.alias("clarity"))
    return meeting_counts.groupBy("name").agg(stats.alias("record"))


def _unambiguous_pairs(occurrences: DataFrame) -> DataFrame:
    """Pair names at meetings where one source has a single name, so pairs never outnumber names."""
    unambiguous = occurrences.where(F.col("rivals") == 1)
    feed_names, odds_names = (
        unambiguous.where(F.col("on_site") == is_odds).select(
            "meeting", F.col("name").alias(side)
        )
        for side, is_odds in (("left", False), ("right", True))
    )
    return join_lookup(
        feed_names, never_broadcast(odds_names), ["meeting"], "inner"
    ).drop("meeting")


def _with_clubs(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add each name's ``club``, if known.

    A club is identified by an alias target or by a name used in both sources. Known clubs are
    treated as distinct from each other; any other odds name may still be a misspelling.
    """
    shared_names = names.where(
        (F.col("in_odds") > 0) & (F.col("in_fixtures") > 0)
    ).select("name")
    canonical_names = (
        shared_names.union(aliases.select("team")).distinct().toDF("alias")
    )
    clubs = (
        canonical_names.join(aliases, "alias", "anti")
        .withColumn("team", F.col("alias"))
        .union(aliases)
    )
    return join_lookup(names, clubs.toDF("name", "club"), ["name"])


def _label_pairs(pairs: DataFrame) -> DataFrame:
    """Select the features, the odds name's ``in_odds`` count and a ``same_club`` label if known."""
    same_club = F.col("left_name.club") == F.col("right_name.club")
    return pairs.select(
        *_PAIR_KEY, *_FEATURES, "right_name.in_odds", same_club.alias("same_club")
    )


def _learn_probability(pairs: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Estimate the probability that both names refer to the same club.

    Without training examples, fall back to a conservative score: the squared feature mean.
    """
    differently_spelt = pairs.where(F.col("fixture_name") != F.col("odds_name"))
    training_df = differently_spelt.dropna(subset=["same_club", *feature_cols])
    feature_mean = sum(map(F.col, feature_cols)) / len(feature_cols)
    return fit_probability(
        training_df, "same_club", feature_cols, fallback=feature_mean**2
    )
