"""Detect likely price errors before they are counted as surprises.

Each record has four measures: the opening margin, the closing margin, the drift from opening to
closing prices (``tilt``), and the residual of the closing prices against what the two clubs' other
matches imply (``misfit``). Each measure's baseline is the median and spread of the record's peer
group, both of which are robust to outliers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from longshot.functions.matches import has_result, is_surprise
from longshot.functions.prices import book_sum, inverse, known, are_valid_prices
from longshot.models.market import SEASON_KEY, home_edge, market_ratings
from longshot.operators.keyed import join_lookup, latest_per_key
from longshot.operators.reshape import stack_columns, with_computed
from longshot.schemas import CLOSING, PRICES, SNAPSHOTS, TEAMS, WIN_PRICES
from longshot.session import materialize
from longshot.settings import DEFAULT_RULES, Rules

_CLOSING_WIN_PRICES = (CLOSING[0], CLOSING[2])
_PRICE_MEASURES = ("opening_margin", "closing_margin", "tilt")
# A price with a missing decimal point is too high by one of these factors.
_DECIMAL_SHIFT_FACTORS = (10, 100)
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_MIN_SPREAD = 0.005
# Margins are compared within this many equal-width bands of the favourite's implied probability.
_FAVOURITE_BANDS = 20
# Favourites under 45% share a band: under 1/3 all records are errors and would set the baseline.
_LOWEST_BAND = 8
# Weight of the global baseline in each peer group's baseline, as a pseudo-count of records.
_PRIOR_RECORDS = 3


def suspicious_prices(
    stored_df: DataFrame,
    batch_df: DataFrame,
    limit: float = 4.5,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the stored rows (null ``seq``) and cleaned batch records with anomalous prices.

    A measure is abnormal if its absolute z-score exceeds ``limit``. ``score`` is the record's
    largest absolute z-score, and ``reason`` is the first of these that applies:

    - ``impossible_price``: a price is infinite or at most 1.
    - ``typing_slip``: a margin is abnormal, but normal after shifting one decimal point.
    - ``abnormal_margin``: a margin is abnormal and no decimal shift explains it.
    - ``swapped_prices``: the drift is abnormal, but normal after swapping one snapshot's sides.
    - ``abnormal_drift``: the drift is abnormal and no swap explains it.
    - ``swapped_sides``: the prices fit the two clubs only if the away club plays at home.

    ``is_surprise`` indicates whether the uncorrected record counts as a surprise.
    """
    df = materialize(
        _with_price_measures(
            stored_df.unionByName(batch_df, allowMissingColumns=True), rules
        )
    )
    df = _with_peer_baselines(df, _PRICE_MEASURES)
    inliers_df = df.where(F.greatest(*map(_z_score, _PRICE_MEASURES)) <= limit)
    df = _with_peer_baselines(
        materialize(_with_rating_residual(df, inliers_df)), ["misfit"]
    )

    def is_abnormal(measure: str) -> Column:
        return _z_score(measure) > limit

    def is_explained_by(measure: str, *alternatives: Column) -> Column:
        z_scores = F.transform(
            F.array(*alternatives), lambda value: _z_score(measure, value)
        )
        return is_abnormal(measure) & (F.array_min(z_scores) < limit * 2 / 3)

    has_opening_typo, has_closing_typo = (
        is_explained_by(f"{snapshot}_margin", *_decimal_corrected_margins(prices))
        for snapshot, prices in SNAPSHOTS.items()
    )
    is_impossible = F.greatest(
        *(known(price).isNotNull() & ~are_valid_prices(price) for price in PRICES)
    )
    swapped_drift = home_edge(_CLOSING_WIN_PRICES) + home_edge(WIN_PRICES)
    swapped_residual = F.col("misfit") + 2 * F.ln("home_advantage")
    reason = (
        F.when(is_impossible, "impossible_price")
        .when(has_opening_typo | has_closing_typo, "typing_slip")
        .when(
            is_abnormal("opening_margin") | is_abnormal("closing_margin"),
            "abnormal_margin",
        )
        .when(is_explained_by("tilt", swapped_drift), "swapped_prices")
        .when(is_abnormal("tilt"), "abnormal_drift")
        .when(is_explained_by("misfit", swapped_residual), "swapped_sides")
    )
    score = F.greatest(*map(_z_score, (*_PRICE_MEASURES, "misfit")))
    flagged_df = with_computed(df, reason=reason).where(F.isnotnull("reason"))
    return flagged_df.select(
        "id",
        "seq",
        *SEASON_KEY,
        *TEAMS,
        "reason",
        score.alias("score"),
        "is_surprise",
        *PRICES,
    )


def _with_price_measures(df: DataFrame, rules: Rules) -> DataFrame:
    """Add the ``_PRICE_MEASURES``, each with an integer peer group id in ``<measure>_peers``.

    Peer groups reflect that margins are smaller with a heavy favourite, and that prices keep
    moving until the match has a result.
    """
    is_final = has_result().cast("int")
    drift = home_edge(_CLOSING_WIN_PRICES) - home_edge(WIN_PRICES)
    measures = {
        "tilt": F.when(are_valid_prices(*WIN_PRICES, *_CLOSING_WIN_PRICES), drift)
    }
    measures["tilt_peers"] = is_final
    for snapshot, prices in SNAPSHOTS.items():
        band = F.greatest(
            F.floor(_FAVOURITE_BANDS / F.least(*prices)), F.lit(_LOWEST_BAND)
        )
        peer_group = 2 * band + is_final
        measures[f"{snapshot}_margin"] = F.when(
            are_valid_prices(*prices), F.ln(book_sum(prices))
        )
        measures[f"{snapshot}_margin_peers"] = F.when(
            are_valid_prices(*prices), peer_group
        )
    surprise_flag = (
        is_surprise(rules.surprise_price).eqNullSafe(True).alias("is_surprise")
    )
    return df.withColumns(measures).select(
        "id",
        "seq",
        *SEASON_KEY,
        *TEAMS,
        *PRICES,
        surprise_flag,
        is_final.alias("is_final"),
        *measures,
    )


def _with_rating_residual(df: DataFrame, inliers_df: DataFrame) -> DataFrame:
    """Add the residual of each record's home edge against ratings fitted on ``inliers_df``.

    Ratings based on few matches are noisy, so peer groups are bucketed by match count.
    """
    prices_df = inliers_df.select(
        "id", "seq", *SEASON_KEY, *TEAMS, *_CLOSING_WIN_PRICES
    )
    ratings = market_ratings(
        latest_per_key(prices_df, ["id"], ["seq"]), _CLOSING_WIN_PRICES
    )
    for side in ("home", "away"):
        renames = {
            "club": f"{side}_team",
            "matches": f"{side}_matches",
            "strength": f"{side}_strength",
        }
        side_ratings = ratings.withColumnsRenamed(renames)
        df = join_lookup(
            df.drop("home_advantage"), side_ratings, [*SEASON_KEY, f"{side}_team"]
        )
    expected = F.ln("home_advantage") + F.ln("home_strength") - F.ln("away_strength")
    count_bucket = F.floor(F.log2(F.least("home_matches", "away_matches")))
    residual = F.when(
        are_valid_prices(*_CLOSING_WIN_PRICES),
        home_edge(_CLOSING_WIN_PRICES) - expected,
    )
    return df.withColumns(
        {"misfit": residual, "misfit_peers": 2 * count_bucket + F.col("is_final")}
    )


def _with_peer_baselines(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add a ``<measure>_norm`` column with each measure's peer group median and spread.

    Both are shrunk towards their global means, more strongly for smaller groups.
    A measure has at most a few dozen peer groups, which bounds the window and broadcast sizes.
    """
    observations = stack_columns(
        measure=measures,
        peers=[F.col(f"{measure}_peers") for measure in measures],
        value=[F.col(measure) for measure in measures],
    )
    quartiles = F.percentile_approx("value", [0.25, 0.5, 0.75], 1000)
    spread = F.greatest((quartiles[2] - quartiles[0]) / _NORMAL_IQR, F.lit(_MIN_SPREAD))

    def shrink_to_mean(name: str) -> Column:
        count = F.col("records")
        window = Window.partitionBy("measure")
        global_mean = F.sum(count * F.col(name)).over(window) / F.sum(count).over(
            window
        )
        weighted_sum = count * F.col(name) + _PRIOR_RECORDS * global_mean
        return (weighted_sum / (count + _PRIOR_RECORDS)).alias(name)

    baselines = materialize(
        df.select(observations)
        .dropna()
        .groupBy("measure", "peers")
        .agg(
            quartiles[1].alias("median"),
            spread.alias("spread"),
            F.count("*").alias("records"),
        )
        .withColumn(
            "norm", F.struct(shrink_to_mean("median"), shrink_to_mean("spread"))
        )
    )
    for measure in measures:
        measure_baselines = baselines.where(F.col("measure") == measure).select(
            "peers", "norm"
        )
        lookup_df = measure_baselines.toDF(f"{measure}_peers", f"{measure}_norm")
        df = df.join(F.broadcast(lookup_df), f"{measure}_peers", "left")
    return df


def _z_score(measure: str, value: Column | None = None) -> Column:
    """Return the absolute z-score of the measure, or ``value``, against the measure's baseline."""
    observed = F.col(measure) if value is None else value
    return F.abs(observed - F.col(f"{measure}_norm.median")) / F.col(
        f"{measure}_norm.spread"
    )


def _decimal_corrected_margins(prices: Sequence[str]) -> list[Column]:
    total = book_sum(prices)
    return [
        F.ln(total + (factor - 1) * inverse(price))
        for price in prices
        for factor in _DECIMAL_SHIFT_FACTORS
    ]
