"""Analytics on stored prices: movement, forecast quality and betting returns."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshot.functions.matches import (
    as_flag,
    select_by_favourite,
    select_by_outcome,
    has_result,
    outcome,
    outcome_price,
    price_gap,
)
from longshot.functions.prices import implied_probabilities, are_valid_prices
from longshot.functions.times import add_seconds
from longshot.ingest.batches import BATCH_ORDER
from longshot.operators.keyed import join_lookup, latest_per_key, never_broadcast
from longshot.operators.nearest import nearest_join
from longshot.operators.ordered import ordered_groups, running_max, running_sum
from longshot.operators.reshape import stack_columns
from longshot.schemas import CLOSING, OPENING, OUTCOMES, PAIRING_KEY, PRICES, SNAPSHOTS
from longshot.session import materialize
from longshot.settings import DEFAULT_RULES, Rules

PRICE_BANDS = (1.0, 1.25, 1.5, 2.0, 2.5, 3.0, 4.0, 6.0, 10.0, 20.0)
LEAD_HOURS = (24, 72, 168)
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Limits the rank error to 1/2,000 of a group's size.
_QUANTILE_ACCURACY = 2000
# Enough iterations to reach full double precision for any three valid 32-bit prices.
_NEWTON_STEPS = 5


def _with_implied_probabilities(odds: DataFrame) -> DataFrame:
    """Add the implied probability columns ``opening_home`` through ``closing_away``."""
    return odds.withColumns(
        {
            f"{snapshot}_{name}": probability
            for snapshot, prices in SNAPSHOTS.items()
            for name, probability in zip(OUTCOMES, implied_probabilities(prices))
        }
    )


def _probability_columns(snapshot: str) -> list[Column]:
    return [F.col(f"{snapshot}_{name}") for name in OUTCOMES]


def price_movement(odds: DataFrame) -> DataFrame:
    """Aggregate implied probability shifts and favourite price drift per competition and season."""
    home_opening, _, away_opening = map(F.col, OPENING)
    home_closing, _, away_closing = map(F.col, CLOSING)
    abs_deltas = (
        F.abs(closing - opening)
        for opening, closing in zip(*map(_probability_columns, SNAPSHOTS))
    )
    drift = F.col("drift")
    return (
        _with_implied_probabilities(odds.where(are_valid_prices(*PRICES)))
        .withColumns(
            {
                "shift": sum(abs_deltas) / 2,
                "drift": select_by_favourite(
                    home_closing - home_opening, away_closing - away_opening
                ),
                "flipped": select_by_favourite(
                    away_closing < home_closing, home_closing < away_closing
                ),
            }
        )
        .groupBy("competition", "season")
        .agg(
            F.count("*").alias("matches"),
            F.avg("shift").alias("mean_shift"),
            F.max("shift").alias("max_shift"),
            F.count_if(drift < 0).alias("shortened"),
            F.count_if(drift > 0).alias("drifted"),
            F.count_if("flipped").alias("flipped"),
        )
    )


def price_calibration(
    odds: DataFrame, bands: Sequence[float] = PRICE_BANDS
) -> DataFrame:
    """Compare implied probability with hit rate and payout by snapshot, outcome and price band."""
    stacked_prices = stack_columns(
        snapshot=[snapshot for snapshot in SNAPSHOTS for _ in OUTCOMES],
        outcome=OUTCOMES * len(SNAPSHOTS),
        price=[F.col(price) for price in PRICES],
        chance=[
            F.when(F.col(f"{snapshot}_usable"), probability)
            for snapshot in SNAPSHOTS
            for probability in _probability_columns(snapshot)
        ],
    )
    price = F.col("price")
    is_hit = F.col("outcome") == F.col("result")
    band = F.greatest(
        F.lit(None),
        *(F.when(price >= lower_bound, float(lower_bound)) for lower_bound in bands),
    )
    return (
        _with_implied_probabilities(odds.where(has_result()))
        .withColumns(
            {
                f"{name}_usable": are_valid_prices(*prices)
                for name, prices in SNAPSHOTS.items()
            }
        )
        .withColumn("result", outcome())
        .select("result", stacked_prices)
        .where(F.isnotnull("chance"))
        .groupBy("snapshot", "outcome", band.alias("band_from"))
        .agg(
            F.count("*").alias("offers"),
            F.count_if(is_hit).alias("hits"),
            F.avg(as_flag(is_hit)).alias("hit_rate"),
            F.avg("chance").alias("mean_probability"),
            F.avg(F.when(is_hit, price).otherwise(0.0)).alias("mean_payout"),
        )
    )


def forecast_accuracy(odds: DataFrame) -> DataFrame:
    """Compute the Brier score and log loss of opening and closing prices over the same matches."""
    result_probs = {
        snapshot: select_by_outcome(*_probability_columns(snapshot))
        for snapshot in SNAPSHOTS
    }

    def brier_score(snapshot: str) -> Column:
        errors = (
            probability - as_flag(F.col("result") == name)
            for name, probability in zip(OUTCOMES, _probability_columns(snapshot))
        )
        return sum(error * error for error in errors)

    return (
        _with_implied_probabilities(
            odds.where(has_result() & are_valid_prices(*PRICES))
        )
        .withColumn("result", outcome())
        .groupBy("competition", "season")
        .agg(
            F.count("*").alias("matches"),
            *(
                F.avg(brier_score(snapshot)).alias(f"{snapshot}_brier")
                for snapshot in SNAPSHOTS
            ),
            *(
                F.avg(-F.ln(result_probs[name])).alias(f"{name}_log_loss")
                for name in SNAPSHOTS
            ),
        )
    )


def flat_stake_returns(odds: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Backtest a unit stake on every clear favourite, its underdog or every long shot.

    ``max_drawdown`` is the largest peak-to-trough drop in the balance, ordered by closing time.
    """
    result, price = F.col("result"), F.col("price")
    has_clear_favourite = as_flag(price_gap() >= rules.favourite_gap)
    long_shot_count = sum(
        as_flag(F.col(name) >= rules.surprise_price) for name in OPENING
    )
    strategies = stack_columns(
        strategy=["favourite", "underdog", "surprise"],
        stakes=[has_clear_favourite, has_clear_favourite, long_shot_count],
        won=[
            select_by_favourite("home", "away") == result,
            select_by_favourite("away", "home") == result,
            price >= rules.surprise_price,
        ],
    )
    bets = (
        odds.where(
            F.isnotnull("closing_time") & has_result() & are_valid_prices(*OPENING)
        )
        .withColumns({"result": outcome(), "price": outcome_price()})
        .select("competition", "closing_time", "id", "price", strategies)
        .where(F.col("stakes") > 0)
        .withColumn("paid", F.when(F.col("won"), price).otherwise(0.0))
    )
    running_balances = (
        ordered_groups(bets, ["competition", "strategy"], ["closing_time", "id"])
        .scan(balance=running_sum(F.col("paid") - F.col("stakes")))
        .scan(high=running_max(F.greatest("balance", F.lit(0.0))))
    )
    return running_balances.rows.groupBy("competition", "strategy").agg(
        F.sum("stakes").alias("bets"),
        F.count_if("won").alias("wins"),
        F.sum("paid").alias("payout"),
        (F.sum("paid") / F.sum("stakes")).alias("payout_per_bet"),
        F.max(F.col("high") - F.col("balance")).alias("max_drawdown"),
    )


def fair_probabilities(odds: DataFrame) -> DataFrame:
    """Compute margin-free probabilities from opening prices using the power method.

    The inverse prices are raised to the ``exponent`` that makes them sum to 1. Newton's method
    solves ``p_middle + p_longest = 1 - p_shortest`` for it. In log space that equation is convex
    and nearly linear, and the initial guess is below the root, so it converges without
    overshooting.
    """
    log_min, log_mid, log_max = (F.col("logs")[index] for index in range(3))

    def newton_step(exponent: Column, _: Column) -> Column:
        remaining_prob = -F.expm1(-exponent * log_min)
        ratio = F.exp(exponent * (log_mid - log_max))
        residual = F.log1p(ratio) - exponent * log_mid - F.ln(remaining_prob)
        slope = (log_mid + log_max * ratio) / (1 + ratio) + log_min * (
            1 / remaining_prob - 1
        )
        return exponent + residual / slope

    # Closed-form roots for two and for three equal prices with the same mean log price.
    initial_guess = F.greatest(
        2 * math.log(2) / (log_min + log_mid),
        3 * math.log(3) / (log_min + log_mid + log_max),
    )
    exponent = F.aggregate(
        F.array_repeat(F.lit(0), _NEWTON_STEPS), initial_guess, newton_step
    )
    return (
        odds.where(are_valid_prices(*OPENING))
        .withColumn("logs", F.sort_array(F.array(*map(F.ln, OPENING))))
        .withColumn("exponent", exponent)
        .select(
            "id",
            "exponent",
            *(
                F.pow(price, -F.col("exponent")).alias(f"p_{name}")
                for name, price in zip(OUTCOMES, OPENING)
            ),
        )
    )


def explode_opening_prices(odds: DataFrame) -> DataFrame:
    """Explode to one row per valid opening price, adding ``outcome`` and ``price`` columns."""
    stacked_prices = stack_columns(
        outcome=OUTCOMES, price=[F.col(price) for price in OPENING]
    )
    return odds.select("*", stacked_prices).where(are_valid_prices("price"))


def price_quantiles(odds: DataFrame) -> DataFrame:
    """Estimate ``QUANTILES`` of opening prices per competition and overall (null competition)."""
    competition_col = F.col("competition")
    outcome_col = F.col("outcome")
    approx_quantiles = F.percentile_approx(
        "price", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        explode_opening_prices(odds)
        .groupingSets(
            [[competition_col, outcome_col], [outcome_col]],
            competition_col,
            outcome_col,
        )
        .agg(
            F.count("*").alias("prices"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def prices_before_kickoff(
    records: DataFrame, fixtures: DataFrame, lead_hours: Sequence[int] = LEAD_HOURS
) -> DataFrame:
    """Return the latest prices in cleaned batch records as of each lead time before kick-off.

    A match's latest record provides the pairing key, and the fixture nearest in time to that record
    provides the kick-off.
    """
    valid_records = records.where(are_valid_prices(*CLOSING))
    latest_records = latest_per_key(
        valid_records.select("id", *PAIRING_KEY, *BATCH_ORDER), ["id"], BATCH_ORDER
    )
    fixture_dates = fixtures.select(*PAIRING_KEY, F.col("date").alias("kickoff"))
    kickoffs = nearest_join(
        materialize(latest_records),
        fixture_dates,
        PAIRING_KEY,
        "updated_at",
        "kickoff",
        "id",
    )
    cutoff = add_seconds(F.col("kickoff"), F.col("lead_hours") * -3600)
    eligible_records = (
        join_lookup(
            never_broadcast(valid_records),
            kickoffs.select("id", "kickoff"),
            ["id"],
            "inner",
        )
        .withColumn("lead_hours", F.explode(F.lit(list(lead_hours))))
        .where(F.col("updated_at") <= cutoff)
        .select("id", "lead_hours", "kickoff", *BATCH_ORDER, *CLOSING)
    )
    as_of_prices = latest_per_key(eligible_records, ["id", "lead_hours"], BATCH_ORDER)
    return as_of_prices.withColumnRenamed("updated_at", "batch_at").drop("seq")
