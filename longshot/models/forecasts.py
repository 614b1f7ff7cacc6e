"""Predict surprises, closing prices and calibrated outcome probabilities from opening prices."""

import sys
from functools import partial

from pyspark.ml.regression import IsotonicRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshot.analytics.prices import explode_opening_prices
from longshot.functions.matches import (
    has_result,
    is_surprise,
    outcome,
    surprise_probability,
)
from longshot.functions.prices import (
    book_sum,
    are_valid_prices,
    fix_missing_decimal_point,
)
from longshot.models.features import RIDGE, as_vector, fit_probability, linear_score
from longshot.operators.reshape import stack_columns, union_all
from longshot.schemas import CLOSING, OPENING, OUTCOMES
from longshot.session import run_concurrently, materialize
from longshot.settings import DEFAULT_RULES, Rules

_PROBABILITY_RANGE = (1e-4, 1 - 1e-4)
# Scale of the Cauchy loss: a log price move with a residual of this size gets half the weight.
_TYPICAL_ERROR = 0.2
_REWEIGHTINGS = 3
_MIN_PRICE = 1.001


def _clip(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def predict_surprises(
    odds: DataFrame, from_season: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict surprise probability per match from ``from_season`` on, training on earlier seasons.

    A logistic regression calibrates the probability implied by the opening prices. A match with no
    price reaching the surprise threshold gets probability 0 and is excluded from training.
    """
    implied = _clip(F.col("implied"), *_PROBABILITY_RANGE)
    features = {
        "implied_odds": F.ln(implied / (1 - implied)),
        "long_draw": (F.col("draw_opening") >= rules.surprise_price).cast("double"),
        "log_book": F.ln(book_sum(OPENING)),
    }
    matches = (
        odds.where(are_valid_prices(*OPENING))
        .withColumn("implied", surprise_probability(rules.surprise_price))
        .withColumns(
            {"surprise": is_surprise(rules.surprise_price).cast("int"), **features}
        )
    )
    is_historical = F.col("season") < from_season
    is_eligible = F.col("implied") > 0
    labelled_df = matches.where(is_historical & has_result())
    train_df = labelled_df.where(is_eligible)
    prediction = fit_probability(
        train_df, "surprise", list(features), fallback=F.col("implied")
    )
    probability = F.when(is_eligible, prediction).otherwise(0.0)
    return matches.where(~is_historical & F.lit(not labelled_df.isEmpty())).select(
        "id", "competition", "season", probability.alias("probability"), "surprise"
    )


def predict_closing_prices(odds: DataFrame, from_season: str) -> DataFrame:
    """Predict closing prices for matches from ``from_season`` on, training on earlier seasons.

    One linear regression per outcome predicts the log price move from the three log opening prices
    and the margin, which shrinks towards kick-off. Missing decimal points are restored first.
    Training uses all settled rows with a Cauchy loss, which downweights mistyped prices more
    strongly the larger their residual.
    """
    corrected = {
        f"{name}_price": price
        for name, price in zip(OUTCOMES, fix_missing_decimal_point(OPENING))
    }
    features = {f"log_{name}": F.ln(name) for name in corrected}
    features["log_book"] = F.ln(book_sum(list(corrected)))
    matches = (
        odds.where(are_valid_prices(*OPENING))
        .withColumns(
            {"is_settled": has_result() & are_valid_prices(*CLOSING), **corrected}
        )
        .withColumns(features)
    )
    moves = {
        name: F.ln(closing) - F.col(f"log_{name}_price")
        for name, closing in zip(OUTCOMES, CLOSING)
    }
    is_historical = F.col("season") < from_season
    train_df = materialize(
        matches.where(is_historical & F.col("is_settled"))
        .withColumns(moves)
        .select(*features, *moves)
    )
    has_training_data = not train_df.isEmpty()

    def fit_price_move(name: str) -> Column:
        estimator = LinearRegression(
            labelCol=name, weightCol="weight", solver="normal", regParam=RIDGE
        )
        prediction = F.lit(0.0)
        for _ in range(_REWEIGHTINGS):
            weight = 1 / (1 + ((F.col(name) - prediction) / _TYPICAL_ERROR) ** 2)
            weighted_df = train_df.select(
                as_vector(list(features)), name, weight.alias("weight")
            )
            prediction = linear_score(estimator.fit(weighted_df), features)
        return prediction

    predicted_moves = [F.lit(0.0)] * len(OUTCOMES)
    if has_training_data:
        predicted_moves = run_concurrently(
            *(partial(fit_price_move, name) for name in OUTCOMES)
        )
    return matches.where(~is_historical & F.lit(has_training_data)).select(
        "id",
        stack_columns(
            outcome=OUTCOMES,
            opening_price=[F.col(price) for price in OPENING],
            predicted_price=[
                _clip(F.col(price) * F.exp(move), _MIN_PRICE, sys.float_info.max)
                for price, move in zip(corrected, predicted_moves)
            ],
            closing_price=[
                F.when(F.col("is_settled"), F.col(price)) for price in CLOSING
            ],
        ),
    )


def recalibrate_prices(odds: DataFrame) -> DataFrame:
    """Calibrate the probability of each outcome at each opening price by isotonic regression.

    The fitted ``probability`` is non-increasing in price. Matches are aggregated by distinct price
    first, so the regression fits a few hundred weighted points regardless of input size.
    """
    price_counts = materialize(
        explode_opening_prices(odds.where(has_result()).withColumn("result", outcome()))
        .groupBy("outcome", "price")
        .agg(
            F.count("*").alias("samples"),
            F.count_if(F.col("outcome") == F.col("result")).alias("hits"),
        )
    )
    estimator = IsotonicRegression(
        isotonic=False, weightCol="samples", predictionCol="probability"
    )

    def calibrate_outcome(name: str) -> DataFrame:
        train_df = price_counts.where(F.col("outcome") == name).withColumns(
            {
                "features": F.col("price").cast("double"),
                "label": F.col("hits") / F.col("samples"),
            }
        )
        return estimator.copy().fit(train_df).transform(train_df)

    return union_all(
        odds.sparkSession,
        run_concurrently(*(partial(calibrate_outcome, name) for name in OUTCOMES)),
        "outcome string, price float, samples long, hits long, probability double",
    )
