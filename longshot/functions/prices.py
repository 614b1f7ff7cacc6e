"""Validation and implied probabilities for decimal odds."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from longshot.functions.numbers import INFINITY

_EXPECTED_BOOK_SUM_RANGE = (1.0, 1.15)


def known(price: str) -> Column:
    """Replace a NaN price with null, since Spark treats NaN as greater than any threshold."""
    return F.when(~F.isnan(price), F.col(price))


def are_valid_prices(*price_cols: str) -> Column:
    """Return whether all prices are finite and above 1. Supports Parquet predicate pushdown."""
    predicates = (
        (F.col(price) > 1) & (F.col(price) < INFINITY) for price in price_cols
    )
    return reduce(operator.and_, predicates)


def inverse(price: str) -> Column:
    """Return 1 / price, the break-even probability of a bet."""
    return F.try_divide(F.lit(1.0), price)


def book_sum(price_cols: Sequence[str]) -> Column:
    """Sum a market's inverse prices. The excess over 1 is the bookmaker's margin."""
    return reduce(operator.add, map(inverse, price_cols))


def implied_probabilities(price_cols: Sequence[str]) -> list[Column]:
    """Return the inverse prices, normalized to sum to 1."""
    total = book_sum(price_cols)
    return [F.try_divide(inverse(price), total) for price in price_cols]


def fix_missing_decimal_point(price_cols: Sequence[str]) -> list[Column]:
    """Correct a missing decimal point (350 instead of 3.50) in a market's valid prices.

    The error is detected by a book sum below 1 that the correction restores to the expected range.
    """
    total = book_sum(price_cols)

    def correct_price(price: str) -> Column:
        is_missing_decimal = (total < 1) & (total + 99 * inverse(price)).between(
            *_EXPECTED_BOOK_SUM_RANGE
        )
        return F.col(price) / F.when(
            is_missing_decimal & (F.col(price) > 100), 100
        ).otherwise(1)

    return [correct_price(price) for price in price_cols]
