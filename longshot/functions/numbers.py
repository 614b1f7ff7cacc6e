"""Numeric helpers. The parsers return null for any text that is not a plain number."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts alone would also accept 'NaN', 'Infinity', '1d' and '0x1p3'.
_DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"

INFINITY = float("inf")


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_price(text: Column) -> Column:
    """Parse a decimal string as a 32-bit float; null on overflow."""
    price = text.try_cast("float")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(price) < INFINITY), price)


def parse_score(text: Column) -> Column:
    """Parse a whole-number decimal as a 32-bit integer: '2.0' becomes 2, '1.5' becomes null."""
    double_value = text.try_cast("double")
    int_value = F.when(
        double_value == F.rint(double_value), double_value.try_cast("int")
    )
    return F.when(
        text.rlike(_DECIMAL_PATTERN), F.coalesce(text.try_cast("int"), int_value)
    )


def array_sum(values: Column) -> Column:
    """Sum an integer array, ignoring null elements; 0 for a null or empty array."""
    zero = F.lit(0).cast("long")
    return F.coalesce(
        F.aggregate(values, zero, lambda acc, x: acc + F.coalesce(x, zero)), zero
    )
