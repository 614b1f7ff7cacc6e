"""Validate expensive expressions without evaluating them twice."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_invalid(value: Column, is_valid: Callable[[Column], Column]) -> Column:
    """Return ``value`` if valid, otherwise null. Avoids ``when``, which would evaluate it twice."""
    return F.get(F.filter(F.array(value), is_valid), 0)
