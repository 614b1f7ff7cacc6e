"""Adapters between Spark ML and column expressions.

The models here are linear, so they are scored with column arithmetic. This stays in Spark's
generated code, whereas ``transform`` would build a vector and call a UDF for every row.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshot.session import materialize

# Minimal L2 penalty that keeps coefficients finite with few rows or collinear features.
RIDGE = 1e-4


def as_vector(features: Sequence[Column | str]) -> Column:
    """Assemble the ``features`` vector column that Spark ML estimators expect."""
    return array_to_vector(F.array(*features).cast("array<double>")).alias("features")


def linear_score(model, features: Sequence[str]) -> Column:
    """Return a fitted linear model's intercept plus the weighted sum of its ``features``."""
    terms = (
        float(weight) * F.col(name)
        for weight, name in zip(model.coefficients, features)
    )
    return sum(terms, F.lit(float(model.intercept)))


def fit_probability(
    train_df: DataFrame, label: str, features: Sequence[str], fallback: Column
) -> Column:
    """Fit a logistic regression and return the predicted probability that ``label`` is true.

    Returns ``fallback`` unless both classes are present. Duplicate examples are aggregated into
    weighted rows first, so each optimizer iteration reads them only once.
    """
    counts_df = train_df.groupBy(
        F.col(label).cast("int").alias("label"), *features
    ).count()
    weighted_df = materialize(counts_df.select("label", "count", as_vector(features)))
    if weighted_df.select("label").distinct().count() < 2:
        return fallback
    model = LogisticRegression(weightCol="count", regParam=RIDGE).fit(weighted_df)
    return 1 / (1 + F.exp(-linear_score(model, features)))
