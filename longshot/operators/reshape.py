"""DataFrame reshaping: schema enforcement, stacking, pivoting and unpivoting."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from longshot.session import empty_frame

# Metadata key that stores a column's original pivot value when it differs from the column name.
_PIVOT_VALUE = "pivot_value"


def column_named(name: str) -> Column:
    """Reference a column by a data-derived name that may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order, raising if any is missing or has the wrong type."""
    dtypes = dict(df.dtypes)
    mismatches = [
        f"{field.name} (expected {field.dataType.simpleString()}, found {dtypes.get(field.name)})"
        for field in schema
        if dtypes.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(f"columns do not fit the table: {', '.join(mismatches)}")
    return df.select(*schema.names)


def union_all(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: StructType | str
) -> DataFrame:
    """Union the ``schema`` columns of any number of DataFrames, keeping duplicates."""
    empty_df = empty_frame(spark, schema)
    return reduce(
        DataFrame.union, (conform(df, empty_df.schema) for df in dfs), empty_df
    )


def stack_columns(**columns: Sequence) -> Column:
    """Build a generator that emits one row per index of equal-length lists of columns or literals.

    ``stack_columns(side=["home", "away"], club=[F.col("home_team"), F.col("away_team")])`` turns
    each row into two.
    """
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in zip(columns, values)))
        for values in zip(*columns.values(), strict=True)
    )
    return F.inline(F.array(*structs))


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating expensive expressions.

    Predicate pushdown inlines projected expressions into the filter, so a filter on decrypted text
    would decrypt every row again. These columns are added through a generator, which blocks that
    pushdown. Filters on other columns are still pushed down to the scan.
    """
    other_cols = [name for name in df.columns if name not in columns]
    generated = df.select(
        *other_cols, stack_columns(**{name: [value] for name, value in columns.items()})
    )
    if len(other_cols) == len(df.columns):
        return generated
    return generated.select(*dict.fromkeys([*df.columns, *columns]))


def pivot_sums(
    df: DataFrame, keys: Sequence[str], pivot_col: str, value_col: str
) -> DataFrame:
    """Sum ``value_col`` by ``keys`` into one column per string in ``pivot_col``, in descending order.

    Spark column names are case-insensitive. A value that collides with a key or an earlier value
    gets a numeric suffix, and the original is stored in the column metadata for ``unpivot_counts``.
    """
    values = sorted(
        (row[0] for row in df.select(pivot_col).distinct().collect()), reverse=True
    )
    wide_df = df.groupBy(*keys).pivot(pivot_col, values).sum(value_col)
    used_names = {key.casefold() for key in keys}
    reserved_names = {value.casefold() for value in values}
    value_by_name = {}
    for value in values:
        suffixed_names = (f"{value}_{suffix}" for suffix in count(2))
        name = value
        while name.casefold() in used_names or (
            name != value and name.casefold() in reserved_names
        ):
            name = next(suffixed_names)
        used_names.add(name.casefold())
        value_by_name[name] = value
    wide_df = wide_df.toDF(*keys, *value_by_name)
    renamed = {name: value for name, value in value_by_name.items() if name != value}
    for name, value in renamed.items():
        wide_df = wide_df.withColumn(
            name, column_named(name).alias(name, metadata={_PIVOT_VALUE: value})
        )
    return wide_df


def pivot_values_array(wide_df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the counts in all non-key columns as an array, without listing thousands of columns."""
    if len(wide_df.columns) == len(keys):
        return F.array().cast("array<long>")
    return F.expr(f"array(* EXCEPT ({', '.join(keys)}))").cast("array<long>")


def original_column_names(df: DataFrame) -> list[str]:
    """Return the column names, using the original pivot value for any renamed pivot column."""
    return [field.metadata.get(_PIVOT_VALUE, field.name) for field in df.schema]


def unpivot_counts(wide_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot a table of counts into one row per cell, including null cells.

    Returns ``keys``, ``column_name``, ``column_position`` (1-based) and ``cell``.
    """
    names = F.from_json(
        F.lit(json.dumps(original_column_names(wide_df)[len(keys) :])), "array<string>"
    )
    pairs = F.arrays_zip(
        names.alias("column_name"), pivot_values_array(wide_df, keys).alias("cell")
    )
    return wide_df.select(*keys, F.posexplode(pairs).alias("index", "pair")).select(
        *keys,
        "pair.column_name",
        (F.col("index") + 1).alias("column_position"),
        "pair.cell",
    )
