"""Column profiling: completeness and cardinality of every column in a set of tables."""

import json
from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    TimestampNTZType,
)

from longshot.operators.reshape import original_column_names, union_all
from longshot.sources.names import quoted

# A column is identified by its table index, normalised type and index among columns of that type.
_COLUMN_KEY = ["table", "kind", "place"]
_COUNTS = ("row_count", "filled", "distinct_values")
_KEY_SCHEMA = "table int, kind string, place int"
_COLUMN_LIST_SCHEMA = (
    f"{_KEY_SCHEMA}, table_name string, column_name string, column_position int"
)


def _normalise_column(column: StructField) -> tuple[str, str]:
    """Return a column's normalised type and SQL expression. NaN becomes null and -0.0 becomes 0."""
    quoted_name = quoted(column.name)
    if isinstance(column.dataType, FloatType | DoubleType):
        return "double", f"nanvl(double({quoted_name}), NULL) + 0"
    if isinstance(column.dataType, IntegralType):
        return "bigint", f"bigint({quoted_name})"
    if isinstance(column.dataType, TimestampNTZType):
        return "timestamp_ntz", quoted_name
    return "string", f"string({quoted_name})"


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the 1-based position, row count and exact value counts for each table and column.

    ``filled`` counts values that are neither null nor NaN, and ``distinct_values`` the distinct
    ones among them. An empty table gives zeros. All columns of one type are read together, so
    numbers and timestamps need no cast to string. Values are pre-aggregated in each task, so a
    dominant value does not cause skew.
    """
    columns, unpivoted_by_type = [], defaultdict(list)
    for table_index, (name, df) in enumerate(tables.items()):
        exprs_by_type = defaultdict(list)
        for position, (column, column_name) in enumerate(
            zip(df.schema, original_column_names(df)), 1
        ):
            dtype, expr = _normalise_column(column)
            metadata = {
                "table_name": name,
                "column_name": column_name,
                "column_position": position,
            }
            columns.append(
                metadata
                | {
                    "table": table_index,
                    "kind": dtype,
                    "place": len(exprs_by_type[dtype]),
                }
            )
            exprs_by_type[dtype].append(expr)
        for dtype, group in exprs_by_type.items():
            exploded = F.posexplode(F.expr(f"array({', '.join(group)})"))
            unpivoted_by_type[dtype].append(
                df.select(F.lit(table_index), exploded).toDF("table", "place", "value")
            )

    counts_by_type = (
        _count_values(reduce(DataFrame.union, group), dtype)
        for dtype, group in unpivoted_by_type.items()
    )
    counts = union_all(
        spark,
        counts_by_type,
        ", ".join([_KEY_SCHEMA, *(f"{name} long" for name in _COUNTS)]),
    )
    entries = F.from_json(
        F.lit(json.dumps(columns)), f"array<struct<{_COLUMN_LIST_SCHEMA}>>"
    )
    metadata_df = spark.range(1, numPartitions=1).select(F.inline(entries))
    return metadata_df.join(counts, _COLUMN_KEY, "left").select(
        "table_name",
        "column_name",
        "column_position",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in _COUNTS),
    )


def _count_values(unpivoted: DataFrame, dtype: str) -> DataFrame:
    return (
        unpivoted.groupBy("table", "place", "value")
        .count()
        .groupBy("table", "place")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.isnotnull("value"), F.col("count"))).alias("filled"),
            F.count("value").alias("distinct_values"),
        )
        .withColumn("kind", F.lit(dtype))
    )
