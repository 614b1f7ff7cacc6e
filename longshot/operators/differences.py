"""Row-level diff between a keyed table and its copy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshot.operators.keyed import side_by_side, prune_matching_rows

MISSING = "missing"
ORPHAN = "orphan"
CHANGED = "changed"


def diff_by_key(
    original: DataFrame,
    copy: DataFrame,
    keys: Sequence[str],
    ignored_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the keys that differ between two uniquely keyed DataFrames, with the ``original`` row.

    ``difference`` is ``MISSING`` for a key absent from the copy, ``ORPHAN`` for a key only in the
    copy, and otherwise ``CHANGED``, with the sorted ``changed_columns``. Strings are compared
    exactly, and null equals NaN. Only rows left by ``prune_matching_rows`` are shuffled in full.
    """
    dtypes = dict(original.dtypes)
    original_row = F.col("old")
    copy_row = F.col("new")

    def nan_to_null(row: Column, name: str) -> Column:
        is_float = dtypes[name] in ("float", "double")
        return F.when(~F.isnan(row[name]), row[name]) if is_float else row[name]

    compared_cols = sorted(dtypes.keys() - {*keys, *ignored_cols})
    mismatches = {
        name: ~nan_to_null(original_row, name).eqNullSafe(nan_to_null(copy_row, name))
        for name in compared_cols
    }
    changed_cols = F.concat_ws(
        ",", *(F.when(differs, name) for name, differs in mismatches.items())
    )
    difference = F.when(copy_row.isNull(), MISSING).when(original_row.isNull(), ORPHAN)
    return (
        side_by_side(*prune_matching_rows(original, copy, keys, ignored_cols), keys)
        .withColumn("changed_columns", F.when(difference.isNull(), changed_cols))
        .where(~F.col("changed_columns").eqNullSafe(""))
        .select(
            *keys,
            F.coalesce(difference, F.lit(CHANGED)).alias("difference"),
            "changed_columns",
            original_row.alias("original"),
        )
    )
