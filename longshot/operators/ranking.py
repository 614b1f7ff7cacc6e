"""Ranking, top-N and exact medians that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from longshot.operators.ordered import (
    following,
    ordered_groups,
    running_max,
    running_sum,
)
from longshot.session import materialize


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], max_rank: int
) -> DataFrame:
    """Return the rows whose rank (``position``) in their group is at most ``max_rank``.

    Ties share a rank. For limits up to 1,000, Spark keeps only each task's top rows before the shuffle.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", rank).where(F.col("position") <= max_rank)


def with_position(
    df: DataFrame, keys: Sequence[str], score_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Add a rank as ``position``: 1 plus the number of rows in the group with greater ``score_cols``.

    ``id_col`` is unique within a group, so that even a large set of ties can be split into slices.
    """
    score = F.struct(*score_cols)
    rank_at_tie_start = F.when(
        ~F.equal_null("_better", score), F.col("_nth").cast("int")
    )
    return (
        ordered_groups(materialize(df), keys, [*score_cols, id_col])
        .scan(_nth=running_sum(F.lit(1), backwards=True), _better=following(score))
        .scan(position=running_max(rank_at_tie_start, backwards=True))
        .rows.drop("_nth", "_better")
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's ``median``, averaging the two middle values for an even count.

    Spark's built-in ``median`` collects a group's values into one buffer. This locates the middle
    with cumulative counts instead.
    """
    counts = materialize(
        df.dropna(subset=[value_col]).groupBy(*keys, value_col).count()
    )
    count = F.col("count")
    prefix_count = F.col("up_to")
    suffix_count = F.col("from_here")
    scanned = ordered_groups(counts, keys, [value_col]).scan(
        up_to=running_sum(count), from_here=running_sum(count, backwards=True)
    )
    middle_values = scanned.rows.where(F.abs(prefix_count - suffix_count) <= count)
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias("median"))
