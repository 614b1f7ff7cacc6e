"""Nearest-timestamp (as-of) join that avoids generating candidate pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshot.functions.times import interval_since_epoch
from longshot.operators.ordered import ordered_groups, running_min, running_sum
from longshot.operators.reshape import with_computed


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    left_id: str,
    earlier_wins: bool = True,
) -> DataFrame:
    """Join each left row to the right row with the same ``keys`` and the nearest timestamp.

    Ties are broken by the earlier timestamp if ``earlier_wins`` is set, then by the remaining right
    columns in ascending order. A left row with a null timestamp matches the earliest right row.
    ``candidates`` is the number of right rows for the key; left rows with no candidates or a null
    key are dropped. Both sides are unioned into one timeline per key, so the cost scales with the
    sum of their sizes rather than the product.
    """
    left_cols = [name for name in left.columns if name not in keys]
    right_cols = [
        right_time,
        *(name for name in right.columns if name not in (*keys, right_time)),
    ]
    left_events = left.dropna(subset=list(keys)).select(
        *keys,
        F.col(left_time).alias("_time"),
        F.col(left_id).alias("_id"),
        F.struct(*left_cols).alias("_seeker"),
    )
    right_events = right.dropna(subset=[right_time]).select(
        *keys, F.col(right_time).alias("_time"), F.struct(*right_cols).alias("_offer")
    )
    is_right = F.col("_offer").isNotNull()

    def rank_candidate(rank: Column) -> Column:
        return F.when(
            is_right, F.struct(rank.alias("rank"), F.col("_offer").alias("offer"))
        )

    timeline = left_events.unionByName(right_events, allowMissingColumns=True)
    since_epoch = interval_since_epoch(F.col("_time"))
    scanned = ordered_groups(timeline, keys, ["_time", "_id", "_offer"]).scan(
        _earlier=running_min(rank_candidate(-since_epoch)),
        _later=running_min(rank_candidate(since_epoch), backwards=True),
        _passed=running_sum(is_right.cast("long")),
        _ahead=running_sum(is_right.cast("long"), backwards=True),
    )
    earlier = F.col("_earlier.offer")
    later = F.col("_later.offer")
    later_gap = later[right_time] - F.col("_time")
    earlier_gap = F.col("_time") - earlier[right_time]
    use_later = later_gap < earlier_gap
    if not earlier_wins:
        later_sorts_first = later.dropFields(right_time) < earlier.dropFields(
            right_time
        )
        use_later |= (later_gap == earlier_gap) & later_sorts_first
    nearest = F.coalesce(F.when(use_later, later), earlier, later)
    counted = scanned.rows.withColumn("candidates", F.col("_passed") + F.col("_ahead"))
    matched = with_computed(
        counted.where(~is_right & (F.col("candidates") > 0)), _nearest=nearest
    )
    return matched.select(*keys, "_seeker.*", "_nearest.*", "candidates")
