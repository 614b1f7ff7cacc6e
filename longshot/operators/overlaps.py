"""Co-occurrence counts between the names of two sources, avoiding join explosion on hot keys.

The overlap of two names is the dot product of their counts per join key (``place``). A plain join
would produce the cross product of all names on a hot key. Instead, names are grouped by *profile*,
their counts across all hot keys, and only profiles are joined on those keys. Hot keys come from
placeholder values, where many names share very few profiles. The results are exact.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.operators.keyed import join_lookup
from longshot.session import materialize

# A key is hot if both sources have more than this many names for it.
FEW_NAMES = 16
# Number of salt buckets used to spread each hot key's profile join across tasks.
_SALTS = 16
_SIDES = ("left", "right")
_PROFILES = ["left_profile", "right_profile"]


@dataclass(frozen=True)
class HotKeyOverlaps:
    """Overlaps on hot keys, computed per pair of profiles.

    ``left`` and ``right`` map names to profiles. ``between`` holds each profile pair's overlap as
    ``in_crowds``, and ``meetings`` lists the hot keys (``place``) that each pair shares.
    """

    left: DataFrame
    right: DataFrame
    between: DataFrame
    meetings: DataFrame


@dataclass(frozen=True)
class Overlaps:
    """Name pairs with their ``overlap`` per non-hot ``place``, plus any hot-key overlaps."""

    direct: DataFrame
    crowds: HotKeyOverlaps | None

    def including(self, *pairs: DataFrame) -> DataFrame:
        """Return ``left``, ``right`` and total ``overlap`` for the direct pairs and ``pairs``."""
        df = self.direct.drop("place")
        for extra_pairs in pairs:
            df = df.union(extra_pairs.select(*_SIDES, F.lit(0)))
        df = df.groupBy(*_SIDES).agg(F.sum("overlap").alias("overlap"))
        if self.crowds is None:
            return df
        profiled = join_lookup(
            join_lookup(df, self.crowds.left, ["left"]), self.crowds.right, ["right"]
        )
        total_overlap = F.col("overlap") + F.coalesce("in_crowds", F.lit(0))
        joined = join_lookup(profiled, self.crowds.between, _PROFILES)
        return joined.select(*_SIDES, total_overlap.alias("overlap"))


def overlaps(left: DataFrame, right: DataFrame) -> Overlaps:
    """Compute the overlaps between two DataFrames of (name, place, count).

    Both inputs must be materialized and have one row per name and place.
    """
    inputs = zip(_SIDES, (left, right))
    sides = {side: df.toDF(side, "place", f"{side}_count") for side, df in inputs}
    frequent_keys = [
        df.groupBy("place").count().where(f"count > {FEW_NAMES}")
        for df in sides.values()
    ]
    hot_keys = materialize(
        frequent_keys[0].select("place").join(frequent_keys[1], "place", "semi")
    )
    product = F.col("left_count") * F.col("right_count")
    direct = join_lookup(sides["left"], hot_keys, ["place"], "anti").join(
        sides["right"], "place"
    )
    direct = direct.select(*_SIDES, product.alias("overlap"), "place")
    if hot_keys.isEmpty():
        return Overlaps(direct, None)

    (left_profiles, left_counts), (right_profiles, right_counts) = (
        _profiles(join_lookup(df, hot_keys, ["place"], "semi"), side)
        for side, df in sides.items()
    )
    salted = left_counts.withColumn(
        "salt", F.pmod(F.hash("left_profile"), F.lit(_SALTS))
    )
    replicated = right_counts.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))
    )
    joined = salted.join(replicated, ["place", "salt"])
    profile_overlaps = materialize(
        joined.groupBy(*_PROFILES).agg(F.sum(product).alias("in_crowds"))
    )
    shared_keys = joined.select("place", *_PROFILES)
    return Overlaps(
        direct,
        HotKeyOverlaps(left_profiles, right_profiles, profile_overlaps, shared_keys),
    )


def _profiles(df: DataFrame, side: str) -> tuple[DataFrame, DataFrame]:
    """Return each name's profile, as a 128-bit hash, and each profile's counts per key."""
    count_col = f"{side}_count"
    profile_col = f"{side}_profile"
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), "place", count_col)) for seed in range(2)
    )
    profiles = materialize(df.groupBy(side).agg(F.array(*hashes).alias(profile_col)))
    return (
        profiles,
        join_lookup(df, profiles, [side])
        .select(profile_col, "place", count_col)
        .distinct(),
    )
