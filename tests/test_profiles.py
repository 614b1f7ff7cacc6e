"""Tests for column profiling."""

import re
from datetime import datetime

from longshot.quality.profiles import profile_columns
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import frame_of
from tests.test_query_plans import get_physical_plan


def test_profiles_numeric_and_timestamp_columns_without_string_casts(spark):
    noon = datetime(2025, 8, 1, 12)
    just_after = datetime(2025, 8, 1, 12, microsecond=1)
    rows = [
        (2**60, noon, 1.5, 1),
        (2**60 + 1, just_after, 1.5, None),
        (None, noon, None, 1),
    ]
    df = frame_of(spark, "big long, time timestamp_ntz, price float, goals int", rows)
    profile_df = profile_columns(spark, {"all": df, "some": df.select("goals")})
    assert not re.search(r"as string\)", get_physical_plan(profile_df))
    assert collect_sorted_tuples(profile_df) == [
        ("all", "big", 1, 3, 2, 2),
        ("all", "goals", 4, 3, 2, 1),
        ("all", "price", 3, 3, 2, 1),
        ("all", "time", 2, 3, 3, 2),
        ("some", "goals", 1, 3, 2, 1),
    ]
