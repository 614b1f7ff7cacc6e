"""Tests for generating club name match candidates without reshuffling every pair or block."""

from longshot.models import name_links
from longshot.operators.similarity import jaccard_similarity_join
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import frame_of
from tests.test_query_plans import get_physical_plan


def test_jaccard_join_uses_single_join_without_aggregation(spark):
    left = [(1, list("abcdefgh")), (2, list("x")), (3, list("xy"))]
    right = [(1, list("abcdefg")), (2, list("xy")), (3, list("abz"))]
    input_dfs = (
        frame_of(spark, "id int, tokens array<string>", rows) for rows in (left, right)
    )
    pairs_df = jaccard_similarity_join(*input_dfs, 0.5)
    assert get_physical_plan(pairs_df).count(
        "Join"
    ) == 1 and "Aggregate" not in get_physical_plan(pairs_df)
    assert collect_sorted_tuples(pairs_df) == [(1, 1, 7 / 8), (2, 2, 0.5), (3, 2, 1.0)]


def test_only_ambiguous_blocks_keep_individual_rows(spark):
    occurrences = [
        (block_id, on_site, "AB"[on_site])
        for block_id in range(4)
        for on_site in (False, True)
    ]
    occurrences += [(3, False, "C"), (3, True, "D"), (4, False, "A")]
    df = frame_of(spark, "meeting long, on_site boolean, name string", occurrences)
    unambiguous_df, ambiguous_df = name_links._common_meetings(df)
    assert collect_sorted_tuples(unambiguous_df, "left", "right", "count") == [
        ("A", "B", 3)
    ]
    assert collect_sorted_tuples(ambiguous_df, "meeting", "name", "rivals") == [
        (3, name, 2) for name in "ABCD"
    ]

    names_df = df.selectExpr(
        "name", "int(on_site) in_odds", "int(not on_site) in_fixtures"
    )
    candidates_df = name_links._build_candidate_pairs(df, names_df.distinct())
    assert collect_sorted_tuples(
        candidates_df, "fixture_name", "odds_name", "schedule"
    ) == [("A", "B", 3.5 / 4)]
