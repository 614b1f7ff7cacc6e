"""Test diffing a source table and its copy by key."""

from longshot.operators import differences, keyed
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import frame_of

COLUMNS = "id string, home int, away int, seen int"


def test_diff_joins_full_rows_only_for_candidate_mismatches(spark, monkeypatch):
    def spy_on_join(source_df, target_df, keys):
        joined_ids.extend(
            collect_sorted_tuples(df, "id") for df in (source_df, target_df)
        )
        return keyed.side_by_side(source_df, target_df, keys)

    def build_table(seen, *rows):
        common_rows = [(str(number), number, 0) for number in range(500)] + [
            (None, 1, 1)
        ]
        return frame_of(spark, COLUMNS, [(*row, seen) for row in (*common_rows, *rows)])

    joined_ids = []
    monkeypatch.setattr(differences, "side_by_side", spy_on_join)
    source_df = build_table(1, ("moved", 1, None), ("new", 0, 0), ("7", 7, 0))
    target_df = build_table(2, ("moved", None, 1), ("old", 0, 0))
    diff_df = differences.diff_by_key(source_df, target_df, ["id"], ["seen"])
    assert collect_sorted_tuples(diff_df, "id", "difference", "changed_columns") == [
        (None, "missing", None),
        (None, "orphan", None),
        ("moved", "changed", "away,home"),
        ("new", "missing", None),
        ("old", "orphan", None),
    ]
    assert joined_ids == [
        [(None,), ("moved",), ("new",)],
        [(None,), ("moved",), ("old",)],
    ]
