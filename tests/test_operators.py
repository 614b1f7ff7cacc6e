"""Tests for generic operators against brute-force results, in one task and across many."""

from itertools import accumulate, product
from random import Random
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from longshot.operators import ordered
from longshot.operators.components import connected_components
from longshot.operators.keyed import join_lookup, latest_per_key, split_by_size, upsert
from longshot.operators.linear import solve_systems
from longshot.operators.pagerank import page_rank
from longshot.operators.ranking import exact_median
from longshot.operators.reshape import unpivot_counts, conform, pivot_sums, union_all
from longshot.operators.similarity import jaccard_similarity_join
from longshot.schemas import INT, TEXT, struct_of
from longshot.session import settings_changed
from tests.support.compare import collect_rows, collect_sorted_tuples
from tests.support.tables import frame_of


@pytest.fixture(params=["whole", "split"])
def is_split(request):
    if request.param == "split":
        request.getfixturevalue("tiny_tasks")
    return request.param == "split"


def test_scans_match_sequential_results_per_group(spark, is_split):
    rng = Random(1)
    keys = ["hot"] * 6 + [None, None, "warm"] + [None, "cold"]
    rows = [
        (rng.choice(keys), n, rng.choice([None, rng.randint(-9, 9)]))
        for n in range(300)
    ]
    rows += [("alone", None, 1), ("hot", None, None)]
    value = F.col("value")
    groups = ordered.ordered_groups(
        frame_of(spark, "key string, n int, value int", rows), ["key"], ["n"]
    )
    scanned = groups.scan(
        total=ordered.running_sum(value),
        rest=ordered.running_sum(value, backwards=True),
        low=ordered.running_min(value),
        high=ordered.running_max(value, backwards=True),
        before=ordered.previous(value),
        after=ordered.following(value),
        latest=ordered.recent("value", 3),
    )
    assert groups.is_cut == is_split

    actual = collect_sorted_tuples(scanned.rows)
    assert sorted(map(str, rows)) == sorted(str(row[:3]) for row in actual)
    for index, (key, _, row_value, *results) in enumerate(actual):
        preceding, current, following = (
            [row[2] for row in segment if row[0] == key and row[2] is not None]
            for segment in (actual[:index], [actual[index]], actual[index + 1 :])
        )
        assert results == [
            [None, *accumulate(preceding + current)][-1],
            [None, *accumulate(current + following)][-1],
            min(preceding + current, default=None),
            max(current + following, default=None),
            [None, *preceding][-1],
            [*following, None][0],
            preceding[::-1][:3],
        ]


def test_split_point_count_is_bounded(spark, tiny_tasks, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_CUTS", 20)
    df = spark.range(3000).withColumn("key", F.lit("hot"))
    slice_row_number = ordered.Scan(
        within=lambda window: F.row_number().over(window),
        summary=lambda position, local_value: F.max(local_value),
        carried=lambda summary, window: summary,
        combine=lambda carry, local_value: local_value,
    )
    numbered_df = (
        ordered.ordered_groups(df, ["key"], ["id"]).scan(nth=slice_row_number).rows
    )
    slice_count, max_slice_size = numbered_df.agg(
        F.count_if(F.col("nth") == 1), F.max("nth")
    ).first()
    assert slice_count == 21 and max_slice_size < 1000


def test_exact_median(spark, is_split):
    rng = Random(2)
    groups = {
        size: [float(rng.randint(0, size)) for _ in range(size)]
        for size in (1, 2, 3, 90, 91)
    }
    groups[0] = [1.0, 1.0, 5.0, 5.0]
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = exact_median(
        frame_of(spark, "key int, value double", rows), ["key"], "value"
    )
    assert dict(collect_sorted_tuples(medians_df)) == {
        key: median(values) for key, values in groups.items()
    }


def test_connected_components(spark, is_split):
    chain = [(f"chain {n}", f"chain {n + 1}") for n in range(150)]
    star = [("star hub", f"star {n}") for n in range(60)] * 2
    edges_df = frame_of(
        spark, "source string, target string", [*chain, *star, ("loop 0", "loop 0")]
    )
    actual = collect_sorted_tuples(connected_components(edges_df))
    assert len(actual) == len(dict(actual)) == 151 + 61 + 1
    assert len({component for _, component in actual}) == 3
    assert all(node.split()[0] == component.split()[0] for node, component in actual)


def test_page_rank_matches_closed_form_solution(spark, is_split):
    rng, size, damping = Random(3), 14, 0.3
    weights = np.zeros((size, size))
    for _ in range(30):
        weights[rng.randrange(9), rng.randrange(11)] += 1
    weights[11, 12] = weights[12, 11] = weights[12, 13] = weights[0, 9] = weights[
        1, 10
    ] = 2
    rows = [(str(a), str(b), weights[a, b]) for a, b in zip(*weights.nonzero())]
    ranks_df = page_rank(
        frame_of(spark, "source string, target string, weight double", rows), damping
    )

    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    expected = np.linalg.solve(
        np.eye(size) - damping * transition_matrix, np.full(size, 1 - damping)
    )
    assert dict(collect_sorted_tuples(ranks_df)) == pytest.approx(
        dict(zip(map(str, range(size)), expected)), rel=1e-8
    )


def test_solve_systems(spark, is_split):
    rng = np.random.default_rng(4)
    rows = []
    expected = {}
    for name, size, scale in (("small", 2, 1), ("large", 4, 1), ("zero", 4, 0)):
        factor = rng.normal(size=(size, size))
        matrix, targets = factor @ factor.T + np.eye(size), scale * rng.normal(
            size=size
        )
        indices = product(range(size), repeat=2)
        rows += [(name, str(i), str(j), matrix[i, j], targets[i]) for i, j in indices]
        expected |= {
            (name, str(i)): x for i, x in enumerate(np.linalg.solve(matrix, targets))
        }
    schema = "name string, row string, column string, value double, target double"
    solution_rows = collect_rows(solve_systems(frame_of(spark, schema, rows), ["name"]))
    actual = {(row["name"], row["row"]): row["solution"] for row in solution_rows}
    assert actual == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_jaccard_join_matches_brute_force(spark, threshold):
    rng = Random(5)
    left, right = (
        [(n, rng.sample("abcdefghijk", rng.randint(0, 10))) for n in range(80)]
        for _ in "lr"
    )
    expected = [
        (a, b, len({*x} & {*y}) / len({*x, *y}))
        for (a, x), (b, y) in product(left, right)
        if x and len({*x} & {*y}) / len({*x, *y}) >= threshold
    ]
    input_dfs = (
        frame_of(spark, "id int, tokens array<string>", rows) for rows in (left, right)
    )
    assert (
        expected
        and collect_sorted_tuples(jaccard_similarity_join(*input_dfs, threshold))
        == expected
    )


def test_latest_per_key_keeps_whole_rows(spark):
    df = frame_of(
        spark,
        "key string, n int, value int",
        [("a", 1, 7), ("a", 2, None), ("A", 0, 3)],
    )
    latest_df = latest_per_key(df, ["key"], ["n"], first=F.min("n"))
    assert collect_sorted_tuples(latest_df) == [("A", 0, 3, 0), ("a", 2, None, 1)]


def test_upsert_overwrites_with_nulls_and_preserves_inserted_at(spark):
    schema = "key string, value int, inserted_at int"
    existing_df = frame_of(spark, schema, [("kept", 1, 10), ("known", 2, 10)])
    batch_df = frame_of(spark, schema, [("known", None, 20), ("new", 3, 20)])
    expected = [("kept", 1, 10), ("known", None, 10), ("new", 3, 20)]
    assert collect_sorted_tuples(upsert(existing_df, batch_df, ["key"])) == expected


def test_join_lookup_is_null_safe(spark):
    df = frame_of(spark, "key string", [("",), (None,), ("x",)])
    lookup_df = frame_of(spark, "key string, value int", [("", 1), (None, 2)])
    assert collect_sorted_tuples(join_lookup(df, lookup_df, ["key"])) == [
        (None, 2),
        ("", 1),
        ("x", None),
    ]


def test_split_by_size(spark):
    df = frame_of(spark, "key string", [("fits",)] * 12 + [("too large",)] * 13)
    small_df, large_df = split_by_size(df, ["key"], most_rows=12)
    assert (collect_sorted_tuples(small_df), collect_sorted_tuples(large_df)) == (
        [("fits",)] * 12,
        [("too large",)] * 13,
    )


def test_conform_orders_columns_and_rejects_schema_mismatches(spark):
    df = frame_of(spark, "extra int, b int, a string", [])
    assert conform(df, struct_of(a=TEXT, b=INT)).columns == ["a", "b"]
    with pytest.raises(ValueError, match=r"a \(expected int, found string\), c "):
        conform(df, struct_of(a=INT, c=INT))


def test_union_all_keeps_duplicates_and_accepts_empty_list(spark):
    df = frame_of(spark, "a int, b int", [(1, 2)])
    assert collect_sorted_tuples(
        union_all(spark, [df, df.select("b", "a")], "b int")
    ) == [(2,), (2,)]
    assert collect_sorted_tuples(union_all(spark, [], "b int")) == []


def test_unpivot_counts_handles_special_characters_in_column_names(spark):
    wide_df = frame_of(spark, "key int, `a.b` long, `c``d` long", [(0, 5, None)])
    assert collect_sorted_tuples(unpivot_counts(wide_df, ["key"])) == [
        (0, "a.b", 1, 5),
        (0, "c`d", 2, None),
    ]


def test_pivot_sums_handles_arbitrary_strings_beyond_pivot_max_values(spark):
    labels = ["key", "KEY", "key_2", "a", "A", "a_2", "", "x.y", "`"]
    df = frame_of(
        spark,
        "key int, text string, n long",
        [(0, label, n) for n, label in enumerate(labels)],
    )
    with settings_changed(spark, {"spark.sql.pivotMaxValues": "3"}):
        wide_df = pivot_sums(df, ["key"], "text", "n")
    assert len({name.lower() for name in wide_df.columns}) == len(labels) + 1
    assert collect_sorted_tuples(
        unpivot_counts(wide_df, ["key"]), "column_position", "column_name", "cell"
    ) == [
        (position, label, labels.index(label))
        for position, label in enumerate(sorted(labels)[::-1], 1)
    ]
