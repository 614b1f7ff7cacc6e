"""Tests for spelling variant grouping against a brute-force pairwise comparison of synthetic words."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from longshot.llm import spelling
from longshot.llm.spelling import SpellingRules, variant_groups, extract_words
from longshot.session import settings_changed
from tests.llm.support import (
    sorted_rows,
    documents,
    create_df,
    with_conflicting_columns,
)


def is_near(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def reference_spelling_result(counts, rules):
    counts = {word: n for word, n in counts.items() if n >= rules.min_count}
    counts = {word: n for word, n in counts.items() if len(word) >= rules.min_length}
    neighbours = {
        word: [other for other in counts if is_near(word, other)] for word in counts
    }
    preferred_forms = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        preferred_forms[word] = (
            best if best and counts[best] >= rules.min_ratio * counts[word] else None
        )

    def find_root(word):
        return find_root(preferred_forms[word]) if preferred_forms[word] else word

    return sorted_rows(
        [
            (w, f, find_root(w), counts[w], len(neighbours[w]), counts.get(f))
            for w, f in preferred_forms.items()
        ]
    )


def occurrences(spark, counts):
    counts_df = create_df(spark, list(counts.items()), "word string, n int")
    return counts_df.select(F.explode(F.array_repeat("word", "n")).alias("word"))


@pytest.mark.parametrize("block_words", [3, spelling.MAX_BLOCK_WORDS])
def test_groups_match_brute_force_reference(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "MAX_BLOCK_WORDS", block_words)
    rng = random.Random(block_words)
    rules = SpellingRules(1, 2, 2)
    words = ["".join(rng.choices("aabé😀", k=rng.randint(1, 7))) for _ in range(900)]
    words += [
        "aaaaaaaa" + "".join(rng.choices("ab", k=n % 7)) + "aaaa" for n in range(150)
    ]
    words += [f"x{chr(0x4E00 + n)}y" for n in range(200)]
    counts = {word: rng.choice([1, 2, 2, 4, 9, 20, 50]) for word in words}
    with settings_changed(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}
    ):
        assert sorted_rows(
            variant_groups(occurrences(spark, counts), rules)
        ) == reference_spelling_result(counts, rules)


def test_resolves_roots_transitively_and_counts_transposition_as_two_edits(spark):
    counts = {"a" * (6 + step): 5 * 5**step for step in range(6)} | {
        "abcdef": 5,
        "bacdef": 99,
    }
    actual = sorted_rows(variant_groups(occurrences(spark, counts)))
    assert actual == reference_spelling_result(counts, SpellingRules())
    assert {root for _, _, root, *_ in actual} == {"a" * 11, "abcdef", "bacdef"}


def test_long_common_suffix_does_not_create_oversized_blocks(spark):
    words = [("".join(prefix) + "x" * 12, 5) for prefix in product("abcde", repeat=6)]
    blocks = spelling._blocks(create_df(spark, words, "word string, n long"), 6)
    assert blocks.groupBy("block").count().agg(F.max("count")).first()[0] == 25
    result = variant_groups(occurrences(spark, dict(words)))
    assert sorted_rows(result.groupBy("n_near").count()) == [(24, 5**6)]


def test_handles_edge_case_rows(spark):
    long_word = "long" * 5000
    rows = [
        (1, None),
        (2, ""),
        (None, "ÉCOLES Écoles-écoles;STRAßE 12 short"),
        (2, "Écolles"),
    ] * 5
    rows += [(3, "Écoles " * 100_000), (4, f"{long_word} {long_word}s " * 5)]
    words = extract_words(
        with_conflicting_columns(documents(spark, rows)).withColumn("run", F.lit(1))
    )
    assert Counter(
        word for doc_id, word in sorted_rows(words.where("doc_id IS NULL"))
    ) == dict(Écoles=10, écoles=5, straße=5, short=5)
    conflicting_columns = {
        name: F.lit("mine") for name in ("n", "form", "root", "block", "first")
    }
    words_with_nulls = words.union(
        create_df(spark, [(0, None)] * 5, "doc_id long, word string")
    )
    assert sorted_rows(
        variant_groups(words_with_nulls.withColumns(conflicting_columns))
    ) == sorted_rows(
        [
            ("Écoles", None, "Écoles", 100_010, 2, None),
            ("Écolles", "Écoles", "Écoles", 5, 1, 100_010),
            ("écoles", "Écoles", "Écoles", 5, 1, 100_010),
            ("straße", None, "straße", 5, 0, None),
            *((word, None, word, 5, 1, None) for word in (long_word, f"{long_word}s")),
        ]
    )


def test_handles_empty_table_and_rejects_invalid_rules(spark):
    assert variant_groups(extract_words(documents(spark, []))).count() == 0
    with pytest.raises(ValueError):
        SpellingRules(min_ratio=1)
