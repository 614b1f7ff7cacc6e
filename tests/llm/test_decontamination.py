"""Tests for decontamination, using a reference alignment and injected benchmark passages."""

import math
import random
import re
from collections import Counter
from itertools import starmap

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from longshot.llm import decontamination, queries
from longshot.llm.bloom import BloomFilter
from longshot.llm.decontamination import GAP, MATCH, MISMATCH
from tests.llm.support import (
    sorted_rows,
    documents,
    create_df,
    edge_case_rows,
    generate_prose,
    records,
    read_table_rows,
    with_conflicting_columns,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def reference_alignment_score(item, passage, weights=None):
    prev_row, best_score = [0] * (len(passage) + 1), 0
    for item_word, weight in zip(item, weights or [1] * len(item)):
        row = [0]
        for i, passage_word in enumerate(passage):
            diagonal_score = prev_row[i] + weight * (
                MATCH if item_word == passage_word else MISMATCH
            )
            row.append(
                max(
                    0,
                    diagonal_score,
                    prev_row[i + 1] + weight * GAP,
                    row[i] + weight * GAP,
                )
            )
        prev_row, best_score = row, max(best_score, *row)
    return best_score


def find_contaminated_brute_force(texts, items):
    """Return the indices of contaminated texts by aligning every item with every full text."""
    ngrams_by_item = [
        [tuple(item[i : i + 5]) for i in range(len(item) - 4)] for item in items
    ]
    item_counts = Counter(ngram for ngrams in ngrams_by_item for ngram in set(ngrams))
    contaminated_ids = set()
    for item, ngrams in zip(items, ngrams_by_item):
        ngrams_by_word = (ngrams[max(i - 4, 0) : i + 1] for i in range(len(item)))
        weights = [
            1 / (1 + math.log(max(map(item_counts.get, word_ngrams))))
            for word_ngrams in ngrams_by_word
        ]
        threshold = min(max(sum(weights) / 2, 8), sum(weights), 16)
        scores = (reference_alignment_score(item, text, weights) for text in texts)
        contaminated_ids |= {
            doc_id for doc_id, score in enumerate(scores) if score >= MATCH * threshold
        }
    return contaminated_ids


def get_contaminated_ids(spark, texts, items):
    result_df = decontamination.flag_contamination(
        documents(spark, texts), benchmark(spark, list(enumerate(items)))
    )
    return {row["doc_id"] for row in records(result_df) if row["contaminated"]}


def benchmark(spark, rows):
    return create_df(spark, rows, "item_id long, text string")


def within(passage, seed):
    return f"{generate_prose(f'before{seed}', 150)} {passage} {generate_prose(f'after{seed}', 150)}"


def replace_words(words, positions):
    """Join the words into a synthetic text, with a placeholder at the given positions."""
    return " ".join(
        "changed" if i in positions else word for i, word in enumerate(words)
    )


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_matches_reference(item, passage):
    score, start, end = decontamination.smith_waterman(
        np.array(item), np.array(passage)
    )
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


@pytest.mark.parametrize(("address_bits", "most_passing"), [(22, 0.001), (4, 1)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, address_bits, most_passing
):
    monkeypatch.setattr("longshot.llm.bloom.MAX_ADDRESS_BITS", address_bits)
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 50_000)
    bloom = BloomFilter(
        create_df(spark, [(key,) for key in keys[:1000].tolist()], "key long")
    )
    assert bloom.may_contain(keys[:1000]).all()
    assert bloom.may_contain(keys[1000:]).mean() <= most_passing


def test_edited_copies_are_detected_and_scores_match_full_alignment(spark):
    item = generate_prose("item", 40).split()
    passages = {
        "verbatim": item,
        "restyled": [word.upper() + "," for word in item],
        "reworded": [word if i % 4 else "changed" for i, word in enumerate(item)],
        "padded": [
            word + (" extra" if i % 5 == 4 else "") for i, word in enumerate(item)
        ],
        "shortened": [word for i, word in enumerate(item) if i % 6],
        "reordered": item[20:] + item[:20],
        "quoted briefly": item[10:17],
        "same words": random.Random(0).sample(item, len(item)),
    }
    texts = [within(" ".join(words), name) for name, words in passages.items()]
    docs_df = documents(spark, texts + [generate_prose(n, 300) for n in range(100)])
    alignments = records(
        decontamination.compute_alignments(
            docs_df, benchmark(spark, [(5, " ".join(item))])
        )
    )
    alignments = {row["doc_id"]: row for row in alignments}
    assert {doc_id for doc_id, row in alignments.items() if row["is_leak"]} == set(
        range(6)
    )
    for doc_id in range(7):
        score = reference_alignment_score(
            item, re.findall(r"\w+", texts[doc_id].lower())
        )
        assert alignments[doc_id]["similarity"] == score / (MATCH * len(item))
    assert [alignments[0][name] for name in ("item_id", "start_word", "end_word")] == [
        5,
        150,
        190,
    ]


def test_flags_widespread_leak_but_not_shared_template(spark):
    template = generate_prose("template", 20)
    items = [(n, f"{template} {generate_prose(f'item{n}', 30)}") for n in range(12)]
    texts = [f"{items[3][1]} {generate_prose(n, 10)}" for n in range(200)] + [
        within(template, 0)
    ]
    result_df = decontamination.flag_contamination(
        documents(spark, texts), benchmark(spark, items)
    )
    item_id_by_doc = dict(sorted_rows(result_df.select("doc_id", "item_id")))
    assert item_id_by_doc == dict.fromkeys(range(200), 3) | {200: None}


@pytest.mark.parametrize("ending", ["", "seldom seen words"])
def test_detects_edited_copies_in_one_third_of_short_documents(spark, ending):
    words = [f"word{n}" for n in range(30)]
    leaks = [replace_words(words, {i}) for i in range(30)]
    leaks += [replace_words(words, range(start, 30, 5)) for start in range(5)]
    leaks += [" ".join(words[start : start + 17]) for start in range(14)]
    leaks += [f"{' '.join(words)} {ending}"]
    docs_df = documents(
        spark, leaks + [generate_prose(n, 40) for n in range(2 * len(leaks))]
    )
    results = records(
        decontamination.flag_contamination(docs_df, benchmark(spark, [(1, leaks[-1])]))
    )
    assert {row["doc_id"] for row in results if row["contaminated"]} == set(
        range(len(leaks))
    )


def test_shared_passage_counts_as_one_item_and_instruction_is_not_flagged(spark):
    instruction = generate_prose("instruction", 18)
    passages = [generate_prose(f"passage{n}", 80) for n in range(2)]
    question_prefix = "which of the following is the"
    items = [
        (n, f"{instruction} {passages[n // 9]} q{n} {generate_prose(n, 11)}")
        for n in range(18)
    ]
    items += [
        (n, f"{instruction} {question_prefix} q{n} {generate_prose(n, 11)}")
        for n in range(18, 27)
    ]
    leaks = [
        passages[0],
        replace_words(passages[1].split(), range(0, 80, 5)),
        items[5][1],
    ]
    texts = [
        within(text, n) for n, text in enumerate([*leaks, instruction, question_prefix])
    ]
    results = decontamination.flag_contamination(
        documents(spark, texts), benchmark(spark, items)
    )
    results = {row["doc_id"]: row for row in records(results)}
    assert [results[n]["item_id"] for n in range(5)] == [0, 9, 5, None, None]
    assert [results[n]["n_items"] for n in range(5)] == [1, 1, 2, 0, 0]
    assert [results[0][name] for name in ("similarity", "start_word", "end_word")] == [
        1,
        150,
        230,
    ]


@pytest.mark.parametrize("length", [30, 50])
def test_detects_item_variant_with_edits_to_its_unique_words(spark, length):
    words = generate_prose("variants", length).split()
    middle = length // 2
    variants = [
        words[:middle] + [f"own{n}x{i}" for i in range(5)] + words[middle + 5 :]
        for n in range(9)
    ]
    texts = [within(replace_words(variants[4], {middle + i}), i) for i in range(5)]
    benchmark_df = benchmark(spark, list(enumerate(map(" ".join, variants))))
    leaks_df = decontamination.compute_alignments(
        documents(spark, texts), benchmark_df
    ).where("is_leak")
    assert {row["doc_id"] for row in records(leaks_df) if row["item_id"] == 4} == set(
        range(5)
    )


def test_recall_against_brute_force_for_each_edit_type(spark):
    rng = random.Random(0)

    # Synthetic edits: each maps a position and word to a list of replacement words.
    edits = {
        "every third changed": lambda i, word: ["changed"] if i % 3 == 2 else [word],
        "a quarter changed": lambda i, word: (
            ["changed"] if rng.random() < 0.25 else [word]
        ),
        "every third dropped": lambda i, word: [word][: i % 3],
        "one added to two": lambda i, word: [word, "added"][: 1 + i % 2],
        "mixed": lambda i, word: rng.choice(
            [[word]] * 7 + [[], ["other"], [word, "more"]]
        ),
        "half changed": lambda i, word: [rng.choice([word, "changed"])],
    }
    items = [generate_prose(f"item{n}", rng.randint(15, 50)).split() for n in range(30)]
    items[:6] = [generate_prose("shared", 12).split() + item for item in items[:6]]
    copies = [
        sum(starmap(edit, enumerate(item)), [])
        for edit in edits.values()
        for item in items
    ]
    texts = [
        generate_prose(n, 8).split() + copy + generate_prose(-n, 8).split()
        for n, copy in enumerate(copies)
    ]

    expected_ids = find_contaminated_brute_force(texts, items)
    actual_ids = get_contaminated_ids(
        spark, list(map(" ".join, texts)), map(" ".join, items)
    )
    assert actual_ids <= expected_ids and len(expected_ids) > 100
    for edit_index, name in enumerate(edits):
        expected_for_edit = {
            doc_id for doc_id in expected_ids if doc_id // len(items) == edit_index
        }
        assert len(expected_for_edit - actual_ids) <= 0.1 * max(
            len(expected_for_edit), 10
        ), name


def test_shared_passage_weight_decays_smoothly_with_item_count(spark):
    cases = [
        (n_items, length) for n_items in (1, 8, 9, 300) for length in (20, 21, 60, 120)
    ]
    items = [
        f"{generate_prose(f'shared{case}', case[1])} q{n} {generate_prose(f'own{case}{n}', 20)}"
        for case in cases
        for n in range(case[0])
    ]
    texts = [within(generate_prose(f"shared{case}", case[1]), case) for case in cases]
    assert {cases[doc_id] for doc_id in get_contaminated_ids(spark, texts, items)} == {
        (n_items, length)
        for n_items, length in cases
        if length / (1 + math.log(n_items)) >= 16
    }
    weights = decontamination.word_weights(np.arange(4, 300))
    assert 0.9 < min(weights[1:] / weights[:-1]) and max(np.diff(weights)) <= 0


def test_phrase_in_every_item_and_document_produces_few_alignments(spark):
    phrase = "which of the following is the"
    items = [
        (n, f"{phrase} q{n} {generate_prose(f'item{n}', 6 + n % 20)}")
        for n in range(2000)
    ]
    texts = [
        f"{generate_prose(n, 20)} {phrase} {generate_prose(-n, 20)}"
        for n in range(1, 2000)
    ] + [items[7][1]]
    rules = decontamination.LeakRules()
    alignments_df = decontamination.compute_alignments(
        documents(spark, texts), benchmark(spark, items), rules, 1
    )
    pairs = sorted_rows(alignments_df.select("doc_id", "item_id", "is_leak"))
    assert [pair for pair in pairs if pair[2]] == [(1999, 7, True)]
    assert len(pairs) < len(items) + len(texts)


def test_edge_case_documents_and_benchmark_items(spark):
    first = generate_prose("first", 30)
    second = generate_prose("second", 30)
    cjk_text = "天地玄黄宇宙洪荒日月盈昃辰宿列张"
    items = [(9, first), (4, first.upper()), (9, first), (7, second), (None, cjk_text)]
    items += [(1, None), (2, ""), (3, "Two words")]
    contaminated_rows = [
        (3, within(first, 0)),
        (None, f"{second} {first}"),
        (70, f"他说{cjk_text}了"),
    ]
    contaminated_rows += [(71, generate_prose("far", 100_000) + " " + second)] * 2
    docs_df = with_conflicting_columns(
        documents(spark, edge_case_rows() + contaminated_rows)
    )
    benchmark_df = with_conflicting_columns(
        benchmark(spark, items).toDF("id", "text")
    ).drop("item_id")
    benchmark_df = benchmark_df.withColumnRenamed("id", "item_id")

    contaminated_df = decontamination.flag_contamination(docs_df, benchmark_df).where(
        "contaminated"
    )
    assert sorted_rows(
        contaminated_df.select("doc_id", "n_items", "item_id")
    ) == sorted_rows([(3, 1, 4), (None, 2, 4), (70, 1, None), (71, 1, 7), (71, 1, 7)])
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert sorted_rows(clean_df.select("doc_id", "text")) == sorted_rows(
        edge_case_rows()
    )


def test_empty_tables(spark):
    docs_df = documents(spark, [generate_prose(0)])
    benchmark_df = benchmark(spark, [(1, generate_prose(0))])
    assert (
        decontamination.flag_contamination(docs_df.limit(0), benchmark_df).count() == 0
    )
    assert (
        not decontamination.flag_contamination(docs_df, benchmark_df.limit(0))
        .first()
        .contaminated
    )


def test_query_flags_long_overlaps_and_requires_ngram_overlap(spark, sample_dir):
    def extract_ngrams(text, n):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[i:] for i in range(n))))

    def get_overlapping_ids(n):
        benchmark_ngrams = set().union(
            *(
                extract_ngrams(row["text"], n)
                for row in read_table_rows(sample_dir, "benchmark")
            )
        )
        return {
            row["doc_id"]
            for row in docs
            if extract_ngrams(row["text"], n) & benchmark_ngrams
        }

    docs = read_table_rows(sample_dir, "documents")
    results = records(queries.benchmark_contamination(spark, sample_dir))
    flagged_ids = {row["doc_id"] for row in results if row["contaminated"]}
    assert len(results) == len(docs)
    assert set() < get_overlapping_ids(16) <= flagged_ids <= get_overlapping_ids(5)
