"""Tests for the quality rules, using a Python reference, injected noise and the labelled sample."""

import math
import random
import re
from collections import Counter
from statistics import median

import pytest
import sentencepiece

from longshot.llm import fertility, queries
from longshot.llm.vocabularies import read_vocabulary, vocabulary_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    documents,
    create_df,
    edge_case_rows,
    generate_prose,
    records,
    read_table_rows,
    with_conflicting_columns,
)
from tests.llm.test_bpe import load_reference_encoder

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def vocabularies():
    return list(map(vocabulary_file, queries.FERTILITY_VOCABULARIES))


def reference_base_metrics(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_base_metrics_for_edge_case_rows(spark, vocabularies):
    phrase = generate_prose("nine", 9)
    rows = edge_case_rows() + [
        (60, "x " * 8),
        (61, "x " * 9),
        (62, f"{phrase} {generate_prose(4, 42)} {phrase}"),
        (63, f"{phrase} {generate_prose(4, 41)} {phrase}"),
        (64, generate_prose(5, 19)),
        (65, generate_prose(5, 20)),
    ]
    quality_df = fertility.evaluate_quality(
        with_conflicting_columns(documents(spark, rows)), *vocabularies
    )
    expected_rows = [(doc_id, *reference_base_metrics(text)) for doc_id, text in rows]
    assert [row[-1] for row in expected_rows[-4:]] == [False, True, True, False]
    assert sorted_rows(
        quality_df.select("doc_id", *BASE_METRIC_COLUMNS, "base_failed")
    ) == sorted_rows(expected_rows)
    assert quality_df.where("base_failed and kept").count() == 0


def test_token_metrics_match_reference_tokenizers(spark, vocabularies):
    sp_model = sentencepiece.SentencePieceProcessor(model_file=vocabularies[0])
    bpe_encode = load_reference_encoder(read_vocabulary(vocabularies[1]))

    def tokenize(words):
        return sum(sp_model.encode(words), []), sum(
            (bpe_encode(f" {word}") for word in words), []
        )

    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 170), "Привет мир, hello"]
    for row in records(
        fertility.measure(documents(spark, texts).drop("lang"), *vocabularies)
    ):
        words = WORD_PATTERN.findall(texts[row["doc_id"]] or "")
        if not words:
            assert [row[name] for name in (*fertility.MEASURES, "script")] == [None] * 4
            continue
        sp_ids, bpe_ids = tokenize(words)
        windows = [
            ids
            for start in range(0, len(words), 50)
            for ids in tokenize(words[start : start + 50])
        ]
        bits = sum(
            n * math.log2(len(ids) / n)
            for ids in windows
            for n in Counter(ids).values()
        )
        max_bits = sum(len(ids) * math.log2(len(ids)) for ids in windows)
        assert row["chars_per_token"] == pytest.approx(
            2 * row["word_chars"] / len(sp_ids + bpe_ids)
        )
        assert row["fallback_share"] == pytest.approx(
            sum(sp_model.is_byte(sp_ids)) / len(sp_ids)
        )
        assert row["token_entropy"] == (
            pytest.approx(bits / max_bits) if max_bits else None
        )
        assert row["script"] == {8: "Han", 13: "Cyrillic"}.get(row["doc_id"], "Latin")


def test_thresholds_are_per_language_and_ignore_duplicates(spark, vocabularies):
    rng = random.Random(0)

    # Generate deliberately corrupted texts.
    def generate_noise(alphabet, length):
        return " ".join("".join(rng.choices(alphabet, k=length)) for _ in range(200))

    noisy_texts = [generate_noise("qxzjkvwQXZ", 7) for _ in range(6)]
    rows = [(n, generate_prose(n, 200), "en") for n in range(30)]
    rows += [(100 + n, text, "xx") for n, text in enumerate(noisy_texts)]
    rows += [(200 + n, noisy_texts[0], "en") for n in range(40)]
    rows += [
        (
            300,
            " ".join(
                word + rng.choice("𓀀𓀁𓀂") for word in generate_prose(40, 200).split()
            ),
            "en",
        ),
        (
            301,
            generate_noise(["lemi", "orpa", "wave", "fage", "hijo", "kano"], 1),
            "en",
        ),
        (302, generate_prose(41, 200), None),
        (303, noisy_texts[0], "lone"),
    ]
    docs_df = documents(spark, rows)
    reasons = dict(
        sorted_rows(
            fertility.evaluate_quality(docs_df, *vocabularies).select(
                "doc_id", "reason"
            )
        )
    )
    assert {doc_id: reason for doc_id, reason in reasons.items() if reason} == {
        **dict.fromkeys([*range(200, 240), 303], "short_tokens"),
        300: "byte_fallback",
        301: "low_entropy",
    }


def test_kept_flag_matches_reference_thresholds(spark, vocabularies, sample_dir):
    rules = fertility.QualityRules(
        shorter_tokens=0.02, longer_tokens=0.02, less_entropy=0.01
    )
    docs_df = queries.table(spark, sample_dir, "documents")
    results = records(fertility.evaluate_quality(docs_df, *vocabularies, rules))
    unique_rows = list(
        {row["digest"]: row for row in results if not row["base_failed"]}.values()
    )

    def compute_baseline(metric, row):
        script_rows = [
            other for other in unique_rows if other["script"] == row["script"]
        ]
        lang_rows = [other for other in script_rows if other["lang"] == row["lang"]]
        lang_median, script_median = (
            median(round(x[metric] + 1e-12, 3) for x in rows)
            for rows in (lang_rows, script_rows)
        )
        return lang_median + (script_median - lang_median) / len(lang_rows) ** 2

    def is_within_thresholds(row):
        tolerance_scale = 1 + rules.noise / math.sqrt(row["n_words"])
        length_deviation, entropy_deviation = (
            row[metric] / compute_baseline(metric, row) - 1
            for metric in fertility.MEASURES[::2]
        )
        return (
            -0.02 * tolerance_scale <= length_deviation <= 0.02 * tolerance_scale
            and entropy_deviation >= -0.01 * tolerance_scale
            and row["token_entropy"] >= rules.min_entropy
            and (row["script"] not in ("Latin", None) or row["fallback_share"] <= 0.5)
            and row["fallback_share"]
            <= compute_baseline("fallback_share", row)
            + rules.more_fallback * tolerance_scale
        )

    expected_flags = [
        not row["base_failed"] and is_within_thresholds(row) for row in results
    ]
    assert [row["kept"] for row in results] == expected_flags and 0.2 < sum(
        expected_flags
    ) / len(unique_rows) < 0.95


def test_thresholds_are_inclusive(spark, monkeypatch):
    token_lengths = [2.0, 2.0, 2.0, 1.0, 0.999, 4.0, 4.001]
    rows = [
        (n, n, "en", "Latin", 100, 0, 0, 0, 0, length, 0.0, 1.0)
        for n, length in enumerate(token_lengths)
    ]
    monkeypatch.setattr(
        fertility,
        "measure",
        lambda *_: create_df(spark, rows, fertility._MEASURES_SCHEMA),
    )
    quality_df = fertility.evaluate_quality(
        None, "", "", fertility.QualityRules(shorter_tokens=0.5, noise=0)
    )
    assert sorted_rows(quality_df.where("not kept").select("chars_per_token")) == [
        (0.999,),
        (4.001,),
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_rows_with_duplicate_ids_are_filtered_independently(
    spark, vocabularies, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("longshot.llm.documents.MAX_BROADCAST_NUMBERS", broadcast_limit)
    valid_rows = [
        (1, generate_prose(1)),
        (None, generate_prose(2)),
        (2, generate_prose(3)),
        (2, generate_prose(3)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*valid_rows, (1, "short"), (None, None), (3, "")])
    )
    filtered_df = fertility.drop_rejected(docs_df, *vocabularies)
    assert filtered_df.columns == docs_df.columns
    assert sorted_rows(filtered_df.select("doc_id", "text")) == sorted_rows(valid_rows)
    assert (
        "BroadcastHashJoin" in filtered_df._jdf.queryExecution().toString()
    ) == bool(broadcast_limit)


def test_empty_table(spark, vocabularies):
    assert fertility.evaluate_quality(documents(spark, []), *vocabularies).count() == 0


def test_query_matches_reference_metrics_and_labels(spark, sample_dir):
    result_df = queries.fertility_quality(spark, sample_dir)
    assert result_df.dtypes[:8] == [
        *((name, "bigint") for name in ("doc_id", *BASE_METRIC_COLUMNS)),
        ("base_failed", "boolean"),
        ("kept", "boolean"),
    ]
    rows_by_id = {row["doc_id"]: row for row in records(result_df)}
    assert {doc_id: tuple(row.values())[1:7] for doc_id, row in rows_by_id.items()} == {
        row["doc_id"]: reference_base_metrics(row["text"])
        for row in read_table_rows(sample_dir, "documents")
    }
    labelled_rows = [
        (rows_by_id[row["doc_id"]], row["quality"])
        for row in read_table_rows(sample_dir, "labels")
    ]
    confusion_matrix = Counter(
        (label, row["kept"]) for row, label in labelled_rows if not row["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
