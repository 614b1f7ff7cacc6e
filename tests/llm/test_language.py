"""Tests for language identification on held-out texts."""

import random
import zlib
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from longshot.llm import language, queries
from tests.llm.support import (
    sorted_rows,
    documents,
    edge_case_rows,
    records,
    read_table_rows,
    with_conflicting_columns,
)

# Synthetic languages. Languages in the same family share all but two syllables.
SYLLABLES = {
    "da": "sk en er st af ned øj æl".split(),
    "nb": "sk en er st af ned kj øy".split(),
    "sv": "sk en er st af ned ck ör".split(),
    "es": "la do ra mi que co ción ñe".split(),
    "pt-BR": "la do ra mi que co ção lh".split(),
    "el": "κα το με να που ος".split(),
}


def generate_sentence(lang, seed, n_words=30):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


def generate_labelled_rows(seeds):
    return [
        (seed, generate_sentence(lang, seed), lang)
        for lang in SYLLABLES
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (1, None, "xx"),
        (2, "123 !", "yy"),
        (3, generate_sentence("da", 0), None),
    ]
    return language.train(
        with_conflicting_columns(
            documents(spark, generate_labelled_rows(range(40)) + invalid_rows)
        )
    )


def test_trains_one_classifier_per_family_and_intra_family_pair(model):
    assert model.families == (("da", "nb", "sv"), ("el",), ("es", "pt-BR"))
    assert len(model.weights) == 3 + 3 + 1


def test_distinguishes_similar_languages_using_only_text(spark, model):
    held_out_rows = generate_labelled_rows(range(100, 130))
    docs = documents(
        spark, [(n, text, "el") for n, (_, text, _) in enumerate(held_out_rows)]
    )
    predictions = records(language.identify_language(docs, model))
    assert all(
        row["lang_pred"] == held_out_rows[row["doc_id"]][2] for row in predictions
    )
    assert all(0.5 < row["score"] <= 1 for row in predictions)


def test_prediction_uses_full_text(spark, model):
    text = generate_sentence("es", 0, 2000) + " " + generate_sentence("sv", 0, 30_000)
    assert (
        language.identify_language(documents(spark, [text]), model).first().lang_pred
        == "sv"
    )


def test_handles_edge_case_rows(spark, model):
    rows = edge_case_rows() + [(60, "12 + 3 = 15 😀"), (61, "x")]
    predictions = records(
        language.identify_language(
            with_conflicting_columns(documents(spark, rows)), model
        )
    )
    assert sorted_rows([row["doc_id"] for row in predictions]) == sorted_rows(
        [doc_id for doc_id, _ in rows]
    )
    unknown = [
        (row["doc_id"], row["score"])
        for row in predictions
        if row["lang_pred"] not in SYLLABLES
    ]
    assert sorted_rows(unknown) == sorted_rows(
        [(doc_id, 0.0) for doc_id in (0, 1, 2, 60, None)]
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)


def test_training_sample_is_bounded_and_ignores_duplicates_and_row_order(spark):
    rows = generate_labelled_rows(range(12))
    baseline_model = language.train(documents(spark, rows), per_language=5)
    model_with_duplicates = language.train(
        documents(spark, rows[::-1] + rows[:3] * 50), max_examples=30
    )
    assert np.array_equal(baseline_model.weights, model_with_duplicates.weights)


def test_predictions_match_reference_one_vs_one_voting(spark, model):
    rng = random.Random(0)
    weights = model.weights.astype(float)
    syllables = sorted(
        {
            syllable
            for lang_syllables in SYLLABLES.values()
            for syllable in lang_syllables
        }
    )
    texts = [" ".join(rng.choices(syllables, k=6)) for _ in range(300)]
    pairs = [pair for family in model.families for pair in combinations(family, 2)]
    buckets, feature_values = language._extract_features(
        language._build_letter_tokenizer(), pa.array(texts)
    )
    for row in records(language.identify_language(documents(spark, texts), model)):
        margins = (
            weights[:, buckets[row["doc_id"]]] @ feature_values[row["doc_id"]]
            + weights[:, -1]
        )
        margins_by_lang = {lang: [] for lang in model.families[margins[:3].argmax()]}
        for pair, margin in zip(pairs, margins[3:], strict=True):
            for lang, signed_margin in zip(pair, (margin, -margin)):
                margins_by_lang.get(lang, []).append(signed_margin)
        scores = {
            lang: (sum(np.array(x) > 0), min(x, default=0))
            for lang, x in margins_by_lang.items()
        }
        assert row["lang_pred"] == max(scores, key=scores.get)


def test_ties_resolve_to_first_language():
    features = language._extract_features(
        language._build_letter_tokenizer(), pa.array(["any text"])
    )
    zero_weights = np.zeros((5, 2**language.FEATURE_BITS + 1), np.float32)
    predictions, _ = language._predict_languages(
        (("da", "nb", "sv"), ("el",)), zero_weights, *features
    )
    assert list(predictions) == ["da"]


def test_distinguishes_many_regional_variants_of_one_language(spark):
    tags = ["".join(letters) for letters in product("bcdfghj", "aeiouyå")][:46]

    def generate_text(tag, seed):
        return f"{generate_sentence('es', seed, 2)} {tag * 3} {tag * 4} {generate_sentence('es', -seed, 2)}"

    training_rows = [
        (seed, generate_text(tag, seed), f"es-{tag}") for tag in tags for seed in (1, 2)
    ]
    model = language.train(documents(spark, training_rows))
    predictions = language.identify_language(
        documents(spark, [generate_text(tag, 3) for tag in tags]), model
    )
    assert dict(sorted_rows(predictions.drop("score"))) == {
        n: f"es-{tag}" for n, tag in enumerate(tags)
    }


def test_handles_single_language_and_empty_inputs(spark, model):
    docs = documents(spark, ["some words"])
    assert (
        language.identify_language(docs, language.train(docs)).first().lang_pred == "en"
    )
    assert sorted_rows(
        language.identify_language(docs, language.train(docs.limit(0)))
    ) == [(0, "und", 0.0)]
    assert language.identify_language(documents(spark, []), model).count() == 0


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    result = queries.language_id(spark, sample_dir)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,held_out:boolean,lang_pred:string,score:double>"
    )
    predictions = records(result)
    assert {row["doc_id"]: row["held_out"] for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert np.mean(is_correct) >= 0.98
