"""Test PII sanitisation against reference regexes and planted disclosures. All data is synthetic."""

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from longshot.llm import queries, sanitisation
from longshot.llm.identifiers import (
    PREFILTER_PATTERN,
    IDENTIFIER_KINDS,
    IdentifierFinder,
)
from longshot.llm.sanitisation import PrivacyRules
from tests.llm.support import (
    sorted_rows,
    documents,
    edge_case_rows,
    records,
    read_table_rows,
    with_conflicting_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_é@..+- ()0",
    "b.c",
    "1.2",
    "255",
    "256",
    "0004",
    "4111 1111 1111 1111",
    "55501234",
]
FILLER = "please write to the office about the order"


def reference_spans(text):
    def is_valid(kind, candidate):
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        if kind == "card":
            return 16 <= len(digits) <= 19 and sum(digits[::-2] + doubled) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = [
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_identifiers_match_reference_patterns(text):
    spans = IdentifierFinder().find(text)
    assert spans == reference_spans(text)
    assert re.search(PREFILTER_PATTERN, text) or not spans


def test_very_long_words_and_numbers_take_linear_time():
    text = "a" * 500_000 + " " + "1" * 500_000 + ".2.3.4 x@y.example_z@w.example"
    assert [text[start:end] for _, start, end in IdentifierFinder().find(text)] == [
        "x@y.example",
        "_z@w.example",
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_disclosing_terms_are_generalised_or_removed(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("longshot.llm.documents.MAX_BROADCAST_NUMBERS", broadcast_limit)
    texts = [
        f"Zyxabel Offenbach at zo@mail.example {FILLER} {FILLER} Zyxabel",
        f"{FILLER} OFFENBACH, Zyxabel: ZO@mail.example",
        f"Quorna only once near qu@mail.example {FILLER}",
        f"Quorna only once near qu@mail.example {FILLER}",
        *(f"{FILLER} at {'near ' * n}" for n in range(60)),
    ]
    result = sanitisation.find_personal_data(documents(spark, texts))
    rows_by_id = {row["doc_id"]: row for row in records(result)}
    assert [rows_by_id[n]["text"] for n in range(len(texts))] == [
        f"[REMOVED] Off* at [EMAIL] {FILLER} {FILLER} [REMOVED]",
        f"{FILLER} OFF*, [REMOVED]: [EMAIL]",
        *[f"[REMOVED] [REMOVED] [REMOVED] near [EMAIL] {FILLER}"] * 2,
        *texts[4:],
    ]
    spans = map(dict.values, rows_by_id[0]["spans"])
    assert [(kind, texts[0][start:end]) for kind, start, end in spans] == [
        ("email", "zo@mail.example"),
        ("generalised", "Offenbach"),
        ("removed", "Zyxabel"),
        ("removed", "Zyxabel"),
    ]


@pytest.mark.parametrize("copies", [1, 2000])
def test_redacts_name_unique_to_one_text_but_keeps_common_terms(spark, copies):
    texts = ["please write to Quorna qu@mail.example"] * copies + [FILLER] * 4000
    result = sanitisation.find_personal_data(documents(spark, texts))
    assert {row["text"] for row in records(result)} == {
        "please write to [REMOVED] [EMAIL]",
        FILLER,
    }


def test_redacts_name_far_from_its_email_address(spark):
    texts = [f"Zyxabel {f'{FILLER} ' * n}zo@mail.example" for n in (5, 50)]
    result = sanitisation.find_personal_data(documents(spark, texts + [FILLER] * 60))
    assert {row["text"] for row in records(result)} == {
        FILLER,
        *(f"[REMOVED] {f'{FILLER} ' * n}[EMAIL]" for n in (5, 50)),
    }


@pytest.mark.parametrize("threshold", [0.45, 0.9])
def test_hidden_terms_are_those_of_scoring_every_pair(spark, threshold):
    rng, texts = random.Random(0), []
    for _ in range(200):
        words = [f"w{int(rng.paretovariate(0.4))}w" for _ in range(30)]
        words += [f"p{int(rng.paretovariate(0.6))}@mail.example" for _ in range(3)]
        texts += [words[: rng.randint(28, 33)]] * rng.choice([1, 1, 4])
    postings = defaultdict(set)
    for doc_id, words in enumerate(texts):
        for word in words:
            postings[word].add(doc_id)

    def discloses(term, entity):
        information = math.log((len(texts) + 1) / len(postings[entity]))
        p_entity_given_term = len(postings[term] & postings[entity]) / len(
            postings[term]
        )
        return information + math.log(p_entity_given_term) >= threshold * information

    docs = documents(spark, map(" ".join, texts))
    rows = records(
        sanitisation.find_personal_data(docs, PrivacyRules(max_disclosure=threshold))
    )
    assert len(rows) == len(texts)
    for row in rows:
        words = texts[row["doc_id"]]
        entities = [word for word in words if "@" in word]
        is_redacted = [
            word != output
            for word, output in zip(words, row["text"].split(), strict=True)
        ]
        assert is_redacted == [
            any(discloses(word, entity) for entity in entities) for word in words
        ]


@pytest.mark.parametrize("few_names", [0, 1])
def test_redaction_is_exact_regardless_of_entity_count_cutoff(
    spark, monkeypatch, few_names
):
    monkeypatch.setattr("longshot.operators.overlaps.FEW_NAMES", few_names)
    test_hidden_terms_are_those_of_scoring_every_pair(spark, 0.6)


def test_large_lists_of_recurring_emails_avoid_pair_explosion(spark):
    entries = [f"w{n}w p{n}@mail.example" for n in range(20_000)]
    texts = [" ".join(entries), " ".join(reversed(entries)), *entries]
    span_counts = sanitisation.find_personal_data(documents(spark, texts)).selectExpr(
        "size(spans) n"
    )
    assert sorted_rows(span_counts.groupBy("n").count()) == [(2, 20_000), (40_000, 2)]


def test_threshold_is_fraction_of_entity_information_content(spark):
    texts = [
        "ordinol for Blorpitis",
        "blorpitis needs ordinol",
        "Blorpitis",
        *["ordinol"] * 3,
    ]
    docs = documents(spark, texts + ["ordinary words"] * 93)
    information = math.log(100 / 3)
    disclosure_ratio = math.log((2 / 100) / (3 / 100 * 5 / 100)) / information

    def get_first_sanitised_text(threshold):
        rules = PrivacyRules(max_disclosure=threshold, names=("blorpitis",))
        return (
            sanitisation.find_personal_data(docs, rules)
            .where("doc_id = 0")
            .first()
            .text
        )

    # "for" occurs only with the name, so it fully discloses it and is removed at either threshold.
    assert get_first_sanitised_text(disclosure_ratio - 0.001) == "ord* [REMOVED] [NAME]"
    assert (
        get_first_sanitised_text(disclosure_ratio + 0.001) == "ordinol [REMOVED] [NAME]"
    )


def test_preserves_edge_case_rows_and_redacts_nested_identifiers_once(spark):
    redactions = {
        "😀 4111 1111 1111 1111, +1 (555) 555-0100": "😀 [CARD], [PHONE]",
        "root@10.0.0.1 or 10.0.0.256": "[EMAIL] or 10.0.0.256",
    }
    rows = edge_case_rows() + [
        (doc_id, text) for text in redactions for doc_id in (3, 3, None)
    ]
    # These terms also occur without the email address, so they do not disclose it.
    rows.append((60, "or 10.0.0.256"))
    docs = with_conflicting_columns(documents(spark, rows))
    result = sanitisation.sanitise(docs)
    assert result.dtypes == docs.dtypes
    expected = documents(
        spark, [(doc_id, redactions.get(text, text)) for doc_id, text in rows]
    )
    assert sorted_rows(result) == sorted_rows(with_conflicting_columns(expected))


def test_empty_table(spark):
    assert sanitisation.find_personal_data(documents(spark, [])).count() == 0


def test_query_keeps_reference_spans_and_adds_none_to_clean_texts(spark, sample_dir):
    result = queries.personal_data_spans(spark, sample_dir)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
        "base_sha256:string,spans:string>"
    )
    rows_by_id = {row["doc_id"]: row for row in records(result)}
    docs = read_table_rows(sample_dir, "documents")
    assert len(rows_by_id) == len(docs)
    for doc in docs:
        row, spans = rows_by_id[doc["doc_id"]], reference_spans(doc["text"])
        serialised = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert [row[f"n_{kind}"] for kind in IDENTIFIER_KINDS] == [
            serialised.count(kind) for kind in IDENTIFIER_KINDS
        ]
        assert row["base_sha256"] == hashlib.sha256(serialised.encode()).hexdigest()
        assert row["spans"].startswith(serialised) and bool(row["spans"]) == bool(spans)
