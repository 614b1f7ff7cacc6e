"""Test column expressions on hand-picked values."""

import re
import sys
import unicodedata
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from longshot.functions import (
    documents,
    envelopes,
    labels,
    names,
    numbers,
    prices,
    times,
    urls,
)
from longshot.schemas import OPENING
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import frame_of


@pytest.fixture
def check(spark):
    def assert_results(column_fn, cases, value_type="string"):
        input_df = frame_of(spark, f"n int, value {value_type}", enumerate(cases))
        results = collect_sorted_tuples(
            input_df.withColumn("result", column_fn(F.col("value"))), "n", "result"
        )
        assert dict(zip(cases, (result for _, result in results))) == cases

    return assert_results


def test_parse_score_accepts_only_integer_values(check):
    invalid = [
        "",
        " ",
        "null",
        "NaN",
        "1d",
        "1.5",
        "0x1",
        "2147483648",
        "1\n",
        "\t1",
        "٣",
        "1e999",
        None,
    ]
    valid = {
        "2": 2,
        "02": 2,
        "2.0": 2,
        " +2 ": 2,
        "2.": 2,
        "1e1": 10,
        "-2147483648": -(2**31),
    }
    check(numbers.parse_score, dict.fromkeys(invalid) | valid)


def test_parse_price_accepts_only_finite_decimal_numbers(check):
    invalid = [
        "",
        "null",
        "NaN",
        "Infinity",
        "5/2",
        "2,50",
        "1d",
        "1f",
        "1e39",
        ".",
        "-",
        None,
    ]
    valid = {"+2.5": 2.5, ".5": 0.5, "3e0": 3.0, " 0 ": 0.0, "-2": -2.0}
    check(numbers.parse_price, dict.fromkeys(invalid) | valid)


def test_round_number_parses_second_label_segment(check):
    unnumbered = [
        "Relegation Round",
        "Play-offs - Final",
        "A - 2.0",
        "A -7",
        "A - 99999999999",
        "",
    ]
    numbered = {
        "Regular Season - 7": 7,
        "Group 12 - 01": 1,
        "A - -2 - 3": -2,
        " -  4 ": 4,
    }
    check(labels.round_number, dict.fromkeys(unnumbered) | numbered)


def test_season_and_competition_names(check):
    check(
        labels.season_label,
        {2025: "2025-2026", 2**31 - 1: "2147483647-2147483648"},
        "int",
    )
    check(labels.season_start, {"2025-2026": 2025, "25/26": 0, "": 0})
    slugs = {
        "EPL": "premier-league",
        "Ligue1": "ligue-1",
        "SerieA": "serie-a",
        "LaLiga": "laliga",
    }
    check(labels.competition_slug, slugs)


def test_surrogate_keys_do_not_collide_for_similar_rows(spark):
    rows = [
        ("ab", "c"),
        ("a", "bc"),
        ("a", None),
        (None, "a"),
        ("a", "null"),
        ("a", ""),
        ("b", None),
    ]
    ids = collect_sorted_tuples(
        frame_of(spark, "x string, y string", rows), labels.surrogate_key("x", "y")
    )
    assert len(set(ids)) == len(rows) and min(ids) >= (0,)


def test_match_id(check):
    prefix = "https://odds.example/football/england/premier-league/"
    ids = {
        f"{prefix}a-b-Ab12Cd34/": "Ab12Cd34",
        prefix: "",
        f"{prefix}a-b-Ab12Cd34/#over-under": "under",
    }
    check(urls.match_id, ids | {"https://odds.example/a-b": "b", "plain": "plain"})


def test_document_kind(check):
    kinds = {
        "/match-event/1.dat?postmatch-score": "odds",
        "/postmatch-score/1.dat": "score",
    }
    check(
        urls.document_kind,
        kinds | dict.fromkeys(["/match-event/1.json", "/Match-Event/1.dat"]),
    )


def test_epoch_to_timestamp_handles_bounds_and_time_zones(check):
    in_range = {1755284400: datetime(2025, 8, 15, 19), -62135596800: datetime(1, 1, 1)}
    check(
        times.epoch_to_timestamp,
        in_range | {253402300800: None, 2**63 - 1: None},
        "long",
    )

    def weekday_in_tokyo(seconds):
        return times.weekday_name(times.epoch_to_timestamp(seconds, "Asia/Tokyo"))

    check(weekday_in_tokyo, {1755284400: "Sat"}, "long")


def test_slot_start_ignores_session_time_zone(check):
    new_york_dst_gap = {
        datetime(2026, 3, 8, 2, 59, 59, 999999): datetime(2026, 3, 8, 2)
    }
    pre_epoch = {datetime(1899, 1, 1, 0, 30): datetime(1899, 1, 1)}
    check(
        lambda timestamp: times.slot_start(timestamp, 3600),
        new_york_dst_gap | pre_epoch,
        "timestamp_ntz",
    )


def test_timestamp_literal_converts_aware_datetime_to_utc(check):
    sofia_time = datetime(2026, 3, 2, 2, tzinfo=timezone(timedelta(hours=2)))
    check(lambda _: times.timestamp_literal(sofia_time), {"": datetime(2026, 3, 2)})


def test_parse_document_requires_single_complete_json_value(spark, check):
    malformed = [
        '{"a":1} x',
        '{"a":1}{"a":1}',
        '{"a":1}]',
        '{"a":1},0]',
        "{'a':1}",
        '{"a":1',
        "",
        None,
    ]
    check(
        lambda text: documents.at(
            documents.parse_document(text), documents.ROOT, "a", as_type="int"
        ),
        dict.fromkeys(malformed) | {' {"a":1}\n': 1, '{"a":1,"a":2}': 2},
    )


def test_path_fault_distinguishes_missing_keys_from_type_mismatches(check):
    cases = dict.fromkeys(['{"a":{"0":1}}', '{"a":{"0":null}}'])
    cases |= dict.fromkeys(["{}", '{"a":{}}', '{"A":{"0":1}}'], "absent")
    cases |= dict.fromkeys(
        ["null", "[]", '{"a":[1]}', '{"a":null}', '{"a":"x"}'], "misshapen"
    )
    error_labels = {"absent": "absent", "misshapen": "misshapen"}
    check(
        lambda text: documents.path_fault(F.parse_json(text), "a", "0", **error_labels),
        cases,
    )


def test_json_values_are_not_coerced(check):
    check(
        lambda t: documents.json_integer(F.parse_json(t)),
        {"2": 2, "2.0": None, '"2"': None},
    )
    check(
        lambda t: documents.json_number(F.parse_json(t)),
        {"2.5": 2.5, "2e0": 2.0, "true": None},
    )
    check(
        lambda t: documents.json_string(F.parse_json(t)), {'"\\u00e9"': "é", "2": None}
    )


def test_base64_decoding_with_and_without_padding_repair(check):
    common_cases = {
        "QQ==": b"A",
        " Q*Q=\n=\n": b"A",
        "QUI=": b"AB",
        "QUJD": b"ABC",
        "QUJDR": None,
    }
    check(envelopes.from_base64, common_cases | {"QQ": b"A", "QQ=": b"A", "QUI": b"AB"})
    check(
        envelopes.from_padded_base64, common_cases | dict.fromkeys(["QQ", "QQ=", "QUI"])
    )


def test_lenient_utf8_decoding_matches_python(check):
    # Synthetic invalid UTF-8: stray bytes and truncated, overlong, surrogate or out-of-range sequences.
    invalid_sequences = [
        b"\xff",
        b"\xe2\x82",
        b"\xc0\xaf",
        b"\xed\xa0\x80",
        b"\xf4\x90\x80\x80",
        b"\xf0\x9f",
        b"",
    ]
    inputs = [
        seq + "é\n�".encode() + seq + "😀\x85".encode() + seq
        for seq in invalid_sequences
    ]
    check(
        envelopes.salvaged_utf8,
        {data: data.decode(errors="ignore") for data in inputs},
        "binary",
    )


def test_name_normalization_matches_unicode_nfd_for_every_character(check):
    characters = (chr(code_point) for code_point in range(sys.maxunicode + 1))
    assigned_chars = "".join(
        c for c in characters if unicodedata.category(c) not in ("Cs", "Cn", "Co")
    )
    normalized = re.sub(
        "[^a-z0-9]", "", unicodedata.normalize("NFD", assigned_chars).lower()
    )
    check(names.fold, {"1. FC Köln": "1fckoln", assigned_chars: normalized})


def test_trigrams(check):
    check(names.trigrams, {"ababa": ["aba", "bab"], "ab": []})


def test_fixes_missing_decimal_point(spark):
    markets = [(2.0, 350.0, 3.5), (1.0625, 25.0, 151.0), (3.5, 3.5, 3.5)]
    df = frame_of(spark, ", ".join(f"{name} float" for name in OPENING), markets)
    corrected = collect_sorted_tuples(df, *prices.fix_missing_decimal_point(OPENING))
    assert corrected == sorted([(2.0, 3.5, 3.5), *markets[1:]])
