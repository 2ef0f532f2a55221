"""Table-driven tests for column expressions."""

import unicodedata
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import evaluate_expression
from ticketlake.functions import json_values, text, times
from ticketlake.functions.tickets import fingerprint
from ticketlake.functions.verdict import classify_counts
from ticketlake.model import TICKET_TYPES

# The second timestamp falls in the Europe/Paris DST gap.
TIMES = [
    datetime(2025, 3, 30, 1, 59, 59, 999_999),
    datetime(2025, 3, 30, 2, 30),
    datetime(2025, 3, 30, 3, 0, 0, 500_000),
    datetime(1969, 12, 31, 23, 59, 59, 1),
    datetime(9999, 12, 31, 23, 59, 59, 999_999),
]


def _assert_cases(spark, column_fn, cases):
    actual = evaluate_expression(
        spark, "value string", cases, column_fn(F.col("value"))
    )
    assert dict(zip(cases, actual)) == cases


@pytest.mark.usefixtures("paris_time")
def test_timestamp_functions_ignore_session_timezone(spark):
    time_col = F.col("time")
    conversions = F.struct(
        times.format_iso_timestamp(time_col),
        times.epoch_micros(time_col),
        times.format_iso_timestamp(times.hour_start(time_col)),
        times.parse_iso(times.format_iso_timestamp(time_col))
        == times.from_epoch_micros(times.epoch_micros(time_col)),
    )
    assert list(
        map(tuple, evaluate_expression(spark, "time timestamp_ntz", TIMES, conversions))
    ) == [
        (
            ts.isoformat(),
            (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1),
            ts.replace(minute=0, second=0, microsecond=0).isoformat(),
            True,
        )
        for ts in TIMES
    ]


def test_parse_iso_accepts_only_strictly_valid_timestamps(spark):
    invalid = [
        None,
        "",
        "2025-03-30",
        "2025-03-30 10:00:00",
        "2025-02-29T10:00:00",
        "2025-03-30T24:00:00",
        "2025-03-30T10:00:60",
        "2025-03-30T10:00:00.",
        "2025-03-30T10:00:00.1234567",
        "2025-03-30T10:00:00Z",
        "2025-03-30T10:00:00\n",
    ]
    valid = {"2024-02-29T10:00:00.5": datetime(2024, 2, 29, 10, 0, 0, 500_000)}
    _assert_cases(spark, times.parse_iso, dict.fromkeys(invalid) | valid)


def test_time_of_day(spark):
    cases = {
        "2025-03-30T00:00:07.179575": "00:00:07",
        "2025-03-30T00:00:07": "00:00:07",
        "aTb.cTd": "b",
        "aT": "",
        "30.03.2025 10:00": "30.03.2025 10:00",
        None: None,
    }
    _assert_cases(spark, times.time_of_day, cases)


def test_text_normalization_is_idempotent(spark):
    cases = {
        " a \t\r\n\N{NO-BREAK SPACE}b ": "a b",
        unicodedata.normalize("NFD", "brûlé 🙂"): "brûlé 🙂",
        "a\N{EM SPACE}b": "a\N{EM SPACE}b",
        "null": "null",
        " \t": None,
        None: None,
    }
    _assert_cases(spark, text.tidy, cases)
    _assert_cases(spark, lambda value: text.tidy(text.tidy(value)), cases)


def test_label_matching_ignores_case_accents_and_padding(spark):
    cases = {
        " PROBLEME technique ": "Problème Technique",
        unicodedata.normalize("NFD", "Panne Matérielle"): "Panne Matérielle",
        "Connexion\t": None,
        "Demande  Info": None,
        None: None,
    }
    _assert_cases(
        spark, lambda value: text.canonicalize_label(value, TICKET_TYPES), cases
    )


def test_words_splits_on_non_letters(spark):
    cases = {
        "L'ÉCRAN n°42 gèle_à 故障故障": ["écran", "gèle", "故障故障"],
        "": [],
        None: [],
    }
    _assert_cases(spark, lambda value: text.words(value, min_length=3), cases)


def test_detects_json_value_types(spark):
    def get_field_types(value):
        fields = json_values.parse_object_fields(json_values.outline(value))
        return F.transform(
            fields,
            lambda f: F.concat_ws(
                " ", json_values.field_name(f), json_values.value_kind(f)
            ),
        )

    cases = {
        '{"a": "7", "b": 7}': ["a string", "b integer"],
        '{"a": 7.0, "b": 7e2}': ["a decimal", "b decimal"],
        '{"a": "true", "b": true, "c": null}': ["a string", "b boolean", "c null"],
        '{"a": "[", "b": [1], "c": {"d": 1}}': ["a string", "b array", "c object"],
        '{"a": 1, "b12": -123456789012345678901234567890, "a": ""}': [
            "b12 integer",
            "a string",
        ],
        "{'a': 'say \"no\"'} more": ["a string"],
        "{}": [],
        '{"a": "cut': None,
        "[1]": None,
    }
    _assert_cases(spark, get_field_types, cases)


def test_fingerprint_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a:", "b"),
        ("a", ":b"),
        (None, None),
    ]
    digests = evaluate_expression(
        spark, "a string, b string", pairs * 2, F.hex(fingerprint("a", "b"))
    )
    assert len(set(digests)) == len(pairs)


@pytest.mark.parametrize(("audit_every", "tolerance"), [(10, 20), (1, 2)])
def test_classify_counts_boundary_values(spark, audit_every, tolerance):
    cases = {
        (0, 0): "WAITING",
        (100, 100): "SYNCED",
        (100, 99): "LAGGING",
        (100, 0): "LAGGING",
        (100, 101): "LAKE_AHEAD",
        (100, 100 + tolerance): "LAKE_AHEAD",
        (100, 101 + tolerance): "GHOST_DATA",
        (0, tolerance): "LAKE_AHEAD",
        (0, tolerance + 1): "GHOST_DATA",
    }
    status = classify_counts(F.col("confirmed"), F.col("stored"), audit_every)
    actual = evaluate_expression(
        spark, "confirmed bigint, stored bigint", cases, status
    )
    assert actual == list(cases.values())
