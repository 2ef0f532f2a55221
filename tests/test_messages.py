"""Tests for message encoding, decoding and routing. The malformed messages are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, evaluate_expression
from ticketlake.functions.tickets import rejection_reason, support_team
from ticketlake.model import TICKET_FIELDS, TICKET_SCHEMA
from ticketlake.operators.messages import decode, encode

# Pairs of (payload, expected decoded fields). Unlisted fields are expected to be null.
DECODING_CASES = [
    (
        b'{"ticket_id": "a", "client_id": 1000, "type": "Connexion"}',
        {"ticket_id": "a", "client_id": 1000, "type": "Connexion"},
    ),
    (b'{"type": "Panne Mat\\u00e9rielle"}', {"type": "Panne Matérielle"}),
    (b'{"request": " two\\nlines "}', {"request": " two\nlines "}),
    (b'{"ticket_id": "a", "extra": 1, "TYPE": "Connexion"}', {"ticket_id": "a"}),
    (b'{"client_id": "1000", "type": "x"}', {"type": "x"}),
    (b'{"client_id": 2147483648, "type": "x"}', {"type": "x"}),
    (b'{"client_id": -2147483648}', {"client_id": -2147483648}),
    (b'{"client_id": 1.0, "type": "x"}', {"type": "x"}),
    (b'{"client_id": {"type": "y"}, "priority": "x"}', {"priority": "x"}),
    (b'{"client_id": 1, "client_id": "x"}', {}),
    (b'{"client_id": "x", "client_id": 2}', {"client_id": 2}),
    (b'{"ticket_id": 7, "request": {"x":1}}', {"ticket_id": "7", "request": '{"x":1}'}),
    (b'{"ticket_id": "a", "ticket_id": "b"}', {"ticket_id": "b"}),
    (b'{"ticket_id": "a", "ticket_id": null}', {}),
    (b"{'ticket_id': 'a'}", {"ticket_id": "a"}),
    (b'{"ticket_id": "a"}{"ticket_id": "b"}', {"ticket_id": "a"}),
    (b'{"request": "a\xffb"}', {"request": "a\N{REPLACEMENT CHARACTER}b"}),
    (b'{"ticket_id": "a", "client_id": 1000,', {}),
    (b'{"ticket_id": "a", "request": "cut', {}),
    (rb'{"ticket_id":"a","type":"Connexion","request":"x\q}', {}),
    (b'[{"ticket_id": "a"}]', {}),
    (b"{}", {}),
    (b"not json", {}),
    (b"null", {}),
    (b"   ", {}),
    (b"", {}),
    (None, {}),
]

# Maps each ticket type to the support team it should be routed to.
EXPECTED_TEAM_BY_TYPE = {
    "Panne Matérielle": "Support Technique",
    "Problème Technique": "Support Technique",
    "Connexion": "Support Réseau",
    "Facturation": "Support Compta",
    "Demande Info": "Support Clientèle",
    "connexion": "Support Clientèle",
    "Connexion ": "Support Clientèle",
    "Probleme Technique": "Support Clientèle",
    "": "Support Clientèle",
    None: "Support Clientèle",
}

_TEXT = st.none() | st.text()
_TICKETS = st.tuples(_TEXT, st.none() | st.integers(-(2**31), 2**31 - 1), *[_TEXT] * 4)


def _make_messages_df(spark, payloads):
    return spark.createDataFrame(
        list(enumerate(payloads)), "place int, msg_value binary"
    )


def test_every_message_decodes_to_one_row(spark):
    decoded_df = decode(
        _make_messages_df(spark, [payload for payload, _ in DECODING_CASES])
    )
    expected = [
        (n, *map(fields.get, TICKET_FIELDS))
        for n, (_, fields) in enumerate(DECODING_CASES)
    ]
    assert collect_sorted_rows(decoded_df, "place", *TICKET_FIELDS) == expected


def test_single_field_decode_matches_full_decode(spark):
    messages_df = _make_messages_df(spark, [payload for payload, _ in DECODING_CASES])
    for name in TICKET_FIELDS:
        expected = [
            (n, fields.get(name)) for n, (_, fields) in enumerate(DECODING_CASES)
        ]
        assert collect_sorted_rows(decode(messages_df, name), "place", name) == expected


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(_TICKETS, min_size=20, max_size=40))
def test_encode_decode_round_trip(spark, tickets):
    indexed_rows = [(index, *fields) for index, fields in enumerate(tickets)]
    encoded_df = encode(
        spark.createDataFrame(indexed_rows, f"place int, {TICKET_SCHEMA}")
    )
    decoded_df = decode(encoded_df.drop(*TICKET_FIELDS))
    for fields, (_, key, value, *actual) in zip(
        tickets, collect_sorted_rows(decoded_df), strict=True
    ):
        assert tuple(actual) == fields
        assert list(json.loads(value).items()) == list(zip(TICKET_FIELDS, fields))
        assert key == (None if fields[1] is None else str(fields[1]).encode())


def test_routing_requires_exact_type_match(spark):
    assert evaluate_expression(
        spark, "type string", EXPECTED_TEAM_BY_TYPE, support_team()
    ) == list(EXPECTED_TEAM_BY_TYPE.values())


def test_routing_accepts_custom_routes(spark):
    team_expr = support_team({"Livraison": "Logistique"}, default="Accueil")
    teams = evaluate_expression(
        spark, "type string", ["Livraison", "Connexion"], team_expr
    )
    assert teams == ["Logistique", "Accueil"]


def test_rejection_reason_reports_first_failed_check(spark):
    expected_reasons = {
        None: "empty",
        b"": "empty",
        b" ": "undecodable",
        b'{"other": 1}': "undecodable",
        b'{"ticket_id": ""}': "no_ticket_id",
        b'{"ticket_id": " "}': "no_client_id",
        b'{"ticket_id": "a", "client_id": 1}': "bad_creation_date",
        b'{"ticket_id": "a", "client_id": 1, "creation_date": "2025-03-30T02:30:00"}': None,
    }
    reasons_df = decode(_make_messages_df(spark, expected_reasons)).select(
        "place", rejection_reason()
    )
    assert collect_sorted_rows(reasons_df) == list(enumerate(expected_reasons.values()))


def test_long_request_is_not_truncated(spark):
    request = "é\\" * 500_000 + "fin"
    decoded_df = decode(
        _make_messages_df(spark, [json.dumps({"request": request}).encode()])
    )
    assert collect_sorted_rows(
        decoded_df.select(F.length("request"), F.right("request", F.lit(3)))
    ) == [(len(request), "fin")]
