"""Tests that evaluate the ML models on held-out tickets. Requests built here are synthetic."""

import re
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from itertools import product

import numpy as np
import pytest

from tests.support import (
    append_rows,
    at,
    make_input_df,
    make_lake_row,
    make_message,
    collect_sorted_rows,
    read_table_rows,
    ticket,
    write_tables,
)
from ticketlake.learning import team_routing, urgency
from ticketlake.learning.themes import find_themes
from ticketlake.model import TEAMS, TICKET_TYPES
from ticketlake.plans.models import jobs

# Expected urgency label for each known priority.
IS_URGENT_BY_PRIORITY = {
    "BASSE": False,
    "MOYENNE": False,
    "HAUTE": True,
    "CRITIQUE": True,
}


def _expected_split(ticket_id: str, label) -> str:
    if label is None:
        return "unlabelled"
    return "test" if ticket_id.endswith(("0", "1", "2")) else "train"


@pytest.fixture
def misleading(tmp_path) -> str:
    """Write a two-class dataset whose much larger test split has its labels swapped."""
    label_pairs = [("Connexion", "HAUTE"), ("Facturation", "BASSE")]
    rows = []
    for n in range(200):
        is_test = n >= 40
        ticket_type, priority = label_pairs[(n + is_test) % 2]
        overrides = {
            "ticket_id": f"{n}-{'0' if is_test else 'f'}",
            "priority": priority,
        }
        request = ["le réseau coupe", "la facture manque"][n % 2]
        rows.append(make_lake_row(n, type=ticket_type, request=request, **overrides))
    return write_tables(tmp_path / "tables", lake_rows=rows)


def test_router_accuracy_is_at_least_80_percent_on_test_split(spark, small):
    test_df = jobs.learned_team_routing(spark, small).where("split = 'test'")
    pairs = collect_sorted_rows(test_df, "known_team", "predicted_team")
    assert np.mean([label == prediction for label, prediction in pairs]) >= 0.8


def test_router_predicts_team_for_all_edge_cases_from_request_only(spark, awkward):
    predictions = {
        row[0]: row[1:]
        for row in collect_sorted_rows(jobs.learned_team_routing(spark, awkward))
    }
    predictions_by_request = defaultdict(set)
    for row in read_table_rows(awkward, "first_tickets"):
        split, known_team, predicted_team, confidence = predictions.pop(
            row["ticket_id"]
        )
        assert known_team == (
            row["support_team"] if row["type"] in TICKET_TYPES else None
        )
        assert split == _expected_split(row["ticket_id"], known_team)
        assert predicted_team in TEAMS.values() and 0 <= confidence <= 1
        predictions_by_request[row["request"] or ""].add((predicted_team, confidence))
    assert not predictions and set(map(len, predictions_by_request.values())) == {1}


def test_saved_router_is_fitted_on_training_split_only(spark, misleading, tmp_path):
    jobs.learned_team_routing(spark, misleading, str(tmp_path))
    router = team_routing.TeamRouter.load(str(next(tmp_path.glob("models/*/*"))))
    unseen_df = make_input_df(
        spark, "lake_rows", [{"request": "journal " * 20_000 + "RÉSEAU"}]
    )
    predictions_df = router.predict(team_routing.featurize(unseen_df))
    assert collect_sorted_rows(predictions_df, "predicted_team") == [
        ("Support Réseau",)
    ]


def test_urgency_scorer_meets_auc_threshold_on_test_split(spark, small):
    test_pdf = (
        jobs.learned_urgency_score(spark, small).where("split = 'test'").toPandas()
    )
    urgent, non_urgent = (
        test_pdf.score[test_pdf.is_urgent == label].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(np.subtract.outer(urgent, non_urgent)).mean() + 1) / 2 >= 0.75


def test_urgency_is_scored_for_all_edge_cases_from_request_and_type_only(
    spark, awkward
):
    predictions = {
        row[0]: row[1:]
        for row in collect_sorted_rows(jobs.learned_urgency_score(spark, awkward))
    }
    scores_by_input = defaultdict(set)
    for row in read_table_rows(awkward, "first_tickets"):
        split, is_urgent, score = predictions.pop(row["ticket_id"])
        assert is_urgent == IS_URGENT_BY_PRIORITY.get(row["priority"])
        assert split == _expected_split(row["ticket_id"], is_urgent) and 0 <= score <= 1
        scores_by_input[row["request"] or "", row["type"] or ""].add(score)
    assert not predictions and set(map(len, scores_by_input.values())) == {1}


def test_saved_scorer_is_fitted_on_training_split_only(spark, misleading, tmp_path):
    jobs.learned_urgency_score(spark, misleading, str(tmp_path))
    scorer = urgency.UrgencyScorer.load(str(next(tmp_path.glob("models/*/*"))))
    unseen_df = make_input_df(
        spark, "lake_rows", [{"request": "facture manque"}, {"request": "réseau coupe"}]
    )
    (_, non_urgent), (_, urgent) = collect_sorted_rows(
        scorer.predict(urgency.featurize(unseen_df)), "request", "score"
    )
    assert non_urgent < 0.5 < urgent


def test_triage_predicts_only_missing_labels_and_trains_once(
    spark, misleading, tmp_path
):
    payloads = [
        ticket(request="la facture manque", type="Autre"),
        ticket(request="le réseau coupe", priority=None),
        ticket(request="le réseau coupe"),
        ticket(request=" ", type=None),
        None,
    ]
    for offsets in (range(1), range(1, len(payloads))):
        append_rows(
            misleading,
            "topic_messages",
            [make_message(n, payloads[n]) for n in offsets],
        )
        suggestions_df = jobs.learned_stream_triage(spark, misleading, str(tmp_path))
    actual_df = suggestions_df.selectExpr(
        "msg_offset", "suggested_team", "urgency > 0.5"
    )
    assert collect_sorted_rows(actual_df) == [
        (0, "Support Compta", None),
        (1, None, True),
    ]
    assert [version.name for version in tmp_path.glob("models/*/*")] == ["1", "1"]


def test_forecast_outperforms_team_hourly_mean_baseline(spark, small):
    events = [
        (row["support_team"], row["msg_time"])
        for row in read_table_rows(small, "decoded_messages")
    ]
    hourly_counts = Counter(
        (team, datetime.combine(ts, time(ts.hour))) for team, ts in events
    )
    days = [datetime.combine(hour, time()) for _, hour in hourly_counts]
    test_start = max(days) - timedelta(days=6)
    train_hours = (test_start - min(days)) / timedelta(hours=1)
    train_counts = Counter(team for team, ts in events if ts < test_start)

    forecast_rows = collect_sorted_rows(jobs.learned_volume_forecast(spark, small))
    test_keys = [
        (team, test_start + timedelta(hours=n))
        for team in sorted(train_counts)
        for n in range(168)
    ]
    assert [row[:3] for row in forecast_rows] == [
        (*key, hourly_counts[key]) for key in test_keys
    ]
    model_error = sum(abs(actual - forecast) for *_, actual, forecast in forecast_rows)
    baseline_error = sum(
        abs(actual - train_counts[team] / train_hours)
        for team, _, actual, _ in forecast_rows
    )
    assert model_error <= 0.85 * baseline_error


@pytest.mark.usefixtures("paris_time")
def test_forecast_learns_seasonality_and_ignores_test_week(spark, tmp_path):
    train_timestamps = [at(days=-day, hours=2) for day in range(7, 21)]
    events = [(ts, ticket()) for ts in train_timestamps * 2 + [at(hours=9)] * 50] + [
        (at(), None)
    ]
    messages = [
        make_message(n, value, msg_time=ts) for n, (ts, value) in enumerate(events)
    ]
    tables_dir = write_tables(tmp_path, topic_messages=messages)
    forecast_rows = collect_sorted_rows(
        jobs.learned_volume_forecast(spark, tables_dir), "hour_start", "forecast"
    )
    assert forecast_rows == [
        (at(days=-6, hours=n), 2 if n % 24 == 2 else 0) for n in range(168)
    ]


def test_forecast_ignores_outlier_date(spark, tmp_path):
    timestamps = [at(days=-day, hours=2) for day in range(21)] * 10 + [
        at(days=-400, hours=2)
    ]
    messages = [
        make_message(n, ticket(), msg_time=ts) for n, ts in enumerate(timestamps)
    ]
    forecast_df = jobs.learned_volume_forecast(
        spark, write_tables(tmp_path, topic_messages=messages)
    )
    assert (
        collect_sorted_rows(forecast_df.where("actual > 0"), "forecast") == [(10,)] * 7
    )


def test_client_segments_explain_at_least_half_of_variance(spark, small):
    clients_pdf = jobs.learned_client_segments(spark, small).toPandas()
    shares = clients_pdf[list(TEAMS)]
    residuals = shares - shares.groupby(clients_pdf.segment).transform("mean")
    assert len(clients_pdf) >= 100 and set(clients_pdf.segment) <= {0, 1, 2, 3}
    assert (residuals**2).to_numpy().sum() <= (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum() / 2


def test_clients_with_equal_shares_get_same_segment(spark, tmp_path):
    types_by_client = {
        1: ["Connexion"] * 5,
        2: ["Connexion"] * 9,
        3: [None, "", "Facturation", "Panne Matérielle", "Problème Technique"],
        4: ["Connexion"] * 4,
        None: ["Connexion"] * 9,
    }
    tickets = [
        (client, ticket_type)
        for client, types in types_by_client.items()
        for ticket_type in types
    ]
    rows = [
        make_lake_row(n, client_id=client, type=ticket_type)
        for n, (client, ticket_type) in enumerate(tickets)
    ]
    actual = collect_sorted_rows(
        jobs.learned_client_segments(spark, write_tables(tmp_path, lake_rows=rows))
    )
    shares, (segment_1, segment_2, segment_3) = [row[:-1] for row in actual], [
        row[-1] for row in actual
    ]
    assert shares == [(1, 5, 0, 1, 0, 0), (2, 9, 0, 1, 0, 0), (3, 5, 0.4, 0, 0.2, 0.4)]
    assert segment_1 == segment_2 != segment_3


def test_finds_synthetic_themes_and_excludes_greetings(spark):
    type_by_theme = {
        "mot de passe oublié": "Connexion",
        "tunnel coupé": "Connexion",
        "facture en double": "Facturation",
        "fuite": "Panne Matérielle",
        "catalogue de pièces": "Demande Info",
        "écran figé": "Problème Technique",
    }
    requests = [
        (f"Bonjour, {text}. Merci bien", ticket_type)
        for text, ticket_type in type_by_theme.items()
    ] * 20
    requests += [
        (None, "Connexion"),
        ("", None),
        ("journal " * 20_000 + "FUITE fuite", "Autre"),
    ]
    rows = [
        make_lake_row(n, request=text, type=ticket_type)
        for n, (text, ticket_type) in enumerate(requests)
    ]
    themes_df = find_themes(make_input_df(spark, "lake_rows", rows))
    untyped_counts = {"fuite": 1}
    assert collect_sorted_rows(themes_df) == [
        (
            text,
            20 + untyped_counts.get(text, 0),
            ticket_type,
            1,
            untyped_counts.get(text, 0),
        )
        for text, ticket_type in sorted(type_by_theme.items())
    ]


def test_finds_synthetic_themes_despite_many_higher_frequency_terms(spark):
    noise_text = " ".join(map("".join, product("abcdefghijklmnopqrstuvwx", repeat=3)))
    type_by_theme = {
        "facture en double": "Facturation",
        "mot de passe oublié": "Connexion",
    }
    requests = [*type_by_theme.items()] * 20 + [
        (noise_text, ticket_type) for ticket_type in TICKET_TYPES
    ] * 6
    rows = [
        make_lake_row(n, request=text, type=ticket_type)
        for n, (text, ticket_type) in enumerate(requests)
    ]
    themes_df = find_themes(make_input_df(spark, "lake_rows", rows))
    assert collect_sorted_rows(themes_df, "theme", "main_type") == sorted(
        type_by_theme.items()
    )


def test_themes_are_more_granular_than_types_and_generalize_to_unseen_tickets(
    spark, small
):
    tickets = read_table_rows(small, "first_tickets")
    themes_pdf = find_themes(
        make_input_df(spark, "lake_rows", tickets[1_000:])
    ).toPandas()
    assert len(themes_pdf) > 2 * len(TICKET_TYPES) and set(themes_pdf.main_type) == set(
        TICKET_TYPES
    )
    assert np.average(themes_pdf.main_type_share, weights=themes_pdf.mentions) > 0.7

    type_matches = []
    for row in tickets[:1_000]:
        text = " ".join(
            ["", *re.findall(r"[^\W\d_]+", (row["request"] or "").lower()), ""]
        )
        mentioned_pdf = themes_pdf[[f" {theme} " in text for theme in themes_pdf.theme]]
        type_matches.append(list(mentioned_pdf.main_type == row["type"]))
    assert np.mean(list(map(bool, type_matches))) > 0.8
    assert np.concatenate(type_matches).mean() > 0.7
