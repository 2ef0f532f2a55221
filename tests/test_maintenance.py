"""Tests for maintenance jobs on the lake and its derived tables."""

import json
import random
from collections import defaultdict

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    at,
    make_audit_body,
    entry,
    make_input_df,
    make_lake_row,
    make_message,
    get_executed_plan,
    collect_sorted_rows,
    ticket,
    write_tables,
)
from ticketlake.limits import MAX_RULE_BYTES
from ticketlake.maintenance import compaction
from ticketlake.maintenance.anonymisation import AnonymisedLake, RetentionViolationError
from ticketlake.maintenance.backfill import WorkingLake
from ticketlake.maintenance.current_state import CurrentTickets
from ticketlake.maintenance.daily_summary import DailySummary
from ticketlake.maintenance.ghosts import CleanedLake
from ticketlake.maintenance.rewriting import RowCountMismatch
from ticketlake.maintenance.warehouse import ReferentialIntegrityError, Warehouse
from ticketlake.model import TICKET_FIELDS
from ticketlake.operators.rules import apply_rules
from ticketlake.plans.ingestion.jobs import quarantine_repair
from ticketlake.plans.lakes.jobs import (
    daily_summary_merge,
    lake_compaction,
    lake_content_check,
    lake_ghost_cleanup,
)
from ticketlake.session import session_settings
from ticketlake.sources.tables import read_tables


def test_compaction_splits_only_partitions_exceeding_target_size_on_disk(
    spark, tmp_path
):
    rng, target_bytes = random.Random(0), 50_000
    requests_by_date = {
        "2025-03-29T10:00:00": [rng.randbytes(250).hex() for _ in range(300)],
        "2025-03-30T10:00:00": ["journal " * 500] * 300,
        "hier": [None],
    }
    dated_requests = [
        (date, request)
        for date, requests in requests_by_date.items()
        for request in requests
    ]
    rows = [
        make_lake_row(n, creation_date=date, request=text)
        for n, (date, text) in enumerate(dated_requests)
    ]
    lake_compaction(
        spark, write_tables(tmp_path, lake_rows=rows), f"{tmp_path}/data", target_bytes
    )

    sizes_by_day = defaultdict(list)
    for file in tmp_path.glob("data/*/*/day_folder=*/*.parquet"):
        sizes_by_day[file.parent.name.partition("=")[2]].append(file.stat().st_size)
    file_counts = {day: len(sizes) for day, sizes in sizes_by_day.items()}
    assert file_counts == {"2025-03-29": 3, "2025-03-30": 1, "unknown": 1}
    assert sizes_by_day["2025-03-29"] == pytest.approx([target_bytes] * 3, rel=0.4)


def test_compaction_is_not_committed_on_row_count_mismatch(
    spark, tmp_path, monkeypatch
):
    lake_df = make_input_df(spark, "lake_rows", [make_lake_row(1), make_lake_row(2)])
    compaction.compact(lake_df, str(tmp_path))
    monkeypatch.setattr(
        compaction, "_one_task_per_file", lambda df, _: df.filter("row_id = 1")
    )
    with pytest.raises(RowCountMismatch, match="1 of 2"):
        compaction.compact(lake_df, str(tmp_path))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "batch", "row_id"
    ) == [(0, 1), (0, 2)]


def test_backfill_inserts_missing_tickets_once_and_preserves_existing_rows(
    spark, tmp_path
):
    lake_df = make_input_df(spark, "lake_rows", [make_lake_row(1, request="stored")])
    payloads = [
        ticket(1, request="other"),
        ticket(2, request="first"),
        ticket(2, request="second"),
    ]
    messages_df = make_input_df(
        spark,
        "topic_messages",
        [make_message(n, value) for n, value in enumerate(payloads)],
    )

    assert collect_sorted_rows(
        WorkingLake(lake_df, str(tmp_path)).backfill(messages_df), "request"
    ) == [("first",)]
    reopened_lake = WorkingLake(lake_df, str(tmp_path))
    assert collect_sorted_rows(reopened_lake.backfill(messages_df)) == []
    enriched_df = reopened_lake.read().dropna(
        subset=["last_processed_at", "support_team"]
    )
    assert collect_sorted_rows(enriched_df, "request") == [("first",), ("stored",)]


def test_merge_applies_only_newer_versions(spark, tmp_path):
    def make_outbox_df(hours, request):
        entries = [entry(n, queued_at=at(hours=hours), request=request) for n in (1, 2)]
        return make_input_df(spark, "outbox_tickets", entries)

    current_tickets = CurrentTickets(spark, str(tmp_path))
    current_tickets.start_from(
        make_input_df(spark, "lake_rows", [make_lake_row(1, request="stored at one")])
    )
    current_tickets.merge(make_outbox_df(1, "queued at one"))
    actual = collect_sorted_rows(current_tickets.read(), "action", "request")
    assert actual == [("inserted", "queued at one"), ("stale", "stored at one")]
    current_tickets.merge(make_outbox_df(2, None))
    assert (
        collect_sorted_rows(current_tickets.read(), "action", "request")
        == [("updated", None)] * 2
    )


def test_daily_summary_merges_late_data_and_ignores_replayed_increments(
    spark, tmp_path
):
    initial_df = make_input_df(spark, "lake_rows", [make_lake_row(1)])
    late_df = make_input_df(
        spark, "lake_rows", [make_lake_row(2, last_processed_at=at(days=3))]
    )
    for increment_df in (initial_df, late_df, late_df, initial_df):
        DailySummary(spark, str(tmp_path)).merge(increment_df)
    summary_df = DailySummary(spark, str(tmp_path)).read()
    actual = collect_sorted_rows(
        summary_df, "created_day", "row_count", "late_rows", "updated_at"
    )
    assert actual == [(at().date(), 2, 1, at(days=3))]


def test_daily_summary_counts_rows_from_lagging_feeds_exactly_once(spark, tmp_path):
    def make_rows(*feed_hour_pairs):
        return [
            make_lake_row(n, feed_id=feed_id, last_processed_at=at(hours=n))
            for feed_id, n in feed_hour_pairs
        ]

    for new_rows in (make_rows((1, 9), (2, 1)), make_rows((2, 5), (3, 2)), []):
        tables_dir = write_tables(tmp_path, lake_rows=new_rows)
        summary_df = daily_summary_merge(spark, tables_dir, f"{tmp_path}/data")
    assert collect_sorted_rows(summary_df, "feed_id", "row_count") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]


def test_daily_summary_is_independent_of_increment_count(spark, awkward):
    summary_df = daily_summary_merge(spark, awkward, increments=5)
    assert_matches_sql(summary_df, awkward, "daily_summary_merge")


@pytest.mark.usefixtures("tiny_slices")
def test_content_check_matches_sql_for_narrow_offset_ranges(spark, tmp_path):
    tables = generate_edge_case_tables(seed=3)
    tables["lake_files"] = [
        file for file in tables["lake_files"] if (file["until_offset"] or 0) < 999
    ]
    tables_dir = write_tables(tmp_path, **tables)
    assert_matches_sql(
        lake_content_check(spark, tables_dir), tables_dir, "lake_content_check"
    )


def test_apply_rules_avoids_shuffle_for_large_rule_set_and_enforces_size_limit(
    spark, tmp_path
):
    tables = generate_edge_case_tables(seed=3)
    tables["routing_rules"] = [
        rule | {"rule_id": 10 * n + rule["rule_id"], "valid_from": at(hours=50 - n)}
        for n in range(100)
        for rule in tables["routing_rules"]
    ]
    tables_dir = write_tables(tmp_path, **tables)
    inputs = read_tables(spark, tables_dir, "lake_rows", "routing_rules")
    routed_df = apply_rules(*inputs).withColumnRenamed("target_team", "support_team")
    assert "Exchange" not in get_executed_plan(routed_df)
    assert_matches_sql(routed_df, tables_dir, "route_by_rules")
    with session_settings(spark, {MAX_RULE_BYTES.setting: "1000"}), pytest.raises(
        ValueError
    ):
        apply_rules(*inputs)


def test_cleanup_moves_only_unsent_legacy_rows_and_is_idempotent(spark, tmp_path):
    def make_audit_row(feed_id, body):
        return {"save_id": feed_id, "feed_id": feed_id, "saved_at": at(), "body": body}

    def make_file_row(file_id, feed_id, batch_no):
        flags = {"is_committed": True, "is_readable": True}
        return {"file_id": file_id, "feed_id": feed_id, "batch_no": batch_no} | flags

    lake_rows = [make_lake_row(n, file_id=1) for n in range(22)] + [
        make_lake_row(22, file_id=1, ticket_id=None)
    ]
    lake_rows += [make_lake_row(30, file_id=2), make_lake_row(31, file_id=99)]
    lake_rows += [make_lake_row(n, feed_id=2, file_id=3) for n in range(100, 130)]
    send_attempts = [
        (1, ticket(0)["ticket_id"]),
        (1, None),
        (2, ticket(1)["ticket_id"]),
    ]
    tables_dir = write_tables(
        tmp_path,
        feeds=[{"feed_id": 1}, {"feed_id": 2}],
        audit_saves=[make_audit_row(1, make_audit_body(3)), make_audit_row(2, "{")],
        lake_files=[
            make_file_row(1, 1, None),
            make_file_row(2, 1, 0),
            make_file_row(3, 2, None),
        ],
        lake_rows=lake_rows,
        deliveries=[
            {"feed_id": n, "ticket_id": ticket_id, "outcome": "error"}
            for n, ticket_id in send_attempts
        ],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            lake_ghost_cleanup(spark, tables_dir, f"{tmp_path}/data")
        ) == [
            (1, 3, 25, "GHOST_DATA", 22, 3, "SYNCED"),
            (2, 0, 30, "GHOST_DATA", 0, 30, "GHOST_DATA"),
        ]
    holding_table = CleanedLake(spark, f"{tmp_path}/data/without_ghosts").holding
    assert holding_table.batches() == [0]
    assert collect_sorted_rows(holding_table.read()) == collect_sorted_rows(
        make_input_df(spark, "lake_rows", lake_rows[1:23])
    )


def test_inactive_clients_are_anonymised_and_stale_versions_reported(spark, tmp_path):
    def make_row(n, client_id, days_ago, **overrides):
        return make_lake_row(
            n, client_id=client_id, last_processed_at=at(days=-days_ago), **overrides
        )

    expired_ticket_id = ticket(1)["ticket_id"]
    rows = [
        make_row(0, 1000, 0),
        make_row(1, 1001, 21.001),
        make_row(2, 1002, 21),
        make_row(3, 1003, 50),
    ]
    rows += [
        make_row(4, None, 0, ticket_id=expired_ticket_id, feed_id=2),
        make_row(5, 1000, 50, ticket_id=expired_ticket_id),
    ]
    rows += [make_row(6, 1001, 50, ticket_id=""), make_row(7, None, 50, ticket_id="")]
    lake_df = make_input_df(spark, "lake_rows", rows)
    outbox_df = make_input_df(spark, "outbox_tickets", [entry(1, client_id=1003)])
    for _ in range(2):
        anonymised_lake = AnonymisedLake(spark, str(tmp_path))
        anonymised_lake.rewrite(lake_df, outbox_df)

    stored_df = spark.read.parquet(f"{tmp_path}/lake")
    anonymised_rows = collect_sorted_rows(
        stored_df.filter("request IS NULL"), "row_id", "client_id", "anonymised"
    )
    assert (stored_df.count(), anonymised_rows) == (
        8,
        [(n, None, True) for n in (1, 4, 6)],
    )
    assert collect_sorted_rows(anonymised_lake.record.read()) == [(1, 2), (2, 1)]
    with pytest.raises(RetentionViolationError, match=r"\[0\]"):
        AnonymisedLake(spark, str(tmp_path)).rewrite(lake_df, outbox_df, days=20)


def test_warehouse_replaces_facts_with_older_rows_and_ignores_replayed_increments(
    spark, tmp_path
):
    customers_df = make_input_df(
        spark, "customer", [{"c_custkey": 1000, "c_name": "A", "c_nationkey": 1}]
    )
    nations_df = make_input_df(spark, "nation", [{"n_nationkey": 1, "n_name": "B"}])
    newer_rows = [
        make_lake_row(1, client_id=None),
        make_lake_row(2),
        make_lake_row(3, client_id=None),
    ]
    older_rows = [
        make_lake_row(4, **ticket(1, client_id=-(2**31)), last_processed_at=at())
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    for increment in (newer_rows, older_rows, newer_rows):
        warehouse.load(
            make_input_df(spark, "lake_rows", increment), customers_df, nations_df
        )
    warehouse.check()

    actual = collect_sorted_rows(
        warehouse.read(), "ticket_id", "client_key", "client_id", "nation_name"
    )
    assert [row[2:] for row in actual] == [(-(2**31), None), (1000, "B"), (None, None)]
    assert len({row[1] for row in actual} - {None}) == 3
    assert spark.read.parquet(f"{tmp_path}/*/batch=2").isEmpty()
    warehouse.facts.upsert(warehouse.facts.read().replace(0, -1, "client_key"))
    with pytest.raises(ReferentialIntegrityError):
        warehouse.check()


@pytest.mark.usefixtures("paris_time")
def test_quarantine_repair_recovers_only_repairable_messages_and_is_idempotent(
    spark, tmp_path
):
    # All malformed payloads below are synthetic.
    valid_ticket = ticket(
        client_id=4000, creation_date="2025-03-30T02:30:00", request='Ça "fuit" [1]'
    )
    repairable_cases = [
        ("unwrapped", json.dumps([valid_ticket]).encode(), {}),
        ("unquoted", valid_ticket | {"client_id": "4000"}, {}),
        ("from_key", valid_ticket | {"client_id": 4000.5}, {"msg_key": b"4000"}),
        ("reformatted", valid_ticket | {"creation_date": "2025-03-30 02:30:00"}, {}),
        ("reformatted", valid_ticket | {"creation_date": "30/03/2025 02:30"}, {}),
        (
            "reformatted",
            valid_ticket | {"creation_date": "2025-03-30T04:30:00+02:00"},
            {},
        ),
        (
            "send_time",
            valid_ticket | {"creation_date": "hier"},
            {"msg_time": at(minutes=150)},
        ),
        (
            "unwrapped,unquoted",
            json.dumps([valid_ticket | {"client_id": "4000"}]).encode(),
            {},
        ),
    ]
    ignored_cases = [
        (None, valid_ticket, {}),
        (None, None, {}),
        (None, b"[]", {}),
        (None, b"[7]", {}),
        (None, json.dumps([valid_ticket, valid_ticket]).encode(), {}),
        (None, valid_ticket | {"ticket_id": None}, {}),
        (None, valid_ticket | {"client_id": None}, {"msg_key": b"99999999999"}),
    ]
    cases = repairable_cases + ignored_cases
    messages = [
        make_message(n, value, **overrides)
        for n, (_, value, overrides) in enumerate(cases)
    ]
    tables_dir = write_tables(tmp_path, topic_messages=messages)

    expected = [
        (n, repairs, *valid_ticket.values())
        for n, (repairs, *_) in enumerate(repairable_cases)
    ]
    for _ in range(2):
        recovered_df = quarantine_repair(spark, tables_dir, f"{tmp_path}/data")
        assert (
            collect_sorted_rows(recovered_df, "msg_offset", "repairs", *TICKET_FIELDS)
            == expected
        )
