"""Tests of the jobs' documented boundary conditions against hand-computed results."""

from tests.support import (
    at,
    make_lake_row,
    make_message,
    collect_sorted_rows,
    ticket,
    write_tables,
)
from ticketlake.functions.times import MICROS_PER_MINUTE, MICROS_PER_SECOND
from ticketlake.plans.catalog import get_all_jobs

JOBS = get_all_jobs()


def _make_append_record(offset, appended_at, feed=1, partition=0):
    position = {"feed_id": feed, "partition_no": partition, "msg_offset": offset}
    return position | {"appended_at": appended_at}


def _make_file_record(until_offset=None, written_at=None, is_committed=True):
    state = {
        "until_offset": until_offset,
        "written_at": written_at,
        "is_committed": is_committed,
    }
    return {"feed_id": 1, "partition_no": 0} | state


def _send(delivery_id, outcome, minute, ticket_id=None):
    timestamps = dict.fromkeys(["sent_at", "answered_at"], at(minutes=minute))
    return {
        "delivery_id": delivery_id,
        "feed_id": 1,
        "outcome": outcome,
        "ticket_id": ticket_id,
    } | timestamps


def _make_lake_row_created_at(row_id, created_at, **overrides):
    return make_lake_row(row_id, creation_date=created_at.isoformat(), **overrides)


def test_retention_risk(spark, tmp_path):
    age_days_by_offset = {0: 12, 1: 11, 3: 11, 4: 3, 5: 2.999, 6: 0}
    appends = [
        _make_append_record(offset, at(days=-age))
        for offset, age in age_days_by_offset.items()
    ]
    appends += [
        appends[1],
        _make_append_record(0, at(days=-20), partition=1),
        _make_append_record(0, at(days=-20), feed=2),
    ]
    tables = write_tables(
        tmp_path,
        feeds=[{"feed_id": 1, "retention_days": 10}, {"feed_id": 2}],
        topic_appends=appends,
        topic_messages=[
            make_message(offset, None, msg_time=at(days=-99)) for offset in (4, 5, 6)
        ],
        lake_files=[
            _make_file_record(until_offset=1),
            _make_file_record(until_offset=6, is_committed=False),
        ],
    )
    assert collect_sorted_rows(JOBS["retention_risk"](spark, tables)) == [
        (1, 0, 10, 2, 3, 1, at(days=-3)),
        (1, 1, 10, 1, 0, 0, None),
    ]


def test_ingest_stalls(spark, tmp_path):
    """A stall needs three distinct messages and over 32 minutes (two triggers + grace period)."""
    minutes = [0, 1, 2, 100, 101, 102, 200, 201, 300, 301, 340]
    appends = [
        _make_append_record(offset, at(minutes=minute))
        for offset, minute in enumerate(minutes)
    ]
    tables = write_tables(
        tmp_path,
        feeds=[{"feed_id": 1, "trigger_seconds": 60}],
        topic_appends=[*appends, appends[6]],
        lake_files=[
            _make_file_record(written_at=at(minutes=minute))
            for minute in (32, 133, 290)
        ],
    )
    assert collect_sorted_rows(JOBS["ingest_stalls"](spark, tables)) == [
        (1, at(minutes=100), at(minutes=133), 33 * MICROS_PER_MINUTE, 3),
        (1, at(minutes=300), None, 40 * MICROS_PER_MINUTE, 3),
    ]


def test_redelivery_profile(spark, tmp_path):
    payloads = [
        ticket(1),
        ticket(1),
        ticket(2),
        ticket(1, request="corrected"),
        None,
        None,
        ticket(1),
    ]
    messages = [
        make_message(offset, payload) for offset, payload in enumerate(payloads)
    ]
    messages.append(make_message(3, ticket(2), partition_no=1))
    tables = write_tables(tmp_path, topic_messages=messages)
    (profile,) = JOBS["redelivery_profile"](spark, tables).collect()
    assert profile.asDict() == {
        "feed_id": 1,
        "tickets": 3,
        "redelivered": 2,
        "across_partitions": 1,
        "surplus_messages": 3,
        "most_copies": 3,
        "longest_spread_us": 6 * MICROS_PER_SECOND,
    }


def test_ticket_conflicts(spark, tmp_path):
    overrides = {"feed_id": 2, "request": None, "last_processed_at": at(hours=5)}
    rows = [
        make_lake_row(n, ticket_id=ticket_id)
        for n, ticket_id in enumerate(["a", "a", "same", "same", None])
    ]
    rows += [
        make_lake_row(8, ticket_id="a", **overrides),
        make_lake_row(9, ticket_id=None, **overrides),
    ]
    actual = collect_sorted_rows(
        JOBS["ticket_conflicts"](spark, write_tables(tmp_path, lake_rows=rows))
    )
    assert actual == [("a", 3, "feed_id,request", at(hours=1), at(hours=5))]


def test_lag_episodes(spark, tmp_path):
    """The lag at minutes 0 to 6 is 10, 11, 13, 13, 10, 10 and 11."""
    confirmed_minutes = [0] * 10 + [1, 2, 2, 3, 5, 5, 6]
    stored_minutes = [3, 4, 4, 4, 5, 5]
    deliveries = [
        _send(n, "confirmed", minute) for n, minute in enumerate(confirmed_minutes)
    ]
    tables = write_tables(
        tmp_path,
        deliveries=[*deliveries, deliveries[0], _send(99, "error", 0)],
        lake_rows=[
            make_lake_row(n, last_processed_at=at(minutes=m))
            for n, m in enumerate(stored_minutes)
        ],
    )
    assert collect_sorted_rows(JOBS["lag_episodes"](spark, tables)) == [
        (1, at(minutes=1), at(minutes=4), 13, at(minutes=2)),
        (1, at(minutes=6), None, 11, at(minutes=6)),
    ]


def test_delivery_outages(spark, tmp_path):
    outcome_by_code = {"e": "error", "c": "confirmed", "p": "pending"}
    ticket_ids = [None, None, None, "a", "b", "a", None, None, "c", "d", "e"]
    deliveries = [
        _send(n, outcome_by_code[code], n, ticket_ids[n])
        for n, code in enumerate("eecepeeceee")
    ]
    tables = write_tables(tmp_path, deliveries=[*deliveries, deliveries[0]])
    assert collect_sorted_rows(JOBS["delivery_outages"](spark, tables)) == [
        (3, 1, 3, 1, at(minutes=3), at(minutes=6), at(minutes=7)),
        (8, 1, 3, 3, at(minutes=8), at(minutes=10), None),
    ]


def test_volume_spikes(spark, tmp_path):
    """The baseline is two tickets for hours 1 and 2, and zero for all other hours."""
    counts = {(day, hour): 2 for day in range(4) for hour in (1, 2)}
    counts |= {(7, 0): 9, (7, 1): 7, (7, 2): 6, (7, 3): 5, (7, 4): 4}
    timestamps = [
        at(days=day, hours=hour) for (day, hour), n in counts.items() for _ in range(n)
    ]
    tables = write_tables(
        tmp_path,
        lake_rows=[_make_lake_row_created_at(*args) for args in enumerate(timestamps)],
    )
    assert collect_sorted_rows(JOBS["volume_spikes"](spark, tables)) == [
        ("Support Réseau", at(days=7, hours=1), 7, 2),
        ("Support Réseau", at(days=7, hours=3), 5, 0),
    ]


def test_incident_groups(spark, tmp_path):
    critical = {"priority": "CRITIQUE"}
    rows = [
        _make_lake_row_created_at(1, at(), ticket_id="b"),
        _make_lake_row_created_at(2, at(hours=24), ticket_id="c", **critical),
        _make_lake_row_created_at(
            3, at(hours=24, minutes=30), ticket_id="a", client_id=None, **critical
        ),
        _make_lake_row_created_at(
            4, at(hours=25, microseconds=1), ticket_id="d", client_id=None, **critical
        ),
        _make_lake_row_created_at(5, at(hours=48, microseconds=1), ticket_id="e"),
        _make_lake_row_created_at(6, at(), ticket_id="f", feed_id=2),
    ]
    incidents_df = JOBS["incident_groups"](
        spark, write_tables(tmp_path, lake_rows=rows)
    )
    linked_rows = collect_sorted_rows(
        incidents_df.filter("incident_size = 3"),
        "ticket_id",
        "incident_id",
        "opened_at",
    )
    assert linked_rows == [(ticket_id, "a", at()) for ticket_id in "abc"]
    assert collect_sorted_rows(
        incidents_df.filter("incident_size = 1"), "incident_id"
    ) == [("d",), ("e",), ("f",)]
