"""Tests that each entry is published, and each attempt counted, exactly once despite failures."""

import json
import logging
from collections import defaultdict
from pathlib import Path

import pytest

from tests.support import (
    append_rows,
    at,
    make_audit_body,
    entry,
    make_input_df,
    collect_sorted_rows,
    write_tables,
)
from ticketlake.limits import MAX_PUBLISH_ROWS
from ticketlake.model import POSITION
from ticketlake.operators.audits import to_restored_audits
from ticketlake.operators.deliveries import compute_feed_counters
from ticketlake.operators.messages import decode
from ticketlake.plans.audits.jobs import delivery_counters
from ticketlake.session import session_settings
from ticketlake.sources.audits import read_audits
from ticketlake.sources.tables import stream_table
from ticketlake.streaming.publisher import Publisher, PublishFailed

CLOCK = "2025-04-01T08:00:00"


def _make_outbox_df(spark, entry_ids):
    return make_input_df(
        spark, "outbox_tickets", [entry(entry_id) for entry_id in entry_ids]
    )


def _raise_disk_full(*_, **__):
    raise OSError("the disk is full")


@pytest.mark.usefixtures("tiny_slices")
def test_messages_are_partitioned_by_client_in_queue_order(spark, deployment):
    client_ids = [1000, 1000, 1000, 1001, 1002, 1003, None]
    entries = [
        entry(
            n,
            feed_id=n % 2,
            client_id=client_ids[n % 7],
            queued_at=at(seconds=-n),
            request=str(n),
        )
        for n in range(140)
    ]
    publisher = Publisher(spark, deployment)
    publisher.publish(
        make_input_df(spark, "outbox_tickets", entries + entries[:20]), batches=3
    )

    offsets_by_partition = defaultdict(list)
    messages_by_client = defaultdict(list)
    messages_df = decode(publisher.topic.read())
    for feed_id, partition, offset, key, request in collect_sorted_rows(
        messages_df, *POSITION, "msg_key", "request"
    ):
        offsets_by_partition[feed_id, partition].append(offset)
        messages_by_client[feed_id, key and int(key)].append((partition, int(request)))
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert sum(map(len, offsets_by_partition.values())) == len(entries)
    for (_, client_id), client_messages in messages_by_client.items():
        partitions, entry_ids = zip(*client_messages)
        assert (len(set(partitions)) == 1) == (client_id is not None)
        assert client_id is None or list(entry_ids) == sorted(entry_ids, reverse=True)
    delivery_rows = collect_sorted_rows(
        publisher.deliveries.read(), *POSITION, "ticket_id"
    )
    assert delivery_rows == collect_sorted_rows(messages_df, *POSITION, "ticket_id")


def test_reruns_send_only_new_entries_with_unique_delivery_ids(spark, deployment):
    assert Publisher(spark, deployment, clock=CLOCK).publish(
        _make_outbox_df(spark, range(3))
    ) == (3, 3, 0)
    assert Publisher(spark, deployment).publish(_make_outbox_df(spark, range(3))) == (
        3,
        3,
        0,
    )
    publisher = Publisher(spark, deployment)
    assert publisher.publish(_make_outbox_df(spark, range(-2, 5))) == (7, 7, 0)
    assert (
        len(set(collect_sorted_rows(publisher.deliveries.read(), "delivery_id"))) == 7
    )
    assert collect_sorted_rows(publisher.topic.read(), "msg_offset") == [
        (offset,) for offset in range(7)
    ]
    assert collect_sorted_rows(publisher.audits.read(), "start_time") == [(CLOCK,)]


def test_audit_is_written_as_nested_json(spark, deployment):
    Publisher(spark, deployment, clock=CLOCK).publish(_make_outbox_df(spark, range(2)))
    text = "".join(
        file.read_text() for file in Path(deployment.audit_path).glob("*/*.json")
    )
    document = json.loads(text)
    counters = {"sent_attempts": 2, "confirmed": 2, "errors": 0}
    assert document["metrics"] == counters | {"start_time": CLOCK}
    assert document["last_update"] > CLOCK


def test_graceful_stop_leaves_every_send_audited(spark, deployment):
    publisher = Publisher(spark, deployment)
    stop_signals = iter([False, True])
    totals = publisher.publish(
        _make_outbox_df(spark, range(9)), batches=3, should_stop=stop_signals.__next__
    )
    assert totals == (3, 3, 0)
    assert collect_sorted_rows(publisher.deliveries.read(), "entry_id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_failed_send_is_reported_counted_and_retried(spark, deployment, monkeypatch):
    failing_publisher = Publisher(spark, deployment)
    monkeypatch.setattr(failing_publisher.topic, "send", _raise_disk_full)
    with pytest.raises(PublishFailed, match="the disk is full"):
        failing_publisher.publish(_make_outbox_df(spark, range(2)))
    assert failing_publisher.totals() == (2, 0, 2)

    restarted_publisher = Publisher(spark, deployment)
    assert restarted_publisher.publish(_make_outbox_df(spark, range(2))) == (4, 2, 2)
    assert restarted_publisher.topic.read().count() == 2


def test_send_failure_marks_only_current_size_limited_batch(
    spark, deployment, monkeypatch, caplog
):
    def fail_on_second_batch(messages, batch, like):
        if batch == 2:
            spark.range(1).selectExpr(
                "java_method('java.net.URI', 'create', id || ' :')"
            ).collect()
        return original_send(messages, batch, like)

    outbox_df = make_input_df(
        spark, "outbox_tickets", [entry(n % 5, queued_at=at()) for n in range(7)]
    )
    publisher = Publisher(spark, deployment)
    original_send = publisher.topic.send
    monkeypatch.setattr(publisher.topic, "send", fail_on_second_batch)
    caplog.set_level(logging.INFO, "ticketlake")
    with session_settings(spark, {MAX_PUBLISH_ROWS.setting: "2"}):
        with pytest.raises(PublishFailed):
            publisher.publish(outbox_df)
        assert Publisher(spark, deployment).publish(outbox_df) == (7, 5, 2)

    deliveries_df = publisher.deliveries.read()
    failed_rows = collect_sorted_rows(
        deliveries_df.filter("outcome = 'error'"), "entry_id", "error_kind"
    )
    assert failed_rows == [(2, "URISyntaxException"), (3, "URISyntaxException")]
    assert collect_sorted_rows(
        deliveries_df.dropna(subset="msg_offset"), "entry_id", "msg_offset"
    ) == [(n, n) for n in range(5)]
    logged_totals = [
        record.args for record in caplog.records if record.name.endswith("publisher")
    ]
    assert logged_totals == [(1, 2, 2, 0), (2, 4, 2, 2), (3, 6, 4, 2), (4, 7, 5, 2)]


def test_delivery_counters_returns_only_rewritten_feeds(spark, tmp_path):
    for feed_id in (1, 2):
        delivery = {
            "delivery_id": feed_id,
            "feed_id": feed_id,
            "sent_at": at(),
            "outcome": "confirmed",
        }
        tables = write_tables(tmp_path / str(feed_id), deliveries=[delivery])
        counters_df = delivery_counters(spark, tables, f"{tmp_path}/data")
    assert collect_sorted_rows(counters_df, "feed_id", "confirmed") == [(2, 1)]


@pytest.mark.parametrize(
    ("part", "write"), [("deliveries", "append"), ("audits", "save")]
)
def test_restart_recovers_from_crash_after_send(
    spark, deployment, monkeypatch, part, write
):
    failing_publisher = Publisher(spark, deployment)
    monkeypatch.setattr(getattr(failing_publisher, part), write, _raise_disk_full)
    with pytest.raises(OSError, match="the disk is full"):
        failing_publisher.publish(_make_outbox_df(spark, range(2)))

    restarted_publisher = Publisher(spark, deployment)
    assert restarted_publisher.publish(_make_outbox_df(spark, range(3))) == (3, 3, 0)
    assert restarted_publisher.topic.read().count() == 3


def test_restoring_counters_from_audit_file_is_idempotent(spark, deployment, tmp_path):
    audit_file = tmp_path / "audit.json"
    audit_file.write_text(make_audit_body(40))
    for _ in range(2):
        publisher = Publisher(spark, deployment)
        publisher.adopt(to_restored_audits(read_audits(spark, str(audit_file))))
        assert publisher.publish(_make_outbox_df(spark, range(2))) == (43, 42, 1)


def test_sends_are_counted_after_audit_rewrite(spark, deployment):
    publisher = Publisher(spark, deployment)
    publisher.publish(_make_outbox_df(spark, range(2)))
    publisher.audits.save(compute_feed_counters(publisher.deliveries.read()))
    assert Publisher(spark, deployment).publish(_make_outbox_df(spark, range(3))) == (
        3,
        3,
        0,
    )


def test_streaming_publish_skips_duplicate_entries(spark, deployment, tmp_path):
    tables = write_tables(tmp_path, outbox_tickets=[entry(1), entry(2)])
    outbox_df = stream_table(spark, tables, "outbox_tickets")
    Publisher(spark, deployment).start(outbox_df).awaitTermination()
    append_rows(tmp_path, "outbox_tickets", [entry(2), entry(3)])
    restarted_publisher = Publisher(spark, deployment)
    restarted_publisher.start(outbox_df).awaitTermination()
    assert (restarted_publisher.totals(), restarted_publisher.topic.read().count()) == (
        (3, 3, 0),
        3,
    )
