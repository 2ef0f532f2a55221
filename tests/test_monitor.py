"""Tests for reconciling audit files with lake directories. The corrupt files are synthetic."""

import queue
import shutil
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.support import (
    append_rows,
    at,
    make_audit_body,
    entry,
    make_input_df,
    make_lake_row,
    make_message,
    collect_sorted_rows,
    shared_folder,
    ticket,
    write_tables,
)
from ticketlake.sources.tables import stream_table
from ticketlake.streaming.control import stop_cleanly
from ticketlake.streaming.ingest import start_ingest
from ticketlake.streaming.monitor import Monitor, reconcile_paths
from ticketlake.streaming.publisher import Publisher

_TIMEOUT_SECONDS = 120


@pytest.fixture
def audit(tmp_path) -> Path:
    return tmp_path / "audit.json"


@pytest.fixture
def lake(spark, tmp_path) -> Path:
    """Create a lake with three rows: a ticket, its duplicate and an empty message."""
    _ingest(
        spark,
        tmp_path,
        [make_message(0, ticket()), make_message(1, ticket()), make_message(2, None)],
    )
    return tmp_path / "lake"


def _ingest(spark, folder, messages):
    append_rows(folder, "topic_messages", messages)
    stream_df = stream_table(spark, str(folder), "topic_messages")
    start_ingest(stream_df, f"{folder}/lake", f"{folder}/checkpoint").awaitTermination()


def _get_report_row(spark, audit_path, lake_path, *columns):
    (row,) = collect_sorted_rows(
        reconcile_paths(spark, str(audit_path), str(lake_path)), *columns
    )
    return row


@contextmanager
def _run_monitor(spark, folder, start):
    """Run a monitor on a short interval and yield a function that waits for an expected report."""
    report_queue = queue.Queue()

    def on_report(report_df):
        report_queue.put(
            collect_sorted_rows(report_df, "confirmed", "stored", "status")
        )

    def await_report(*expected):
        reports = (
            report_queue.get(timeout=_TIMEOUT_SECONDS)
            for _ in range(report_queue.qsize() + 3)
        )
        assert [expected] in reports

    monitor = Monitor(spark, f"{folder}/monitor", seconds=0.1, on_report=on_report)
    with shared_folder(spark, f"{folder}/shared"):
        query = start(monitor)
        try:
            yield await_report
        finally:
            stop_cleanly(query)
    report_count = monitor.reports.last_batch() + 1
    assert monitor.reports.read().count() == report_count >= 3
    assert not list(Path(folder, "shared").iterdir())


def test_multiline_audit_is_reconciled_against_committed_rows(spark, audit, lake):
    audit.write_text(make_audit_body(5, last_update="2025-03-30T10:11:12.131415"))
    shutil.copy(next(lake.glob("*.parquet")), lake / "part-unfinished.parquet")
    *report_values, checked_at = _get_report_row(spark, audit, lake)
    assert report_values == [
        1,
        5,
        3,
        2,
        "LAGGING",
        "AVAILABLE",
        "10:11:12",
        "AVAILABLE",
    ]
    assert list(map(len, checked_at.split(":"))) == [2, 2, 2]


def test_missing_audit_and_lake_count_as_zero(spark, audit, tmp_path):
    actual = _get_report_row(
        spark, audit, tmp_path / "lake", "status", "audit_state", "lake_state"
    )
    assert actual == ("WAITING", "MISSING", "MISSING")


@pytest.mark.parametrize(
    "body",
    [
        pytest.param("", id="empty"),
        pytest.param(make_audit_body(5)[:-9], id="truncated"),
        pytest.param(make_audit_body(None), id="null count"),
        pytest.param(make_audit_body(5, last_update=None), id="no time"),
        pytest.param("[]", id="no object"),
        pytest.param(f'{make_audit_body(5)},"x":1', id="text after"),
        pytest.param(f'null,"audit":{make_audit_body(5)}', id="text before"),
        pytest.param(make_audit_body(5) + ',{"seal":1}]}', id="second object"),
    ],
)
def test_corrupt_audit_counts_as_zero(spark, audit, tmp_path, body):
    audit.write_text(body)
    actual = _get_report_row(
        spark, audit, tmp_path / "lake", "confirmed", "audit_state", "audit_time"
    )
    assert actual == (0, "UNREADABLE", None)


def test_corrupt_audit_table_is_unreadable_with_or_without_checksums(
    spark, deployment, lake
):
    Publisher(spark, deployment).publish(
        make_input_df(spark, "outbox_tickets", [entry(1)])
    )
    file = max(
        Path(deployment.audit_path).glob("*/*.json"),
        key=lambda path: path.stat().st_size,
    )
    file.write_text(file.read_text()[:-20])
    for _ in range(2):
        actual = _get_report_row(
            spark, deployment.audit_path, lake, "feed_id", "confirmed", "audit_state"
        )
        assert actual == (1, 0, "UNREADABLE")
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)


def test_audit_rewritten_during_report_counts_as_zero(spark, audit, tmp_path):
    audit.write_text(make_audit_body(5))
    report_df = reconcile_paths(spark, str(audit), f"{tmp_path}/lake")
    audit.write_text("{")
    assert collect_sorted_rows(report_df, "confirmed", "audit_state") == [
        (0, "UNREADABLE")
    ]


@pytest.mark.parametrize(
    ("pattern", "content"),
    [
        ("*.parquet", b"not Parquet"),
        ("*.parquet", b""),
        ("*.parquet", None),
        ("_spark_metadata/0", b"v1\n{"),
    ],
    ids=["overwritten file", "emptied file", "lost file", "cut commit log"],
)
def test_corrupt_lake_counts_as_zero(spark, audit, lake, pattern, content):
    audit.write_text(make_audit_body(3))
    file = next(lake.glob(pattern))
    file.unlink() if content is None else file.write_bytes(content)
    actual = _get_report_row(spark, audit, lake, "stored", "status", "lake_state")
    assert actual == (0, "LAGGING", "UNREADABLE")


def test_lake_without_feed_id_or_commit_log_defaults_to_single_feed(
    spark, audit, tmp_path
):
    audit.write_text(make_audit_body(2))
    make_input_df(spark, "lake_rows", [make_lake_row(1)] * 23).drop(
        "feed_id"
    ).write.parquet(f"{tmp_path}/old")
    assert _get_report_row(spark, audit, tmp_path / "old", "lag", "status") == (
        -21,
        "GHOST_DATA",
    )


@pytest.mark.parametrize("start", [Monitor.poll, Monitor.follow_lake])
def test_monitor_keeps_reporting_when_lake_is_missing_or_stalled(
    spark, audit, tmp_path, start
):
    audit.write_text(make_audit_body(2))
    lake_path = f"{tmp_path}/lake"
    with _run_monitor(
        spark, tmp_path, lambda monitor: start(monitor, str(audit), lake_path)
    ) as await_report:
        await_report(2, 0, "LAGGING")
        _ingest(spark, tmp_path, [make_message(0, ticket())])
        await_report(2, 1, "LAGGING")
        await_report(2, 1, "LAGGING")
        _ingest(spark, tmp_path, [make_message(1, None)])
        await_report(2, 2, "SYNCED")


def test_late_arriving_audit_save_does_not_override_latest(spark, tmp_path):
    def make_audit_save(save_id, confirmed):
        metadata = {"save_id": save_id, "feed_id": 1, "saved_at": at(minutes=save_id)}
        return metadata | {"body": make_audit_body(confirmed)}

    tables = write_tables(
        tmp_path, feeds=[{"feed_id": 1}], audit_saves=[make_audit_save(2, 1)]
    )
    with _run_monitor(
        spark, tmp_path, lambda monitor: monitor.follow_tables(tables)
    ) as await_report:
        await_report(1, 0, "LAGGING")
        await_report(1, 0, "LAGGING")
        append_rows(tmp_path, "audit_saves", [make_audit_save(1, 50)])
        append_rows(tmp_path, "lake_rows", [make_lake_row(1)])
        await_report(1, 1, "SYNCED")
