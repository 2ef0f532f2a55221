"""Tests for exactly-once ingestion across restarts, failures and misconfiguration."""

import shutil
import threading
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    append_rows,
    at,
    make_message,
    collect_sorted_rows,
    ticket,
    write_tables,
)
from ticketlake.limits import MAX_BATCH_BYTES
from ticketlake.session import session_settings
from ticketlake.sources.lake import read_lake
from ticketlake.sources.tables import read_table, stream_table
from ticketlake.streaming import ingest
from ticketlake.streaming.control import await_batch, run_until
from ticketlake.streaming.sinks import DEFAULT_TRIGGER_INTERVAL, CheckpointMismatch


class IngestHarness:
    """Test harness with an appendable file-backed topic, a lake and a checkpoint."""

    def __init__(self, spark, base_dir: Path):
        self.spark, self.folder = spark, base_dir
        self.lake = f"{base_dir}/lake"
        self.checkpoint = f"{base_dir}/checkpoint"

    def send(self, *offsets):
        append_rows(
            self.folder, "topic_messages", [make_message(n, ticket(n)) for n in offsets]
        )

    def stream(self, **options):
        return stream_table(self.spark, str(self.folder), "topic_messages", **options)

    def ingest(self, lake=None, checkpoint=None, **options):
        paths = (lake or self.lake, checkpoint or self.checkpoint)
        ingest.start_ingest(self.stream(**options), *paths).awaitTermination()

    def stamps(self) -> dict:
        rows = collect_sorted_rows(
            read_lake(self.spark, self.lake), "msg_offset", "last_processed_at"
        )
        assert len(rows) == len(dict(rows))
        return dict(rows)


@pytest.fixture
def bench(spark, tmp_path):
    return IngestHarness(spark, tmp_path)


def test_each_micro_batch_has_one_timestamp_preserved_across_restarts(bench):
    bench.send(0, 1)
    bench.send(2, 3)
    bench.ingest(maxFilesPerTrigger=1)
    initial_timestamps = bench.stamps()
    assert (
        initial_timestamps[0]
        == initial_timestamps[1]
        != initial_timestamps[2]
        == initial_timestamps[3]
    )

    bench.ingest()
    assert bench.stamps() == initial_timestamps
    bench.send(4)
    bench.ingest()
    final_timestamps = bench.stamps()
    assert final_timestamps.pop(4) > max(initial_timestamps.values())
    assert final_timestamps == initial_timestamps


def test_large_backlog_is_split_into_multiple_batches(spark, bench):
    for offset in range(3):
        bench.send(offset)
    with session_settings(spark, {MAX_BATCH_BYTES.setting: "1"}):
        bench.ingest()
    assert len(set(bench.stamps().values())) == 3


def test_read_lake_ignores_uncommitted_files(bench):
    bench.send(0, 1)
    bench.ingest()
    shutil.copy(
        next(Path(bench.lake).glob("*.parquet")),
        f"{bench.lake}/part-unfinished.parquet",
    )
    assert list(bench.stamps()) == [0, 1]


def test_rejects_mismatched_lake_and_checkpoint(bench, tmp_path):
    bench.send(0)
    bench.ingest()
    other_lake = f"{tmp_path}/other_lake"
    other_checkpoint = f"{tmp_path}/other_checkpoint"
    with pytest.raises(CheckpointMismatch):
        bench.ingest(checkpoint=other_checkpoint)
    with pytest.raises(CheckpointMismatch):
        bench.ingest(lake=other_lake)
    bench.ingest(other_lake, other_checkpoint)
    with pytest.raises(CheckpointMismatch):
        bench.ingest(checkpoint=other_checkpoint)


def test_failed_batch_raises_with_cause_and_is_reprocessed_on_restart(bench):
    bench.send(0)
    bench.send(1)
    value = F.when(F.col("msg_offset") == 1, F.raise_error("broker gone")).otherwise(
        F.lit(b"")
    )
    failing_df = bench.stream().withColumn("msg_value", value)
    with pytest.raises(StreamingQueryException, match="broker gone"):
        run_until(
            ingest.start_ingest(failing_df, bench.lake, bench.checkpoint),
            threading.Event(),
        )
    assert bench.stamps() == {}
    bench.ingest()
    assert list(bench.stamps()) == [0, 1]


def test_running_ingest_stops_on_request(bench):
    bench.send(0)
    query = ingest.start_ingest(
        bench.stream(), bench.lake, bench.checkpoint, DEFAULT_TRIGGER_INTERVAL
    )
    await_batch(query)
    bench.send(1)
    query.processAllAvailable()
    stop_event = threading.Event()
    stop_event.set()
    run_until(query, stop_event)
    assert (query.isActive, query.exception(), list(bench.stamps())) == (
        False,
        None,
        [0, 1],
    )


def test_ingest_resumes_lake_written_by_standard_file_sink(bench):
    bench.send(0)
    writer = bench.stream().select("msg_offset").writeStream.trigger(availableNow=True)
    writer.start(bench.lake, checkpointLocation=bench.checkpoint).awaitTermination()
    bench.send(1)
    bench.ingest()
    assert list(bench.stamps()) == [0, 1]


def test_quarantine_preserves_raw_message(spark, bench):
    # Synthetic malformed payload.
    malformed = b'{"ticket_id": "\xff'
    append_rows(
        bench.folder,
        "topic_messages",
        [make_message(0, ticket()), make_message(1, malformed)],
    )
    ingest.start_screening_ingest(
        bench.stream(), bench.lake, bench.checkpoint
    ).awaitTermination()
    validated_df = ingest.read_screened(spark, bench.lake)
    assert collect_sorted_rows(
        validated_df, "destination", "reason", "msg_key", "msg_value", "support_team"
    ) == [
        ("lake", None, None, None, "Support Réseau"),
        ("quarantine", "undecodable", b"1000", malformed, "Support Clientèle"),
    ]


def test_second_catch_up_resumes_from_saved_offsets(spark, bench, tmp_path):
    file = {
        "file_id": 1,
        "feed_id": 1,
        "partition_no": 0,
        "written_at": at(),
        "until_offset": 2,
    }
    files = [
        file | {"is_committed": True},
        file | {"is_committed": False, "until_offset": 3},
    ]
    files_df = read_table(spark, write_tables(tmp_path, lake_files=files), "lake_files")

    def run_catch_up(lake_name):
        lake_path = f"{tmp_path}/{lake_name}"
        ingest.catch_up(
            bench.stream(),
            files_df,
            lake_path,
            f"{lake_path}_checkpoint",
            f"{tmp_path}/positions",
        )
        return collect_sorted_rows(read_lake(spark, lake_path), "msg_offset")

    bench.send(0, 1, 2, 3)
    assert run_catch_up("first") == [(2,), (3,)]
    bench.send(4)
    assert run_catch_up("second") == [(4,)]


def test_deduplicating_ingest_uses_rocksdb_without_changing_session_config(
    spark, bench
):
    bench.send(0)
    query = ingest.start_deduplicating_ingest(
        bench.stream(), bench.lake, bench.checkpoint
    )
    query.awaitTermination()
    assert (
        "RocksDBStateStoreProvider"
        in Path(bench.checkpoint, "offsets", "0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
