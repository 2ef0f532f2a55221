"""Tests that jobs that write data are idempotent and independent of input order and batching."""

import inspect
import random
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_sql, collect_sorted_rows, write_tables
from ticketlake.limits import MAX_BATCH_BYTES
from ticketlake.plans.catalog import get_all_jobs
from ticketlake.session import session_settings

JOBS = get_all_jobs()

_STREAMED_TABLES = (
    "topic_messages",
    "deliveries",
    "lake_rows",
    "audit_saves",
    "outbox_tickets",
)
_STREAMING_JOBS = [
    "publish_continuously",
    "ingest_tickets",
    "ingest_stop_and_resume",
    "ingest_with_quarantine",
    "reconcile_continuously",
    *(name for name in JOBS if name.startswith("stream_")),
]
_REWRITING_JOBS = [
    "publish_restart_with_audit",
    "publish_ingest_reconcile",
    "ingest_catch_up",
    "delivery_counters",
    "audit_snapshots",
    "clean_tickets",
    "lake_deduplicate",
    "lake_compaction",
    "lake_file_health",
    "lake_upsert",
    "daily_summary_merge",
    "lake_ghost_cleanup",
    "lake_anonymise",
    "warehouse_load",
]


def _simulate_crash_before_last_commit(data_dir: Path) -> None:
    """Delete the last checkpoint commit so the already written micro-batch replays on restart."""
    (commits_dir,) = data_dir.rglob("commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", _STREAMING_JOBS)
def test_result_is_independent_of_arrival_order_restarts_and_replays(
    spark, tmp_path, name
):
    rows_by_table = generate_edge_case_tables(seed=11)
    streamed_rows = {table: rows_by_table.pop(table) for table in _STREAMED_TABLES}
    for rows in streamed_rows.values():
        random.Random(1).shuffle(rows)
    tables = write_tables(tmp_path / "tables", **rows_by_table)
    data_dir = tmp_path / "data"

    for chunk in range(3):
        write_tables(
            tables, **{table: rows[chunk::3] for table, rows in streamed_rows.items()}
        )
        if chunk == 2:
            _simulate_crash_before_last_commit(data_dir)
        result_df = JOBS[name](spark, tables, str(data_dir))
    assert_matches_sql(result_df, tables, name)


def test_streaming_table_is_correct_after_compaction(spark, tmp_path):
    messages = generate_edge_case_tables(seed=11)["topic_messages"]
    for chunk in range(18):
        tables = write_tables(tmp_path / "tables", topic_messages=messages[chunk::18])
    with session_settings(
        spark, {MAX_BATCH_BYTES.setting: "1", "spark.sql.shuffle.partitions": "2"}
    ):
        result_df = JOBS["stream_client_latest"](spark, tables, f"{tmp_path}/data")
    assert list(tmp_path.rglob("_FOLDED_FROM"))
    assert_matches_sql(result_df, tables, "stream_client_latest")


@pytest.mark.parametrize("name", _REWRITING_JOBS)
def test_rerun_is_idempotent(spark, awkward, tmp_path, name):
    JOBS[name](spark, awkward, str(tmp_path))
    assert_matches_sql(JOBS[name](spark, awkward, str(tmp_path)), awkward, name)


def test_stop_and_resume_ingests_about_half_per_run(spark, tiny):
    lake_df = JOBS["ingest_stop_and_resume"](spark, tiny)
    (_, first_count), (_, second_count) = collect_sorted_rows(
        lake_df.groupBy("last_processed_at").count()
    )
    assert 0.8 < first_count / second_count < 1.25


def test_data_dir_is_always_third_parameter():
    for job in JOBS.values():
        parameters = list(inspect.signature(job).parameters)
        assert parameters[:2] == ["spark", "tables"]
        assert "data_dir" not in parameters[3:]
