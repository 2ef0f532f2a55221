"""End-to-end CLI tests that run commands in the order an operator would."""

import json
import re
import shutil
import signal
from pathlib import Path

import pytest

from tests.support import (
    append_rows,
    make_audit_body,
    entry,
    make_message,
    collect_sorted_rows,
    ticket,
    write_tables,
)
from ticketlake import cli
from ticketlake.plans.catalog import get_all_jobs

pytestmark = pytest.mark.usefixtures("spark")

JOBS = get_all_jobs()


@pytest.fixture
def tables(tmp_path) -> str:
    entries = [entry(n, feed_id=1 + n % 2, client_id=1000 + n % 5) for n in range(30)]
    return write_tables(tmp_path / "tables", outbox_tickets=entries)


@pytest.fixture
def run(deployment, capsys):
    def run_command(command, *args, exit_code=0) -> str:
        assert (
            cli.main([command, *args, "--data-dir", deployment.data_dir]) == exit_code
        )
        return capsys.readouterr().out

    return run_command


def test_publish_ingest_reconcile_and_export_end_to_end(
    spark, run, tables, deployment, tmp_path
):
    assert "WAITING" in run("reconcile")
    stdout = run("publish", f"{tables}/outbox_tickets.parquet", "--batches", "2")
    assert stdout == "sent_attempts=30 confirmed=30 errors=0\n"
    assert run("reconcile").count("LAGGING") == 2
    run("ingest", "--once")
    assert run("reconcile").count("SYNCED") == 2
    assert "Support Réseau|      30|" in run("follow", "team_hourly", "--once")

    lake_dir = Path(deployment.lake_path)
    export_dir = str(tmp_path / "exported")
    shutil.copy(
        max(lake_dir.glob("*.parquet"), key=lambda f: f.stat().st_size),
        lake_dir / "stray.parquet",
    )
    run("export", export_dir)

    def run_job(name, *columns):
        return collect_sorted_rows(JOBS[name](spark, export_dir), *columns)

    assert run_job("reconcile_report", "stored", "status") == [(15, "SYNCED")] * 2
    assert run_job("run_final_reports", "run_confirmed") == [(15,)] * 2
    assert set(
        run_job("audit_drift", "drift") + run_job("consumer_lag", "waiting")
    ) == {(0,)}
    assert max(run_job("lake_file_health", "open_files")) > (0,)
    for check in (
        "checkpoint_coverage",
        "lake_content_check",
        "acknowledged_message_check",
    ):
        assert run_job(check) == []


def test_chain_command_runs_full_pipeline(run, tables):
    assert (
        run("chain", f"{tables}/outbox_tickets.parquet", "--topic", "other").count(
            "SYNCED"
        )
        == 2
    )


def test_failure_logs_cause_and_exits_with_code_one(run, tables, tmp_path, caplog):
    append_rows(tables, "topic_messages", [make_message(0, ticket())])
    source_args = ("--once", "--messages", f"{tables}/topic_messages.parquet")
    run("ingest", *source_args)
    run("ingest", *source_args, "--checkpoint", f"{tmp_path}/new", exit_code=1)
    assert "batch 0: 1 rows" in caplog.text
    assert "was not written with the checkpoint" in caplog.text


def test_monitor_reports_until_sigterm(run, tmp_path, monkeypatch):
    def print_and_interrupt(report, args):
        print(json.dumps(collect_sorted_rows(report, "lag", "status")))
        signal.raise_signal(signal.SIGTERM)

    audit_path = tmp_path / "audit.json"
    audit_path.write_text(make_audit_body(7))
    monkeypatch.setattr(cli, "_show", print_and_interrupt)
    assert run("monitor", "--audit", str(audit_path)).startswith('[[7, "LAGGING"]]')


def test_job_accepts_parameters_as_cli_options(spark, tiny, tmp_path):
    output_path = str(tmp_path / "top")
    assert (
        cli.main(
            [
                "run",
                "top_clients_per_team",
                tiny,
                "--places",
                "2",
                "--save",
                output_path,
            ]
        )
        == 0
    )
    assert set(collect_sorted_rows(spark.read.parquet(output_path), "place")) == {
        (1,),
        (2,),
    }


def test_every_job_is_listed(capsys):
    assert cli.main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines if line.startswith(" ")] == list(JOBS)


def test_every_job_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert set(re.findall(r"^\| `(\w+)` ", guide, re.MULTILINE)) == set(JOBS)
