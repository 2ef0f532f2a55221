"""Tests for the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, get_executed_plan
from ticketlake.operators.messages import decode, route_and_stamp
from ticketlake.operators.teams import compute_daily_trend
from ticketlake.operators.tickets import mark_deduplicated
from ticketlake.plans.catalog import get_all_jobs
from ticketlake.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("fixed_plans")

JOBS = get_all_jobs()


def _get_scanned_columns(plan: str) -> set[str]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return set(re.findall(r"(\w+)#", ",".join(scans)))


def test_ingest_has_no_shuffle_or_python_udf(spark, tiny):
    plan = get_executed_plan(
        route_and_stamp(decode(read_table(spark, tiny, "topic_messages")))
    )
    assert not re.search("Exchange|Python|Arrow", plan)


def test_filter_on_decoded_field_parses_json_once(spark, tiny):
    tickets_df = decode(read_table(spark, tiny, "topic_messages"), "ticket_id", "type")
    assert (
        get_executed_plan(tickets_df.filter("type = 'Connexion'")).count("from_json")
        == 1
    )


@pytest.mark.parametrize(
    "name",
    ["message_decode", "audit_read_states", "ticket_validation", "route_by_rules"],
)
def test_row_level_jobs_do_not_shuffle(spark, tiny, name):
    assert "Exchange" not in get_executed_plan(JOBS[name](spark, tiny))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("approx_heavy_keys", "msg_key"),
        ("offset_gaps", "feed_id partition_no msg_offset msg_time"),
        ("reconcile_report", "feed_id save_id saved_at body is_committed is_readable"),
        ("team_daily_trend", "row_id ticket_id creation_date type last_processed_at"),
        ("lag_hourly", "feed_id delivery_id outcome answered_at last_processed_at"),
    ],
)
def test_scans_prune_unused_columns(spark, tiny, name, columns):
    assert _get_scanned_columns(get_executed_plan(JOBS[name](spark, tiny))) == set(
        columns.split()
    )


def test_filters_are_pushed_down_to_scan(spark, tiny):
    assert "EqualTo(outcome,confirmed)" in get_executed_plan(
        JOBS["lag_breakdown"](spark, tiny)
    )


def test_global_running_totals_avoid_single_partition_window(spark, tiny):
    windows = re.findall(
        r"Window \[.*currentrow.*",
        get_executed_plan(JOBS["running_progress"](spark, tiny)),
    )
    assert windows
    assert all(
        re.search(r"windowspecdefinition\((_slice|feed_id)#", window)
        for window in windows
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, tiny):
    plan = get_executed_plan(JOBS["top_clients_per_team"](spark, tiny))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_reports_on_deduplicated_lake_skip_ticket_id_shuffle(spark, awkward):
    trend_df = compute_daily_trend(
        mark_deduplicated(JOBS["lake_deduplicate"](spark, awkward))
    )
    assert "hashpartitioning(ticket_id" not in get_executed_plan(trend_df)
    assert_matches_sql(trend_df, awkward, "team_daily_trend")


def test_copies_column_does_not_bypass_deduplication(spark, awkward):
    lake_df = read_table(spark, awkward, "lake_rows").withColumn("copies", F.lit(1))
    assert_matches_sql(compute_daily_trend(lake_df), awkward, "team_daily_trend")
