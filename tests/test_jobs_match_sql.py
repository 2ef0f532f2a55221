"""Tests that each job's output matches its reference SQL query, if it has one."""

import pytest

from tests.support import assert_matches_sql
from ticketlake.plans.catalog import get_all_jobs, get_expected_sql

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if get_expected_sql(name)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_tables(spark, small, name):
    assert_matches_sql(JOBS[name](spark, small), small, name)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.usefixtures("tiny_slices", "paris_time")
def test_job_matches_sql_on_edge_cases_with_hot_key_splitting(spark, awkward, name):
    assert_matches_sql(JOBS[name](spark, awkward), awkward, name)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty, name):
    grand_totals = {"team_priority_totals": [("ALL", "ALL", 0, 0)]}
    assert JOBS[name](spark, empty).collect() == grand_totals.get(name, [])


def test_only_approximate_ml_and_repair_jobs_lack_reference_sql():
    jobs_without_sql = JOBS.keys() - JOBS_WITH_SQL - {"quarantine_repair"}
    assert all(name.startswith(("approx_", "learned_")) for name in jobs_without_sql)
