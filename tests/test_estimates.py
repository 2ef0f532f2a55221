"""Check that each estimate is within its error bound of an exact result computed in the test."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from tests.support import (
    at,
    make_lake_row,
    make_message,
    collect_sorted_rows,
    read_table_rows,
    ticket,
    write_tables,
)
from ticketlake.plans.estimates import jobs


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write tables whose key and value cardinality is too high for any sketch to stay exact."""
    rng = random.Random(2)
    key_counts = {
        b"heavy": 20_000,
        b"at one percent": 600,
        b"just under half a percent": 299,
    }
    keys = [key for key, count in key_counts.items() for _ in range(count)]
    keys += [str(number).encode() for number in range(60_000 - len(keys))]
    rng.shuffle(keys)
    delays = (rng.expovariate(1 / 100_000) for _ in keys)
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        topic_messages=[
            make_message(n, None, msg_key=key) for n, key in enumerate(keys)
        ],
        lake_rows=[
            make_lake_row(n, last_processed_at=at(seconds=s))
            for n, s in enumerate(delays)
        ],
    )


@pytest.fixture(params=["small", "awkward", "crowded"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, tables):
    lake_rows = read_table_rows(tables, "lake_rows")
    rows_by_period = defaultdict(list)
    first_day = min(row["last_processed_at"] for row in lake_rows).date()
    for row in lake_rows:
        day = row["last_processed_at"].date()
        for period in [
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", first_day),
        ]:
            rows_by_period[period].append(row)

    actual = collect_sorted_rows(jobs.approx_distinct_counts(spark, tables))
    assert [row[:2] for row in actual] == sorted(rows_by_period)
    for period, start, row_count, *estimates in actual:
        rows = rows_by_period[period, start]
        assert row_count == len(rows)
        for column, estimate in zip(["ticket_id", "client_id"], estimates, strict=True):
            exact_count = len({row[column] for row in rows} - {None})
            assert estimate == pytest.approx(
                exact_count, rel=0.05, abs=min(exact_count, 2)
            )


def test_distinct_counts_are_zero_when_all_ids_are_null(spark, tmp_path):
    tables = write_tables(
        tmp_path, lake_rows=[make_lake_row(1, ticket_id=None, client_id=None)]
    )
    estimates = jobs.approx_distinct_counts(spark, tables)
    assert [row[2:] for row in collect_sorted_rows(estimates)] == [(1, 0, 0)] * 3


def test_incremental_run_only_needs_rows_from_last_sketched_day_onward(spark, tmp_path):
    rows = [
        make_lake_row(n, last_processed_at=at(days=day))
        for n, day in enumerate([1, 2, 2, 3])
    ]
    for run_name, input_rows in [("earlier", rows[:2]), ("later", rows[1:])]:
        tables = write_tables(tmp_path / run_name, lake_rows=input_rows)
        estimates = jobs.approx_distinct_counts(spark, tables, f"{tmp_path}/data")
    actual = collect_sorted_rows(estimates.drop("period_start", "client_estimate"))
    assert actual == [
        ("all", 4, 4),
        ("day", 1, 1),
        ("day", 1, 1),
        ("day", 2, 2),
        ("week", 4, 4),
    ]


def test_late_row_committed_after_midnight_counts_toward_its_processing_day(
    spark, tmp_path
):
    def make_rows(*minutes):
        return [
            make_lake_row(n + 9, last_processed_at=at(days=-1, minutes=n))
            for n in minutes
        ]

    for new_rows in (make_rows(-5, 1), make_rows(-1), []):
        tables = write_tables(tmp_path, lake_rows=new_rows)
        estimates = jobs.approx_distinct_counts(spark, tables, f"{tmp_path}/data")
    actual = collect_sorted_rows(estimates.drop("period_start", "client_estimate"))
    assert actual == [("all", 3, 3), ("day", 1, 1), ("day", 2, 2), ("week", 3, 3)]


def test_quantiles_are_observed_latencies_within_rank_error(spark, tables):
    latencies = defaultdict(list)
    for row in read_table_rows(tables, "routed_rows"):
        if row["created_at"]:
            latency = (row["last_processed_at"] - row["created_at"]) // timedelta(
                microseconds=1
            )
            latencies[row["support_team"]].append(latency)

    actual = collect_sorted_rows(jobs.approx_latency_quantiles(spark, tables))
    assert [row[:2] for row in actual] == sorted(
        (t, len(values)) for t, values in latencies.items()
    )
    for team, count, *quantiles in actual:
        sorted_latencies = sorted(latencies[team])
        tolerance = 0.005 * count + 1
        for probability, value in zip([0.5, 0.9, 0.99], quantiles, strict=True):
            min_rank = bisect_left(sorted_latencies, value) + 1
            max_rank = bisect_right(sorted_latencies, value)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_very_large_latency_keeps_microsecond_precision(spark, tmp_path):
    created_at = datetime(1, 1, 1, microsecond=1)
    tables = write_tables(
        tmp_path, lake_rows=[make_lake_row(1, creation_date=created_at.isoformat())]
    )
    expected = (at(hours=1) - created_at) // timedelta(microseconds=1)
    assert collect_sorted_rows(
        jobs.approx_latency_quantiles(spark, tables), "p50_us"
    ) == [(expected,)]


@pytest.mark.usefixtures("fixed_plans")
def test_finds_all_heavy_hitters_and_excludes_infrequent_keys(spark, tables):
    keys = [row["msg_key"] for row in read_table_rows(tables, "topic_messages")]
    exact_counts = Counter(key.hex().upper() for key in keys if key)
    actual = collect_sorted_rows(jobs.approx_heavy_keys(spark, tables))
    total = exact_counts.total()
    heavy_hitters = {key for key, count in exact_counts.items() if count * 100 >= total}
    assert heavy_hitters and heavy_hitters <= {key for key, *_ in actual}
    for key, estimate, keyed_messages in actual:
        assert keyed_messages == total
        assert (
            abs(estimate - exact_counts[key])
            <= 0.005 * keyed_messages
            <= exact_counts[key]
        )


def test_approx_missing_tickets_matches_exact_result(spark, tables):
    stored_keys = {
        (row["feed_id"], row["ticket_id"])
        for row in read_table_rows(tables, "lake_rows")
    }
    missing = {
        (row["delivery_id"], row["feed_id"], row["ticket_id"], row["sent_at"])
        for row in read_table_rows(tables, "deliveries")
        if row["outcome"] == "confirmed" and row["ticket_id"] is not None
        if (row["feed_id"], row["ticket_id"]) not in stored_keys
    }
    assert collect_sorted_rows(jobs.approx_missing_tickets(spark, tables)) == sorted(
        missing
    )


@pytest.mark.usefixtures("tiny_slices")
def test_bloom_filter_at_capacity_reports_only_missing_tickets_with_high_recall(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("ticketlake.operators.estimates._MIN_SHARDS", 2)
    delivery_fields = {"feed_id": 1, "outcome": "confirmed"}
    write_tables(
        tmp_path,
        deliveries=[delivery_fields | ticket(n, delivery_id=n) for n in range(30_000)],
    )
    n_stored = 0
    for n_rows, day in [(5_000, 2), (3_192, 1), (0, 0), (1, 2)]:
        new_rows = [
            make_lake_row(n_stored + n, last_processed_at=at(days=day))
            for n in range(n_rows)
        ]
        tables, n_stored = write_tables(tmp_path, lake_rows=new_rows), n_stored + n_rows
        actual = collect_sorted_rows(
            jobs.approx_missing_tickets(spark, tables, f"{tmp_path}/data")
        )
        assert actual[0][0] >= n_stored and len(actual) >= 0.99 * (30_000 - n_stored)
    assert len(list(tmp_path.glob("data/*/*/batch=*"))) == 3
