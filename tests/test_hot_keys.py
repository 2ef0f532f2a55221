"""Tests that skew-aware operators return exact results and distribute hot keys across tasks."""

import random
import re
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import get_executed_plan, collect_sorted_rows
from ticketlake.limits import MAX_BROADCAST_BYTES
from ticketlake.operators import components, ordering
from ticketlake.operators.components import connected_components
from ticketlake.operators.ordering import Ordering
from ticketlake.operators.skew import lookup_join, salted_join
from ticketlake.session import session_settings
from ticketlake.streaming.repeats import first_copies

pytestmark = pytest.mark.usefixtures("tiny_slices", "fixed_plans")

_ROW_COUNT = 24_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1_000)
    return spark.range(_ROW_COUNT).withColumn("key", key)


def _max_partition_fraction(df, *required_cols) -> float:
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), *map(F.max, required_cols)
    )
    return max(row[1] for row in partition_stats_df.collect()) / _ROW_COUNT


@pytest.mark.parametrize("by", [["key"], []])
def test_scan_aggregates_match_python_reference(spark, by):
    rng = random.Random(3)
    keys = ["hot"] * 4 + [None, None, "", "a", "b"]
    times = [None, *range(-5, 40)]
    rows = [
        (n, rng.choice(keys), rng.choice(times), rng.choice(times)) for n in range(600)
    ]
    df = spark.createDataFrame(rows, "id int, key string, time int, value int")

    expected, groups = [], defaultdict(list)
    for n, key, _, value in sorted(
        rows, key=lambda row: (row[2] is not None, row[2], row[0])
    ):
        seen = groups[key if by else None]
        previous = (seen[-1],) if seen else None
        seen.append(value)
        non_null = [x for x in seen if x is not None]
        group_count = sum(row[3] is not None for row in rows if not by or row[1] == key)
        min_max = (min(non_null, default=None), max(non_null, default=None))
        expected.append((n, len(seen), sum(non_null), *min_max, previous, group_count))

    fitted = Ordering.fit(df, by, ["time", "id"])
    result_df = fitted.scan(
        df,
        count=ordering.running_count(),
        total=ordering.running_sum(F.zeroifnull("value")),
        least=ordering.running_min("value"),
        most=ordering.running_max("value"),
        before=ordering.previous_row("value"),
        in_group=ordering.group_count("value"),
    )
    assert fitted.cuts
    assert collect_sorted_rows(result_df.drop("key", "time", "value")) == sorted(
        expected
    )


def test_scan_is_exact_with_boundaries_fitted_on_different_distribution(skewed):
    rescaled_df = skewed.withColumn("id", F.col("id") * 7 - _ROW_COUNT)
    actual_df = Ordering.fit(rescaled_df, ["key"], ["id"]).scan(
        skewed, n=ordering.running_sum("id")
    )
    expected_df = Ordering(["key"], ["id"]).scan(skewed, n=ordering.running_sum("id"))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_scan_distributes_hot_key_across_partitions(skewed):
    result_df = Ordering.fit(skewed, ["key"], ["id"]).scan(
        skewed, n=ordering.running_count()
    )
    assert _max_partition_fraction(result_df, "n") < 0.2


def test_range_boundary_count_does_not_grow_with_table_size(spark):
    boundary_counts = [
        len(Ordering.fit(spark.range(size), [], ["id"]).cuts) for size in (10**4, 10**7)
    ]
    assert max(boundary_counts) < 40


def test_scan_can_be_planned_with_thousands_of_range_boundaries(spark, skewed):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        fitted = Ordering.fit(skewed, [], ["id"])
    assert len(fitted.cuts) > 10_000
    numbered_df = replace(fitted, tasks=8).scan(skewed, n=ordering.running_count())
    assert collect_sorted_rows(numbered_df, "id", "n") == [
        (n, n + 1) for n in range(_ROW_COUNT)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(500).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    salted_df = salted_join(skewed, lookup_df, ["key"], "id", how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(1_000).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )
    assert (
        _max_partition_fraction(salted_join(skewed, lookup_df, ["key"], "id"), "value")
        < 0.25
    )


@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [("200000", True), ("50000", False)]
)
def test_lookup_join_broadcasts_only_within_size_limit(
    spark, skewed, limit, is_broadcast
):
    lookup_df = spark.range(1_000).select(
        F.col("id").alias("key"), F.lit("x" * 100).alias("value")
    )
    with session_settings(spark, {MAX_BROADCAST_BYTES.setting: limit}):
        joined_df = lookup_join(skewed, lookup_df, ["key"], "id")
    assert ("BroadcastExchange" in get_executed_plan(joined_df)) == is_broadcast
    assert joined_df.filter(F.col("value").isNotNull()).count() == _ROW_COUNT


def test_deduplication_prefilters_hot_key_using_only_key_column(skewed, monkeypatch):
    input_df = skewed.withColumn("request", F.lit("text"))
    assert collect_sorted_rows(
        first_copies(input_df, "key"), "key"
    ) == collect_sorted_rows(input_df.select("key").distinct())

    monkeypatch.setattr(type(input_df), "dropDuplicates", lambda df, _: df)
    prefiltered_df = first_copies(input_df, "key")
    assert prefiltered_df.filter("key = 0").count() < _ROW_COUNT / 100
    assert re.search(
        r"ArrowEvalPython \[is_first_nearby\(key#\w+\)",
        get_executed_plan(prefiltered_df),
    )


def test_large_star_distributes_hub_edges_across_partitions(skewed):
    edges_df = skewed.select(
        (F.col("id") + 1_000).alias("node"), F.col("key").alias("lower")
    )
    converged, hubs = components._check_convergence_and_skew(edges_df, _ROW_COUNT)
    assert converged and len(hubs.hashes) == 1
    assert (
        _max_partition_fraction(components._large_star(edges_df, hubs), "lower") < 0.25
    )


def test_connected_components_match_python_reference(spark):
    rng = random.Random(5)
    path = rng.sample(range(60), 60)
    star_edges = [(200, leaf) for leaf in range(100, 200)]
    random_edges = [
        (rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)
    ]
    edges = [
        *zip(path, path[1:]),
        *star_edges,
        *random_edges,
        (7, 7),
        (500, 500),
        *star_edges[:5],
    ]

    members = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = members[left] | members[right]
        members |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(group)) for node, group in members.items() if node != min(group)
    )

    actual_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
    )
    assert collect_sorted_rows(actual_df) == expected
