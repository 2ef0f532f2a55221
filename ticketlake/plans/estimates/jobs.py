"""Jobs that use approximate algorithms with bounded error for speed."""

import json

from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators import estimates
from ticketlake.plans.defaults import resolve_data_dir
from ticketlake.sources.stored import KeyedTable
from ticketlake.sources.tables import read_table


def approx_distinct_counts(
    spark: SparkSession, tables: str, data_dir: str | None = None
) -> DataFrame:
    """Store daily sketches and use them to estimate distinct ticket and client counts.

    Returns one row per day, one per week and one for the whole lake. The standard error is about
    1%. Subsequent runs recompute sketches only for days whose row count has changed.
    """
    path = f"{resolve_data_dir(spark, data_dir)}/daily_sketches"
    sketch_table = KeyedTable(spark, path, estimates.DAILY_SKETCH_SCHEMA, ["day"])
    lake = read_table(spark, tables, "lake_rows")
    previous_counts = dict(
        sketch_table.read().selectExpr("string(day)", "row_count").collect()
    )
    changed_day_rows = estimates.filter_changed_days(
        lake, estimates.count_rows_per_day(lake), previous_counts
    )
    if changed_day_rows is not None:
        sketch_table.upsert(estimates.daily_sketches(changed_day_rows))
    return estimates.estimate_distinct_by_period(sketch_table.read())


def approx_latency_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate latency percentiles per team in a single pass over the lake.

    Each percentile is an observed latency, in microseconds, with a rank error of at most 0.5%.
    """
    return estimates.estimate_latency_quantiles(read_table(spark, tables, "lake_rows"))


def approx_heavy_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Find heavy-hitter clients from the message keys using bounded memory.

    The result includes every key with at least 1% of the keyed messages, and no key with less than
    0.5%.
    """
    return estimates.find_heavy_hitters(read_table(spark, tables, "topic_messages"))


def approx_missing_tickets(
    spark: SparkSession, tables: str, data_dir: str | None = None
) -> DataFrame:
    """Use a Bloom filter to find confirmed tickets that are definitely missing from the lake.

    The filter uses two to four bytes per row. Subsequent runs add only the days whose row count
    has changed, and a larger filter is built once the lake doubles in size. Every reported delivery
    is guaranteed to be missing, provided that stored rows aren't updated in place.
    """
    lake = read_table(spark, tables, "lake_rows")
    daily_counts = estimates.count_rows_per_day(lake)
    num_shards = estimates.compute_bloom_shard_count(sum(daily_counts.values()))
    path = f"{resolve_data_dir(spark, data_dir)}/ticket_filter/{num_shards}"
    filter_table = KeyedTable(spark, path, estimates.TICKET_FILTER_SCHEMA, ["shard"])
    changed_day_rows = estimates.filter_changed_days(
        lake, daily_counts, json.loads(filter_table.note() or "{}")
    )
    if changed_day_rows is not None:
        updated_filter = estimates.update_bloom_filter(
            filter_table.read(), changed_day_rows, num_shards
        )
        filter_table.upsert(updated_filter, note=json.dumps(daily_counts))
    return estimates.find_definitely_missing(
        read_table(spark, tables, "deliveries"), filter_table.read(), num_shards
    )
