"""Approximate queries using sketches with known error bounds.

Each task builds fixed-size sketches. A large table produces too many to merge in a single task,
so they are merged in two stages: first within buckets of tasks, then across the buckets.
"""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.tickets import latency_us, support_team
from ticketlake.functions.times import time_literal
from ticketlake.limits import MAX_BROADCAST_BYTES
from ticketlake.operators.deliveries import attempts, is_confirmed
from ticketlake.operators.messages import has_key
from ticketlake.operators.skew import salted_join

DAILY_SKETCH_SCHEMA = "day date, row_count bigint, tickets binary, clients binary"
TICKET_FILTER_SCHEMA = "shard bigint, words array<bigint>"

# 2**14 registers take 8 KB and have a standard error of 0.8 percent.
_SKETCH_BITS = 14
# This size keeps the KLL sketch's rank error below 0.1 percent with 99 percent confidence.
_QUANTILE_SKETCH_SIZE = 4_000
# This many counters keep the frequency error below 0.1 percent of the keyed message count.
_TRACKED_KEYS = 3_000
_SKETCH_BUCKETS = 512
# Each ticket sets six bits in one 64-bit word of the Bloom filter. At four tickets per word, the
# false positive rate is 1 in 250.
_BITS_PER_TICKET = 6
_TICKETS_PER_WORD = 4
_SHARD_WORDS = 1024
# A 128 KB minimum is cheap and nearly eliminates false positives for a small lake.
_MIN_SHARDS = 16


def daily_sketches(lake: DataFrame) -> DataFrame:
    """Compute the row count and ticket and client HyperLogLog sketches per processing day."""
    # Hash ticket ids because the sketch ignores empty strings.
    ticket_hash = F.when(F.col("ticket_id").isNotNull(), F.xxhash64("ticket_id"))
    return (
        lake.groupBy(
            F.col("last_processed_at").cast("date").alias("day"), _sketch_bucket()
        )
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(ticket_hash, _SKETCH_BITS).alias("tickets"),
            F.hll_sketch_agg("client_id", _SKETCH_BITS).alias("clients"),
        )
        .groupBy("day")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(F.hll_union_agg(name).alias(name) for name in ("tickets", "clients")),
        )
    )


def count_rows_per_day(lake: DataFrame) -> dict[str, int]:
    """Count rows per processing day, scanning only the timestamp column."""
    day = F.col("last_processed_at").cast("date")
    return {
        day.isoformat(): row_count
        for day, row_count in lake.groupBy(day).count().collect()
    }


def filter_changed_days(
    lake: DataFrame, counts: Mapping[str, int], previous_counts: Mapping[str, int]
) -> DataFrame | None:
    """Return rows for days whose ``counts`` differ from ``previous_counts``, or None if none do.

    Comparing counts detects late-arriving rows from any feed, regardless of the delay.
    """
    days = [
        day
        for day, row_count in counts.items()
        if row_count != previous_counts.get(day)
    ]
    if not days:
        return None
    stored_at = F.col("last_processed_at")
    return lake.filter(
        (stored_at >= time_literal(min(days))) & stored_at.cast("date").isin(days)
    )


def estimate_distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall distinct tickets and clients from ``daily_sketches``."""
    periods = F.create_map(
        F.lit("day"),
        F.col("day"),
        F.lit("week"),
        F.date_sub("day", F.weekday("day")),
        F.lit("all"),
        F.lit(None),
    )
    return (
        sketches.select("*", F.explode(periods).alias("period", "start"))
        .groupBy("period", "start")
        .agg(
            F.coalesce("start", F.min("day")).alias("period_start"),
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("tickets")).alias("ticket_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("client_estimate"),
        )
        .drop("start")
    )


def estimate_latency_quantiles(
    lake: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate each team's percentiles of latency from ticket creation to storage."""
    quantiles = (
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(percent / 100)).alias(
            f"p{percent}_us"
        )
        for percent in percentiles
    )
    return (
        lake.select(support_team(), latency_us())
        .groupBy("support_team", _sketch_bucket())
        .agg(
            F.count("latency_us").alias("row_count"),
            F.kll_sketch_agg_bigint("latency_us", _QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
        .filter(F.col("row_count") > 0)
        .groupBy("support_team")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select("support_team", "row_count", *quantiles)
    )


def find_heavy_hitters(messages: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Find keys estimated to account for at least ``min_share`` of the keyed messages.

    Only frequent-items sketches are shuffled, never the keys. The default threshold finds every
    key above 1 percent and none below 0.5 percent.
    """
    sketch_size = F.lit(_TRACKED_KEYS)
    top_k = F.lit(int(1 / min_share) + 1)
    sketch = F.call_function("approx_top_k_accumulate", F.hex("msg_key"), sketch_size)
    merged = F.call_function("approx_top_k_combine", "sketch", sketch_size)
    frequent_items = F.call_function("approx_top_k_estimate", "sketch", top_k)
    return (
        messages.filter(has_key())
        .groupBy(_sketch_bucket())
        .agg(sketch.alias("sketch"), F.count("*").alias("count"))
        # Group by a constant: a global aggregate also merges empty partitions, which fails in Spark.
        .groupBy(F.lit("all"))
        .agg(merged.alias("sketch"), F.sum("count").alias("keyed_messages"))
        .select(
            F.inline(frequent_items).alias("key_hex", "message_estimate"),
            "keyed_messages",
        )
        .filter(F.col("message_estimate") >= min_share * F.col("keyed_messages"))
    )


def compute_bloom_shard_count(row_count: int) -> int:
    """Return the Bloom filter shard count, rounded up to a power of two so it rarely changes."""
    required_shards = max(
        math.ceil(row_count / (_SHARD_WORDS * _TICKETS_PER_WORD)), _MIN_SHARDS
    )
    return 1 << (required_shards - 1).bit_length()


def update_bloom_filter(
    bloom_filter: DataFrame, lake: DataFrame, shards: int
) -> DataFrame:
    """Add the lake's tickets to ``bloom_filter`` and return only the affected shards."""
    updates = (
        lake.dropna(subset="ticket_id")
        .select(*_bloom_filter_position(shards))
        .groupBy("shard", "word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy("shard")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("added")
        )
    )
    words = F.coalesce("words", F.array_repeat(F.lit(0).cast("bigint"), _SHARD_WORDS))
    words_by_index = F.map_from_arrays(
        F.sequence(F.lit(0), F.lit(_SHARD_WORDS - 1)), words
    )
    merged = F.map_zip_with(
        words_by_index, "added", lambda _, old, new: old.bitwiseOR(F.zeroifnull(new))
    )
    return updates.join(bloom_filter, "shard", "left").select(
        "shard", F.map_values(merged).alias("words")
    )


def find_definitely_missing(
    deliveries: DataFrame, bloom_filter: DataFrame, shards: int
) -> DataFrame:
    """Find confirmed sends whose ticket is not in ``bloom_filter``.

    A stored ticket is never reported, and false positives are expected to hide at most 0.4 percent
    of missing tickets. A filter above the broadcast limit uses a salted shuffle join on ``shard``.
    """
    confirmed = deliveries.filter(is_confirmed() & F.col("ticket_id").isNotNull())
    probes = confirmed.select("*", *_bloom_filter_position(shards))
    if shards * _SHARD_WORDS * 8 <= MAX_BROADCAST_BYTES.of(deliveries.sparkSession):
        joined = probes.join(F.broadcast(bloom_filter), "shard", "left")
    else:
        joined = salted_join(
            probes, bloom_filter.hint("shuffle_hash"), ["shard"], "delivery_id"
        )
    might_contain = (
        F.col("words")[F.col("word")]
        .bitwiseAND(F.col("bits"))
        .eqNullSafe(F.col("bits"))
    )
    return attempts(joined.filter(~might_contain), "feed_id", "ticket_id", "sent_at")


def _sketch_bucket() -> Column:
    return (F.spark_partition_id() % _SKETCH_BUCKETS).alias("bundle")


def _bloom_filter_position(shards: int) -> list[Column]:
    """Hash the feed and ticket ids to a ``shard``, a ``word`` index and a ``bits`` mask."""
    digest = F.xxhash64("feed_id", "ticket_id")
    positions = (
        F.shiftright(F.xxhash64(digest), 6 * n) % 64 for n in range(_BITS_PER_TICKET)
    )
    one = F.lit(1).cast("bigint")
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    return [
        F.pmod(F.shiftright(digest, _SHARD_WORDS.bit_length()), shards).alias("shard"),
        F.pmod(digest, _SHARD_WORDS).cast("int").alias("word"),
        reduce(lambda mask, bit: mask.bitwiseOR(bit), bits).alias("bits"),
    ]
