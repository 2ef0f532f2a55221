"""Hot key detection and skew-resistant joins.

A single feed, partition or client may account for a large share of a table. These hot keys are
detected from a small sample. Sampling only affects how work is distributed, never the result.

The ``like`` parameter is a DataFrame with roughly the same key distribution as ``df`` that is
cheaper to scan, such as the input before deduplication.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.limits import MAX_BROADCAST_BYTES, MIN_TASK_ROWS
from ticketlake.sources.scratch import materialize

# Split hot keys into this many slices per task to balance the load.
SLICES_PER_TASK = 4
_SAMPLES_PER_TASK = 400
# Estimated size of a field in a broadcast table, excluding string and binary contents.
_FIELD_BYTES = 16


class TableSample(NamedTuple):
    """A sample of a table spanning ``tasks`` tasks, with about ``per_task`` sampled rows per task.

    A key with at least ``per_task`` sampled rows is hot. ``is_large`` is true if the table is too
    large for a single task.
    """

    rows: DataFrame
    tasks: int
    per_task: int
    is_large: bool


class HotKeys(NamedTuple):
    """The ``key_hash`` of each key too large for a single task, and the table's task count."""

    hashes: Sequence[int] = ()
    tasks: int = 1


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns. Collisions are safe: colliding keys are just split the same way."""
    return F.xxhash64(*keys) if keys else F.lit(0).cast("bigint")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sample_table(df: DataFrame, min_tasks: int = 1) -> TableSample | None:
    """Sample ``df``, or return None if it would be processed by a single task.

    The sample size is bounded by the shuffle partition count, regardless of table size.
    """
    count = df.count()
    required = math.ceil(count / MIN_TASK_ROWS.of(df.sparkSession))
    tasks = min(max(required, min_tasks), count, get_shuffle_partitions(df))
    if tasks < 2:
        return None
    per_task = min(_SAMPLES_PER_TASK, count // tasks)
    return TableSample(
        df.sample(tasks * per_task / count, seed=1), tasks, per_task, required > 1
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a flat, typically small ``lookup_df`` with one row per join key.

    The lookup table is broadcast only if its estimated size is within the limit. Otherwise this
    is a ``salted_join``. Streams can't be sampled, so they are salted only if ``like`` is given.
    """
    sample = _sample_keys(df, like, on)
    if sample is not None or df.isStreaming:
        lookup_df = materialize(lookup_df)
        if _estimate_size_bytes(lookup_df) <= MAX_BROADCAST_BYTES.of(df.sparkSession):
            return df.join(F.broadcast(lookup_df), list(on), how)
    return _join_with_sample(df, lookup_df, on, spread_by, how, sample)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` of any size with one row per join key, salting hot keys.

    Adaptive query execution can't split a skewed join adjacent to an aggregation, which is the
    usual case here. The salt is derived from ``spread_by`` and the input partition id, so even
    duplicate rows are distributed. Only the lookup rows for hot keys are replicated.
    """
    return _join_with_sample(
        df, lookup_df, on, spread_by, how, _sample_keys(df, like, on)
    )


def salted_join_with_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    hot_keys: HotKeys,
    how: str = "left",
) -> DataFrame:
    """Run a ``salted_join`` with known ``hot_keys``, skipping the sampling step."""
    if not hot_keys.hashes:
        return df.join(lookup_df, list(on), how)
    num_salts = F.when(
        key_hash(on).isin(*hot_keys.hashes), SLICES_PER_TASK * hot_keys.tasks
    ).otherwise(1)
    salted = df.withColumn(
        "_salt", F.pmod(F.hash(spread_by, F.spark_partition_id()), num_salts)
    )
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def _sample_keys(
    df: DataFrame, like: DataFrame | None, keys: Sequence[str]
) -> TableSample | None:
    source = df if like is None else like
    return None if source.isStreaming else sample_table(source.select(*keys))


def _join_with_sample(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str,
    sample: TableSample | None,
) -> DataFrame:
    hot_keys = (
        HotKeys(_find_hot_keys(sample, on), sample.tasks) if sample else HotKeys()
    )
    return salted_join_with_hot_keys(df, lookup_df, on, spread_by, hot_keys, how)


def _find_hot_keys(sample: TableSample, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys large enough to fill a task. The task count bounds their number."""
    counts = sample.rows.groupBy(key_hash(keys).alias("key")).count()
    return [
        row.key for row in counts.filter(F.col("count") >= sample.per_task).collect()
    ]


def _estimate_size_bytes(df: DataFrame) -> int:
    lengths = [
        F.octet_length(name)
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = sum(map(F.zeroifnull, lengths), F.lit(_FIELD_BYTES * len(df.columns)))
    return df.select(F.zeroifnull(F.sum(row_bytes))).first()[0]
