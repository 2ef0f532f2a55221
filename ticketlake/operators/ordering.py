"""Skew-resistant window functions for running aggregates and previous-row lookups.

A standard window processes an entire group in one task. This module splits oversized groups into
slices of consecutive rows. It evaluates the window within each slice, then merges in carry-over
values from the other slices using a summary table with one row per slice.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ticketlake.functions.times import JSON_TIMESTAMP_OPTIONS
from ticketlake.operators.skew import (
    SLICES_PER_TASK,
    TableSample,
    key_hash,
    sample_table,
    get_shuffle_partitions,
)
from ticketlake.sources.scratch import materialize

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation decomposed so that it can be evaluated per slice.

    ``within_slice`` computes a row's value using only its own slice. ``summarize_slice``
    aggregates a slice to one value, given each row's sort key. ``across_slices`` derives each
    slice's carry-over from those summaries, and ``combine`` merges it with the row's value.
    """

    within_slice: Callable[[WindowSpec], Column]
    summarize_slice: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative sum through the current row. Values must be non-null."""
    return _running_aggregate(
        F.sum, value, lambda local, carry: local + F.zeroifnull(carry)
    )


def running_count(condition: Column | bool = True) -> WindowMeasure:
    """Return a measure counting rows that match ``condition`` through the current row."""
    return running_sum(F.when(F.lit(condition), 1).otherwise(0))


def running_max(value: Column | str) -> WindowMeasure:
    """Return a measure for the maximum non-null value through the current row."""
    return _running_aggregate(F.max, value, F.greatest)


def running_min(value: Column | str) -> WindowMeasure:
    """Return a measure for the minimum non-null value through the current row."""
    return _running_aggregate(F.min, value, F.least)


def previous_row(*columns: str) -> WindowMeasure:
    """Return a measure for a struct of the previous row's columns (null on a group's first row)."""

    def get_last_row(sort_key: Column) -> Column:
        return F.struct(*(F.max_by(name, sort_key).alias(name) for name in columns))

    return WindowMeasure(
        within_slice=lambda window: F.lag(F.struct(*columns)).over(window),
        summarize_slice=get_last_row,
        across_slices=lambda row, window: F.lag(row).over(window),
        combine=F.coalesce,
    )


def group_count(value: Column | str) -> WindowMeasure:
    """Return a measure counting the non-null values in the entire group."""
    return WindowMeasure(
        within_slice=lambda window: F.count(value).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        summarize_slice=lambda _: F.count(value),
        across_slices=lambda count, window: F.sum(count).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda local, total: F.coalesce(total, local),
    )


def _running_aggregate(
    agg_func: Callable[[Column | str], Column],
    value: Column | str,
    combine: Callable[[Column, Column], Column],
) -> WindowMeasure:
    return WindowMeasure(
        within_slice=lambda window: agg_func(value).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        summarize_slice=lambda _: agg_func(value),
        across_slices=lambda summary, window: agg_func(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=combine,
    )


@dataclass(frozen=True)
class Ordering:
    """Partition keys and an ascending sort order, with slice boundaries for large groups.

    ``order`` must be unique within a group. Sorting is fastest with the highest-cardinality column
    first in ``by``. There are at most a few boundaries per shuffle partition regardless of table
    size, which bounds the data collected and broadcast. ``cut_keys`` holds the hashes of the split
    groups, ``cuts`` the boundaries as JSON, and ``tasks`` the number of tasks processing slices.
    """

    by: Sequence[str]
    order: Sequence[str]
    cut_keys: Sequence[int] = ()
    cuts: Sequence[str] = ()
    tasks: int = 1

    @classmethod
    def fit(
        cls, like: DataFrame, by: Sequence[str], order: Sequence[str]
    ) -> "Ordering":
        """Choose slice boundaries from a sample of ``like``.

        Results are exact for any boundaries, so ``like`` only needs a distribution similar to the
        rows being scanned. Use a DataFrame that is cheap to read, e.g. before deduplication.
        """
        # Without partition keys the table is a single group, so split it regardless of size.
        sample = sample_table(like.select(*by, *order), min_tasks=1 if by else 2)
        return cls.of_sample(sample, by, order)

    @classmethod
    def of_sample(
        cls, sample: TableSample | None, by: Sequence[str], order: Sequence[str]
    ) -> "Ordering":
        """Choose slice boundaries from a ``sample_table`` result, reusable across orderings."""
        if sample is None or (by and not sample.is_large):
            return cls(by, order)
        group_window = Window.partitionBy(key_hash(by))
        is_hot = F.count("*").over(group_window) >= sample.per_task
        row_number = F.row_number().over(group_window.orderBy(*order))
        samples_per_slice = math.ceil(sample.per_task / SLICES_PER_TASK)
        bounds = (
            sample.rows.withColumn(
                "_is_cut", is_hot & (row_number % samples_per_slice == 0)
            )
            .filter("_is_cut")
            .select(
                key_hash(by), F.to_json(_position(by, order), JSON_TIMESTAMP_OPTIONS)
            )
            .collect()
        )
        tasks = min(SLICES_PER_TASK * sample.tasks, get_shuffle_partitions(sample.rows))
        return cls(
            by,
            order,
            sorted({key for key, _ in bounds}),
            [pos for _, pos in bounds],
            tasks,
        )

    def scan(
        self,
        rows: DataFrame,
        base_df: DataFrame | None = None,
        /,
        **measures: WindowMeasure,
    ) -> DataFrame:
        """Add one column per measure, named after its keyword argument.

        Split groups are read a second time to summarize their slices, from ``base_df`` if given.
        It must contain exactly the same rows, but can omit expensive columns that no measure uses.
        """
        if not self.cuts:
            return self._within(rows, self.by, measures)
        sliced = self._with_slice(rows)
        local = self._within(
            self._deal_out(sliced), [*self.by, "_slice", "_task"], measures
        )
        summary_input = sliced if base_df is None else self._with_slice(base_df)
        carries = self._carries(summary_input, measures)
        joined = local.join(
            F.broadcast(carries), self._slice_key() == F.col("_slice_key"), "left"
        )
        combined_cols = {
            name: measure.combine(F.col(name), F.col("_carried")[name])
            for name, measure in measures.items()
        }
        return joined.withColumns(combined_cols).drop(
            "_slice", "_task", "_slice_key", "_carried"
        )

    def scan_once(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Run ``scan``, materializing expensive input if split groups would compute it twice."""
        return self.scan(materialize(rows) if self.cuts else rows, **measures)

    def _within(
        self, rows: DataFrame, by: Sequence[str], measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        window = Window.partitionBy(*by).orderBy(*self.order)
        return rows.withColumns(
            {name: m.within_slice(window) for name, m in measures.items()}
        )

    def _deal_out(self, sliced: DataFrame) -> DataFrame:
        """Assign slices to partitions round-robin, since hashing would distribute them unevenly."""
        bucket = F.when(self._is_cut(), F.col("_slice")).otherwise(key_hash(self.by))
        assigned = sliced.withColumn(
            "_task", F.pmod(bucket, F.lit(self.tasks)).cast("int")
        )
        return assigned.repartitionById(self.tasks, "_task")

    def _carries(
        self, sliced: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        sort_key = (
            F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])
        )
        summaries = (
            sliced.filter(self._is_cut())
            .groupBy("_slice", *self.by)
            .agg(
                *(
                    m.summarize_slice(sort_key).alias(name)
                    for name, m in measures.items()
                )
            )
        )
        window = Window.partitionBy(*self.by).orderBy("_slice")
        carries = [
            m.across_slices(F.col(name), window).alias(name)
            for name, m in measures.items()
        ]
        return summaries.select(
            self._slice_key().alias("_slice_key"), F.struct(*carries).alias("_carried")
        )

    def _is_cut(self) -> Column:
        return key_hash(self.by).isin(*self.cut_keys)

    def _slice_key(self) -> Column:
        return F.struct(*self.by, "_slice")

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries at or before each row of a split group.

        The binary search is a single expression because the optimizer would inline chained steps,
        which takes minutes with the number of boundaries on a large cluster.
        """
        position = _position(self.by, self.order)
        dtype = rows.select(position).schema[0].dataType.toNullable()
        bounds_json = F.lit(f"[{','.join(self.cuts)}]")
        bounds = F.sort_array(
            F.from_json(bounds_json, ArrayType(dtype), JSON_TIMESTAMP_OPTIONS)
        )

        def advance_index(index: Column, stride: Column) -> Column:
            is_at_or_after_bound = F.col("_position") >= F.get(
                bounds, index + stride - 1
            )
            return F.when(is_at_or_after_bound, index + stride).otherwise(index)

        strides = F.lit(
            [2**power for power in reversed(range(len(self.cuts).bit_length()))]
        )
        slice_id = F.when(
            self._is_cut(), F.aggregate(strides, F.lit(0), advance_index)
        ).otherwise(0)
        with_position = rows.withColumn("_position", position.cast(dtype))
        return with_position.withColumn("_slice", slice_id).drop("_position")


def _position(by: Sequence[str], order: Sequence[str]) -> Column:
    return F.struct(key_hash(by).alias("_key"), *order)
