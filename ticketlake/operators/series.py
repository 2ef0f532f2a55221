"""Exact percentiles, sweep-line aggregation and sessionization for groups of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.times import micros_between
from ticketlake.operators.ordering import (
    Ordering,
    group_count,
    previous_row,
    running_count,
    running_max,
    running_sum,
)


def rank_values(df: DataFrame, ordering: Ordering) -> DataFrame:
    """Rank the non-null values of the first sort column for use with ``percentile``."""
    value = F.col(ordering.order[0])
    return ordering.scan(
        df, _rank=running_count(value.isNotNull()), _ranked=group_count(value)
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile over the output of ``rank_values``."""
    return F.min(
        F.when(F.col("_rank") * 100 >= F.col("_ranked") * percent, F.col(value_col))
    )


def intervals_to_deltas(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Expand each interval into two (``at``, ``step``) rows: +1 at its start and -1 at its end."""
    deltas = F.stack(F.lit(2), F.col(start), F.lit(1), F.col(end), F.lit(-1)).alias(
        "at", "step"
    )
    return intervals.select("*", deltas).drop(start, end)


def sweep_line(deltas: DataFrame, ordering: Ordering) -> DataFrame:
    """Return the points (``at``) where a group's running sum of deltas changes.

    Each row has the new sum (``level``), the previous sum (``level_before``) and the previous
    change point (``since``). Deltas at the same point are applied together.
    """
    net_deltas = deltas.groupBy(*ordering.by, "at").agg(F.sum("step").alias("step"))
    levels = ordering.scan(
        net_deltas.filter(F.col("step") != 0),
        level=running_sum("step"),
        before=previous_row("at"),
    )
    return levels.select(
        *ordering.by,
        "at",
        "level",
        (F.col("level") - F.col("step")).alias("level_before"),
        F.col("before.at").alias("since"),
    )


def with_gap(df: DataFrame, ordering: Ordering, *columns: str) -> DataFrame:
    """Add ``gap_us``, the time since the previous row, and that row's ``columns`` as ``before``.

    The first sort column is used as the timestamp.
    """
    time_col = ordering.order[0]
    lagged = ordering.scan(df, before=previous_row(time_col, *columns))
    return lagged.withColumn(
        "gap_us", micros_between(F.col("before")[time_col], F.col(time_col))
    )


def sessionize(
    df: DataFrame, ordering: Ordering, max_gap_us: int, label_col: str
) -> DataFrame:
    """Add ``head``, the ``label_col`` value of the first row in each session.

    A session is a run of consecutive rows in a group with gaps of at most ``max_gap_us``.
    """
    is_start = F.col("gap_us").isNull() | (F.col("gap_us") > max_gap_us)
    session_start = F.when(
        is_start, F.struct(*ordering.order, F.col(label_col).alias("_label"))
    )
    sessionized = ordering.scan(with_gap(df, ordering), head=running_max(session_start))
    return sessionized.withColumn("head", F.col("head._label")).drop("before", "gap_us")
