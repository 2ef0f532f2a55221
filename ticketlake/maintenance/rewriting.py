"""Shared helpers for jobs that rewrite a lake."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ticketlake.operators.reconciliation import count_rows_by_feed
from ticketlake.sources.stored import SnapshotTable


class RowCountMismatch(RuntimeError):
    """Raised when a feed's row count differs between a rewritten lake and its source."""


def check_row_counts(written: DataFrame, source: DataFrame) -> None:
    """Raise ``RowCountMismatch`` if any feed's row count differs between the two DataFrames."""
    expected = count_rows_by_feed(source).withColumnRenamed("stored", "expected")
    counts = (
        count_rows_by_feed(written)
        .join(expected, "feed_id", "full")
        .fillna(0, ["stored", "expected"])
    )
    if mismatch := counts.filter(F.col("stored") != F.col("expected")).first():
        raise RowCountMismatch(
            f"feed {mismatch.feed_id} has {mismatch.stored} of {mismatch.expected} rows"
        )


def replace_if_changed(
    table: SnapshotTable,
    df: DataFrame,
    check: Callable[[DataFrame], None] | None = None,
) -> None:
    """Replace the table's contents with ``df``, skipping the write if the data is unchanged."""
    if not table.batches() or _checksum(table.read()) != _checksum(
        df.select(table.columns)
    ):
        table.replace(df, check=check)


def _checksum(df: DataFrame) -> Row:
    return df.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38, 0)"))).first()
