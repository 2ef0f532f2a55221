"""Incrementally aggregate row counts by feed, creation day and team."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.tickets import created_at, critical_count, support_team
from ticketlake.functions.times import time_literal
from ticketlake.operators.skew import lookup_join
from ticketlake.sources.scratch import materialize
from ticketlake.sources.stored import KeyedTable

_SCHEMA = (
    "feed_id bigint, created_day date, support_team string, row_count bigint, critical bigint, "
    "late_rows bigint, updated_at timestamp_ntz"
)
_KEYS = ["feed_id", "created_day", "support_team"]
_COUNT_COLUMNS = ("row_count", "critical", "late_rows")


class DailySummary:
    """A daily summary table that uses each feed's latest ``updated_at`` as its high watermark.

    Each feed commits its micro-batches atomically and in order, but independently of other feeds.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _SCHEMA, _KEYS)

    def unread(self, lake: DataFrame) -> DataFrame:
        """Return the lake rows that are newer than their feed's watermark."""
        if not self._table.batches():
            return lake
        watermarks = (
            self.read().groupBy("feed_id").agg(F.max("updated_at").alias("read_until"))
        )
        processed_at = F.col("last_processed_at")
        watermark = F.col("read_until")
        joined = lookup_join(
            lake, materialize(watermarks), ["feed_id"], spread_by="last_processed_at"
        )
        new_rows = joined.filter(watermark.isNull() | (processed_at > watermark)).drop(
            "read_until"
        )
        # Compute a lower bound from two narrow columns so the full-width scan can skip old files.
        lower_bound = new_rows.select(F.min(processed_at).cast("string")).first()[0]
        return new_rows.filter(processed_at >= time_literal(lower_bound))

    def merge(self, lake: DataFrame) -> None:
        """Add only the ``unread`` rows to the counts, so replaying an increment is idempotent.

        A late-arriving ticket updates the row for its creation day.
        """
        new_rows = self.unread(lake)
        if new_rows.isEmpty():
            return
        existing = self.read().select(
            *_KEYS, F.struct(*_COUNT_COLUMNS).alias("earlier")
        )
        totals = {
            name: F.col(name) + F.zeroifnull(f"earlier.{name}")
            for name in _COUNT_COLUMNS
        }
        self._table.upsert(
            _summarize(new_rows).join(existing, _KEYS, "left").withColumns(totals)
        )

    def read(self) -> DataFrame:
        return self._table.read()


def _summarize(lake: DataFrame) -> DataFrame:
    processed_at = F.col("last_processed_at")
    return (
        lake.withColumn(
            "created_day", F.coalesce(created_at(), processed_at).cast("date")
        )
        .groupBy("feed_id", "created_day", support_team())
        .agg(
            F.count("*").alias("row_count"),
            critical_count(),
            F.count_if(processed_at.cast("date") > F.col("created_day")).alias(
                "late_rows"
            ),
            F.max(processed_at).alias("updated_at"),
        )
    )
