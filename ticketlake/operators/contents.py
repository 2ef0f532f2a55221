"""Reconcile each lake file with the messages in its source offset range.

Offset ranges are never exploded. Cumulative message counts are taken at both ends of each range
instead, so the cost is independent of range width and overlap.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.tickets import fingerprint
from ticketlake.model import PARTITION, POSITION, TICKET_FIELDS
from ticketlake.operators.lake_files import get_committed_ranges
from ticketlake.operators.messages import decode
from ticketlake.operators.ordering import Ordering, running_count
from ticketlake.operators.series import intervals_to_deltas
from ticketlake.operators.skew import lookup_join, salted_join
from ticketlake.operators.topics import get_earliest_offsets
from ticketlake.sources.scratch import materialize


def find_mismatched_files(
    files: DataFrame, lake: DataFrame, messages: DataFrame
) -> DataFrame:
    """Find files whose rows differ from their source messages, with unmatched counts per side.

    Files that begin before their partition's oldest retained message can't be checked.
    """
    ranges = materialize(_get_retained_ranges(files, messages))
    content_hash = fingerprint(*TICKET_FIELDS).alias("content")
    topic_rows = decode(messages).select(*POSITION, content_hash)
    lake_rows = lake.select("file_id", content_hash)
    return (
        _count_matches(ranges, topic_rows, lake_rows)
        .select(
            "file_id",
            "feed_id",
            "messages",
            "stored",
            (F.col("messages") - F.col("paired")).alias("only_in_topic"),
            (F.col("stored") - F.col("paired")).alias("only_in_lake"),
        )
        .filter((F.col("only_in_topic") > 0) | (F.col("only_in_lake") > 0))
    )


def _get_retained_ranges(files: DataFrame, messages: DataFrame) -> DataFrame:
    """Return committed ranges that start within retention, treating inverted ranges as empty."""
    earliest_offsets = get_earliest_offsets(messages)
    return (
        lookup_join(
            get_committed_ranges(files),
            earliest_offsets,
            PARTITION,
            "file_id",
            "inner",
            like=files,
        )
        .filter(F.col("from_offset") >= F.col("lowest_offset"))
        .withColumn("until_offset", F.greatest("from_offset", "until_offset"))
        .drop("lowest_offset")
    )


def _count_matches(
    ranges: DataFrame, topic_rows: DataFrame, lake_rows: DataFrame
) -> DataFrame:
    """Count each file's source ``messages``, ``stored`` rows and one-to-one matches (``paired``)."""
    topic_rows = materialize(topic_rows)
    counts = lake_rows.groupBy("file_id", "content").agg(F.count("*").alias("stored"))
    counts = materialize(
        salted_join(counts, ranges, ["file_id"], "content", "inner", like=lake_rows)
    )
    match_counts = (
        _count_in_ranges(counts, topic_rows, ["content", *PARTITION])
        .groupBy("file_id")
        .agg(
            F.sum("stored").alias("stored"),
            F.sum(F.least("messages", "stored")).alias("paired"),
        )
    )
    totals = _count_in_ranges(ranges, topic_rows, PARTITION)
    return totals.join(match_counts, "file_id", "left").fillna(0, ["stored", "paired"])


def _count_in_ranges(
    ranges: DataFrame, messages: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace each row's offset range with the count of ``messages`` in it that match on ``keys``."""
    boundaries = intervals_to_deltas(ranges, "from_offset", "until_offset")
    offsets = messages.select(
        *keys, F.col("msg_offset").alias("at"), F.lit(True).alias("is_message")
    )
    timeline = boundaries.unionByName(offsets, allowMissingColumns=True)
    # Nulls sort first, so a range boundary precedes the message at the same offset.
    ordering = Ordering.fit(timeline, keys, ["at", "is_message", "file_id"])
    return (
        ordering.scan(timeline, below=running_count(F.col("is_message")))
        .filter(F.col("is_message").isNull())
        .groupBy(boundaries.drop("at", "step").columns)
        .agg(F.sum(-F.col("step") * F.col("below")).alias("messages"))
    )
