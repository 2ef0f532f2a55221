"""Jobs that check topic offsets, message ordering and keys."""

from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators import topics
from ticketlake.sources.tables import read_table, read_tables


def consumer_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Report each partition's backlog size and the time of its oldest unconsumed message.

    A message is unconsumed if it is at or past the end offset of its partition's committed files.
    """
    return topics.compute_backlog(
        *read_tables(spark, tables, "topic_messages", "lake_files")
    )


def retention_risk(spark: SparkSession, tables: str, warn_days: int = 7) -> DataFrame:
    """Find partitions whose unconsumed messages have expired or are about to.

    ``expired_unread`` counts messages past the committed offset that the broker no longer retains.
    ``expiring`` counts unconsumed messages that retention will delete within ``warn_days``.
    """
    inputs = read_tables(
        spark, tables, "feeds", "topic_appends", "topic_messages", "lake_files"
    )
    return topics.find_expiring_backlog(*inputs, warn_days)


def ingest_stalls(spark: SparkSession, tables: str) -> DataFrame:
    """Find periods in which an ingest missed its triggers despite having a backlog.

    A stall affects at least three messages and exceeds two of the feed's trigger intervals by 30
    minutes. ``resumed_at`` is null for an ongoing stall. Wait time is measured from the broker's
    append time, so a late-arriving message doesn't count as a stall.
    """
    return topics.find_ingest_stalls(
        *read_tables(spark, tables, "feeds", "topic_appends", "lake_files")
    )


def offset_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find gaps in partition offsets, where the broker may have lost messages.

    Each gap includes its missing offsets and the send times of the adjacent messages.
    """
    return topics.find_offset_gaps(read_table(spark, tables, "topic_messages"))


def late_arrival_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile message lateness per feed to help choose a watermark.

    Lateness is how far a message trails the maximum send time at lower offsets in its partition.
    """
    return topics.compute_lateness(read_table(spark, tables, "topic_messages"))


def partition_skew(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the partition skew caused by keying on client, and identify the hot keys.

    ``load_ratio`` is the partition's message count divided by the mean over its feed's partitions.
    """
    return topics.compute_partition_loads(read_table(spark, tables, "topic_messages"))


def key_order_check(spark: SparkSession, tables: str) -> DataFrame:
    """Find clients whose ticket ordering is no longer guaranteed.

    A key is reported if it spans multiple partitions or has ``inversions``: messages with an
    earlier send time than the preceding message.
    """
    return topics.find_out_of_order_keys(read_table(spark, tables, "topic_messages"))


def message_key_check(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each feed's message keys match the client id in the payload.

    Each message is counted in the first category that applies: ``no_key``, ``no_client``,
    ``matching`` or ``mismatching``.
    """
    return topics.check_key_consistency(read_table(spark, tables, "topic_messages"))


def redelivery_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize how often each feed redelivers tickets, and the delay since first delivery.

    This shows which feeds need the deduplicating ingest, and how long its window must be.
    """
    return topics.summarize_redeliveries(read_table(spark, tables, "topic_messages"))
