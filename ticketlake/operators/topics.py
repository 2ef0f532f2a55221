"""Topic health metrics: offsets, message ordering, keys and ingest lag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.tickets import fingerprint
from ticketlake.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    micros_between,
)
from ticketlake.model import PARTITION, POSITION, TICKET_FIELDS
from ticketlake.operators.messages import decode, has_key, message_key
from ticketlake.operators.ordering import Ordering, previous_row, running_max
from ticketlake.operators.selection import most_frequent
from ticketlake.operators.skew import lookup_join


def get_earliest_offsets(messages: DataFrame) -> DataFrame:
    """Return the earliest retained offset of each partition as ``lowest_offset``."""
    return messages.groupBy(*PARTITION).agg(F.min("msg_offset").alias("lowest_offset"))


def get_committed_offsets(files: DataFrame) -> DataFrame:
    """Return each partition's ``committed_offset``: the first offset after its committed files."""
    return (
        files.filter("is_committed")
        .dropna(subset=["partition_no", "until_offset"])
        .groupBy(*PARTITION)
        .agg(F.max("until_offset").alias("committed_offset"))
    )


def with_backlog_flag(
    messages: DataFrame,
    committed_offsets: DataFrame,
    reference_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``committed_offset`` and an ``is_waiting`` flag for messages not yet ingested."""
    is_waiting = F.coalesce(
        F.col("msg_offset") >= F.col("committed_offset"), F.lit(True)
    )
    joined = lookup_join(
        messages, committed_offsets, PARTITION, "msg_offset", like=reference_df
    )
    return joined.withColumn("is_waiting", is_waiting)


def compute_backlog(messages: DataFrame, files: DataFrame) -> DataFrame:
    """Compute each partition's backlog: message count, size in bytes and oldest message time."""
    is_waiting = F.col("is_waiting")
    message_sizes = messages.select(
        *POSITION, "msg_time", _value_bytes().alias("bytes")
    )
    return (
        with_backlog_flag(message_sizes, get_committed_offsets(files))
        .groupBy(*PARTITION)
        .agg(
            (F.max("msg_offset") + 1).alias("end_offset"),
            F.max("committed_offset").alias("committed_offset"),
            F.count_if(is_waiting).alias("waiting"),
            F.sum(F.when(is_waiting, F.col("bytes")).otherwise(0)).alias(
                "waiting_bytes"
            ),
            F.min(F.when(is_waiting, F.col("msg_time"))).alias("oldest_waiting"),
        )
    )


def find_expiring_backlog(
    feeds: DataFrame,
    appends: DataFrame,
    messages: DataFrame,
    files: DataFrame,
    warn_days: int,
) -> DataFrame:
    """Find partitions with unread messages that have expired or will within ``warn_days``.

    Message age is measured from its broker append time to the latest append across all feeds.
    Feeds without a retention period are excluded.
    """
    offsets = get_committed_offsets(files).join(
        get_earliest_offsets(messages), list(PARTITION), "full"
    )
    latest_append_time = appends.select(F.max("appended_at")).scalar()
    is_retained = F.coalesce(
        F.col("msg_offset") >= F.col("lowest_offset"), F.lit(False)
    )
    backlog_by_age = (
        with_backlog_flag(appends, offsets)
        .filter("is_waiting")
        .distinct()
        .withColumn(
            "age_days",
            F.extract(F.lit("DAY"), latest_append_time - F.col("appended_at")),
        )
        .groupBy(*PARTITION, "age_days")
        .agg(
            F.count_if(~is_retained).alias("expired"),
            F.count_if(is_retained).alias("waiting"),
            F.min(F.when(is_retained, F.col("appended_at"))).alias("oldest"),
        )
    )
    is_expiring = F.col("age_days") + warn_days >= F.col("retention_days")
    return (
        backlog_by_age.join(
            feeds.select("feed_id", "retention_days").dropna(), "feed_id"
        )
        .groupBy(*PARTITION, "retention_days")
        .agg(
            F.sum("expired").alias("expired_unread"),
            F.sum("waiting").alias("waiting"),
            F.sum(F.when(is_expiring, F.col("waiting")).otherwise(0)).alias("expiring"),
            F.min("oldest").alias("oldest_waiting"),
        )
        .filter((F.col("expired_unread") > 0) | (F.col("expiring") > 0))
    )


def find_ingest_stalls(
    feeds: DataFrame,
    appends: DataFrame,
    files: DataFrame,
    grace_us: int = 30 * MICROS_PER_MINUTE,
    min_messages: int = 3,
) -> DataFrame:
    """Find periods when the broker appended a feed's messages but its ingest committed no files.

    A stall must exceed two of the feed's trigger intervals plus ``grace_us``. An ongoing stall is
    measured up to the latest append across all feeds. Appends and commits are pre-aggregated by
    minute, so the window partition size is bounded by the time range rather than message volume.
    A message appended in the same minute as a commit counts as processed.
    """
    commits = files.filter("is_committed").select("feed_id", "written_at")
    activity_by_minute = (
        appends.distinct()
        .unionByName(commits, allowMissingColumns=True)
        .groupBy(
            "feed_id", F.window(F.coalesce("appended_at", "written_at"), "1 minute")
        )
        .agg(
            F.count("appended_at").alias("messages"),
            F.min("appended_at").alias("arrived_at"),
            F.min("written_at").alias("committed_at"),
        )
    )
    lookahead_window = Window.partitionBy("feed_id").orderBy(F.desc("window.start"))
    stall_end = F.coalesce("resumed_at", appends.select(F.max("appended_at")).scalar())
    threshold_us = (
        F.zeroifnull("trigger_seconds").cast("bigint") * (2 * MICROS_PER_SECOND)
        + grace_us
    )
    return (
        activity_by_minute.withColumn(
            "resumed_at", F.min("committed_at").over(lookahead_window)
        )
        .filter(F.col("committed_at").isNull())
        .groupBy("feed_id", "resumed_at")
        .agg(
            F.min("arrived_at").alias("waiting_since"),
            F.sum("messages").alias("messages"),
        )
        .withColumn("stalled_us", micros_between(F.col("waiting_since"), stall_end))
        .join(feeds, "feed_id")
        .filter(
            (F.col("stalled_us") > threshold_us) & (F.col("messages") >= min_messages)
        )
        .select("feed_id", "waiting_since", "resumed_at", "stalled_us", "messages")
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find ranges of missing offsets between consecutive messages in each partition."""
    with_previous = Ordering.fit(messages, PARTITION, ["msg_offset"]).scan(
        messages.select(*POSITION, "msg_time"),
        before=previous_row("msg_offset", "msg_time"),
    )
    expected_offset = F.col("before.msg_offset") + 1
    return with_previous.filter(F.col("msg_offset") > expected_offset).select(
        *PARTITION,
        expected_offset.alias("from_offset"),
        F.col("msg_offset").alias("until_offset"),
        (F.col("msg_offset") - expected_offset).alias("absent"),
        F.col("before.msg_time").alias("time_before"),
        F.col("msg_time").alias("time_after"),
    )


def compute_lateness(messages: DataFrame) -> DataFrame:
    """Summarize lateness per feed, relative to each partition's running maximum message time."""
    with_max_time = Ordering.fit(messages, PARTITION, ["msg_offset"]).scan(
        messages.select(*POSITION, "msg_time"), newest=running_max("msg_time")
    )
    thresholds = {
        "late": 0,
        "over_minute": MICROS_PER_MINUTE,
        "over_hour": HOUR,
        "over_day": DAY,
    }
    return (
        with_max_time.withColumn(
            "late_us", micros_between(F.col("msg_time"), F.col("newest"))
        )
        .groupBy("feed_id")
        .agg(
            F.count("*").alias("messages"),
            *(
                F.count_if(F.col("late_us") > threshold).alias(name)
                for name, threshold in thresholds.items()
            ),
            F.max("late_us").alias("max_lateness_us"),
        )
    )


def compute_partition_loads(messages: DataFrame) -> DataFrame:
    """Compute each partition's load relative to its feed's mean, and its most frequent key."""
    key_stats = messages.groupBy(
        *PARTITION, F.when(has_key(), F.col("msg_key")).alias("key")
    ).agg(F.count("*").alias("count"), F.sum(_value_bytes()).alias("bytes"))
    partition_loads = key_stats.groupBy(*PARTITION).agg(
        F.sum("count").alias("messages"),
        F.sum("bytes").alias("value_bytes"),
        F.hex(most_frequent("key", "count")).alias("top_key_hex"),
        F.max(F.nvl2("key", "count", F.lit(0))).alias("top_key_messages"),
    )
    mean_load = F.avg("messages").over(Window.partitionBy("feed_id"))
    return partition_loads.select(
        *PARTITION,
        "messages",
        "value_bytes",
        (F.col("messages") / mean_load).alias("load_ratio"),
        "top_key_hex",
        "top_key_messages",
    )


def find_out_of_order_keys(messages: DataFrame) -> DataFrame:
    """Find keys that span multiple partitions or have out-of-order messages within a partition."""
    ordering = Ordering.fit(messages, ["msg_key", *PARTITION], ["msg_offset"])
    keyed_messages = messages.filter(has_key()).select(*POSITION, "msg_key", "msg_time")
    return (
        ordering.scan(keyed_messages, before=previous_row("msg_time"))
        .groupBy("feed_id", F.hex("msg_key").alias("key_hex"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("before").isNull()).alias("partition_count"),
            F.count_if(F.col("msg_time") < F.col("before.msg_time")).alias(
                "inversions"
            ),
        )
        .filter((F.col("partition_count") > 1) | (F.col("inversions") > 0))
    )


def check_key_consistency(messages: DataFrame) -> DataFrame:
    """Count each feed's messages by whether the key matches the client id in the payload."""
    match_status = (
        F.when(~has_key(), "no_key")
        .when(F.col("client_id").isNull(), "no_client")
        .when(F.col("msg_key") == message_key(), "matching")
        .otherwise("mismatching")
    )
    statuses = ("no_key", "no_client", "matching", "mismatching")
    return (
        decode(messages, "client_id")
        .withColumn("agreement", match_status)
        .groupBy("feed_id")
        .agg(
            F.count("*").alias("messages"),
            *(
                F.count_if(F.col("agreement") == status).alias(status)
                for status in statuses
            ),
        )
    )


def summarize_redeliveries(messages: DataFrame) -> DataFrame:
    """Summarize duplicate counts and time spans per feed, ignoring tickets without an id."""
    copy_count = F.col("copies")
    return (
        decode(messages)
        .dropna(subset="ticket_id")
        .groupBy("feed_id", fingerprint(*TICKET_FIELDS))
        .agg(
            F.count("*").alias("copies"),
            (F.min("partition_no") != F.max("partition_no")).alias("is_scattered"),
            micros_between(F.min("msg_time"), F.max("msg_time")).alias("spread_us"),
        )
        .groupBy("feed_id")
        .agg(
            F.count("*").alias("tickets"),
            F.count_if(copy_count > 1).alias("redelivered"),
            F.count_if("is_scattered").alias("across_partitions"),
            F.sum(copy_count - 1).alias("surplus_messages"),
            F.max(copy_count).alias("most_copies"),
            F.max("spread_us").alias("longest_spread_us"),
        )
    )


def _value_bytes() -> Column:
    return F.zeroifnull(F.octet_length("msg_value"))
