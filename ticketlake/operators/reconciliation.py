"""Reconciliation of confirmed deliveries against topic and lake contents."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.times import (
    hour_start,
    format_iso_timestamp,
    time_of_day,
    utc_now,
)
from ticketlake.functions.verdict import AVAILABLE, MISSING, UNREADABLE, classify_counts
from ticketlake.model import AUDIT_EVERY, PARTITION, POSITION
from ticketlake.operators.audits import SAVE_ORDER, to_monitor_audits, parse_bodies
from ticketlake.operators.deliveries import attempts, get_confirmations, is_confirmed
from ticketlake.operators.messages import decode
from ticketlake.operators.ordering import (
    Ordering,
    previous_row,
    running_max,
    running_sum,
)
from ticketlake.operators.series import sweep_line
from ticketlake.operators.skew import lookup_join, salted_join
from ticketlake.operators.topics import get_earliest_offsets

_TICKET_KEYS = ("feed_id", "ticket_id")


def count_rows_by_feed(lake: DataFrame, *aggs: Column) -> DataFrame:
    """Count ``stored`` rows per feed, including duplicates and empty tickets, and add ``aggs``."""
    return lake.groupBy("feed_id").agg(F.count("*").alias("stored"), *aggs)


def summarize_lakes(files: DataFrame, lake: DataFrame) -> DataFrame:
    """Return each lake's state and row count.

    If any committed file is unreadable, the count is null, which the report treats as zero.
    """
    has_unreadable_file = F.bool_or(F.col("is_committed") & ~F.col("is_readable"))
    states = files.groupBy("feed_id").agg(has_unreadable_file.alias("damaged"))
    return states.join(count_rows_by_feed(lake), "feed_id", "left").select(
        "feed_id",
        F.when(~F.col("damaged"), F.col("stored")).alias("stored"),
        F.when(F.col("damaged"), UNREADABLE).otherwise(AVAILABLE).alias("lake_state"),
    )


def with_verdict(counts: DataFrame, audit_every: int = AUDIT_EVERY) -> DataFrame:
    """Add ``lag`` and ``status`` columns derived from the ``confirmed`` and ``stored`` counts."""
    confirmed = F.col("confirmed")
    stored = F.col("stored")
    status = classify_counts(confirmed, stored, audit_every)
    return counts.withColumns({"lag": confirmed - stored, "status": status})


def build_report(
    feeds: DataFrame,
    audits: DataFrame,
    lakes: DataFrame,
    audit_every: int = AUDIT_EVERY,
) -> DataFrame:
    """Build the monitoring report for every feed, treating missing counts as zero.

    ``audits`` has one parsed audit per feed, and ``lakes`` has one ``stored`` count and
    ``lake_state`` per feed.
    """
    feed_counts = (
        feeds.select("feed_id")
        .join(to_monitor_audits(audits, "feed_id"), "feed_id", "left")
        .join(lakes, "feed_id", "left")
        .fillna(
            {"confirmed": 0, "stored": 0, "audit_state": MISSING, "lake_state": MISSING}
        )
    )
    return with_verdict(feed_counts, audit_every).select(
        "feed_id",
        "confirmed",
        "stored",
        "lag",
        "status",
        "audit_state",
        "audit_time",
        "lake_state",
        time_of_day(format_iso_timestamp(utc_now())).alias("checked_at"),
    )


def build_verdict_history(
    saves: DataFrame, lake: DataFrame, audit_every: int = AUDIT_EVERY
) -> DataFrame:
    """Compute each feed's reconciliation status at every audit save and flag status changes."""

    def build_timeline(save_rows: DataFrame, stored_rows: DataFrame) -> DataFrame:
        # Stored rows have a null save id, so they sort before saves with the same timestamp.
        events = stored_rows.withColumnRenamed("last_processed_at", "saved_at")
        return save_rows.unionByName(events, allowMissingColumns=True)

    ordering = Ordering.fit(build_timeline(saves, lake), ["feed_id"], SAVE_ORDER)
    audits = to_monitor_audits(parse_bodies(saves), "feed_id", *SAVE_ORDER)
    arrivals = lake.groupBy("feed_id", "last_processed_at").agg(
        F.count("*").alias("arrived")
    )
    counts = ordering.scan(
        build_timeline(audits, arrivals), stored=running_sum(F.zeroifnull("arrived"))
    )
    statuses = with_verdict(counts.filter(F.col("save_id").isNotNull()), audit_every)
    status_changed = ~F.col("status").eqNullSafe(F.col("before.status"))
    return ordering.scan_once(statuses, before=previous_row("status")).select(
        "save_id",
        "feed_id",
        "saved_at",
        "confirmed",
        "stored",
        "lag",
        "status",
        status_changed.alias("changed"),
    )


def find_ticket_discrepancies(deliveries: DataFrame, lake: DataFrame) -> DataFrame:
    """Find and classify tickets whose confirmed and stored counts differ."""
    confirmed = F.col("confirmed")
    stored = F.col("stored")
    finding = (
        F.when(stored == 0, "missing")
        .when(F.col("attempts") == 0, "ghost")
        .when(confirmed == 0, "unconfirmed")
        .when(stored > confirmed, "repeated")
        .otherwise("short")
    )
    is_mismatch = F.col("ticket_id").isNotNull() & (confirmed != stored)
    return (
        _count_by_ticket(deliveries, lake)
        .filter(is_mismatch)
        .withColumn("finding", finding)
    )


def compute_lag_breakdown(
    feeds: DataFrame, deliveries: DataFrame, lake: DataFrame
) -> DataFrame:
    """Break down each feed's lag into missing, duplicate, unexplained and unidentified rows."""
    surplus = F.col("stored") - F.col("confirmed")
    has_id = F.col("ticket_id").isNotNull()
    was_confirmed = F.col("confirmed") > 0
    breakdown = (
        _count_by_ticket(deliveries.filter(is_confirmed()), lake)
        .groupBy("feed_id")
        .agg(
            F.sum("confirmed").alias("confirmed"),
            F.sum("stored").alias("stored"),
            F.sum(-surplus).alias("lag"),
            F.sum(F.when(has_id & (surplus < 0), -surplus)).alias("missing"),
            F.sum(F.when(has_id & (surplus > 0) & was_confirmed, surplus)).alias(
                "repeated"
            ),
            F.sum(F.when(has_id & ~was_confirmed, surplus)).alias("unexplained"),
            F.sum(F.when(~has_id, surplus)).alias("unidentified"),
        )
    )
    return (
        feeds.select("feed_id")
        .join(breakdown, "feed_id", "left")
        .fillna(0)
        .withColumn("hidden_loss", (F.col("missing") > 0) & (F.col("lag") <= 0))
    )


def trace_tickets(
    deliveries: DataFrame, messages: DataFrame, lake: DataFrame
) -> DataFrame:
    """Trace each ticket through the publisher, topic and lake stages."""
    events = _union_by_name(
        attempts(deliveries, *_TICKET_KEYS, "sent_at", "outcome", "answered_at"),
        decode(messages, "ticket_id").select(
            *_TICKET_KEYS, F.lit(True).alias("in_topic")
        ),
        lake.select(*_TICKET_KEYS, "last_processed_at"),
    )
    stage = (
        F.when(F.col("lake_copies") > 0, "lake")
        .when(F.col("topic_copies") > 0, "topic")
        .otherwise("publisher")
    )
    return (
        events.filter(F.col("ticket_id").isNotNull())
        .groupBy(*_TICKET_KEYS)
        .agg(
            F.count("delivery_id").alias("attempts"),
            F.count("in_topic").alias("topic_copies"),
            F.count("last_processed_at").alias("lake_copies"),
            F.min("sent_at").alias("first_sent_at"),
            F.min(F.when(is_confirmed(), F.col("answered_at"))).alias("confirmed_at"),
            F.min("last_processed_at").alias("first_stored_at"),
        )
        .withColumn("stage", stage)
    )


def find_unmatched_acks(deliveries: DataFrame, messages: DataFrame) -> DataFrame:
    """Find confirmed deliveries whose ticket is not at the acknowledged partition and offset."""
    confirmed = deliveries.filter(is_confirmed())
    has_position = F.col("partition_no").isNotNull() & F.col("msg_offset").isNotNull()
    acks_without_position = attempts(
        confirmed.filter(~has_position), "feed_id", "ticket_id"
    )
    expected = confirmed.filter(has_position).select(
        "delivery_id", "ticket_id", *POSITION
    )
    actual = decode(messages, "ticket_id").select(
        *POSITION, F.struct("ticket_id").alias("held")
    )
    is_match = F.col("held").eqNullSafe(F.struct("ticket_id"))
    unmatched = (
        salted_join(expected, actual, POSITION, "delivery_id")
        .filter(~is_match)
        .distinct()
    )
    finding = (
        F.when(F.col("held").isNotNull(), "different")
        .when(F.col("lowest_offset") < F.col("msg_offset"), "lost")
        .otherwise("expired")
    )
    return (
        lookup_join(
            unmatched,
            get_earliest_offsets(messages),
            PARTITION,
            "delivery_id",
            like=deliveries,
        )
        .select("delivery_id", "feed_id", "ticket_id", finding.alias("finding"))
        .unionByName(acks_without_position.withColumn("finding", F.lit("no_position")))
    )


def compute_hourly_lag(deliveries: DataFrame, lake: DataFrame) -> DataFrame:
    """Count confirmations and stored rows per feed and hour, with the lag at each hour's end."""
    hourly_counts = (
        _build_lag_deltas(get_confirmations(deliveries), lake)
        .groupBy("feed_id", hour_start(F.col("at")).alias("hour_start"))
        .agg(
            F.count_if(F.col("step") > 0).alias("confirmed"),
            F.count_if(F.col("step") < 0).alias("stored"),
        )
    )
    # Each feed has at most one row per hour, so no group is large enough to need splitting.
    ordering = Ordering(["feed_id"], ["hour_start"])
    return ordering.scan(
        hourly_counts, lag=running_sum(F.col("confirmed") - F.col("stored"))
    )


def find_lag_episodes(
    deliveries: DataFrame, lake: DataFrame, threshold: int
) -> DataFrame:
    """Find the time intervals during which a feed's lag exceeded ``threshold``."""
    ordering = Ordering.fit(_build_lag_deltas(deliveries, lake), ["feed_id"], ["at"])
    is_lagging = F.col("level") > threshold
    was_lagging = F.col("level_before") > threshold
    changes = sweep_line(
        _build_lag_deltas(get_confirmations(deliveries), lake), ordering
    ).drop("since")
    started_at = running_max(F.when(~was_lagging, F.col("at")))
    return (
        ordering.scan_once(
            changes.filter(is_lagging | was_lagging), started_at=started_at
        )
        .groupBy("feed_id", "started_at")
        .agg(
            F.min(F.when(~is_lagging, F.col("at"))).alias("ended_at"),
            F.max("level").alias("peak_lag"),
            F.min_by("at", F.struct(-F.col("level"), "at")).alias("peak_at"),
        )
    )


def _count_by_ticket(deliveries: DataFrame, lake: DataFrame) -> DataFrame:
    """Count attempts, confirmations and stored rows per feed and ticket id.

    Null ticket ids form one group per feed.
    """
    return (
        _union_by_name(
            attempts(deliveries, *_TICKET_KEYS, "outcome"), lake.select(*_TICKET_KEYS)
        )
        .groupBy(*_TICKET_KEYS)
        .agg(
            F.count("outcome").alias("attempts"),
            F.count_if(is_confirmed()).alias("confirmed"),
            F.count_if(F.col("outcome").isNull()).alias("stored"),
        )
    )


def _build_lag_deltas(acks: DataFrame, lake: DataFrame) -> DataFrame:
    """Return a lag delta of +1 for each acknowledgement and -1 for each stored row."""
    return _union_by_name(
        acks.select(
            "feed_id", F.col("answered_at").alias("at"), F.lit(1).alias("step")
        ),
        lake.select(
            "feed_id", F.col("last_processed_at").alias("at"), F.lit(-1).alias("step")
        ),
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
