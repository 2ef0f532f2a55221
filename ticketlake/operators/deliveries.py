"""Operators for the delivery log (one row per send attempt) and publisher runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.times import format_iso_timestamp, micros_between
from ticketlake.operators.ordering import (
    Ordering,
    previous_row,
    running_count,
    running_min,
    running_sum,
)
from ticketlake.operators.selection import last_by, most_frequent
from ticketlake.operators.series import (
    intervals_to_deltas,
    percentile,
    rank_values,
    sweep_line,
)
from ticketlake.operators.skew import lookup_join, sample_table
from ticketlake.sources.scratch import materialize

SEND_ORDER = ("sent_at", "delivery_id")


def is_confirmed() -> Column:
    return F.col("outcome") == "confirmed"


def is_error() -> Column:
    return F.col("outcome") == "error"


def outcome_counts() -> list[Column]:
    """Return the aggregate expressions for the three audit counters."""
    return [
        F.count("*").alias("sent_attempts"),
        F.count_if(is_confirmed()).alias("confirmed"),
        F.count_if(is_error()).alias("errors"),
    ]


def attempts(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Select ``delivery_id`` and ``columns``, deduplicated because the log has exact duplicates."""
    return deliveries.select("delivery_id", *columns).distinct()


def get_confirmations(deliveries: DataFrame) -> DataFrame:
    """Return deduplicated confirmations that have an acknowledgement time, with their feed."""
    confirmed = deliveries.filter(is_confirmed() & F.col("answered_at").isNotNull())
    return attempts(confirmed, "feed_id", "answered_at")


def compute_feed_counters(deliveries: DataFrame) -> DataFrame:
    """Compute each feed's counters and first send time."""
    return (
        attempts(deliveries, "feed_id", "sent_at", "outcome")
        .groupBy("feed_id")
        .agg(
            *outcome_counts(),
            format_iso_timestamp(F.min("sent_at")).alias("start_time"),
        )
    )


def compute_running_totals(deliveries: DataFrame) -> DataFrame:
    """Compute running sent and confirmed totals at each attempt, per feed and overall."""
    sends = attempts(deliveries, "feed_id", "sent_at", "outcome")
    sent = running_count()
    confirmed = running_count(is_confirmed())
    sample = sample_table(deliveries.select("feed_id", *SEND_ORDER), min_tasks=2)
    if sample and sample.is_large:
        sample = sample._replace(rows=materialize(sample.rows))
    global_ordering = Ordering.of_sample(sample, [], SEND_ORDER)
    feed_ordering = Ordering.of_sample(sample, ["feed_id"], SEND_ORDER)
    totals = global_ordering.scan(sends, total_sent=sent, total_confirmed=confirmed)
    return feed_ordering.scan(
        totals, sends, feed_sent=sent, feed_confirmed=confirmed
    ).select(
        "delivery_id",
        "feed_id",
        "feed_sent",
        "feed_confirmed",
        "total_sent",
        "total_confirmed",
    )


def build_run_reports(runs: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Report each run's counts and its feed's cumulative totals, including that run."""
    run_cols = {
        "sent_attempts": "run_sent",
        "confirmed": "run_confirmed",
        "errors": "run_errors",
    }
    counts = (
        attempts(deliveries, "run_id", "outcome")
        .groupBy("run_id")
        .agg(*outcome_counts())
    )
    run_counts = (
        runs.join(counts, "run_id", "left")
        .fillna(0, list(run_cols))
        .withColumnsRenamed(run_cols)
    )
    totals = Ordering.fit(runs, ["feed_id"], ["started_at", "run_id"]).scan(
        run_counts,
        first_start=running_min("started_at"),
        **{total_col: running_sum(run_col) for total_col, run_col in run_cols.items()},
    )
    start_time = format_iso_timestamp(F.col("first_start")).alias("start_time")
    return totals.select("run_id", "feed_id", *run_cols.values(), *run_cols, start_time)


def compute_daily_health(deliveries: DataFrame) -> DataFrame:
    """Compute each feed's daily error rate, top error and exact ack latency percentiles."""
    group_keys = ["feed_id", "sent_day"]
    ack_us = micros_between(F.col("sent_at"), F.col("answered_at"))
    sends = deliveries.select(
        "delivery_id",
        "feed_id",
        F.col("sent_at").cast("date").alias("sent_day"),
        is_error().alias("failed"),
        F.when(is_error(), F.col("error_kind")).alias("error_kind"),
        F.when(is_confirmed(), ack_us).alias("ack_us"),
    )
    by_error_kind = (
        rank_values(
            sends.distinct(), Ordering.fit(sends, group_keys, ["ack_us", "delivery_id"])
        )
        .groupBy(*group_keys, "error_kind")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("failed").alias("errors"),
            percentile("ack_us", 50).alias("ack_p50_us"),
            percentile("ack_us", 95).alias("ack_p95_us"),
        )
    )
    return by_error_kind.groupBy(*group_keys).agg(
        F.sum("attempts").alias("attempts"),
        F.sum("errors").alias("errors"),
        (F.sum("errors") / F.sum("attempts")).alias("error_rate"),
        most_frequent("error_kind", "errors").alias("top_error"),
        F.min("ack_p50_us").alias("ack_p50_us"),
        F.min("ack_p95_us").alias("ack_p95_us"),
    )


def find_outages(deliveries: DataFrame, min_errors: int) -> DataFrame:
    """Find streaks of at least ``min_errors`` failed sends per feed, ignoring pending sends."""
    failed_ticket_id = F.when(is_error(), F.col("ticket_id"))
    completed = deliveries.filter(is_confirmed() | is_error()).withColumn(
        "ticket_id", failed_ticket_id
    )
    scanned = Ordering.fit(deliveries, ["feed_id"], SEND_ORDER).scan(
        attempts(completed, "feed_id", "ticket_id", "sent_at", "outcome"),
        successes=running_count(is_confirmed()),
        before=previous_row("outcome"),
    )
    # Gaps and islands: a streak's errors and the success ending it share a prior success count.
    streak_id = F.col("successes") - is_confirmed().cast("int")
    first_error = F.min(F.struct(*SEND_ORDER))
    return (
        scanned.filter(is_error() | (F.col("before.outcome") == "error"))
        .groupBy("feed_id", streak_id.alias("streak"))
        .agg(
            first_error["delivery_id"].alias("first_delivery_id"),
            F.count_if(is_error()).alias("errors"),
            F.count_distinct("ticket_id").alias("tickets"),
            first_error["sent_at"].alias("started_at"),
            F.max(F.when(is_error(), F.col("sent_at"))).alias("last_error_at"),
            F.max(F.when(is_confirmed(), F.col("sent_at"))).alias("recovered_at"),
        )
        .filter(F.col("errors") >= min_errors)
        .select(
            "first_delivery_id",
            "feed_id",
            "errors",
            "tickets",
            "started_at",
            "last_error_at",
            "recovered_at",
        )
    )


def find_tickets_to_resend(
    deliveries: DataFrame, runs: DataFrame, lake: DataFrame
) -> DataFrame:
    """Find never-confirmed tickets that are neither pending in an open run nor in the lake."""
    ticket_key = ["feed_id", "ticket_id"]
    open_runs = runs.filter(F.col("ended_at").isNull()).select(
        "run_id", F.lit(True).alias("open")
    )
    unconfirmed = deliveries.filter(~is_confirmed() & F.col("ticket_id").isNotNull())
    sends = attempts(
        unconfirmed, *ticket_key, "run_id", "sent_at", "outcome", "error_kind"
    )
    candidates = last_by(
        lookup_join(sends, open_runs, ["run_id"], "delivery_id", like=unconfirmed),
        ticket_key,
        SEND_ORDER,
        F.count("*").alias("attempts"),
        F.count_if((F.col("outcome") == "pending") & F.col("open")).alias("in_flight"),
    )
    delivered = (
        deliveries.filter(is_confirmed())
        .select(ticket_key)
        .union(lake.select(ticket_key))
        .distinct()
    )
    return (
        candidates.filter(F.col("in_flight") == 0)
        .join(delivered, ticket_key, "left_anti")
        .select(
            *ticket_key,
            "attempts",
            *(
                F.col(name).alias(f"last_{name}")
                for name in ("sent_at", "outcome", "error_kind")
            ),
        )
    )


def compute_availability(runs: DataFrame) -> DataFrame:
    """Compute each feed's uptime, downtime and time with multiple publishers running.

    Open runs are treated as ending at the latest timestamp in the table.
    """
    max_timestamp = runs.select(F.max(F.greatest("started_at", "ended_at"))).scalar()
    intervals = (
        runs.filter(~F.col("end_reason").eqNullSafe("no_broker"))
        .select(
            "feed_id",
            "started_at",
            F.coalesce("ended_at", max_timestamp).alias("ended_at"),
        )
        .filter(F.col("ended_at") > F.col("started_at"))
    )
    ordering = Ordering.fit(
        runs.withColumnRenamed("started_at", "at"), ["feed_id"], ["at"]
    )
    active_runs = F.col("level_before")
    duration_us = micros_between(F.col("since"), F.col("at"))
    durations = (
        sweep_line(intervals_to_deltas(intervals, "started_at", "ended_at"), ordering)
        .groupBy("feed_id")
        .agg(
            F.sum(F.when(active_runs >= 1, duration_us)).alias("up_us"),
            F.sum(F.when(active_runs >= 2, duration_us)).alias("overlap_us"),
            F.sum(F.when(active_runs == 0, duration_us)).alias("down_us"),
            F.max(F.when(active_runs == 0, duration_us)).alias("longest_down_us"),
        )
    )
    counts = runs.groupBy("feed_id").agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("end_reason") == "crashed").alias("crashes"),
    )
    return counts.join(durations, "feed_id", "left").fillna(0)
