"""Publisher audits: one JSON document per feed containing its delivery counters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.json_values import string_or_null
from ticketlake.functions.times import format_iso_timestamp, time_of_day
from ticketlake.functions.verdict import AVAILABLE, UNREADABLE
from ticketlake.model import AUDIT_EVERY, COUNTERS
from ticketlake.operators.deliveries import (
    SEND_ORDER,
    attempts,
    get_confirmations,
    is_confirmed,
    is_error,
)
from ticketlake.operators.ordering import (
    Ordering,
    previous_row,
    running_count,
    running_min,
)
from ticketlake.operators.selection import last_by
from ticketlake.operators.skew import lookup_join
from ticketlake.sources.scratch import materialize

SAVE_ORDER = ("saved_at", "save_id")

_ENVELOPE_SCHEMA = (
    "parts array<struct<last_update variant, metrics struct<sent_attempts bigint, "
    "confirmed bigint, errors bigint, start_time variant>, seal bigint>>"
)


def to_documents(counters: DataFrame) -> DataFrame:
    """Nest the counters and start time under ``metrics`` to match the audit document schema."""
    metrics = (*COUNTERS, "start_time")
    return counters.withColumn("metrics", F.struct(*metrics)).drop(*metrics)


def from_documents(documents: DataFrame) -> DataFrame:
    """Flatten the ``metrics`` struct. This is the inverse of ``to_documents``."""
    keys = documents.drop("last_update", "metrics").columns
    return documents.select(*keys, "metrics.*", "last_update")


def parse_bodies(saves: DataFrame) -> DataFrame:
    """Replace each save's raw ``body`` with its parsed fields, null if missing or mistyped.

    ``is_object`` indicates whether the body is a valid JSON object.
    """
    # Spark ignores trailing text after a JSON object. To reject it, wrap the body in a two-element
    # envelope whose second element holds the body's hash, which the body itself cannot spoof.
    checksum = F.xxhash64("body")
    envelope = F.concat(
        F.lit('{"parts":['), "body", F.lit(',{"seal":'), checksum, F.lit("}]}")
    )
    parsed = F.from_json(envelope, _ENVELOPE_SCHEMA, {"allowSingleQuotes": "false"})
    audit = F.when(F.get("parts", 1)["seal"] == checksum, F.get("parts", 0))
    fields = {
        "is_object": audit.isNotNull(),
        "last_update": string_or_null(audit["last_update"]),
        **{name: audit["metrics"][name] for name in COUNTERS},
        "start_time": string_or_null(audit["metrics"]["start_time"]),
    }
    expanded = saves.select("*", F.inline(F.array(parsed)))
    return expanded.withColumns(fields).drop("body", "parts")


def is_readable() -> Column:
    """Check that a parsed audit has both ``last_update`` and ``confirmed``."""
    return F.col("last_update").isNotNull() & F.col("confirmed").isNotNull()


def to_monitor_audits(audits: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert parsed audits to the monitor's schema. Unreadable audits report zero confirmed."""
    readable = is_readable()
    return audits.select(
        *passthrough_cols,
        F.when(readable, AVAILABLE).otherwise(UNREADABLE).alias("audit_state"),
        F.when(readable, F.col("confirmed")).otherwise(0).alias("confirmed"),
        *(
            F.when(readable, F.col(c)).alias(c)
            for c in ("sent_attempts", "errors", "start_time")
        ),
        F.when(readable, time_of_day(F.col("last_update"))).alias("audit_time"),
    )


def get_latest_audits(saves: DataFrame) -> DataFrame:
    """Parse each feed's latest save, which is the current content of its audit file."""
    return parse_bodies(last_by(saves, ["feed_id"], SAVE_ORDER))


def get_latest_readable_audits(feeds: DataFrame, saves: DataFrame) -> DataFrame:
    """Return each feed's latest readable save and the number of unreadable saves after it."""
    latest_readable = last_by(_get_readable_counts(saves), ["feed_id"], SAVE_ORDER)
    all_saves = saves.select("feed_id", F.struct(*SAVE_ORDER).alias("other"))
    is_skipped = F.col("save_id").isNull() | (F.col("other") > F.struct(*SAVE_ORDER))
    summaries = (
        lookup_join(all_saves, latest_readable, ["feed_id"], "other")
        .groupBy("feed_id", "save_id", "saved_at", "confirmed")
        .agg(F.count_if(is_skipped).alias("skipped_saves"))
    )
    feed_audits = feeds.select("feed_id").join(summaries, "feed_id", "left")
    return feed_audits.fillna(0, ["confirmed", "skipped_saves"])


def to_restored_audits(audits: DataFrame) -> DataFrame:
    """Convert parsed audits to the state a publisher restores on restart.

    This is more lenient than the monitor: any JSON object is accepted, and non-integer counters
    default to zero.
    """
    return audits.filter("is_object").fillna(0, COUNTERS)


def add_counters(saved: DataFrame, increments: DataFrame, now: Column) -> DataFrame:
    """Return updated counters for the feeds in ``increments``. Unsaved feeds start at ``now``."""
    increments = increments.withColumnsRenamed(
        {name: f"added_{name}" for name in COUNTERS}
    )
    joined = increments.join(
        saved.withColumn("restored", F.lit(True)), "feed_id", "left"
    )
    return joined.select(
        "feed_id",
        F.col("restored").isNotNull().alias("restored"),
        *(
            (F.zeroifnull(name) + F.zeroifnull(f"added_{name}")).alias(name)
            for name in COUNTERS
        ),
        F.when(F.col("restored"), F.col("start_time"))
        .otherwise(now)
        .alias("start_time"),
    )


def restore_counters(saves: DataFrame, deliveries: DataFrame, now: Column) -> DataFrame:
    """Restore each feed's saved counters and add the deliveries logged after the save."""
    latest = materialize(get_latest_audits(saves))
    saved = to_restored_audits(latest)
    joined = lookup_join(
        deliveries, saved.select("feed_id", "saved_at"), ["feed_id"], "delivery_id"
    )

    def is_unsaved(time_col: str) -> Column:
        return F.col("saved_at").isNull() | (F.col(time_col) > F.col("saved_at"))

    conditions = {
        "sent_attempts": is_unsaved("sent_at"),
        "confirmed": is_confirmed() & is_unsaved("answered_at"),
        "errors": is_error() & is_unsaved("answered_at"),
    }
    unsaved = joined.filter(
        is_unsaved("sent_at") | is_unsaved("answered_at")
    ).withColumns(conditions)
    increments = (
        attempts(unsaved, "feed_id", *COUNTERS)
        .unionByName(latest.select("feed_id"), allowMissingColumns=True)
        .groupBy("feed_id")
        .agg(*(F.count_if(name).alias(name) for name in COUNTERS))
    )
    return add_counters(saved, increments, now)


def build_snapshots(
    deliveries: DataFrame, runs: DataFrame, interval: int = AUDIT_EVERY
) -> DataFrame:
    """Snapshot each feed's totals every ``interval`` confirmations and when a run stops cleanly."""
    keys = ("feed_id", "run_id", *SEND_ORDER)
    sends = attempts(deliveries, "feed_id", "run_id", "sent_at", "outcome")
    clean_runs = runs.filter(F.col("end_reason") == "stopped")
    last_sends = last_by(deliveries.select(*keys), ["run_id"], SEND_ORDER)
    # Each run end is a marker row that sorts just after the run's last send and is not counted.
    run_ends = last_sends.join(clean_runs, "run_id", "left_semi").withColumn(
        "is_end", F.lit(True)
    )
    timeline = sends.withColumn("is_end", F.lit(False)).unionByName(
        run_ends, allowMissingColumns=True
    )

    sample_source = deliveries.withColumn("is_end", F.lit(False))
    totals = Ordering.fit(sample_source, ["feed_id"], [*SEND_ORDER, "is_end"]).scan(
        timeline,
        sent_attempts=running_count(~F.col("is_end")),
        confirmed=running_count(is_confirmed()),
        errors=running_count(is_error()),
        first_sent_at=running_min("sent_at"),
    )
    is_periodic = is_confirmed() & (F.col("confirmed") % interval == 0)
    return totals.filter(F.col("is_end") | is_periodic).select(
        "delivery_id",
        F.when(F.col("is_end"), "run_end").otherwise("periodic").alias("reason"),
        "feed_id",
        "run_id",
        *COUNTERS,
        format_iso_timestamp(F.col("first_sent_at")).alias("start_time"),
        format_iso_timestamp(F.col("sent_at")).alias("last_update"),
    )


def drift(saves: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute how far each readable save lags the confirmations logged as of its save time."""

    def build_timeline(save_rows: DataFrame, acks: DataFrame) -> DataFrame:
        ack_events = acks.select(
            "feed_id",
            F.col("answered_at").alias("at"),
            F.lit(False).alias("is_save"),
            F.col("delivery_id").alias("id"),
        )
        save_events = save_rows.withColumnsRenamed({"saved_at": "at", "save_id": "id"})
        return ack_events.unionByName(
            save_events.withColumn("is_save", F.lit(True)), True
        )

    ordering = Ordering.fit(
        build_timeline(saves, deliveries), ["feed_id"], ["at", "is_save", "id"]
    )
    audited = _get_readable_counts(saves).withColumnRenamed("confirmed", "audited")
    totals = ordering.scan(
        build_timeline(audited, get_confirmations(deliveries)),
        logged=running_count(~F.col("is_save")),
    )
    drifts = totals.filter("is_save").withColumn(
        "drift", F.col("logged") - F.col("audited")
    )
    return ordering.scan_once(drifts, before=previous_row("drift")).select(
        F.col("id").alias("save_id"),
        "feed_id",
        "audited",
        "logged",
        "drift",
        (F.col("drift") - F.col("before.drift")).alias("drift_change"),
    )


def count_counter_resets(saves: DataFrame) -> DataFrame:
    """Count the resets of each feed's confirmed counter and compute a reset-adjusted total."""
    ordering = Ordering.fit(saves, ["feed_id"], SAVE_ORDER)
    is_reset = F.col("confirmed") < F.col("before.confirmed")
    latest_count = F.max_by("confirmed", F.struct(*SAVE_ORDER))
    pre_reset_total = F.zeroifnull(F.sum(F.when(is_reset, F.col("before.confirmed"))))
    return (
        ordering.scan_once(
            _get_readable_counts(saves), before=previous_row("confirmed")
        )
        .groupBy("feed_id")
        .agg(
            F.count("*").alias("saves"),
            F.count_if(is_reset).alias("resets"),
            F.max(F.when(is_reset, F.col("saved_at"))).alias("last_reset_at"),
            latest_count.alias("latest_confirmed"),
            (latest_count + pre_reset_total).alias("corrected_confirmed"),
        )
    )


def _get_readable_counts(saves: DataFrame) -> DataFrame:
    return (
        parse_bodies(saves)
        .filter(is_readable())
        .select("feed_id", *SAVE_ORDER, "confirmed")
    )
