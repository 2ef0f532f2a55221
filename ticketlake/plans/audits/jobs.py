"""Jobs that read audit documents or derive them from the delivery log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.model import AUDIT_EVERY, COUNTERS
from ticketlake.operators import audits
from ticketlake.operators.deliveries import compute_feed_counters
from ticketlake.plans.defaults import (
    RESTART_CLOCK,
    resolve_data_dir,
    build_deployment_settings,
)
from ticketlake.sources.audits import AuditTable, write_snapshots
from ticketlake.sources.tables import read_table, read_tables


def delivery_counters(
    spark: SparkSession, tables: str, data_dir: str | None = None
) -> DataFrame:
    """Rebuild each feed's audit from the delivery log.

    This repairs audits left stale by a crash. Returns the saved JSON documents as rows, with the
    number of attempts that are still ``pending``.
    """
    audit_table = AuditTable(
        spark, build_deployment_settings(spark, data_dir).audit_path
    )
    deliveries = read_table(spark, tables, "deliveries")
    audit_table.save(compute_feed_counters(deliveries))
    rebuilt_audits = audit_table.read()
    if audit_table.documents.last_batch() > 0:
        # Earlier saves may contain feeds that are not in this delivery log.
        rebuilt_audits = rebuilt_audits.join(
            deliveries.select("feed_id").distinct(), "feed_id", "left_semi"
        )
    pending = (F.col("sent_attempts") - F.col("confirmed") - F.col("errors")).alias(
        "pending"
    )
    return rebuilt_audits.select(
        "feed_id", *COUNTERS, pending, "start_time", "last_update"
    )


def resume_counters(
    spark: SparkSession, tables: str, clock: str = RESTART_CLOCK
) -> DataFrame:
    """Restore each saved audit and add the deliveries logged since it was saved.

    A feed is ``restored`` if its latest save is a JSON object. Other feeds are counted from zero,
    with ``clock`` as their start time.
    """
    return audits.restore_counters(
        *read_tables(spark, tables, "audit_saves", "deliveries"), F.lit(clock)
    )


def audit_snapshots(
    spark: SparkSession,
    tables: str,
    data_dir: str | None = None,
    audit_every: int = AUDIT_EVERY,
) -> DataFrame:
    """Derive and write the audit snapshot history from the delivery log.

    Writes a ``periodic`` snapshot every ``audit_every`` confirmations per feed, and a ``run_end``
    snapshot at the last send of each run that stopped cleanly.
    """
    deliveries, runs = read_tables(spark, tables, "deliveries", "publisher_runs")
    snapshots = audits.build_snapshots(deliveries, runs, audit_every)
    path = f"{resolve_data_dir(spark, data_dir)}/audit_history"
    return write_snapshots(snapshots, path).drop("start_time")


def audit_read_states(spark: SparkSession, tables: str) -> DataFrame:
    """Return the monitor's read state for every collected audit document, including corrupt ones.

    A document that lacks a string ``last_update`` or an integer ``metrics.confirmed`` is
    ``UNREADABLE`` and counts as zero.
    """
    parsed = audits.parse_bodies(read_table(spark, tables, "audit_saves"))
    return audits.to_monitor_audits(parsed, "save_id", "feed_id")


def latest_readable_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Return each feed's latest readable audit, so a partial write doesn't reset its count.

    ``skipped_saves`` counts the unreadable saves that came after it.
    """
    return audits.get_latest_readable_audits(
        *read_tables(spark, tables, "feeds", "audit_saves")
    )


def audit_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how far each audit lags behind the delivery log, for example after a crash.

    ``drift`` is the number of confirmations logged as of a readable save minus the saved count.
    ``drift_change`` is the change in drift since the previous save.
    """
    return audits.drift(*read_tables(spark, tables, "audit_saves", "deliveries"))


def audit_counter_resets(spark: SparkSession, tables: str) -> DataFrame:
    """Detect audit counter resets and compute the corrected confirmation totals.

    A reset is a readable save with a lower count than the previous one. ``corrected_confirmed``
    adds back the count lost at each reset.
    """
    return audits.count_counter_resets(read_table(spark, tables, "audit_saves"))
