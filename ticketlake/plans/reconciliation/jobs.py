"""Jobs that reconcile audits and deliveries against topics and lakes."""

from pyspark.sql import DataFrame, SparkSession

from ticketlake.model import AUDIT_EVERY
from ticketlake.operators import reconciliation
from ticketlake.operators.audits import get_latest_audits
from ticketlake.plans.defaults import resolve_data_dir
from ticketlake.sources.tables import read_tables
from ticketlake.streaming.monitor import Monitor


def reconcile_report(
    spark: SparkSession, tables: str, audit_every: int = AUDIT_EVERY
) -> DataFrame:
    """Compare each feed's audited confirmations with its lake row count, reporting lag and verdict.

    A missing or unreadable audit or lake counts as zero and is flagged in the report. This job
    reads the collected tables; ``reconcile_paths`` and ``ticketlake reconcile`` produce the same
    report from an audit file and a lake directory.
    """
    feeds, audit_saves, lake_files, lake_rows = read_tables(
        spark, tables, "feeds", "audit_saves", "lake_files", "lake_rows"
    )
    lake_summaries = reconciliation.summarize_lakes(lake_files, lake_rows)
    return reconciliation.build_report(
        feeds, get_latest_audits(audit_saves), lake_summaries, audit_every
    )


def reconcile_continuously(
    spark: SparkSession, tables: str, data_dir: str | None = None
) -> DataFrame:
    """Run the periodic monitor until it has processed all available data.

    Returns its final report. ``ticketlake monitor --tables`` runs the same monitor continuously,
    reporting every five seconds whether or not new data arrives.
    """
    monitor = Monitor(spark, f"{resolve_data_dir(spark, data_dir)}/monitor/tables")
    return monitor.finish(monitor.follow_tables(tables)).drop(
        "audit_time", "lake_state"
    )


def verdict_history(spark: SparkSession, tables: str) -> DataFrame:
    """Reconstruct the monitor's verdict as of each audit save.

    ``changed`` flags a feed's first save and any save whose status differs from the previous one.
    """
    return reconciliation.build_verdict_history(
        *read_tables(spark, tables, "audit_saves", "lake_rows")
    )


def reconcile_by_ticket(spark: SparkSession, tables: str) -> DataFrame:
    """Find tickets that are missing, duplicated or unexpected in the lake.

    The ``finding`` is ``missing`` (not stored), ``ghost`` (never sent), ``unconfirmed`` (stored
    without a confirmation), ``repeated`` (more rows than confirmations) or ``short`` (fewer rows
    than confirmations).
    """
    return reconciliation.find_ticket_discrepancies(
        *read_tables(spark, tables, "deliveries", "lake_rows")
    )


def lag_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Break down each feed's lag and report whether surplus rows mask data loss.

    The lag is the ``missing`` tickets minus three kinds of surplus rows: ``repeated`` (duplicates),
    ``unexplained`` (never confirmed) and ``unidentified`` (no ticket id).
    """
    return reconciliation.compute_lag_breakdown(
        *read_tables(spark, tables, "feeds", "deliveries", "lake_rows")
    )


def acknowledged_message_check(spark: SparkSession, tables: str) -> DataFrame:
    """Find acknowledged sends that aren't at the partition and offset reported by the broker.

    The ``finding`` is ``no_position`` (none was logged), ``different`` (the offset holds another
    ticket), ``expired`` (the offset precedes the oldest retained message) or ``lost``.
    """
    inputs = read_tables(spark, tables, "deliveries", "topic_messages")
    return reconciliation.find_unmatched_acks(*inputs)


def ticket_trace(spark: SparkSession, tables: str) -> DataFrame:
    """Trace each ticket through the pipeline from the publisher to the lake.

    ``stage`` is the furthest stage at which it was seen: ``publisher``, ``topic`` or ``lake``.
    """
    inputs = read_tables(spark, tables, "deliveries", "topic_messages", "lake_rows")
    return reconciliation.trace_tickets(*inputs)


def lag_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each feed's hourly inflow, outflow and remaining lag.

    Confirmations are grouped by acknowledgement time and lake rows by processing time. Hours with
    neither are omitted.
    """
    return reconciliation.compute_hourly_lag(
        *read_tables(spark, tables, "deliveries", "lake_rows")
    )


def lag_episodes(spark: SparkSession, tables: str, threshold: int = 10) -> DataFrame:
    """Find periods of high ingest lag, with their peak and end time.

    An episode lasts while more than ``threshold`` confirmed tickets aren't in the lake.
    ``ended_at`` is null for an ongoing episode.
    """
    deliveries, lake_rows = read_tables(spark, tables, "deliveries", "lake_rows")
    return reconciliation.find_lag_episodes(deliveries, lake_rows, threshold)
