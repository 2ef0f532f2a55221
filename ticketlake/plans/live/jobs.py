"""Jobs that update a live table with all available stream data and return its contents."""

from pyspark.sql import DataFrame, SparkSession

from ticketlake.plans.defaults import resolve_data_dir
from ticketlake.sources.instalments import stream_in_two_phases
from ticketlake.sources.tables import read_table, stream_table
from ticketlake.streaming import live
from ticketlake.streaming.counters import LiveAudits
from ticketlake.streaming.matching import DeliveryMatcher


def stream_team_hourly(
    spark: SparkSession, tables: str, data_dir: str | None = None
) -> DataFrame:
    """Maintain hourly ticket counts per team, updating them as late tickets arrive.

    Tickets are bucketed by creation time, falling back to send time if there is no valid date.
    """
    counts = live.TeamHourly(spark, f"{resolve_data_dir(spark, data_dir)}/team_hourly")
    counts.start(stream_table(spark, tables, "topic_messages")).awaitTermination()
    return counts.read()


def stream_critical_alerts(
    spark: SparkSession, tables: str, data_dir: str | None = None
) -> DataFrame:
    """Alert on spikes in a team's critical tickets over 30-minute sliding windows.

    The slide interval is ten minutes. A window raises an alert if it has at least three critical
    tickets and they make up at least a third of its messages.
    """
    alerts = live.CriticalAlerts(
        spark, f"{resolve_data_dir(spark, data_dir)}/critical_alerts"
    )
    alerts.start(stream_table(spark, tables, "topic_messages")).awaitTermination()
    return alerts.read()


def stream_client_sessions(
    spark: SparkSession, tables: str, data_dir: str | None = None
) -> DataFrame:
    """Group each client's messages into sessions.

    A gap of more than 30 minutes ends a session. A late message can merge two sessions.
    """
    sessions = live.ClientSessions(
        spark, f"{resolve_data_dir(spark, data_dir)}/client_sessions"
    )
    sessions.start(stream_table(spark, tables, "topic_messages")).awaitTermination()
    return sessions.read()


def stream_client_latest(
    spark: SparkSession, tables: str, data_dir: str | None = None
) -> DataFrame:
    """Maintain a lookup table of each client's latest ticket.

    Tickets are ordered by send time, so a late-arriving older message never overwrites a newer one.
    """
    latest_tickets = live.ClientLatest(
        spark, f"{resolve_data_dir(spark, data_dir)}/client_latest"
    )
    latest_tickets.start(
        stream_table(spark, tables, "topic_messages")
    ).awaitTermination()
    return latest_tickets.read()


def stream_feed_silences(
    spark: SparkSession, tables: str, data_dir: str | None = None
) -> DataFrame:
    """Detect gaps in feed activity, including ongoing gaps and feeds that never sent a message.

    Only gaps longer than twelve hours are reported. ``resumed_at`` is null for an ongoing gap.
    """
    activity = live.FeedActivity(
        spark, f"{resolve_data_dir(spark, data_dir)}/feed_activity"
    )
    activity.start(stream_table(spark, tables, "topic_messages")).awaitTermination()
    return activity.silences(read_table(spark, tables, "feeds"))


def stream_delivery_match(
    spark: SparkSession, tables: str, data_dir: str | None = None
) -> DataFrame:
    """Report when each confirmed ticket was stored, flagging those not stored within an hour.

    Confirmations and stored rows are both streams, and either may arrive first.
    """
    matcher = DeliveryMatcher(
        spark, f"{resolve_data_dir(spark, data_dir)}/delivery_matches"
    )
    streams = (
        stream_table(spark, tables, name) for name in ("deliveries", "lake_rows")
    )
    matcher.start(*streams).awaitTermination()
    return matcher.read()


def stream_audit_counters(
    spark: SparkSession, tables: str, data_dir: str | None = None
) -> DataFrame:
    """Update the audits by replaying the delivery log, with a restart halfway through.

    Each delivery is counted once, even if it is replayed after the restart. Returns the saved
    audit documents.
    """
    path = f"{resolve_data_dir(spark, data_dir)}/live_audits"
    audits = LiveAudits(spark, path)
    for deliveries in stream_in_two_phases(
        spark, tables, "deliveries", "sent_at", f"{path}/halfway"
    ):
        audits.start(deliveries).awaitTermination()
    return audits.read()
