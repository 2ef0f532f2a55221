"""Jobs that decode the topic or stream it into a lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.maintenance.repair import RecoveredTickets
from ticketlake.model import POSITION, TICKET_FIELDS
from ticketlake.operators.messages import decode
from ticketlake.plans.defaults import resolve_data_dir, build_deployment_settings
from ticketlake.settings import Settings
from ticketlake.sources.instalments import stream_in_two_phases
from ticketlake.sources.lake import read_lake
from ticketlake.sources.tables import read_table, stream_table
from ticketlake.streaming import ingest
from ticketlake.streaming.control import await_batch, stop_cleanly
from ticketlake.streaming.sinks import DEFAULT_TRIGGER_INTERVAL

_ROUTED_COLUMNS = (*POSITION, "ticket_id", "client_id", "support_team")


def message_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Decode every retained message into a typed ticket with its topic position.

    No messages are dropped: if the payload isn't a JSON object, all six ticket fields are null.
    """
    return decode(read_table(spark, tables, "topic_messages")).select(
        *POSITION, *TICKET_FIELDS
    )


def ingest_tickets(
    spark: SparkSession, tables: str, data_dir: str | None = None
) -> DataFrame:
    """Stream the topic into a lake, adding each ticket's support team and processing time.

    Returns the committed lake, with one row per message, including duplicate and undecodable
    messages. The job stops at the end of the topic; use ``start_ingest`` or ``ticketlake ingest``
    for a custom trigger, topic, lake or checkpoint.
    """
    settings = build_deployment_settings(spark, data_dir)
    messages = stream_table(spark, tables, "topic_messages")
    ingest.start_ingest(
        messages, settings.lake_path, settings.checkpoint_path
    ).awaitTermination()
    lake = read_lake(spark, settings.lake_path)
    return lake.select("feed_id", *TICKET_FIELDS, "support_team", "last_processed_at")


def ingest_stop_and_resume(
    spark: SparkSession, tables: str, data_dir: str | None = None
) -> DataFrame:
    """Simulate an ingest restart to demonstrate exactly-once delivery to the lake.

    The query is stopped after the older half of the topic, then resumed with the full topic.
    A final run finds no new messages.
    """
    settings = Settings(f"{resolve_data_dir(spark, data_dir)}/restarted")
    lake_path = settings.lake_path
    checkpoint_path = settings.checkpoint_path
    partial_stream, full_stream = stream_in_two_phases(
        spark, tables, "topic_messages", "msg_time", f"{settings.data_dir}/halfway"
    )

    query = ingest.start_ingest(
        partial_stream, lake_path, checkpoint_path, DEFAULT_TRIGGER_INTERVAL
    )
    await_batch(query)
    stop_cleanly(query)

    ingest.start_ingest(full_stream, lake_path, checkpoint_path).awaitTermination()
    ingest.start_ingest(full_stream, lake_path, checkpoint_path).awaitTermination()
    return read_lake(spark, lake_path).select(*_ROUTED_COLUMNS, "last_processed_at")


def ingest_catch_up(
    spark: SparkSession, tables: str, data_dir: str | None = None
) -> DataFrame:
    """Resume ingestion from the committed offsets of the existing lakes.

    Returns the added rows. Gaps below a committed offset aren't filled; use ``lake_backfill`` for
    those. The end offsets are saved, so a second run adds no rows.
    """
    settings = build_deployment_settings(spark, data_dir)
    ingest.catch_up(
        stream_table(spark, tables, "topic_messages"),
        read_table(spark, tables, "lake_files"),
        settings.lake_path,
        settings.checkpoint_path,
        f"{settings.data_dir}/positions",
        like=read_table(spark, tables, "topic_messages"),
    )
    return read_lake(spark, settings.lake_path).select(*_ROUTED_COLUMNS)


def ingest_with_quarantine(
    spark: SparkSession, tables: str, data_dir: str | None = None
) -> DataFrame:
    """Ingest valid tickets and quarantine invalid messages with a reason and their raw bytes.

    Returns every message with its ``destination``. The ``reason`` is the first of ``empty``,
    ``undecodable``, ``no_ticket_id``, ``no_client_id`` and ``bad_creation_date`` that applies.
    """
    screened_messages = _run_screening_ingest(
        spark, tables, resolve_data_dir(spark, data_dir)
    )
    raw_bytes = F.octet_length("msg_value").alias("raw_bytes")
    return screened_messages.select(
        *POSITION, "destination", "reason", "ticket_id", raw_bytes
    )


def quarantine_repair(
    spark: SparkSession, tables: str, data_dir: str | None = None
) -> DataFrame:
    """Update the quarantine and recover the tickets that can be repaired.

    Each recovered ticket includes its rejection ``reason`` and the ``repairs`` applied.
    """
    base_dir = resolve_data_dir(spark, data_dir)
    recovered_tickets = RecoveredTickets(spark, f"{base_dir}/recovered")
    recovered_tickets.take_from(
        _run_screening_ingest(spark, tables, base_dir).filter(
            F.col("destination") == "quarantine"
        )
    )
    return recovered_tickets.read().drop("last_processed_at")


def stream_drop_redelivered(
    spark: SparkSession, tables: str, data_dir: str | None = None
) -> DataFrame:
    """Ingest the topic, dropping duplicates caused by publisher retries.

    Messages are deduplicated on the feed and all six ticket fields, however far apart they arrive.
    Distinct versions of a ticket and messages without a ticket id are all kept.
    """
    lake_path = f"{resolve_data_dir(spark, data_dir)}/first_copies"
    messages = stream_table(spark, tables, "topic_messages")
    ingest.start_deduplicating_ingest(
        messages, lake_path, f"{lake_path}_checkpoint"
    ).awaitTermination()
    return read_lake(spark, lake_path).select("feed_id", *TICKET_FIELDS, "support_team")


def stream_team_fanout(
    spark: SparkSession, tables: str, data_dir: str | None = None
) -> DataFrame:
    """Fan out tickets to their team queues, also sending critical tickets to the urgent queue.

    The queues are directories that share one commit log, so a restart creates no duplicates.
    """
    path = f"{resolve_data_dir(spark, data_dir)}/queues"
    messages = stream_table(spark, tables, "topic_messages")
    ingest.start_fanout(messages, path, f"{path}_checkpoint").awaitTermination()
    return ingest.read_queues(spark, path).select(
        "queue", *POSITION, "ticket_id", "priority"
    )


def _run_screening_ingest(spark: SparkSession, tables: str, base_dir: str) -> DataFrame:
    """Run the screening ingest to the end of the topic and return valid and quarantined rows."""
    path = f"{base_dir}/screened"
    messages = stream_table(spark, tables, "topic_messages")
    ingest.start_screening_ingest(
        messages, path, f"{path}_checkpoint"
    ).awaitTermination()
    return ingest.read_screened(spark, path)
