"""Jobs that publish the outbox or report on the delivery log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.model import COUNTERS, TICKET_FIELDS
from ticketlake.operators import deliveries
from ticketlake.operators.audits import to_restored_audits, get_latest_audits
from ticketlake.operators.messages import decode
from ticketlake.operators.skew import lookup_join
from ticketlake.plans.defaults import RESTART_CLOCK, build_deployment_settings
from ticketlake.settings import Settings
from ticketlake.sources.tables import read_table, read_tables, stream_table
from ticketlake.sources.topics import open_topic
from ticketlake.streaming.chain import run_pipeline
from ticketlake.streaming.publisher import Publisher


def publish_tickets(
    spark: SparkSession,
    tables: str,
    data_dir: str | None = None,
    topic: str = Settings.topic,
) -> DataFrame:
    """Publish the outbox and return the topic's messages with their decoded fields.

    A ``Publisher`` sends each entry once to a file-based topic, keeping a client's messages in one
    partition in queue order. It logs one delivery per message, saves the audits and logs their
    totals. Write errors propagate to the caller.
    """
    publisher = Publisher(spark, build_deployment_settings(spark, data_dir, topic))
    publisher.publish(read_table(spark, tables, "outbox_tickets"))
    return decode(publisher.topic.read()).select(
        "feed_id",
        "partition_no",
        F.col("msg_key").cast("string"),
        F.col("msg_value").cast("string"),
        *TICKET_FIELDS,
    )


def publish_restart_with_audit(
    spark: SparkSession,
    tables: str,
    data_dir: str | None = None,
    clock: str = RESTART_CLOCK,
) -> DataFrame:
    """Resume publishing from the collected audits, stop halfway through the outbox, and restart.

    Returns the final audits joined with the ``published`` message counts, to show that the restart
    caused no duplicate sends or double counting.
    """
    settings = build_deployment_settings(spark, data_dir)
    outbox, audit_saves = read_tables(spark, tables, "outbox_tickets", "audit_saves")

    initial_publisher = Publisher(spark, settings, clock=clock)
    initial_publisher.adopt(to_restored_audits(get_latest_audits(audit_saves)))
    initial_publisher.publish(
        outbox,
        batches=2,
        should_stop=lambda: bool(initial_publisher.deliveries.batches()),
    )
    restarted_publisher = Publisher(spark, settings, clock=clock)
    restarted_publisher.publish(outbox)
    return _join_audits_with_topic_counts(restarted_publisher)


def publish_with_failures(
    spark: SparkSession,
    tables: str,
    data_dir: str | None = None,
    max_request_bytes: int = 4_096,
    retry_request_bytes: int = 16_384,
) -> DataFrame:
    """Publish the outbox, tolerating failed sends, then retry them with a higher size limit.

    Entries fail individually, with ``unknown_topic`` (the feed isn't listed) or ``too_large``.
    Returns the delivery log joined with each feed's audit and ``published`` message count.
    ``run_no`` is the entry's attempt number.
    """
    settings = build_deployment_settings(spark, data_dir)
    outbox, feeds = read_tables(spark, tables, "outbox_tickets", "feeds")
    for size_limit in (max_request_bytes, retry_request_bytes):
        topic = open_topic(spark, settings, feeds)
        publisher = Publisher(spark, settings, topic, max_request_bytes=size_limit)
        publisher.publish(outbox)

    delivery_log = publisher.deliveries.read()
    run_no = (
        F.row_number()
        .over(Window.partitionBy("entry_id").orderBy("run_id"))
        .alias("run_no")
    )
    attempts = delivery_log.select(
        "entry_id", run_no, "feed_id", "ticket_id", "outcome", "error_kind"
    )
    totals = _join_audits_with_topic_counts(publisher, how="left")
    joined = lookup_join(
        attempts, totals, ["feed_id"], spread_by="entry_id", like=delivery_log
    )
    return joined.select(*attempts.columns, *COUNTERS, "published")


def publish_continuously(
    spark: SparkSession,
    tables: str,
    data_dir: str | None = None,
    topic: str = Settings.topic,
) -> DataFrame:
    """Stream the outbox, publishing only the files added since the last run.

    Returns each feed's audit joined with its ``published`` message count.
    """
    publisher = Publisher(spark, build_deployment_settings(spark, data_dir, topic))
    publisher.start(stream_table(spark, tables, "outbox_tickets")).awaitTermination()
    return _join_audits_with_topic_counts(publisher)


def publish_ingest_reconcile(
    spark: SparkSession,
    tables: str,
    data_dir: str | None = None,
    topic: str = Settings.topic,
) -> DataFrame:
    """Run the pipeline from outbox to lake and return each feed's verdict and team counts.

    The counts are read back from the persisted audit and lake, so ``SYNCED`` shows that the
    pipeline lost no data.
    """
    outbox, feeds = read_tables(spark, tables, "outbox_tickets", "feeds")
    return run_pipeline(
        build_deployment_settings(spark, data_dir, topic), outbox, feeds
    )


def running_progress(spark: SparkSession, tables: str) -> DataFrame:
    """Compute running sent and confirmed totals at every send, per feed and overall.

    Sends are ordered by time, then id. A send counts as confirmed regardless of when its
    acknowledgement arrived.
    """
    return deliveries.compute_running_totals(read_table(spark, tables, "deliveries"))


def run_final_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Build the final report for each publisher run.

    A report has the run's own counts and its feed's cumulative totals. Both are derived from the
    delivery log, so they survive a crash.
    """
    return deliveries.build_run_reports(
        *read_tables(spark, tables, "publisher_runs", "deliveries")
    )


def delivery_health_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize send failures, their causes and acknowledgement latency per feed and day.

    Latencies are exact percentiles over the confirmed sends, in microseconds.
    """
    return deliveries.compute_daily_health(read_table(spark, tables, "deliveries"))


def delivery_outages(
    spark: SparkSession, tables: str, min_errors: int = 3
) -> DataFrame:
    """Detect broker outages from consecutive failed sends, and report when sending recovered.

    An outage has at least ``min_errors`` errors. Pending sends neither end nor extend it.
    """
    return deliveries.find_outages(read_table(spark, tables, "deliveries"), min_errors)


def resend_worklist(spark: SparkSession, tables: str) -> DataFrame:
    """Find the tickets that must be resent to reach the lake.

    They were never confirmed, aren't pending in an open run, and aren't in the lake.
    Each row includes the ticket's latest attempt.
    """
    inputs = read_tables(spark, tables, "deliveries", "publisher_runs", "lake_rows")
    return deliveries.find_tickets_to_resend(*inputs)


def publisher_availability(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each publisher's uptime, downtime and run overlap, in microseconds.

    Overlapping runs overwrite each other's audit. Runs that couldn't reach a broker add no uptime,
    and open runs extend to the latest timestamp in the table.
    """
    return deliveries.compute_availability(read_table(spark, tables, "publisher_runs"))


def _join_audits_with_topic_counts(
    publisher: Publisher, how: str = "inner"
) -> DataFrame:
    """Join each feed's audit with its ``published`` message count from the topic."""
    topic_counts = (
        publisher.topic.read().groupBy("feed_id").agg(F.count("*").alias("published"))
    )
    audits = (
        publisher.audits.read()
        .join(topic_counts, "feed_id", how)
        .fillna(0, "published")
    )
    return audits.select("feed_id", *COUNTERS, "published", "start_time", "last_update")
