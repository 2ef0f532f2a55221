"""End-to-end pipeline: publish the outbox, ingest into the lake and reconcile."""

from pyspark.sql import DataFrame

from ticketlake.functions.tickets import team_counts
from ticketlake.settings import Settings
from ticketlake.sources.lake import count_lake
from ticketlake.sources.topics import Topic
from ticketlake.streaming.ingest import start_ingest
from ticketlake.streaming.monitor import build_lake_report
from ticketlake.streaming.publisher import Publisher


def run_pipeline(
    settings: Settings,
    outbox: DataFrame,
    feeds: DataFrame | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Publish the outbox, ingest all available messages, and reconcile the two outputs.

    Return each feed's counts, reconciliation status and stored row counts by team.
    """
    spark = outbox.sparkSession
    publisher = Publisher(spark, settings, topic)
    publisher.publish(outbox)
    messages = publisher.topic.read_stream()
    start_ingest(
        messages, settings.lake_path, settings.checkpoint_path
    ).awaitTermination()

    lake_state, counts = count_lake(spark, settings.lake_path, *team_counts())
    return (
        build_lake_report(feeds, settings.audit_path, lake_state, counts)
        .select("feed_id", "confirmed", "stored", "lag", "status")
        .join(counts.drop("stored"), "feed_id", "left")
        .fillna(0)
    )
