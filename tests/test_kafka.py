"""Tests for Kafka connector options and record mapping, using a file-backed fake connector."""

import pytest
from pyspark.sql import functions as F

from tests.support import at, entry, make_input_df, collect_sorted_rows
from ticketlake.operators.messages import decode
from ticketlake.settings import Settings
from ticketlake.sources.topics import FolderTopic, KafkaTopic, open_topic
from ticketlake.streaming.chain import run_pipeline
from ticketlake.streaming.publisher import Publisher

# Dummy broker address; the tests never connect to it.
BROKERS = "broker.invalid:9092"

_RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


class RecordingTopic(KafkaTopic):
    """Fake Kafka topic that stores records as Parquet and captures the connector options."""

    def __init__(self, spark, records_dir, name, feeds=None):
        super().__init__(spark, BROKERS, name, feeds)
        self.folder = str(records_dir)
        self.options = {}

    def _write(self, records_df, options):
        self.options["write"] = options
        metadata_cols = {
            "partition": F.spark_partition_id(),
            "offset": F.monotonically_increasing_id(),
            "timestamp": F.current_timestamp(),
        }
        records_df.withColumns(metadata_cols).write.parquet(self.folder, mode="append")

    def _load(self, reader, options):
        self.options["read"] = options
        return reader.schema(_RECORD_SCHEMA).parquet(self.folder)


@pytest.fixture
def feeds(spark):
    return make_input_df(
        spark, "feeds", [{"feed_id": n, "topic": f"tickets.{n}"} for n in (1, 2)]
    )


def test_open_topic_uses_kafka_only_when_brokers_are_configured(spark, deployment):
    assert isinstance(open_topic(spark, deployment), FolderTopic)
    assert isinstance(open_topic(spark, Settings(brokers=BROKERS)), KafkaTopic)


def test_pipeline_routes_each_feed_through_its_own_topic(
    spark, deployment, feeds, tmp_path
):
    topic = RecordingTopic(spark, tmp_path / "records", r"tickets\..*", feeds)
    entries = [
        entry(n, feed_id=1 + n % 2, queued_at=at(seconds=-n), type=str(n))
        for n in range(5)
    ]
    report_df = run_pipeline(
        deployment, make_input_df(spark, "outbox_tickets", entries), feeds, topic
    )

    assert collect_sorted_rows(report_df, "feed_id", "stored", "status") == [
        (1, 3, "SYNCED"),
        (2, 2, "SYNCED"),
    ]
    topic_key_pairs = set(
        collect_sorted_rows(spark.read.parquet(topic.folder), "topic", "key")
    )
    assert topic_key_pairs == {("tickets.1", b"1000"), ("tickets.2", b"1000")}
    sorted_rows = collect_sorted_rows(
        decode(topic.read()), "feed_id", "msg_offset", "type"
    )
    assert [ticket_type for *_, ticket_type in sorted_rows] == ["4", "2", "0", "3", "1"]
    assert topic.options["read"]["subscribePattern"] == r"tickets\..*"
    assert topic.options["write"] == {
        "kafka.bootstrap.servers": BROKERS,
        "kafka.acks": "all",
        "kafka.retries": "1000000",
        "kafka.linger.ms": "10",
        "kafka.compression.type": "gzip",
        "kafka.enable.idempotence": "true",
    }


def test_external_producer_messages_get_feed_id_from_topic(spark, feeds, tmp_path):
    record = (b"1000", b"{}", "tickets.2", 0, 5, at())
    spark.createDataFrame([record], _RECORD_SCHEMA).write.parquet(f"{tmp_path}/records")
    multi_feed_topic = RecordingTopic(spark, tmp_path / "records", "tickets.*", feeds)
    single_feed_topic = RecordingTopic(spark, tmp_path / "records", "tickets.2")
    assert collect_sorted_rows(multi_feed_topic.read(), "feed_id", "msg_offset") == [
        (2, 5)
    ]
    assert collect_sorted_rows(single_feed_topic.read(), "feed_id", "msg_offset") == [
        (1, 5)
    ]

    assert single_feed_topic.read_stream(limit=500).isStreaming
    assert single_feed_topic.options["read"] == {
        "kafka.bootstrap.servers": BROKERS,
        "subscribe": "tickets.2",
        "startingOffsets": "earliest",
        "kafka.reconnect.backoff.ms": "1000",
        "kafka.reconnect.backoff.max.ms": "10000",
        "maxOffsetsPerTrigger": "500",
    }


def test_feeds_cannot_share_a_topic_or_its_offsets(spark, deployment, tmp_path):
    conflicting_feeds_df = make_input_df(
        spark, "feeds", [{"feed_id": n, "topic": "tickets"} for n in (1, 2)]
    )
    with pytest.raises(ValueError, match="several feeds"):
        RecordingTopic(spark, tmp_path / "records", "tickets", conflicting_feeds_df)

    publisher = Publisher(
        spark, deployment, RecordingTopic(spark, tmp_path / "records", "tickets")
    )
    publisher.publish(
        make_input_df(spark, "outbox_tickets", [entry(1), entry(2, feed_id=2)])
    )
    deliveries = collect_sorted_rows(
        publisher.deliveries.read(), "feed_id", "error_kind"
    )
    assert deliveries == [(1, None), (2, "unknown_topic")]
    assert collect_sorted_rows(publisher.topic.read(), "feed_id") == [(1,)]
