"""Topics: replayable logs of keyed messages, backed by Kafka or a directory."""

from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ticketlake.functions.times import as_utc, utc_now
from ticketlake.model import MESSAGE_SCHEMA, PARTITION, POSITION, SINGLE_FEED_ID
from ticketlake.operators.ordering import Ordering, running_sum
from ticketlake.operators.skew import lookup_join
from ticketlake.settings import Settings
from ticketlake.sources.stored import AppendTable, KeyedTable

QUEUE_ORDER = ("queued_at", "entry_id")
_RECEIPT_COLUMNS = ("entry_id", "ticket_id", *POSITION, "msg_time")
_PARTITION_SIZES_SCHEMA = "feed_id bigint, partition_no int, count bigint"

# Kafka producer settings: wait for all replicas, keep retrying, send in compressed batches.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "1000000",
    "kafka.linger.ms": "10",
    "kafka.compression.type": "gzip",
    "kafka.enable.idempotence": "true",
}
# Kafka consumer settings: start at the earliest offset, reconnect with a 1-10 second backoff.
CONSUMER_OPTIONS = {
    "startingOffsets": "earliest",
    "kafka.reconnect.backoff.ms": "1000",
    "kafka.reconnect.backoff.max.ms": "10000",
}


class Topic(Protocol):
    """The topic interface used by the publisher and the ingestion job."""

    # The feeds mapped to a topic, or None if any feed may publish.
    feeds: DataFrame | None

    def send(self, messages: DataFrame, batch_id: int, like: DataFrame) -> DataFrame:
        """Write encoded outbox entries, and return a receipt for each with its position.

        ``like`` is a cheap-to-scan proxy for ``messages``, used to detect hot keys.
        """

    def receipts_after(self, after_batch_id: int) -> dict[int, DataFrame]:
        """Return receipts by batch ID for known committed batches after ``after_batch_id``."""

    def read(self) -> DataFrame:
        """Read the messages currently in the topic."""

    def read_stream(self, limit: int | None = None) -> DataFrame:
        """Stream messages from the earliest offset; ``limit`` caps the micro-batch size."""


def open_topic(
    spark: SparkSession, settings: Settings, feeds: DataFrame | None = None
) -> Topic:
    """Return a Kafka topic if brokers are configured, otherwise a file-backed topic."""
    if settings.brokers:
        return KafkaTopic(spark, settings.brokers, settings.topic, feeds)
    return FolderTopic(spark, settings.topic_path, settings.partitions, feeds)


def build_receipts_without_position(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Build receipts with the current time as the send time and a null partition and offset."""
    null_position = {
        "partition_no": F.lit(None).cast("int"),
        "msg_offset": F.lit(None).cast("bigint"),
    }
    return messages.withColumns({**null_position, "msg_time": utc_now()}).select(
        *_RECEIPT_COLUMNS, *extra_cols
    )


class FolderTopic:
    """The topics of all feeds in one Parquet directory. Batch writes are atomic and idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitions: int = Settings.partitions,
        feeds: DataFrame | None = None,
    ):
        self.feeds = feeds
        self._log = AppendTable(
            spark, path, f"{MESSAGE_SCHEMA}, entry_id bigint, ticket_id string"
        )
        self._sizes = KeyedTable(
            spark, f"{path}/_sizes", _PARTITION_SIZES_SCHEMA, PARTITION
        )
        self._partitions = partitions

    def send(self, messages: DataFrame, batch_id: int, like: DataFrame) -> DataFrame:
        """Append messages in queue order, hash-partitioned by key (or entry ID for null keys)."""
        # Each partition's existing count has a null queue time, so it sorts first and seeds the sum.
        partition_counts = self._count_held()
        partitioned = self._place(messages).withColumn("count", F.lit(1))
        with_end_offsets = Ordering.fit(self._place(like), PARTITION, QUEUE_ORDER).scan(
            partitioned.unionByName(partition_counts, allowMissingColumns=True),
            end=running_sum("count"),
        )
        records = with_end_offsets.filter(F.col("entry_id").isNotNull()).withColumns(
            {"msg_offset": F.col("end") - 1, "msg_time": utc_now()}
        )
        self._log.append(records, batch_id)
        return self._receipts(batch_id)

    def receipts_after(self, after_batch_id: int) -> dict[int, DataFrame]:
        return {
            batch_id: self._receipts(batch_id)
            for batch_id in self._log.batches_after(after_batch_id)
        }

    def read(self) -> DataFrame:
        return self._log.read().drop("entry_id", "ticket_id")

    def read_stream(self, limit: int | None = None) -> DataFrame:
        """Stream the directory, reading at most ``limit`` files per micro-batch."""
        return self._log.read_stream(maxFilesPerTrigger=limit).drop(
            "entry_id", "ticket_id"
        )

    def _count_held(self) -> DataFrame:
        """Update and return each partition's message ``count``, scanning only new batches."""
        new_batch_ids = self._log.batches_after(self._sizes.last_batch())
        if new_batch_ids:
            deltas = (
                self._log.read(new_batch_ids)
                .groupBy(*PARTITION)
                .agg(F.count("*").alias("added"))
            )
            joined = deltas.join(self._sizes.read(), list(PARTITION), "left")
            updated_count = F.zeroifnull("count") + F.col("added")
            self._sizes.upsert(
                joined.withColumn("count", updated_count), new_batch_ids[-1]
            )
        return self._sizes.read()

    def _place(self, messages: DataFrame) -> DataFrame:
        key_hash = F.nvl2("msg_key", F.hash("msg_key"), F.hash("entry_id"))
        return messages.withColumn(
            "partition_no", F.pmod(key_hash, F.lit(self._partitions))
        )

    def _receipts(self, batch_id: int) -> DataFrame:
        return self._log.read([batch_id]).select(*_RECEIPT_COLUMNS)


class KafkaTopic:
    """A Kafka-backed topic. The session requires the ``spark-sql-kafka-0-10`` package.

    ``name`` is the topic of the single feed. If ``feeds`` maps each feed to a ``topic``, ``name``
    is instead a subscription pattern matching those topics. Feeds can't share a topic, since each
    relies on its own offsets. The Kafka sink reports no partitions or offsets and may resend a
    batch after a crash (at-least-once delivery).
    """

    def __init__(
        self,
        spark: SparkSession,
        brokers: str,
        name: str,
        feeds: DataFrame | None = None,
    ):
        self._spark = spark
        self._connection = {"kafka.bootstrap.servers": brokers}
        self._topics = {"subscribe" if feeds is None else "subscribePattern": name}
        if feeds is None:
            single_feed = spark.range(
                SINGLE_FEED_ID, SINGLE_FEED_ID + 1, numPartitions=1
            )
            feeds = single_feed.toDF("feed_id").withColumn("topic", F.lit(name))
        elif (
            duplicate := feeds.groupBy("topic")
            .count()
            .filter(F.col("count") > 1)
            .first()
        ):
            raise ValueError(f"the topic {duplicate.topic} is given to several feeds")
        self.feeds = feeds.select("feed_id", "topic")

    def send(self, messages: DataFrame, batch_id: int, like: DataFrame) -> DataFrame:
        """Send each key's messages from a single task, in queue order."""
        with_topic = lookup_join(
            messages, self.feeds, ["feed_id"], "entry_id", like=like
        )
        null_key_salt = F.when(F.col("msg_key").isNull(), F.col("entry_id"))
        records = (
            with_topic.repartition("feed_id", "msg_key", null_key_salt)
            .sortWithinPartitions(*QUEUE_ORDER)
            .select(
                "topic",
                F.col("msg_key").alias("key"),
                F.col("msg_value").alias("value"),
            )
        )
        self._write(records, {**self._connection, **PRODUCER_OPTIONS})
        return build_receipts_without_position(messages)

    def receipts_after(self, after_batch_id: int) -> dict[int, DataFrame]:
        return {}

    def read(self) -> DataFrame:
        return self._as_messages(self._load(self._spark.read, self._subscription()))

    def read_stream(self, limit: int | None = None) -> DataFrame:
        """Subscribe to the topic, reading at most ``limit`` messages per micro-batch."""
        rate_limit = {"maxOffsetsPerTrigger": str(limit)} if limit else {}
        return self._as_messages(
            self._load(self._spark.readStream, self._subscription() | rate_limit)
        )

    def _write(self, records: DataFrame, options: dict[str, str]) -> None:
        records.write.save(format="kafka", mode="append", **options)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, options: dict[str, str]
    ) -> DataFrame:
        return reader.load(format="kafka", **options)

    def _subscription(self) -> dict[str, str]:
        return {**self._connection, **CONSUMER_OPTIONS, **self._topics}

    def _as_messages(self, records: DataFrame) -> DataFrame:
        return lookup_join(records, self.feeds, ["topic"], "offset").select(
            "feed_id",
            F.col("partition").alias("partition_no"),
            F.col("offset").alias("msg_offset"),
            as_utc(F.col("timestamp")).alias("msg_time"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
        )
