"""Incremental audit updates from a delivery stream that may contain duplicates.

Processed attempts are stored in a table rather than in streaming state. Delivery IDs are mostly
increasing, so each micro-batch is deduplicated against only the small ID range it spans.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketlake.functions.times import format_iso_timestamp
from ticketlake.model import COUNTERS
from ticketlake.operators.audits import to_documents
from ticketlake.operators.deliveries import outcome_counts
from ticketlake.sources.audits import AuditTable
from ticketlake.sources.stored import MergedLog
from ticketlake.streaming.sinks import write_batches

_ATTEMPT_SCHEMA = (
    "delivery_id bigint, feed_id bigint, sent_at timestamp_ntz, outcome string, "
    "answered_at timestamp_ntz"
)


class LiveAudits:
    """Maintains audit documents, processed delivery attempts and a checkpoint under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._audits = AuditTable(spark, f"{path}/table")
        self._counted = MergedLog(
            spark, f"{path}/counted", _ATTEMPT_SCHEMA, F.col("delivery_id")
        )
        self._checkpoint = f"{path}/checkpoint"

    def start(
        self, deliveries: DataFrame, trigger: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query that upserts audits for the feeds in each micro-batch."""
        attempts = deliveries.select(self._counted.columns)
        documents = self._audits.documents
        return write_batches(
            attempts, documents, self._take, self._checkpoint, trigger, "append"
        )

    def read(self) -> DataFrame:
        """Return each feed's counters, first send time and latest send or response time."""
        return self._audits.read()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        processed = self._counted.read_between(*self._counted.key_range(batch_df))
        self._counted.append(
            batch_df.distinct().join(processed, "delivery_id", "left_anti"), batch_id
        )
        deltas = (
            self._counted.read([batch_id])
            .groupBy("feed_id")
            .agg(
                *outcome_counts(),
                format_iso_timestamp(F.min("sent_at")).alias("start_time"),
                format_iso_timestamp(F.max(F.greatest("sent_at", "answered_at"))).alias(
                    "last_update"
                ),
            )
        )
        # ISO timestamp strings sort chronologically.
        totals = (
            deltas.withColumn("is_new", F.lit(True))
            .unionByName(self.read(), allowMissingColumns=True)
            .groupBy("feed_id")
            .agg(
                *(F.sum(name).alias(name) for name in COUNTERS),
                F.min("start_time").alias("start_time"),
                F.max("last_update").alias("last_update"),
                F.bool_or("is_new").alias("has_changed"),
            )
        )
        self._audits.documents.upsert(
            to_documents(totals.filter("has_changed")), batch_id
        )
