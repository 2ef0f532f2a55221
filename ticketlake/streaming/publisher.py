"""Publish outbox entries to the topic, maintaining a delivery log and audit counters."""

import logging
import math
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketlake.functions.times import utc_now
from ticketlake.limits import MAX_PUBLISH_ROWS
from ticketlake.model import COUNTERS
from ticketlake.operators.audits import add_counters
from ticketlake.operators.deliveries import is_confirmed, outcome_counts
from ticketlake.operators.messages import encode, outbox_to_tickets
from ticketlake.operators.ordering import Ordering, running_count
from ticketlake.operators.skew import lookup_join
from ticketlake.settings import Settings
from ticketlake.sources.audits import AuditTable
from ticketlake.sources.deliveries import open_delivery_log
from ticketlake.sources.scratch import materialize, short_lived_stages
from ticketlake.sources.topics import (
    QUEUE_ORDER,
    Topic,
    open_topic,
    build_receipts_without_position,
)
from ticketlake.streaming.sinks import for_each_batch

_log = logging.getLogger(__name__)


class PublishFailed(RuntimeError):
    """A batch could not be written to the topic. Its entries remain pending."""


class Totals(NamedTuple):
    """Audit counters summed across all feeds."""

    sent_attempts: int
    confirmed: int
    errors: int


class Publisher:
    """Sends each outbox entry until it is confirmed, and counts each attempt once.

    Each numbered batch is written to the topic, then the delivery log, then the audit counters.
    After a crash between steps, the next run completes the remaining ones. An entry that the topic
    would reject fails with ``unknown_topic`` or ``too_large`` without failing its batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        topic: Topic | None = None,
        clock: str | None = None,
        max_request_bytes: int | None = None,
    ):
        """``clock`` is the ISO start time for feeds without an audit; it defaults to now."""
        self._max_request_bytes = max_request_bytes
        self.topic = topic or open_topic(spark, settings)
        self.audits = AuditTable(spark, settings.audit_path)
        self.deliveries = open_delivery_log(spark, settings.deliveries_path)
        self._checkpoint = settings.publisher_checkpoint_path
        self._start_time = (
            clock or datetime.now(timezone.utc).replace(tzinfo=None).isoformat()
        )
        self._run_id = self._next_batch()
        self._totals: Totals | None = None

    def adopt(self, counters_df: DataFrame) -> None:
        """Initialize the audit from a previous publisher's counters, unless it already exists."""
        if not self.audits.documents.batches():
            self.audits.save(counters_df)
            self._totals = None

    def publish(
        self,
        outbox_df: DataFrame,
        batches: int = 1,
        should_stop: Callable[[], bool] = lambda: False,
    ) -> Totals:
        """Send unconfirmed entries, oldest first, and return the totals.

        Batch size is the outbox row count divided by ``batches``, capped at ``MAX_PUBLISH_ROWS``.
        ``should_stop`` is checked before each batch, once all prior sends are resolved and audited.
        A failed write counts its entries as errors and raises ``PublishFailed``, skipping later
        batches.
        """
        self._recover()
        with short_lived_stages():
            for entries_df, proxy_df in self._waiting_batches(outbox_df, batches):
                if should_stop():
                    break
                self._send(entries_df, proxy_df)
        return self.totals()

    def start(self, outbox_df: DataFrame, trigger: str | None = None) -> StreamingQuery:
        """Start publishing a stream of outbox entries, saving the audit after each micro-batch.

        Replaying a micro-batch is idempotent, as the delivery log shows its entries as confirmed.
        """
        return for_each_batch(
            outbox_df,
            lambda batch_df, _: self.publish(batch_df),
            self._checkpoint,
            trigger,
        )

    def totals(self) -> Totals:
        """Return the saved counters summed across all feeds."""
        if self._totals is None:
            totals_df = self.audits.read().select(
                *(F.zeroifnull(F.sum(name)) for name in COUNTERS)
            )
            self._totals = Totals(*totals_df.first())
        return self._totals

    def _next_batch(self) -> int:
        return max(self.deliveries.last_batch(), 0) + 1

    def _recover(self) -> None:
        for batch_id, receipts_df in self.topic.receipts_after(
            self.deliveries.last_batch()
        ).items():
            self._record(_with_error_kind(receipts_df), batch_id)
        self._update_audits()

    def _waiting_batches(
        self, outbox_df: DataFrame, batches: int
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield each batch of pending entries with a proxy: similar rows that are cheap to scan."""
        row_count, *id_range = outbox_df.agg(
            F.count("*"), F.min("entry_id"), F.max("entry_id")
        ).first()
        if not row_count:
            return
        # Entry IDs are mostly increasing, so a range read prunes the older part of the log.
        confirmed_df = self.deliveries.read_between(*id_range).filter(is_confirmed())
        pending_df = outbox_df.dropDuplicates(["entry_id"]).join(
            confirmed_df, "entry_id", "left_anti"
        )
        batch_size = min(
            math.ceil(row_count / batches), MAX_PUBLISH_ROWS.of(outbox_df.sparkSession)
        )
        if row_count <= batch_size:
            yield pending_df, outbox_df
            return
        queue_df = Ordering.fit(outbox_df, [], QUEUE_ORDER).scan_once(
            pending_df, place=running_count()
        )
        queue_df = materialize(
            queue_df.withColumn("turn", F.ceil(F.col("place") / batch_size)), "turn"
        )
        for batch_index in range(math.ceil(queue_df.count() / batch_size)):
            entries_df = queue_df.filter(F.col("turn") == batch_index + 1).select(
                outbox_df.columns
            )
            yield entries_df, entries_df

    def _screened(self, entries_df: DataFrame, proxy_df: DataFrame) -> DataFrame:
        """Add ``error_kind``: the reason the topic would reject an entry, or null if valid."""
        has_topic = F.lit(True)
        if self.topic.feeds is not None:
            known_feeds_df = self.topic.feeds.select(
                "feed_id", has_topic.alias("has_topic")
            )
            entries_df = lookup_join(
                entries_df, known_feeds_df, ["feed_id"], "entry_id", like=proxy_df
            )
            has_topic = F.col("has_topic").isNotNull()
        is_too_large = F.octet_length("request") > F.lit(self._max_request_bytes)
        error_kind = F.when(~has_topic, "unknown_topic").when(is_too_large, "too_large")
        return entries_df.withColumn("error_kind", error_kind)

    def _send(self, entries_df: DataFrame, proxy_df: DataFrame) -> None:
        batch_id = self._next_batch()
        validated_df = self._screened(entries_df, proxy_df)
        rejected_df = build_receipts_without_position(
            validated_df.dropna(subset="error_kind"), "error_kind"
        )
        messages_df = encode(
            outbox_to_tickets(validated_df.filter(F.col("error_kind").isNull()))
        )
        try:
            receipts_df = self.topic.send(
                messages_df, batch_id, encode(outbox_to_tickets(proxy_df))
            )
        except (Py4JJavaError, PySparkException, OSError) as error:
            failed_df = _with_error_kind(
                build_receipts_without_position(messages_df),
                _get_root_cause_name(error),
            )
            self._record(failed_df.unionByName(rejected_df), batch_id)
            self._update_audits()
            raise PublishFailed(
                f"batch {batch_id} did not reach the topic: {error}"
            ) from error
        self._record(_with_error_kind(receipts_df).unionByName(rejected_df), batch_id)
        self._update_audits()

    def _record(self, receipts_df: DataFrame, batch_id: int) -> None:
        last_id = self._last_delivery_id()
        columns = {
            "delivery_id": last_id + 1 + F.monotonically_increasing_id(),
            "run_id": F.lit(self._run_id).cast("bigint"),
            "sent_at": F.col("msg_time"),
            "outcome": F.nvl2("error_kind", F.lit("error"), F.lit("confirmed")),
            "answered_at": utc_now(),
        }
        self.deliveries.append(
            receipts_df.withColumns(columns), batch_id, note=str(last_id)
        )

    def _last_delivery_id(self) -> int:
        """Return the highest delivery ID in the log.

        A batch may be empty, so each batch stores the previous maximum ID in its note.
        """
        previous_max_id = self.deliveries.note()
        if previous_max_id is None:
            return 0
        return self.deliveries.read_last().agg(F.max("delivery_id")).first()[0] or int(
            previous_max_id
        )

    def _update_audits(self) -> None:
        unaudited_batch_ids = self.deliveries.batches_after(self.audits.counted_batch())
        if unaudited_batch_ids:
            counts_df = (
                self.deliveries.read(unaudited_batch_ids)
                .groupBy("feed_id")
                .agg(*outcome_counts())
            )
            counters_df = add_counters(
                self.audits.read(), counts_df, F.lit(self._start_time)
            )
            self.audits.save(counters_df, unaudited_batch_ids[-1])
            self._totals = None
            _log.info(
                "batch %d: %d sent, %d confirmed, %d errors",
                unaudited_batch_ids[-1],
                *self.totals(),
            )


def _with_error_kind(
    receipts_df: DataFrame, error_kind: str | None = None
) -> DataFrame:
    return receipts_df.withColumn("error_kind", F.lit(error_kind).cast("string"))


def _get_root_cause_name(error: BaseException) -> str:
    """Return the root cause's class name, following the cause chain from Python into the JVM."""
    while error.__cause__:
        error = error.__cause__
    java_error = getattr(error, "java_exception", None) or getattr(
        error, "_origin", None
    )
    if java_error is None:
        return type(error).__name__
    while java_error.getCause() is not None:
        java_error = java_error.getCause()
    return java_error.getClass().getSimpleName()
