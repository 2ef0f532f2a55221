"""Match a stream of delivery confirmations with a stream of stored lake rows.

A stream-stream join would need a watermark to emit unmatched rows, and would pair every
confirmation of a ticket with every duplicate of it. Instead, both streams are appended to one
event log, and each micro-batch recomputes matches for the tickets and time range it affects.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketlake.functions.times import HOUR, epoch_micros, from_epoch_micros
from ticketlake.operators.deliveries import is_confirmed
from ticketlake.operators.ordering import Ordering, previous_row, running_max
from ticketlake.operators.skew import salted_join
from ticketlake.sources.stored import KeyedTable, MergedLog
from ticketlake.streaming.sinks import write_batches

_TICKET_KEY_COLUMNS = ["ticket_id", "feed_id"]

# An event with a null delivery ID is a stored row. ``age`` is the event time in microseconds,
# negated so that later events sort first. ``serial`` distinguishes duplicates within a batch.
_EVENT_SCHEMA = (
    "feed_id bigint, ticket_id string, age bigint, delivery_id bigint, serial bigint"
)
_MATCH_SCHEMA = (
    "delivery_id bigint, feed_id bigint, ticket_id string, sent_at timestamp_ntz, "
    "stored_at timestamp_ntz"
)


class DeliveryMatcher:
    """Tracks when each confirmed ticket was first stored, if within ``deadline_us`` of sending."""

    def __init__(self, spark: SparkSession, path: str, deadline_us: int = HOUR):
        self.table = KeyedTable(spark, f"{path}/table", _MATCH_SCHEMA, ["delivery_id"])
        self.checkpoint = f"{path}/checkpoint"
        self._sightings = MergedLog(
            spark, f"{path}/sightings", _EVENT_SCHEMA, F.col("age")
        )
        self._deadline_us = deadline_us

    def start(
        self, deliveries_df: DataFrame, lake_df: DataFrame, trigger: str | None = None
    ) -> StreamingQuery:
        """Start or resume matching. Either side may arrive first, and lateness is unbounded."""
        sent_df = deliveries_df.filter(is_confirmed()).select(
            *_TICKET_KEY_COLUMNS, _timestamp_to_age("sent_at"), "delivery_id"
        )
        stored_df = lake_df.select(
            *_TICKET_KEY_COLUMNS, _timestamp_to_age("last_processed_at")
        )
        events_df = sent_df.unionByName(stored_df, allowMissingColumns=True).dropna(
            subset="ticket_id"
        )
        return write_batches(
            events_df, self.table, self._take, self.checkpoint, trigger, "append"
        )

    def read(self) -> DataFrame:
        """Return one row per confirmed delivery so far, flagged ``overdue`` while unmatched."""
        return self.table.read().withColumn("overdue", F.col("stored_at").isNull())

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        self._sightings.append(
            batch_df.withColumn("serial", F.monotonically_increasing_id()), batch_id
        )
        new_df = self._sightings.read([batch_id])
        min_age, max_age = new_df.select(
            F.zeroifnull(F.min("age")), F.zeroifnull(F.max("age"))
        ).first()
        is_affected = F.col("age").between(min_age, max_age + self._deadline_us)
        age_range = (min_age - self._deadline_us, max_age + self._deadline_us)

        history_df = self._sightings.read_between(*age_range, before=batch_id)
        related_df = salted_join(
            history_df,
            new_df.select(_TICKET_KEY_COLUMNS).distinct(),
            _TICKET_KEY_COLUMNS,
            "serial",
            "semi",
        )
        events_df = new_df.unionByName(related_df)
        self.table.upsert(self._match(events_df).filter(is_affected), batch_id)

    def _match(self, events_df: DataFrame) -> DataFrame:
        """Find each delivery's next storage time by scanning its ticket's events newest first."""
        is_stored_row = F.col("delivery_id").isNull()
        scanned_df = Ordering.fit(
            events_df, _TICKET_KEY_COLUMNS, ["age", "delivery_id", "serial"]
        ).scan(
            events_df,
            stored_age=running_max(F.when(is_stored_row, F.col("age"))),
            before=previous_row("delivery_id"),
        )
        is_duplicate = F.col("delivery_id").eqNullSafe(F.col("before.delivery_id"))
        is_within_deadline = F.col("age") - F.col("stored_age") <= self._deadline_us
        return scanned_df.filter(~is_stored_row & ~is_duplicate).withColumns(
            {
                "sent_at": _age_to_timestamp("age"),
                "stored_at": F.when(
                    is_within_deadline, _age_to_timestamp("stored_age")
                ),
            }
        )


def _timestamp_to_age(timestamp_col: str) -> Column:
    return (-epoch_micros(F.col(timestamp_col))).alias("age")


def _age_to_timestamp(age_col: str) -> Column:
    return from_epoch_micros(-F.col(age_col))
