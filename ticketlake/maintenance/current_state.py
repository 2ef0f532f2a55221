"""Maintain a table with the current state of every ticket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.model import TICKET_FIELDS, TICKET_SCHEMA
from ticketlake.operators.messages import outbox_to_tickets
from ticketlake.operators.selection import last_by
from ticketlake.sources.stored import KeyedTable

_SCHEMA = f"feed_id bigint, {TICKET_SCHEMA}, version_at timestamp_ntz, action string"
_KEYS = ["ticket_id", "feed_id"]
_VERSION_COLUMNS = [
    *(name for name in TICKET_FIELDS if name not in _KEYS),
    "version_at",
]


class CurrentTickets:
    """One row per feed and ticket id, with the latest merge ``action`` for that ticket."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _SCHEMA, _KEYS)

    def start_from(self, lake: DataFrame) -> None:
        """Bootstrap the table with each ticket's latest lake row. No-op if already populated."""
        latest = _get_latest_versions(lake, "last_processed_at", "row_id")
        self._table.upsert(latest.withColumn("action", F.lit("kept")), batch=0)

    def merge(self, outbox: DataFrame) -> None:
        """Upsert each ticket's latest outbox entry, unless the stored version is at least as new.

        Only tickets with an outbox entry are written, and entries already applied are skipped.
        """
        changes = _get_latest_versions(
            outbox_to_tickets(outbox), "queued_at", "entry_id"
        )
        incoming = changes.select(*_KEYS, F.struct(*_VERSION_COLUMNS).alias("offered"))
        existing = self.read().select(
            *_KEYS, F.struct(*_VERSION_COLUMNS).alias("stored"), "action"
        )
        is_from_outbox = F.col("action").isin("inserted", "updated")
        already_applied = is_from_outbox & F.equal_null("offered", "stored")
        action = (
            F.when(F.col("stored").isNull(), "inserted")
            .when(F.col("offered.version_at") > F.col("stored.version_at"), "updated")
            .otherwise("stale")
        )
        latest = F.when(action == "stale", F.col("stored")).otherwise(F.col("offered"))
        self._table.upsert(
            incoming.join(existing, _KEYS, "left")
            .filter(~already_applied)
            .select(*_KEYS, latest.alias("winner"), action.alias("action"))
            .select(*_KEYS, "winner.*", "action")
        )

    def read(self) -> DataFrame:
        return self._table.read()


def _get_latest_versions(
    df: DataFrame, timestamp_col: str, tiebreaker: str
) -> DataFrame:
    versions = df.filter(F.col("ticket_id").isNotNull()).withColumnRenamed(
        timestamp_col, "version_at"
    )
    return last_by(
        versions.select(*_KEYS, *_VERSION_COLUMNS, tiebreaker),
        _KEYS,
        ["version_at", tiebreaker],
    )
