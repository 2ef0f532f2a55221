"""Enforce a retention period for personal data (PII) while preserving row counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.times import DAY, add_micros
from ticketlake.maintenance.rewriting import check_row_counts, replace_if_changed
from ticketlake.model import TICKET_SCHEMA
from ticketlake.operators.skew import lookup_join, salted_join
from ticketlake.sources.scratch import materialize
from ticketlake.sources.stored import SnapshotTable

RETENTION_DAYS = 21

_PII_COLUMNS = ("client_id", "request")
_SCHEMA = (
    f"row_id bigint, feed_id bigint, {TICKET_SCHEMA}, last_processed_at timestamp_ntz, "
    "anonymised boolean"
)


class RetentionViolationError(RuntimeError):
    """Raised when snapshots from earlier runs contain PII past its retention period."""


class AnonymisedLake:
    """An anonymised lake copy at ``path``, with anonymised row counts per feed in ``record``."""

    def __init__(self, spark: SparkSession, path: str):
        self._copy = SnapshotTable(spark, f"{path}/lake", _SCHEMA)
        self.record = SnapshotTable(
            spark, f"{path}/record", "feed_id bigint, anonymised bigint"
        )

    def rewrite(
        self, lake: DataFrame, outbox: DataFrame, days: int = RETENTION_DAYS
    ) -> None:
        """Commit a new snapshot if the data changed, after validating row counts per feed.

        Redacted values are never written. Older snapshots may contain PII that has since expired,
        and this job does not delete them. Instead, each run raises ``RetentionViolationError``
        after committing, listing their directories, until they are removed.
        """
        anonymised = anonymise(
            lake, materialize(find_inactive_clients(lake, outbox, days))
        )
        replace_if_changed(
            self._copy, anonymised, lambda written: check_row_counts(written, lake)
        )
        counts = (
            self.read()
            .groupBy("feed_id")
            .agg(F.count_if("anonymised").alias("anonymised"))
        )
        replace_if_changed(self.record, counts)
        if stale := [
            batch for batch in self._copy.batches()[:-1] if self._reveals_more(batch)
        ]:
            raise RetentionViolationError(
                f"delete the superseded batches {stale} of {self._copy.path}"
            )

    def read(self) -> DataFrame:
        return self._copy.read()

    def _reveals_more(self, batch: int) -> bool:
        previous_pii_rows = self._copy.read(batch).filter(~F.col("anonymised"))
        current_pii_rows = self.read().filter(~F.col("anonymised"))
        return not previous_pii_rows.join(
            current_pii_rows, "row_id", "left_anti"
        ).isEmpty()


def find_inactive_clients(lake: DataFrame, outbox: DataFrame, days: int) -> DataFrame:
    """Return clients with no outbox entries and no rows within ``days`` of the latest lake row."""
    cutoff = add_micros(lake.select(F.max("last_processed_at")).scalar(), -days * DAY)
    return (
        lake.dropna(subset="client_id")
        .groupBy("client_id")
        .agg(F.max("last_processed_at").alias("last_seen"))
        .filter(F.col("last_seen") < cutoff)
        .join(outbox.select("client_id").distinct(), "client_id", "left_anti")
        .select("client_id")
    )


def anonymise(lake: DataFrame, clients: DataFrame) -> DataFrame:
    """Null out PII for ``clients``, including duplicates of their tickets with a null client id."""
    has_client = F.col("client_id").isNotNull()
    client_flags = clients.withColumn("anonymised", F.lit(True))
    with_client = lookup_join(
        lake.filter(has_client), client_flags, ["client_id"], spread_by="row_id"
    )
    tickets = with_client.filter(F.col("anonymised") & (F.col("ticket_id") != ""))
    tickets = tickets.select("ticket_id", "anonymised").distinct()
    without_client = salted_join(
        lake.filter(~has_client), tickets, ["ticket_id"], spread_by="row_id"
    )
    flagged = with_client.unionByName(without_client).fillna(False, "anonymised")
    return flagged.withColumns(
        {c: F.when(~F.col("anonymised"), F.col(c)) for c in _PII_COLUMNS}
    )
