"""Readers and writers for audit documents."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.times import format_iso_timestamp, utc_now
from ticketlake.model import AUDIT_DOCUMENT_SCHEMA, SINGLE_FEED_ID
from ticketlake.operators.audits import from_documents, parse_bodies, to_documents
from ticketlake.sources.files import Location
from ticketlake.sources.stored import KeyedTable, SnapshotTable


class CorruptAuditError(RuntimeError):
    """Raised when an audit table has an unreadable file or record, which could affect any feed."""


class AuditTable:
    """A table with one nested JSON document per feed, replaced atomically on save."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"feed_id bigint, {AUDIT_DOCUMENT_SCHEMA}"
        self.documents = KeyedTable(spark, path, schema, ["feed_id"], "json")

    def save(self, counters: DataFrame, counted_batch: int | None = None) -> None:
        """Upsert the audits of the feeds in ``counters``, setting ``last_update`` to now.

        ``counted_batch`` is saved in the same commit; if omitted, the previous value is kept.
        """
        timestamped = counters.withColumn(
            "last_update", format_iso_timestamp(utc_now())
        )
        self.documents.upsert(
            to_documents(timestamped), note=str(counted_batch or self.counted_batch())
        )

    def counted_batch(self) -> int:
        """Return the last delivery log batch included in the audits, or 0 if there is none."""
        return int(self.documents.note() or 0)

    def read(self) -> DataFrame:
        """Return each feed's counters, ``start_time`` and ``last_update``."""
        return from_documents(self.documents.read())


def read_audits(spark: SparkSession, path: str) -> DataFrame:
    """Read an ``AuditTable`` or a single feed's audit file, which may be multiline or corrupt.

    The result has the output schema of ``parse_bodies``. A missing path returns an empty DataFrame,
    and a corrupt table raises ``CorruptAuditError``.
    """
    if not Location(spark, path).is_file():
        return _read_validated(AuditTable(spark, path)).withColumn(
            "is_object", F.lit(True)
        )
    # An empty or unreadable file yields no text; the global aggregate still returns one row.
    reader = spark.read.options(ignoreCorruptFiles=True, ignoreMissingFiles=True)
    body = reader.text(path, wholetext=True).agg(F.max("value").alias("body"))
    return parse_bodies(
        body.withColumn("feed_id", F.lit(SINGLE_FEED_ID).cast("bigint"))
    )


def _read_validated(table: AuditTable) -> DataFrame:
    """Read the table, raising on unreadable files or malformed records (null ``feed_id``)."""
    corrupt_error = CorruptAuditError(
        f"the audits at {table.documents.path} can't be read"
    )
    audits = table.read()
    try:
        malformed_count = audits.agg(F.count_if(F.col("feed_id").isNull())).first()[0]
    except (Py4JJavaError, PySparkException) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        raise corrupt_error from error
    if malformed_count:
        raise corrupt_error
    return audits


def write_snapshots(snapshots: DataFrame, path: str) -> DataFrame:
    """Overwrite the audit history at ``path`` with one document per snapshot, and read it back."""
    schema = f"delivery_id bigint, reason string, feed_id bigint, run_id bigint, {AUDIT_DOCUMENT_SCHEMA}"
    history = SnapshotTable(snapshots.sparkSession, path, schema, "json")
    history.replace(to_documents(snapshots))
    return from_documents(history.read())
