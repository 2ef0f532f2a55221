"""Ticket deduplication for lake rows, which may have duplicate or null ticket ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.tickets import created_at
from ticketlake.model import TICKET_FIELDS, TICKET_SCHEMA
from ticketlake.operators.selection import first_by

STORE_ORDER = ("last_processed_at", "row_id")

_DEDUPLICATED_MARKER = "ticketlake.unique"

DEDUPLICATED_SCHEMA = (
    f"row_id bigint, feed_id bigint, {TICKET_SCHEMA}, last_processed_at timestamp_ntz, "
    "copies bigint"
)


def first_tickets(lake: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns`` from the earliest stored row for each non-null ticket id, across feeds.

    Columns are projected before the shuffle to avoid shuffling large text fields. Input flagged
    with ``mark_deduplicated`` skips the shuffle entirely.
    """
    tickets = lake.filter(F.col("ticket_id").isNotNull()).select(
        "ticket_id", *STORE_ORDER, *columns
    )
    is_deduplicated = lake.schema["ticket_id"].metadata.get(_DEDUPLICATED_MARKER)
    return tickets if is_deduplicated else first_by(tickets, ["ticket_id"], STORE_ORDER)


def mark_deduplicated(lake: DataFrame) -> DataFrame:
    """Mark ``ticket_id`` as unique in its column metadata so that reports skip deduplication.

    The caller must guarantee uniqueness, for example by running ``deduplicate`` first.
    """
    return lake.withMetadata("ticket_id", {_DEDUPLICATED_MARKER: True})


def get_dated_tickets(lake: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the ``first_tickets`` rows with a valid creation date, parsed as ``created_at``."""
    return first_tickets(lake, created_at(), *columns).filter(
        F.col("created_at").isNotNull()
    )


def deduplicate(lake: DataFrame) -> DataFrame:
    """Keep each ticket's earliest row and count its ``copies``. All rows with null ids are kept."""
    columns = ("row_id", "feed_id", *TICKET_FIELDS, "last_processed_at")
    df = lake.select(*columns)
    has_id = F.col("ticket_id").isNotNull()
    deduped = first_by(
        df.filter(has_id), ["ticket_id"], STORE_ORDER, F.count("*").alias("copies")
    )
    return (
        df.filter(~has_id)
        .withColumn("copies", F.lit(1).cast("bigint"))
        .unionByName(deduped)
    )


def find_conflicting_duplicates(lake: DataFrame) -> DataFrame:
    """Find ticket ids with conflicting duplicates and list the affected columns in ``differing``.

    Values are compared by their 64-bit hashes to avoid shuffling request text.
    """
    compare_cols = [name for name in ("feed_id", *TICKET_FIELDS) if name != "ticket_id"]
    conflicts = [
        F.when(F.min(F.xxhash64(c)) != F.max(F.xxhash64(c)), c) for c in compare_cols
    ]
    return (
        lake.dropna(subset="ticket_id")
        .groupBy("ticket_id")
        .agg(
            F.count("*").alias("copies"),
            F.concat_ws(",", *conflicts).alias("differing"),
            F.min("last_processed_at").alias("first_stored_at"),
            F.max("last_processed_at").alias("last_stored_at"),
        )
        .filter(F.col("differing") != "")
    )
