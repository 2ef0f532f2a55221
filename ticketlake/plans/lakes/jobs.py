"""Jobs that inspect, rewrite or repair the lakes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.maintenance.anonymisation import RETENTION_DAYS, AnonymisedLake
from ticketlake.maintenance.backfill import WorkingLake
from ticketlake.maintenance.compaction import TARGET_FILE_BYTES, compact
from ticketlake.maintenance.current_state import CurrentTickets
from ticketlake.maintenance.daily_summary import DailySummary
from ticketlake.maintenance.ghosts import CleanedLake, find_ghost_rows
from ticketlake.maintenance.warehouse import Warehouse
from ticketlake.model import TICKET_FIELDS
from ticketlake.operators import lake_files
from ticketlake.operators.audits import get_latest_audits
from ticketlake.operators.contents import find_mismatched_files
from ticketlake.operators.latency import compute_daily_percentiles
from ticketlake.operators.reconciliation import (
    summarize_lakes,
    build_report,
    count_rows_by_feed,
)
from ticketlake.operators.tickets import DEDUPLICATED_SCHEMA, deduplicate
from ticketlake.plans.defaults import resolve_data_dir
from ticketlake.sources.instalments import split_by_time
from ticketlake.sources.scratch import materialize
from ticketlake.sources.stored import SnapshotTable
from ticketlake.sources.tables import SCHEMAS, read_table, read_tables


def lake_file_health(
    spark: SparkSession, tables: str, data_dir: str | None = None
) -> DataFrame:
    """Summarize file health per lake and write a list of orphaned and corrupt files.

    An uncommitted file counts as open until a newer file is committed, then as orphaned. A low
    ``mean_file_bytes`` indicates that compaction is needed. No files are deleted.
    """
    files = read_table(spark, tables, "lake_files")
    path = f"{resolve_data_dir(spark, data_dir)}/files_to_clean_up"
    faulty_files = SnapshotTable(spark, path, f"{SCHEMAS['lake_files']}, fault string")
    faulty_files.replace(lake_files.find_faulty_files(files))
    return lake_files.summarize_file_health(files, faulty_files.read())


def checkpoint_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Find exactly-once violations: offsets that committed batches skipped or read twice.

    Each row is a contiguous range of a partition's offsets, marked ``skipped`` or ``repeated``.
    """
    return lake_files.find_gaps_and_overlaps(read_table(spark, tables, "lake_files"))


def lake_content_check(spark: SparkSession, tables: str) -> DataFrame:
    """Find lake files whose tickets don't match the messages in their source offset range.

    Both sides are compared as multisets of full ticket records. Files that start before the oldest
    retained message can't be checked.
    """
    inputs = read_tables(spark, tables, "lake_files", "lake_rows", "topic_messages")
    return find_mismatched_files(*inputs)


def ingest_batch_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each committed micro-batch's size and timing, to tune triggers and detect stalls.

    Batch duration runs from its rows' processing time to its last file write. Durations are in
    microseconds.
    """
    return lake_files.compute_batch_stats(
        *read_tables(spark, tables, "lake_files", "lake_rows")
    )


def ingest_latency_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact daily percentiles of ticket creation-to-storage latency for each feed.

    Latencies are in microseconds. Future-dated tickets are included and are counted as
    ``negative``.
    """
    return compute_daily_percentiles(read_table(spark, tables, "lake_rows"))


def lake_deduplicate(
    spark: SparkSession, tables: str, data_dir: str | None = None
) -> DataFrame:
    """Deduplicate the lake, keeping the first stored copy of each ticket.

    ``copies`` is the ticket's row count before deduplication. All rows without a ticket id are kept.
    """
    path = f"{resolve_data_dir(spark, data_dir)}/deduplicated"
    table = SnapshotTable(spark, path, DEDUPLICATED_SCHEMA)
    table.replace(deduplicate(read_table(spark, tables, "lake_rows")))
    return table.read()


def lake_compaction(
    spark: SparkSession,
    tables: str,
    data_dir: str | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the lake, partitioned by creation day, and return each row with its file name.

    Rows without a valid date go to the ``unknown`` partition. The new table replaces the previous
    one only after its row count is validated.
    """
    path = f"{resolve_data_dir(spark, data_dir)}/compacted"
    compacted = compact(read_table(spark, tables, "lake_rows"), path, target_file_bytes)
    file_name = F.substring_index(F.col("_metadata.file_path"), "/", -2).alias(
        "file_name"
    )
    return compacted.select(
        "row_id",
        "day_folder",
        "feed_id",
        *TICKET_FIELDS,
        "last_processed_at",
        file_name,
    )


def lake_upsert(
    spark: SparkSession, tables: str, data_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected tickets from the outbox into a current-state table.

    The table is seeded with each ticket's latest stored row. A ticket's ``action`` is ``inserted``,
    ``updated``, ``stale`` (its outbox entry isn't newer than the stored version) or ``kept`` (it
    has no outbox entry).
    """
    current_tickets = CurrentTickets(
        spark, f"{resolve_data_dir(spark, data_dir)}/current_tickets"
    )
    current_tickets.start_from(read_table(spark, tables, "lake_rows"))
    current_tickets.merge(read_table(spark, tables, "outbox_tickets"))
    return current_tickets.read()


def lake_backfill(
    spark: SparkSession, tables: str, data_dir: str | None = None
) -> DataFrame:
    """Replay the topic to backfill missing tickets into a working copy of the lake.

    Returns the inserted rows, each from the ticket's first message. A second run inserts nothing.
    """
    lake, messages = read_tables(spark, tables, "lake_rows", "topic_messages")
    working_lake = WorkingLake(lake, f"{resolve_data_dir(spark, data_dir)}/backfilled")
    return working_lake.backfill(messages).drop("last_processed_at")


def daily_summary_merge(
    spark: SparkSession, tables: str, data_dir: str | None = None, increments: int = 2
) -> DataFrame:
    """Merge new lake rows into the daily summary in ``increments`` batches.

    The summary counts rows per feed, creation day and team. It tracks a high-water mark per feed,
    so only newly stored rows are merged, and ``late_rows`` update the earlier day they belong to.
    """
    summary = DailySummary(spark, f"{resolve_data_dir(spark, data_dir)}/daily_summary")
    new_rows = summary.unread(read_table(spark, tables, "lake_rows"))
    for batch in split_by_time(new_rows, "last_processed_at", increments):
        summary.merge(batch)
    return summary.read()


def lake_ghost_cleanup(
    spark: SparkSession, tables: str, data_dir: str | None = None
) -> DataFrame:
    """Remove an older deployment's rows from lakes with ghost data, then rerun reconciliation.

    A ghost row is in a file with no batch and has a ticket that its feed never sent. These rows are
    moved unchanged from a working copy to a holding table. Returns each feed's row count and status
    before and after, and the number of rows ``moved``. Surplus rows with other causes are kept.
    """
    feeds, audit_saves, files, lake, deliveries = read_tables(
        spark, tables, "feeds", "audit_saves", "lake_files", "lake_rows", "deliveries"
    )
    audits = materialize(get_latest_audits(audit_saves))
    report_before = materialize(
        build_report(feeds, audits, summarize_lakes(files, lake))
    )
    cleaned_lake = CleanedLake(
        spark, f"{resolve_data_dir(spark, data_dir)}/without_ghosts"
    )
    cleaned_lake.move_out(lake, find_ghost_rows(report_before, files, lake, deliveries))
    report_after = build_report(
        feeds, audits, summarize_lakes(files, cleaned_lake.read())
    )
    moved_counts = count_rows_by_feed(cleaned_lake.holding.read()).withColumnRenamed(
        "stored", "moved"
    )

    def alias_report_columns(suffix: str) -> list[Column]:
        return [F.col(name).alias(f"{name}_{suffix}") for name in ("stored", "status")]

    return (
        report_before.select("feed_id", "confirmed", *alias_report_columns("before"))
        .join(moved_counts, "feed_id", "left")
        .join(report_after.select("feed_id", *alias_report_columns("after")), "feed_id")
        .fillna(0, "moved")
    )


def lake_anonymise(
    spark: SparkSession,
    tables: str,
    data_dir: str | None = None,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Redact the ids and request text of inactive clients in a working copy of the lake.

    A client is inactive if they have no outbox entries and no rows within ``days`` of the latest
    lake row. Copies of their tickets without a client id are also ``anonymised``. No rows are
    dropped, so reconciliation results and per-team counts don't change.
    """
    anonymised_lake = AnonymisedLake(
        spark, f"{resolve_data_dir(spark, data_dir)}/anonymised"
    )
    anonymised_lake.rewrite(
        *read_tables(spark, tables, "lake_rows", "outbox_tickets"), days
    )
    return anonymised_lake.read()


def warehouse_load(
    spark: SparkSession, tables: str, data_dir: str | None = None, increments: int = 2
) -> DataFrame:
    """Load the lake into a ticket fact table and a client dimension, and return them joined.

    The dimension is enriched from the company's customer records, and also has rows for unknown
    and missing clients. The lake is merged into both tables in ``increments`` batches.
    """
    lake, customers, nations = read_tables(
        spark, tables, "lake_rows", "customer", "nation"
    )
    warehouse = Warehouse(spark, f"{resolve_data_dir(spark, data_dir)}/warehouse")
    for batch in split_by_time(lake, "last_processed_at", increments):
        warehouse.load(batch, customers, nations)
    warehouse.check()
    return warehouse.read()
