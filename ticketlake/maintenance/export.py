"""Export publisher and ingest output as input tables for downstream jobs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.functions.times import as_utc, parse_iso
from ticketlake.model import LAKE_SCHEMA, PARTITION, SINGLE_FEED_ID
from ticketlake.operators.deliveries import is_error
from ticketlake.settings import Settings
from ticketlake.sources.audits import AuditTable
from ticketlake.sources.deliveries import open_delivery_log
from ticketlake.sources.lake import read_lake
from ticketlake.sources.scratch import materialize
from ticketlake.sources.tables import read_tables, write_table
from ticketlake.sources.topics import Topic


def export_tables(
    spark: SparkSession,
    settings: Settings,
    topic: Topic,
    output_dir: str,
    feeds: DataFrame | None = None,
) -> None:
    """Export a deployment's current state as new tables in ``output_dir``.

    The outbox, routing rules and customer records are managed by the operator and are not
    exported. A message's send time is used as its append time. If ``feeds`` is omitted, the
    expected feeds are those with at least one message or lake file.
    """
    tables = {
        "topic_messages": topic.read(),
        **_build_publisher_tables(spark, settings),
        **_build_lake_tables(spark, settings.lake_path),
    }
    for name, df in tables.items():
        write_table(df, output_dir, name)
    messages, files = read_tables(spark, output_dir, "topic_messages", "lake_files")
    write_table(
        messages.withColumnRenamed("msg_time", "appended_at"),
        output_dir,
        "topic_appends",
    )
    if feeds is None:
        feed_ids = messages.select("feed_id").union(files.select("feed_id")).distinct()
        feeds = feed_ids.withColumn("topic", F.lit(settings.topic))
    write_table(feeds, output_dir, "feeds")


def _build_publisher_tables(
    spark: SparkSession, settings: Settings
) -> dict[str, DataFrame]:
    """Build the publisher tables. Each publisher start counts as one run per feed it sent to."""
    log = open_delivery_log(spark, settings.deliveries_path).read()
    deliveries = log.withColumn("run_id", F.xxhash64("feed_id", "run_id"))
    runs = deliveries.groupBy("run_id", "feed_id").agg(
        F.min("sent_at").alias("started_at"),
        F.max("answered_at").alias("ended_at"),
        F.when(F.bool_or(is_error()), "crashed")
        .otherwise("stopped")
        .alias("end_reason"),
    )
    versions = AuditTable(spark, settings.audit_path).documents.read_versions()
    audit_saves = versions.select(
        F.monotonically_increasing_id().alias("save_id"),
        "feed_id",
        parse_iso(F.col("last_update")).alias("saved_at"),
        F.to_json(F.struct("last_update", "metrics")).alias("body"),
    )
    return {
        "deliveries": deliveries,
        "publisher_runs": runs,
        "audit_saves": audit_saves,
    }


def _build_lake_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Build the table of committed rows and a file listing that includes uncommitted files."""
    committed = materialize(
        _split_into_offset_ranges(_with_file_metadata(read_lake(spark, path)))
    )
    # A glob bypasses the commit log. Partially written files yield no rows, so they aren't listed.
    on_disk = spark.read.load(
        f"{path}/*.parquet", schema=LAKE_SCHEMA, ignoreCorruptFiles=True
    )
    committed_files = committed.select("file_name").distinct()
    uncommitted = _split_into_offset_ranges(
        _with_file_metadata(on_disk).join(committed_files, "file_name", "left_anti")
    )
    files = _summarize_offset_ranges(committed, F.lit(True)).unionByName(
        _summarize_offset_ranges(uncommitted, F.lit(False))
    )
    rows = committed.withColumns(
        {
            "row_id": F.monotonically_increasing_id(),
            "last_processed_at": as_utc(F.col("last_processed_at")),
        }
    )
    return {"lake_files": files, "lake_rows": rows}


def _with_file_metadata(df: DataFrame) -> DataFrame:
    metadata_cols = (
        f"_metadata.{name}"
        for name in ("file_name", "file_size", "file_modification_time")
    )
    return df.select("*", *metadata_cols).fillna(SINGLE_FEED_ID, "feed_id")


def _split_into_offset_ranges(df: DataFrame) -> DataFrame:
    """Assign a ``file_id`` to each contiguous offset range of a topic partition within a file.

    The exported tables hold one offset range per file entry, so a file spanning several partitions
    is listed once per range. Each file was written by a single task, which bounds the window size.
    """
    file_window = Window.partitionBy("file_name")
    range_key = F.col("msg_offset") - F.row_number().over(
        file_window.orderBy(*PARTITION, "msg_offset")
    )
    return df.withColumns(
        {
            "file_id": F.xxhash64("file_name", *PARTITION, range_key),
            "row_bytes": F.col("file_size") / F.count("*").over(file_window),
        }
    )


def _summarize_offset_ranges(df: DataFrame, is_committed: Column) -> DataFrame:
    return df.groupBy("file_id", *PARTITION).agg(
        F.unix_millis(F.min("last_processed_at")).alias("batch_no"),
        F.min("msg_offset").alias("from_offset"),
        (F.max("msg_offset") + 1).alias("until_offset"),
        as_utc(F.min("file_modification_time")).alias("written_at"),
        F.ceil(F.sum("row_bytes")).alias("size_bytes"),
        is_committed.alias("is_committed"),
        F.lit(True).alias("is_readable"),
    )
