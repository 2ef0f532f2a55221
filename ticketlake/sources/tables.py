"""Schemas and I/O for the input tables, each a Parquet file or directory ``<table>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.limits import MAX_BATCH_BYTES
from ticketlake.model import (
    DELIVERY_SCHEMA,
    MESSAGE_SCHEMA,
    POSITION_SCHEMA,
    TICKET_SCHEMA,
)
from ticketlake.sources.files import Location

SCHEMAS = {
    "feeds": "feed_id bigint, topic string, trigger_seconds int, retention_days int",
    "outbox_tickets": (
        "entry_id bigint, feed_id bigint, queued_at timestamp_ntz, ticket_id string, "
        "client_id int, created_at timestamp_ntz, request string, type string, priority string"
    ),
    "publisher_runs": (
        "run_id bigint, feed_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "end_reason string"
    ),
    "deliveries": DELIVERY_SCHEMA,
    "audit_saves": "save_id bigint, feed_id bigint, saved_at timestamp_ntz, body string",
    "topic_messages": MESSAGE_SCHEMA,
    "topic_appends": f"{POSITION_SCHEMA}, appended_at timestamp_ntz",
    "lake_files": (
        "file_id bigint, feed_id bigint, batch_no bigint, partition_no int, from_offset bigint, "
        "until_offset bigint, written_at timestamp_ntz, size_bytes bigint, is_committed boolean, "
        "is_readable boolean"
    ),
    "lake_rows": (
        f"row_id bigint, feed_id bigint, file_id bigint, {TICKET_SCHEMA}, "
        "last_processed_at timestamp_ntz"
    ),
    "routing_rules": (
        "rule_id bigint, rule_rank int, match_type string, match_priority string, "
        "match_text string, target_team string, valid_from timestamp_ntz, valid_to timestamp_ntz"
    ),
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_mktsegment string",
    "nation": "n_nationkey int, n_name string",
}

# Stream options that disable the size limit, so each micro-batch reads all available data.
ALL_AT_ONCE = {"maxBytesPerTrigger": None}


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a table from the ``tables`` directory with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables}/{name}.parquet")


def read_tables(spark: SparkSession, tables: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the order given."""
    return [read_table(spark, tables, name) for name in names]


def write_table(df: DataFrame, tables: str, name: str) -> None:
    """Write a new table, casting to its declared schema and filling missing columns with null."""
    declared_dtypes = no_rows(df.sparkSession, SCHEMAS[name]).dtypes
    columns = (
        (F.col(column) if column in df.columns else F.lit(None))
        .cast(dtype)
        .alias(column)
        for column, dtype in declared_dtypes
    )
    df.select(*columns).write.parquet(f"{tables}/{name}.parquet")


def stream_table(spark: SparkSession, tables: str, name: str, **options) -> DataFrame:
    """Read a table as a stream of its existing and new files."""
    return stream_parquet(spark, f"{tables}/{name}.parquet", SCHEMAS[name], **options)


def stream_parquet(spark: SparkSession, path: str, schema: str, **options) -> DataFrame:
    """Stream a Parquet file or directory, passing non-None ``options`` to Spark's file source.

    By default, a large backlog is split into micro-batches of at most ``MAX_BATCH_BYTES``.
    """
    if not options.get("maxFilesPerTrigger"):
        options.setdefault("maxBytesPerTrigger", MAX_BATCH_BYTES.of(spark))
    if Location(spark, path).is_file():
        # The file source requires a directory or a glob, so convert the file name to a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    reader_options = {
        name: value for name, value in options.items() if value is not None
    }
    return spark.readStream.schema(schema).options(**reader_options).parquet(path)


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from joins and unions."""
    null_struct = F.lit(None).cast(f"struct<{schema}>").alias("row")
    return spark.range(1).select(null_struct).select("row.*").limit(0)
