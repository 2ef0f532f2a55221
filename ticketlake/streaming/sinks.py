"""Exactly-once streaming sinks that pair each output with its checkpoint.

Here and in the other streaming modules, ``trigger`` is the interval between micro-batches, such
as ``"10 seconds"``, or None to process all available data and stop.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ticketlake.session import is_local
from ticketlake.sources.files import Location
from ticketlake.sources.scratch import short_lived_stages
from ticketlake.sources.stored import BatchTable, KeyedTable

# Start each micro-batch as soon as the previous one finishes.
DEFAULT_TRIGGER_INTERVAL = "0 seconds"

_PAIRING_FILE = "_PAIRING"

_QUERY_DEFAULTS = {
    # With one open writer per output partition, tasks can skip sorting by the partition columns.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Without a watermark, state is unbounded and would outgrow the default on-heap state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class CheckpointMismatch(RuntimeError):
    """The output and checkpoint do not belong to the same streaming query."""


def start_parquet_sink(
    stream_df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None,
    *partition_by: str,
) -> StreamingQuery:
    """Append each micro-batch to a Parquet directory with a commit log."""
    output = Location(stream_df.sparkSession, path)
    last_written_id = _get_last_batch_id(output / "_spark_metadata")
    _ensure_checkpoint_pairing(
        output, last_written_id, Location(stream_df.sparkSession, checkpoint)
    )
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return _start(stream_df.sparkSession, writer, checkpoint, trigger)


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    trigger: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. Interrupted batches are replayed."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_stages():
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        process_with_cleanup
    )
    return _start(stream_df.sparkSession, writer, checkpoint, trigger)


def write_batches(
    stream_df: DataFrame,
    table: BatchTable,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str | None,
    output_mode: str,
) -> StreamingQuery:
    """Use ``write_batch`` to write each micro-batch to ``table`` under the same batch ID."""
    spark = stream_df.sparkSession
    _ensure_checkpoint_pairing(
        Location(spark, table.path), table.last_batch(), Location(spark, checkpoint)
    )

    def write_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_batch():
            write_batch(batch_df, batch_id)
        else:
            # The batch is already in the table, but it must still run to update streaming state.
            batch_df.write.save(format="noop", mode="append")

    return for_each_batch(stream_df, write_once, checkpoint, trigger, output_mode)


def upsert_aggregate(
    aggregate_df: DataFrame, table: KeyedTable, checkpoint: str, trigger: str | None
) -> StreamingQuery:
    """Upsert the streaming aggregate rows updated by each micro-batch."""
    return write_batches(
        aggregate_df, table, table.upsert, checkpoint, trigger, "update"
    )


def get_last_planned_batch_id(spark: SparkSession, checkpoint: str) -> int:
    """Return the last batch ID in the offset log, or -1 if none. A restart may replay the batch."""
    return _get_last_batch_id(Location(spark, checkpoint) / "offsets")


def _start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, trigger: str | None
) -> StreamingQuery:
    """Start a query, applying defaults for any configs not set on the session."""
    trigger_options = {"processingTime": trigger} if trigger else {"availableNow": True}
    defaults = dict(_QUERY_DEFAULTS)
    if is_local(spark):
        # Each shuffle partition has its own state store; the default 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # A query copies the session config on start, so the defaults can be unset right afterwards.
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        return (
            writer.trigger(**trigger_options)
            .option("checkpointLocation", checkpoint)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _ensure_checkpoint_pairing(
    output: Location, last_written_id: int, checkpoint: Location
) -> None:
    """Validate that the output and checkpoint belong together, and write any missing markers.

    Spark does not check this: a new checkpoint silently skips batch IDs already in an existing
    output, and an existing checkpoint leaves a new output without its first batches.
    """
    last_committed_id = _get_last_batch_id(checkpoint / "commits")
    last_planned_id = _get_last_batch_id(checkpoint / "offsets")
    marker_files = [output / _PAIRING_FILE, checkpoint / _PAIRING_FILE]
    tokens = {token for marker in marker_files if (token := marker.read_text())}
    if len(tokens) > 1 or not last_committed_id <= last_written_id <= last_planned_id:
        raise CheckpointMismatch(
            f"{output.path} ({last_written_id + 1} batches) was not written with the checkpoint "
            f"{checkpoint.path} ({last_committed_id + 1} batches); use both old ones or both new ones"
        )
    token = tokens.pop() if tokens else uuid.uuid4().hex
    for marker in marker_files:
        if not marker.exists():
            marker.write_text(token)


def _get_last_batch_id(log_dir: Location) -> int:
    """Return the last batch ID in a Spark metadata log, or -1 if there is none."""
    stems = (name.removesuffix(".compact") for name in log_dir.names())
    return max((int(stem) for stem in stems if stem.isdigit()), default=-1)
