"""Streaming ingestion of messages into a lake of routed, timestamped tickets."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketlake.functions.tickets import fingerprint, is_critical, rejection_reason
from ticketlake.model import (
    DEFAULT_TEAM,
    LAKE_SCHEMA,
    PARTITION,
    POSITION,
    TEAM_BY_TYPE,
    TEAMS,
    TICKET_FIELDS,
)
from ticketlake.operators.messages import LAKE_COLUMNS, decode, route_and_stamp
from ticketlake.operators.topics import get_committed_offsets, with_backlog_flag
from ticketlake.sources.lake import read_lake
from ticketlake.sources.stored import SnapshotTable
from ticketlake.streaming.repeats import first_copies
from ticketlake.streaming.sinks import start_parquet_sink

URGENT_QUEUE = "urgent"

_SCREENED_SCHEMA = (
    f"{LAKE_SCHEMA}, reason string, msg_time timestamp_ntz, msg_key binary, msg_value binary, "
    "destination string"
)
_RAW_MESSAGE_COLUMNS = ("msg_time", "msg_key", "msg_value")
_POSITIONS_SCHEMA = "feed_id bigint, partition_no int, committed_offset bigint"


def start_ingest(
    messages: DataFrame,
    lake: str,
    checkpoint: str,
    trigger: str | None = None,
    routes: Mapping[str, str] = TEAM_BY_TYPE,
    default_team: str = DEFAULT_TEAM,
) -> StreamingQuery:
    """Append every message, even if undecodable, to the lake exactly once without a shuffle."""
    tickets = route_and_stamp(decode(messages), routes, default_team)
    return start_parquet_sink(tickets.select(*LAKE_COLUMNS), lake, checkpoint, trigger)


def start_deduplicating_ingest(
    messages: DataFrame, lake: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Ingest messages deduplicated by feed and ticket content, keeping the first occurrence.

    Distinct versions of a ticket and messages without a ticket ID are all retained.
    """
    fallback_keys = [
        F.when(F.col("ticket_id").isNull(), F.col(name)) for name in POSITION
    ]
    dedup_key = fingerprint("feed_id", *TICKET_FIELDS, *fallback_keys).alias("identity")
    tickets = decode(messages).select(*POSITION, *TICKET_FIELDS, dedup_key)
    deduplicated = first_copies(tickets, "identity").drop("identity")
    return start_parquet_sink(route_and_stamp(deduplicated), lake, checkpoint, trigger)


def start_screening_ingest(
    messages: DataFrame, path: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Write valid tickets to ``destination=lake`` and invalid ones to ``destination=quarantine``.

    Quarantined rows include the rejection reason, send time, key and raw value. Both partitions
    share one commit log, so an ingested message is always in exactly one of them.
    """
    is_rejected = F.col("reason").isNotNull()
    validated = (
        route_and_stamp(decode(messages))
        .withColumn("reason", rejection_reason())
        .select(
            *LAKE_COLUMNS,
            "reason",
            *(
                F.when(is_rejected, F.col(name)).alias(name)
                for name in _RAW_MESSAGE_COLUMNS
            ),
            F.when(is_rejected, "quarantine").otherwise("lake").alias("destination"),
        )
    )
    return start_parquet_sink(validated, path, checkpoint, trigger, "destination")


def read_screened(spark: SparkSession, path: str) -> DataFrame:
    """Read both valid and quarantined rows. Filtering on ``destination`` prunes partitions."""
    return read_lake(spark, path, _SCREENED_SCHEMA)


def start_fanout(
    messages: DataFrame, path: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Write each ticket to its team's queue, and critical ones to the urgent queue as well.

    Queue directories use the team's short name, since some file systems don't support accents.
    """
    team_queue = F.element_at(_string_map(TEAMS.values(), TEAMS), F.col("support_team"))
    queues = F.when(is_critical(), F.array(team_queue, F.lit(URGENT_QUEUE)))
    queued_tickets = route_and_stamp(decode(messages)).select(
        *LAKE_COLUMNS, F.explode(queues.otherwise(F.array(team_queue))).alias("folder")
    )
    return start_parquet_sink(queued_tickets, path, checkpoint, trigger, "folder")


def read_queues(spark: SparkSession, path: str) -> DataFrame:
    """Read all queues, restoring full team names. Filtering on ``queue`` prunes partitions."""
    team = F.try_element_at(_string_map(TEAMS, TEAMS.values()), "folder")
    queued_tickets = read_lake(spark, path, f"{LAKE_SCHEMA}, folder string")
    return queued_tickets.withColumn("queue", F.coalesce(team, "folder")).drop("folder")


def catch_up(
    messages: DataFrame,
    lake_files: DataFrame,
    lake: str,
    checkpoint: str,
    offsets_path: str,
    like: DataFrame | None = None,
) -> None:
    """Resume ingestion from the offsets that earlier runs committed in ``lake_files``.

    End offsets are saved to ``offsets_path``, so later runs resume from them even with a different
    lake and checkpoint. ``like`` is a static DataFrame of the topic, used to detect hot partitions.
    """
    spark = messages.sparkSession
    offsets_table = SnapshotTable(spark, offsets_path, _POSITIONS_SCHEMA)
    start_offsets = _merge_max_offsets(
        get_committed_offsets(lake_files), offsets_table.read()
    )
    backlog = with_backlog_flag(messages, start_offsets, like).filter("is_waiting")
    start_ingest(backlog, lake, checkpoint).awaitTermination()
    next_offset = (F.col("msg_offset") + 1).alias("committed_offset")
    offsets_table.replace(
        _merge_max_offsets(
            start_offsets, read_lake(spark, lake).select(*PARTITION, next_offset)
        )
    )


def _merge_max_offsets(offsets: DataFrame, other_offsets: DataFrame) -> DataFrame:
    max_offset = F.max("committed_offset").alias("committed_offset")
    return offsets.unionByName(other_offsets).groupBy(*PARTITION).agg(max_offset)


def _string_map(keys: Iterable[str], values: Iterable[str]) -> Column:
    return F.map_from_arrays(F.lit(list(keys)), F.lit(list(values)))
