"""Tables maintained incrementally by streaming queries.

Each is a streaming aggregate whose changed rows are upserted after every micro-batch. Messages
can arrive days late, so there is no watermark: a late row updates its group regardless of age.
Rows are partially aggregated before the shuffle, and each group's state has a fixed size.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketlake.functions.tickets import created_at, critical_count, support_team
from ticketlake.functions.times import (
    HOUR,
    MICROS_PER_MINUTE,
    hour_start,
    micros_between,
)
from ticketlake.operators.messages import decode
from ticketlake.sources.stored import KeyedTable
from ticketlake.streaming.sinks import upsert_aggregate


class LiveTable(ABC):
    """Base class for a streaming aggregate that stores its table and checkpoint under ``path``."""

    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, f"{path}/table", self.schema, self.keys)
        self.checkpoint = f"{path}/checkpoint"

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Aggregate the stream into the table's rows."""

    def start(self, stream: DataFrame, trigger: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query that updates the table."""
        return upsert_aggregate(
            self.aggregate(stream), self.table, self.checkpoint, trigger
        )

    def read(self) -> DataFrame:
        """Return the result for all data processed so far."""
        return self.table.read()


class TeamHourly(LiveTable):
    """Hourly message counts per team, by creation time or, if that is invalid, send time."""

    schema = "hour_start timestamp_ntz, support_team string, messages bigint, critical bigint"
    keys = ("hour_start", "support_team")

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return (
            decode(stream, "creation_date", "type", "priority")
            .withColumn("time", F.coalesce(created_at(), "msg_time"))
            .groupBy(hour_start(F.col("time")).alias("hour_start"), support_team())
            .agg(F.count("*").alias("messages"), critical_count())
        )


class CriticalAlerts(LiveTable):
    """Sliding windows in which a team's critical ticket count and ratio both reach a threshold.

    Late messages can lower a window's ratio, so each stored alert has an ``is_raised`` flag.
    """

    schema = (
        "support_team string, window_start timestamp_ntz, window_end timestamp_ntz, "
        "messages bigint, critical bigint, is_raised boolean"
    )
    keys = ("support_team", "window_start")
    window = "30 minutes"
    slide = "10 minutes"
    min_critical = 3
    one_in = 3

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return (
            decode(stream, "type", "priority")
            .groupBy(support_team(), F.window("msg_time", self.window, self.slide))
            .agg(F.count("*").alias("messages"), critical_count())
            .filter(F.col("critical") >= self.min_critical)
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                    "is_raised": F.col("critical") * self.one_in >= F.col("messages"),
                }
            )
        )

    def read(self) -> DataFrame:
        return super().read().filter("is_raised").drop("is_raised")


class ClientLatest(LiveTable):
    """The latest ticket per feed and client, by send time rather than arrival order."""

    schema = (
        "feed_id bigint, client_id int, ticket_id string, type string, priority string, "
        "msg_time timestamp_ntz, messages bigint"
    )
    keys = ("feed_id", "client_id")

    def aggregate(self, stream: DataFrame) -> DataFrame:
        ticket_cols = ("ticket_id", "type", "priority")
        latest = F.max(F.struct("msg_time", "partition_no", "msg_offset", *ticket_cols))
        return (
            decode(stream, "client_id", *ticket_cols)
            .dropna(subset=["client_id", "ticket_id"])
            .groupBy(*self.keys)
            .agg(latest.alias("latest"), F.count("*").alias("messages"))
            .select(*self.keys, "latest.*", "messages")
        )


class ClientSessions(LiveTable):
    """Client sessions, split at inactivity gaps longer than ``gap_minutes``.

    The stream stores one row per client and tumbling window of that length. A session gap cannot
    fit inside a window, so reads only need to merge adjacent windows, and a late message may merge
    two sessions. The number of windows per client is bounded by time, not by message volume.
    """

    schema = (
        "client_id int, slot timestamp_ntz, first_at timestamp_ntz, last_at timestamp_ntz, "
        "messages bigint, critical bigint"
    )
    keys = ("client_id", "slot")
    gap_minutes = 30

    def aggregate(self, stream: DataFrame) -> DataFrame:
        tickets = decode(stream, "client_id", "priority").dropna(subset="client_id")
        counts = (F.count("*").alias("messages"), critical_count())
        return _aggregate_activity(
            tickets, "client_id", f"{self.gap_minutes} minutes", *counts
        )

    def read(self) -> DataFrame:
        client_window = Window.partitionBy("client_id").orderBy("slot")
        gap_us = micros_between(F.lag("last_at").over(client_window), F.col("first_at"))
        return (
            super()
            .read()
            .withColumn("after_gap", gap_us > self.gap_minutes * MICROS_PER_MINUTE)
            .withColumn("session", F.count_if("after_gap").over(client_window))
            .groupBy("client_id", "session")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("messages").alias("messages"),
                F.sum("critical").alias("critical"),
            )
            .drop("session")
        )


class FeedActivity(LiveTable):
    """First and last message times per feed and ``quiet_hours`` window, to detect longer gaps."""

    schema = "feed_id bigint, slot timestamp_ntz, first_at timestamp_ntz, last_at timestamp_ntz"
    keys = ("feed_id", "slot")
    quiet_hours = 12

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return _aggregate_activity(stream, "feed_id", f"{self.quiet_hours} hours")

    def silences(self, feeds: DataFrame) -> DataFrame:
        """Return each feed's gaps longer than ``quiet_hours`` in the whole stream's time range."""
        activity = self.read()
        time_range = F.struct(
            F.min("first_at").alias("start"), F.max("last_at").alias("end")
        )
        # Add a sentinel row with null timestamps per feed to detect a gap that is still open.
        timeline = (
            activity.join(feeds, "feed_id", "left_semi")
            .unionByName(feeds.select("feed_id"), allowMissingColumns=True)
            .withColumn("span", activity.select(time_range).scalar())
        )
        feed_window = Window.partitionBy("feed_id").orderBy(F.asc_nulls_last("slot"))
        gap_us = micros_between(
            F.col("silent_from"), F.coalesce("first_at", "span.end")
        )
        return (
            timeline.withColumn(
                "silent_from", F.nvl(F.lag("last_at").over(feed_window), "span.start")
            )
            .select(
                "feed_id",
                "silent_from",
                F.col("first_at").alias("resumed_at"),
                gap_us.alias("silent_us"),
            )
            .filter(F.col("silent_us") > self.quiet_hours * HOUR)
        )


def _aggregate_activity(
    messages: DataFrame, key: str, window_duration: str, *extra_aggs: Column
) -> DataFrame:
    """Compute the first and last ``msg_time`` and ``extra_aggs`` per key and tumbling window."""
    return (
        messages.groupBy(key, F.window("msg_time", window_duration))
        .agg(
            F.min("msg_time").alias("first_at"),
            F.max("msg_time").alias("last_at"),
            *extra_aggs,
        )
        .withColumn("slot", F.col("window.start"))
    )
