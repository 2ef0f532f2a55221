"""Reconcile audits with lakes, either once or periodically.

A streaming query is idle while no data arrives, which is exactly when stalled ingestion must be
reported. The monitor therefore also reads a rate source, so every trigger runs a micro-batch.
"""

import logging
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketlake.functions.verdict import AVAILABLE, MISSING, UNREADABLE
from ticketlake.model import AUDIT_EVERY, SINGLE_FEED_ID
from ticketlake.operators.audits import SAVE_ORDER, parse_bodies
from ticketlake.operators.reconciliation import build_report, count_rows_by_feed
from ticketlake.settings import REPORT_SECONDS
from ticketlake.sources.audits import CorruptAuditError, read_audits
from ticketlake.sources.files import Location
from ticketlake.sources.lake import count_lake
from ticketlake.sources.scratch import materialize
from ticketlake.sources.stored import KeyedTable, MergedLog
from ticketlake.sources.tables import (
    ALL_AT_ONCE,
    no_rows,
    read_table,
    stream_parquet,
    stream_table,
)
from ticketlake.streaming.control import await_batch, stop_cleanly
from ticketlake.streaming.sinks import get_last_planned_batch_id, write_batches

_log = logging.getLogger(__name__)

_COUNT_SCHEMA = "feed_id bigint, stored bigint"
_REPORT_SCHEMA = (
    "feed_id bigint, confirmed bigint, stored bigint, lag bigint, status string, "
    "audit_state string, audit_time string, lake_state string, checked_at string"
)


def reconcile_paths(
    spark: SparkSession,
    audit_path: str,
    lake_path: str,
    feeds_df: DataFrame | None = None,
    audit_every: int = AUDIT_EVERY,
) -> DataFrame:
    """Reconcile an audit file or table with a lake directory, even if missing or corrupt.

    Without ``feeds_df``, report on the feeds found on either side, falling back to the single feed.
    """
    return build_lake_report(
        feeds_df, audit_path, *count_lake(spark, lake_path), audit_every
    )


def build_lake_report(
    feeds_df: DataFrame | None,
    audit_path: str,
    lake_state: str,
    counts_df: DataFrame,
    audit_every: int = AUDIT_EVERY,
) -> DataFrame:
    """Build the report for feeds that share one audit table and one lake, and thus their states."""
    spark = counts_df.sparkSession
    state_columns = {"lake_state": F.lit(lake_state)}
    try:
        audits_df = read_audits(spark, audit_path)
    except CorruptAuditError as error:
        _log.warning("%s", error)
        audits_df = parse_bodies(no_rows(spark, "feed_id bigint, body string"))
        state_columns["audit_state"] = F.lit(UNREADABLE)
    if feeds_df is None:
        feeds_df = (
            audits_df.select("feed_id").union(counts_df.select("feed_id")).distinct()
        )
        if feeds_df.isEmpty():
            feeds_df = spark.range(SINGLE_FEED_ID, SINGLE_FEED_ID + 1).toDF("feed_id")
    lakes_df = counts_df.withColumn("lake_state", F.lit(lake_state))
    return build_report(feeds_df, audits_df, lakes_df, audit_every).withColumns(
        state_columns
    )


class Monitor:
    """Appends a report to the ``reports`` table on each trigger and passes it to ``on_report``.

    The table and checkpoint are stored under ``path``. A path can be used with only one of
    ``poll``, ``follow_lake`` and ``follow_tables``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seconds: float = REPORT_SECONDS,
        audit_every: int = AUDIT_EVERY,
        on_report: Callable[[DataFrame], None] | None = None,
    ):
        self.reports = MergedLog(spark, f"{path}/reports", _REPORT_SCHEMA)
        self._spark = spark
        self._path = path
        self._checkpoint = f"{path}/checkpoint"
        self._last_old_batch = get_last_planned_batch_id(spark, self._checkpoint)
        self._trigger = f"{seconds} seconds"
        self._audit_every = audit_every
        self._on_report = on_report

    def poll(
        self, audit_path: str, lake_path: str, feeds_df: DataFrame | None = None
    ) -> StreamingQuery:
        """Recount the entire lake for every report, which also detects newly corrupted files."""

        def make_report(_: DataFrame) -> DataFrame:
            return reconcile_paths(
                self._spark, audit_path, lake_path, feeds_df, self._audit_every
            )

        return self._start(self._clock(), make_report, "append")

    def follow_lake(
        self, audit_path: str, lake_path: str, feeds_df: DataFrame | None = None
    ) -> StreamingQuery:
        """Maintain lake row counts incrementally in a table, so reports read only new files."""
        row_counter = _LakeRowCounter(self._spark, lake_path, f"{self._path}/tally")

        def make_report(_: DataFrame) -> DataFrame:
            return build_lake_report(
                feeds_df, audit_path, *row_counter.update(), self._audit_every
            )

        return self._start(self._clock(), make_report, "append")

    def follow_tables(self, tables_path: str) -> StreamingQuery:
        """Stream audit saves and lake rows, tracking each feed's latest save and row count."""

        def make_report(batch_df: DataFrame) -> DataFrame:
            audits_df = parse_bodies(batch_df.filter(F.col("saves") > 0))
            lakes_df = batch_df.filter(F.col("stored") > 0).select(
                "feed_id", "stored", F.lit(AVAILABLE).alias("lake_state")
            )
            feeds_df = read_table(self._spark, tables_path, "feeds")
            return build_report(feeds_df, audits_df, lakes_df, self._audit_every)

        saves_df = stream_table(self._spark, tables_path, "audit_saves", **ALL_AT_ONCE)
        lake_df = stream_table(self._spark, tables_path, "lake_rows", **ALL_AT_ONCE)
        events_df = (
            saves_df.select("feed_id", F.struct(*SAVE_ORDER, "body").alias("save"))
            .unionByName(
                lake_df.select("feed_id", F.lit(1).alias("stored")),
                allowMissingColumns=True,
            )
            .unionByName(self._clock(), allowMissingColumns=True)
        )
        feed_stats_df = events_df.groupBy("feed_id").agg(
            F.max("save")["body"].alias("body"),
            F.count("save").alias("saves"),
            F.count("stored").alias("stored"),
        )
        return self._start(feed_stats_df, make_report, "complete")

    def finish(self, query: StreamingQuery) -> DataFrame:
        """Stop once a report covers all data available at startup, and return the latest report."""
        await_batch(query, after=self._last_old_batch)
        stop_cleanly(query)
        return self.reports.read_last()

    def _start(
        self,
        stream_df: DataFrame,
        make_report: Callable[[DataFrame], DataFrame],
        output_mode: str,
    ) -> StreamingQuery:
        def write_report(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize so the stateful stage runs once and in full, even if a report skips rows.
            self.reports.append(make_report(materialize(batch_df)), batch_id)
            if self._on_report:
                self._on_report(self.reports.read([batch_id]))

        return write_batches(
            stream_df,
            self.reports,
            write_report,
            self._checkpoint,
            self._trigger,
            output_mode,
        )

    def _clock(self) -> DataFrame:
        """Return a heartbeat stream that emits one row per trigger."""
        rate_options = {"rowsPerBatch": 1, "numPartitions": 1}
        return self._spark.readStream.load(format="rate-micro-batch", **rate_options)


class _LakeRowCounter:
    """Maintains per-feed row counts for the lake files processed so far, stored under ``path``."""

    def __init__(self, spark: SparkSession, lake_path: str, path: str):
        self._lake = Location(spark, lake_path)
        self._counts = KeyedTable(spark, f"{path}/table", _COUNT_SCHEMA, ["feed_id"])
        self._checkpoint = f"{path}/checkpoint"

    def update(self) -> tuple[str, DataFrame]:
        """Count rows in new files and return the lake's state and counts, like ``count_lake``."""
        spark = self._counts.spark
        if not self._lake.exists():
            return MISSING, no_rows(spark, _COUNT_SCHEMA)
        lake_df = stream_parquet(spark, self._lake.path, "feed_id bigint").fillna(
            SINGLE_FEED_ID
        )
        query = write_batches(
            lake_df, self._counts, self._add, self._checkpoint, None, "append"
        )
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            _log.warning(
                "new files of the lake at %s can't be read: %s", self._lake.path, error
            )
            return UNREADABLE, no_rows(spark, _COUNT_SCHEMA)
        return AVAILABLE, self._counts.read()

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        combined_df = count_rows_by_feed(batch_df).unionByName(self._counts.read())
        self._counts.upsert(
            combined_df.groupBy("feed_id").agg(F.sum("stored").alias("stored")),
            batch_id,
        )
