"""Health checks and statistics for lake files, based on their commit logs and rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.times import micros_between
from ticketlake.model import PARTITION
from ticketlake.operators.ordering import Ordering, previous_row
from ticketlake.operators.series import intervals_to_deltas, sweep_line
from ticketlake.operators.skew import lookup_join


def find_faulty_files(files: DataFrame) -> DataFrame:
    """Find files to clean up and label each with its ``fault``: ``damaged`` or ``orphan``.

    An uncommitted file is an orphan once a newer file of its feed has been committed. Until then
    its batch may still be in progress.
    """
    committed = files.filter("is_committed")
    latest_commits = committed.groupBy("feed_id").agg(
        F.max("written_at").alias("newest")
    )
    orphans = (
        lookup_join(
            files.filter(~F.col("is_committed")), latest_commits, ["feed_id"], "file_id"
        )
        .filter(F.col("written_at") < F.col("newest"))
        .select(*files.columns, F.lit("orphan").alias("fault"))
    )
    damaged = committed.filter(~F.col("is_readable")).withColumn(
        "fault", F.lit("damaged")
    )
    return orphans.unionByName(damaged)


def summarize_file_health(files: DataFrame, faulty_files: DataFrame) -> DataFrame:
    """Aggregate file counts and sizes per feed, using the output of ``find_faulty_files``."""
    is_committed = F.col("is_committed")
    is_orphan = F.col("fault") == "orphan"
    totals = files.groupBy("feed_id").agg(
        F.count_if(is_committed).alias("committed_files"),
        F.sum(F.when(is_committed, F.col("size_bytes")).otherwise(0)).alias(
            "committed_bytes"
        ),
        F.avg(F.when(is_committed, F.col("size_bytes"))).alias("mean_file_bytes"),
        F.count_if(~is_committed).alias("uncommitted"),
    )
    fault_totals = faulty_files.groupBy("feed_id").agg(
        F.count_if(~is_orphan).alias("damaged_files"),
        F.count_if(is_orphan).alias("orphan_files"),
        F.sum(F.when(is_orphan, F.col("size_bytes"))).alias("orphan_bytes"),
    )
    return (
        totals.join(fault_totals, "feed_id", "left")
        .fillna(0, fault_totals.columns)
        .withColumn("open_files", F.col("uncommitted") - F.col("orphan_files"))
        .drop("uncommitted")
    )


def compute_batch_stats(files: DataFrame, lake: DataFrame) -> DataFrame:
    """Compute each committed micro-batch's size, duration and time since the previous batch."""
    file_stats = lake.groupBy("file_id").agg(
        F.count("*").alias("row_count"), F.min("last_processed_at").alias("began_at")
    )
    batches = (
        files.filter(F.col("is_committed") & F.col("batch_no").isNotNull())
        .join(file_stats, "file_id", "left")
        .groupBy("feed_id", "batch_no")
        .agg(
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("size_bytes"),
            F.sum(F.zeroifnull("row_count")).alias("row_count"),
            F.min("began_at").alias("began_at"),
            F.max("written_at").alias("finished_at"),
        )
    )
    ordering = Ordering.fit(files, ["feed_id"], ["batch_no"])
    finished_at = F.col("finished_at")
    return ordering.scan(batches, before=previous_row("finished_at")).select(
        "feed_id",
        "batch_no",
        "files",
        "size_bytes",
        "row_count",
        finished_at,
        micros_between(F.col("began_at"), finished_at).alias("duration_us"),
        micros_between(F.col("before.finished_at"), finished_at).alias(
            "since_previous_us"
        ),
    )


def find_gaps_and_overlaps(files: DataFrame) -> DataFrame:
    """Find offset ranges that committed files skip or cover more than once."""

    def classify_coverage(depth_col: str) -> Column:
        return F.when(F.col(depth_col) == 0, "skipped").when(
            F.col(depth_col) > 1, "repeated"
        )

    ranges = get_committed_ranges(files).filter(
        F.col("from_offset") < F.col("until_offset")
    )
    ordering = Ordering.fit(
        files.withColumnRenamed("from_offset", "at"), PARTITION, ["at"]
    )
    boundaries = (
        sweep_line(intervals_to_deltas(ranges, "from_offset", "until_offset"), ordering)
        .withColumn("finding", classify_coverage("level_before"))
        .filter(~F.col("finding").eqNullSafe(classify_coverage("level")))
        .select(*PARTITION, "at", "finding")
    )
    return (
        ordering.scan_once(boundaries, before=previous_row("at"))
        .select(
            *PARTITION,
            F.col("before.at").alias("from_offset"),
            F.col("at").alias("until_offset"),
            "finding",
        )
        .dropna()
    )


def get_committed_ranges(files: DataFrame) -> DataFrame:
    """Return the offset ranges of committed files with a non-null partition and offsets."""
    columns = ("file_id", *PARTITION, "from_offset", "until_offset")
    return files.filter("is_committed").select(*columns).dropna()
