"""Compact the small files written by the streaming job into fewer, larger files."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.tickets import created_at
from ticketlake.maintenance.rewriting import check_row_counts
from ticketlake.model import TICKET_FIELDS, TICKET_SCHEMA
from ticketlake.sources.scratch import materialize, short_lived_stages
from ticketlake.sources.stored import SnapshotTable

TARGET_FILE_BYTES = 512 * 1024 * 1024

_SCHEMA = (
    f"row_id bigint, feed_id bigint, {TICKET_SCHEMA}, last_processed_at timestamp_ntz, "
    "day_folder string"
)
# Size of the fixed-width columns: row_id, feed_id, client_id and last_processed_at.
_FIXED_ROW_BYTES = 28
# Below this size, footer and dictionary overhead makes a single extrapolation unreliable.
_MIN_SAMPLE_FILE_BYTES = 8 * 1024 * 1024


def compact(
    lake: DataFrame, path: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite the lake to ``path``, partitioned by creation day, and return the new table.

    Each day's file count is chosen so that file sizes on disk are closest to ``target_file_bytes``.
    The new snapshot replaces the previous one only if its row counts match the source.
    """
    day_folder = F.coalesce(created_at().cast("date").cast("string"), F.lit("unknown"))
    rows = lake.withColumn("day_folder", day_folder)
    repartitioned = _one_task_per_file(
        rows, _estimate_files_per_day(rows, target_file_bytes)
    )
    table = SnapshotTable(lake.sparkSession, path, _SCHEMA)
    table.replace(
        repartitioned,
        ["day_folder"],
        check=lambda written: check_row_counts(written, lake),
    )
    return table.read()


def _estimate_files_per_day(rows: DataFrame, target_file_bytes: int) -> dict[str, int]:
    """Estimate file counts from uncompressed sizes, then refine with a sample file per large day.

    Only one row per day is collected to the driver, regardless of the size of the lake.
    """
    string_cols = [name for name, dtype in TICKET_FIELDS.items() if dtype == "string"]
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(name)) for name in string_cols), _FIXED_ROW_BYTES
    )
    estimates = rows.groupBy("day_folder").agg(
        F.ceil(F.sum(row_bytes) / target_file_bytes)
    )
    file_counts = dict(estimates.collect())
    to_sample = {day: count for day, count in file_counts.items() if count > 1}
    while to_sample:
        sizes = _measure_first_file_sizes(rows, to_sample)
        for day, count in to_sample.items():
            file_counts[day] = max(
                round(count * sizes.get(day, 0) / target_file_bytes), 1
            )
        reduced_days = (
            day for day, count in to_sample.items() if 1 < file_counts[day] < count
        )
        to_sample = {
            day: file_counts[day]
            for day in reduced_days
            if sizes[day] < _MIN_SAMPLE_FILE_BYTES
        }
    return file_counts


def _measure_first_file_sizes(rows: DataFrame, files: dict[str, int]) -> dict[str, int]:
    """Write each day's first file, given the counts in ``files``, and return its size in bytes."""
    sample_rows = (
        _assign_file_numbers(rows, files)
        .filter(F.col("file_no") == 0)
        .select(rows.columns)
    )
    with short_lived_stages():
        written = materialize(
            _one_task_per_file(sample_rows, dict.fromkeys(files, 1)), "day_folder"
        )
        return dict(
            written.groupBy("day_folder").agg(F.max("_metadata.file_size")).collect()
        )


def _assign_file_numbers(rows: DataFrame, files: dict[str, int]) -> DataFrame:
    """Add ``file_no``, the file index within the day, and ``end``, the cumulative file count."""
    counts = list(files.values())
    layout = pa.table(
        {"day_folder": list(files), "files": counts, "end": list(accumulate(counts))}
    )
    joined = rows.join(
        F.broadcast(rows.sparkSession.createDataFrame(layout)), "day_folder"
    )
    return joined.withColumn("file_no", F.pmod(F.xxhash64("row_id"), "files"))


def _one_task_per_file(rows: DataFrame, files: dict[str, int]) -> DataFrame:
    """Repartition into one partition per output file, using the per-day counts in ``files``."""
    if not files:
        return rows
    return (
        _assign_file_numbers(rows, files)
        .repartitionById(
            sum(files.values()), (F.col("end") - 1 - F.col("file_no")).cast("int")
        )
        .sortWithinPartitions("day_folder", "feed_id", "creation_date")
        .select(rows.columns)
    )
