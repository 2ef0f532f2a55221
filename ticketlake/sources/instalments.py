"""Helpers for processing a table incrementally, oldest rows first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.times import EPOCH, time_literal
from ticketlake.sources.files import Location
from ticketlake.sources.tables import read_table, stream_table

# A glob that matches no data file, because Spark never lists hidden files.
_NO_FILE = ".none"


def split_by_time(df: DataFrame, time_col: str, num_splits: int = 2) -> list[DataFrame]:
    """Split ``df`` by the non-null ``time_col`` into ``num_splits`` DataFrames of similar size.

    Rows with the same timestamp stay in the same split.
    """
    splits, remaining = [], df
    for boundary in map(
        time_literal, _compute_split_boundaries(df, time_col, num_splits)
    ):
        splits.append(remaining.filter(F.col(time_col) <= boundary))
        remaining = df.filter(F.col(time_col) > boundary)
    return [*splits, remaining]


def stream_in_two_phases(
    spark: SparkSession, tables: str, table_name: str, time_col: str, marker_path: str
) -> tuple[DataFrame, DataFrame]:
    """Return two streams over a table: one with only its older half, and one with all rows.

    A query that ran on the first stream can resume from its checkpoint on the second. No data is
    copied: each half is a source over the table's own files, and the newer source initially lists
    none. The cutoff timestamp is persisted at ``marker_path``. Once that file exists, both streams
    include all rows, because a replayed batch must be able to find all its files.
    """
    marker_file = Location(spark, marker_path)
    first_phase_options = {}
    if not marker_file.exists():
        marker_file.write_text(
            *_compute_split_boundaries(
                read_table(spark, tables, table_name), time_col, 2
            )
        )
        first_phase_options = {"pathGlobFilter": _NO_FILE}
    is_older = F.col(time_col) <= time_literal(marker_file.read_text())

    def build_stream(**options: str) -> DataFrame:
        older_stream = stream_table(spark, tables, table_name).filter(is_older)
        return older_stream.unionByName(
            stream_table(spark, tables, table_name, **options).filter(~is_older)
        )

    return build_stream(**first_phase_options), build_stream()


def _compute_split_boundaries(
    df: DataFrame, time_col: str, num_splits: int
) -> list[str]:
    """Return the inclusive end timestamp of every split except the last."""
    fractions = [i / num_splits for i in range(1, num_splits)]
    if not fractions:
        return []
    quantiles = F.percentile_approx(time_col, fractions, 100 * num_splits).cast(
        "array<string>"
    )
    return df.select(quantiles).first()[0] or [EPOCH] * len(fractions)
