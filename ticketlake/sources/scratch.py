"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from ticketlake.session import is_local, session_settings
from ticketlake.sources.files import Location

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_temp_locations: ContextVar[list[Location] | None] = ContextVar(
    "short_lived", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a staging table, kept by default until application exit, and read it back.

    This truncates the lineage. Unlike a cached DataFrame, the table survives executor loss, and
    each reader scans only the columns it needs. The upstream shuffle files are no longer needed,
    so Spark removes them immediately instead of waiting for garbage collection.
    """
    spark = rows.sparkSession
    staging_dir = Location(spark, new_scratch_path(spark, "stage"))
    temp_locations = _temp_locations.get()
    if temp_locations is None:
        staging_dir.make_folder()
        staging_dir.remove_on_exit()
    else:
        # Register for cleanup first, because stopping a stream can interrupt directory creation.
        temp_locations.append(staging_dir)
        staging_dir.make_folder()
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.partitionBy(*partition_by).parquet(staging_dir.path, mode="append")
    return spark.read.schema(rows.schema).parquet(staging_dir.path)


@contextmanager
def short_lived_stages() -> Iterator[None]:
    """Delete the block's staging tables on exit, so that a stream doesn't accumulate them."""
    temp_locations: list[Location] = []
    token = _temp_locations.set(temp_locations)
    try:
        yield
    finally:
        _temp_locations.reset(token)
        for staging_dir in temp_locations:
            staging_dir.remove()


def materialize_and_clean_up(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate staging tables."""
    outer_context = copy_context()
    with short_lived_stages():
        return outer_context.run(materialize, build_df())


def require_shared_path(spark: SparkSession, path: str) -> None:
    """Reject a relative local-disk path on a cluster, where each node would have its own copy."""
    is_relative = not path.startswith("/") and ":" not in path
    if is_relative and not is_local(spark) and Location(spark, path).is_on_local_disk():
        raise OSError(
            f"{path} is local to each machine; name a folder that all executors share"
        )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ticketlake-"))
    return sc.getCheckpointDir()
