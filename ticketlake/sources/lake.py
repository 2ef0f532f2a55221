"""Readers for the lake directory written by an ingest."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession

from ticketlake.functions.verdict import AVAILABLE, MISSING, UNREADABLE
from ticketlake.model import LAKE_SCHEMA, SINGLE_FEED_ID
from ticketlake.operators.reconciliation import count_rows_by_feed
from ticketlake.sources.files import Location
from ticketlake.sources.scratch import materialize
from ticketlake.sources.tables import no_rows

_log = logging.getLogger(__name__)


def read_lake(spark: SparkSession, path: str, schema: str = LAKE_SCHEMA) -> DataFrame:
    """Read the committed rows of a lake.

    Given the lake's root path, Spark lists files from the commit log, which excludes uncommitted
    batches. A corrupt or missing file raises an error regardless of the session configuration.
    """
    strict_options = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}
    return spark.read.schema(schema).options(**strict_options).parquet(path)


def count_lake(
    spark: SparkSession, path: str, *extra_aggs: Column
) -> tuple[str, DataFrame]:
    """Return the lake's state and per-feed row counts with ``extra_aggs``, empty if unavailable."""
    empty_counts = count_rows_by_feed(no_rows(spark, LAKE_SCHEMA), *extra_aggs)
    if not Location(spark, path).exists():
        return MISSING, empty_counts
    try:
        lake_rows = read_lake(spark, path)
    except (Py4JJavaError, PySparkException) as error:
        _log.warning("the commit log of the lake at %s can't be read: %s", path, error)
        return UNREADABLE, empty_counts
    try:
        return AVAILABLE, materialize(
            count_rows_by_feed(lake_rows.fillna(SINGLE_FEED_ID, "feed_id"), *extra_aggs)
        )
    except (Py4JJavaError, PySparkException) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        _log.warning("the lake at %s has a committed file that can't be read", path)
        return UNREADABLE, empty_counts
