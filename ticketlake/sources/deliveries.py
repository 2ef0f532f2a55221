"""Storage for the publisher's delivery log."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ticketlake.model import DELIVERY_SCHEMA
from ticketlake.sources.stored import MergedLog


def open_delivery_log(spark: SparkSession, path: str) -> MergedLog:
    """Open the delivery log, which has one row per send attempt with its outbox ``entry_id``."""
    return MergedLog(
        spark, path, f"{DELIVERY_SCHEMA}, entry_id bigint", F.col("entry_id")
    )
