"""Default data directory and start time for jobs."""

from pyspark.sql import SparkSession

from ticketlake.settings import Settings
from ticketlake.sources.scratch import new_scratch_path

# Default start time for a feed with no audit to resume from.
RESTART_CLOCK = "2025-04-14T00:00:00"


def resolve_data_dir(spark: SparkSession, data_dir: str | None) -> str:
    """Return ``data_dir`` if given, so the job can resume; otherwise return a new scratch path."""
    return data_dir or new_scratch_path(spark, "job")


def build_deployment_settings(
    spark: SparkSession, data_dir: str | None, topic: str = Settings.topic
) -> Settings:
    """Build the settings for a topic, audit and lake under the job's data directory."""
    return Settings(resolve_data_dir(spark, data_dir), topic)
