"""Spark session setup for the CLI. Library functions accept any session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # A long-running ingest must tolerate broker restarts and executor loss.
    "spark.task.maxFailures": "20",
    "spark.network.timeout": "600s",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "ticketlake", conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; ``conf`` overrides the defaults."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_DEFAULT_SPARK_CONF, **(conf or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply ``settings`` to the session and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
