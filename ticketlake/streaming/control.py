"""Helpers for monitoring and gracefully stopping streaming queries."""

import logging
import threading
import time

from pyspark.sql.streaming import StreamingQuery

_log = logging.getLogger(__name__)

_POLL_SECONDS = 0.05
_WATCH_SECONDS = 0.5
_STOP_GRACE_SECONDS = 60


def stop_cleanly(
    query: StreamingQuery, grace_seconds: float = _STOP_GRACE_SECONDS
) -> None:
    """Stop the query after the current micro-batch completes. Raise if the query has failed.

    A batch still running after ``grace_seconds`` is aborted and replayed on restart.
    """
    deadline = time.monotonic() + grace_seconds
    last_trigger_time = _get_last_trigger_time(query)
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and query.status["isDataAvailable"]
        and _get_last_trigger_time(query) == last_trigger_time
        and time.monotonic() < deadline
    ):
        time.sleep(_POLL_SECONDS)
    # Get the exception before stopping, because interrupting a batch may cause its own error.
    error = query.exception()
    query.stop()
    if error:
        raise error


def run_until(
    query: StreamingQuery, stop_event: threading.Event, log_batches: bool = False
) -> None:
    """Block until the query ends or ``stop_event`` is set. Raise any failure with its cause.

    Use ``log_batches`` only if the query scans each batch once, as Spark counts rows on every scan.
    """
    last_logged_id = -1
    while query.isActive and not stop_event.is_set():
        stop_event.wait(_WATCH_SECONDS)
        if log_batches:
            last_logged_id = _log_progress(query, last_logged_id)
    stop_cleanly(query)
    _log.info("query %s ended cleanly", query.id)


def await_batch(query: StreamingQuery, after: int = -1) -> None:
    """Block until the query completes a trigger with a batch ID greater than ``after``."""
    while not query.awaitTermination(_POLL_SECONDS):
        progress = query.lastProgress
        if progress and progress["batchId"] > after:
            return


def _get_last_trigger_time(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress and progress["timestamp"]


def _log_progress(query: StreamingQuery, last_logged_id: int) -> int:
    """Log the latest micro-batch if it is new and non-empty, and return the last logged ID."""
    progress = query.lastProgress
    if (
        not progress
        or not progress["numInputRows"]
        or progress["batchId"] <= last_logged_id
    ):
        return last_logged_id
    seconds = progress["durationMs"]["triggerExecution"] / 1000
    _log.info(
        "batch %d: %d rows in %.1f s",
        progress["batchId"],
        progress["numInputRows"],
        seconds,
    )
    return progress["batchId"]
