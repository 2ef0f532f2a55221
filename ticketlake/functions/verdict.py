"""Reconciliation status of a lake against its publisher's confirmed message count."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlake.model import AUDIT_EVERY

# Availability states of an audit or a lake.
AVAILABLE = "AVAILABLE"
MISSING = "MISSING"
UNREADABLE = "UNREADABLE"
# Reconciliation status for a lake with rows that the audit doesn't account for.
GHOST_DATA = "GHOST_DATA"


def classify_counts(
    confirmed: Column, stored: Column, audit_every: int = AUDIT_EVERY
) -> Column:
    """Derive the reconciliation status from the confirmed and stored counts.

    The audit is only saved periodically, so the lake may be up to two audit intervals ahead
    (``LAKE_AHEAD``) before its rows count as unaccounted for (``GHOST_DATA``). ``SYNCED`` means
    that the counts match, not that the tickets do: a duplicate can mask a missing ticket.
    """
    excess_rows = stored - confirmed
    return (
        F.when(excess_rows > 2 * audit_every, GHOST_DATA)
        .when(excess_rows > 0, "LAKE_AHEAD")
        .when(excess_rows < 0, "LAGGING")
        .when(confirmed > 0, "SYNCED")
        .otherwise("WAITING")
    )
