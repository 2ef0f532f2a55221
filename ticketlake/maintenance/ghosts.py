"""Move ghost rows (rows left by a previous deployment) from a lake to a holding table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.verdict import AVAILABLE, GHOST_DATA
from ticketlake.maintenance.rewriting import check_row_counts, replace_if_changed
from ticketlake.operators.skew import lookup_join, salted_join
from ticketlake.sources.stored import SnapshotTable
from ticketlake.sources.tables import SCHEMAS

_TICKET_KEYS = ["feed_id", "ticket_id"]


def find_ghost_rows(
    report: DataFrame, files: DataFrame, lake: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return rows whose file has no batch number and whose ticket has no send attempt in its feed.

    Only feeds that ``report`` flags as having ghost data are checked, and only if both the audit
    and the lake were readable, since an unreadable audit makes any lake appear to have ghost data.
    """
    has_ghost_data = F.col("status") == GHOST_DATA
    both_available = (F.col("audit_state") == AVAILABLE) & (
        F.col("lake_state") == AVAILABLE
    )
    feeds = report.filter(has_ghost_data & both_available).select("feed_id")
    legacy_files = files.filter(F.col("batch_no").isNull()).select("file_id")
    feed_rows = lookup_join(lake, feeds, ["feed_id"], "row_id", "left_semi")
    candidates = lookup_join(
        feed_rows, legacy_files, ["file_id"], "row_id", "left_semi", like=lake
    )
    sent_keys = lookup_join(
        deliveries, feeds, ["feed_id"], "delivery_id", "left_semi"
    ).select(_TICKET_KEYS)
    return salted_join(
        candidates, sent_keys.distinct(), _TICKET_KEYS, "row_id", "left_anti", like=lake
    )


class CleanedLake:
    """A cleaned copy of a lake at ``path``, with the removed rows kept in the ``holding`` table."""

    def __init__(self, spark: SparkSession, path: str):
        self._copy = SnapshotTable(spark, f"{path}/lake", SCHEMAS["lake_rows"])
        self.holding = SnapshotTable(spark, f"{path}/holding", SCHEMAS["lake_rows"])

    def move_out(self, lake: DataFrame, to_remove: DataFrame) -> None:
        """Write ``to_remove`` to ``holding``, then commit the rest only if row counts reconcile."""
        replace_if_changed(self.holding, to_remove)
        removed = self.holding.read()
        remaining = lookup_join(
            lake, removed.select("row_id"), ["row_id"], "row_id", "left_anti"
        )
        replace_if_changed(
            self._copy,
            remaining,
            lambda written: check_row_counts(written.union(removed), lake),
        )

    def read(self) -> DataFrame:
        return self._copy.read()
