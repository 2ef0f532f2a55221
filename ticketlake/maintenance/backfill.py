"""Backfill a lake from the messages still retained in its topic."""

from pyspark.sql import DataFrame

from ticketlake.functions.tickets import support_team
from ticketlake.functions.times import utc_now
from ticketlake.model import POSITION, POSITION_SCHEMA, TICKET_FIELDS, TICKET_SCHEMA
from ticketlake.operators.messages import decode
from ticketlake.operators.selection import first_by
from ticketlake.sources.stored import AppendTable

_SCHEMA = f"{POSITION_SCHEMA}, {TICKET_SCHEMA}, support_team string, last_processed_at timestamp_ntz"
_TICKET_KEYS = ["ticket_id", "feed_id"]


class WorkingLake:
    """A shallow clone of a lake: existing rows are read in place and new rows go to ``path``."""

    def __init__(self, lake: DataFrame, path: str):
        self._stored = lake
        self._additions = AppendTable(lake.sparkSession, path, _SCHEMA)

    def backfill(self, messages: DataFrame) -> DataFrame:
        """Insert each missing ticket from its earliest message and return the inserted rows."""
        tickets = decode(messages).select(*POSITION, "msg_time", *TICKET_FIELDS)
        order_by = ["msg_time", "partition_no", "msg_offset"]
        deduped = first_by(tickets.dropna(subset="ticket_id"), _TICKET_KEYS, order_by)
        missing = deduped.join(
            self.read().select(_TICKET_KEYS).distinct(), _TICKET_KEYS, "left_anti"
        )
        processed_at = utc_now().alias("last_processed_at")
        self._additions.append(missing.select("*", support_team(), processed_at))
        return self._additions.read_last()

    def read(self) -> DataFrame:
        """Return the existing and backfilled rows, with ``support_team`` populated."""
        existing = self._stored.withColumn("support_team", support_team())
        return existing.unionByName(self._additions.read(), allowMissingColumns=True)
