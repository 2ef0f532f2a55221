"""A star schema of ticket facts and a client dimension, loaded incrementally from the lake."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.tickets import created_at, support_team
from ticketlake.operators.skew import lookup_join
from ticketlake.operators.tickets import STORE_ORDER, first_tickets
from ticketlake.sources.stored import KeyedTable

_CLIENT_DIM_SCHEMA = (
    "client_key bigint, client_id int, known_client boolean, client_name string, "
    "market_segment string, nation_name string"
)
_FACT_SCHEMA = (
    "ticket_id string, feed_id bigint, created_at timestamp_ntz, type string, priority string, "
    "support_team string, client_key bigint, last_processed_at timestamp_ntz, row_id bigint"
)


class ReferentialIntegrityError(RuntimeError):
    """Raised when a fact does not match exactly one dimension row."""


class Warehouse:
    """The ``facts`` table and ``clients`` dimension stored under ``path``.

    Loads are idempotent and may arrive out of order: a fact is replaced only by an earlier record
    of the same ticket, and only changed rows are written.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.clients = KeyedTable(
            spark, f"{path}/clients", _CLIENT_DIM_SCHEMA, ["client_key"]
        )
        self.facts = KeyedTable(spark, f"{path}/facts", _FACT_SCHEMA, ["ticket_id"])

    def load(self, lake: DataFrame, customers: DataFrame, nations: DataFrame) -> None:
        """Upsert a batch of lake rows, dimension first so a crash cannot leave orphaned facts."""
        client_dim = _build_client_dimension(lake, customers, nations)
        self.clients.upsert(client_dim.subtract(self.clients.read()))

        columns = (
            "feed_id",
            created_at(),
            "type",
            "priority",
            support_team(),
            _client_key(),
        )
        existing = self.facts.read().select(
            "ticket_id", F.struct(*STORE_ORDER).alias("stored")
        )
        is_earliest = F.col("stored").isNull() | (
            F.struct(*STORE_ORDER) < F.col("stored")
        )
        incoming = first_tickets(lake, *columns).join(existing, "ticket_id", "left")
        self.facts.upsert(incoming.filter(is_earliest))

    def check(self) -> None:
        """Raise ``ReferentialIntegrityError`` unless every fact matches exactly one client."""
        fact_keys = self.facts.read().select("client_key").distinct()
        unique_keys = (
            self.clients.read()
            .groupBy("client_key")
            .count()
            .filter(F.col("count") == 1)
        )
        if violation := fact_keys.join(unique_keys, "client_key", "left_anti").first():
            raise ReferentialIntegrityError(
                f"the client key {violation.client_key} has no row, or several"
            )

    def read(self) -> DataFrame:
        """Return the ticket facts joined to the client dimension."""
        facts = self.facts.read().drop(*STORE_ORDER)
        clients = self.clients.read()
        joined = lookup_join(facts, clients, ["client_key"], spread_by="ticket_id")
        return joined.select(*facts.columns, *clients.drop("client_key").columns)


def _client_key() -> Column:
    """Derive a surrogate key, stable across loads, from ``client_id``: 0 if null, else positive."""
    return F.zeroifnull(F.col("client_id").cast("bigint") + (2**31 + 1)).alias(
        "client_key"
    )


def _build_client_dimension(
    lake: DataFrame, customers: DataFrame, nations: DataFrame
) -> DataFrame:
    nation_names = nations.select(F.col("n_nationkey").alias("c_nationkey"), "n_name")
    customer_details = lookup_join(
        customers, nation_names, ["c_nationkey"], spread_by="c_custkey"
    )
    clients = lake.select("client_id").distinct()
    return clients.join(
        customer_details, F.col("client_id") == F.col("c_custkey"), "left"
    ).select(
        _client_key(),
        "client_id",
        F.col("c_custkey").isNotNull().alias("known_client"),
        F.col("c_name").alias("client_name"),
        F.col("c_mktsegment").alias("market_segment"),
        F.col("n_name").alias("nation_name"),
    )
