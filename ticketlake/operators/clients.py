"""Client support analytics: ticket frequency, follow-ups and incident grouping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.tickets import (
    created_at,
    critical_count,
    is_critical,
    priority_level,
)
from ticketlake.functions.times import DAY, MICROS_PER_MINUTE
from ticketlake.operators.components import connected_components
from ticketlake.operators.ordering import Ordering
from ticketlake.operators.selection import most_frequent
from ticketlake.operators.series import percentile, rank_values, sessionize, with_gap
from ticketlake.operators.skew import lookup_join, salted_join
from ticketlake.operators.tickets import get_dated_tickets
from ticketlake.sources.scratch import materialize

_CREATION_ORDER = ("created_at", "row_id")


def build_profiles(lake: DataFrame) -> DataFrame:
    """Compute each client's volume, most frequent type and exact median time between tickets."""
    by_creation = Ordering.fit(
        lake.select("*", created_at()), ["client_id"], _CREATION_ORDER
    )
    columns = ("client_id", "feed_id", "type", "priority")
    ticket_gaps = with_gap(
        get_dated_tickets(lake, *columns).dropna(subset="client_id"), by_creation
    )
    tickets = materialize(ticket_gaps.select(*columns, *_CREATION_ORDER, "gap_us"))

    totals = tickets.groupBy("client_id").agg(
        F.count("*").alias("tickets"),
        F.count_distinct("feed_id").alias("feed_count"),
        critical_count(),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    top_types = (
        tickets.groupBy("client_id", "type")
        .count()
        .groupBy("client_id")
        .agg(most_frequent("type", "count").alias("top_type"))
    )
    median_gaps = (
        rank_values(tickets, Ordering.fit(tickets, ["client_id"], ["gap_us", "row_id"]))
        .groupBy("client_id")
        .agg(percentile("gap_us", 50).alias("median_gap_us"))
    )
    return totals.join(top_types, "client_id").join(median_gaps, "client_id")


def find_follow_ups(lake: DataFrame, max_gap_us: int = DAY) -> DataFrame:
    """Find tickets within ``max_gap_us`` of the previous one of the same feed, client and type."""
    group_keys = ["client_id", "feed_id", "type"]
    ordering = Ordering.fit(
        lake.select("*", created_at()), group_keys, ["created_at", "ticket_id"]
    )
    tickets = get_dated_tickets(
        lake, *group_keys, priority_level().alias("level")
    ).dropna(subset=group_keys)
    return (
        with_gap(tickets, ordering, "ticket_id", "level")
        .filter(F.col("gap_us") <= max_gap_us)
        .select(
            "ticket_id",
            "feed_id",
            "client_id",
            F.col("before.ticket_id").alias("previous_ticket_id"),
            "gap_us",
            (F.col("level") > F.col("before.level")).alias("escalated"),
        )
    )


def group_into_incidents(
    lake: DataFrame,
    follow_up_gap_us: int = DAY,
    critical_gap_us: int = 30 * MICROS_PER_MINUTE,
) -> DataFrame:
    """Group each feed's tickets into incidents.

    Tickets are linked if they share a client and are within ``follow_up_gap_us``, or if they are
    critical, share a type and are within ``critical_gap_us``. To avoid enumerating pairs, tickets
    are sessionized under each rule, and only overlaps between those sessions become graph edges.
    """
    outage_type = F.when(is_critical(), F.col("type")).alias("outage")
    tickets = get_dated_tickets(lake, "feed_id", "client_id", outage_type)
    sample_source = lake.select("*", created_at())
    by_client = Ordering.fit(sample_source, ["client_id", "feed_id"], _CREATION_ORDER)
    thread_id = F.nvl2("client_id", "head", "row_id").alias("thread")
    client_sessions = materialize(
        sessionize(tickets, by_client, follow_up_gap_us, "row_id").select(
            "ticket_id", "feed_id", "outage", *_CREATION_ORDER, thread_id
        )
    )

    critical_tickets = client_sessions.dropna(subset="outage")
    by_outage = Ordering.fit(critical_tickets, ["feed_id", "outage"], _CREATION_ORDER)
    edges = sessionize(critical_tickets, by_outage, critical_gap_us, "thread")
    components = connected_components(edges, "thread", "head").withColumnRenamed(
        "node", "thread"
    )

    members = materialize(
        lookup_join(client_sessions, components, ["thread"], "row_id").select(
            "ticket_id",
            "feed_id",
            "created_at",
            F.coalesce("component", "thread").alias("group"),
        )
    )
    summaries = members.groupBy("group").agg(
        F.min("ticket_id").alias("incident_id"),
        F.count("*").alias("incident_size"),
        F.min("created_at").alias("opened_at"),
    )
    return salted_join(members, summaries, ["group"], "ticket_id").select(
        "ticket_id", "feed_id", "incident_id", "incident_size", "opened_at"
    )
