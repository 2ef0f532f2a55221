"""Jobs that report on routing, teams and clients."""

from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators import clients, rules, teams
from ticketlake.sources.tables import read_table, read_tables


def team_ticket_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count tickets per support team directly from the topic.

    ``messages`` and ``share`` include duplicate and undecodable messages; ``tickets`` and
    ``client_count`` are exact distinct counts.
    """
    return teams.count_messages_by_team(read_table(spark, tables, "topic_messages"))


def route_by_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Route each lake row using the rules in effect when it was stored.

    Of the rules matching its type, priority and text, the one with the lowest rank applies, with
    ties broken by lowest id. Unmatched rows go to the default team.
    """
    routed = rules.apply_rules(
        *read_tables(spark, tables, "lake_rows", "routing_rules")
    )
    return routed.select(
        "row_id", "ticket_id", "rule_id", routed.target_team.alias("support_team")
    )


def reroute_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Report how tickets would be reassigned if the open-ended rules replaced built-in routing.

    ``share`` is the proportion of a team's current tickets that would move to ``new_team``.
    """
    return rules.compute_routing_impact(
        *read_tables(spark, tables, "lake_rows", "routing_rules")
    )


def team_priority_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Count tickets and clients by team and priority, with subtotals and a grand total.

    Totals are labelled ``ALL``, and unknown priorities are labelled ``OTHER``.
    """
    return teams.compute_priority_totals(read_table(spark, tables, "lake_rows"))


def team_daily_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each team's daily volume, seven-day moving average and week-over-week change.

    Tickets are grouped by creation date. Days without tickets are omitted but count as zero.
    """
    return teams.compute_daily_trend(read_table(spark, tables, "lake_rows"))


def team_weekly_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each team's load by weekday and hour, for shift planning.

    Every team has all 168 slots, with Monday as weekday 1. ``peak`` is the slot's maximum ticket
    count on any single date.
    """
    return teams.compute_weekly_profile(read_table(spark, tables, "lake_rows"))


def volume_spikes(
    spark: SparkSession, tables: str, min_tickets: int = 5, factor: float = 3.0
) -> DataFrame:
    """Detect spikes in each team's hourly ticket volume, which may indicate an incident.

    A spike has at least ``min_tickets`` tickets and exceeds ``factor`` times the ``baseline``, the
    median for the same hour over the previous seven days.
    """
    return teams.detect_spikes(
        read_table(spark, tables, "lake_rows"), min_tickets, factor
    )


def top_clients_per_team(
    spark: SparkSession, tables: str, places: int = 10
) -> DataFrame:
    """Return each team's top clients by ticket count, breaking ties by lowest id.

    ``share`` is the client's proportion of the team's tickets, excluding those without a client.
    """
    return teams.find_top_clients(read_table(spark, tables, "lake_rows"), places)


def request_terms_per_team(
    spark: SparkSession, tables: str, places: int = 20
) -> DataFrame:
    """Find the terms typical of each team's requests, as candidates for routing rules.

    A term has at least three letters and counts once per ticket. It is typical of a team if that
    team receives more than half of the tickets containing it.
    """
    return teams.find_typical_terms(read_table(spark, tables, "lake_rows"), places)


def client_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each client's ticket volume, most common ticket type and contact interval.

    The interval is the exact median time between the client's tickets, in microseconds.
    """
    return clients.build_profiles(read_table(spark, tables, "lake_rows"))


def repeat_contacts(spark: SparkSession, tables: str) -> DataFrame:
    """Find follow-up tickets created within a day, and flag priority escalations.

    Each row pairs a ticket with the previous one for the same feed, client and type.
    """
    return clients.find_follow_ups(read_table(spark, tables, "lake_rows"))


def incident_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group tickets into incidents based on follow-ups and concurrent critical reports.

    Tickets in a feed are linked if the same client created them within a day, or if they are
    critical, of the same type and within 30 minutes of each other. An incident is a connected
    component of this graph, identified by its minimum ticket id.
    """
    return clients.group_into_incidents(read_table(spark, tables, "lake_rows"))
