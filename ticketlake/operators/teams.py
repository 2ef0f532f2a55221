"""Workload metrics for support teams.

Time-based windows run over daily or hourly counts per team, so the date range bounds their size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.text import normalize_nfc, words
from ticketlake.functions.tickets import critical_count, support_team
from ticketlake.functions.times import DAY, hour_start, micros_between
from ticketlake.model import PRIORITIES
from ticketlake.operators.messages import decode
from ticketlake.operators.selection import top_per_group
from ticketlake.operators.tickets import get_dated_tickets, first_tickets
from ticketlake.sources.scratch import materialize

_DAYS_PER_WEEK = 7
_HOURS_PER_DAY = 24


def count_messages_by_team(messages: DataFrame) -> DataFrame:
    """Count topic messages, distinct tickets and distinct clients per team."""
    counts = (
        decode(messages, "ticket_id", "client_id", "type")
        .groupBy(support_team())
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("ticket_id").alias("tickets"),
            F.count_distinct("client_id").alias("client_count"),
        )
    )
    return counts.withColumn(
        "share", F.col("messages") / messages.select(F.count("*")).scalar()
    )


def compute_priority_totals(lake: DataFrame) -> DataFrame:
    """Count tickets and distinct clients by team and priority, with ``ALL`` rows as subtotals."""
    priority = F.when(F.col("priority").isin(*PRIORITIES), F.col("priority")).otherwise(
        "OTHER"
    )
    totals = (
        first_tickets(lake, support_team(), priority.alias("priority"), "client_id")
        .groupBy("support_team", "priority", "client_id")
        .count()
        .cube("support_team", "priority")
        .agg(
            F.sum("count").alias("tickets"),
            F.count_distinct("client_id").alias("client_count"),
        )
    )
    # A cube over empty input has no grand total row, so union in a row of zeros.
    zero_total = lake.sparkSession.range(1, numPartitions=1).select(
        *map(F.lit, (None, None, 0, 0))
    )
    return (
        totals.union(zero_total)
        .groupBy("support_team", "priority")
        .agg(*(F.max(name).alias(name) for name in ("tickets", "client_count")))
        .fillna("ALL")
    )


def compute_daily_trend(lake: DataFrame) -> DataFrame:
    """Count tickets per team and creation day.

    Includes the 7-day moving average, week-over-week change and running total.
    """
    daily_counts = (
        get_dated_tickets(lake, support_team())
        .groupBy("support_team", F.col("created_at").cast("date").alias("created_day"))
        .agg(F.count("*").alias("tickets"))
    )
    window = Window.partitionBy("support_team").orderBy(F.unix_date("created_day"))

    def sum_tickets(start_offset: int, end_offset: int) -> Column:
        return F.zeroifnull(
            F.sum("tickets").over(window.rangeBetween(start_offset, end_offset))
        )

    return daily_counts.withColumns(
        {
            "mean_7d": sum_tickets(1 - _DAYS_PER_WEEK, 0) / _DAYS_PER_WEEK,
            "week_change": F.col("tickets")
            - sum_tickets(-_DAYS_PER_WEEK, -_DAYS_PER_WEEK),
            "running_total": sum_tickets(Window.unboundedPreceding, 0),
        }
    )


def compute_weekly_profile(lake: DataFrame) -> DataFrame:
    """Compute each team's total and peak hourly ticket counts for every hour of the week."""
    slot = F.weekday(F.col("hour_start").cast("date")) * _HOURS_PER_DAY + F.hour(
        "hour_start"
    )
    hourly_counts = _count_by_hour(lake).select(
        "support_team", slot.alias("slot"), "tickets"
    )
    all_slots = F.explode(
        F.sequence(F.lit(0), F.lit(_DAYS_PER_WEEK * _HOURS_PER_DAY - 1))
    )
    team_slots = (
        hourly_counts.groupBy("support_team", "slot")
        .agg(
            F.struct(
                F.sum("tickets").alias("tickets"), F.max("tickets").alias("peak")
            ).alias("n")
        )
        .groupBy("support_team")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("week"),
            F.sum("n.tickets").alias("total"),
        )
        .withColumn("slot", all_slots)
    )
    slot_stats = F.try_element_at("week", "slot")
    return team_slots.select(
        "support_team",
        (F.col("slot") / _HOURS_PER_DAY + 1).cast("int").alias("weekday"),
        (F.col("slot") % _HOURS_PER_DAY).alias("hour_of_day"),
        F.zeroifnull(slot_stats["tickets"]).alias("tickets"),
        F.zeroifnull(slot_stats["peak"]).alias("peak"),
        (F.zeroifnull(slot_stats["tickets"]) / F.col("total")).alias("share"),
    )


def detect_spikes(lake: DataFrame, min_tickets: int, factor: float) -> DataFrame:
    """Find hours with at least ``min_tickets`` and more than ``factor`` times the team's baseline.

    The baseline is the median count for the same hour over the previous seven days. The first
    week has no full baseline and is never flagged.
    """
    hourly_counts = materialize(_count_by_hour(lake))
    previous_week = (
        Window.partitionBy("support_team", F.hour("hour_start"))
        .orderBy(F.unix_date(F.col("hour_start").cast("date")))
        .rangeBetween(-_DAYS_PER_WEEK, -1)
    )
    # Hours without tickets have no row. Sort descending so these implicit zeros fall at the end.
    counts_desc = F.sort_array(F.collect_list("tickets").over(previous_week), asc=False)
    baseline = F.zeroifnull(F.get(counts_desc, _DAYS_PER_WEEK // 2))
    age_us = micros_between(
        hourly_counts.select(F.min("hour_start")).scalar(), F.col("hour_start")
    )
    return (
        hourly_counts.withColumns({"baseline": baseline, "age": age_us})
        .filter(F.col("age") >= _DAYS_PER_WEEK * DAY)
        .filter(
            (F.col("tickets") >= min_tickets)
            & (F.col("tickets") > factor * F.col("baseline"))
        )
        .drop("age")
    )


def find_top_clients(lake: DataFrame, top_n: int) -> DataFrame:
    """Return each team's ``top_n`` clients by ticket count."""
    counts = (
        first_tickets(lake, support_team(), "client_id", "priority")
        .filter(F.col("client_id").isNotNull())
        .groupBy("support_team", "client_id")
        .agg(F.count("*").alias("tickets"), critical_count())
    )
    totals = counts.groupBy("support_team").agg(F.sum("tickets").alias("total"))
    share = (F.col("tickets") / F.col("total")).alias("share")
    return (
        top_per_group(counts, ["support_team"], [F.desc("tickets"), "client_id"], top_n)
        .join(totals, "support_team")
        .select("support_team", "place", "client_id", "tickets", "critical", share)
    )


def find_typical_terms(lake: DataFrame, top_n: int, min_length: int = 3) -> DataFrame:
    """Return each team's ``top_n`` typical terms by ticket count.

    A term is typical of a team that receives more than half of the tickets containing it.
    """
    terms = F.array_distinct(words(F.col("request"), min_length))
    counts = (
        first_tickets(
            lake, support_team(), normalize_nfc(F.col("request")).alias("request")
        )
        .select("support_team", F.explode(terms).alias("term"))
        .groupBy("support_team", "term")
        .agg(F.count("*").alias("tickets"))
    )
    share = F.col("tickets") / F.sum("tickets").over(Window.partitionBy("term"))
    typical = counts.withColumn("team_share", share).filter(F.col("team_share") > 0.5)
    return top_per_group(
        typical, ["support_team"], [F.desc("tickets"), "term"], top_n
    ).select("support_team", "place", "term", "tickets", "team_share")


def _count_by_hour(lake: DataFrame) -> DataFrame:
    return (
        get_dated_tickets(lake, support_team())
        .groupBy("support_team", hour_start(F.col("created_at")).alias("hour_start"))
        .agg(F.count("*").alias("tickets"))
    )
