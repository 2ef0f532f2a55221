"""Routing, validation and fingerprinting expressions over the six ticket columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlake.functions.text import is_blank
from ticketlake.functions.times import micros_between, parse_iso
from ticketlake.model import (
    CLIENT_ID_RANGE,
    CRITICAL,
    DEFAULT_TEAM,
    PRIORITIES,
    TEAM_BY_TYPE,
    TEAMS,
    TICKET_FIELDS,
    TICKET_TYPES,
)

_UUID_V4_PATTERN = (
    r"\A[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"
)


def support_team(
    routes: Mapping[str, str] = TEAM_BY_TYPE, default: str = DEFAULT_TEAM
) -> Column:
    """Map the ticket type to a team by exact match, including case, accents and whitespace."""
    matches = [
        F.when(F.col("type") == ticket_type, team)
        for ticket_type, team in routes.items()
    ]
    return F.coalesce(*matches, F.lit(default)).alias("support_team")


def team_counts() -> list[Column]:
    """Return one aggregate per team that counts its rows, aliased to the team's short name."""
    return [
        F.count_if(F.col("support_team") == team).alias(name)
        for name, team in TEAMS.items()
    ]


def is_critical() -> Column:
    """Return whether the ticket has the highest priority. The result is never null."""
    return F.col("priority").eqNullSafe(CRITICAL)


def critical_count() -> Column:
    """Return an aggregate that counts critical tickets."""
    return F.count_if(is_critical()).alias("critical")


def priority_level() -> Column:
    """Map the priority to a level from 1 (lowest) to 4 (highest), or null if unknown."""
    return F.nullifzero(F.array_position(F.lit(list(PRIORITIES)), F.col("priority")))


def created_at() -> Column:
    """Parse ``creation_date`` as a timestamp, or return null if it is invalid."""
    return parse_iso(F.col("creation_date")).alias("created_at")


def latency_us() -> Column:
    """Return creation-to-storage latency in microseconds, or null if the date is invalid."""
    return micros_between(created_at(), F.col("last_processed_at")).alias("latency_us")


def fingerprint(*columns: Column | str) -> Column:
    """Hash the columns to a 16-byte digest, to compare rows without shuffling their full text.

    Values are length-prefixed to distinguish nulls, empty strings and different column boundaries.
    """
    parts = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts += [F.coalesce(F.octet_length(text), F.lit(-1)).cast("string"), text]
    return F.unhex(F.sha2(F.concat_ws(":", *parts), 256).substr(1, 32))


def field_validation_rules() -> dict[str, Column]:
    """Return the validation predicate for each field. Null fields can yield a null predicate."""
    return {
        "ticket_id": F.col("ticket_id").rlike(_UUID_V4_PATTERN),
        "client_id": F.col("client_id").between(*CLIENT_ID_RANGE),
        "creation_date": created_at().isNotNull(),
        "request": ~is_blank(F.col("request")),
        "type": F.col("type").isin(*TICKET_TYPES),
        "priority": F.col("priority").isin(*PRIORITIES),
    }


def rejection_reason() -> Column:
    """Return the reason to reject a decoded message from the lake, or null if it is valid."""
    return (
        F.when(F.zeroifnull(F.length("msg_value")) == 0, "empty")
        .when(
            F.coalesce(*(F.col(f).cast("string") for f in TICKET_FIELDS)).isNull(),
            "undecodable",
        )
        .when(F.zeroifnull(F.length("ticket_id")) == 0, "no_ticket_id")
        .when(F.col("client_id").isNull(), "no_client_id")
        .when(created_at().isNull(), "bad_creation_date")
    )
