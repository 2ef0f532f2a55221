"""Serialize and deserialize tickets as keyed JSON messages, in batch or streaming queries."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.json_values import integer_or_null
from ticketlake.functions.tickets import support_team
from ticketlake.functions.times import format_iso_timestamp
from ticketlake.model import DEFAULT_TEAM, POSITION, TEAM_BY_TYPE, TICKET_FIELDS

LAKE_COLUMNS = (*POSITION, *TICKET_FIELDS, "support_team", "last_processed_at")

_CORRUPT_RECORD_COLUMN = "_flawed_message"


def outbox_to_tickets(outbox: DataFrame) -> DataFrame:
    """Convert outbox entries to the ticket schema by formatting the creation time as a string."""
    return outbox.withColumn(
        "creation_date", format_iso_timestamp(F.col("created_at"))
    ).drop("created_at")


def message_key() -> Column:
    """Encode the client id as a decimal UTF-8 key, keeping a client's tickets in one partition."""
    return F.col("client_id").cast("string").cast("binary")


def has_key() -> Column:
    """Check that the message key is neither null nor empty. The result is never null."""
    return F.zeroifnull(F.length("msg_key")) > 0


def encode(tickets: DataFrame) -> DataFrame:
    """Add ``msg_key`` and serialize the ticket to ``msg_value`` as UTF-8 JSON, keeping nulls."""
    value = F.to_json(F.struct(*TICKET_FIELDS), {"ignoreNullFields": "false"})
    return tickets.withColumns(
        {"msg_key": message_key(), "msg_value": value.cast("binary")}
    )


def decode(messages: DataFrame, *fields: str) -> DataFrame:
    """Parse ``msg_value`` and add the requested ticket ``fields``, or all six by default.

    Every message yields one row, and malformed input never raises. A value that isn't a JSON object
    yields nulls, and a ``client_id`` that isn't a 32-bit integer nulls only that field.
    """
    fields = fields or tuple(TICKET_FIELDS)
    schema = ", ".join(
        [
            *(f"{name} {TICKET_FIELDS[name]}" for name in fields),
            f"{_CORRUPT_RECORD_COLUMN} string",
        ]
    )
    payload = F.col("msg_value").cast("string")
    parsed = F.from_json(
        payload, schema, {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    )
    # The generator blocks predicate pushdown, so filters never cause the JSON to be parsed twice.
    tickets = messages.select("*", F.inline(F.array(parsed)))
    if "client_id" in fields:
        tickets = tickets.withColumn("client_id", _last_client_id(payload))
    # After a syntax error inside a string, Spark may still return the fields before it.
    is_object = (
        F.col(_CORRUPT_RECORD_COLUMN).isNull()
        | F.json_object_keys(_CORRUPT_RECORD_COLUMN).isNotNull()
    )
    flagged = tickets.withColumn(_CORRUPT_RECORD_COLUMN, ~is_object)
    valid_fields = {
        name: F.when(~F.col(_CORRUPT_RECORD_COLUMN), F.col(name)) for name in fields
    }
    return flagged.withColumns(valid_fields).drop(_CORRUPT_RECORD_COLUMN)


def route_and_stamp(
    tickets: DataFrame,
    routes: Mapping[str, str] = TEAM_BY_TYPE,
    default: str = DEFAULT_TEAM,
) -> DataFrame:
    """Add ``support_team`` and set ``last_processed_at`` to the query or micro-batch timestamp."""
    return tickets.withColumns(
        {
            "support_team": support_team(routes, default),
            "last_processed_at": F.current_timestamp(),
        }
    )


def _last_client_id(payload: Column) -> Column:
    """Return the last ``client_id`` in the payload, or null if it is not an integer.

    With duplicate JSON keys, ``from_json`` keeps the last value that matches the type instead.
    The results can only differ for corrupt records, so only those are parsed again.
    """
    skip_reparse = F.col(_CORRUPT_RECORD_COLUMN).isNull() | F.col("client_id").isNull()
    last_value = F.from_json(payload, "client_id variant")["client_id"]
    return F.when(skip_reparse, F.col("client_id")).otherwise(
        integer_or_null(last_value, "int")
    )
