"""Recover tickets from quarantined messages whose errors have a straightforward fix."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.tickets import created_at, rejection_reason
from ticketlake.functions.times import as_utc, format_iso_timestamp, parse_iso
from ticketlake.model import CLIENT_ID_RANGE, LAKE_SCHEMA, POSITION
from ticketlake.operators.messages import LAKE_COLUMNS, decode, route_and_stamp
from ticketlake.sources.stored import AppendTable

_SCHEMA = f"{LAKE_SCHEMA}, reason string, repairs string"

# Alternative creation date formats used by publishers: day-first, or with a time zone.
_DAY_FIRST_PATTERN = r"\A(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z"
_ZONED_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
)


def repair(quarantine: DataFrame) -> DataFrame:
    """Repair quarantined messages and return those that pass validation, routed and timestamped.

    ``repairs`` lists the fixes applied: a single-element array is ``unwrapped``, a client id is
    ``unquoted`` or taken ``from_key``, and a date is ``reformatted`` or set to the ``send_time``.
    Ticket ids are never generated, so messages without one are not recovered.
    """
    payload = F.col("msg_value").cast("string")
    element = F.when(
        F.json_array_length(payload) == 1, F.from_json(payload, "array<string>")[0]
    )
    unwrapped = quarantine.select(
        *POSITION,
        "reason",
        "msg_time",
        "msg_key",
        F.coalesce(element.cast("binary"), "msg_value").alias("msg_value"),
        F.when(element.isNotNull(), "unwrapped").alias("wrapping"),
    )
    client = _coalesce_repairs(
        F.col("client_id"),
        unquoted=_parse_client_id(
            F.from_json(payload, "client_id string")["client_id"]
        ),
        from_key=_parse_client_id(F.col("msg_key").cast("string")),
    )
    date = _coalesce_repairs(
        F.when(created_at().isNotNull(), F.col("creation_date")),
        reformatted=format_iso_timestamp(_parse_date_lenient(F.col("creation_date"))),
        send_time=format_iso_timestamp(F.col("msg_time")),
    )
    repaired = (
        decode(unwrapped)
        .withColumns({"client": client, "date": date})
        .withColumns(
            {"client_id": F.col("client.value"), "creation_date": F.col("date.value")}
        )
        .filter(rejection_reason().isNull())
    )
    repairs = F.concat_ws(",", "wrapping", "client.cure", "date.cure").alias("repairs")
    return route_and_stamp(repaired).select(*LAKE_COLUMNS, "reason", repairs)


class RecoveredTickets:
    """Repaired tickets, one row per message. Stored separately because some values are inferred."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(spark, path, _SCHEMA)

    def take_from(self, quarantine: DataFrame) -> None:
        """Append the repairable messages that have not already been recovered."""
        self._table.append(
            repair(quarantine).join(self.read(), list(POSITION), "left_anti")
        )

    def read(self) -> DataFrame:
        return self._table.read()


def _coalesce_repairs(original: Column, **repairs: Column) -> Column:
    """Coalesce ``original`` and ``repairs`` to a struct of ``value`` and repair name (``cure``)."""
    candidates = [
        F.when(
            value.isNotNull(), F.struct(value.alias("value"), F.lit(name).alias("cure"))
        )
        for name, value in {None: original, **repairs}.items()
    ]
    return F.coalesce(*candidates)


def _parse_client_id(raw_id: Column) -> Column:
    client_id = F.when(raw_id.rlike(r"\A\d+\z"), raw_id.try_cast("int"))
    return F.when(client_id.between(*CLIENT_ID_RANGE), client_id)


def _parse_date_lenient(date: Column) -> Column:
    return F.coalesce(
        parse_iso(F.replace(date, F.lit(" "), F.lit("T"))),
        parse_iso(F.regexp_replace(date, _DAY_FIRST_PATTERN, "$3-$2-$1T$4:00")),
        F.when(
            date.rlike(_ZONED_TIMESTAMP_PATTERN), as_utc(date.try_cast("timestamp_ltz"))
        ),
    )
