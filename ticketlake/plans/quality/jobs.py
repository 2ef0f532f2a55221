"""Jobs that validate, profile and clean tickets."""

from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators import quality
from ticketlake.operators.tickets import find_conflicting_duplicates
from ticketlake.plans.defaults import resolve_data_dir
from ticketlake.sources.stored import SnapshotTable
from ticketlake.sources.tables import read_table


def ticket_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Return every validation rule violation in the lake.

    Each ``rule`` is named after its field, which must be present and well-formed. The ``future``
    rule flags tickets whose creation time is later than their processing time.
    """
    return quality.find_violations(read_table(spark, tables, "lake_rows"))


def clean_tickets(
    spark: SparkSession, tables: str, data_dir: str | None = None
) -> DataFrame:
    """Write a typed copy of the lake with normalized labels and request text.

    Label matching ignores case, accents and surrounding whitespace; unmatched labels become null.
    Rows without a ticket id are dropped. The lake itself isn't modified.
    """
    path = f"{resolve_data_dir(spark, data_dir)}/clean_tickets"
    clean_table = SnapshotTable(spark, path, quality.CLEAN_SCHEMA)
    clean_table.replace(quality.clean(read_table(spark, tables, "lake_rows")))
    return clean_table.read()


def lake_field_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each field by day to detect drift in nulls, blanks or lengths.

    Rows are grouped by processing date. Distinct counts are exact, and lengths are in code points.
    """
    return quality.profile_fields(read_table(spark, tables, "lake_rows"))


def payload_schema_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the payload fields that publishers send, including those that the ingest drops.

    Returns one row per top-level field name and JSON type. A row is ``expected`` if the field is in
    the ticket schema and its JSON type either matches the schema or is null.
    """
    return quality.profile_payload_fields(read_table(spark, tables, "topic_messages"))


def unknown_type_report(spark: SparkSession, tables: str) -> DataFrame:
    """List unknown ticket types that fall back to the default team, with suggested corrections.

    The suggestion is the closest known type within an edit distance of three. A type is
    ``misrouted`` if its suggestion would be routed to another team.
    """
    return quality.find_unknown_types(read_table(spark, tables, "lake_rows"))


def ticket_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Find tickets with conflicting duplicates, where deduplication would keep only one version.

    ``differing`` lists the columns whose values conflict.
    """
    return find_conflicting_duplicates(read_table(spark, tables, "lake_rows"))
