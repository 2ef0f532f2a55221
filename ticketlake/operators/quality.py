"""Data quality validation, profiling and cleaning for ticket fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.json_values import (
    field_name,
    parse_object_fields,
    outline,
    value_kind,
)
from ticketlake.functions.text import is_blank, canonicalize_label, tidy
from ticketlake.functions.tickets import created_at, field_validation_rules, fingerprint
from ticketlake.model import PRIORITIES, TEAM_BY_TYPE, TICKET_FIELDS, TICKET_TYPES

CLEAN_SCHEMA = (
    "row_id bigint, feed_id bigint, ticket_id string, client_id int, created_at timestamp_ntz, "
    "request string, type string, priority string"
)

_JSON_KINDS = {"string": "string", "int": "integer"}


def find_violations(lake: DataFrame) -> DataFrame:
    """Return one row per lake row and failed validation rule."""
    violations = {
        name: ~check.eqNullSafe(True)
        for name, check in field_validation_rules().items()
    }
    violations["future"] = created_at() > F.col("last_processed_at")
    rules = F.array(
        *(F.when(condition, name) for name, condition in violations.items())
    )
    return lake.select("row_id", F.explode(rules).alias("rule"), "feed_id").dropna(
        subset="rule"
    )


def clean(lake: DataFrame) -> DataFrame:
    """Drop rows without a ticket id, parse creation times, and normalize requests and labels."""
    return lake.filter(F.col("ticket_id").isNotNull()).select(
        "row_id",
        "feed_id",
        "ticket_id",
        "client_id",
        created_at(),
        tidy(F.col("request")).alias("request"),
        canonicalize_label(F.col("type"), TICKET_TYPES).alias("type"),
        canonicalize_label(F.col("priority"), PRIORITIES).alias("priority"),
    )


def profile_fields(lake: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts and length ranges per field and processing day."""
    day = F.col("last_processed_at").cast("date").alias("processed_day")
    value, count = F.col("value"), F.col("count")
    # Group by each value's hash, length and blank flag to avoid shuffling request text.
    metrics = (
        fingerprint(value),
        F.length(value).alias("length"),
        is_blank(value).alias("blank"),
    )
    value_counts = (
        lake.select(day, *(F.col(name).cast("string") for name in TICKET_FIELDS))
        .unpivot("processed_day", list(TICKET_FIELDS), "field", "value")
        .groupBy("processed_day", "field", *metrics)
        .count()
    )
    is_null = F.col("length").isNull()
    return value_counts.groupBy("processed_day", "field").agg(
        F.sum(count).alias("row_count"),
        F.sum(F.when(is_null, count).otherwise(0)).alias("null_count"),
        F.sum(F.when(F.col("blank"), count).otherwise(0)).alias("blank_count"),
        F.count("length").alias("distinct_count"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Profile payload field names and JSON types, flagging whether each matches the schema."""
    schema_fields = [
        f"{json_type} {name}"
        for name, declared_type in TICKET_FIELDS.items()
        for json_type in (_JSON_KINDS[declared_type], "null")
    ]
    payload_shape = outline(F.col("msg_value").cast("string")).alias("outline")
    shape_stats = messages.groupBy("feed_id", payload_shape).agg(
        F.count("*").alias("messages"),
        F.min("msg_time").alias("first_seen"),
        F.max("msg_time").alias("last_seen"),
    )
    field = F.col("field")
    return (
        shape_stats.withColumn(
            "field", F.explode(parse_object_fields(F.col("outline")))
        )
        .groupBy(
            field_name(field).alias("field_name"), value_kind(field).alias("value_kind")
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.count_distinct("feed_id").alias("feed_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn(
            "expected", F.concat_ws(" ", "value_kind", "field_name").isin(schema_fields)
        )
    )


def find_unknown_types(lake: DataFrame, max_edits: int = 3) -> DataFrame:
    """Find unknown ticket types and suggest the closest known type within ``max_edits``, if any."""
    normalized_type = F.lower(F.trim("type"))
    candidates = [
        F.struct(
            F.levenshtein(normalized_type, F.lit(known_type.lower())).alias("distance"),
            F.lit(index).alias("place"),
            F.lit(known_type).alias("type"),
        )
        for index, known_type in enumerate(TICKET_TYPES)
    ]
    best_match = F.when(F.col("nearest.distance") <= max_edits, F.col("nearest"))
    return (
        lake.filter(~F.col("type").isin(*TICKET_TYPES))
        .groupBy("type")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("feed_id").alias("feed_count"),
        )
        .withColumn("nearest", F.least(*candidates))
        .select(
            "type",
            "row_count",
            "feed_count",
            best_match["type"].alias("suggested_type"),
            best_match["distance"].alias("distance"),
            best_match["type"].isin(*TEAM_BY_TYPE).eqNullSafe(True).alias("misrouted"),
        )
    )
