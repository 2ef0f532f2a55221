"""Ticket routing using ranked, effective-dated rules instead of the built-in mapping."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.tickets import support_team
from ticketlake.functions.times import JSON_TIMESTAMP_OPTIONS
from ticketlake.limits import MAX_RULE_BYTES
from ticketlake.model import DEFAULT_TEAM
from ticketlake.operators.tickets import first_tickets


def apply_rules(lake: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule_id`` and ``target_team`` from the first matching rule in effect at storage time.

    Null conditions and validity dates always match. Rules are ordered by ascending rank, then id,
    and unmatched tickets go to the default team. The rules are embedded as a literal to avoid a
    shuffle. Raises ``ValueError`` if their serialized size exceeds ``MAX_RULE_BYTES``.
    """
    matched_rule = F.get(F.filter(_ranked(rules), _matches_rule), 0)
    team = F.coalesce(F.col("winner.target_team"), F.lit(DEFAULT_TEAM)).alias(
        "target_team"
    )
    return lake.withColumn("winner", matched_rule).select(
        *lake.columns, "winner.rule_id", team
    )


def compute_routing_impact(lake: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute how rules with no end date would redistribute each built-in team's tickets."""
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    open_rules = rules.filter(F.col("valid_to").isNull()).withColumn(
        "valid_from", null_timestamp
    )
    new_team = F.col("target_team").alias("new_team")
    routing_counts = (
        first_tickets(apply_rules(lake, open_rules), support_team(), new_team)
        .groupBy("support_team", "new_team")
        .agg(F.count("*").alias("tickets"))
    )
    team_total = F.sum("tickets").over(Window.partitionBy("support_team"))
    return routing_counts.withColumn("share", F.col("tickets") / team_total)


def _ranked(rules: DataFrame) -> Column:
    """Return the rules as a constant array sorted by rank, then id."""
    sort_cols = ("rule_rank", "rule_id")
    reordered = rules.select(*sort_cols, *rules.drop(*sort_cols).columns)
    size = reordered.agg(
        F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct("*")))))
    ).first()[0]
    if size > MAX_RULE_BYTES.of(rules.sparkSession):
        raise ValueError(
            f"the rules take {size} bytes; raise {MAX_RULE_BYTES.setting} to use them"
        )
    array_df = reordered.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("rules"))
    rules_json = array_df.select(F.to_json("rules", JSON_TIMESTAMP_OPTIONS)).first()[0]
    return F.from_json(
        F.lit(rules_json), array_df.schema["rules"].dataType, JSON_TIMESTAMP_OPTIONS
    )


def _matches_rule(rule: Column) -> Column:
    stored_at = F.col("last_processed_at")
    return (
        (rule.match_type.isNull() | rule.match_type.eqNullSafe(F.col("type")))
        & (
            rule.match_priority.isNull()
            | rule.match_priority.eqNullSafe(F.col("priority"))
        )
        & (rule.valid_from.isNull() | (stored_at >= rule.valid_from))
        & (rule.valid_to.isNull() | (stored_at < rule.valid_to))
        & (rule.match_text.isNull() | F.col("request").contains(rule.match_text))
    )
