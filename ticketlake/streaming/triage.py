"""Suggest a team and an urgency score for streamed tickets with missing or unknown labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketlake.functions.text import is_blank
from ticketlake.learning import team_routing, urgency
from ticketlake.model import POSITION, POSITION_SCHEMA, PRIORITIES, TICKET_TYPES
from ticketlake.operators.messages import decode
from ticketlake.sources.lake import read_lake
from ticketlake.streaming.sinks import start_parquet_sink

_TICKET_OUTPUT_COLUMNS = ("ticket_id", "type", "priority")
_SUGGESTION_SCHEMA = (
    f"{POSITION_SCHEMA}, ticket_id string, type string, priority string, suggested_team string, "
    "confidence double, urgency double"
)


def start_triage(
    messages_df: DataFrame,
    router: team_routing.TeamRouter,
    scorer: urgency.UrgencyScorer,
    path: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Append a suggestion for each ticket that has a request but lacks a known type or priority.

    Only missing or unknown labels get a suggestion. The query is stateless and needs no shuffle.
    """
    lacks_type = ~F.col("type").isin(*TICKET_TYPES).eqNullSafe(True)
    lacks_priority = ~F.col("priority").isin(*PRIORITIES).eqNullSafe(True)
    tickets_df = decode(messages_df, *_TICKET_OUTPUT_COLUMNS, "request")
    candidates_df = tickets_df.filter(
        (lacks_type | lacks_priority) & ~is_blank(F.col("request"))
    )
    routed_df = router.predict(team_routing.featurize(candidates_df))
    suggestions_df = scorer.predict(urgency.featurize(routed_df)).select(
        *POSITION,
        *_TICKET_OUTPUT_COLUMNS,
        F.when(lacks_type, F.col("predicted_team")).alias("suggested_team"),
        F.when(lacks_type, F.col("confidence")).alias("confidence"),
        F.when(lacks_priority, F.col("score")).alias("urgency"),
    )
    return start_parquet_sink(suggestions_df, path, checkpoint, trigger)


def read_suggestions(spark: SparkSession, path: str) -> DataFrame:
    """Read the suggestions committed by a triage query."""
    return read_lake(spark, path, _SUGGESTION_SCHEMA)
