"""Jobs that train and apply machine learning models on ticket data."""

from pyspark.sql import DataFrame, SparkSession

from ticketlake.learning import forecast, segments, team_routing, themes, urgency
from ticketlake.learning.shelf import ModelRegistry
from ticketlake.plans.defaults import resolve_data_dir
from ticketlake.sources.scratch import materialize
from ticketlake.sources.tables import read_table, stream_table
from ticketlake.streaming.triage import read_suggestions, start_triage

_ROUTER_MODEL_NAME = "team_router"
_SCORER_MODEL_NAME = "urgency_scorer"


def learned_team_routing(
    spark: SparkSession, tables: str, data_dir: str | None = None
) -> DataFrame:
    """Train and save a routing model on request text, then predict a team for every ticket.

    The model is fitted on the ``train`` split only, with ``test`` held out for evaluation. It is
    intended for the ``unlabelled`` tickets, whose type is missing or unknown.
    """
    tickets = materialize(
        team_routing.build_labelled_tickets(read_table(spark, tables, "lake_rows"))
    )
    router = team_routing.TeamRouter.train(tickets)
    _get_model_store(spark, data_dir, _ROUTER_MODEL_NAME).add(router)
    return router.predict(tickets)


def learned_urgency_score(
    spark: SparkSession, tables: str, data_dir: str | None = None
) -> DataFrame:
    """Train and save an urgency model, then score every ticket.

    The ``score`` is the probability of a high or critical priority, given the request text and
    type. The model is fitted on the ``train`` split only, and is intended to triage tickets whose
    priority is missing or understated.
    """
    tickets = materialize(
        urgency.labelled_tickets(read_table(spark, tables, "lake_rows"))
    )
    scorer = urgency.UrgencyScorer.train(tickets)
    _get_model_store(spark, data_dir, _SCORER_MODEL_NAME).add(scorer)
    return scorer.predict(tickets)


def learned_stream_triage(
    spark: SparkSession, tables: str, data_dir: str | None = None
) -> DataFrame:
    """Suggest a team or urgency score for streamed tickets with no known type or priority.

    Uses the latest saved models in the data directory, training any missing model first.
    """
    base_dir = resolve_data_dir(spark, data_dir)
    router_registry = _get_model_store(spark, base_dir, _ROUTER_MODEL_NAME)
    scorer_registry = _get_model_store(spark, base_dir, _SCORER_MODEL_NAME)
    if not router_registry.newest_path():
        learned_team_routing(spark, tables, base_dir)
    if not scorer_registry.newest_path():
        learned_urgency_score(spark, tables, base_dir)
    start_triage(
        stream_table(spark, tables, "topic_messages"),
        team_routing.TeamRouter.load(router_registry.newest_path()),
        urgency.UrgencyScorer.load(scorer_registry.newest_path()),
        f"{base_dir}/triage",
        f"{base_dir}/triage_checkpoint",
    ).awaitTermination()
    return read_suggestions(spark, f"{base_dir}/triage")


def learned_volume_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Backtest each team's hourly volume forecast on the topic's last week, using earlier weeks.

    The result includes the ``actual`` counts so that forecast accuracy can be evaluated.
    """
    return forecast.backtest_last_week(read_table(spark, tables, "topic_messages"))


def learned_client_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster clients into four segments by how their tickets are distributed across teams.

    Only clients with at least five tickets are included, with each team's share of their tickets
    as the features. The segments allow similar accounts to be served together.
    """
    return segments.segment_clients(read_table(spark, tables, "lake_rows"))


def learned_request_themes(spark: SparkSession, tables: str) -> DataFrame:
    """Extract recurring phrases for each ticket type as candidate subcategories.

    Each ``theme`` has its number of ``mentions``, the most common known ticket type and its share,
    and the number of mentions in ``untyped`` tickets, which the theme could help classify.
    """
    return themes.find_themes(read_table(spark, tables, "lake_rows"))


def _get_model_store(
    spark: SparkSession, data_dir: str | None, model_name: str
) -> ModelRegistry:
    return ModelRegistry(
        spark, f"{resolve_data_dir(spark, data_dir)}/models/{model_name}"
    )
