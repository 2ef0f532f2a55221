"""Predict the support team from the request text alone."""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.tickets import support_team
from ticketlake.learning.features import (
    tokenize_request,
    assign_split,
    build_training_set,
    with_features,
)
from ticketlake.model import TEAMS, TICKET_TYPES
from ticketlake.operators.tickets import first_tickets

_NUM_FEATURES = 2**15
_TEAM_NAMES = list(TEAMS.values())


def featurize(tickets: DataFrame) -> DataFrame:
    """Add the ``features`` column for ``TeamRouter`` to a batch or streaming DataFrame."""
    return with_features(tickets, tokenize_request(), _NUM_FEATURES)


def build_labelled_tickets(lake: DataFrame) -> DataFrame:
    """Return each ticket's features, ``split`` and ``known_team`` (null for unknown types)."""
    known_team = F.when(F.col("type").isin(*TICKET_TYPES), support_team()).alias(
        "known_team"
    )
    tickets = featurize(first_tickets(lake, "request", known_team))
    return tickets.select(
        "ticket_id", assign_split(F.col("known_team")), "known_team", "features"
    )


class TeamRouter:
    """A naive Bayes classifier over request tokens, trained in a single pass."""

    def __init__(self, model: NaiveBayesModel):
        self._model = model

    @classmethod
    def train(cls, tickets: DataFrame) -> "TeamRouter":
        """Fit the model on the ``train`` split of ``build_labelled_tickets``."""
        label = F.array_position(F.lit(_TEAM_NAMES), F.col("known_team")) - 1
        examples = build_training_set(tickets, label, len(_TEAM_NAMES), _NUM_FEATURES)
        return cls(NaiveBayes(smoothing=0.1).fit(examples))

    @classmethod
    def load(cls, path: str) -> "TeamRouter":
        return cls(NaiveBayesModel.load(path))

    def save(self, path: str) -> None:
        self._model.save(path)

    def predict(self, tickets: DataFrame) -> DataFrame:
        """Replace ``features`` with ``predicted_team`` and its probability, ``confidence``."""
        return self._model.transform(tickets).select(
            *tickets.drop("features").columns,
            F.get(F.lit(_TEAM_NAMES), F.col("prediction").cast("int")).alias(
                "predicted_team"
            ),
            F.array_max(vector_to_array("probability")).alias("confidence"),
        )
