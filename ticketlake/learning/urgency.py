"""Score ticket urgency from the ticket type and request text."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.learning.features import (
    tokenize_request,
    assign_split,
    build_training_set,
    with_features,
)
from ticketlake.model import PRIORITIES, URGENT_PRIORITIES
from ticketlake.operators.tickets import first_tickets

_NUM_FEATURES = 2**14


def featurize(tickets: DataFrame) -> DataFrame:
    """Add the ``features`` column for ``UrgencyScorer`` to a batch or streaming DataFrame."""
    type_term = F.concat(F.lit("type="), F.coalesce("type", F.lit("")))
    return with_features(
        tickets, F.array_append(tokenize_request(), type_term), _NUM_FEATURES
    )


def labelled_tickets(lake: DataFrame) -> DataFrame:
    """Return each ticket's features, ``split`` and ``is_urgent`` (null for unknown priorities)."""
    priority = F.col("priority")
    is_urgent = F.when(priority.isin(*PRIORITIES), priority.isin(*URGENT_PRIORITIES))
    tickets = featurize(
        first_tickets(lake, "request", "type", is_urgent.alias("is_urgent"))
    )
    return tickets.select(
        "ticket_id", assign_split(F.col("is_urgent")), "is_urgent", "features"
    )


class UrgencyScorer:
    """A logistic regression model over the ticket type and request tokens."""

    def __init__(self, model: LogisticRegressionModel):
        self._model = model

    @classmethod
    def train(cls, tickets: DataFrame) -> "UrgencyScorer":
        """Fit the model on the ``train`` split of ``labelled_tickets``."""
        examples = build_training_set(
            tickets, F.col("is_urgent").cast("bigint"), 2, _NUM_FEATURES
        )
        estimator = LogisticRegression(
            maxIter=20, regParam=0.001, standardization=False
        )
        return cls(estimator.fit(examples))

    @classmethod
    def load(cls, path: str) -> "UrgencyScorer":
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        self._model.save(path)

    def predict(self, tickets: DataFrame) -> DataFrame:
        """Replace ``features`` with ``score``, the estimated probability of being urgent."""
        score = vector_to_array("probability")[1].alias("score")
        return self._model.transform(tickets).select(
            *tickets.drop("features").columns, score
        )
