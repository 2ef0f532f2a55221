"""Cluster clients by the distribution of their tickets across support teams."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.tickets import support_team, team_counts
from ticketlake.model import TEAMS
from ticketlake.operators.tickets import first_tickets
from ticketlake.sources.scratch import materialize


def compute_team_shares(lake: DataFrame, min_tickets: int = 5) -> DataFrame:
    """Compute each team's share of tickets per client with at least ``min_tickets`` tickets."""
    return (
        first_tickets(lake, "client_id", support_team())
        .dropna(subset="client_id")
        .groupBy("client_id")
        .agg(F.count("*").alias("tickets"), *team_counts())
        .filter(F.col("tickets") >= min_tickets)
        .withColumns({team: F.col(team) / F.col("tickets") for team in TEAMS})
    )


def segment_clients(
    lake: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return ``compute_team_shares`` with each client's k-means cluster added as ``segment``.

    Clients with identical shares are aggregated into one weighted point. K-means can converge to a
    poor local optimum, so the lowest-cost model of ``num_runs`` runs is used.
    """
    shares = materialize(compute_team_shares(lake))
    features = array_to_vector(F.array(*TEAMS))
    points = materialize(
        shares.groupBy(*TEAMS).count().withColumn("features", features)
    )
    num_points = points.count()
    if num_points < 2:
        return shares.withColumn("segment", F.lit(0))
    # Spark fails if initialization finds fewer than k centroids, so use one init step per segment.
    k = min(num_segments, num_points)
    kmeans = KMeans(
        k=k, initSteps=num_segments, weightCol="count", predictionCol="segment"
    )
    candidates = (kmeans.setSeed(seed).fit(points) for seed in range(num_runs))
    best_model = min(candidates, key=lambda model: model.summary.trainingCost)
    return best_model.transform(shares.withColumn("features", features)).drop(
        "features"
    )
