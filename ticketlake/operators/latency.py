"""End-to-end latency from ticket creation to ingestion into the lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.tickets import latency_us
from ticketlake.operators.ordering import Ordering
from ticketlake.operators.series import percentile, rank_values
from ticketlake.operators.tickets import first_tickets


def compute_daily_percentiles(
    lake: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Compute exact latency percentiles per feed and processing day, including negative values."""
    group_keys = ["feed_id", "processed_day"]
    derived_cols = (
        F.col("last_processed_at").cast("date").alias("processed_day"),
        latency_us(),
    )
    tickets = first_tickets(lake, "feed_id", *derived_cols).dropna(subset="latency_us")
    ordering = Ordering.fit(
        lake.select("*", *derived_cols), group_keys, ["latency_us", "row_id"]
    )
    return (
        rank_values(tickets, ordering)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("tickets"),
            F.count_if(F.col("latency_us") < 0).alias("negative"),
            *(
                percentile("latency_us", percent).alias(f"p{percent}_us")
                for percent in percentiles
            ),
            F.max("latency_us").alias("max_us"),
        )
    )
