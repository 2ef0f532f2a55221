"""Forecast each team's hourly volume from its share of messages and weekly seasonality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.tickets import support_team
from ticketlake.operators.messages import decode
from ticketlake.sources.scratch import materialize

_DAYS_PER_WEEK = 7
_HOURS_PER_DAY = 24


def aggregate_hourly_volumes(messages: DataFrame) -> DataFrame:
    """Count ``messages`` by team and by the ``day`` and ``hour`` they were sent."""
    day = F.col("msg_time").cast("date").alias("day")
    hour = F.hour("msg_time").alias("hour")
    grouped = decode(messages, "type").groupBy(support_team(), day, hour)
    return grouped.agg(F.count("*").alias("messages"))


def forecast_week(volumes: DataFrame, start_date: Column) -> DataFrame:
    """Forecast seven days starting at the literal ``start_date``, using only earlier volumes.

    Each hourly forecast is the weekday's median volume, which is robust to incidents, times the
    hour's share of daily volume, times the team's share of all messages. Seasonality is pooled
    across teams because small teams have too little data to estimate their own. Weeks are weighted
    by message count, so outlier dates and the empty days around them don't skew the forecast.
    """
    history = volumes.filter(F.col("day") < start_date)
    share = F.sum("messages") / history.select(F.sum("messages")).scalar()
    team_shares = history.groupBy("support_team").agg(share.alias("team_share"))
    hour_shares = history.groupBy("hour").agg(share.alias("hour_share"))

    daily_volumes = _aggregate_daily_volumes(history, start_date)
    by_weekday = daily_volumes.groupBy(F.weekday("day").alias("weekday"))
    by_weekday = by_weekday.agg(
        F.percentile("messages", 0.5, F.col("weight")).alias("usual")
    )
    # Weekdays missing from the history fall back to the weighted mean of all days.
    weighted_mean = F.sum(F.col("messages").cast("double") * F.col("weight")) / F.sum(
        "weight"
    )
    baseline_volume = F.coalesce("usual", daily_volumes.select(weighted_mean).scalar())

    forecast = baseline_volume * F.zeroifnull("hour_share") * F.col("team_share")
    return (
        team_shares.withColumn(
            "day", F.explode(F.sequence(start_date, start_date + (_DAYS_PER_WEEK - 1)))
        )
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_DAY - 1))))
        .withColumn("weekday", F.weekday("day"))
        .join(hour_shares, "hour", "left")
        .join(by_weekday, "weekday", "left")
        .select("support_team", "day", "hour", forecast.alias("forecast"))
    )


def _aggregate_daily_volumes(history: DataFrame, start_date: Column) -> DataFrame:
    """Count ``messages`` for each day of non-empty weeks, with the weekly total as ``weight``."""
    day_offset = F.pmod(F.date_diff("day", start_date), _DAYS_PER_WEEK)
    by_week = history.groupBy(F.date_sub("day", day_offset).alias("start"))
    week_dates = F.explode(F.sequence("start", F.col("start") + (_DAYS_PER_WEEK - 1)))
    return (
        by_week.agg(F.sum("messages").alias("weight"))
        .select(week_dates.alias("day"), "weight")
        .filter(F.col("day") >= history.select(F.min("day")).scalar())
        .join(
            history.groupBy("day").agg(F.sum("messages").alias("messages")),
            "day",
            "left",
        )
        .fillna(0, "messages")
    )


def backtest_last_week(messages: DataFrame) -> DataFrame:
    """Forecast the last seven days from earlier messages and join the ``actual`` counts."""
    volumes = materialize(aggregate_hourly_volumes(messages))
    start_date = volumes.select(F.date_sub(F.max("day"), _DAYS_PER_WEEK - 1)).first()[0]
    hour_start = F.timestamp_add("HOUR", "hour", F.col("day").cast("timestamp_ntz"))
    return (
        forecast_week(volumes, F.lit(start_date).cast("date"))
        .join(volumes, ["support_team", "day", "hour"], "left")
        .select(
            "support_team",
            hour_start.alias("hour_start"),
            F.zeroifnull("messages").alias("actual"),
            "forecast",
        )
    )
