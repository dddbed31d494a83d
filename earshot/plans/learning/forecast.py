"""Forecast each genre's daily plays as a smoothed weekly level times a weekday profile."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.times import instant, utc_date
from earshot.operators.plays import count_plays, filter_not_null, filter_by_play_time
from earshot.period import AS_OF, LOGGED_WEEKS, WEEK
from earshot.sources.storage import materialize
from earshot.sources.tables import read_logs, read_songs

# Candidate weights of a week relative to the next one: 0 repeats the last week, 1 gives the unweighted mean.
DECAYS = (0.0, 0.25, 0.5, 0.75, 1.0)

# Prior strength: at this many plays, a genre's weekday profile has the same weight as the global profile.
PROFILE_PRIOR_PLAYS = 20_000


def forecast_daily_plays(
    logs: DataFrame, songs: DataFrame, cutoff: datetime, weeks: int = LOGGED_WEEKS - 1
) -> DataFrame:
    """Return the next seven days' actual and forecast plays for each genre played in the ``weeks`` before ``cutoff``.

    The level uses the decay factor with the lowest backtest error over the past weeks.
    """
    start_date = utc_date(instant(cutoff))
    day = F.col("day")
    plays = filter_by_play_time(logs, cutoff - weeks * WEEK, cutoff + WEEK)
    with_day = plays.withColumn("day", F.datediff(utc_date("played_at"), start_date))
    series = materialize(
        _build_time_series(
            count_plays(with_day, filter_not_null(songs, "genre"), ["day"], "genre"),
            weeks,
        )
    )
    decay, global_profile = _fit(series, weeks)

    forecast_days = series.select(
        "*", F.posexplode("actual").alias("day", "actual_plays")
    )
    prior_plays = PROFILE_PRIOR_PLAYS * F.get(F.lit(global_profile), day)
    weekday_share = (F.get("by_weekday", day) + prior_plays) / (
        F.col("history") + PROFILE_PRIOR_PLAYS
    )
    forecast = (_weighted_level(weeks, decay) * weekday_share).alias("forecast_plays")
    return forecast_days.select(
        "genre",
        F.date_add(start_date, day).alias("play_date"),
        "actual_plays",
        forecast,
    )


def _build_time_series(daily_plays: DataFrame, weeks: int) -> DataFrame:
    """Return one row per genre with history: past plays by week and by weekday, and daily actuals from day 0."""

    def sum_plays_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("play_count")).otherwise(0))

    week = F.floor(F.col("day") / WEEK.days)
    weekday = F.pmod("day", WEEK.days)
    series = daily_plays.groupBy("genre").agg(
        F.array([sum_plays_if(week == offset) for offset in range(-weeks, 0)]).alias(
            "by_week"
        ),
        F.array(
            [sum_plays_if((week < 0) & (weekday == day)) for day in range(WEEK.days)]
        ).alias("by_weekday"),
        F.array(
            [sum_plays_if((week == 0) & (weekday == day)) for day in range(WEEK.days)]
        ).alias("actual"),
        sum_plays_if(week < 0).alias("history"),
    )
    return series.where(F.col("history") > 0)


def _fit(series: DataFrame, weeks: int) -> tuple[float, list[float]]:
    """Return the best decay factor in ``DECAYS`` and each weekday's share of past plays across all genres."""
    errors, shares = series.agg(
        F.array([F.sum(_backtest_error(weeks, decay)) for decay in DECAYS]),
        F.array(
            [
                F.sum(F.col("by_weekday")[day]) / F.sum("history")
                for day in range(WEEK.days)
            ]
        ),
    ).first()
    _, decay = min(
        (round(error or 0, 6), decay) for error, decay in zip(errors, DECAYS)
    )
    return decay, [share or 0.0 for share in shares]


def _weighted_level(observed_weeks: int, decay: float) -> Column:
    """Return the exponentially weighted mean of the first ``observed_weeks`` weeks, favoring recent ones."""
    weights = [decay ** (observed_weeks - 1 - week) for week in range(observed_weeks)]
    return sum(
        F.col("by_week")[week] * weight for week, weight in enumerate(weights)
    ) / sum(weights)


def _backtest_error(weeks: int, decay: float) -> Column:
    return sum(
        (
            F.abs(F.col("by_week")[week] - _weighted_level(week, decay))
            for week in range(1, weeks)
        ),
        F.lit(0.0),
    )


def genre_play_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast each genre's daily plays for the last week from the weeks before it."""
    return forecast_daily_plays(
        read_logs(spark, data_dir), read_songs(spark, data_dir), as_of - WEEK
    )
