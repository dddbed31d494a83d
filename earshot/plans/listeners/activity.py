"""Listener activity metrics: sessions, active listeners, weekly retention, night listening and concurrent plays."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.functions.times import is_in_utc_hours, instant, utc_date, week_start
from earshot.operators.plays import filter_not_null, filter_by_play_time
from earshot.operators.sequences import overlapping_plays, sessions
from earshot.period import AS_OF, LOGGED_WEEKS, WEEK
from earshot.sources.tables import read_logs

ACTIVE_SPANS_DAYS = (1, 7, 30)
MIN_HABITUAL_NIGHTS = 3


def count_active_listeners(
    logs: DataFrame, spans: tuple[int, ...] = ACTIVE_SPANS_DAYS
) -> DataFrame:
    """For each date with plays, count new listeners and exact distinct listeners in rolling windows of ``spans`` days.

    A listener is counted on a date via their most recent active day. Each active day is forward-filled
    until the listener's next one, which avoids a distinct count per window.
    """
    active_days = (
        filter_by_play_time(filter_not_null(logs, "user_id"))
        .select("user_id", utc_date("played_at").alias("day"))
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    interval_days = F.least(
        F.datediff(F.lead("day").over(user_window), "day"), F.lit(max(spans))
    )
    intervals = active_days.select(
        "day",
        interval_days.alias("reach"),
        F.lag("day").over(user_window).isNull().alias("is_first"),
    )
    interval_counts = intervals.groupBy("day", "reach").agg(
        F.count("*").alias("users"), F.count_if("is_first").alias("new")
    )

    exploded = interval_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("reach") - 1))
    )
    age = F.col("age")
    per_date = exploded.groupBy(F.date_add("day", age).alias("play_date")).agg(
        *(
            F.sum(F.when(age < span, F.col("users"))).alias(f"listeners_{span}d")
            for span in spans
        ),
        F.sum(F.when(age == 0, F.col("new"))).alias("new_listeners"),
    )
    return filter_not_null(per_date, "new_listeners")


def compute_cohort_retention(
    logs: DataFrame, as_of: datetime, weeks: int = LOGGED_WEEKS
) -> DataFrame:
    """Compute weekly retention before ``as_of``, with cohorts defined by each listener's first active week."""
    plays = filter_by_play_time(
        filter_not_null(logs, "user_id"), as_of - weeks * WEEK, as_of
    )
    active_weeks = plays.select(
        "user_id", week_start(utc_date("played_at")).alias("week")
    ).distinct()
    # The list holds at most one entry per week of the period.
    listeners = active_weeks.groupBy("user_id").agg(
        F.collect_list("week").alias("weeks")
    )
    activity_patterns = listeners.groupBy(F.array_sort("weeks").alias("weeks")).agg(
        F.count("*").alias("users")
    )

    last_week = week_start(utc_date(instant(as_of - timedelta(seconds=1))))
    cohorts = activity_patterns.withColumn("cohort_week", F.array_min("weeks"))
    max_week_offset = (F.datediff(last_week, "cohort_week") / 7).cast("int")
    grid = cohorts.withColumn(
        "weeks_later", F.explode(F.sequence(F.lit(0), max_week_offset))
    )
    is_retained = F.array_contains(
        "weeks", F.date_add("cohort_week", F.col("weeks_later") * 7)
    )
    counts = grid.groupBy("cohort_week", "weeks_later").agg(
        F.sum("users").alias("cohort_size"),
        F.sum(F.when(is_retained, F.col("users")).otherwise(0)).alias("active_users"),
    )
    return counts.withColumn("retention", F.col("active_users") / F.col("cohort_size"))


def find_habitual_night_listeners(
    logs: DataFrame, zone: str, min_nights: int = MIN_HABITUAL_NIGHTS
) -> DataFrame:
    """Return listeners with night plays on at least ``min_nights`` dates in the time zone ``zone``."""
    plays = filter_by_play_time(filter_not_null(logs, "user_id")).withColumn(
        "clock", F.from_utc_timestamp("played_at", zone)
    )
    night_date = F.when(is_in_utc_hours("clock"), utc_date("clock")).alias("night")
    per_night = plays.groupBy("user_id", night_date).agg(F.count("*").alias("plays"))
    night_plays = F.sum(F.when(F.col("night").isNotNull(), F.col("plays")))
    listener_stats = per_night.groupBy("user_id").agg(
        F.count("night").alias("night_count"),
        night_plays.alias("night_plays"),
        (night_plays / F.sum("plays")).alias("night_share"),
    )
    return listener_stats.where(F.col("night_count") >= min_nights)


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listener's plays, starting a new session after more than 30 minutes of inactivity."""
    return sessions(read_logs(spark, data_dir))


def active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active listeners and new listeners for each day."""
    return count_active_listeners(read_logs(spark, data_dir))


def weekly_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute listener retention by weekly cohort."""
    return compute_cohort_retention(read_logs(spark, data_dir), as_of)


def concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with overlapping plays, a sign of account sharing that distorts taste profiles."""
    return overlapping_plays(read_logs(spark, data_dir))


def frequent_night_owls_local(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Find habitual night listeners in the given time zone, accounting for daylight saving time."""
    return find_habitual_night_listeners(read_logs(spark, data_dir), zone)
