"""Per-user play sequences: sessionization, song transitions and overlapping plays.

A regular user's plays are sorted in one window partition. A shared account can be a hot key covering much
of the log, so its plays are first pre-aggregated and bucketed by time, and no task processes all of them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.times import DAY_SEC, time_bucket
from earshot.operators.hot_keys import split_busy
from earshot.operators.plays import MAX_PLAY_SEC, filter_not_null, filter_by_play_time
from earshot.operators.task_sizes import in_sized_tasks
from earshot.sources.storage import materialize

# Consecutive plays that start further apart than this belong to different sessions.
SESSION_GAP_SEC = 1800


def sessions(logs: DataFrame, gap_sec: int = SESSION_GAP_SEC) -> DataFrame:
    """Return one row per user session, in which consecutive plays start at most ``gap_sec`` apart.

    Hot users are sessionized from one row per time bucket, so the date range bounds the window size.
    """
    regular_plays, hot_plays = split_busy(
        filter_by_play_time(filter_not_null(logs, "user_id")), like=logs
    )
    sessionized_plays = _with_session_start(
        regular_plays.withColumn("plays", F.lit(1)), "played_at", "played_at", gap_sec
    )

    bucket_songs = materialize(
        hot_plays.groupBy(
            "user_id", _time_bucket(gap_sec).alias("slot"), "song_id"
        ).agg(
            F.min("played_at").alias("first"),
            F.max("played_at").alias("played_at"),
            F.count("*").alias("plays"),
            F.sum("duration_sec").alias("duration_sec"),
        )
    )
    buckets = bucket_songs.groupBy("user_id", "slot").agg(
        F.min("first").alias("first"), F.max("played_at").alias("last")
    )
    sessionized_buckets = _with_session_start(buckets, "first", "last", gap_sec)
    sessionized_songs = bucket_songs.drop("first").join(
        sessionized_buckets, ["user_id", "slot"]
    )
    return _aggregate_sessions(sessionized_plays).unionByName(
        _aggregate_sessions(sessionized_songs)
    )


def _time_bucket(gap_sec: int) -> Column:
    """Bucket ``played_at`` by the widest interval in which no two plays can be more than ``gap_sec`` apart."""
    return time_bucket("played_at", gap_sec + 1)


def _with_session_start(
    intervals: DataFrame, first: str, last: str, gap_sec: int
) -> DataFrame:
    window = Window.partitionBy("user_id").orderBy(first)
    is_same_session = (
        F.unix_seconds(first) - F.unix_seconds(F.lag(last).over(window)) <= gap_sec
    )
    with_starts = intervals.withColumn(
        "opened", F.when(is_same_session, None).otherwise(F.col(first))
    )
    return with_starts.withColumn("first_played", F.max("opened").over(window))


def _aggregate_sessions(sessionized: DataFrame) -> DataFrame:
    return sessionized.groupBy("user_id", "first_played").agg(
        F.max("played_at").alias("last_played"),
        F.sum("plays").alias("play_count"),
        F.count_distinct("song_id").alias("song_count"),
        F.coalesce(F.sum("duration_sec"), F.lit(0)).alias("total_sec"),
    )


def get_song_transitions(logs: DataFrame, gap_sec: int = SESSION_GAP_SEC) -> DataFrame:
    """Return one row per direct transition by a user from ``song_id`` to a different ``next_song_id``.

    Plays are ordered by time and then song, so duplicates are adjacent and produce no transition.
    A transition spans at most ``gap_sec``, so each time bucket of a hot user only needs to look one bucket ahead.
    """
    plays = filter_by_play_time(filter_not_null(logs, "user_id", "song_id")).select(
        "user_id", "song_id", "played_at"
    )
    regular_plays, hot_plays = split_busy(plays, like=logs)
    play_bucket = _time_bucket(gap_sec)
    bucketed = hot_plays.distinct().withColumn(
        "slot", F.explode(F.array(play_bucket, play_bucket - 1))
    )
    hot_transitions = (
        _get_transitions_per_group(bucketed, ["user_id", "slot"], gap_sec)
        .where(F.col("slot") == play_bucket)
        .drop("slot")
    )
    return (
        _get_transitions_per_group(regular_plays, ["user_id"], gap_sec)
        .unionByName(hot_transitions)
        .select("song_id", "next_song_id")
    )


def _get_transitions_per_group(
    plays: DataFrame, keys: list[str], gap_sec: int
) -> DataFrame:
    window = Window.partitionBy(keys).orderBy("played_at", "song_id")
    seconds_to_next = F.unix_seconds(F.lead("played_at").over(window)) - F.unix_seconds(
        "played_at"
    )
    with_next = plays.withColumn(
        "next_song_id",
        F.when(seconds_to_next <= gap_sec, F.lead("song_id").over(window)),
    )
    return with_next.where(F.col("next_song_id") != F.col("song_id"))


def count_transitions(logs: DataFrame, gap_sec: int = SESSION_GAP_SEC) -> DataFrame:
    """Count transitions per ``(song_id, next_song_id)`` pair."""
    return (
        get_song_transitions(logs, gap_sec)
        .groupBy("song_id", "next_song_id")
        .agg(F.count("*").alias("transition_count"))
    )


@in_sized_tasks
def overlapping_plays(logs: DataFrame) -> DataFrame:
    """Return the peak concurrency and total overlap in seconds for each user with overlapping plays.

    A hot user's plays are split at midnight and aggregated to the net change in concurrency per
    second, so each sweep covers one day and has at most one row per second.
    """
    valid_plays = filter_not_null(logs, "user_id").where(
        F.col("duration_sec").between(1, MAX_PLAY_SEC)
    )
    regular_plays, hot_plays = split_busy(filter_by_play_time(valid_plays), like=logs)
    start = F.unix_seconds("played_at")
    end = start + F.col("duration_sec")
    regular_events = regular_plays.distinct().select(
        "user_id", _interval_events(start, end)
    )

    plays_by_day = hot_plays.distinct().withColumn(
        "day", F.explode(F.sequence(F.floor(start / DAY_SEC), F.floor(end / DAY_SEC)))
    )
    midnight = F.col("day") * DAY_SEC
    hot_events = plays_by_day.select(
        "user_id",
        "day",
        _interval_events(F.greatest(start, midnight), F.least(end, midnight + DAY_SEC)),
    )
    net_changes = hot_events.groupBy("user_id", "day", "second").agg(
        F.sum("change").alias("change")
    )
    return _sweep_concurrency(regular_events, ["user_id"]).unionByName(
        _sweep_concurrency(net_changes, ["user_id", "day"])
    )


def _interval_events(start: Column, end: Column) -> Column:
    """Explode an interval into start and end events, each with its ``second`` and ``change`` in concurrency."""
    events = ((start, 1), (end, -1))
    return F.inline(
        F.array(
            [
                F.struct(ts.alias("second"), F.lit(delta).alias("change"))
                for ts, delta in events
            ]
        )
    )


def _sweep_concurrency(events: DataFrame, keys: list[str]) -> DataFrame:
    """Compute concurrency with a sweep line. Ends sort before starts, so back-to-back plays do not overlap."""
    window = Window.partitionBy(keys).orderBy("second", "change")
    concurrency = F.sum("change").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    duration = F.lead("second").over(window) - F.col("second")
    overlaps = events.select(
        "user_id", concurrency.alias("running"), duration.alias("lasts")
    ).where(F.col("running") > 1)
    return overlaps.groupBy("user_id").agg(
        F.max("running").alias("peak_plays"), F.sum("lasts").alias("overlap_sec")
    )
