"""Common first steps for jobs: parsing play timestamps and joining plays to the catalog."""

from collections.abc import Collection, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from earshot.functions.times import HOUR_SEC, is_in_utc_hours, instant, parse_timestamp
from earshot.operators.joins import join_skewed
from earshot.operators.ranking import first_per_group, desc_with_tie_breakers
from earshot.period import to_utc
from earshot.sources.schemas import SONG_ATTRIBUTES

# Plays below the threshold are skips; durations above the maximum are treated as device errors.
SKIP_THRESHOLD_SEC = 30
MAX_PLAY_SEC = HOUR_SEC


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using predicates that can be pushed down to the scan."""
    return df.where(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def play_time(logs: DataFrame) -> Column:
    """Return the play's start timestamp, parsing it if the log stores it as a string."""
    return (
        parse_timestamp("timestamp")
        if _has_string_timestamps(logs)
        else F.col("timestamp")
    )


def with_play_time(logs: DataFrame) -> DataFrame:
    """Add ``played_at``, which is null where the timestamp cannot be parsed.

    The optimizer would inline the parsing into every downstream filter on this column. ``explode`` acts
    as an optimization barrier, so each string is parsed only once.
    """
    played_at = play_time(logs)
    return logs.withColumn(
        "played_at",
        F.explode(F.array(played_at)) if _has_string_timestamps(logs) else played_at,
    )


def filter_by_play_time(
    logs: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return plays with a valid time in ``[start, end)``, replacing ``timestamp`` with ``played_at``.

    Valid timestamp strings sort chronologically, so the bounds are applied to the raw column, which
    lets Parquet skip whole row groups before anything is parsed.
    """
    to_bound = _ceil_to_log_timestamp if _has_string_timestamps(logs) else instant
    if start is not None:
        logs = logs.where(F.col("timestamp") >= to_bound(start))
    if end is not None:
        logs = logs.where(F.col("timestamp") < to_bound(end))
    return filter_not_null(with_play_time(logs), "played_at").drop("timestamp")


def filter_by_play_hour(logs: DataFrame, hours: Collection[int]) -> DataFrame:
    """Apply :func:`filter_by_play_time` to plays starting in the given UTC hours. Other rows are never parsed."""
    if not _has_string_timestamps(logs):
        return filter_by_play_time(logs.where(is_in_utc_hours("timestamp", hours)))
    return filter_by_play_time(
        logs.where(
            F.substring("timestamp", 12, 2).isin([f"{hour:02d}" for hour in hours])
        )
    )


def enrich_plays(logs: DataFrame, songs: DataFrame, **join_options) -> DataFrame:
    """Join plays to the catalog on ``song_id``, with one row per match. Plays of unknown songs are dropped.

    ``join_options`` are passed to :func:`join_skewed` and affect only the join strategy.
    """
    return join_skewed(
        filter_not_null(logs, "song_id"),
        filter_not_null(songs, "song_id"),
        "song_id",
        **join_options,
    )


def count_song_labels(songs: DataFrame, *labels: str) -> DataFrame:
    """Count catalog rows per ``song_id`` and ``labels``, as ``copies``."""
    return (
        filter_not_null(songs, "song_id")
        .groupBy("song_id", *labels)
        .agg(F.count("*").alias("copies"))
    )


def join_song_labels(
    logs: DataFrame, songs: DataFrame, *labels: str, **join_options
) -> DataFrame:
    """Like :func:`enrich_plays`, but duplicate catalog rows become a ``copies`` weight instead of fanning out."""
    return enrich_plays(logs, count_song_labels(songs, *labels), **join_options)


def count_plays(
    logs: DataFrame, songs: DataFrame, keys: Sequence[str], *labels: str, **join_options
) -> DataFrame:
    """Return the ``play_count`` of enriched plays, grouped by log ``keys`` and catalog ``labels``."""
    plays = join_song_labels(
        logs.select(*keys, "song_id"), songs, *labels, **join_options
    )
    return plays.groupBy(*keys, *labels).agg(F.sum("copies").alias("play_count"))


def count_song_plays(
    logs: DataFrame, songs: DataFrame, keys: Sequence[str], *labels: str
) -> DataFrame:
    """Like :func:`count_plays`, but also per song, with its ``copies``. Plays are aggregated before the join."""
    counts = filter_not_null(logs, "song_id").groupBy(*keys, "song_id").count()
    joined = join_skewed(
        count_song_labels(songs, *labels), counts, "song_id", like=songs
    )
    return joined.withColumn("play_count", F.col("count") * F.col("copies")).drop(
        "count"
    )


def duration_aggregates() -> list[Column]:
    """Return additive aggregates for :func:`join_song_labels` output. Mean duration is ``seconds / timed_plays``."""
    copies = F.col("copies")
    duration = F.col("duration_sec")
    return [
        F.sum(copies).alias("plays"),
        F.sum(F.when(duration.isNotNull(), copies)).alias("timed_plays"),
        F.sum(duration * copies).alias("seconds"),
    ]


def get_top_label(counts: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Return the row with the highest ``play_count`` per group, breaking ties by ascending label, nulls last."""
    return first_per_group(counts, keys, desc_with_tie_breakers("play_count", label))


def with_share(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each group's ``total_plays`` and each row's ``share`` of it. Expects one row per group and label."""
    totals = counts.withColumn(
        "total_plays", F.sum("play_count").over(Window.partitionBy(*keys))
    )
    return totals.withColumn("share", F.col("play_count") / F.col("total_plays"))


def get_user_song_pairs(logs: DataFrame) -> DataFrame:
    """Return the distinct non-null ``(user_id, song_id)`` pairs."""
    return (
        filter_not_null(logs, "user_id", "song_id")
        .select("user_id", "song_id")
        .distinct()
    )


def deduplicate_songs(songs: DataFrame) -> DataFrame:
    """Deduplicate on ``song_id``, keeping the first row by title, artist, genre and mood, nulls last."""
    order = [F.asc_nulls_last(name) for name in SONG_ATTRIBUTES]
    return first_per_group(filter_not_null(songs, "song_id"), ["song_id"], order)


def get_min_labels_per_song(songs: DataFrame, *labels: str) -> DataFrame:
    """Return one row per song with the minimum of each column in ``labels``."""
    return (
        filter_not_null(songs, "song_id")
        .groupBy("song_id")
        .agg(*(F.min(label).alias(label) for label in labels))
    )


def _has_string_timestamps(logs: DataFrame) -> bool:
    return isinstance(logs.schema["timestamp"].dataType, StringType)


def _ceil_to_log_timestamp(moment: datetime) -> str:
    """Round ``moment`` up to a whole second and format it as a log timestamp."""
    shifted = to_utc(moment) + timedelta(microseconds=999_999)
    return shifted.replace(tzinfo=None).isoformat(sep=" ", timespec="seconds")
