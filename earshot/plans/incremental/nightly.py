"""Nightly incremental refresh of the six standard reports from new plays and catalog changes.

Catalog changes apply retroactively to the genre or mood of earlier plays, so the state holds no catalog attributes.
It stores totals per listener and song, which are joined to the current catalog when the reports are written. Plays
still needed for the weekly chart keep their timestamps. Older plays are rolled up without them.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.times import is_in_utc_hours, instant
from earshot.operators.joins import join_skewed
from earshot.operators.plays import filter_not_null, with_play_time
from earshot.operators.ranking import desc_with_tie_breakers
from earshot.operators.task_sizes import sized_tasks
from earshot.period import AS_OF, WEEK, to_utc
from earshot.plans.catalog.upsert import (
    snapshot_to_changes,
    catalog_table,
    read_current_songs,
    merge_changes,
)
from earshot.plans.core import reports
from earshot.plans.core.batch import write_reports_concurrently
from earshot.plans.core.mood_lift import mood_offers
from earshot.plans.incremental.days import iter_unmerged_batches
from earshot.sources.merged_table import COMPACTION_INTERVAL, MergedTable
from earshot.sources.storage import materialize_partitioned, new_folder_path
from earshot.sources.tables import read_changes, read_feed, read_logs, read_songs

_KEY_COLUMNS = ("user_id", "song_id")
_SUM_COLUMNS = ("play_count", "timed_plays", "total_sec", "night_plays")
_TOTALS_SCHEMA = f"user_id STRING, song_id STRING, played_at TIMESTAMP, {', '.join(f'{name} LONG' for name in _SUM_COLUMNS)}"
_SUMMARY_SCHEMA = "report STRING, user_id STRING, song_id STRING, genre STRING, play_count LONG, value DOUBLE"
_RECOMMENDED_MOOD = "Happy"


def refresh_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: datetime | None = None,
    seed: int = 0,
) -> dict[str, DataFrame]:
    """Update the state and overwrite the six reports under ``output_dir``, returning the reports by name.

    Only the first run reads the log and the initial catalog snapshot. Later runs process new messages and changes
    exactly once, even after an interrupted run. ``as_of`` defaults to now and must not precede a previous run's
    value, because the timestamps of older plays have already been dropped.
    """
    week_start = to_utc(as_of or datetime.now(UTC)) - WEEK
    totals = _update_totals(
        spark, data_dir, f"{output_dir}/state/play_totals", week_start
    )
    songs = _update_catalog(spark, data_dir, f"{output_dir}/state/catalog")
    with sized_tasks(totals, songs):
        return write_reports_concurrently(
            spark, _build_report_plans(totals, songs, week_start, seed), output_dir
        )


def _build_report_plans(
    totals: DataFrame, songs: DataFrame, week_start: datetime, seed: int
) -> dict[str, Callable[[], DataFrame]]:
    """Build the report plans from two shared aggregations of the state, one with the catalog and one without."""
    song_totals, night_play_counts = _aggregate_play_totals(totals, week_start)
    genre_counts, mood_plays = _aggregate_label_totals(totals, songs, song_totals)
    weekly_counts = filter_not_null(song_totals, "week_plays").select(
        "song_id", F.col("week_plays").alias("play_count")
    )
    chart = songs.select("song_id", "title", "artist").join(weekly_counts, "song_id")
    return {
        "user_favorite_genres": lambda: reports.get_favorite_genres(genre_counts),
        "avg_listen_time_per_song": lambda: song_totals.select(
            "song_id", "avg_duration_sec", "play_count"
        ),
        "top_songs_this_week": lambda: chart.orderBy(
            *desc_with_tie_breakers("play_count", "song_id")
        ).limit(reports.CHART_LENGTH),
        "happy_recommendations": lambda: mood_offers(
            mood_plays, songs, to_mood=_RECOMMENDED_MOOD, seed=seed, summed=True
        ),
        "genre_loyalty_scores": lambda: reports.find_loyal_listeners(genre_counts),
        "night_owl_users": lambda: night_play_counts,
    }


def _aggregate_play_totals(
    totals: DataFrame, week_start: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return per-song totals, including the ``count`` of state rows, and nonzero night play counts per listener."""
    plays = totals.withColumn(
        "user_id", F.when(F.col("night_plays") > 0, F.col("user_id"))
    )
    aggregated = plays.groupingSets([["song_id"], ["user_id"]], *_KEY_COLUMNS).agg(
        F.when(F.grouping("user_id") == 1, "song").otherwise("listener").alias("grain"),
        F.count("*").alias("count"),
        F.sum("play_count").alias("play_count"),
        F.try_divide(F.sum("total_sec"), F.sum("timed_plays")).alias(
            "avg_duration_sec"
        ),
        F.sum(
            F.when(F.col("played_at") >= instant(week_start), F.col("play_count"))
        ).alias("week_plays"),
        F.sum("night_plays").alias("night_plays"),
    )
    materialized = materialize_partitioned(aggregated, "grain")
    night_play_counts = materialized.where(
        "grain = 'listener' AND night_plays > 0"
    ).select("user_id", "night_plays")
    return materialized.where("grain = 'song'"), night_play_counts


def _aggregate_label_totals(
    totals: DataFrame, songs: DataFrame, song_totals: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Count each listener's plays by genre and by mood, with the recommended mood also broken down by song.

    Both results are materialized in one write, so Spark shuffles the state only once for the catalog join.
    """
    labels = songs.select("song_id", "genre", "mood")
    labeled_totals = join_skewed(
        totals.select(*_KEY_COLUMNS, "play_count"),
        labels,
        "song_id",
        counted=song_totals,
        hashed=True,
    )

    def sum_plays_by(label: str, *extra_keys: Column) -> DataFrame:
        play_counts = labeled_totals.groupBy("user_id", label, *extra_keys).agg(
            F.sum("play_count").alias("play_count")
        )
        return play_counts.withColumn("grain", F.lit(label))

    target_mood_song_id = F.when(
        F.col("mood") == _RECOMMENDED_MOOD, F.col("song_id")
    ).alias("song_id")
    combined = sum_plays_by("genre").unionByName(
        sum_plays_by("mood", target_mood_song_id), allowMissingColumns=True
    )
    materialized = materialize_partitioned(combined, "grain")
    return (
        materialized.where("grain = 'genre'").select("user_id", "genre", "play_count"),
        materialized.where("grain = 'mood'").select(
            "user_id", "mood", "song_id", F.col("play_count").alias("copies")
        ),
    )


def _update_totals(
    spark: SparkSession, data_dir: str, path: str, week_start: datetime
) -> DataFrame:
    def aggregate_totals(df: DataFrame) -> DataFrame:
        recent_played_at = F.when(
            F.col("played_at") >= instant(week_start), F.col("played_at")
        ).alias("played_at")
        return df.groupBy(*_KEY_COLUMNS, recent_played_at).agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )

    table = MergedTable(
        spark, path, _TOTALS_SCHEMA, aggregate_totals, COMPACTION_INTERVAL
    )
    # Record the timestamp retention cutoff as an empty marker batch before any timestamps are dropped.
    cutoff_marker = f"times-from-{week_start:%Y%m%d.%H%M%S.%f}"
    if cutoff_marker < max(table.batches("times-from-*"), default=cutoff_marker):
        raise ValueError(
            f"The state at {path} was already refreshed as of a later time."
        )
    table.merge(cutoff_marker, _create_empty_df(spark, _TOTALS_SCHEMA))
    if not table.batches("log"):
        table.merge("log", _plays_to_totals(read_logs(spark, data_dir)))
    for batch_name, messages in iter_unmerged_batches(
        table, read_feed(spark, data_dir)
    ):
        table.merge(batch_name, _plays_to_totals(messages))
    table.compact()
    return table.read()


def _plays_to_totals(plays: DataFrame) -> DataFrame:
    duration = F.col("duration_sec")
    metrics = F.lit(1), duration.isNotNull(), duration, is_in_utc_hours("played_at")
    metric_cols = (
        expr.cast("long").alias(name) for name, expr in zip(_SUM_COLUMNS, metrics)
    )
    return with_play_time(plays).select(*_KEY_COLUMNS, "played_at", *metric_cols)


def _update_catalog(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    table = catalog_table(spark, path)
    if not table.batches("start"):
        table.merge("start", snapshot_to_changes(read_songs(spark, data_dir)))
    merge_changes(table, read_changes(spark, data_dir))
    table.compact()
    return read_current_songs(table).drop("last_change_id")


def _create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return spark.range(0).select(
        F.inline(F.array(F.lit(None).cast(f"struct<{schema}>")))
    )


def nightly_reports_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF + WEEK,
    seed: int = 0,
) -> DataFrame:
    """Refresh all six reports from new plays and catalog changes, and return them as one DataFrame.

    ``value`` holds a song's average duration, a listener's loyalty score, or a listener's recommendation count.
    """
    report_dfs = refresh_reports(
        spark, data_dir, output_dir or new_folder_path(spark, "output"), as_of, seed
    )
    report_dfs["happy_recommendations"] = (
        report_dfs["happy_recommendations"].groupBy("user_id").count()
    )
    column_mapping = {
        "night_plays": "play_count",
        "avg_duration_sec": "value",
        "loyalty_score": "value",
        "count": "value",
    }
    summary = empty_df = _create_empty_df(spark, _SUMMARY_SCHEMA)
    for report_name, df in report_dfs.items():
        summary = summary.unionByName(
            df.withColumnsRenamed(column_mapping).withColumn(
                "report", F.lit(report_name)
            ),
            True,
        )
    return summary.select(empty_df.columns)
