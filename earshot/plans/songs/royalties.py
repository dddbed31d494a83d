"""Monthly artist royalty shares under the pro-rata and user-centric payout models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.times import utc_date
from earshot.operators.joins import join_skewed
from earshot.operators.plays import (
    SKIP_THRESHOLD_SEC,
    filter_not_null,
    get_min_labels_per_song,
    filter_by_play_time,
)
from earshot.sources.sinks import write_parquet
from earshot.sources.storage import materialize, output_path
from earshot.sources.tables import read_account_labels, read_logs, read_songs


def count_payable_plays(
    logs: DataFrame, songs: DataFrame, account_labels: DataFrame
) -> DataFrame:
    """Count royalty-eligible ``plays`` per month, listener and artist.

    Excludes skips, duplicate rows and all plays from accounts ever labeled as automated. If the catalog
    lists several artists for a song, its plays are credited to the one whose name sorts first.
    """
    valid_plays = filter_by_play_time(
        filter_not_null(logs, "user_id", "song_id").where(
            F.col("duration_sec") >= SKIP_THRESHOLD_SEC
        )
    )
    automated_users = account_labels.where("is_automated").select("user_id").distinct()
    human_plays = join_skewed(
        valid_plays, automated_users, "user_id", "left_anti", like=logs
    )
    credited_plays = join_skewed(
        human_plays,
        filter_not_null(get_min_labels_per_song(songs, "artist"), "artist"),
        "song_id",
        like=logs,
    )
    month = F.trunc(utc_date("played_at"), "month").alias("month_start")
    return (
        credited_plays.distinct()
        .groupBy(month, "user_id", "artist")
        .agg(F.count("*").alias("plays"))
    )


def compute_royalty_shares(payable_plays: DataFrame) -> DataFrame:
    """Compute each artist's monthly share of all plays and mean per-listener share from :func:`count_payable_plays`."""
    payable_plays = materialize(payable_plays)
    listener_totals = materialize(
        payable_plays.groupBy("month_start", "user_id").agg(
            F.sum("plays").alias("own_plays")
        )
    )
    by_month = listener_totals.groupBy("month_start")
    monthly_totals = by_month.agg(
        F.sum("own_plays").alias("all_plays"), F.count("*").alias("listeners")
    )
    by_artist = join_skewed(
        payable_plays, listener_totals, ["month_start", "user_id"]
    ).groupBy("month_start", "artist")
    share_of_listener_plays = F.col("plays") / F.col("own_plays")
    artist_totals = by_artist.agg(
        F.sum("plays").alias("play_count"),
        F.sum(share_of_listener_plays).alias("parts"),
    )
    return join_skewed(
        materialize(artist_totals), materialize(monthly_totals), "month_start"
    ).select(
        "month_start",
        "artist",
        "play_count",
        (F.col("play_count") / F.col("all_plays")).alias("pooled_share"),
        (F.col("parts") / F.col("listeners")).alias("listener_share"),
    )


def artist_royalty_shares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each artist's monthly royalty shares: pro-rata (pooled plays) and user-centric (equal listener weights)."""
    payable_plays = count_payable_plays(
        read_logs(spark, data_dir),
        read_songs(spark, data_dir),
        read_account_labels(spark, data_dir),
    )
    return write_parquet(
        compute_royalty_shares(payable_plays),
        output_path(spark, output_dir, "artist_royalty_shares"),
    )
