"""Predict a song's mood from related songs, to impute missing moods and flag likely mislabeled ones."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.operators.joins import join_skewed
from earshot.operators.plays import filter_not_null, get_min_labels_per_song
from earshot.operators.ranking import first_per_group, desc_with_tie_breakers
from earshot.operators.sequences import get_song_transitions
from earshot.operators.task_sizes import in_sized_tasks
from earshot.sources.storage import materialize
from earshot.sources.tables import read_logs, read_songs

# Combined vote weight of an artist's other songs, relative to 1 for a rarely played adjacent song.
ARTIST_VOTE_WEIGHT = 4

# Votes are scaled to integers so that their sums are deterministic regardless of summation order.
_VOTE_SCALE = 1_000_000


@in_sized_tasks
def predicted_moods(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the known and predicted mood of each played song.

    This is a weighted-vote relational classifier. Votes come from the songs played immediately before or
    after a song and from its artist's other songs. A song's own label is excluded, so a prediction that
    differs from the known mood is independent evidence of mislabeling.
    """
    labels = get_min_labels_per_song(songs, "artist", "mood").withColumnRenamed(
        "mood", "known_mood"
    )
    play_counts = logs.groupBy("song_id").agg(F.count("*").alias("play_count"))
    catalog = materialize(labels.join(play_counts, "song_id", "left"))

    votes = _compute_neighbor_votes(logs, catalog).unionByName(
        _compute_artist_votes(catalog)
    )
    vote_totals = votes.groupBy("song_id", "mood").agg(
        F.sum((F.col("vote") * _VOTE_SCALE).cast("long")).alias("votes")
    )
    top_moods = first_per_group(
        vote_totals, ["song_id"], desc_with_tie_breakers("votes", "mood")
    )
    prediction = F.coalesce("mood", _leave_one_out_top_mood(catalog)).alias(
        "predicted_mood"
    )
    played_songs = filter_not_null(catalog, "play_count").join(
        top_moods, "song_id", "left"
    )
    return played_songs.select("song_id", "play_count", "known_mood", prediction)


def _compute_neighbor_votes(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute mood votes from adjacent plays, down-weighting popular songs because they co-occur with everything."""
    bidirectional_edges = F.array(
        F.struct("song_id", F.col("next_song_id").alias("neighbor")),
        F.struct(
            F.col("next_song_id").alias("song_id"), F.col("song_id").alias("neighbor")
        ),
    )
    edge_counts = (
        get_song_transitions(logs)
        .select(F.inline(bidirectional_edges))
        .groupBy("song_id", "neighbor")
        .count()
    )
    labeled_edges = join_skewed(
        edge_counts, filter_not_null(catalog, "known_mood"), "song_id", like=logs
    )
    vote = F.sqrt("count") / F.log10(F.col("play_count") + 10)
    return labeled_edges.select("neighbor", "known_mood", vote).toDF(
        "song_id", "mood", "vote"
    )


def _compute_artist_votes(catalog: DataFrame) -> DataFrame:
    """Compute leave-one-out mood votes by counting moods once per artist and subtracting each song's own label."""
    with_artist = filter_not_null(catalog, "artist")
    counts = (
        filter_not_null(with_artist, "known_mood")
        .groupBy("artist", F.col("known_mood").alias("mood"))
        .count()
    )
    artist_moods = counts.withColumn(
        "total", F.sum("count").over(Window.partitionBy("artist"))
    )
    other_count = F.col("count") - F.col("mood").eqNullSafe(F.col("known_mood")).cast(
        "int"
    )
    other_total = F.col("total") - F.col("known_mood").isNotNull().cast("int")
    candidates = join_skewed(
        filter_not_null(with_artist, "play_count"), artist_moods, "artist"
    ).where(other_count > 0)
    return candidates.select(
        "song_id",
        "mood",
        (ARTIST_VOTE_WEIGHT * other_count / (other_total + 2)).alias("vote"),
    )


def _leave_one_out_top_mood(catalog: DataFrame) -> Column:
    """Return the most frequent mood excluding the song's own label. It is always one of the overall top two."""
    counts = (
        filter_not_null(catalog, "known_mood")
        .groupBy(F.col("known_mood").alias("mood"))
        .count()
    )
    top_moods = (
        counts.orderBy(*desc_with_tie_breakers("count", "mood")).limit(2).collect()
    )
    if not top_moods:
        return F.lit(None).cast("string")

    def build_sort_key(mood: str, song_count: int) -> Column:
        own_count = F.col("known_mood").eqNullSafe(mood).cast("long")
        return F.struct(
            (own_count - song_count).alias("minus_others"), F.lit(mood).alias("mood")
        )

    best = F.array_min(F.array(*(build_sort_key(*row) for row in top_moods)))
    return F.when(best["minus_others"] < 0, best["mood"])


def missing_mood_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict song moods from listening behavior."""
    return predicted_moods(read_logs(spark, data_dir), read_songs(spark, data_dir))
