"""Analysis of the song-to-song transition graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.graph import pagerank, find_shortest_paths
from earshot.operators.plays import filter_not_null
from earshot.operators.ranking import desc_with_tie_breakers, top_n_per_group
from earshot.operators.sequences import count_transitions
from earshot.operators.task_sizes import in_sized_tasks
from earshot.sources.storage import materialize
from earshot.sources.tables import read_logs, read_songs

NEXT_SONGS_PER_SONG = 5
PAGERANK_ITERATIONS = 20
PAGERANK_DAMPING = 0.85

# Minimum number of occurrences for a transition to be used in the shortest-path search.
MIN_FAMILIAR_TRANSITIONS = 2


def get_top_next_songs(
    transitions: DataFrame, top_n: int = NEXT_SONGS_PER_SONG
) -> DataFrame:
    """Return each song's most frequent next songs, with ``probability`` over all its outgoing transitions."""
    transitions = materialize(transitions)
    outgoing_totals = transitions.groupBy("song_id").agg(
        F.sum("transition_count").alias("leaving")
    )
    ranked = top_n_per_group(
        transitions,
        ["song_id"],
        desc_with_tie_breakers("transition_count", "next_song_id"),
        top_n,
    )
    probability = (F.col("transition_count") / F.col("leaving")).alias("probability")
    return ranked.join(outgoing_totals, "song_id").select(
        "song_id", "rank", "next_song_id", "transition_count", probability
    )


def compute_song_pagerank(
    transitions: DataFrame, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute PageRank for every song in the transition graph. Scores sum to 1."""
    return pagerank(
        _to_edges(transitions), iterations, PAGERANK_DAMPING
    ).withColumnRenamed("node", "song_id")


@in_sized_tasks
def paths_to_mood(
    transitions: DataFrame, songs: DataFrame, mood: str = "Happy"
) -> DataFrame:
    """Return the shortest path length and next hop for each song that can reach ``mood`` via frequent transitions."""
    frequent_edges = _to_edges(transitions).where(
        F.col("weight") >= MIN_FAMILIAR_TRANSITIONS
    )
    target_nodes = (
        filter_not_null(songs, "song_id")
        .where(F.col("mood") == mood)
        .select(F.col("song_id").alias("node"))
    )
    return (
        find_shortest_paths(frequent_edges, target_nodes)
        .select("node", "steps", "next")
        .toDF("song_id", "step_count", "next_song_id")
    )


def _to_edges(transitions: DataFrame) -> DataFrame:
    return transitions.select("song_id", "next_song_id", "transition_count").toDF(
        "source", "target", "weight"
    )


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five songs most often played directly after each song."""
    return get_top_next_songs(count_transitions(read_logs(spark, data_dir)))


def song_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score songs by PageRank centrality in the transition graph."""
    return compute_song_pagerank(count_transitions(read_logs(spark, data_dir)))


def steps_to_happy_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shortest paths to a Happy song via frequent transitions, for playlists that lift the mood gradually."""
    return paths_to_mood(
        count_transitions(read_logs(spark, data_dir)), read_songs(spark, data_dir)
    )
