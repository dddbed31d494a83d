"""Artist clustering and frequent itemset mining based on shared listeners."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.baskets import collapsed
from earshot.operators.graph import connected_components
from earshot.operators.joins import join_skewed
from earshot.operators.overlap import nearest_items, shared_pairs, stored_members
from earshot.operators.plays import filter_not_null, join_song_labels
from earshot.operators.task_sizes import in_sized_tasks
from earshot.sources.storage import materialize, release
from earshot.sources.tables import read_logs, read_songs

SIMILAR_ARTIST_COUNT = 3
MIN_SHARED_LISTENERS = 3

# Distinct songs by an artist needed to count as a fan, and the minimum support for a frequent artist set.
MIN_SONGS_PER_FAN = 3
MIN_FANS = 10


def get_artist_plays(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Return one row per play and credited artist, excluding null listeners and artists."""
    return join_song_labels(
        filter_not_null(logs, "user_id").select("user_id", "song_id"),
        filter_not_null(songs, "artist"),
        "artist",
    )


@in_sized_tasks
def scenes(plays: DataFrame, logs: DataFrame | None = None) -> DataFrame:
    """Assign each artist from :func:`get_artist_plays` to a scene (a connected component).

    Two artists share an edge if they are mutual nearest neighbors by audience overlap. Each scene is labeled
    with its minimum artist name. Pass the source ``logs`` to detect high-volume accounts without a second join.
    """
    audiences = stored_members(
        plays.withColumnRenamed("artist", "item"),
        "item",
        like=plays if logs is None else logs,
    )
    neighbors = nearest_items(audiences, SIMILAR_ARTIST_COUNT, MIN_SHARED_LISTENERS)
    by_edge = neighbors.groupBy(
        F.least("item", "other").alias("source"),
        F.greatest("item", "other").alias("target"),
    )
    components = connected_components(by_edge.count().where(F.col("count") == 2))

    component_sizes = components.groupBy("component").agg(F.count("*").alias("members"))
    connected_artists = join_skewed(
        components, component_sizes, "component"
    ).withColumnRenamed("node", "artist")
    artists = (
        audiences.select(F.col("item").alias("artist"))
        .distinct()
        .join(connected_artists, "artist", "left")
    )
    scene_size = F.coalesce("members", F.lit(1)).alias("scene_size")
    return artists.select(
        "artist", F.coalesce("component", "artist").alias("scene"), scene_size
    )


def find_artist_fans(plays: DataFrame, min_songs: int = MIN_SONGS_PER_FAN) -> DataFrame:
    """Return (listener, artist) pairs with at least ``min_songs`` distinct songs played."""
    song_counts = plays.groupBy("user_id", "artist").agg(
        F.count_distinct("song_id").alias("songs")
    )
    return song_counts.where(F.col("songs") >= min_songs).drop("songs")


def find_frequent_artist_sets(
    artist_fans: DataFrame, min_fans: int = MIN_FANS
) -> DataFrame:
    """Find all sets of two or more artists sharing at least ``min_fans`` fans (see :func:`find_artist_fans`).

    Itemsets are extended one artist at a time, in ascending order of fan count, using only frequent pairs.
    Popular artists are therefore added last and never seed many candidates, and a fan of every artist costs
    one row per candidate rather than one per subset. Fans who differ only in artists with no frequent pair
    are collapsed into a single weighted basket.
    """
    artist_fans = materialize(artist_fans)
    frequent_pairs = shared_pairs(
        artist_fans.withColumnRenamed("artist", "item"), min_fans
    )
    edges = materialize(
        frequent_pairs.select(
            F.col("item").alias("last"), F.col("other").alias("artist")
        )
    )

    paired_artists = materialize(
        edges.select(F.explode(F.array("last", "artist")).alias("artist")).distinct()
    )
    weighted_fans = materialize(
        collapsed(
            materialize(
                join_skewed(artist_fans, paired_artists, "artist", "left_semi")
            ),
            "artist",
        )
    )

    levels = []
    user_itemsets = weighted_fans.select(
        "user_id",
        "weight",
        F.array("artist").alias("artists"),
        F.col("artist").alias("last"),
    )
    candidates = user_itemsets
    extended_itemset = F.array_append("artists", F.col("artist")).alias("artists")
    while not levels or not levels[-1].isEmpty():
        extensions = join_skewed(user_itemsets, edges, "last", like=candidates).join(
            weighted_fans, ["user_id", "artist"], "left_semi"
        )
        next_candidates = extensions.select(
            "user_id", "weight", extended_itemset, F.col("artist").alias("last")
        )
        previous_candidates = candidates
        candidates = materialize(next_candidates)
        release(previous_candidates)
        support_counts = candidates.groupBy("artists").agg(
            F.sum("weight").alias("count")
        )
        levels.append(materialize(support_counts.where(F.col("count") >= min_fans)))
        user_itemsets = join_skewed(
            candidates, levels[-1].select("artists"), "artists", "left_semi"
        )
    return reduce(DataFrame.unionByName, levels).select(
        F.array_sort("artists").alias("artists"),
        F.size("artists").alias("set_size"),
        F.col("count").alias("fan_count"),
    )


def artist_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artists into scenes by audience overlap."""
    logs = read_logs(spark, data_dir)
    return scenes(get_artist_plays(logs, read_songs(spark, data_dir)), logs)


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of artists with many fans in common, for bundles and themed playlists."""
    return find_frequent_artist_sets(
        find_artist_fans(
            get_artist_plays(read_logs(spark, data_dir), read_songs(spark, data_dir))
        )
    )
