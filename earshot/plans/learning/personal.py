"""Personalized recommendations from a mixture model of song discovery.

A listener's next new song comes from one of three candidate sources: the whole catalog, one of their
genres, or one of their artists. The genre or artist is chosen in proportion to how many of its songs
they have played, and a song in its chart in proportion to the song's listener count. The mixture
weights of the sources are learned by expectation maximization.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.operators.hot_keys import aggregate_salted, repartition_salted
from earshot.operators.joins import join_skewed
from earshot.operators.plays import (
    filter_not_null,
    get_min_labels_per_song,
    filter_by_play_time,
)
from earshot.operators.ranking import desc_with_tie_breakers, top_n_per_group
from earshot.operators.task_sizes import in_sized_tasks
from earshot.operators.unheard import rank_chart_songs
from earshot.period import AS_OF, WEEK
from earshot.sources.storage import materialize
from earshot.sources.tables import read_logs, read_songs

RECOMMENDATION_COUNT = 10
CANDIDATE_SOURCES = ("catalog", "genre", "artist")
ITERATIONS = 6

# Number of chart positions per page when joining listeners to charts.
_PAGE_SIZE = 16


@in_sized_tasks
def personal_offers(
    logs: DataFrame,
    songs: DataFrame,
    cutoff: datetime,
    count: int = RECOMMENDATION_COUNT,
) -> DataFrame:
    """Return each listener's top ``count`` catalog songs that they had not played before ``cutoff``, ranked by score.

    Equivalent to scoring every listener-song pair, but far cheaper than a cross join. A song's score is its listener
    count times the listener's weighted affinities for the catalog, its genre and its artist. For artists new to the
    listener, only the top unheard songs in the catalog and in each of the listener's genres can therefore qualify.
    Songs with the same artist and genre have equal affinities, so again only the top unheard ones can. The history
    alone also gives a lower bound on the top ``count`` scores, which prunes most artists before the chart join.
    """
    plays = filter_by_play_time(filter_not_null(logs, "user_id", "song_id"), end=cutoff)
    interactions = materialize(
        aggregate_salted(plays, "song_id", ["user_id"], like=logs).sortWithinPartitions(
            "song_id"
        )
    )
    catalog = _build_catalog_stats(songs, interactions)
    (catalog_total,) = catalog.agg(F.sum("listeners")).first()
    history = _build_listener_history(interactions, catalog, logs)
    profiles = materialize(_build_taste_profiles(history)).withColumn(
        "catalog_total", F.lit(catalog_total or 1)
    )
    weights = learn_way_weights(history, profiles)

    candidate_charts = materialize(
        _select_candidate_charts(history, profiles, weights, count)
    )
    pages = candidate_charts.withColumn(
        "page",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("reach") - 1) / _PAGE_SIZE))),
    )
    chart_songs = join_skewed(pages, _build_charts(catalog), ["way", "label", "page"])
    score = _score(
        weights, "listeners", _affinity("genre", F.try_element_at("genres", "genre"))
    )
    candidates = chart_songs.withColumn("score", score).where(
        "position < reach AND score >= bar"
    )

    # Take the max: a song gets its full score from its most specific source and a partial score from the others.
    combined = candidates.select("user_id", "song_id", "score").unionByName(
        interactions, allowMissingColumns=True
    )
    agg_exprs = F.max("score").alias("score"), F.every(F.isnotnull("score")).alias(
        "is_new"
    )
    unheard = aggregate_salted(
        combined, "user_id", ["song_id"], *agg_exprs, like=logs
    ).where("is_new")
    recommendations = top_n_per_group(
        unheard, ["user_id"], desc_with_tie_breakers("score", "song_id"), count
    )
    return recommendations.select("user_id", "rank", "song_id", "score")


def learn_way_weights(history: DataFrame, profiles: DataFrame) -> dict[str, float]:
    """Fit the mixture weights of ``CANDIDATE_SOURCES`` to maximize the leave-one-out likelihood of played songs."""

    def leave_one_out_likelihood(source: str) -> Column:
        other_count = F.col(f"{source}_songs") - 1
        return (
            F.when(other_count > 0, other_count / (F.col(f"{source}_total") - 1))
            .otherwise(0.0)
            .alias(source)
        )

    with_profiles = join_skewed(
        history, profiles.where(F.col("catalog_songs") > 1), "user_id"
    )
    likelihoods = materialize(
        with_profiles.withColumn(
            "genre_songs", F.try_element_at("genres", "genre")
        ).select(*map(leave_one_out_likelihood, CANDIDATE_SOURCES))
    )

    weights = dict.fromkeys(CANDIDATE_SOURCES, 1 / len(CANDIDATE_SOURCES))
    for _ in range(ITERATIONS):
        components = [weight * F.col(source) for source, weight in weights.items()]
        totals = likelihoods.agg(
            *(F.sum(component / sum(components)) for component in components)
        ).first()
        # Rounding removes the dependence on summation order, and add-one smoothing keeps every weight above zero.
        smoothed_counts = [round(total or 0) + 1 for total in totals]
        weights = {
            source: song_count / sum(smoothed_counts)
            for source, song_count in zip(CANDIDATE_SOURCES, smoothed_counts)
        }
    return weights


def _build_catalog_stats(songs: DataFrame, interactions: DataFrame) -> DataFrame:
    """Materialize each song's ``listeners`` count, numeric genre and artist IDs, and their listener totals.

    ``leads`` flags an artist's top song. ``rival`` is the highest listener count among the artist's other songs, or -1.
    """
    listener_counts = interactions.groupBy("song_id").agg(
        F.count("*").alias("listeners")
    )
    song_stats = materialize(
        get_min_labels_per_song(songs, "genre", "artist")
        .join(listener_counts, "song_id", "left")
        .fillna(0)
    )

    def build_dimension(source: str) -> DataFrame:
        totals = (
            filter_not_null(song_stats, source)
            .groupBy(source)
            .agg(F.sum("listeners").alias(f"{source}_total"))
        )
        return materialize(
            totals.withColumn(f"{source}_number", F.monotonically_increasing_id())
        )

    top_two = top_n_per_group(
        filter_not_null(song_stats, "artist"),
        ["artist"],
        desc_with_tie_breakers("listeners", "song_id"),
        2,
    )
    artist_top_songs = top_two.groupBy("artist").agg(
        F.min_by("song_id", "rank").alias("leader"),
        F.max("listeners").alias("first"),
        F.max(F.when(F.col("rank") == 2, F.col("listeners")).otherwise(-1)).alias(
            "second"
        ),
    )
    with_genres = join_skewed(song_stats, build_dimension("genre"), "genre", "left")
    enriched = join_skewed(
        with_genres,
        build_dimension("artist").join(artist_top_songs, "artist"),
        "artist",
        "left",
        like=song_stats,
    )
    is_top_song = F.col("song_id") == F.col("leader")
    max_other_listeners = (
        F.when(is_top_song, F.col("second")).otherwise(F.col("first")).alias("rival")
    )
    label_columns = (
        F.col("genre_number").alias("genre"),
        "genre_total",
        F.col("artist_number").alias("artist"),
        "artist_total",
    )
    return materialize(
        enriched.select(
            "song_id",
            "listeners",
            *label_columns,
            is_top_song.alias("leads"),
            max_other_listeners,
        )
    )


def _build_listener_history(
    interactions: DataFrame, catalog: DataFrame, logs: DataFrame
) -> DataFrame:
    """Materialize one row per listener and catalog song they have played, with their ``artist_songs`` count.

    One row per listener and artist has ``best``, an upper bound on the listener count of the artist's unheard songs.
    ``is_reached`` marks the bound as tight, unless the listener has played both the artist's top song and another.
    """
    partitioned = repartition_salted(
        join_skewed(interactions, catalog, "song_id"), "user_id", ["artist"], like=logs
    )
    ordered_window = Window.partitionBy("user_id", "lane", "artist").orderBy("rival")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    song_count = F.count("artist").over(full_window)
    has_top_song = F.max("leads").over(full_window)
    upper_bound = F.when(
        (F.row_number().over(ordered_window) == 1) & (F.col("rival") >= 0),
        F.col("rival"),
    )
    with_artist_stats = partitioned.withColumns(
        {"artist_songs": song_count, "best": upper_bound, "knows_first": has_top_song}
    )
    is_bound_tight = ((F.col("artist_songs") == 1) | ~F.col("knows_first")).alias(
        "is_reached"
    )
    label_columns = "genre", "genre_total", "artist", "artist_total"
    return materialize(
        with_artist_stats.select(
            "user_id", *label_columns, "artist_songs", "best", is_bound_tight
        )
    )


def _build_taste_profiles(history: DataFrame) -> DataFrame:
    """Return each listener's ``catalog_songs`` count, ``genres`` map of counts, and ``strongest`` genre affinity."""
    genre_counts = history.groupBy("user_id", "genre", "genre_total").agg(
        F.count("*").alias("songs")
    )
    entry = F.when(F.isnotnull("genre"), F.struct("genre", "songs"))
    with_totals = genre_counts.withColumn(
        "catalog_songs", F.sum("songs").over(Window.partitionBy("user_id"))
    )
    return with_totals.groupBy("user_id", "catalog_songs").agg(
        F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("genres"),
        F.max(_affinity("genre", F.col("songs"))).alias("strongest"),
    )


def _affinity(source: str, songs: Column) -> Column:
    """Return a song's probability under ``source`` divided by its listener count, given ``songs`` played in its chart."""
    return F.coalesce(
        songs / F.col("catalog_songs") / F.col(f"{source}_total"), F.lit(0.0)
    )


def _score(weights: dict[str, float], listeners: str, genre_affinity: Column) -> Column:
    """Score a song from its ``listeners`` count. Bounds use the same expression so they hold despite rounding error."""
    affinities = {
        source: (
            genre_affinity
            if source == "genre"
            else _affinity(source, F.col(f"{source}_songs"))
        )
        for source in CANDIDATE_SOURCES
    }
    return sum(
        weight * (affinities[source] * F.col(listeners))
        for source, weight in weights.items()
    )


def _select_candidate_charts(
    history: DataFrame, profiles: DataFrame, weights: dict[str, float], count: int
) -> DataFrame:
    """Return each listener's candidate charts, keyed by ``way`` and ``label``, with ``reach`` positions to scan.

    ``bar`` is the pruning threshold: a score guaranteed for unheard songs by ``count`` distinct artists, or else 0.
    """
    artists = filter_not_null(history, "best")
    # Any artists would give a valid threshold, but high-scoring ones prune more.
    artist_order = [
        F.desc(F.col("artist_songs") * F.col("best") / F.col("artist_total")),
        F.asc("artist"),
    ]
    top_artists = top_n_per_group(
        artists.where("is_reached"), ["user_id"], artist_order, count
    ).join(profiles, "user_id")
    threshold = F.when(
        F.count("*") == count, F.min(_score(weights, "best", F.lit(0.0)))
    ).alias("bar")
    listeners = materialize(
        profiles.join(
            top_artists.groupBy("user_id").agg(threshold), "user_id", "left"
        ).fillna({"bar": 0.0})
    )

    def select_charts(df: DataFrame, source: str, *extra_columns: str) -> DataFrame:
        chart_keys = F.lit(CANDIDATE_SOURCES.index(source)).alias("way"), F.col(
            source
        ).alias("label")
        scan_depth = (F.col(f"{source}_songs") + count).alias("reach")
        return df.select(
            "user_id",
            "bar",
            "catalog_songs",
            "catalog_total",
            *chart_keys,
            scan_depth,
            *extra_columns,
        )

    can_meet_threshold = _score(weights, "best", F.col("strongest")) >= F.col("bar")
    artist_charts = select_charts(
        join_skewed(artists, listeners, "user_id").where(can_meet_threshold),
        "artist",
        "genres",
        "artist_songs",
    )
    listener_genres = listeners.select(
        "*", F.explode("genres").alias("genre", "genre_songs")
    )
    genre_charts = select_charts(
        listener_genres.withColumn("genres", F.create_map("genre", "genre_songs")),
        "genre",
        "genres",
    )
    catalog_charts = select_charts(listeners.withColumn("catalog", F.lit(0)), "catalog")
    non_artist_charts = genre_charts.unionByName(
        catalog_charts, allowMissingColumns=True
    )
    return artist_charts.unionByName(non_artist_charts, allowMissingColumns=True)


def _build_charts(catalog: DataFrame) -> DataFrame:
    """Rank each song in every chart (``way``, ``label``) it belongs to. Artist charts are ranked per genre."""
    exploded_sources = F.posexplode(F.array(F.lit(0), "genre", "artist")).alias(
        "way", "label"
    )
    chart_key = F.concat_ws(
        "/",
        "way",
        "label",
        F.when(F.col("way") == CANDIDATE_SOURCES.index("artist"), F.col("genre")),
    )
    chart_songs = filter_not_null(
        catalog.drop("leads", "rival").select("*", exploded_sources), "label"
    ).withColumn("chart", chart_key)
    return rank_chart_songs(chart_songs, "chart", "listeners").withColumn(
        "page", F.floor(F.col("position") / _PAGE_SIZE)
    )


def learned_song_recommendations(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Train on the plays before the last week and recommend ten unheard songs to each listener."""
    return personal_offers(
        read_logs(spark, data_dir), read_songs(spark, data_dir), as_of - WEEK
    )
