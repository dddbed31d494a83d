"""Registry of jobs that run on a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from earshot.plans.catalog import history, rereleases, upsert
from earshot.plans.core import mood_lift, reports
from earshot.plans.exports import csv_exports, naming
from earshot.plans.graphs import artists, flow, twins
from earshot.plans.incremental import listen_time, nightly, play_log
from earshot.plans.learning import (
    churn,
    embeddings,
    forecast,
    moods,
    personal,
    play_outcomes,
    segments,
    suspicious,
)
from earshot.plans.listeners import activity, tastes
from earshot.plans.quality import checks, deliveries, play_times
from earshot.plans.recommendations import backtest, neighbors, popular, stated
from earshot.plans.sketches import estimates
from earshot.plans.songs import audience, charts, royalties
from earshot.plans.synthetic import catalog, listening
from earshot.streaming import genres, night_owls, plays, sessions, top_songs

Job = Callable[..., DataFrame]

JOBS_BY_SUBJECT: dict[str, tuple[Job, ...]] = {
    "Reports": (
        reports.user_favorite_genres,
        reports.avg_listen_time_per_song,
        reports.top_songs_this_week,
        mood_lift.happy_recommendations,
        reports.genre_loyalty_scores,
        reports.night_owl_users,
        reports.enriched_logs_export,
    ),
    "Input quality": (
        checks.input_null_counts,
        checks.catalog_duplicate_keys,
        checks.unmatched_plays,
        checks.song_id_repairs,
        checks.dedupe_plays,
        checks.catalog_label_spellings,
        deliveries.log_csv_validation,
        deliveries.catalog_delivery_diff,
        play_times.recover_play_times,
        rereleases.song_rereleases,
    ),
    "Exports": (
        csv_exports.export_logs_csv,
        csv_exports.export_catalog_csv,
        naming.assign_padded_ids,
        naming.disambiguate_song_titles,
    ),
    "Listeners": (
        tastes.user_genre_shares,
        tastes.user_top_tastes,
        tastes.favorite_genre_shifts,
        tastes.user_song_history,
        tastes.user_listening_profile,
        tastes.stated_taste_listen_time,
        activity.listening_sessions,
        activity.active_listeners,
        activity.weekly_retention,
        activity.concurrent_plays,
        activity.frequent_night_owls_local,
    ),
    "Songs": (
        charts.genre_charts_this_week,
        charts.weekly_chart_backfill,
        charts.trending_songs,
        charts.mood_audience_top_songs,
        charts.song_popularity_curve,
        audience.artist_audience_report,
        audience.genre_mood_totals,
        audience.mood_by_hour,
        audience.song_engagement,
        audience.unplayed_songs,
        royalties.artist_royalty_shares,
    ),
    "Recommendations": (
        popular.favorite_genre_recommendations,
        backtest.recommendation_backtest,
        neighbors.similar_songs,
        neighbors.similar_song_recommendations,
        stated.taste_song_weights,
        stated.taste_weighted_playlists,
    ),
    "Networks": (
        flow.next_song_transitions,
        flow.song_pagerank,
        flow.steps_to_happy_song,
        artists.artist_scenes,
        artists.frequent_artist_sets,
        twins.approx_similar_listeners,
    ),
    "Stored tables": (
        upsert.catalog_upsert,
        history.catalog_history,
        history.point_in_time_genre_plays,
        play_log.play_log_daily_merge,
        listen_time.song_listen_time_upsert,
        nightly.nightly_reports_refresh,
    ),
    "Live feed": (
        plays.stream_enriched_plays,
        plays.stream_dedupe_plays,
        genres.stream_genre_loyalty,
        genres.stream_hourly_genre_plays,
        top_songs.stream_top_songs,
        sessions.stream_listening_sessions,
        night_owls.stream_night_owl_users,
    ),
    "Estimates": (
        estimates.approx_song_listeners,
        estimates.approx_rolling_genre_reach,
        estimates.approx_listen_time_quantiles,
        estimates.approx_heavy_songs,
    ),
    "Learning": (
        personal.learned_song_recommendations,
        embeddings.song_embeddings,
        segments.listener_segments,
        play_outcomes.skip_prediction,
        play_outcomes.listen_time_prediction,
        churn.churn_prediction,
        moods.missing_mood_prediction,
        forecast.genre_play_forecast,
        suspicious.suspicious_accounts,
        suspicious.trusted_top_songs,
    ),
    "Invented data": (
        catalog.synthetic_catalog,
        listening.synthetic_tastes,
        listening.synthetic_plays,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs
}
