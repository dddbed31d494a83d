"""Tests comparing estimates with exact results, on edge cases and on inputs large enough to saturate the sketches."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from earshot.plans.sketches import estimates
from tests.support import collect_sorted_rows, fetch_sql_rows


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_listener_counts_are_within_tolerance_and_play_counts_are_exact(
    spark, data_dir
):
    exact_rows = fetch_sql_rows(
        data_dir,
        """SELECT song_id, count(*), count(DISTINCT user_id) FROM logs
           WHERE user_id IS NOT NULL AND song_id IS NOT NULL GROUP BY song_id""",
    )
    expected = [
        (song_id, play_count, approx_count(listener_count))
        for song_id, play_count, listener_count in exact_rows
    ]
    assert (
        collect_sorted_rows(estimates.approx_song_listeners(spark, data_dir))
        == expected
    )


def test_listener_count_is_within_tolerance_at_high_cardinality(spark):
    logs_df = spark.range(600_000).select(
        (F.col("id") % 200_000).cast("string").alias("user_id"), F.lit("S1")
    )
    result_df = estimates.estimate_song_listeners(logs_df.toDF("user_id", "song_id"))
    assert collect_sorted_rows(result_df) == [("S1", 600_000, approx_count(200_000))]


def test_rolling_reach_is_within_tolerance_and_reads_only_stored_sketches(
    cluster, data_dir, tmp_path
):
    exact_rows = fetch_sql_rows(
        data_dir,
        """WITH visits AS (
               SELECT DISTINCT genre, played_at::DATE AS day, user_id FROM plays
               WHERE user_id IS NOT NULL AND played_at IS NOT NULL
           )
           SELECT genre, last_day, count(DISTINCT user_id) FILTER (day > last_day - 7), count(DISTINCT user_id)
           FROM (SELECT DISTINCT genre, day AS last_day FROM visits) JOIN visits USING (genre)
           WHERE day BETWEEN last_day - 29 AND last_day
           GROUP BY genre, last_day""",
    )
    reach_df = estimates.approx_rolling_genre_reach(cluster, data_dir, str(tmp_path))
    assert collect_sorted_rows(reach_df) == [
        (genre, day, approx_count(reach_7d), approx_count(reach_30d))
        for genre, day, reach_7d, reach_30d in exact_rows
    ]
    assert all(file.startswith(tmp_path.as_uri()) for file in reach_df.inputFiles())


def test_percentiles_are_observed_durations_within_half_percent_rank_error(
    spark, data_dir
):
    durations = defaultdict(list)
    for genre, duration in fetch_sql_rows(
        data_dir, "SELECT genre, duration_sec FROM plays WHERE duration_sec IS NOT NULL"
    ):
        durations[genre].append(duration)

    rows = collect_sorted_rows(estimates.approx_listen_time_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (genre, value) for genre in durations for value in (10, 25, 50, 75, 90, 99)
    ]
    for genre, percentile, play_count, duration in rows:
        lower_rank = bisect_left(durations[genre], duration)
        upper_rank = bisect_right(durations[genre], duration)
        assert play_count == len(durations[genre]) and lower_rank < upper_rank
        assert (
            100 * lower_rank / play_count <= percentile + 0.5
            and 100 * upper_rank / play_count >= percentile - 0.5
        )


def assert_heavy_hitters(rows: list[tuple], play_counts: dict[str, int]) -> None:
    total = sum(play_counts.values())
    reported_ids = {song_id for song_id, _, _ in rows}
    assert {
        song_id for song_id in play_counts if play_counts[song_id] >= 0.001 * total
    } <= reported_ids
    for song_id, estimate, total_plays in rows:
        assert play_counts[song_id] >= 0.0005 * total
        assert (
            abs(estimate - play_counts[song_id]) <= 0.0005 * total
            and total_plays == total
        )


def test_finds_all_heavy_hitters(spark, data_dir):
    play_counts = fetch_sql_rows(
        data_dir,
        "SELECT song_id, count(*) FROM logs WHERE song_id IS NOT NULL GROUP BY song_id",
    )
    assert_heavy_hitters(
        collect_sorted_rows(estimates.approx_heavy_songs(spark, data_dir)),
        dict(play_counts),
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    song_id = (
        F.when(row_id % 1000 == 0, "just in")
        .when(row_id % 2500 == 1, "just out")
        .when(row_id % 3 == 0, "hit")
    )
    logs_df = spark.range(300_000, numPartitions=2).select(
        song_id.otherwise(row_id.cast("string")).alias("song_id")
    )
    assert_heavy_hitters(
        collect_sorted_rows(estimates.find_heavy_hitter_songs(logs_df)),
        dict(collect_sorted_rows(logs_df.groupBy("song_id").count())),
    )
