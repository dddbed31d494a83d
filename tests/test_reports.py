"""Test the core reports' boundary conditions, their output files, and the batch job that writes them.

The plays, malformed timestamps and stale files are synthetic test data.
"""

from collections import Counter
from datetime import timedelta

import pytest

from earshot.definitions import load_job_sql
from earshot.plans.core import reports
from earshot.plans.core.batch import run_reports
from earshot.sources.csv_files import read_songs_csv, write_csv
from earshot.sources.tables import read_logs, read_songs
from tests.support import (
    at,
    read_json_lines,
    create_logs_df,
    make_play,
    collect_sorted_rows,
    run_sql,
    song,
    create_songs_df,
)

# Sort order of each report's output files, as (column, descending).
OUTPUT_SORT_ORDER = {
    "user_favorite_genres": ("user_id", False),
    "avg_listen_time_per_song": ("play_count", True),
    "top_songs_this_week": ("play_count", True),
    "genre_loyalty_scores": ("loyalty_score", True),
    "night_owl_users": ("night_plays", True),
}


def build_genre_counts(spark, plays_by_user: dict[str, str]):
    """Count plays per user and genre from strings with one song ID character per play.

    Songs "a" and "b" are in the genre of the same name, "x" has a null genre, and "?" is not in the catalog.
    """
    songs = create_songs_df(spark, [song("a", "a"), song("b", "b"), song("x", None)])
    logs = create_logs_df(
        spark,
        [
            make_play(user_id, song_id)
            for user_id, song_ids in plays_by_user.items()
            for song_id in song_ids
        ],
    )
    return reports.count_genre_plays(logs, songs)


def test_favorite_genre_ties_break_alphabetically_with_nulls_last(spark):
    counts = build_genre_counts(
        spark,
        {"tie": "ba", "null tie": "xb", "null wins": "xxa", "unknown": "?", None: "b"},
    )
    expected = [
        ("null tie", "b", 1),
        ("null wins", None, 2),
        ("tie", "a", 1),
        (None, "b", 1),
    ]
    assert collect_sorted_rows(reports.get_favorite_genres(counts)) == expected


def test_loyalty_must_be_strictly_above_the_threshold(spark):
    counts = build_genre_counts(
        spark, {"at": "aaaab", "above": "aaaaab", "once": "b??", "tie": "ab", None: "a"}
    )
    assert collect_sorted_rows(reports.find_loyal_listeners(counts)) == [
        ("above", "a", 5 / 6),
        ("once", "b", 1.0),
    ]
    assert collect_sorted_rows(reports.find_loyal_listeners(counts, threshold=0.4))[
        -2:
    ] == [("tie", "a", 0.5), ("tie", "b", 0.5)]


def test_top_songs_window_has_inclusive_start_and_no_upper_bound(spark):
    play_times = {
        "before": "2025-05-31 23:59:59",
        "first": "2025-06-01 00:00:00",
        "future": "2030-01-01 00:00:00",
    }
    logs = create_logs_df(
        spark,
        [
            make_play("U1", song_id, timestamp)
            for song_id, timestamp in play_times.items()
        ],
    )
    songs = create_songs_df(spark, map(song, play_times))
    assert collect_sorted_rows(
        reports.get_top_songs(logs, songs, at("2025-06-08")).select("song_id")
    ) == [("first",), ("future",)]
    longer_window_df = reports.get_top_songs(
        logs, songs, at("2025-06-08"), span=timedelta(days=8), length=1
    )
    assert collect_sorted_rows(longer_window_df.select("song_id")) == [("before",)]


def test_night_window_ends_before_5am(cluster):
    times_of_day = ["00:00:00", "04:59:59", "05:00:00", "23:59:59", "04:61:00"]
    logs = create_logs_df(
        cluster,
        [
            make_play(time, "unknown song", f"2025-03-01 {time}")
            for time in times_of_day
        ],
    )
    assert collect_sorted_rows(reports.count_night_plays(logs)) == [
        ("00:00:00", 1),
        ("04:59:59", 1),
    ]


def test_enriched_log_can_be_partitioned_by_date(spark, tmp_path):
    logs = create_logs_df(
        spark,
        [
            make_play("U1", "S1"),
            make_play("U2", "S1", "n/a"),
            make_play("U3", "S1", "0001-01-01 00:00:00"),
        ],
    )
    plays = reports.enriched_plays(logs, create_songs_df(spark, [song("S1")]))
    assert collect_sorted_rows(
        reports.write_enriched(plays, str(tmp_path), by_date=True)
    ) == collect_sorted_rows(plays)
    assert (tmp_path / "play_date=2025-04-01").is_dir()


@pytest.fixture(scope="module")
def batch(spark, small_dir, tmp_path_factory):
    """Run the batch job on CSV copies of the sample tables, overwriting stale output from an interrupted run."""
    base_dir = tmp_path_factory.mktemp("batch")
    write_csv(read_logs(spark, small_dir), f"{base_dir}/logs")
    write_csv(read_songs(spark, small_dir), f"{base_dir}/songs")
    for stale_file in (
        "night_owl_users/part-99999.json",
        "enriched_logs/_temporary/0/task_1/part-0.parquet",
    ):
        path = base_dir / "output" / stale_file
        path.parent.mkdir(parents=True)
        path.write_text('{"user_id": "stale"}\n')
    row_counts = run_reports(
        spark,
        f"{base_dir}/logs",
        f"{base_dir}/songs",
        f"{base_dir}/output",
        at("2025-04-07"),
    )
    return base_dir, dict(collect_sorted_rows(row_counts))


@pytest.mark.parametrize("report", OUTPUT_SORT_ORDER)
def test_batch_job_writes_complete_sorted_reports(batch, small_dir, report):
    base_dir, row_counts = batch
    records = read_json_lines(base_dir / "output" / report)
    expected = run_sql(small_dir, load_job_sql(report))
    assert Counter(
        tuple(map(record.get, expected.column_names)) for record in records
    ) == Counter(collect_sorted_rows(expected))
    assert row_counts[report] == len(records)

    column, descending = OUTPUT_SORT_ORDER[report]
    values = [record[column] for record in records if column in record]
    assert values == sorted(values, reverse=descending)


def test_batch_job_writes_enriched_log_and_counts_input_rows(spark, batch, small_dir):
    base_dir, row_counts = batch
    enriched = collect_sorted_rows(
        spark.read.parquet(f"{base_dir}/output/enriched_logs")
    )
    assert enriched == collect_sorted_rows(
        run_sql(small_dir, load_job_sql("enriched_logs_export"))
    )
    assert row_counts["enriched_logs"] == len(enriched)
    assert row_counts["listening_logs"] == read_logs(spark, small_dir).count()
    assert (
        row_counts["songs_metadata"]
        == read_songs_csv(spark, f"{base_dir}/songs").count()
    )
