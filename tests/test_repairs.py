"""Test timestamp recovery and re-release detection. The malformed timestamps are synthetic test data."""

from earshot.definitions import load_job_sql
from earshot.plans.catalog.rereleases import find_rereleases
from earshot.plans.quality.play_times import recover_play_times
from tests.support import (
    NOON,
    assert_tables_equal,
    at,
    create_logs_df,
    make_play,
    collect_sorted_rows,
    run_sql,
    song,
    create_songs_df,
    write_tables,
)

PARSEABLE_TIMESTAMPS = {
    "2025-03-01": ("iso", "2025-03-01 00:00"),
    " 2025-03-01 10:00:00 ": ("iso", "2025-03-01 10:00"),
    "2025-03-01T10:05": ("iso", "2025-03-01 10:05"),
    "2025-03-01T10:05Z": ("iso", "2025-03-01 10:05"),
    "2025-03-01 00:30+18:00": ("iso", "2025-02-28 06:30"),
    "2025-03-01T10:00:00.5-03:30": ("iso", "2025-03-01 13:30:00.5"),
    "1969-12-31T23:59:59.999999999": ("iso", "1969-12-31 23:59:59.999999"),
    "29/02/2024 23:59": ("day_first", "2024-02-29 23:59"),
    "1740823200123": ("epoch_ms", "2025-03-01 10:00:00.123"),
}
UNPARSEABLE_TIMESTAMPS = [
    *(
        "",
        "2025-03-01Z",
        "2025-03-01T10",
        "2025-03-01t10:00",
        "2025-03-01T10:00z",
        "2025-03-01  10:00",
        "\t2025-03-01",
    ),
    *(
        "2025-03-01T10:00+18:01",
        "2025-03-01T10:00+05:60",
        "2025-03-01T10:00.5",
        "2025-03-01T10:00:00.1234567890",
    ),
    *(
        "0000-03-01",
        "2025-02-30",
        "2025-03-01T24:00",
        "2025-03-01T10:00:60",
        "29/02/2025 10:00",
        "01/03/0000 10:00",
    ),
    *(
        "01/03/2025 24:00",
        "01/03/2025 10:00:00",
        "1740823200",
        "-740823200123",
        "\u0661" * 13,
    ),
]


def test_plays_are_written_with_parsed_timestamp_or_quarantined(cluster, tmp_path):
    raw_timestamps = [NOON, None, *PARSEABLE_TIMESTAMPS, *UNPARSEABLE_TIMESTAMPS]
    data_dir = write_tables(
        tmp_path,
        {"listening_logs": [make_play("U1", "S1", raw) for raw in raw_timestamps] * 2},
    )
    result = recover_play_times(cluster, data_dir, data_dir)

    recovered = [
        (raw, fmt, at(timestamp), 2)
        for raw, (fmt, timestamp) in PARSEABLE_TIMESTAMPS.items()
    ]
    unparseable = [(raw, "unreadable", None, 2) for raw in UNPARSEABLE_TIMESTAMPS]
    assert collect_sorted_rows(result) == [
        *sorted(recovered + unparseable),
        (None, "missing", None, 2),
    ]
    assert_tables_equal(result, run_sql(data_dir, load_job_sql("recover_play_times")))
    valid_df = cluster.read.parquet(f"{data_dir}/recover_play_times/plays")
    assert [row[2] for row in collect_sorted_rows(valid_df)] == sorted(
        [at(NOON), *(row[2] for row in recovered)] * 2
    )
    quarantined_df = cluster.read.parquet(
        f"{data_dir}/recover_play_times/quarantined_plays"
    ).select("timestamp", "reason")
    assert (
        collect_sorted_rows(quarantined_df)
        == sorted(row[:2] for row in unparseable * 2) + [(None, "missing")] * 2
    )


def test_rerelease_matching_normalizes_case_whitespace_and_unicode(spark):
    titles = {
        "S1": "Caf\u00e9",
        "S2": " CAFE\u0301 ",
        "S3": "caf\u00e9",
        "S4": "Cafe",
        "S5": "Caf\u00e9 (Live)",
    }
    untitled_songs = [
        song(song_id, title=title)
        for song_id, title in zip("abcd", [" ", " ", None, None])
    ]
    other_artist_song = song("S6", title="Café", artist="Bo")
    songs = [
        *(song(song_id, title=title) for song_id, title in titles.items()),
        other_artist_song,
    ]
    logs = create_logs_df(
        spark, [make_play(None, "S3", "n/a"), make_play("U1", "S2")] * 2
    )
    result = find_rereleases(create_songs_df(spark, songs + untitled_songs), logs)
    assert collect_sorted_rows(result) == [
        ("S1", "S2", 0, 3, 4),
        ("S2", "S2", 2, 3, 4),
        ("S3", "S2", 2, 3, 4),
    ]
