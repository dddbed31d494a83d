"""Test the target encodings used to predict play outcomes against brute-force results."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from earshot.operators.hot_keys import hot_key_loads
from earshot.operators.plays import filter_by_play_time
from earshot.plans.learning.play_outcomes import (
    PRIOR_PLAYS,
    TARGET_ENCODING_GROUPS,
    track_records,
)
from tests.support import (
    at,
    create_logs_df,
    make_play,
    collect_sorted_rows,
    song,
    create_songs_df,
)

PAST = "2025-03-20 12:00:00"
LATER = "2025-04-02 12:00:00"


def test_target_encodings_are_exact_and_only_hot_keys_are_preaggregated(
    cluster, stored_rows
):
    rng = Random(17)
    users = rng.choices([*(f"U{i}" for i in range(300)), *["guest"] * 150], k=6000)
    song_ids = [*(f"S{i}" for i in range(2000)), *["hit"] * 1000]
    genres = {"hit": "Pop", "S0": None} | {f"S{i}": "AB"[i % 2] for i in range(1, 50)}
    user_song_pairs = [
        (user, rng.choice(song_ids[::25] if user == "guest" else song_ids))
        for user in users
    ]
    rows = [
        make_play(*pair, rng.choice([PAST, PAST, LATER]), rng.randint(0, 90))
        for pair in user_song_pairs
    ]

    def get_group_keys(user_id: str, song_id: str) -> list:
        return [song_id, user_id, (user_id, genres.get(song_id))]

    train_rows = [row for row in rows if row[2] == PAST]
    play_counts = Counter(
        group for row in train_rows for group in get_group_keys(*row[:2])
    )
    skip_counts = Counter(
        group for row in train_rows if row[3] < 30 for group in get_group_keys(*row[:2])
    )
    global_skip_rate = sum(row[3] < 30 for row in train_rows) / len(train_rows)
    expected = []
    for user_id, song_id, timestamp, duration_sec in rows:
        is_train, is_train_skip = (
            timestamp == PAST,
            timestamp == PAST and duration_sec < 30,
        )
        leave_one_out_counts = [
            (play_counts[group] - is_train, skip_counts[group] - is_train_skip)
            for group in get_group_keys(user_id, song_id)
        ]
        expected.append(
            tuple(
                (skips - global_skip_rate * count) / (count + PRIOR_PLAYS)
                for count, skips in leave_one_out_counts
            )
        )

    plays = filter_by_play_time(create_logs_df(cluster, rows))
    songs = create_songs_df(
        cluster, [song(*song_genre) for song_genre in genres.items()]
    )
    assert hot_key_loads(plays, ["user_id"]) and hot_key_loads(plays, ["song_id"])
    encoded_df = track_records(
        plays, songs, F.col("duration_sec") < 30, at("2025-03-31")
    )
    assert collect_sorted_rows(encoded_df.select(*TARGET_ENCODING_GROUPS)) == [
        pytest.approx(row) for row in sorted(expected)
    ]
    assert stored_rows() < 1.1 * len(rows)
