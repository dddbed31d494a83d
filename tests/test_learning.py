"""Tests for the ML jobs: output rows, accuracy on held-out plays and absence of data leakage."""

from collections import Counter
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pytest
from earshot.plans.learning import personal
from earshot.plans.learning.churn import predict_churn
from earshot.plans.learning.moods import predicted_moods
from earshot.plans.learning.personal import personal_offers
from earshot.plans.learning.play_outcomes import (
    predict_listen_times,
    predict_skip_probabilities,
)
from tests.accuracy import CUTOFF
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    to_pandas,
    at,
    create_logs_df,
    make_play,
    collect_sorted_rows,
    song,
    create_songs_df,
    write_tables,
)

SCORED_PLAYS_SQL = f"FROM logs WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND played_at >= {CUTOFF}"

# Ground-truth columns for each prediction job, holding the outcomes observed since the cutoff.
LABEL_COLUMNS = {
    "churn_prediction": ["churned"],
    "skip_prediction": ["skipped"],
    "listen_time_prediction": ["duration_sec"],
    "genre_play_forecast": ["actual_plays"],
    "learned_song_recommendations": [],
}


def write_tables_with_altered_holdout(job: str, data_dir: Path) -> str:
    """Write the edge-case tables, dropping the holdout plays or, if the job scores them, altering their durations."""
    tables = generate_edge_case_tables()
    train_rows = [
        row for row in tables["listening_logs"] if (row[2] or "") < "2025-03-31"
    ]
    holdout_rows = [
        row for row in tables["listening_logs"] if (row[2] or "") >= "2025-03-31"
    ]
    duration_mapping = {0: 200, 29: 100, 100: 0, 200: 29}
    altered_rows = [
        (*row[:3], duration_mapping.get(row[3], row[3])) for row in holdout_rows
    ]
    scores_plays = job in ("skip_prediction", "listen_time_prediction")
    return write_tables(
        data_dir,
        tables
        | {"listening_logs": train_rows + altered_rows if scores_plays else train_rows},
    )


def test_mood_prediction_excludes_own_label(spark):
    logs_df = create_logs_df(
        spark,
        [make_play("U1", song_id) for song_id in ("S1", "S2", "S3")]
        + [make_play("U2", "alone")],
    )

    def predict_mood(song_id: str, own_mood: str | None) -> str:
        moods = {
            "S1": "Sad",
            "S2": "Sad",
            "S3": "Calm",
            "alone": "Calm",
            song_id: own_mood,
        }
        songs = [
            song(name, mood=mood, artist=None if name == "alone" else "Ada")
            for name, mood in moods.items()
        ]
        return (
            to_pandas(predicted_moods(logs_df, create_songs_df(spark, songs)))
            .set_index("song_id")
            .predicted_mood[song_id]
        )

    assert predict_mood("S1", "Angry") == predict_mood("S1", None) == "Sad"
    assert predict_mood("alone", "Angry") == predict_mood("alone", "Calm") == "Sad"


def test_mood_prediction_is_null_for_only_labeled_song(spark):
    songs_df = create_songs_df(spark, [song("S1", mood="Sad"), song("S2", mood=None)])
    result_df = predicted_moods(
        create_logs_df(spark, [make_play("U1", "S1"), make_play("U2", "S2")]), songs_df
    )
    assert collect_sorted_rows(result_df) == [
        ("S1", 1, "Sad", None),
        ("S2", 1, None, "Sad"),
    ]


def test_models_trained_on_constant_label_predict_that_label(spark):
    days = ["2025-03-12", "2025-03-19", "2025-03-26", "2025-04-02"]
    logs_df = create_logs_df(
        spark, [make_play("U1", "S1", f"{day} 10:00:00") for day in days]
    )
    songs_df = create_songs_df(spark, [])
    cutoff = at("2025-03-31")
    result_dfs = (
        predict_churn(logs_df, cutoff),
        predict_skip_probabilities(logs_df, songs_df, cutoff),
        predict_listen_times(logs_df, songs_df, cutoff),
    )
    assert [
        row[-1] for result_df in result_dfs for row in collect_sorted_rows(result_df)
    ] == pytest.approx([0, 0, 100], abs=0.01)


def test_recommendations_match_brute_force_scoring(spark, monkeypatch):
    weights = {"catalog": 0.2, "genre": 0.5, "artist": 0.3}
    monkeypatch.setattr(personal, "learn_way_weights", lambda *_: weights)
    rng = Random(13)
    genres = [*"abcdefg", None]
    artists = [*"ABCDEFGH", None]
    song_features = {
        f"S{i:03d}": {
            "catalog": "",
            "genre": rng.choice(genres),
            "artist": rng.choice(artists),
        }
        for i in range(300)
    }
    songs_by_user = {
        f"U{i}": set(rng.choices(list(song_features), range(300), k=rng.randint(1, 40)))
        for i in range(80)
    }
    songs_by_user["nearly all"] = set(list(song_features)[1:])
    for artist, track in product("WXYZ", "12"):
        song_features[artist + track] = {"catalog": "", "genre": None, "artist": artist}
    songs_by_user |= {
        "loyal": {"W1", "W2", "X1", "X2", "Y1", "Y2", "Z1"},
        "other": {"Z2"},
    }

    listener_counts = Counter(
        song_id for songs in songs_by_user.values() for song_id in songs
    )
    group_totals = Counter(
        group
        for song_id in listener_counts.elements()
        for group in song_features[song_id].items()
    )
    expected = []
    for user_id, songs in songs_by_user.items():
        user_group_counts = Counter(
            group
            for song_id in songs
            for group in song_features[song_id].items()
            if group[1] is not None
        )
        affinities = {
            group: count / len(songs) / group_totals[group]
            for group, count in user_group_counts.items()
        }
        scores = dict.fromkeys(song_features.keys() - songs, 0.0)
        for song_id, feature in product(scores, weights):
            scores[song_id] += weights[feature] * (
                affinities.get((feature, song_features[song_id][feature]), 0.0)
                * listener_counts[song_id]
            )
        top_songs = sorted(scores, key=lambda song_id: (-scores[song_id], song_id))[:4]
        expected += [
            (user_id, rank, song_id, scores[song_id])
            for rank, song_id in enumerate(top_songs, 1)
        ]

    logs_df = create_logs_df(
        spark,
        [
            make_play(user_id, song_id)
            for user_id, songs in songs_by_user.items()
            for song_id in songs
        ],
    )
    songs_df = create_songs_df(
        spark,
        [
            song(song_id, features["genre"], artist=features["artist"])
            for song_id, features in song_features.items()
        ],
    )
    recommendations = collect_sorted_rows(
        personal_offers(logs_df, songs_df, at("2025-04-07"), count=4)
    )
    assert recommendations == sorted(expected)
    assert ("loyal", 1, "Z2") in [row[:3] for row in recommendations]


def test_recommendations_use_artist_affinity_only_when_users_repeat_artists(spark):
    """With ten artists of eight songs each, compare users who play one artist with users who never repeat an artist."""
    catalog = [
        song(f"{artist}-{track}", artist=str(artist))
        for artist in range(10)
        for track in range(8)
    ]
    rng = Random(10)
    single_artist_history = [
        (user, f"{user % 10}-{track}")
        for user in range(200)
        for track in rng.sample(range(8), 4)
    ]
    multi_artist_history = [
        (user, f"{artist}-{rng.randrange(8)}")
        for user in range(200)
        for artist in rng.sample(range(10), 4)
    ]

    def get_top_recommendation(history: list[tuple]) -> str:
        plays = [
            make_play(f"U{user}", song_id)
            for user, song_id in [*history, *((user, "hit") for user in range(60))]
        ]
        logs_df = create_logs_df(spark, [*plays, make_play("new", "3-0")])
        songs_df = create_songs_df(spark, [*catalog, song("hit")])
        return (
            personal_offers(logs_df, songs_df, at("2025-04-07"), count=1)
            .where("user_id = 'new'")
            .first()
            .song_id
        )

    assert get_top_recommendation(single_artist_history).startswith("3-")
    assert get_top_recommendation(multi_artist_history) == "hit"


def test_recommendations_materialize_few_rows_relative_to_input(spark, stored_rows):
    rng = Random(14)
    songs_df = create_songs_df(
        spark, [song(f"S{i}", artist=str(i // 5)) for i in range(500)]
    )
    plays = [
        make_play(f"U{user}", f"S{i}")
        for user in range(200)
        for i in rng.sample(range(500), 50)
    ]
    assert (
        personal_offers(
            create_logs_df(spark, plays), songs_df, at("2025-04-07")
        ).count()
        == 2000
    )
    assert stored_rows() < 5 * len(plays)
