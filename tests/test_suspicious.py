"""Bots injected among synthetic human listeners must be detected and excluded from the chart."""

from collections import Counter
from datetime import timedelta
from random import Random

import pytest

from earshot.operators import hot_keys
from earshot.plans.learning.suspicious import (
    account_signals,
    score_accounts,
    suspicious_accounts,
    trusted_chart,
    trusted_top_songs,
)
from tests.accuracy import roc_auc
from tests.support import (
    to_pandas,
    at,
    create_logs_df,
    make_play,
    collect_sorted_rows,
    run_sql,
    song,
    create_songs_df,
    fetch_sql_rows,
    write_tables,
)

WEEK_START = at("2025-03-31")
SONG_IDS = [f"S{number:03d}" for number in range(400)]
BOT_FARM_USER_IDS = [f"farm{number}" for number in range(12)]
BOT_SIGNALS = {
    "looper": "stops_once_counted",
    "sleepless": "never_sleeps",
    "parallel": "plays_in_parallel",
}


def make_play_sequence(
    user_id: str,
    day: int,
    hour: int,
    song_ids: list[str],
    durations: list[int],
    pause: int = 300,
) -> list:
    start = WEEK_START + timedelta(days=day, hours=hour)
    timestamps = (
        str(start + timedelta(seconds=index * pause)) for index in range(len(song_ids))
    )
    return [
        make_play(user_id, *values) for values in zip(song_ids, timestamps, durations)
    ]


@pytest.fixture(scope="module")
def week() -> list[tuple]:
    rng, plays = Random(9), []

    def random_durations(count: int) -> list[int]:
        return [rng.randint(5, 290) for _ in range(count)]

    for day in range(7):
        for number in range(60):
            plays += make_play_sequence(
                f"U{number}",
                day,
                rng.randint(8, 21),
                rng.choices(SONG_IDS, k=8),
                random_durations(8),
            )
        for user_id in BOT_FARM_USER_IDS:
            plays += make_play_sequence(
                user_id,
                day,
                rng.randint(8, 21),
                rng.choices(SONG_IDS[100:120], k=12),
                random_durations(12),
            )
        for hour in range(24):
            plays += make_play_sequence(
                "sleepless", day, hour, rng.choices(SONG_IDS), random_durations(1)
            )
        plays += make_play_sequence(
            "devoted fan",
            day,
            19,
            rng.choices(SONG_IDS[:4], k=12),
            random_durations(12),
        )
        plays += make_play_sequence(
            "looper", day, 9, ["S399"] * 100, [31] * 100, pause=32
        )
    plays += make_play_sequence(
        "parallel",
        0,
        12,
        rng.choices(SONG_IDS[:200], k=300),
        random_durations(300),
        pause=5,
    )
    return (
        plays
        + [plays[0]] * 500
        + [
            make_play("U1", "S398", "2026-04-01 12:00:00", duration)
            for duration in range(40)
        ]
    )


@pytest.fixture(scope="module")
def tables(spark, week):
    songs = [
        song(song_id, artist=f"Artist {index // 4}")
        for index, song_id in enumerate(SONG_IDS)
    ]
    return create_logs_df(spark, week), create_songs_df(spark, songs)


@pytest.fixture(scope="module")
def scores(tables):
    return score_accounts(account_signals(*tables))


def test_flags_only_bots_with_expected_reasons(scores):
    reasons = dict(
        collect_sorted_rows(scores.where("is_suspicious").select("user_id", "reasons"))
    )
    expected = BOT_SIGNALS | dict.fromkeys(BOT_FARM_USER_IDS, "has_twins")
    assert reasons.keys() == expected.keys()
    assert all(reason in reasons[user_id] for user_id, reason in expected.items())


def test_trusted_chart_counts_deduplicated_human_plays(week, tables, scores):
    play_counts = Counter(
        row[1]
        for row in set(week)
        if row[0] not in {*BOT_SIGNALS, *BOT_FARM_USER_IDS} and row[2] < "2025-04-07"
    )
    top_ten = sorted(play_counts.items(), key=lambda item: (-item[1], item[0]))[:10]
    chart = trusted_chart(*tables, scores, at("2025-04-07"))
    assert collect_sorted_rows(chart.select("song_id", "play_count")) == sorted(top_ten)


def test_trusted_chart_includes_plays_with_null_user_id(spark, week, tmp_path):
    anonymous_plays = [
        make_play(None, "S300", duration_sec=duration) for duration in range(200)
    ]
    tables = {
        "listening_logs": week + anonymous_plays * 2,
        "songs_metadata": [song("S300"), song("S399")],
    }
    human_play_counts = Counter(
        row[1] for row in set(week) if row[0] not in BOT_SIGNALS
    )
    chart = trusted_top_songs(spark, write_tables(tmp_path, tables)).select(
        "song_id", "play_count"
    )
    assert collect_sorted_rows(chart) == [
        ("S300", human_play_counts["S300"] + 200),
        ("S399", human_play_counts["S399"]),
    ]


def test_detects_large_bot_farm_without_pairwise_comparison(spark, stored_rows):
    """20,000 bot accounts each play most of the same 30 songs; 5,000 human accounts play random songs."""
    plays = spark.range(25_000 * 30).selectExpr(
        "concat(IF(id < 600000, 'farm', 'person'), id div 30) AS user_id",
        "string(IF(id < 600000, id % 30, pmod(xxhash64(id), 5000))) AS song_id",
        "format_string('2025-03-%02d 12:00:00', id % 30 + 1) AS timestamp",
        "int(50 + pmod(hash(id), 240)) AS duration_sec",
    )
    logs = plays.where("pmod(hash(user_id, timestamp), 20) > 0")
    flagged_user_ids = to_pandas(
        score_accounts(account_signals(logs, create_songs_df(spark, []))).where(
            "is_suspicious"
        )
    ).user_id
    assert (
        len(flagged_user_ids) >= 19_800
        and flagged_user_ids.str.startswith("farm").all()
    )
    assert stored_rows() < 3 * logs.count()


def test_non_hot_accounts_are_not_materialized_per_play_or_song(cluster, stored_rows):
    sequences = (
        make_play_sequence(
            f"U{number}", 0, 8, SONG_IDS[number : number + 200], list(range(200))
        )
        for number in range(100)
    )
    plays = [row for sequence in sequences for row in sequence]
    signals = account_signals(
        create_logs_df(cluster, plays), create_songs_df(cluster, [])
    )
    assert collect_sorted_rows(signals.select("play_count")) == [(200,)] * 100
    assert stored_rows() < len(plays) / 2


def test_signals_match_with_and_without_hot_key_handling(cluster, week, monkeypatch):
    hot_key_plays = make_play_sequence(
        "guest", 0, 0, SONG_IDS * 8, [None, 0, 35, 200, 4000] * 640, pause=30
    )
    plays = [
        *week,
        *hot_key_plays,
        *hot_key_plays[:9],
        make_play("guest", None, "n/a"),
        make_play("timeless", None, None, None),
    ]

    def collect_signals(is_guest_hot: bool) -> list[tuple]:
        logs = create_logs_df(cluster, plays)
        assert (
            logs.where(hot_keys.is_hot_key("user_id", logs))
            .where("user_id = 'guest'")
            .isEmpty()
            != is_guest_hot
        )
        return collect_sorted_rows(
            account_signals(logs, create_songs_df(cluster, [song("S001")]))
        )

    signals_with_hot_key = collect_signals(is_guest_hot=True)
    monkeypatch.setattr(hot_keys, "HOT_LOAD", 100)
    assert signals_with_hot_key == collect_signals(is_guest_hot=False)
    assert ("timeless", 1, *[0.0] * 7) in signals_with_hot_key


def test_accounts_labeled_automated_score_higher(spark, medium_dir):
    labels = run_sql(
        medium_dir, "FROM account_labels WHERE is_automated IS NOT NULL"
    ).to_pandas()
    labeled_scores = to_pandas(suspicious_accounts(spark, medium_dir)).merge(
        labels, on="user_id"
    )
    assert roc_auc(labeled_scores.is_automated, labeled_scores.suspicion_score) >= 0.8


def test_scores_every_account_despite_edge_case_rows(cluster, awkward_dir):
    scores = suspicious_accounts(cluster, awkward_dir)
    expected_sql = "SELECT user_id, count(*) FROM (SELECT DISTINCT * FROM logs) WHERE user_id IS NOT NULL GROUP BY user_id"
    assert collect_sorted_rows(
        scores.select("user_id", "play_count")
    ) == fetch_sql_rows(awkward_dir, expected_sql)
    assert to_pandas(scores).suspicion_score.between(0, 1).all()
