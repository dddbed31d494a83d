"""Test the core reports' physical plans for column pruning, predicate pushdown and shuffle counts."""

import re

import pytest

from earshot.operators import joins
from earshot.operators.sequences import sessions
from earshot.period import AS_OF
from earshot.plans.core import reports
from earshot.plans.songs.audience import mood_by_hour
from earshot.sources.tables import read_logs, read_songs
from tests.support import make_play, collect_sorted_rows, song, write_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_operators(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_top_songs_pushes_down_time_filter_and_avoids_global_sort(
    spark, small_dir, plan_of
):
    plan = plan_of(
        reports.get_top_songs(
            read_logs(spark, small_dir), read_songs(spark, small_dir), AS_OF
        )
    )
    assert "GreaterThanOrEqual(timestamp,2025-03-31 00:00:00)" in plan
    assert "ReadSchema: struct<song_id:string,timestamp:string>" in plan
    assert count_plan_operators("TakeOrderedAndProject", plan) == 1


def test_loyalty_reads_two_columns_of_each_table_once(cluster, small_dir, plan_of):
    counts = reports.count_genre_plays(
        read_logs(cluster, small_dir), read_songs(cluster, small_dir)
    )
    scans = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(reports.find_loyal_listeners(counts))
    )
    assert scans == ["user_id:string,song_id:string", "song_id:string,genre:string"]


def test_catalog_is_broadcast_only_when_small(spark, cluster, small_dir, plan_of):
    broadcast_plan, shuffle_plan = (
        plan_of(
            reports.enriched_plays(
                read_logs(session, small_dir), read_songs(session, small_dir)
            )
        )
        for session in (spark, cluster)
    )
    assert (
        count_plan_operators("BroadcastExchange", broadcast_plan),
        count_plan_operators("Exchange", broadcast_plan),
    ) == (1, 0)
    assert (
        count_plan_operators("BroadcastExchange", shuffle_plan),
        count_plan_operators("Exchange", shuffle_plan),
    ) == (0, 2)


def test_shuffled_rows_are_sorted_before_salting(cluster, tmp_path, plan_of):
    plays = [make_play(f"U{i}", "hit") for i in range(5000)]
    data_dir = write_tables(
        tmp_path, {"listening_logs": plays, "songs_metadata": [song("hit")]}
    )
    logs = read_logs(cluster, data_dir)
    songs = read_songs(cluster, data_dir)
    scan_plan, shuffle_plan = (
        plan_of(reports.count_genre_plays(df, songs))
        for df in (logs, logs.repartition(4, "user_id"))
    )
    assert "_lane" in scan_plan and "_lane" in shuffle_plan
    assert (
        count_plan_operators("Sort", shuffle_plan)
        == count_plan_operators("Sort", scan_plan) + 1
    )


def test_night_plays_are_parsed_once_and_shuffled_once(spark, small_dir, plan_of):
    plan = plan_of(reports.count_night_plays(read_logs(spark, small_dir)))
    assert (plan.count("try_cast"), count_plan_operators("Exchange", plan)) == (1, 1)


def test_mood_by_hour_salts_hot_key_without_reparsing_or_sorting_plays(
    cluster, tmp_path, plan_of, monkeypatch
):
    sampled_plans = []
    original_hot_key_loads = joins.hot_key_loads

    def spy_hot_key_loads(df, keys):
        sampled_plans.append(plan_of(df))
        return original_hot_key_loads(df, keys)

    monkeypatch.setattr(joins, "hot_key_loads", spy_hot_key_loads)
    plays = [make_play(f"U{i}", "hit") for i in range(5000)]
    data_dir = write_tables(
        tmp_path, {"listening_logs": plays, "songs_metadata": [song("hit")]}
    )
    plan = plan_of(mood_by_hour(cluster, data_dir))
    assert [text.count("try_cast") for text in (*sampled_plans, plan)] == [0, 1]
    assert "_lane" in plan and count_plan_operators("ShuffledHashJoin", plan) == 1


def test_mood_by_hour_covers_full_week_and_preserves_duplicates_and_nulls(
    cluster, tmp_path
):
    week_start = "2025-03-31 00:00:00"
    week_end = "2025-04-06 23:59:59"
    plays = [
        make_play(None, "S1", week_start),
        *[make_play("U1", "S2", week_end)] * 2,
        make_play("U1", "S2", "1969-12-31 23:59:59"),
    ]
    # Synthetic plays that should be excluded, some with deliberately malformed timestamps.
    plays += [
        make_play("U1", None),
        make_play("U1", "S404"),
        *(make_play("U1", "S1", ts) for ts in (None, "", "2025-02-30 10:00:00")),
    ]
    songs = [
        *[song("S1", mood="Sad")] * 3,
        song("S1", mood=None),
        song("S2", mood=""),
        song(None),
    ]
    data_dir = write_tables(
        tmp_path, {"listening_logs": plays, "songs_metadata": songs}
    )
    expected = [
        (1, 0, "Sad", 3, 0.75),
        (1, 0, None, 1, 0.25),
        (3, 23, "", 1, 1.0),
        (7, 23, "", 2, 1.0),
    ]
    assert collect_sorted_rows(mood_by_hour(cluster, data_dir)) == expected


def test_sessions_scan_log_once_each_for_hot_and_regular_users(
    cluster, tmp_path, plan_of, stored_rows
):
    plays = [make_play("guest", "S1")] * 3000 + [
        make_play(f"U{i}", "S1") for i in range(3000)
    ]
    plan = plan_of(
        sessions(read_logs(cluster, write_tables(tmp_path, {"listening_logs": plays})))
    )
    assert (
        sum(
            "timestamp:string" in scan
            for scan in re.findall(r"ReadSchema: struct<(.*)>", plan)
        )
        == 1
    )
    assert stored_rows() == 1
