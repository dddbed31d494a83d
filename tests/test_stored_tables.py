"""Test that persisted tables stay correct with duplicate, out-of-order and interrupted batches."""

import shutil
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from earshot.definitions import load_job_sql
from earshot.jvm import glob_paths
from earshot.plans.catalog.upsert import (
    snapshot_to_changes,
    catalog_table,
    catalog_upsert,
    read_current_songs,
    merge_changes,
    filter_valid_changes,
)
from earshot.plans.incremental.days import list_receipt_days
from earshot.plans.incremental.listen_time import song_listen_time_upsert
from earshot.plans.incremental.nightly import nightly_reports_refresh
from earshot.plans.incremental.play_log import (
    FROM_FEED,
    FROM_LOG,
    append_new_plays,
    play_log_daily_merge,
    count_plays_per_date,
    read_play_log,
)
from earshot.sources.merged_table import MergedTable
from earshot.sources.storage import materialize, release, get_shared_folder
from earshot.sources.tables import read_changes, read_feed, read_songs
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_tables_equal,
    at,
    create_df,
    read_json_lines,
    create_logs_df,
    make_play,
    collect_sorted_rows,
    run_sql,
    song,
    write_tables,
)

TOTALS_SCHEMA = "key STRING, total LONG"


def create_totals_table(spark, path, rewrite_every: int) -> MergedTable:
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    return MergedTable(spark, str(path), TOTALS_SCHEMA, sum_by_key, rewrite_every)


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    files = materialize(session.range(3)).inputFiles()
    assert files and all(file.startswith(tmp_path.as_uri()) for file in files)


def test_release_deletes_only_materialized_tables(spark, awkward_dir):
    source_df = read_songs(spark, awkward_dir)
    materialized_df = materialize(source_df)
    release(source_df, materialized_df.select("song_id"))
    assert materialized_df.count() == source_df.count() > 0
    release(materialized_df, materialized_df)
    assert glob_paths(spark, materialized_df.inputFiles()[0]) == []


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("rewrite_every", [1, 3])
def test_each_batch_is_merged_once(spark, tmp_path, rewrite_every):
    table = create_totals_table(spark, tmp_path, rewrite_every)
    assert collect_sorted_rows(table.read()) == []
    merged = [
        table.merge(
            batch_id, create_df(spark, [("all", 1), (batch_id, 1)], TOTALS_SCHEMA)
        )
        for batch_id in "abacdeb"
    ]
    assert merged == [True, True, False, True, True, True, False]

    expected = [("a", 1), ("all", 5), ("b", 1), ("c", 1), ("d", 1), ("e", 1)]
    assert collect_sorted_rows(table.read()) == expected
    table.compact()
    assert (
        collect_sorted_rows(spark.read.parquet(str(max(tmp_path.iterdir()))))
        == expected
    )


def test_uncommitted_merge_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = create_totals_table(spark, tmp_path, 1)
    batch_df = create_df(spark, [("all", 1)], TOTALS_SCHEMA)
    table.merge("first", batch_df)
    table.merge("stopped", batch_df)
    (max(tmp_path.iterdir()) / "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [("all", 1)]

    table.merge("other", batch_df)
    table.merge("stopped", batch_df)
    assert collect_sorted_rows(table.read()) == [("all", 3)]


def test_catalog_merge_handles_out_of_order_and_overlapping_batches(
    spark, awkward_dir, tmp_path
):
    table = catalog_table(spark, str(tmp_path))
    changes = filter_valid_changes(read_changes(spark, awkward_dir))
    table.merge("deletes", changes.where("change_type = 'delete'"))
    table.merge("newest", changes.where("change_id > 2000"))
    table.merge("start", snapshot_to_changes(read_songs(spark, awkward_dir)))
    table.merge("overlapping", changes.where("change_id < 3000"))
    assert_tables_equal(
        read_current_songs(table), run_sql(awkward_dir, load_job_sql("catalog_upsert"))
    )


def test_catalog_upsert_merges_only_ranges_with_new_changes(
    spark, awkward_dir, tmp_path
):
    table = catalog_table(spark, f"{tmp_path}/catalog")
    changes = read_changes(spark, awkward_dir)
    merge_changes(table, changes.where("change_id < 4600"))
    previous_batches = table.batches()

    result = catalog_upsert(spark, awkward_dir, str(tmp_path))
    assert_tables_equal(result, run_sql(awkward_dir, load_job_sql("catalog_upsert")))
    assert len(previous_batches) > 2 and table.batches()[:-1] == [
        *previous_batches,
        "start",
    ]


def test_listen_time_upsert_completes_partial_day_without_double_counting(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables()
    partial_day_dir = write_tables(
        tmp_path / "data", tables | {"play_feed": tables["play_feed"][:350]}
    )
    song_listen_time_upsert(spark, partial_day_dir, str(tmp_path))

    expected = run_sql(awkward_dir, load_job_sql("song_listen_time_upsert"))
    for data_dir in (awkward_dir, awkward_dir, partial_day_dir):
        assert_tables_equal(
            song_listen_time_upsert(spark, data_dir, str(tmp_path)), expected
        )


def test_nightly_refresh_resumes_from_state_without_source_log(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables()
    output_dir = tmp_path / "out"
    feed = tables["play_feed"]
    changes = tables["song_changes"]
    initial_dir = write_tables(
        tmp_path / "first",
        tables | {"play_feed": feed[:350], "song_changes": sorted(changes)[:100]},
    )
    nightly_reports_refresh(spark, initial_dir, str(output_dir), at("2025-04-08"))
    # Simulate a crash before the last batch of plays was committed.
    for batch_dir in sorted((output_dir / "state" / "play_totals").iterdir())[-2:]:
        (batch_dir / "_SUCCESS").unlink()

    incremental_dir = write_tables(
        tmp_path / "later", {"play_feed": feed, "song_changes": changes}
    )
    expected = run_sql(awkward_dir, load_job_sql("nightly_reports_refresh"))
    for _ in range(2):
        assert_tables_equal(
            nightly_reports_refresh(spark, incremental_dir, str(output_dir)), expected
        )
    output_columns = {
        key
        for record in read_json_lines(output_dir / "top_songs_this_week")
        for key in record
    }
    assert output_columns == {"song_id", "title", "artist", "play_count"}
    with pytest.raises(ValueError, match="later time"):
        nightly_reports_refresh(
            spark, incremental_dir, str(output_dir), at("2025-04-08")
        )


def test_nightly_refresh_scans_state_only_twice_for_all_six_reports(
    cluster, tmp_path, rows_read
):
    plays = [make_play(f"U{user}", f"S{i}") for user in range(30) for i in range(40)]
    songs = [song(f"S{i}", mood="Sad" if i < 38 else "Happy") for i in range(45)]
    tables = {
        "listening_logs": plays,
        "songs_metadata": songs,
        "play_feed": [],
        "song_changes": [],
    }
    data_dir = write_tables(tmp_path, tables)
    output_dir = str(tmp_path / "out")
    nightly_reports_refresh(cluster, data_dir, output_dir)
    scan_row_counts = rows_read(
        lambda: nightly_reports_refresh(cluster, data_dir, output_dir)
    )
    assert [count for count in scan_row_counts if count >= len(plays)] == [
        len(plays)
    ] * 2


def test_nightly_refresh_distinguishes_null_attributes_from_unmatched_songs(
    cluster, tmp_path
):
    night_ts = "2025-04-08 01:00:00"
    plays = [
        *[make_play("U1", "unknown", night_ts), make_play("U1", None, night_ts)] * 3,
        *(
            make_play("U1", "sad"),
            make_play("U2", "bare"),
            make_play("U2", "bare", None, None),
            make_play("U2", "sad"),
        ),
        *(
            make_play(None, "sad", night_ts),
            make_play(None, None, None, None),
            make_play("U3", "unknown"),
        ),
    ]
    songs = [
        *[song("sad", mood="Sad")] * 2,
        song("bare", None, None),
        song("new", mood="Happy"),
        song(None),
    ]
    tables = {
        "listening_logs": plays,
        "songs_metadata": songs,
        "play_feed": [],
        "song_changes": [],
    }
    data_dir = write_tables(tmp_path, tables)
    assert_tables_equal(
        nightly_reports_refresh(cluster, data_dir),
        run_sql(data_dir, load_job_sql("nightly_reports_refresh")),
    )


def test_daily_feed_batch_prunes_row_groups_of_other_days(spark, tmp_path, rows_read):
    feed = [
        (message_id, at(f"2025-04-0{7 + message_id // 10}"), *make_play("U1", "S1"))
        for message_id in range(30)
    ]
    data_dir = write_tables(tmp_path, {"play_feed": feed})
    path = tmp_path / "play_feed.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=10)
    assert [
        rows_read(day.messages.count)
        for day in list_receipt_days(read_feed(spark, data_dir))
    ] == [[10]] * 3


def test_daily_feed_batch_keeps_out_of_order_duplicate_and_null_ids(spark, tmp_path):
    ids_by_day = {
        "2025-04-07": [1, 9, None],
        "2025-04-08": [-3, 5, 5, 9],
        "2025-04-09": [None],
    }
    feed = [
        (message_id, at(day), *make_play("U1", "S1"))
        for day, message_ids in ids_by_day.items()
        for message_id in message_ids
    ]
    days = list_receipt_days(
        read_feed(spark, write_tables(tmp_path, {"play_feed": feed}))
    )
    assert {
        str(day.day): [row[0] for row in collect_sorted_rows(day.messages)]
        for day in days
    } == ids_by_day


def test_late_plays_are_partitioned_by_event_date_and_deduplicated(spark, tmp_path):
    logged_plays = [make_play("U1", "S1"), make_play(None, None, None, None)]
    monday = [
        *logged_plays,
        make_play("U2", "S1"),
        make_play("U2", "S1"),
        make_play("U2", "S1", "2025-04-07 09:00:00"),
    ]
    tuesday = [monday[-1], make_play("U3", None, "n/a")]
    append_new_plays(create_logs_df(spark, logged_plays * 2), str(tmp_path), FROM_LOG)
    for daily_plays in (tuesday, monday, tuesday):
        append_new_plays(create_logs_df(spark, daily_plays), str(tmp_path), FROM_FEED)
    expected = [(date(2025, 4, 1), 2, 1), (date(2025, 4, 7), 1, 1), (None, 2, 1)]
    assert (
        collect_sorted_rows(count_plays_per_date(read_play_log(spark, str(tmp_path))))
        == expected
    )


def test_incremental_daily_merge_reads_only_new_messages_and_requires_existing_table(
    spark, tmp_path
):
    monday = (1, at("2025-04-07"), *make_play("U2", "S1"))
    tuesday = (2, at("2025-04-08"), *make_play("U3", "S1"))
    initial_dir = write_tables(
        tmp_path / "first",
        {"listening_logs": [make_play("U1", "S1")], "play_feed": [monday]},
    )
    feed_only_dir = write_tables(tmp_path / "second", {"play_feed": [monday, tuesday]})
    with pytest.raises(FileNotFoundError):
        play_log_daily_merge(
            spark, feed_only_dir, str(tmp_path), since=at("2025-04-08")
        )

    play_log_daily_merge(spark, initial_dir, str(tmp_path))
    counts = play_log_daily_merge(
        spark, feed_only_dir, str(tmp_path), since=at("2025-04-08")
    )
    assert collect_sorted_rows(counts) == [(date(2025, 4, 1), 3, 2)]


def test_daily_merge_scans_feed_once_to_list_days_and_once_per_day(
    spark, tmp_path, rows_read
):
    days = ["2025-04-07", "2025-04-08", "2025-04-09"] * 10
    feed = [
        (i, at(day), *make_play(f"U{i}", "S1", f"{day} 00:00:00"))
        for i, day in enumerate(days)
    ]
    data_dir = write_tables(
        tmp_path, {"listening_logs": [make_play("U1", "S1")], "play_feed": feed}
    )
    assert rows_read(lambda: play_log_daily_merge(spark, data_dir)) == [
        1,
        *[len(feed)] * 4,
    ]


def test_daily_merge_deduplicates_plays_with_edge_case_timestamps_or_nulls(
    cluster, tmp_path
):
    # Synthetic timestamps, some deliberately malformed.
    timestamps = [
        None,
        "",
        "2025-02-30 10:00:00",
        "1970-01-01 00:00:00",
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
    ]
    logged_plays, new_plays = (
        [make_play(user_id, None, ts, None) for ts in timestamps]
        for user_id in (None, "U1")
    )
    messages = [
        (at(day), *row)
        for day in ("2025-04-07", "2025-04-08")
        for row in [*logged_plays, *new_plays, *new_plays]
    ]
    feed = [(message_id, *message) for message_id, message in enumerate(messages)]
    data_dir = write_tables(
        tmp_path, {"listening_logs": logged_plays * 2, "play_feed": feed}
    )
    expected = [
        (date.min, 2, 1),
        (date(1970, 1, 1), 2, 1),
        (date.max, 2, 1),
        (None, 6, 3),
    ]
    assert collect_sorted_rows(play_log_daily_merge(cluster, data_dir)) == expected


def test_append_retry_after_partial_commit_does_not_lose_or_duplicate_plays(
    spark, tmp_path
):
    plays = create_logs_df(
        spark,
        [
            make_play("U1", "S1", "2025-04-01 09:00:00"),
            make_play("U1", "S1", "2025-04-02 09:00:00"),
        ],
    )
    append_new_plays(plays, str(tmp_path), FROM_FEED)
    # Simulate a crash after only the first date partition was moved out of the staging directory.
    shutil.move(
        tmp_path / "play_date=2025-04-02",
        tmp_path / "_temporary/0/task_1_0000_m_000000/play_date=2025-04-02",
    )

    append_new_plays(plays, str(tmp_path), FROM_FEED)
    assert collect_sorted_rows(
        read_play_log(spark, str(tmp_path)).select(plays.columns)
    ) == collect_sorted_rows(plays)
