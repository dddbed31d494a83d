"""Test that streaming jobs produce the same results regardless of micro-batch boundaries and restarts."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from earshot.jobs import JOBS, JOBS_BY_SUBJECT
from earshot.session import DEFAULT_SETTINGS
from earshot.sources import schemas
from earshot.streaming.feed import read_feed_stream, pre_deduplicate
from earshot.streaming.genres import read_late_messages
from earshot.streaming.night_owls import read_flags, start_flagging_query
from earshot.streaming.plays import read_unmatched
from earshot.streaming.sessions import read_sessions, start_sessions_query
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    at,
    create_df,
    collect_sorted_rows,
    fetch_sql_rows,
    write_table,
    write_tables,
)

STREAMING_JOBS = [job.__name__ for job in JOBS_BY_SUBJECT["Live feed"]]


def write_feed_batch(feed_dir: Path, messages: list[tuple]) -> None:
    feed_dir.mkdir(exist_ok=True)
    write_table(
        feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet", messages, schemas.FEED
    )


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a micro-batch."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    (checkpoint_dir / "commits" / str(last_batch_id)).unlink()
    (checkpoint_dir / "commits" / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted(spark, tmp_path_factory) -> dict:
    """Run each streaming job on three feed batches, simulating a crash after each of the first two.

    Return a mapping from job name to a future holding its output directory and result.
    """
    tables = generate_edge_case_tables()
    feed = tables["play_feed"]

    def run_with_restarts(job: str, base_dir: Path):
        session = spark.newSession()
        for key, value in {
            **DEFAULT_SETTINGS,
            "spark.sql.shuffle.partitions": 2,
        }.items():
            session.conf.set(key, value)
        # Disable the trailing no-data micro-batch so that the replayed batch contains messages.
        session.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", False)
        data_dir = write_tables(
            base_dir / "data", {"songs_metadata": tables["songs_metadata"]}
        )
        for batch_index, messages in enumerate((feed[:300], feed[300:700], feed[700:])):
            if batch_index:
                delete_last_commit(base_dir / job / "checkpoint")
            write_feed_batch(base_dir / "data" / "play_feed.parquet", messages)
            result = JOBS[job](session, data_dir, str(base_dir))
        return str(base_dir / job), result.toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            job: pool.submit(run_with_restarts, job, tmp_path_factory.mktemp(job))
            for job in STREAMING_JOBS
        }


def test_unmatched_messages_are_quarantined_exactly_once(
    spark, interrupted, awkward_dir
):
    output_dir, _ = interrupted["stream_enriched_plays"].result()
    expected = fetch_sql_rows(
        awkward_dir, "FROM play_feed ANTI JOIN songs_metadata USING (song_id)"
    )
    assert (
        expected and collect_sorted_rows(read_unmatched(spark, output_dir)) == expected
    )


def test_late_messages_are_quarantined_exactly_once(spark, interrupted, awkward_dir):
    output_dir, _ = interrupted["stream_hourly_genre_plays"].result()
    expected = fetch_sql_rows(
        awkward_dir, "FROM play_feed ANTI JOIN on_time_feed USING (message_id)"
    )
    assert (
        expected
        and collect_sorted_rows(read_late_messages(spark, output_dir)) == expected
    )


def test_hot_key_is_deduplicated_before_shuffle(spark):
    skewed_rows = [(9, "U1")] * 5000 + [(4, "U1"), (7, None), (None, None)]
    df = create_df(spark, skewed_rows, "received long, user_id string").coalesce(1)
    assert collect_sorted_rows(pre_deduplicate(df, ["user_id"])) == [
        ("U1", 4),
        (None, 7),
    ]


def make_message(received_at: str, played_at: str, user_id: str = "U1") -> tuple:
    """Build a feed message for a one-minute play. Both times are "DD HH:MM" strings in April 2025."""
    return 0, at(f"2025-04-{received_at}"), user_id, "S1", f"2025-04-{played_at}:00", 60


def test_delayed_play_merges_sessions_and_future_timestamp_does_not_close_them(
    spark, tmp_path
):
    def ingest_and_read_sessions(*messages: tuple) -> list[tuple]:
        write_feed_batch(tmp_path / "feed", list(messages))
        start_sessions_query(
            read_feed_stream(spark, f"{tmp_path}/feed"), f"{tmp_path}/out"
        ).awaitTermination()
        return collect_sorted_rows(
            read_sessions(spark, f"{tmp_path}/out").select("user_id", "play_count")
        )

    separate_session_messages = make_message("07 10:01", "07 10:00"), make_message(
        "07 11:01", "07 11:00"
    )
    assert ingest_and_read_sessions(
        *separate_session_messages, make_message("07 11:02", "30 11:00", "ahead")
    ) == [("U1", 1), ("U1", 1)]
    assert ingest_and_read_sessions(make_message("07 12:30", "07 10:30")) == [("U1", 3)]
    assert ingest_and_read_sessions(make_message("08 09:00", "08 09:00", "U2")) == [
        ("U1", 3),
        ("U2", 1),
    ]
    closed_sessions = spark.read.parquet(f"{tmp_path}/out/closed")
    assert collect_sorted_rows(closed_sessions) == [
        ("U1", at("2025-04-07 10:00"), at("2025-04-07 11:00"), 3, 180)
    ]


def test_running_query_flags_user_once_on_second_night(spark, tmp_path):
    write_feed_batch(
        tmp_path / "feed",
        [make_message("08 01:05", "08 01:00"), make_message("08 03:05", "08 03:00")],
    )
    query = start_flagging_query(
        read_feed_stream(spark, f"{tmp_path}/feed", files_per_batch=1),
        f"{tmp_path}/out",
        "0 seconds",
    )

    def ingest_and_read_flags(filename: str, *messages: tuple) -> list[tuple]:
        write_table(tmp_path / filename, messages, schemas.FEED)
        (tmp_path / filename).rename(tmp_path / "feed" / filename)
        query.processAllAvailable()
        return collect_sorted_rows(read_flags(spark, f"{tmp_path}/out"))

    try:
        assert (
            ingest_and_read_flags("morning", make_message("09 05:05", "09 05:00")) == []
        )
        assert ingest_and_read_flags("late", make_message("09 12:00", "07 04:00")) == [
            ("U1", at("2025-04-09 12:00"))
        ]
        assert ingest_and_read_flags("third", make_message("10 00:05", "10 00:00")) == [
            ("U1", at("2025-04-09 12:00"))
        ]
    finally:
        query.stop()
