"""End-to-end CLI tests, from synthetic inputs to written reports."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from earshot import cli
from earshot.jobs import JOBS
from tests.support import (
    read_json_lines,
    make_play,
    collect_sorted_rows,
    song,
    write_tables,
)


@pytest.fixture
def earshot(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "get_session", lambda *_: spark)

    def run(command: str) -> str:
        cli.main(command.split())
        return capsys.readouterr().out

    return run


def test_synthetic_inputs_pass_validation_and_produce_all_reports(
    earshot, spark, tmp_path
):
    logs_path = f"{tmp_path}/in/listening_logs.csv"
    songs_path = f"{tmp_path}/in/songs_metadata.csv"
    earshot(
        f"generate --output {tmp_path}/in --songs 200 --listeners 40 --days 10 --genres Fado Polka"
    )
    earshot(f"validate --logs {logs_path} --output {tmp_path}/checked")
    stdout = earshot(
        f"reports --logs {logs_path} --songs {songs_path} --output {tmp_path}/out --check-header"
    )

    play_count = spark.read.parquet(f"{tmp_path}/checked/accepted_plays").count()
    assert spark.read.parquet(f"{tmp_path}/checked/quarantined_lines").count() == 0
    assert (
        spark.read.parquet(f"{tmp_path}/out/enriched_logs").count() == play_count
        and str(play_count) in stdout
    )
    favorites = read_json_lines(tmp_path / "out" / "user_favorite_genres")
    assert [record["user_id"] for record in favorites] == [
        f"U{i:04d}" for i in range(1, 41)
    ]
    assert {record["genre"] for record in favorites} <= {"Fado", "Polka"}
    assert len(read_json_lines(tmp_path / "out" / "top_songs_this_week")) == 10


def test_passes_options_to_job(earshot, spark, small_dir, tmp_path):
    earshot(
        f"run top_songs_this_week --data {small_dir} --as-of 2025-04-07 --result {tmp_path}/april"
    )
    earshot(
        f"run top_songs_this_week --data {small_dir} --output {tmp_path} --as-of 2025-03-10"
    )
    april_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/april").select("play_count")
    )
    since_march_rows = read_json_lines(tmp_path / "top_songs_this_week")
    assert (
        len(april_rows) == len(since_march_rows) == 10
        and since_march_rows[0]["play_count"] > max(april_rows)[0]
    )


def test_weekly_window_defaults_to_last_seven_days(earshot, tmp_path):
    timestamps = {
        days: f"{datetime.now(UTC) - timedelta(days):%Y-%m-%d %H:%M:%S}"
        for days in (6, 8)
    }
    tables = {
        "listening_logs": [
            make_play("U1", f"{days} days ago", timestamp)
            for days, timestamp in timestamps.items()
        ],
        "songs_metadata": [song(f"{days} days ago") for days in timestamps],
    }
    earshot(
        f"run top_songs_this_week --data {write_tables(tmp_path, tables)} --output {tmp_path}"
    )
    assert [
        record["song_id"]
        for record in read_json_lines(tmp_path / "top_songs_this_week")
    ] == ["6 days ago"]


def test_rejects_unsupported_job_option(earshot):
    with pytest.raises(SystemExit, match="unplayed_songs does not take --seed"):
        earshot("run unplayed_songs --data anywhere --seed 1")


def test_every_job_is_listed_and_documented(earshot):
    listed_jobs = earshot("list").split()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        job for job in JOBS if job not in listed_jobs or f"`{job}`" not in readme
    ] == []
