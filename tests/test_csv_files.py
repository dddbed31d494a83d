"""Tests for reading, validating and writing CSV files. The malformed lines are synthetic test data."""

import csv
from collections import Counter

import pytest

from earshot.period import AS_OF
from earshot.plans.core.batch import run_reports
from earshot.plans.exports.csv_exports import export_songs
from earshot.plans.quality.deliveries import catalog_delivery_diff, validate_plays
from earshot.session import settings
from earshot.sources.csv_files import read_logs_csv, read_songs_csv
from earshot.sources.lines import read_lines
from tests.awkward_data import PLAYS_HEADER, SONGS_HEADER, TITLES
from tests.support import (
    NOON,
    at,
    collect_sorted_rows,
    song,
    create_songs_df,
    write_tables,
)


def write_lines(path, *lines: str, line_end: str = "\n") -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(line_end.join(lines).encode())
    return str(path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_field_does_not_affect_other_fields(cluster, tmp_path, line_end):
    expected = {
        f'A,"S,""1""",{NOON},+7': ("A", 'S,"1"', at(NOON), 7),
        "B, s1 ,2025-02-30 10:00:00,5": ("B", " s1 ", None, 5),
        f'C,"",{NOON},3m05s': ("C", None, at(NOON), None),
        "D,S1": ("D", "S1", None, None),
        f"E,S1,{NOON},5,surplus": ("E", "S1", at(NOON), 5),
        PLAYS_HEADER: ("user_id", "song_id", None, None),
    }
    path = write_lines(
        tmp_path / "plays.csv", "any,first,line", "", *expected, line_end=line_end
    )
    assert collect_sorted_rows(read_logs_csv(cluster, path)) == list(expected.values())


def test_malformed_quoting_does_not_affect_other_lines(spark, tmp_path):
    path = write_lines(
        tmp_path / "songs.csv",
        SONGS_HEADER,
        'S1,"open,A,G,M',
        'S2,"a"b,A,G,M',
        "S3,back\\,A,G,M",
    )
    songs = collect_sorted_rows(read_songs_csv(spark, path))
    assert len(songs) == 3 and songs[2] == ("S3", "back\\", "A", "G", "M")


@pytest.mark.parametrize(
    "surplus", [",", ',"x,""y"', ',"open'], ids=["bare", "quoted", "broken"]
)
def test_parses_lines_with_many_extra_columns(spark, tmp_path, surplus):
    wide_play = f"U1,S1,{NOON},5{surplus * 200_000}"
    wide_song = f"S1,Title,Artist,Soul,Calm{surplus * 200_000}"
    logs_path = write_lines(
        tmp_path / "plays.csv", PLAYS_HEADER + surplus * 200_000, wide_play, "\x00U2,S1"
    )
    songs_path = write_lines(tmp_path / "songs.csv", SONGS_HEADER, wide_song)
    assert collect_sorted_rows(read_logs_csv(spark, logs_path)) == [
        ("\x00U2", "S1", None, None),
        ("U1", "S1", at(NOON), 5),
    ]
    assert collect_sorted_rows(read_songs_csv(spark, songs_path)) == [song("S1")]
    assert (
        dict(
            collect_sorted_rows(
                run_reports(spark, logs_path, songs_path, f"{tmp_path}/out", AS_OF)
            )
        )["enriched_logs"]
        == 2
    )

    lines = [("songs.csv", 1, SONGS_HEADER), ("songs.csv", 2, wide_song)]
    data_dir = write_tables(
        tmp_path, {"song_csv_lines": lines, "songs_metadata": [song("S1"), song("S2")]}
    )
    assert collect_sorted_rows(catalog_delivery_diff(spark, data_dir)) == [
        ("S2", "removed", 1, 0)
    ]


def test_multi_partition_read_skips_only_header_line(spark, tmp_path):
    path = write_lines(
        tmp_path / "plays.csv",
        PLAYS_HEADER,
        *(f"U1,S1,{NOON},{duration}" for duration in range(500)),
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 1500,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        plays = collect_sorted_rows(
            read_logs_csv(spark, path).selectExpr(
                "duration_sec", "spark_partition_id()"
            )
        )
    assert [duration for duration, _ in plays] == list(range(500)) and len(
        {partition_id for _, partition_id in plays}
    ) > 5


def test_alternate_timestamp_formats_are_parsed_only_when_enabled(cluster, tmp_path):
    timestamps = NOON, "2025-04-01T12:00:00", "2025-04-01 12:00:00.000"
    path = write_lines(
        tmp_path / "plays.csv",
        PLAYS_HEADER,
        *(f"U1,S1,{timestamp},5" for timestamp in timestamps),
    )
    assert [row[2] for row in collect_sorted_rows(read_logs_csv(cluster, path))] == [
        at(NOON),
        None,
        None,
    ]
    assert [
        row[2]
        for row in collect_sorted_rows(read_logs_csv(cluster, path, any_time_form=True))
    ] == [at(NOON)] * 3


def test_swapped_columns_are_rejected_only_with_header_check(spark, tmp_path):
    path = write_lines(
        tmp_path / "plays.csv",
        "song_id,user_id,timestamp,duration_sec",
        f"S1,U1,{NOON},5",
    )
    assert collect_sorted_rows(read_logs_csv(spark, path)) == [
        ("S1", "U1", at(NOON), 5)
    ]
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_logs_csv(spark, path, check_header=True).collect()


def test_multi_partition_header_check_allows_quotes_case_and_bom_but_not_extra_columns(
    spark, tmp_path
):
    quoted_header = ",".join(f'"{name}"' for name in PLAYS_HEADER.split(","))
    plays = [f"U1,S1,{NOON},5"] * 200
    for i, header in enumerate(
        [quoted_header, PLAYS_HEADER.upper(), f"\ufeff{PLAYS_HEADER}"]
    ):
        write_lines(tmp_path / f"{i}.csv", header, *plays)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 1500,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        assert read_logs_csv(spark, str(tmp_path), check_header=True).count() == 600
        write_lines(tmp_path / "wider.csv", f"{quoted_header},device", *plays)
        with pytest.raises(ValueError, match="wider.csv"):
            read_logs_csv(spark, str(tmp_path), check_header=True)


def test_multi_partition_read_preserves_line_numbers(spark, tmp_path):
    lines = [
        f"line {line_number}" if line_number % 9 else ""
        for line_number in range(1, 2001)
    ]
    write_lines(tmp_path / "long.csv", *lines)
    write_lines(tmp_path / "deeper" / "short.csv", "only")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 1500,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        numbered_lines = collect_sorted_rows(read_lines(spark, str(tmp_path)))
    assert [row[1:] for row in numbered_lines] == [(1, "only"), *enumerate(lines, 1)]


def test_every_data_line_is_accepted_or_quarantined_with_reason(spark, tmp_path):
    reason_by_line = {
        f'"U1,S1,{NOON},5': "bad_shape",
        f"U1,S1,{NOON},5,": "bad_shape",
        'U1,"",n/a,5': "missing_value",
        "U1,S1,n/a,x": "bad_time",
        f"U1,S1,{NOON}, 5": "bad_duration",
    }
    write_lines(
        tmp_path / "in" / "a.csv",
        PLAYS_HEADER,
        *reason_by_line,
        "",
        f'"U1",S1,{NOON},-5',
    )
    write_lines(tmp_path / "in" / "b.csv", PLAYS_HEADER.upper(), f"U2,S2,{NOON},5")

    counts_df = validate_plays(read_lines(spark, f"{tmp_path}/in"), f"{tmp_path}/out")

    assert [row[1:] for row in collect_sorted_rows(counts_df)] == [
        (True, 6, 0, 2, 1, 1, 1, 1),
        (False, 1, 1, 0, 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/accepted_plays")
    ) == [("U1", "S1", at(NOON), -5)]
    quarantined = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantined_lines")
    )
    assert [
        (file_path.rpartition("/")[2], *rest) for file_path, *rest in quarantined
    ] == [
        *(
            ("a.csv", line_number, line, reason)
            for line_number, (line, reason) in enumerate(reason_by_line.items(), 2)
        ),
        ("b.csv", 2, f"U2,S2,{NOON},5", "bad_header"),
    ]


def test_export_overwrites_previous_output_with_standard_csv(spark, tmp_path):
    songs = [song(f"S{i}", title=title) for i, title in enumerate(TITLES)] + [
        (None,) * 5
    ]
    export_songs(create_songs_df(spark, [song("earlier")]), str(tmp_path))
    exported_df = export_songs(
        create_songs_df(spark, songs).repartition(3), str(tmp_path)
    )
    assert Counter(collect_sorted_rows(exported_df)) == Counter(
        tuple(value or None for value in row) for row in songs
    )

    records = []
    for path in tmp_path.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file, strict=True)
        assert ",".join(header) == SONGS_HEADER
        records += rows
    assert sorted(records) == sorted([value or "" for value in row] for row in songs)
