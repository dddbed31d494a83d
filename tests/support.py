"""Helpers for building small inputs and comparing results."""

import json
import math
import os
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.definitions import with_shared_views
from earshot.sources import schemas

TABLE_SCHEMAS = {
    "listening_logs": schemas.LOGS,
    "songs_metadata": schemas.SONGS,
    "user_tastes": schemas.TASTES,
    "account_labels": schemas.ACCOUNT_LABELS,
    "play_feed": schemas.FEED,
    "song_changes": schemas.CHANGES,
    "log_csv_lines": schemas.LINES,
    "song_csv_lines": schemas.LINES,
}
NOON = "2025-04-01 12:00:00"


def get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {scale}."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_play(user_id, song_id, timestamp=NOON, duration_sec=100) -> tuple:
    return user_id, song_id, timestamp, duration_sec


def song(song_id, genre="Soul", mood="Calm", title="Title", artist="Artist") -> tuple:
    return song_id, title, artist, genre, mood


def create_df(spark: SparkSession, rows: Iterable[tuple], schema) -> DataFrame:
    """Create a DataFrame via Arrow so that evaluating it needs no Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, spark_schema), spark_schema)


def create_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def write_table(path: Path, rows: Iterable[tuple], schema: StructType) -> None:
    """Write a single Parquet file with timezone-naive timestamps, matching the service's storage format."""
    pq.write_table(_strip_timezones(create_arrow_table(rows, schema)), path)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    return str(data_dir)


def create_logs_df(spark: SparkSession, plays: Iterable[tuple]) -> DataFrame:
    return create_df(spark, plays, schemas.LOGS)


def create_songs_df(spark: SparkSession, songs: Iterable[tuple]) -> DataFrame:
    return create_df(spark, songs, schemas.SONGS)


def create_cluster_like_session(spark: SparkSession) -> SparkSession:
    """Create a non-UTC session that mimics large-data plans by disabling auto-broadcast and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query with the shared views available and return its sorted rows."""
    return collect_sorted_rows(run_sql(data_dir, with_shared_views(query)))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps as naive UTC datetimes."""
    table = _strip_timezones(_to_arrow(result))
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def read_json_lines(report_dir: Path) -> list[dict]:
    """Read the records from a report's JSON Lines part files in filename order."""
    files = sorted(report_dir.glob("part-*.json"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def assert_tables_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = _to_arrow(result)
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type_name, actual.schema.types)) == list(
        map(_normalize_type_name, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type
        for data_type in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, round(value, 9) if isinstance(value, float) else value)
        for value in row
    )


def _normalize_type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted
