"""CSV I/O for plays and songs. Files are comma-delimited, have a header, and escape quotes by doubling them.

Fields map to columns by position. Empty and missing fields are null, extra fields are ignored, whitespace
is preserved, and an unparseable field becomes null without affecting the rest of its row.

Spark's CSV parser fails the whole job on a line with too many fields, even in permissive mode. Input
is therefore read as raw lines and split with column expressions, which have no such limit.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from earshot.functions.text import parse_int
from earshot.functions.times import parse_any_timestamp, parse_timestamp
from earshot.sources import schemas

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# CR and LF never occur within a line, so using them as the delimiter and quote disables field splitting.
_RAW_LINE_OPTIONS = {
    **_CSV_OPTIONS,
    "sep": "\r",
    "quote": "\n",
    "escape": "\n",
    "recursiveFileLookup": "true",
}

# A quoted field with doubled inner quotes. Possessive quantifiers prevent stack overflow on very long lines.
QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def _build_string_schema(column_names: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in column_names])


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *, check_header: bool = False
) -> DataFrame:
    """Read the files under ``path``, one record per line, returning the columns of ``schema`` as strings.

    With ``check_header``, fail fast if a file's header does not match the column names, ignoring case and quoting.
    """
    if check_header:
        _check_headers(spark, path, schema)
    # Name the single column after the expected header, since Spark logs a warning for each file where they differ.
    lines = (
        spark.read.schema(_build_string_schema([",".join(schema.names)]))
        .options(**_RAW_LINE_OPTIONS)
        .csv(path)
        .toDF("line")
    )
    return with_csv_fields(lines, "line", schema).drop("line")


def _check_headers(spark: SparkSession, path: str, schema: StructType) -> None:
    lines = (
        spark.read.schema("line string")
        .options(**_RAW_LINE_OPTIONS)
        .csv(path, header=False)
    )
    first_splits = lines.select("_metadata.file_path", "line").where(
        "_metadata.file_block_start = 0"
    )
    indexed_lines = first_splits.withColumn("row", F.monotonically_increasing_id())
    headers = indexed_lines.groupBy("file_path").agg(
        F.min_by("line", "row").alias("header")
    )
    header_pattern = ",".join(rf'(?:\Q{name}\E|"\Q{name}\E")' for name in schema.names)
    invalid_file = (
        headers.where(~F.col("header").rlike(rf"(?i)^{header_pattern}\z"))
        .agg(F.min("file_path"))
        .first()[0]
    )
    if invalid_file:
        raise ValueError(
            f"CSV header does not conform to {','.join(schema.names)} in {invalid_file}."
        )


def with_csv_fields(lines: DataFrame, line_col: str, schema: StructType) -> DataFrame:
    """Parse the CSV in ``line_col`` and add the ``schema`` columns as strings. Malformed quotes are literal text."""
    line = F.col(line_col)
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(rf",({QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*+)")
    )
    fields = F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, ",", len(schema) + 1)
    )
    # The explode is an optimizer barrier, so each line is split only once regardless of how its fields are used.
    split_lines = lines.withColumn("_fields", F.explode(F.array(fields)))
    field_exprs = {
        name: _unquote(F.get("_fields", index))
        for index, name in enumerate(schema.names)
    }
    return split_lines.withColumns(field_exprs).drop("_fields")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def cast_play_columns(raw_plays: DataFrame, any_time_form: bool = False) -> DataFrame:
    """Parse the ``timestamp`` and ``duration_sec`` string columns as a timestamp and an int."""
    timestamp = (
        parse_any_timestamp("timestamp")
        if any_time_form
        else parse_timestamp("timestamp")
    )
    return raw_plays.withColumns(
        {"timestamp": timestamp, "duration_sec": parse_int("duration_sec")}
    )


def read_logs_csv(
    spark: SparkSession,
    path: str,
    *,
    check_header: bool = False,
    any_time_form: bool = False,
) -> DataFrame:
    """Read the play log with typed columns. Unparseable timestamps and durations become null.

    With ``any_time_form``, also accept ISO 8601 and the other formats supported by ``parse_any_timestamp``.
    """
    return cast_play_columns(
        read_csv(spark, path, schemas.LOGS, check_header=check_header), any_time_form
    )


def read_songs_csv(
    spark: SparkSession, path: str, *, check_header: bool = False
) -> DataFrame:
    """Read the song catalog, preserving quoted, long and non-Latin text."""
    return read_csv(spark, path, schemas.SONGS, check_header=check_header)


def write_csv(df: DataFrame, path: str, max_records_per_file: int = 0) -> DataFrame:
    """Overwrite ``path`` with CSV files, each with a header, and read them back as string columns.

    Nulls are written as empty fields. Fields may contain line breaks, so files are not splittable on read.
    """
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=max_records_per_file
    ).csv(path)
    reader = df.sparkSession.read.schema(_build_string_schema(df.columns))
    return reader.options(**_CSV_OPTIONS, enforceSchema=False, multiLine=True).csv(path)
