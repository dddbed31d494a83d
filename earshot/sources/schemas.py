"""Explicit schemas for the input tables. Schema inference is never used, and all columns are nullable."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Play timestamps are kept as the raw strings sent by devices and parsed only when a job needs them.
LOGS = _build_schema(
    user_id=_STRING, song_id=_STRING, timestamp=_STRING, duration_sec=IntegerType()
)
SONGS = _build_schema(
    song_id=_STRING, title=_STRING, artist=_STRING, genre=_STRING, mood=_STRING
)
TASTES = _build_schema(
    user_id=_STRING, fav_genres=ArrayType(_STRING), fav_moods=ArrayType(_STRING)
)
ACCOUNT_LABELS = _build_schema(
    label_id=LongType(), user_id=_STRING, is_automated=BooleanType()
)
LINES = _build_schema(file_name=_STRING, line_no=LongType(), raw_line=_STRING)

# Server-side timestamps are stored as timezone-naive UTC; declaring TimestampType reads them as instants.
FEED = StructType(
    [*_build_schema(message_id=LongType(), received_at=TimestampType()), *LOGS]
)
CHANGES = StructType(
    [
        *_build_schema(
            change_id=LongType(), changed_at=TimestampType(), change_type=_STRING
        ),
        *SONGS,
    ]
)

PLAY_COLUMNS = tuple(LOGS.names)
SONG_ATTRIBUTES = tuple(SONGS.names[1:])
