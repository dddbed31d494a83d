"""Synthetic test tables with the edge cases and deliberately malformed values that the jobs must handle."""

from datetime import datetime, timedelta
from random import Random

LOG_START = datetime(2025, 2, 24)
FEED_START = datetime(2025, 4, 7)

USER_IDS = [f"U{number}" for number in range(1, 40)] + ["", "u1", "U1 "]
SONG_IDS = [f"S{number}" for number in range(1, 70)] + ["", "s1"]
PLAYED_SONG_IDS = [*SONG_IDS[:60], "", "S404", "s2", "S3 ", " s1", None]

# Covers case and whitespace variants, empty strings, NFC/NFD accents, and characters that sort differently in UTF-16.
GENRES = [
    "Soul",
    "Soul",
    "Techno",
    "Techno",
    "Funk",
    "soul",
    "Soul ",
    "",
    "\uff21",
    "\U0001d400",
    None,
]
MOODS = ["Sad", "Sad", "Sad", "Happy", "Happy", "Calm", "happy", "Sad ", "", None]
ARTISTS = [
    "Ada",
    "Ada",
    "Bo",
    "Cy",
    "Di",
    "ADA",
    " Bo",
    "Ren\u00e9",
    "Rene\u0301",
    "\u00c9VA",
    "\u00e9va",
    "",
    None,
]
TITLES = [
    *("Same", "Same", "Same 3", "", None),
    *(
        'A "B", C',
        '"',
        "back\\slash\\",
        " padded ",
        "#1",
        "tab\there",
        "two\nlines",
        "cr\r\nlf",
    ),
    *("\U0001f3b5" * 3000, "\ufeffmarked"),
]
INVALID_TIMESTAMPS = [
    *(None, "", "n/a", "2025-03-01", "2025-3-1 10:00:00", "2025-03-01T10:00:00"),
    *(
        "2025-02-30 10:00:00",
        "2025-03-01 24:00:00",
        "2025-03-01 10:00:60",
        "0000-00-00 00:00:00",
    ),
    *(" 2025-03-01 10:00:00", "2025-03-01 10:00:00\n"),
]
BOUNDARY_TIMESTAMPS = [
    *(
        "2025-03-30 23:59:59",
        "2025-03-31 00:00:00",
        "2025-04-06 23:59:59",
        "2025-04-07 00:00:00",
    ),
    *(
        "2025-03-09 02:30:00",
        "2025-03-09 06:59:59",
        "2025-03-09 07:00:00",
        "2025-03-10 08:59:59",
    ),
    *("2025-03-12 04:59:59", "2025-03-12 05:00:00"),
    *("1970-01-01 00:00:00", "1969-12-31 23:59:30", "2026-03-01 02:00:00"),
]
DURATIONS = [None, 0, -5, 29, 30, 31, 100, 100, 200, 1800, 3600, 3601, 2147483647]
PAUSES = [0, 0, 1, 100, 100, 200, 1799, 1800, 1801, 14400]
ARRIVAL_DELAYS = [
    -1,
    0,
    0,
    200,
    200,
    3000,
    7200,
    7200.000001,
    90_000,
    7 * 86400,
    7 * 86400 + 1,
]
ACCOUNT_LABELS = [
    *(("U3", True), ("U3", True), ("U4", False), ("U4", True)),
    *(("U5", None), ("U6", False), ("u7", True), (None, True)),
]

PLAYS_HEADER = "user_id,song_id,timestamp,duration_sec"
SONGS_HEADER = "song_id,title,artist,genre,mood"
MALFORMED_PLAY_LINES = [
    "",
    "   ",
    ",,,",
    PLAYS_HEADER,
    "U1,S1",
    "U1;S1;2025-04-01 01:00:00;5",
    "U1,S1,2025-04-01 01:00:00,5,retry",
    "U1,S1,2025-04-01 01:00:00," + "," * 30_000,
    '"U,1","S""1","2025-04-01 01:00:00","+7"',
    '"",S1,2025-04-01 01:00:00,5',
    " U1 ,S1 ,2025-04-01 01:00:00, 5",
    "#U1,S1,2025-04-01 01:00:00,-2147483648",
    "U1,S1,2025-04-01 01:00:00,2147483648",
    "U1,S1,2025-04-01 01:00:00,000000000000012",
    "U1,S1,2025-04-01 01:00:00,26.5",
    "U1,S1,2025-04-01 01:00:00,\u0661\u0662",
    "U1,S1,2025-02-30 01:00:00,3m05s",
    "U\\,S1,2025-04-01 01:00:00,1",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    songs = _generate_songs(rng)
    logs = _generate_logs(rng)
    return {
        "listening_logs": logs,
        "songs_metadata": songs,
        "user_tastes": _generate_user_tastes(rng),
        "play_feed": _generate_feed(rng, logs),
        "song_changes": _generate_song_changes(rng),
        "log_csv_lines": _generate_log_csv_lines(rng, logs),
        "song_csv_lines": _generate_song_csv_lines(rng, songs),
        "account_labels": [
            (label_id, *label) for label_id, label in enumerate(ACCOUNT_LABELS)
        ],
    }


def _generate_song_attributes(rng: Random) -> tuple:
    return (
        rng.choice(TITLES),
        rng.choice(ARTISTS),
        rng.choice(GENRES),
        rng.choice(MOODS),
    )


def _choose_skewed_id(rng: Random, hot_key: str, candidate_ids: list) -> str | None:
    """Return a random ID, skewed so that ``hot_key`` accounts for about a third of all rows."""
    return hot_key if rng.random() < 1 / 3 else rng.choice(candidate_ids)


def _generate_songs(rng: Random) -> list[tuple]:
    songs = [
        (song_id, *_generate_song_attributes(rng))
        for song_id in [*SONG_IDS, *rng.sample(SONG_IDS, 12), "S1", None, None]
    ]
    return songs + rng.sample(songs, 8) + [songs[4]] * 25


def _generate_session(
    rng: Random, start: datetime, days: int
) -> list[tuple[tuple, datetime]]:
    """Generate one user's listening session as (play, actual start time) pairs."""
    user_id = _choose_skewed_id(rng, "U1", [*USER_IDS, None])
    event_time = start + timedelta(
        days=rng.randrange(days),
        hours=rng.randrange(24),
        minutes=rng.choice([0, 30, 59]),
    )
    plays = []
    for _ in range(rng.randint(1, 9)):
        event_time += timedelta(seconds=rng.choice(PAUSES))
        [logged_time] = rng.choices(
            [
                str(event_time),
                rng.choice(INVALID_TIMESTAMPS),
                rng.choice(BOUNDARY_TIMESTAMPS),
            ],
            [90, 5, 5],
        )
        play = (
            user_id,
            _choose_skewed_id(rng, "S1", PLAYED_SONG_IDS),
            logged_time,
            rng.choice(DURATIONS),
        )
        plays += [(play, event_time)] * rng.choice([1, 1, 1, 1, 2])
    return plays


def _generate_logs(rng: Random) -> list[tuple]:
    logs = [
        play for _ in range(450) for play, _ in _generate_session(rng, LOG_START, 42)
    ]
    single_plays = [
        (f"solo{number}", f"S{number}", "2025-03-05 01:00:00", 50)
        for number in range(2, 12)
    ]
    cloned_user_plays = [("twin", *play[1:]) for play in logs if play[0] == "U2"]
    return logs + single_plays + cloned_user_plays + [logs[0]] * 40


def _generate_feed(rng: Random, logs: list[tuple]) -> list[tuple]:
    plays = [
        event for _ in range(200) for event in _generate_session(rng, FEED_START, 3)
    ]
    messages = [
        (event_time + timedelta(seconds=rng.choice(ARRIVAL_DELAYS)), *play)
        for play, event_time in plays
    ]
    messages += [
        (FEED_START + timedelta(hours=hour), *play)
        for hour, play in enumerate(rng.sample(logs, 20))
    ]
    return [
        (message_id, *message)
        for message_id, message in enumerate(
            sorted(messages, key=lambda message: message[0])
        )
    ]


def _generate_song_changes(rng: Random) -> list[tuple]:
    changes = []
    for change_id in rng.sample(range(-50, 5000), 240):
        song_id = _choose_skewed_id(rng, "S1", [*SONG_IDS[:30], "S404", "S900", None])
        changed_at = LOG_START + timedelta(
            days=rng.randrange(0, 42, 3), hours=rng.choice([0, 12])
        )
        values = rng.choice(
            [_generate_song_attributes(rng), ("Same", "Ada", "Soul", None), (None,) * 4]
        )
        changes.append(
            (
                change_id,
                changed_at,
                rng.choice(["upsert"] * 4 + ["delete", "UPSERT"]),
                song_id,
                *values,
            )
        )
    return changes


def _generate_user_tastes(rng: Random) -> list[tuple]:
    def sample_favorites(labels: list) -> list | None:
        return rng.choice(
            [
                None,
                *(
                    rng.choices([*labels, "Polka"], k=count)
                    for count in (0, 1, 3, 3, 5)
                ),
            ]
        )

    return [
        (user_id, sample_favorites(GENRES), sample_favorites(MOODS))
        for user_id in [*USER_IDS[:30], "", "silent"]
    ]


def _generate_log_csv_lines(rng: Random, logs: list[tuple]) -> list[tuple]:
    lines = [_format_csv_line(play) for play in logs if "\n" not in (play[2] or "")]
    files = {
        "a.csv": [PLAYS_HEADER, *lines[:900], *MALFORMED_PLAY_LINES],
        "b \u00e9/%.csv": [PLAYS_HEADER, *lines[900:]],
        "swapped.csv": [
            "song_id,user_id,timestamp,duration_sec",
            "S1,U1,2025-04-01 01:00:00,5",
            "",
        ],
        "blank start.csv": ["", PLAYS_HEADER, "U3,S3,2025-04-01 01:00:00,5"],
        "": [PLAYS_HEADER],
    }
    return _shuffle_lines(rng, files)


def _generate_song_csv_lines(rng: Random, songs: list[tuple]) -> list[tuple]:
    lines = [
        _format_csv_line(song) for song in songs[5:] if "\n" not in (song[1] or "")
    ]
    return _shuffle_lines(
        rng,
        {
            "songs.csv": [
                SONGS_HEADER,
                *lines,
                "S2,Other,,,",
                "S901,New",
                "",
                "S902,a,b,c,d,e",
            ]
        },
    )


def _format_csv_line(values: tuple) -> str:
    fields = ["" if value is None else str(value) for value in values]
    return ",".join(
        '"' + field.replace('"', '""') + '"' if set(field) & set(',"') else field
        for field in fields
    )


def _shuffle_lines(rng: Random, files: dict[str, list[str]]) -> list[tuple]:
    rows = [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]
    return rng.sample(rows, len(rows))
