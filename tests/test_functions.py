"""Tests for timestamp, integer, ID and random sampling expressions. The malformed values are synthetic test data."""

from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from earshot.functions import draws, text, times
from earshot.operators.plays import filter_by_play_time, filter_by_play_hour
from tests.awkward_data import INVALID_TIMESTAMPS, BOUNDARY_TIMESTAMPS
from tests.support import (
    to_pandas,
    at,
    create_df,
    create_logs_df,
    make_play,
    collect_sorted_rows,
)

VALID_TIMESTAMPS = [
    *BOUNDARY_TIMESTAMPS,
    "2024-02-29 23:59:59",
    "9999-12-31 23:59:59",
    "1582-10-10 12:00:00",
    "0001-01-01 00:00:00",
]


def evaluate_expression(session, values, expression, data_type="string") -> dict:
    df = create_df(session, [(value,) for value in values], f"value {data_type}")
    return dict(collect_sorted_rows(df.select("value", expression)))


def test_valid_timestamps_parse_as_utc_regardless_of_session_timezone(spark, cluster):
    for session in (spark, cluster):
        assert evaluate_expression(
            session, VALID_TIMESTAMPS, times.parse_timestamp("value")
        ) == {value: at(value) for value in VALID_TIMESTAMPS}


def test_invalid_timestamps_parse_as_null(spark, cluster):
    near_valid_timestamps = [
        "2025-02-29 10:00:00",
        "2025-03-01 10:60:00",
        "2025-13-01 10:00:00",
        "2025-03-01 10:00:00.5",
    ]
    for session in (spark, cluster):
        assert set(
            evaluate_expression(
                session,
                INVALID_TIMESTAMPS + near_valid_timestamps,
                times.parse_timestamp("value"),
            ).values()
        ) == {None}


def test_timestamp_parse_and_format_round_trip(cluster):
    formatted = evaluate_expression(
        cluster,
        [*VALID_TIMESTAMPS, None],
        times.format_timestamp(times.parse_timestamp("value")),
    )
    assert all(value == round_tripped for value, round_tripped in formatted.items())


def test_weeks_start_on_monday(spark):
    days = [date(2025, 3, 30) + timedelta(days=offset) for offset in range(9)]
    week_starts = evaluate_expression(spark, days, times.week_start("value"), "date")
    assert week_starts == {day: day - timedelta(days=day.weekday()) for day in days}


@pytest.mark.parametrize("typed", [False, True])
def test_time_and_hour_filters_match_for_string_and_timestamp_columns(cluster, typed):
    logs_df = create_logs_df(
        cluster,
        [
            make_play(value, "S1", value)
            for value in BOUNDARY_TIMESTAMPS + INVALID_TIMESTAMPS
        ],
    )
    logs_df = (
        logs_df.withColumn("timestamp", times.parse_timestamp("timestamp"))
        if typed
        else logs_df
    )
    start = datetime(2025, 3, 31, 1, 59, 59, 1, tzinfo=timezone(timedelta(hours=2)))

    in_week_df = filter_by_play_time(logs_df, start, at("2025-04-07")).select("user_id")
    assert collect_sorted_rows(in_week_df) == [
        ("2025-03-31 00:00:00",),
        ("2025-04-06 23:59:59",),
    ]
    late_night_df = filter_by_play_hour(logs_df, (23, 0)).select("user_id")
    assert collect_sorted_rows(late_night_df) == sorted(
        (value,) for value in BOUNDARY_TIMESTAMPS if at(value).hour in (23, 0)
    )


def test_parse_int_accepts_only_signed_32_bit_integers(spark):
    valid_cases = {"7": 7, "+7": 7, "-2147483648": -(2**31), "000000000000012": 12}
    invalid_cases = dict.fromkeys(
        ["2147483648", "26.5", "3m05s", " 5", "5\n", "1e3", "-", "", None]
    )
    assert (
        evaluate_expression(
            spark, [*valid_cases, *invalid_cases], text.parse_int("value")
        )
        == valid_cases | invalid_cases
    )


def test_ids_are_zero_padded_without_truncation(spark):
    ids = evaluate_expression(
        spark, [1, 9999, 10_000], text.format_padded_id("U", F.col("value")), "long"
    )
    assert ids == {1: "U0001", 9999: "U9999", 10_000: "U10000"}


def test_random_ints_are_uniform_over_inclusive_range(spark):
    samples = to_pandas(
        spark.range(40_000).select(
            draws.between(draws.random_bits(1, "test", "id"), 3, 6).alias("n")
        )
    ).n
    assert samples.value_counts().to_dict() == pytest.approx(
        dict.fromkeys([3, 4, 5, 6], 10_000), abs=400
    )


def test_normal_samples_have_requested_mean_and_stddev(spark):
    samples = to_pandas(
        spark.range(40_000).select(
            draws.normal(draws.random_bits(1, "test", "id"), 240, 60).alias("n")
        )
    ).n
    assert (samples.mean(), samples.std()) == pytest.approx((240, 60), abs=1.5)
    assert samples.between(180, 300).mean() == pytest.approx(0.683, abs=0.01)


def test_sampling_without_replacement_is_uniform_over_subsets(spark):
    samples_df = spark.range(20_000).select(
        draws.sample_distinct_ints(draws.random_bits(1, "test", "id"), F.lit(5), 3)
    )
    subset_counts = Counter(
        frozenset(sample) for (sample,) in collect_sorted_rows(samples_df)
    )
    assert {len(subset) for subset in subset_counts} == {3}
    assert list(subset_counts.values()) == pytest.approx([2000] * 10, abs=200)


def test_sampling_without_replacement_returns_all_values_of_small_population(spark):
    sample_expr = F.array_sort(
        draws.sample_distinct_ints(
            draws.random_bits(1, "test", "value"), F.col("value"), 3
        )
    )
    assert evaluate_expression(spark, [0, 1, 2, 3], sample_expr, "long") == {
        0: [],
        1: [0],
        2: [0, 1],
        3: [0, 1, 2],
    }
