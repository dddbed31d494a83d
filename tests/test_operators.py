"""Test join, ordering and unheard-song operators against brute-force results on skewed data."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from earshot.definitions import load_job_sql
from earshot.jobs import JOBS
from earshot.jvm import is_file_scan
from earshot.operators import sequences
from earshot.operators.hot_keys import hot_key_loads, split_busy
from earshot.operators.joins import join_skewed
from earshot.operators.ordering import (
    with_row_index,
    with_previous_value,
    with_running_totals,
)
from earshot.operators.unheard import (
    get_top_unheard_songs,
    get_candidate_blocks,
    build_heard_masks,
    rank_chart_songs,
    build_position_masks,
    find_unheard_positions,
)
from tests.support import assert_tables_equal, create_df, collect_sorted_rows, run_sql


def create_skewed_df(session, size=30_000):
    """Create a DataFrame where a third of the rows have key 0 and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 500)
    return session.range(size).select(key.alias("key"), "id")


def get_max_partition_share(df) -> float:
    sizes = [
        size
        for _, size in collect_sorted_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(cluster, how):
    df = create_skewed_df(cluster, 6000)
    lookup_df = create_df(
        cluster,
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (777, "e")],
        "key long, label string",
    )
    assert collect_sorted_rows(
        join_skewed(df, lookup_df, "key", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["different rows", "copies of one row"]
)
def test_skew_join_distributes_hot_keys_across_partitions(cluster, columns):
    df = create_skewed_df(cluster).repartition(64, "id").select(columns)
    lookup_df = cluster.range(500).toDF("key")
    assert get_max_partition_share(df.join(lookup_df, "key", "left")) > 1 / 3
    assert get_max_partition_share(join_skewed(df, lookup_df, "key", "left")) < 0.16


def test_skew_join_distributes_duplicates_from_single_file(cluster, tmp_path):
    create_skewed_df(cluster).select("key").coalesce(1).write.parquet(
        f"{tmp_path}/rows"
    )
    df = cluster.read.parquet(f"{tmp_path}/rows")
    lookup_df = cluster.range(500).toDF("key")
    joined = join_skewed(df, lookup_df, "key", "left")
    assert get_max_partition_share(joined) < 0.16 and collect_sorted_rows(
        joined
    ) == collect_sorted_rows(df)
    assert not any(map(is_file_scan, (df.distinct(), df.repartition(2), joined)))


def test_skew_join_detects_hot_keys_from_precomputed_counts(cluster):
    df = create_skewed_df(cluster)
    lookup_df = cluster.range(500).toDF("key")
    joined = join_skewed(
        df, lookup_df, "key", "left", counted=df.groupBy("key").count(), hashed=True
    )
    assert get_max_partition_share(joined) < 0.16 and collect_sorted_rows(
        joined
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize(
    ("row_count", "table_size", "join"),
    [
        (10**6, 10**3, "ShuffledHashJoin"),
        (10**3, 10**3, "SortMergeJoin"),
        (10**12, 10**9, "SortMergeJoin"),
    ],
)
def test_skew_join_uses_hash_join_only_if_build_side_is_much_smaller_and_fits_in_memory(
    cluster, capsys, row_count, table_size, join
):
    empty_counts = cluster.range(0).groupBy("id").count()
    join_skewed(
        cluster.range(row_count),
        cluster.range(table_size),
        "id",
        counted=empty_counts,
        hashed=True,
    ).explain()
    assert join in capsys.readouterr().out


def test_skew_join_rejects_full_join_and_mismatched_key_types(spark):
    df = create_skewed_df(spark)
    with pytest.raises(ValueError, match="full"):
        join_skewed(df, df, "key", "full")
    with pytest.raises(TypeError, match="same types"):
        join_skewed(df, create_df(spark, [(0,)], "key int"), "key")


def test_hot_key_limit_scales_with_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2000)
    assert (
        len(
            hot_key_loads(
                session.range(6_000_000).select((F.col("id") % 1500).alias("key")),
                ["key"],
            )
        )
        == 1500
    )


def test_hot_key_detection_is_cached_for_same_input(spark):
    df = create_skewed_df(spark)
    hot_keys = hot_key_loads(df, ["key"])
    assert hot_key_loads(df.withColumn("more", F.col("id") + 1), ["key"]) is hot_keys
    assert hot_key_loads(df.where("key > 0"), ["key"]) != hot_keys
    assert hot_key_loads(df, ["id"]) == {}


def test_split_busy_isolates_hot_users_without_losing_rows(spark):
    df = create_skewed_df(spark).toDF("user_id", "id")
    regular_df, hot_df = split_busy(df, like=df)
    assert collect_sorted_rows(hot_df.select("user_id").distinct()) == [(0,), (None,)]
    assert collect_sorted_rows(regular_df.union(hot_df)) == collect_sorted_rows(df)


@pytest.mark.parametrize(
    "job", ["listening_sessions", "next_song_transitions", "concurrent_plays"]
)
@pytest.mark.parametrize(
    "is_busy", [False, True], ids=["nobody is busy", "everybody is busy"]
)
def test_sequence_jobs_match_sql_on_regular_and_hot_key_paths(
    spark, awkward_dir, monkeypatch, job, is_busy
):
    def fake_split_busy(rows, like):
        return rows.where(F.lit(not is_busy)), rows.where(F.lit(is_busy))

    monkeypatch.setattr(sequences, "split_busy", fake_split_busy)
    assert_tables_equal(
        JOBS[job](spark, awkward_dir), run_sql(awkward_dir, load_job_sql(job))
    )


def test_row_index_is_contiguous_and_ordered_with_duplicate_keys(cluster):
    keys = create_skewed_df(cluster, 3000).select("key")
    indexed_df = with_row_index(keys, "position", [F.asc_nulls_last("key")])
    assert collect_sorted_rows(indexed_df) == [
        (key, position) for position, (key,) in enumerate(collect_sorted_rows(keys))
    ]


@pytest.fixture(scope="module")
def series() -> dict:
    """Return ordered values per group. Most are null, so some chunks of the large group contain only nulls."""
    rng = Random(1)
    sizes = {"large": 2000, "small": 3, None: 40}
    return {
        group: [rng.randint(1, 9) if step % 700 == 1 else None for step in range(size)]
        for group, size in sizes.items()
    }


def create_series_df(session, series: dict):
    rows = [
        (group, step, value)
        for group, values in series.items()
        for step, value in enumerate(values)
    ]
    return create_df(
        session, Random(2).sample(rows, len(rows)), "group string, step int, value int"
    )


def collect_by_group(df, column: str) -> dict:
    groups = {}
    for group, _, value in collect_sorted_rows(df.select("group", "step", column)):
        groups.setdefault(group, []).append(value)
    return groups


def test_running_totals_accumulate_across_chunks(cluster, series):
    result = with_running_totals(
        create_series_df(cluster, series), {"total": F.col("step")}, ["step"], ["group"]
    )
    assert collect_by_group(result, "total") == {
        group: list(accumulate(range(len(values)))) for group, values in series.items()
    }


def test_previous_value_forward_fills_across_all_null_chunks(cluster, series):
    result = with_previous_value(
        create_series_df(cluster, series), "before", F.col("value"), ["step"], ["group"]
    )
    expected = {
        group: list(
            accumulate([None, *values[:-1]], lambda previous, value: value or previous)
        )
        for group, values in series.items()
    }
    assert collect_by_group(result, "before") == expected


def test_unheard_positions_match_brute_force(cluster):
    rng = Random(3)
    heard = {
        "nothing": [],
        "everything": list(range(300)),
        "late": [200],
        "edges": [0, 63, 63, 64, 127, 191, 192],
    }
    heard |= {
        f"random {size}": rng.sample(range(300), size)
        for size in (1, 5, 60, 150, 290, 299)
    }
    users = create_df(cluster, [(user,) for user in heard], "user string")
    heard_df = create_df(
        cluster,
        [(user, pos) for user in heard for pos in heard[user]],
        "user string, position long",
    )

    blocks = users.join(build_position_masks(heard_df, ["user"]), "user", "left")
    result = find_unheard_positions(
        blocks, ["user"], lambda count: F.sequence(F.lit(0), 309 - count)
    )

    unheard = {
        user: sorted(set(range(310)) - set(positions))
        for user, positions in heard.items()
    }
    assert collect_sorted_rows(result) == sorted(
        (user, index, pos)
        for user in unheard
        for index, pos in enumerate(unheard[user])
    )


def test_top_unheard_songs_are_found_beyond_first_chart_block(spark):
    heard = {
        f"first {size}": set(range(size)) for size in (0, 61, 62, 64, 127, 198, 200)
    }
    heard |= {
        "with gaps": set(range(130)) - {5, 70},
        "across an edge": {*range(62), 64},
        "only far down": {150},
    }
    scores = create_df(
        spark,
        [(pos, "Soul", -pos) for pos in range(200)],
        "song_id int, genre string, plays int",
    )
    history = create_df(
        spark,
        [(user, pos) for user in heard for pos in heard[user]],
        "user_id string, song_id int",
    )
    heard_counts = [(user, "Soul", len(positions)) for user, positions in heard.items()]
    audience = create_df(spark, heard_counts, "user_id string, genre string, songs int")

    charts = rank_chart_songs(scores, "genre", "plays")
    blocks = get_candidate_blocks(
        audience, build_heard_masks(history, charts, "genre"), "genre", 3
    )
    result = get_top_unheard_songs(blocks, charts, "genre", 3).select(
        "user_id", "rank", "song_id"
    )

    top_unheard = {
        user: sorted(set(range(200)) - positions)[:3]
        for user, positions in heard.items()
    }
    assert collect_sorted_rows(result) == sorted(
        (user, rank, pos)
        for user in top_unheard
        for rank, pos in enumerate(top_unheard[user], 1)
    )
