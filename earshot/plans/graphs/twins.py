"""Detection of accounts with near-duplicate song sets, indicating similar taste or a streaming farm."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.operators.baskets import basket_signatures, distinct_baskets
from earshot.operators.joins import join_skewed
from earshot.operators.ordering import with_row_index
from earshot.operators.plays import get_user_song_pairs
from earshot.session import get_shuffle_partitions
from earshot.sources.storage import materialize
from earshot.sources.tables import read_logs

MIN_SONGS = 10
MIN_SIMILARITY = 0.5

# Larger song sets are compared in chunks of about this size, so no single task holds the whole set.
SONGS_PER_CHUNK = 4096

# MinHash LSH: the collision probability per band is 1/8 at Jaccard similarity 0.5 and 1/1,000 at 0.1.
BANDS, BAND_HASHES = 20, 3

# Prevents floating-point error from rounding up an integer bound.
_EPSILON = 1e-9


def find_similar_accounts(
    user_songs: DataFrame, threshold: float = MIN_SIMILARITY, min_songs: int = MIN_SONGS
) -> DataFrame:
    """Find account pairs in materialized ``user_songs`` with Jaccard similarity of at least ``threshold``.

    Accounts with identical song sets are deduplicated to one representative and expanded back at the end. Prefix
    filtering (Xiao et al., 2008) generates candidates with no false negatives: with songs sorted by ascending
    popularity, a similar pair must share two songs within their prefixes. Widely shared popular songs therefore
    generate no candidates. Each candidate is then verified by counting its exact overlap into a single row.
    """
    signatures = materialize(
        basket_signatures(user_songs, "song_id").where(F.col("basket") >= min_songs)
    )
    representatives = materialize(
        distinct_baskets(signatures).withColumnRenamed("basket", "size")
    )
    song_sets = materialize(
        join_skewed(user_songs, representatives.select("user_id", "size"), "user_id")
    )
    candidates = materialize(
        _generate_candidate_pairs(
            materialize(_build_prefixes(song_sets, threshold)), threshold
        )
    )

    similarity = F.col("shared_songs") / (F.col("sizes") - F.col("shared_songs"))
    scored_pairs = (
        _count_shared_songs(candidates, song_sets)
        .withColumn("similarity", similarity)
        .drop("sizes")
    )
    self_pairs = representatives.where(F.col("weight") > 1).select(
        "user_id", "user_id", "size", F.lit(1.0)
    )
    representative_pairs = scored_pairs.where(F.col("similarity") >= threshold).union(
        self_pairs
    )
    accounts = join_skewed(
        signatures,
        representatives.select("signature", F.col("user_id").alias("leader")),
        "signature",
    )
    return _expand_to_account_pairs(
        materialize(representative_pairs),
        materialize(accounts.select("leader", "user_id")),
    )


def estimate_similar_account_counts(
    user_songs: DataFrame, min_songs: int = MIN_SONGS
) -> DataFrame:
    """Conservatively estimate each account's near-duplicate count (``others``) from materialized ``user_songs``.

    Accounts are only counted per MinHash LSH bucket, so a streaming farm of any size produces ``BANDS`` rows per
    account and no pairs. The estimate is the upper quartile of an account's bucket counts, since a single bucket
    may be inflated by unrelated accounts that share a few popular songs.
    """
    minhashes = [
        F.min(F.xxhash64("song", F.lit(seed))) for seed in range(BANDS * BAND_HASHES)
    ]
    bands = F.array(*(F.xxhash64(*minhashes[band::BANDS]) for band in range(BANDS)))
    by_account = user_songs.select(
        "user_id", F.xxhash64("song_id").alias("song")
    ).groupBy("user_id")
    account_bands = by_account.agg(
        F.count("*").alias("size"), bands.alias("bands")
    ).where(F.col("size") >= min_songs)
    buckets = materialize(
        account_bands.select("user_id", F.explode("bands").alias("bucket"))
    )
    bucket_counts = buckets.groupBy("bucket").agg((F.count("*") - 1).alias("others"))
    collisions = join_skewed(
        buckets, materialize(bucket_counts.where(F.col("others") > 0)), "bucket"
    )
    counts_desc = F.sort_array(F.collect_list("others"), asc=False)
    return (
        collisions.groupBy("user_id")
        .agg(F.get(counts_desc, BANDS // 4 - 1).alias("others"))
        .dropna()
    )


def _build_prefixes(song_sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set's prefix of rarest songs, with 1-based ``place`` and, for small sets, the adjacent songs."""
    popularity = materialize(
        song_sets.groupBy("song_id").agg(F.count("*").alias("listeners"))
    )
    with_popularity = join_skewed(song_sets, popularity, "song_id")
    is_large = F.col("size") > SONGS_PER_CHUNK
    rarity_window = Window.partitionBy("user_id").orderBy("listeners", "song_id")
    window_exprs = {
        "before": F.lag("song_id"),
        "after": F.lead("song_id"),
        "place": F.row_number(),
    }
    small_sets = with_popularity.where(~is_large).withColumns(
        {name: expr.over(rarity_window) for name, expr in window_exprs.items()}
    )

    indexed = with_row_index(
        with_popularity.where(is_large), "place", ["user_id", "listeners", "song_id"]
    )
    offsets = indexed.groupBy("user_id").agg(F.min("place").alias("start"))
    large_sets = join_skewed(indexed, offsets, "user_id").withColumn(
        "place", F.col("place") - F.col("start") + 1
    )
    ranked = small_sets.unionByName(large_sets, allowMissingColumns=True).where(
        F.col("listeners") > 1
    )
    prefixes = ranked.where(
        F.col("place") <= _prefix_length(F.col("size"), threshold * F.col("size"))
    )
    return prefixes.select("song_id", "user_id", "size", "place", "before", "after")


def _generate_candidate_pairs(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Return (``user_id``, ``smaller``) account pairs that pass the prefix filter.

    A run of consecutive songs shared by both accounts yields one row, so near-duplicate sets produce few rows.
    """
    size = F.col("size")
    smaller_size = F.col("smaller_size")
    min_overlap_ratio = threshold / (1 + threshold)
    smaller_prefixes = prefixes.toDF(
        "song_id", "smaller", *(f"smaller_{name}" for name in prefixes.columns[2:])
    ).where(
        F.col("smaller_place")
        <= _prefix_length(smaller_size, 2 * min_overlap_ratio * smaller_size)
    )
    min_overlap = min_overlap_ratio * (size + smaller_size)
    run_starts = join_skewed(
        _repartition_for_fanout(prefixes), smaller_prefixes, "song_id", like=prefixes
    ).where(
        (
            (smaller_size < size)
            | ((smaller_size == size) & (F.col("smaller") < F.col("user_id")))
        )
        & (F.col("place") <= _prefix_length(size, min_overlap))
        & (F.col("smaller_place") <= _prefix_length(smaller_size, min_overlap))
        & F.coalesce(F.col("before") != F.col("smaller_before"), F.lit(True))
    )
    match_count = F.sum(
        F.when(F.col("after") == F.col("smaller_after"), 2).otherwise(1)
    ).alias("meetings")
    pair_matches = run_starts.groupBy("user_id", "size", "smaller", "smaller_size").agg(
        match_count
    )
    return pair_matches.where(F.col("meetings") >= F.least(F.lit(2), min_overlap)).drop(
        "meetings"
    )


def _prefix_length(size: Column, min_overlap: Column) -> Column:
    """Return the prefix length that must contain the first two shared songs, given at least ``min_overlap`` shared."""
    return size - F.ceil(min_overlap - _EPSILON) + 2


def _count_shared_songs(candidates: DataFrame, song_sets: DataFrame) -> DataFrame:
    """Compute ``shared_songs`` for each candidate pair, using one row per chunk of the larger set.

    Songs are hash-partitioned into chunks. Chunk counts are powers of two, so each chunk of the larger set
    maps to exactly one chunk of the smaller set.
    """

    def num_chunks(size_col: str) -> Column:
        return F.pow(2, F.ceil(F.log2(F.ceil(F.col(size_col) / SONGS_PER_CHUNK)))).cast(
            "long"
        )

    song_hash = F.xxhash64("song_id")
    by_chunk = song_sets.groupBy(
        "user_id", F.pmod(song_hash, num_chunks("size")).alias("piece")
    )
    chunks = materialize(by_chunk.agg(F.collect_list(song_hash).alias("songs")))
    candidate_chunks = candidates.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), num_chunks("size") - 1))
    )
    chunk_pairs = candidate_chunks.withColumn(
        "smaller_piece", F.col("piece") % num_chunks("smaller_size")
    )
    with_larger_chunks = join_skewed(chunk_pairs, chunks, ["user_id", "piece"])
    smaller_chunks = chunks.toDF("smaller", "smaller_piece", "smaller_songs")
    joined = join_skewed(
        with_larger_chunks,
        smaller_chunks,
        ["smaller", "smaller_piece"],
        like=chunk_pairs,
    )
    by_pair = joined.groupBy(
        "user_id", "smaller", (F.col("size") + F.col("smaller_size")).alias("sizes")
    )
    return by_pair.agg(
        F.sum(F.size(F.array_intersect("songs", "smaller_songs"))).alias("shared_songs")
    )


def _expand_to_account_pairs(
    representative_pairs: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Expand representative pairs into unique account pairs. A self-pair yields all pairs within its group."""
    left_expanded = materialize(
        join_skewed(
            accounts,
            representative_pairs.withColumnRenamed("user_id", "leader"),
            "leader",
        )
    )
    account_pairs = join_skewed(
        _repartition_for_fanout(left_expanded),
        accounts.toDF("smaller", "other"),
        "smaller",
        like=left_expanded,
    )
    unique_pairs = account_pairs.where(
        (F.col("leader") != F.col("smaller")) | (F.col("user_id") < F.col("other"))
    )
    ordered_ids = F.least("user_id", "other").alias("user_a"), F.greatest(
        "user_id", "other"
    ).alias("user_b")
    return unique_pairs.select(*ordered_ids, "shared_songs", "similarity")


def _repartition_for_fanout(df: DataFrame) -> DataFrame:
    """Repartition a small input to a fixed partition count, since each row may join to an entire streaming farm."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *df.columns)


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs whose song sets have a Jaccard similarity of at least 0.5."""
    return find_similar_accounts(
        materialize(get_user_song_pairs(read_logs(spark, data_dir)))
    )
