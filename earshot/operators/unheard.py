"""Select songs that a listener has not heard, without cross joining listeners with the catalog.

Candidates are indexed by position. Each listener's history is stored as a sparse bitmap, with one
64-bit mask per block that contains a heard song, and the nth unheard position is found by counting
bits. The cost scales with the listening history rather than listeners times songs, and even an
account that has heard everything needs only one small row per 64 songs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.draws import nth_unused_int
from earshot.operators.joins import join_skewed
from earshot.operators.ordering import with_row_index
from earshot.operators.ranking import desc_with_tie_breakers
from earshot.sources.storage import materialize

BLOCK_SIZE = 64


def build_position_masks(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate ``position`` values into one bitmask (``mask``) per key and ``block``. Duplicates are allowed."""
    position = F.col("position")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (position % BLOCK_SIZE).cast("int")
    )
    blocks = df.groupBy(*keys, F.floor(position / BLOCK_SIZE).alias("block"))
    return blocks.agg(F.bit_or(bit).alias("mask"), *aggregates)


def find_unheard_positions(
    blocks: DataFrame, keys: Sequence[str], select_indices: Callable[[Column], Column]
) -> DataFrame:
    """Return the ``position`` of the ``nth`` unheard candidate (zero-based) for each key and requested index.

    ``blocks`` holds heard positions from :func:`build_position_masks`, and a null block for keys with no history.
    ``select_indices`` maps a key's number of heard positions to the array of ``nth`` values to look up.
    A position past the end of the candidate list means that there are too few unheard candidates.
    """
    window = Window.partitionBy(*keys).orderBy("block")
    block_start = F.coalesce("block", F.lit(0)) * BLOCK_SIZE
    heard_count = F.coalesce(F.bit_count("mask"), F.lit(0))
    cumulative_heard = F.sum(heard_count).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    block_stats = {
        "is_first": F.row_number().over(window) == 1,
        "free_before": block_start - (cumulative_heard - heard_count),
        "free_before_next": F.lead("block").over(window) * BLOCK_SIZE
        - cumulative_heard,
        "total": F.sum(heard_count).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    }
    exploded = blocks.withColumns(block_stats).withColumn(
        "nth", F.explode(select_indices(F.col("total")))
    )

    # Each block covers the unheard candidates from its start to the next block's start; the first covers from 0.
    nth = F.col("nth")
    offset = F.col("nth") - F.col("free_before")
    in_range = (F.col("is_first") | (offset >= 0)) & F.coalesce(
        nth < F.col("free_before_next"), F.lit(True)
    )
    return exploded.where(in_range).select(
        *keys, "nth", (block_start + _nth_clear_bit(offset, "mask")).alias("position")
    )


def _nth_clear_bit(nth: Column, mask: str) -> Column:
    """Return the index of the mask's nth clear bit. Indices outside the mask, on either side, count as clear."""
    max_bit = F.least(
        F.greatest(nth + F.bit_count(mask), F.lit(0)), F.lit(BLOCK_SIZE - 1)
    ).cast("int")
    return nth_unused_int(
        nth,
        F.filter(F.sequence(F.lit(0), max_bit), lambda bit: F.bit_get(mask, bit) == 1),
    )


def rank_chart_songs(scores: DataFrame, chart_col: str, score_col: str) -> DataFrame:
    """Add a zero-based ``position`` by descending score within each non-null chart, and materialize the result."""
    indexed = with_row_index(
        scores, "position", [chart_col, *desc_with_tie_breakers(score_col, "song_id")]
    )
    chart_offsets = indexed.groupBy(chart_col).agg(F.min("position").alias("start"))
    ranked = join_skewed(indexed, chart_offsets, chart_col).withColumn(
        "position", F.col("position") - F.col("start")
    )
    return materialize(ranked.drop("start"))


def build_heard_masks(
    history: DataFrame, charts: DataFrame, chart_col: str, *aggregates: Column
) -> DataFrame:
    """Apply :func:`build_position_masks` to the songs in ``history``, per listener and chart."""
    heard_songs = join_skewed(history.select("user_id", "song_id"), charts, "song_id")
    return build_position_masks(heard_songs, ["user_id", chart_col], *aggregates)


def get_candidate_blocks(
    listeners: DataFrame, heard_masks: DataFrame, chart_col: str, n: int
) -> DataFrame:
    """Left join each listener and chart to the ``heard_masks`` blocks that can affect its top ``n`` unheard songs.

    The ``songs`` column of ``listeners`` counts the chart's songs that the listener has heard. Every result has a
    position below ``songs + n``, which prunes most blocks before any window function runs.
    """
    renamed_masks = heard_masks.withColumnsRenamed(
        {"user_id": "heard_by", chart_col: "heard_in"}
    )
    keys_match = (F.col("user_id") == F.col("heard_by")) & (
        F.col(chart_col) == F.col("heard_in")
    )
    in_range = F.col("block") * BLOCK_SIZE < F.col("songs") + n
    return listeners.join(renamed_masks, keys_match & in_range, "left").drop(
        "heard_by", "heard_in"
    )


def get_top_unheard_songs(
    blocks: DataFrame,
    charts: DataFrame,
    chart_col: str,
    n: int,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` unheard songs for each listener and chart in ``blocks``.

    ``charts`` comes from :func:`rank_chart_songs`. The result has its columns, a one-based ``rank``, and
    the ``passthrough_cols`` of ``blocks``, which must be constant per listener and chart.
    """
    positions = find_unheard_positions(
        blocks,
        ["user_id", chart_col, *passthrough_cols],
        lambda _: F.sequence(F.lit(0), F.lit(n - 1)),
    )
    recommendations = join_skewed(
        materialize(positions), charts, [chart_col, "position"]
    )
    return recommendations.withColumn("rank", F.col("nth") + 1).drop("nth", "position")
