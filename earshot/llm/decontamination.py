"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Only the minimum k-gram hash in each sliding window of words is kept. Identical windows have the same minimum,
so joining document and benchmark fingerprints finds every shared window with about a quarter of the rows
needed to join all windows. Each match is then expanded to the surrounding windows, which are compared
word for word. The implementation uses only built-in Spark functions.
"""

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.tables import document_join_key
from earshot.operators.joins import broadcast_if_fits, fits_broadcast, join_skewed
from earshot.sources.storage import materialize, release

WINDOW_WORDS = 10
NGRAM_WORDS = 5

# Anything but ASCII control characters, spaces and punctuation.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, contaminated word ``spans`` and matching benchmark ``item_ids``.

    A word is contaminated if it is part of a match with ``window`` consecutive words of an item, or with an entire
    shorter item. ASCII letters match case-insensitively. Spans are maximal, zero-based word ranges with an exclusive
    ``end``. Item ids are distinct strings in ascending order. ``gram`` affects only performance.

    Null and empty texts have no words in either input. An item with a null id still matches but is not listed. Rows
    with null or duplicate ids are evaluated independently on their full text. An empty benchmark gives no matches,
    empty ``docs`` gives no rows, and other columns are ignored.
    """
    matches = _find_benchmark_matches(docs, benchmark, window, gram)
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(_WORD_PATTERN)
    ).cast("long")
    doc_lengths = docs.select(
        document_join_key(docs).alias("key"), word_count.alias("n_words")
    )
    match_cols = (
        F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")
    )
    return doc_lengths.join(matches, "key", "left").select(
        "key.doc_id", "n_words", *match_cols
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a match, preserving all columns."""
    contaminated = materialize(
        _find_benchmark_matches(docs, benchmark, window, gram).select("key")
    )
    return docs.join(
        broadcast_if_fits(contaminated),
        document_join_key(docs) == contaminated["key"],
        "left_anti",
    )


def winnow(texts: DataFrame, gram: int, keep: Sequence[str] = ()) -> DataFrame:
    """Return the fingerprints of ``words`` over windows of ``length`` words, each with its k-gram's ``position``.

    Ties within a window go to the leftmost hash. A window shorter than ``gram`` is treated as a single k-gram.
    """
    gram_size = F.least("length", F.lit(gram))
    width = F.col("length") - gram_size + 1
    gram_hashes = F.transform(
        "words", lambda _, index: F.xxhash64(F.slice("words", index + 1, gram_size))
    )
    hashed = texts.select(*keep, "length", gram_hashes.alias("grams"))
    windows = hashed.withColumn(
        "start", F.explode(_starts(F.lit(0), F.size("grams") - F.col("length")))
    )
    start = F.col("start")
    window_hashes = F.slice("grams", start + 1, width)
    min_hash = F.array_min(window_hashes)
    # The fingerprint changes only when the current minimum leaves the window or a new minimum enters it.
    is_new = (start == 0) | (
        F.least(F.get("grams", start - 1), F.get("grams", start + width - 1))
        <= min_hash
    )
    position = (start + F.array_position(window_hashes, min_hash) - 1).cast("int")
    return windows.where(is_new).select(
        *keep, "length", min_hash.alias("fingerprint"), position.alias("position")
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return the ``spans`` and ``item_ids`` for each document ``key`` with at least one match."""
    if min(window, gram) < 1:
        raise ValueError("Windows and k-grams need at least one word.")
    items = benchmark.select(F.col("item_id").cast("string"), _words().alias("words"))
    items = materialize(
        items.withColumn("length", F.least(F.size("words"), F.lit(window))).where(
            "length > 0"
        )
    )
    lengths = [row.length for row in items.select("length").distinct().collect()]
    # Group the lengths so that any mix of items needs at most two passes over the documents.
    length_groups = [
        *filter(
            None, ([n for n in lengths if n <= gram], [n for n in lengths if n > gram])
        )
    ] or [[window]]
    fingerprints = winnow(items, gram).select("length", "fingerprint")
    item_prints = [
        materialize(fingerprints.where(F.col("length").isin(group)).distinct())
        for group in length_groups
    ]
    item_starts = items.withColumn(
        "start", F.explode(_starts(F.lit(0), F.size("words") - F.col("length")))
    )
    item_windows = materialize(
        item_starts.select("item_id", _window_text().alias("passage")).distinct()
    )
    passages = materialize(item_windows.select("passage").distinct())

    keyed = docs.select(document_join_key(docs).alias("key"), "text")
    seeds = (
        _seeds(keyed, group_fingerprints, group, gram)
        for group_fingerprints, group in zip(item_prints, length_groups)
    )
    candidates = reduce(
        lambda acc, df: acc.union(df),
        (_expand_seed_windows(group_seeds, gram) for group_seeds in seeds),
    )
    if fits_broadcast(passages):
        matches = materialize(
            candidates.join(F.broadcast(passages), "passage", "left_semi")
        )
    else:
        matches = materialize(
            join_skewed(materialize(candidates), passages, "passage", "left_semi")
        )
    release(items, passages, *item_prints)

    item_matches = join_skewed(
        matches.select("key", "passage").distinct(),
        item_windows,
        "passage",
        like=matches,
    )
    item_ids = item_matches.groupBy("key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    matched_words = matches.select(
        "key", F.explode(F.expr("sequence(start, start + length - 1)")).alias("word")
    )
    positions = matched_words.groupBy("key").agg(
        F.sort_array(F.collect_set("word")).alias("words")
    )
    return positions.join(item_ids, "key").select(
        "key", _positions_to_spans(F.col("words")).alias("spans"), "item_ids"
    )


def _seeds(
    keyed: DataFrame, item_prints: DataFrame, lengths: list[int], gram: int
) -> DataFrame:
    """Return the ``position``, benchmark window ``length`` and document ``words`` for each fingerprint match.

    Benchmark fingerprints are broadcast when they fit, so no text is shuffled. Otherwise they are joined to the
    document fingerprints without the text, salting hot keys, and the matches are joined back to their documents.
    """
    texts = keyed.select("key", _words().alias("words"))
    if fits_broadcast(item_prints):
        return _compute_fingerprints(texts, lengths, gram, ["key", "words"]).join(
            F.broadcast(item_prints), "fingerprint"
        )
    matches = join_skewed(
        materialize(_compute_fingerprints(texts, lengths, gram, ["key"])),
        item_prints,
        "fingerprint",
    )
    positions_by_doc = matches.groupBy("key", "length").agg(
        F.collect_set("position").alias("positions")
    )
    matched_docs = keyed.join(positions_by_doc, "key").select(
        "key", "length", "positions", _words().alias("words")
    )
    return matched_docs.withColumn("position", F.explode("positions"))


def _compute_fingerprints(
    texts: DataFrame, lengths: list[int], gram: int, keep: Sequence[str]
) -> DataFrame:
    """Compute fingerprints for several window lengths. Either all or none of ``lengths`` must exceed ``gram``.

    A window's minimum hash is also the minimum of some shorter window inside it, so the shortest length covers all
    longer ones. Windows of a single k-gram are hashed directly, without winnowing.
    """
    if min(lengths) > gram:
        return winnow(texts.withColumn("length", F.lit(min(lengths))), gram, keep).drop(
            "length"
        )
    exploded = texts.withColumn(
        "position", F.explode(_starts(F.lit(0), F.size("words") - min(lengths)))
    )
    hashes = (
        F.xxhash64(F.slice("words", F.col("position") + 1, length))
        for length in lengths
    )
    return exploded.select(
        *keep, F.explode(F.array(*hashes)).alias("fingerprint"), "position"
    )


def _expand_seed_windows(seeds: DataFrame, gram: int) -> DataFrame:
    """Return the ``start``, ``length`` and ``passage`` of each window that contains a seed's k-gram."""
    max_offset = F.greatest(F.col("length") - gram, F.lit(0))
    last_start = F.size("words") - F.col("length")
    starts = _starts(
        F.greatest(F.col("position") - max_offset, F.lit(0)),
        F.least("position", last_start),
    )
    return seeds.withColumn("start", F.explode(starts)).select(
        "key", "start", "length", _window_text().alias("passage")
    )


def _words() -> Column:
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _window_text() -> Column:
    return F.concat_ws(" ", F.slice("words", F.col("start") + 1, F.col("length")))


def _starts(first: Column, last: Column) -> Column:
    """Return the inclusive range from ``first`` to ``last``, or null (not a descending sequence) if it is empty."""
    return F.when(first <= last, F.sequence(first, last))


def _positions_to_spans(positions: Column) -> Column:
    """Collapse ascending positions into contiguous spans."""
    run_starts = F.filter(
        positions, lambda pos, index: ~F.get(positions, index - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, index: ~F.get(positions, index + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
