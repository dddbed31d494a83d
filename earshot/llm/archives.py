"""Convert legacy ARC crawls to WARC with payload deduplication, and read WARC files.

Tasks stream files, or sections of large files, one record at a time. Only digests and offsets are shuffled, never
payloads: the first pass indexes the records to find duplicate payloads, and the second pass writes the files.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.executors import ship_package
from earshot.jvm import glob_paths, qualify_path
from earshot.llm.arc_sections import SECTION_SCHEMA, ArcSection, iter_sections
from earshot.llm.archive_formats import (
    open_archive,
    sha1_digest,
    split_http_response,
    to_warc,
    iter_warc_records,
)
from earshot.llm.files import new_file
from earshot.llm.tasks import ddl_to_arrow_schema
from earshot.operators.joins import join_skewed
from earshot.session import get_shuffle_partitions
from earshot.sources.storage import materialize, release

SECTION_BYTES = 128 << 20

_BATCH_BYTES = 4 << 20

_INDEX_SCHEMA = (
    "file string, start long, offset long, record_id string, target_uri string, warc_date string, http_head string, "
    "payload_digest string, payload_bytes long"
)
_CONVERSION_SUMMARY_SCHEMA = "file string, warc_file string, n_records long, n_revisits long, skipped_bytes long, is_complete boolean"
_WARC_RECORD_SCHEMA = (
    "file string, record_id string, record_type string, target_uri string, warc_date string, refers_to string, "
    "http_head string, payload_digest string, payload_bytes long, is_intact boolean, payload binary"
)
_COPIED_HEADERS = (
    "warc-record-id",
    "warc-type",
    "warc-target-uri",
    "warc-date",
    "warc-refers-to",
)


def convert_arc(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
    gzip_level: int = 1,
    section_bytes: int = SECTION_BYTES,
) -> DataFrame:
    """Convert each ``.arc`` or ``.arc.gz`` file under ``source_dir`` to WARC in a new or empty ``target_dir``.

    HTTP responses with payloads of at least ``min_revisit_bytes`` are deduplicated: the first remains a response and
    the rest become revisit records that refer to it. Empty payloads get no special treatment. Duplicates are ranked
    by ascending ``precedence``, an expression over ``target_uri``, ``warc_date`` and ``http_head`` that defaults to
    the date. Ties are broken by file and offset, so a repeated record refers to its first occurrence. Truncated
    records are flagged and excluded from deduplication.

    A file larger than ``section_bytes`` is split across tasks into several WARC files, unless it was gzipped as a
    whole. Concatenated in name order, they are byte-identical to the unsplit output. Each task holds one record in
    memory at a time, regardless of its size.

    Returns one row per ``warc_file`` with its source ``file``, record and revisit counts, unparseable
    ``skipped_bytes`` and an ``is_complete`` flag. An input file with no records produces an empty WARC file.
    Zero-byte files, which Spark doesn't list, and empty directories produce no rows.
    """
    if glob_paths(spark, f"{target_dir}/*"):
        raise FileExistsError(target_dir)
    source_dir, target_dir = qualify_path(spark, source_dir), qualify_path(
        spark, target_dir
    )
    files = _list_files(spark, source_dir, "*.{arc,arc.gz}")
    is_large = F.col("length") > section_bytes
    whole_files = files.where(~is_large).selectExpr(
        "file", "0L stored_at", "0L start", "bigint(null) end", "1 version"
    )
    large_files = files.where(is_large).select("file")
    splits = materialize(
        _flat_map(
            large_files,
            lambda file: iter_sections(source_dir, file, section_bytes),
            SECTION_SCHEMA,
        )
    )

    def index_responses(*fields) -> Iterator[tuple]:
        section = ArcSection(*fields)
        with section.reader(source_dir) as reader:
            for record in reader:
                http_head, payload = split_http_response(record.block)
                if (
                    record.record_type == "response"
                    and not record.is_truncated
                    and len(payload) >= min_revisit_bytes
                ):
                    metadata = (
                        record.record_id,
                        record.target_uri,
                        record.warc_date,
                        http_head.decode("latin-1"),
                    )
                    yield section.file, section.start, record.offset, *metadata, sha1_digest(
                        payload
                    ), len(
                        payload
                    )

    rank = F.col("warc_date") if precedence is None else precedence
    ranked = _flat_map(
        whole_files.union(_repartition_by_section(splits)),
        index_responses,
        _INDEX_SCHEMA,
    ).withColumn("rank", rank)
    index = materialize(ranked.drop("http_head"))
    payload_key = ["payload_digest", "payload_bytes"]
    first_record = F.min(
        F.struct("rank", "file", "offset", "record_id", "target_uri", "warc_date")
    ).alias("original")
    originals = materialize(
        index.groupBy(payload_key)
        .agg(first_record, F.count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates = join_skewed(
        index.select("file", "start", "offset", *payload_key), originals, payload_key
    )
    revisits = duplicates.where(
        "file != original.file or offset != original.offset"
    ).drop(*payload_key)
    summary = materialize(
        _write_sections(
            whole_files.union(splits), revisits, source_dir, target_dir, gzip_level
        )
    )
    release(splits, index, originals)
    return summary


def read_warc(
    spark: SparkSession, source_dir: str, with_payloads: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``source_dir``, returning one row per record.

    ``payload`` and ``payload_bytes`` describe the record's own payload. For a revisit it is empty, and ``refers_to``
    identifies the record that stores it. ``is_intact`` indicates whether the block matches its SHA-1 digest, and is
    null if none is declared.
    """
    root = qualify_path(spark, source_dir)

    def read_records(file: str) -> Iterator[tuple]:
        with open_archive(f"{root}/{file}") as stream:
            for headers, block in iter_warc_records(stream):
                http_head, payload = split_http_response(block)
                declared_digest = headers.get("warc-block-digest", "")
                is_intact = (
                    declared_digest == sha1_digest(block)
                    if declared_digest.startswith("sha1:")
                    else None
                )
                output_payload = payload if with_payloads else None
                payload_fields = (
                    headers.get("warc-payload-digest"),
                    len(payload),
                    is_intact,
                    output_payload,
                )
                yield file, *map(headers.get, _COPIED_HEADERS), http_head.decode(
                    "latin-1"
                ), *payload_fields

    records = _flat_map(
        _list_files(spark, root, "*.{warc,warc.gz}").select("file"),
        read_records,
        _WARC_RECORD_SCHEMA,
    )
    return records if with_payloads else records.drop("payload")


def _write_sections(
    sections: DataFrame,
    revisits: DataFrame,
    source_dir: str,
    target_dir: str,
    gzip_level: int,
) -> DataFrame:
    """Write one WARC file per section, merging its records and revisits as streams sorted by offset to bound memory."""
    schema = ddl_to_arrow_schema(_CONVERSION_SUMMARY_SCHEMA)

    def convert_section(section: ArcSection, section_revisits: Iterator[dict]) -> tuple:
        warc_file = (
            f"{section.file}_{section.start:015d}.warc.gz"
            if section.start
            else f"{section.file}.warc.gz"
        )
        next_revisit = next(section_revisits, None)
        n_records = 0
        n_revisits = 0
        with section.reader(source_dir) as reader, new_file(
            f"{target_dir}/{warc_file}"
        ) as sink:
            for n_records, record in enumerate(reader, 1):
                original = (
                    next_revisit["original"]
                    if next_revisit and next_revisit["offset"] == record.offset
                    else None
                )
                if original:
                    next_revisit, n_revisits = (
                        next(section_revisits, None),
                        n_revisits + 1,
                    )
                # Write each record as a separate gzip member so that other tools can seek to it.
                sink.write(
                    zlib.compress(to_warc(record, original), gzip_level, wbits=31)
                )
        return (
            section.file,
            warc_file,
            n_records,
            n_revisits,
            reader.skipped_bytes,
            reader.is_complete,
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("file", "start"),
        ):
            section = ArcSection(*itemgetter(*ArcSection._fields)(next(rows)))
            yield pa.record_batch(
                [[value] for value in convert_section(section, rows)], schema
            )

    # A section row has a null offset, so it sorts before its revisits.
    combined = _repartition_by_section(
        sections.unionByName(revisits, allowMissingColumns=True)
    )
    return combined.sortWithinPartitions("file", "start", "offset").mapInArrow(
        write_partition, _CONVERSION_SUMMARY_SCHEMA
    )


def _repartition_by_section(df: DataFrame) -> DataFrame:
    """Repartition with an explicit count to prevent AQE coalescing, as section rows are tiny but costly to process."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), "file", "start")


def _list_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """List each ``file`` (relative to ``root``) and its ``length`` in size-balanced partitions. No content is read."""
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .load(root)
    )
    return files.select(F.substr("path", F.lit(len(root) + 2)).alias("file"), "length")


def _flat_map(
    files: DataFrame, func: Callable[..., Iterable[tuple]], ddl: str
) -> DataFrame:
    """Call ``func`` with the fields of each input row and emit the resulting rows in size-bounded batches."""
    ship_package(files.sparkSession)
    schema = ddl_to_arrow_schema(ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in func(*file.values())
        ):
            buffer.append(row)
            buffered_bytes += sum(
                len(value) for value in row if isinstance(value, (str, bytes))
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema)

    return files.mapInArrow(map_partition, ddl)
