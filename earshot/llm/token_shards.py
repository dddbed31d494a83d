"""Sharded storage for a tokenized corpus, where each shard also serves as a search index.

A directory contains a ``manifest`` Parquet table and the shards it lists, which together hold all token ids ordered
by ``doc_id``. The manifest is written last, so a directory without one is incomplete.

A shard is ``MAGIC`` followed by one checksummed zstandard frame. The frame contains, all little-endian: the counts
of documents, distinct token ids and bit planes (64 bits each); the document ids, then each document's start offset
and the final end offset (64 bits each); the planes of a wavelet matrix; its alphabet (32 bits each); and a null mask
with one byte per document, set to 1 if its id is null.
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.executors import ship_package
from earshot.jvm import glob_paths, qualify_path
from earshot.llm.files import new_file, open_file
from earshot.llm.ragged import RaggedArray, lengths_to_bounds
from earshot.llm.tasks import Columns, ddl_to_arrow_schema, iter_bounded_batches
from earshot.llm.token_ids import TokenEncoder, load_encoder
from earshot.llm.wavelet import BitPlane, WaveletMatrix
from earshot.operators.ordering import with_running_totals
from earshot.session import get_shuffle_partitions
from earshot.sources.storage import materialize

MAGIC = b"WAVELET1"
SHARD_TOKENS = 1 << 20

# Words are deduplicated within a batch, so larger batches need fewer lookups.
_BATCH_BYTES = 4 << 20

_HEADER_COUNTS = struct.Struct("<3Q")
_SHARD_SUMMARY_SCHEMA = (
    "file string, n_docs long, n_tokens long, first_doc_id long, last_doc_id long"
)


@dataclass(frozen=True)
class TokenShard:
    """A shard of tokenized documents. Document ``i`` spans the token range ``[bounds[i], bounds[i + 1])``."""

    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        sections = (
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.bounds.astype("<i8"),
            *(plane.words for plane in self.tokens.planes),
            self.tokens.alphabet,
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
        )
        header = _HEADER_COUNTS.pack(
            len(self.doc_ids), len(self.tokens.alphabet), len(self.tokens.planes)
        )
        payload = b"".join([header, *(section.tobytes() for section in sections)])
        return MAGIC + zstandard.ZstdCompressor(level=1, write_checksum=True).compress(
            payload
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        if not data.startswith(MAGIC):
            raise ValueError("This is not a token shard.")
        payload = zstandard.decompress(data[len(MAGIC) :])
        n_docs, n_ids, n_planes = _HEADER_COUNTS.unpack_from(payload)
        body = np.frombuffer(payload, np.uint8, offset=_HEADER_COUNTS.size)
        section_offsets = (
            8 * n_docs,
            16 * n_docs + 8,
            len(body) - 4 * n_ids - n_docs,
            len(body) - n_docs,
        )
        doc_ids, bounds, words, alphabet, is_null = np.split(body, section_offsets)
        bounds = bounds.view("<i8")
        bit_planes = [
            BitPlane(plane, int(bounds[-1]))
            for plane in words.view("<u8").reshape(n_planes, -1)
        ]
        tokens = WaveletMatrix(alphabet.view("<u4"), bit_planes)
        return cls(
            pa.array(doc_ids.view("<i8"), mask=is_null.view(bool)), bounds, tokens
        )


def write_tokens(
    docs: DataFrame,
    shard_dir: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
    special_as_text: bool = False,
) -> None:
    """Tokenize each text without truncation, append ``eos_id``, and write the shards to a new or empty directory.

    A shard is flushed after the batch that brings it to ``shard_tokens``; documents never span shards. A null or empty
    text yields only ``eos_id``. Every row is written: duplicate ids are ordered by text hash, and null ids sort last.
    Empty input produces an empty manifest. Columns other than ``doc_id`` and ``text`` are ignored.

    As in the tokenizers library, a special token string in a text is encoded as that token. ``special_as_text``
    encodes it as ordinary text instead, so a quoted EOS token is not mistaken for a document boundary.
    """
    spark = docs.sparkSession
    if glob_paths(spark, f"{shard_dir}/*"):
        raise FileExistsError(shard_dir)
    ship_package(spark)
    root = qualify_path(spark, shard_dir)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    schema = ddl_to_arrow_schema(_SHARD_SUMMARY_SCHEMA)
    get_encoder = partial(load_encoder, definition, special_as_text)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_index, shard in enumerate(
            _iter_shards(batches, get_encoder, eos_id, shard_tokens)
        ):
            name = (
                f"shard-{TaskContext.get().partitionId():08d}-{shard_index:06d}.wavelet"
            )
            with new_file(f"{root}/{name}") as sink:
                sink.write(shard.to_bytes())
            entry = (
                [name],
                [len(shard.doc_ids)],
                [len(shard.tokens)],
                shard.doc_ids[:1],
                shard.doc_ids[-1:],
            )
            yield pa.record_batch(list(entry), schema)

    order = F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    # Include the source partition id so that many duplicate rows can still be split across partitions.
    partitioned = (
        texts.withColumn("source", F.spark_partition_id())
        .repartitionByRange(*order, "source")
        .drop("source")
    )
    summaries = materialize(
        partitioned.sortWithinPartitions(*order).mapInArrow(
            write_partition, _SHARD_SUMMARY_SCHEMA
        )
    )
    totals = with_running_totals(summaries, {"end": F.col("n_tokens")}, ["file"])
    manifest = totals.select(
        *summaries.columns, (F.col("end") - F.col("n_tokens")).alias("start")
    )
    manifest.write.parquet(f"{shard_dir}/manifest")


def read_manifest(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Read each shard's ``file``, counts, first and last document ids, and ``start`` (its corpus token offset)."""
    return spark.read.schema(f"{_SHARD_SUMMARY_SCHEMA}, start long").parquet(
        f"{shard_dir}/manifest"
    )


def read_tokens(spark: SparkSession, shard_dir: str, packed: bool = False) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is an array column or, if ``packed``, a binary column of little-endian unsigned 32-bit integers.
    """

    def decode_documents(shard: TokenShard, start: int) -> Iterator[Columns]:
        ids = RaggedArray(shard.tokens.unpacked().view("<i4"), shard.bounds)
        ids_array = ids.to_binary() if packed else ids.to_lists()
        yield {
            "doc_id": shard.doc_ids,
            "start": start + ids.bounds[:-1],
            "n_tokens": ids.lengths,
            "ids": ids_array,
        }

    ddl = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return _map_shards(
        read_manifest(spark, shard_dir), shard_dir, decode_documents, ddl
    )


def read_token_range(
    spark: SparkSession, shard_dir: str, begin: int, end: int
) -> DataFrame:
    """Read the token ``id`` at each corpus ``position`` in ``[begin, end)``, opening only the overlapping shards."""

    def read_range(shard: TokenShard, start: int) -> Iterator[Columns]:
        positions = np.arange(
            max(begin - start, 0), min(end - start, len(shard.tokens))
        )
        yield {"position": start + positions, "id": shard.tokens.access(positions)}

    shards = read_manifest(spark, shard_dir).where(
        (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > begin)
    )
    return _map_shards(shards, shard_dir, read_range, "position long, id int")


def count_tokens(spark: SparkSession, shard_dir: str, ids: Sequence[int]) -> DataFrame:
    """Count the ``occurrences`` of each ``id`` with two rank queries per plane and shard. Absent ids are omitted."""
    unique_ids = sorted(set(ids))

    def count_in_shard(shard: TokenShard, _: int) -> Iterator[Columns]:
        yield {
            "id": unique_ids,
            "occurrences": [shard.tokens.count(id_) for id_ in unique_ids],
        }

    per_shard = _map_shards(
        read_manifest(spark, shard_dir),
        shard_dir,
        count_in_shard,
        "id int, occurrences long",
    )
    return (
        per_shard.where("occurrences > 0")
        .groupBy("id")
        .agg(F.sum("occurrences").alias("occurrences"))
    )


def find_tokens(spark: SparkSession, shard_dir: str, ids: Sequence[int]) -> DataFrame:
    """Find every occurrence of ``ids``, returning ``id``, ``doc_id``, document ``offset`` and corpus ``position``."""
    unique_ids = sorted(set(ids))

    def search(shard: TokenShard, start: int) -> Iterator[Columns]:
        for id_ in unique_ids:
            positions = shard.tokens.occurrences(id_)
            doc_indices = np.searchsorted(shard.bounds, positions, "right") - 1
            locations = {
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.bounds[doc_indices],
            }
            yield {
                "id": np.full(len(doc_indices), id_),
                **locations,
                "position": start + positions,
            }

    return _map_shards(
        read_manifest(spark, shard_dir),
        shard_dir,
        search,
        "id int, doc_id long, offset long, position long",
    )


def _iter_shards(
    batches: Iterable[pa.RecordBatch],
    get_encoder: Callable[[], TokenEncoder],
    eos_id: int,
    shard_tokens: int,
) -> Iterator[TokenShard]:
    def build_shard(chunks: list[tuple]) -> TokenShard:
        doc_ids, lengths, ids = zip(*chunks)
        tokens = WaveletMatrix.of(np.concatenate(ids))
        return TokenShard(
            pa.concat_arrays(doc_ids),
            lengths_to_bounds(np.concatenate(lengths)),
            tokens,
        )

    pending: list[tuple] = []
    for batch in iter_bounded_batches(batches, "text", _BATCH_BYTES):
        ids = get_encoder().encode(batch["text"])
        pending.append(
            (
                batch["doc_id"],
                ids.lengths + 1,
                np.insert(ids.values, ids.bounds[1:], eos_id),
            )
        )
        if sum(len(token_ids) for _, _, token_ids in pending) >= shard_tokens:
            yield build_shard(pending)
            pending = []
    if pending:
        yield build_shard(pending)


def _map_shards(
    manifest: DataFrame,
    shard_dir: str,
    func: Callable[[TokenShard, int], Iterator[Columns]],
    ddl: str,
) -> DataFrame:
    spark = manifest.sparkSession
    ship_package(spark)
    root = qualify_path(spark, shard_dir)
    schema = ddl_to_arrow_schema(ddl)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(f"{root}/{entry['file']}") as source:
                shard = TokenShard.from_bytes(source.read())
            yield from (
                pa.RecordBatch.from_pydict(dict(columns), schema)
                for columns in func(shard, entry["start"])
            )

    return (
        manifest.select("file", "start")
        .repartition(get_shuffle_partitions(spark), "file")
        .mapInArrow(read, ddl)
    )
