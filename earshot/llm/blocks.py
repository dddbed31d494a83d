"""Pack texts into blocks for operators that would otherwise need one Spark row per sliding window.

A block is a row with a unique ``block`` id, a compressed table of ``passages`` and their ``size``. A passage
is a ``text`` that starts at ``offset`` in a document. It references that document by ``doc_id`` (the sort key),
``row`` (the input row id) and ``home`` (the id of the block that contains the full document).
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.executors import ship_package
from earshot.llm.ragged import RaggedArray, spans_to_mask
from earshot.llm.tasks import Columns, ddl_to_arrow_schema, iter_bounded_batches
from earshot.sources.storage import materialize

BLOCK_BYTES = 2 << 20

PASSAGE_SCHEMA = "home long, row long, doc_id long, offset long, text binary"
SPANS_TYPE = "array<struct<start: long, end: long>>"

# Sort key for documents with a null id.
MAX_DOC_ID = np.iinfo(np.int64).max


def build_document_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Pack whole documents into materialized blocks without a shuffle. Each block takes the id of its first row."""
    docs_with_row_id = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text"
    )
    passages = docs_with_row_id.selectExpr(
        "row AS home", "row", "bigint(doc_id)", "0L AS offset", "binary(text)"
    )

    def assign_home_block(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.set_column(0, "home", pa.repeat(batch["row"][0], batch.num_rows))

    return materialize(_pack_blocks(passages, block_bytes, assign_home_block))


def build_passage_blocks(passages: DataFrame, block_bytes: int) -> DataFrame:
    """Pack ``PASSAGE_SCHEMA`` rows from any source into materialized blocks."""
    blocks = _pack_blocks(passages, block_bytes, lambda batch: batch)
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def sum_block_sizes(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("size")).first()[0] or 0


def map_blocks(
    blocks: DataFrame,
    annotations: DataFrame,
    func: Callable[[pa.Table, pa.Table], Columns],
    ddl: str,
) -> DataFrame:
    """Cogroup ``blocks`` and ``annotations`` by ``block`` and apply ``func`` to each block's passages and annotations."""
    schema = ddl_to_arrow_schema(ddl)

    def process_block(block: pa.Table, block_annotations: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(
            dict(func(deserialize_passages(block["passages"][0]), block_annotations)),
            schema,
        )

    # Alias the key to avoid ambiguous column references when one side is derived from the other.
    grouped = blocks.select(F.col("block").alias("number"), "passages").groupBy(
        "number"
    ), annotations.groupBy("block")
    return grouped[0].cogroup(grouped[1]).applyInArrow(process_block, ddl)


def pack(passages: pa.Table | pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, passages.schema, options=options) as stream:
        stream.write(passages)
    return sink.getvalue().to_pybytes()


def deserialize_passages(serialized: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        serialized.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def get_sortable_doc_ids(passages: pa.Table) -> np.ndarray:
    return passages["doc_id"].fill_null(MAX_DOC_ID).to_numpy()


def locate_positions(
    passages: pa.Table, tokens: RaggedArray, positions: np.ndarray
) -> dict[str, pa.ChunkedArray | np.ndarray]:
    """Map each position in the passages' ``tokens`` (bytes or words) to its document and ``offset``."""
    rows = tokens.row_at(positions)
    offsets = passages["offset"].to_numpy()[rows] + positions - tokens.bounds[rows]
    return {
        **{name: passages[name].take(rows) for name in ("home", "row", "doc_id")},
        "offset": offsets,
    }


def compute_mask_and_spans(
    documents: pa.Table, tokens: RaggedArray, ranges: pa.Table
) -> tuple[np.ndarray, pa.Array]:
    """Return a mask of the tokens covered by ``ranges`` (``row``, ``offset``, ``length``) and each document's spans.

    The spans have type ``SPANS_TYPE``.
    """
    rows = ranges["row"].to_numpy() - documents["row"][0].as_py()
    range_starts = tokens.bounds[rows] + ranges["offset"].to_numpy()
    mask = spans_to_mask(
        len(tokens.values), range_starts, range_starts + ranges["length"].to_numpy()
    )
    starts, ends = tokens.runs(mask)
    doc_starts = tokens.bounds[tokens.row_at(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return mask, pa.ListArray.from_arrays(
        np.searchsorted(starts, tokens.bounds).astype(np.int32), spans
    )


def _pack_blocks(
    passages: DataFrame,
    block_bytes: int,
    preprocess: Callable[[pa.RecordBatch], pa.RecordBatch],
) -> DataFrame:
    ship_package(passages.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, "text", block_bytes):
            size = len(RaggedArray.of_bytes(batch["text"]).values)
            yield pa.record_batch(
                {
                    "block": batch["row"][:1],
                    "passages": [pack(preprocess(batch))],
                    "size": [size],
                }
            )

    return passages.mapInArrow(pack_partition, "block long, passages binary, size long")
