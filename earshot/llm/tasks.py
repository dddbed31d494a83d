"""Helpers for running NumPy code on executors over size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.executors import ship_package
from earshot.llm.ragged import iter_slices_by_size

# Intermediate arrays can be tens of times larger than the input text.
SLICE_BYTES = 1 << 20

# Per-row overhead, so that large batches of empty texts are also split.
_ROW_BYTES = 64

Columns = Mapping[str, pa.Array | np.ndarray | list]


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_bounded_batches(
    batches: Iterable[pa.RecordBatch], column: str | int, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so the total size of the texts or lists in ``column`` is at most ``limit``.

    A single oversized value may exceed the limit.
    """
    for batch in batches:
        values = batch.column(column)
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        for row_slice in iter_slices_by_size(
            sizes.fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES, limit
        ):
            yield batch[row_slice]


def map_column(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Columns],
    ddl: str,
    keep_cols: Sequence[str],
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of ``input_col``, returning ``keep_cols`` plus the new columns declared in ``ddl``.

    A computed column replaces a passthrough column of the same name.
    """
    ship_package(df.sparkSession)
    new_schema = ddl_to_arrow_schema(ddl)
    keep_schema = df.select(
        *(
            F.col(f"`{name}`")
            for name in keep_cols
            if name.lower() not in new_schema.names
        )
    ).schema

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, len(keep_schema), slice_size):
            *passthrough, values = batch.columns
            computed = pa.RecordBatch.from_pydict(dict(func(values)), new_schema)
            yield pa.record_batch(
                [*passthrough, *computed.columns],
                [*keep_schema.names, *new_schema.names],
            )

    input_df = df.select(*(F.col(f"`{name}`") for name in keep_schema.names), input_col)
    renamed_df = input_df.toDF(*(f"input_{i}" for i in range(len(keep_schema) + 1)))
    return renamed_df.mapInArrow(
        append_columns, StructType([*keep_schema, *StructType.fromDDL(ddl)])
    )
