"""A Parquet table with exactly-once batch merges."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from earshot.jvm import glob_paths
from earshot.operators.task_sizes import sized_tasks

# Number of batches merged into a result table between compactions.
COMPACTION_INTERVAL = 20

_BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9.-]+")


class _Part(NamedTuple):
    generation: int
    step: int
    batch: str

    @property
    def folder(self) -> str:
        return f"{self.generation:08d}_{self.step:04d}_{self.batch}"


@dataclass(frozen=True)
class MergedTable:
    """A table at ``path`` that uses ``combine`` to reduce its data to one row per key.

    Each merge writes a new ``<generation>_<step>_<batch>`` subdirectory, which is committed only once its
    ``_SUCCESS`` marker exists. Interrupted writes never corrupt the table, and replayed batches are detected.

    Every ``rewrite_every``-th merge writes a full snapshot as step 0 of a new generation. Other merges
    write only a delta that is merged on read, which keeps frequent small batches cheap. Data files from
    earlier generations are never read again and may be expired. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    rewrite_every: int = 1

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key, optionally filtered to the keys in ``among``."""
        current_parts = self._current()
        df = (
            self._scan(current_parts)
            if among is None
            else self._scan(current_parts).join(among, among.columns, "left_semi")
        )
        return self.combine(df) if len(current_parts) > 1 else df

    def batches(self, pattern: str = "*") -> list[str]:
        """Return the names of merged batches that match a glob pattern, in merge order."""
        return list(dict.fromkeys(part.batch for part in self._parts(f"*_*_{pattern}")))

    def merge(self, batch_name: str, df: DataFrame) -> bool:
        """Merge a named batch idempotently. Return True if it was merged, or False if already committed."""
        if not _BATCH_NAME_PATTERN.fullmatch(batch_name):
            raise ValueError(
                f"A batch is named with letters, digits, dots and hyphens, not {batch_name!r}."
            )
        if self.batches(batch_name):
            return False
        current_parts = self._current()
        if not current_parts:
            self._write(df, _Part(0, 0, batch_name))
        elif len(current_parts) < self.rewrite_every:
            self._write(
                df, _Part(current_parts[0].generation, len(current_parts), batch_name)
            )
        else:
            unioned_df = df.unionByName(
                self._scan(current_parts), allowMissingColumns=True
            )
            self._write(
                unioned_df, _Part(current_parts[0].generation + 1, 0, batch_name)
            )
        return True

    def compact(self) -> None:
        """Compact the table so that its latest directory holds a full snapshot, readable as plain Parquet."""
        current_parts = self._current()
        if len(current_parts) > 1:
            self._write(
                self._scan(current_parts),
                _Part(current_parts[0].generation + 1, 0, current_parts[-1].batch),
            )

    def _current(self) -> list[_Part]:
        """Return the committed parts of the latest generation."""
        snapshots = self._parts("*_0000_*")
        return self._parts(f"{snapshots[-1].generation:08d}_*") if snapshots else []

    def _parts(self, pattern: str) -> list[_Part]:
        markers = glob_paths(self.spark, f"{self.path}/{pattern}/_SUCCESS")
        parsed_names = (marker.split("/")[-2].split("_") for marker in markers)
        return [
            _Part(int(generation), int(step), batch_name)
            for generation, step, batch_name in parsed_names
        ]

    def _scan(self, parts: list[_Part]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{part.folder}" for part in parts)
        )

    def _write(self, df: DataFrame, part: _Part) -> None:
        writer = self.combine(df).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        with sized_tasks(df):
            writer.mode("overwrite").parquet(f"{self.path}/{part.folder}")
