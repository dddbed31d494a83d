"""Find which of each block's keys, such as window hashes, occur in other documents, and the first document for each.

Keys are hash-partitioned into buckets of a fixed expected size. Each block deduplicates its keys and sends one
request row of serialized arrays per destination node. Positions are not shuffled: responses preserve request order,
and the block recomputes its keys.

With a very large number of buckets, a block would emit nearly one row per key, and a hot key, such as a passage
shared by a third of all documents, would overload its bucket. Keys are therefore shuffled in stages with a fan-out of
at most ``FAN_OUT``. An intermediate node receives one key range from one lane (group of senders), merges duplicate
keys, and sends requests to the next stage just as a block does.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.blocks import map_blocks, deserialize_passages
from earshot.llm.groups import KeyGroups
from earshot.llm.ragged import RaggedArray, flag_run_starts
from earshot.llm.tasks import Columns
from earshot.sources.storage import materialize, release

# Keys within a bucket are distinguished by 32 bits, so about one in 10,000 collides with another.
BUCKET_KEYS = 400_000
FAN_OUT = 32_768

_REQUEST_SCHEMA = "node long, sender long, addresses binary, checks binary, first_docs binary, shared binary"
_RESPONSE_SCHEMA = "node long, sender long, shared binary, first_docs binary"


@dataclass(frozen=True)
class BlockKeys:
    """A block's uniformly distributed 64-bit ``hashes``, each with its document id.

    The optional ``checks`` add 64 more hash bits per key to guard against collisions.
    """

    hashes: np.ndarray
    doc_ids: np.ndarray
    checks: np.ndarray | None = None


# Callback that builds a block's result from the shared-key mask and the first document id of each shared key.
Continuation = Callable[[np.ndarray, np.ndarray | None], Columns]


def find_shared_keys(
    blocks_df: DataFrame,
    extract_keys: Callable[[pa.Table], tuple[BlockKeys, Continuation]],
    ddl: str,
    expected_keys: float,
    with_first_docs: bool = True,
) -> DataFrame:
    """Find the keys that occur in two or more documents, and materialize the rows each block builds from them.

    ``extract_keys`` takes a block's passages and returns its keys and a callback that handles the responses. It runs
    twice per block and must be deterministic. There are no false negatives. Setting ``with_first_docs=False`` halves
    the shuffle size, but a key that occurs under the same id in two blocks then counts as shared.
    """
    stage = _ShuffleStage.first(math.ceil(expected_keys / BUCKET_KEYS), with_first_docs)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, lane, serialized in zip(*batch.columns):
                keys, _ = extract_keys(deserialize_passages(serialized))
                yield stage.questions(
                    block.as_py(), stage.entries_of(keys).merged()[1], 0, lane.as_py()
                )

    def apply_responses(passages: pa.Table, responses: pa.Table) -> Columns:
        keys, continuation = extract_keys(passages)
        entries = stage.entries_of(keys)
        return continuation(
            *stage.understood(responses, KeyGroups(entries.addresses, entries.checks))
        )

    salted_df = blocks_df.select(
        "block", F.pmod(F.xxhash64("block"), stage.lanes).alias("lane"), "passages"
    )
    responses_df, intermediate_dfs = _resolve_requests(
        salted_df.mapInArrow(build_requests, _REQUEST_SCHEMA), stage
    )
    result_df = materialize(
        map_blocks(
            blocks_df,
            responses_df.withColumnRenamed("sender", "block"),
            apply_responses,
            ddl,
        )
    )
    release(*intermediate_dfs)
    return result_df


@dataclass(frozen=True)
class _KeyEntries:
    """Keys identified by address within a range, with partially aggregated first document ids and shared flags."""

    addresses: np.ndarray
    checks: np.ndarray | None
    first_docs: np.ndarray | None
    shared: np.ndarray

    def merged(self, in_order: bool = True) -> tuple[KeyGroups, Self]:
        """Group equal keys and return the groups with one aggregated entry for each.

        If address order is not needed, ``in_order=False`` sorts by ``checks`` when present, which is faster.
        """
        sort_by_address = in_order or self.checks is None
        groups = (
            KeyGroups(self.addresses, self.checks)
            if sort_by_address
            else KeyGroups(self.checks, self.addresses)
        )
        if self.first_docs is None:
            first_docs = None
            has_multiple_sources = groups.sizes() > 1
        else:
            first_docs = groups.reduce(np.minimum, self.first_docs)
            has_multiple_sources = (
                groups.reduce(np.maximum, self.first_docs) != first_docs
            )
        checks = None if self.checks is None else groups.first(self.checks)
        is_shared = has_multiple_sources | groups.reduce(np.logical_or, self.shared)
        return groups, type(self)(
            groups.first(self.addresses), checks, first_docs, is_shared
        )


@dataclass(frozen=True)
class _ShuffleStage:
    """A shuffle stage in which each node receives the keys of ``lanes`` buckets from one of ``lanes`` sender groups.

    Node ``range * lanes + lane`` forwards its keys to ``fan_out`` narrower ranges. The upper 32 bits of an address
    hold the key's bucket within the range, and the lower 32 bits identify the key within that bucket.
    """

    fan_out: int
    lanes: int
    with_first_docs: bool

    @classmethod
    def first(cls, num_buckets: int, with_first_docs: bool) -> Self:
        num_stages = next(n for n in count(1) if FAN_OUT**n >= num_buckets)
        fan_out = max(math.ceil(num_buckets ** (1 / num_stages)), 1)
        return cls(fan_out, fan_out ** (num_stages - 1), with_first_docs)

    @property
    def _address_type(self) -> type:
        return np.uint32 if self.lanes == 1 else np.uint64

    def entries_of(self, keys: BlockKeys) -> _KeyEntries:
        buckets = ((keys.hashes >> 32) * (self.fan_out * self.lanes)) >> 32
        addresses = (buckets << 32) | (keys.hashes & 0xFFFFFFFF)
        return _KeyEntries(
            addresses, keys.checks, keys.doc_ids, np.zeros(len(addresses), bool)
        )

    def questions(
        self, sender: int, entries: _KeyEntries, first_range: int, lane: int
    ) -> pa.RecordBatch:
        """Serialize entries, which must be sorted by address, into one request row per destination node."""
        ranges, addresses = np.divmod(entries.addresses, np.uint64(self.lanes << 32))
        bounds = np.append(np.flatnonzero(flag_run_starts(ranges)), len(ranges))
        nodes = (first_range + ranges[bounds[:-1]].astype(np.int64)) * self.lanes + lane
        columns = {
            "addresses": addresses.astype(self._address_type),
            "checks": entries.checks,
            "first_docs": entries.first_docs if self.with_first_docs else None,
            "shared": entries.shared,
        }
        serialized = {
            name: _serialize_values(values, bounds) for name, values in columns.items()
        }
        return pa.record_batch(
            {"node": nodes, "sender": np.full(len(nodes), sender), **serialized}
        )

    def received(self, requests: pa.Table) -> _KeyEntries:
        checks = _deserialize_values(requests["checks"], np.uint64)
        return _KeyEntries(
            _deserialize_values(requests["addresses"], self._address_type),
            checks if len(checks) else None,
            (
                _deserialize_values(requests["first_docs"], np.int64)
                if self.with_first_docs
                else None
            ),
            _deserialize_values(requests["shared"], bool),
        )

    def understood(
        self, responses: pa.Table, groups: KeyGroups
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Deserialize a sender's responses and expand them from key groups to individual keys."""
        responses = responses.sort_by("node")
        first_docs = (
            _deserialize_values(responses["first_docs"], np.int64)
            if self.with_first_docs
            else None
        )
        return _expand_groups_to_keys(
            groups, _deserialize_values(responses["shared"], bool), first_docs
        )


def _resolve_requests(
    requests_df: DataFrame, stage: _ShuffleStage
) -> tuple[DataFrame, list[DataFrame]]:
    """Return one response row per request row, and the materialized DataFrames that the responses depend on."""

    def handle_requests(requests: pa.Table) -> pa.Table:
        groups, entries = stage.received(requests).merged(in_order=False)
        first_docs = (
            None if entries.first_docs is None else entries.first_docs[entries.shared]
        )
        return _build_responses(
            requests, *_expand_groups_to_keys(groups, entries.shared, first_docs)
        )

    if stage.lanes == 1:
        return (
            requests_df.groupBy("node").applyInArrow(handle_requests, _RESPONSE_SCHEMA),
            [],
        )
    next_stage = replace(stage, lanes=stage.lanes // stage.fan_out)

    def forward_requests(requests: pa.Table) -> pa.Table:
        node = requests["node"][0].as_py()
        node_range, lane = divmod(node, stage.lanes)
        _, entries = stage.received(requests).merged()
        return pa.table(
            next_stage.questions(
                node, entries, node_range * stage.fan_out, lane // stage.fan_out
            )
        )

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        entries = stage.received(requests)
        return _build_responses(
            requests,
            *next_stage.understood(
                responses, KeyGroups(entries.addresses, entries.checks)
            ),
        )

    materialized_df = materialize(requests_df)
    responses_df, intermediate_dfs = _resolve_requests(
        materialized_df.groupBy("node").applyInArrow(forward_requests, _REQUEST_SCHEMA),
        next_stage,
    )
    cogrouped = materialized_df.groupBy("node").cogroup(responses_df.groupBy("sender"))
    return cogrouped.applyInArrow(relay_responses, _RESPONSE_SCHEMA), [
        materialized_df,
        *intermediate_dfs,
    ]


def _expand_groups_to_keys(
    groups: KeyGroups, shared: np.ndarray, first_docs: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray | None]:
    """Expand per-group shared flags, and the first document ids of the shared groups, to individual keys."""
    is_key_shared = groups.spread(shared)
    return is_key_shared, (
        None
        if first_docs is None
        else first_docs[groups.spread(shared.cumsum() - 1)[is_key_shared]]
    )


def _build_responses(
    requests: pa.Table, shared: np.ndarray, first_docs: np.ndarray | None
) -> pa.Table:
    shared_by_request = RaggedArray(
        shared, RaggedArray.of_bytes(requests["shared"]).bounds
    )
    payload = {
        "shared": shared_by_request.to_binary(),
        "first_docs": _serialize_values(
            first_docs, shared_by_request.where(shared).bounds
        ),
    }
    return pa.table({"node": requests["node"], "sender": requests["sender"], **payload})


def _serialize_values(values: np.ndarray | None, bounds: np.ndarray) -> pa.Array:
    return (
        pa.nulls(len(bounds) - 1, pa.binary())
        if values is None
        else RaggedArray(values, bounds).to_binary()
    )


def _deserialize_values(packed: pa.ChunkedArray, kind: type) -> np.ndarray:
    return RaggedArray.of_bytes(packed).values.view(kind)
