"""Compute the corpus-wide document frequency of each hash and return it to every row that contains the hash.

Rows are partitioned into fixed-size shards, and hashes into the same number of ranges. A shard requests each of its
distinct hashes once, in packed arrays, and receives one byte per hash. Each hash therefore costs a few bytes of
shuffle instead of a whole row, and a hash that appears in every row causes no skew.

A shard sends requests to at most ``_FAN_OUT`` tasks. With more ranges than that, requests are merged and forwarded
through further levels, each routing on one digit of the range ID, and responses follow the same path in reverse.

In requests and responses, ``asker`` is the ID of the requesting task and ``counter`` is the ID of the task that
aggregates the counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from lastleg.llm.batches import lengths_to_offsets
from lastleg.session import get_shuffle_partitions

_SHARD_BYTES, _ROW_BYTES = 8 << 20, 64
_FAN_OUT = 128
_REQUEST_SCHEMA = "asker int, counter int, ranges binary, hashes binary, counts binary"
_RESPONSE_SCHEMA = "asker int, counter int, commonness binary"

HashExtractor = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
ShardFinalizer = Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], pa.Table]


def map_with_hash_frequencies(
    df: DataFrame,
    row_bytes: Column,
    extract_hashes: HashExtractor,
    finalize: ShardFinalizer,
    schema: str,
) -> DataFrame:
    """Apply ``finalize(shard, hashes, offsets, log_frequencies)`` to each shard of ``df``, which needs a ``doc_id``.

    ``extract_hashes(shard)`` returns each row's distinct 64-bit hashes, concatenated, and the row offsets into them.
    A hash's log frequency is ``floor(log2(row count))``, so 0 means it is unique. Hashes with the same range and low
    32 bits are counted together, so a frequency may be overestimated but never underestimated.
    """
    total_bytes = df.agg(F.sum(row_bytes + _ROW_BYTES)).first()[0]
    levels = _plan_radix_levels(math.ceil((total_bytes or 1) / _SHARD_BYTES))
    n_shards = levels[0].radix * levels[0].stride
    n_partitions = min(n_shards, get_shuffle_partitions(df.sparkSession))

    def repartition_and_group(input_df: DataFrame, id_col: str) -> GroupedData:
        return input_df.repartitionById(n_partitions, id_col).groupBy(id_col)

    def build_requests(shard: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            _to_range_keys(extract_hashes(shard)[0], n_shards), return_counts=True
        )
        return levels[0].reports(shard["shard"][0].as_py(), keys, counts)

    def apply_responses(shard: pa.Table, responses: pa.Table) -> pa.Table:
        hashes, offsets = extract_hashes(shard)
        key_indexes = np.unique(_to_range_keys(hashes, n_shards), return_inverse=True)[
            1
        ]
        return finalize(
            shard, hashes, offsets, _unpack_sorted_responses(responses)[key_indexes]
        )

    shards = repartition_and_group(
        df.withColumn(
            "shard", F.pmod(F.xxhash64("doc_id"), F.lit(n_shards)).cast("int")
        ),
        "shard",
    )
    grouped_responses = _resolve_requests(
        shards.applyInArrow(build_requests, _REQUEST_SCHEMA),
        levels[1:],
        repartition_and_group,
    )
    return shards.cogroup(grouped_responses).applyInArrow(apply_responses, schema)


@dataclass(frozen=True)
class _RadixLevel:
    """A routing level for one digit of the range ID, with base ``radix`` and place value ``stride``."""

    radix: int
    stride: int

    def reports(self, asker: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Build requests that route sorted keys to the tasks whose IDs differ from ``asker`` only in this digit."""
        digits, remainders = np.divmod(
            (keys >> 32).astype(np.int32) % (self.radix * self.stride), self.stride
        )
        starts = np.flatnonzero(np.diff(digits, prepend=-1))
        offsets = np.append(starts, len(keys))
        return pa.table(
            {
                "asker": np.full(len(starts), asker, np.int32),
                "counter": asker
                + (digits[starts] - asker // self.stride % self.radix) * self.stride,
                "ranges": _pack_binary(
                    remainders if self.stride > 1 else remainders[:0], offsets
                ),
                "hashes": _pack_binary(keys.astype(np.uint32), offsets),
                "counts": _pack_binary(
                    np.minimum(counts, 0xFFFF).astype(np.uint16), offsets
                ),
            }
        )


def _plan_radix_levels(n_shards: int) -> list[_RadixLevel]:
    """Return the fewest routing levels that can address at least ``n_shards`` shards."""
    depth = next(depth for depth in count(1) if _FAN_OUT**depth >= n_shards)
    radix = next(radix for radix in count(1) if radix**depth >= n_shards)
    return [_RadixLevel(radix, radix**power) for power in reversed(range(depth))]


def _resolve_requests(
    requests_df: DataFrame,
    remaining_levels: list[_RadixLevel],
    group_by: Callable[[DataFrame, str], GroupedData],
) -> GroupedData:
    """Route requests through the remaining levels and return the responses, grouped by ``asker``."""

    def respond(requests: pa.Table) -> pa.Table:
        _, key_indexes, totals = _merge_request_counts(requests)
        return _build_responses(requests, np.log2(totals).astype(np.uint8)[key_indexes])

    def forward_requests(requests: pa.Table) -> pa.Table:
        keys, _, totals = _merge_request_counts(requests)
        return remaining_levels[0].reports(requests["counter"][0].as_py(), keys, totals)

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_responses(
            requests,
            _unpack_sorted_responses(responses)[_merge_request_counts(requests)[1]],
        )

    grouped_requests = group_by(requests_df, "counter")
    if not remaining_levels:
        return group_by(
            grouped_requests.applyInArrow(respond, _RESPONSE_SCHEMA), "asker"
        )
    next_level_responses = _resolve_requests(
        grouped_requests.applyInArrow(forward_requests, _REQUEST_SCHEMA),
        remaining_levels[1:],
        group_by,
    )
    return group_by(
        grouped_requests.cogroup(next_level_responses).applyInArrow(
            relay_responses, _RESPONSE_SCHEMA
        ),
        "asker",
    )


def _to_range_keys(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """Replace the high 32 bits of each hash with the ID of the range they map to."""
    return (hashes >> 32) * np.uint64(n_ranges) >> 32 << 32 | hashes & 0xFFFFFFFF


def _merge_request_counts(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, each requested key's index into them, and the total count per distinct key."""
    keys = _unpack_binary(requests["hashes"], np.uint32)
    range_ids = _unpack_binary(requests["ranges"], np.uint32)
    keys, key_indexes = np.unique(
        range_ids.astype(np.uint64) << 32 | keys if len(range_ids) else keys,
        return_inverse=True,
    )
    return (
        keys,
        key_indexes,
        np.bincount(key_indexes, _unpack_binary(requests["counts"], np.uint16)),
    )


def _build_responses(requests: pa.Table, log_frequencies: np.ndarray) -> pa.Table:
    offsets = lengths_to_offsets(
        [len(row) // 4 for row in requests["hashes"].to_pylist()]
    )
    return requests.select(["asker", "counter"]).append_column(
        "commonness", _pack_binary(log_frequencies, offsets)
    )


def _unpack_sorted_responses(responses: pa.Table) -> np.ndarray:
    return _unpack_binary(responses.sort_by("counter")["commonness"], np.uint8)


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [values[start:end].tobytes() for start, end in pairwise(offsets.tolist())],
        pa.binary(),
    )


def _unpack_binary(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
