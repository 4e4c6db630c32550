"""An inverted index over bottom-k sketches, used to group similar documents into candidate blocks.

Sketches that meet the overlap threshold share one of their rarest values, so only those values are indexed (prefix
filtering). Each entry carries a bitmap of its sketch, used to check whether any other entry in the posting list
could meet the threshold with it. Entries that pass are assigned to their posting list's pivot. Candidate pairs are
never materialized, and every pair that meets the threshold shares a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.llm.batches import limit_batch_bytes, flatten_to_bytes, lengths_to_offsets
from lastleg.llm.bottom_k import SketchConfig
from lastleg.llm.census import map_with_hash_frequencies
from lastleg.llm.corpus import Stage
from lastleg.llm.shingles import build_shingle_sets
from lastleg.operators.joins import lookup_join

_SKETCH_SCHEMA = "doc_id bigint, size bigint, digest binary, sketch binary"
_INDEX_ENTRY_SCHEMA = "doc_id bigint, size bigint, spare bigint, bitmap array<bigint>, rare array<bigint>, common array<bigint>"
_BITS_PER_VALUE = 4
# Posting lists of 2 ** _LONG_LIST entries or more are too long to search in one task.
# They bypass the bitmap filter and are split into tiles downstream.
_LONG_LIST = 11


def sketches(texts: DataFrame, sketching: SketchConfig) -> DataFrame:
    """Return the ``size``, 128-bit ``digest`` and bottom-k ``sketch`` of each document's shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            hashes, offsets = build_shingle_sets(batch["text"], sketching.shingle_words)
            shingle_sets = [
                hashes[start:end] for start, end in pairwise(offsets.tolist())
            ]
            digests = [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ]
            bottom_k = [
                shingles[: sketching.sketch_size].tobytes() for shingles in shingle_sets
            ]
            yield pa.record_batch(
                [batch["doc_id"], np.diff(offsets), digests, bottom_k],
                names=_names(_SKETCH_SCHEMA),
            )

    return texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def build_candidate_blocks(
    sketches_df: DataFrame, sketching: SketchConfig, stage: Stage
) -> DataFrame:
    """Return ``doc_id``, ``size`` and ``pivot`` rows. Documents that meet the sketch overlap threshold share a pivot."""
    input_df = sketches_df.select("doc_id", "size", "sketch")
    prefix_entries = stage(
        map_with_hash_frequencies(
            input_df,
            F.length("sketch"),
            _unpack_sketch_values,
            partial(_build_prefix_entries, sketching),
            _INDEX_ENTRY_SCHEMA,
        )
    )
    long_list_entries = prefix_entries.select(
        "doc_id", "size", F.explode("common").alias("value")
    )
    entries = stage(
        _filter_by_bitmap_overlap(prefix_entries, sketching).union(long_list_entries)
    )

    list_stats = entries.groupBy("value").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("length")
    )
    assigned = lookup_join(
        entries, stage(list_stats.where("length > 1")), "value", spread_by="doc_id"
    )
    members = stage(assigned.select("doc_id", "size", "first").distinct())
    # A cluster's posting lists can have different minimum ids. One hop of min-label propagation merges their blocks.
    pivots = members.groupBy(F.col("doc_id").alias("first")).agg(
        F.min("first").alias("pivot")
    )
    return (
        lookup_join(members, pivots, "first", spread_by="doc_id")
        .select("doc_id", "size", "pivot")
        .distinct()
    )


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _bitmap_word_count(sketching: SketchConfig) -> int:
    return math.ceil(sketching.sketch_size * _BITS_PER_VALUE / 64)


def _unpack_sketch_values(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened sketch values, with their 32-bit halves swapped, and each sketch's offset.

    Bottom-k values are all small, so the swap spreads them evenly over the hash ranges used for frequency counting.
    """
    data, offsets = flatten_to_bytes(shard["sketch"].combine_chunks())
    values = data.view(np.uint64)
    return values << 32 | values >> 32, offsets // values.itemsize


def _build_prefix_entries(
    sketching: SketchConfig,
    shard: pa.Table,
    values: np.ndarray,
    offsets: np.ndarray,
    commonness: np.ndarray,
) -> pa.Table:
    """Index each sketch under those of its ``spare`` + 1 rarest values that also occur in another sketch."""
    lengths = np.diff(offsets)
    n_words = _bitmap_word_count(sketching)
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    max_misses = lengths - sketching.needed_overlap(shard["size"].to_numpy())
    bitmaps = np.zeros((len(lengths), n_words * 64), bool)
    bitmaps[row_indices, (values >> 32) % (n_words * 64)] = True
    bitmap_words = np.packbits(bitmaps).view(np.int64)

    # The sort is stable, so frequency ties stay in hash order in every sketch.
    order = np.lexsort((commonness, row_indices))
    values, commonness = values[order].view(np.int64), commonness[order]
    is_indexed = (
        np.arange(len(values)) - offsets[row_indices] <= max_misses[row_indices]
    ) & (commonness > 0)
    rare, common = (
        pa.ListArray.from_arrays(lengths_to_offsets(mask)[offsets], values[mask])
        for mask in (
            is_indexed & (commonness < _LONG_LIST),
            is_indexed & (commonness >= _LONG_LIST),
        )
    )
    bitmap = pa.ListArray.from_arrays(np.arange(len(offsets)) * n_words, bitmap_words)
    table = pa.table(
        [shard["doc_id"], shard["size"], max_misses, bitmap, rare, common],
        names=_names(_INDEX_ENTRY_SCHEMA),
    )
    return table.filter(np.diff(lengths_to_offsets(is_indexed)[offsets]) > 0)


def _filter_by_bitmap_overlap(
    prefix_entries: DataFrame, sketching: SketchConfig
) -> DataFrame:
    """Keep the entries of short posting lists that pass the size and bitmap filters with another entry in the list.

    Each bit that differs between two bitmaps implies a value found in only one of the sketches, so the Hamming
    distance of a matching pair cannot exceed the sum of their ``spare`` counts.
    """
    entries = prefix_entries.select(
        "doc_id", "size", "spare", "bitmap", F.explode("rare").alias("value")
    )
    xor_words = (
        F.col("one.bitmap")[i].bitwiseXOR(F.col("other.bitmap")[i])
        for i in range(_bitmap_word_count(sketching))
    )
    join_condition = (
        (F.col("one.value") == F.col("other.value"))
        & (F.col("one.doc_id") != F.col("other.doc_id"))
        & (
            100 * F.least("one.size", "other.size")
            >= sketching.percent * F.greatest("one.size", "other.size")
        )
        & (
            sum(map(F.bit_count, xor_words))
            <= F.col("one.spare") + F.col("other.spare")
        )
    )
    matched = entries.alias("one").join(
        entries.alias("other").hint("merge"), join_condition, "left_semi"
    )
    return matched.select("doc_id", "size", "value")
