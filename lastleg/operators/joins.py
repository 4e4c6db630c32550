"""Skew-aware joins that keep partitions balanced when one join key has a large share of the rows.

Salts are derived from a hash of an existing column, so they are deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.session import get_shuffle_partitions
from lastleg.sizes import fits_broadcast

# Large enough to detect a skewed key. Sampling affects only partitioning, never the join result.
SKEW_SAMPLE_FRACTION = 0.01
# Keys with fewer rows cannot overload a task and are indistinguishable from sampling noise.
MIN_SKEWED_KEY_ROWS = 1600
_SKEW_FACTOR = 4
_SALT = "_salt"
_MATCH = "_match"
_HEAVY_MATCH = "_heavy_match"

_skew_cache: WeakKeyDictionary[DataFrame, dict[tuple, dict[int, int]]] = (
    WeakKeyDictionary()
)


def is_skewed_key(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the keys that would skew a shuffle, or ``None`` if there are none."""
    skewed_keys = _get_skewed_keys(rows, keys)
    return _hash_keys(rows, keys).isin(list(skewed_keys)) if skewed_keys else None


def salt_buckets_per_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salt buckets each key needs so that no bucket exceeds half a shuffle partition."""
    hashes_by_bucket_count: dict[int, list[int]] = {}
    for key_hash, num_buckets in _get_skewed_keys(rows, keys).items():
        hashes_by_bucket_count.setdefault(num_buckets, []).append(key_hash)
    cases = (
        F.when(_hash_keys(rows, keys).isin(hashes), num_buckets)
        for num_buckets, hashes in hashes_by_bucket_count.items()
    )
    return F.coalesce(*cases, F.lit(1))


def _hash_keys(rows: DataFrame, keys: Sequence[str]) -> Column:
    # Cast first: equal numbers of different types hash differently, and this hash is also applied to other tables.
    return F.xxhash64(*(F.col(key).try_cast(rows.schema[key].dataType) for key in keys))


def _get_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return the result of ``_probe``, cached for the lifetime of ``rows`` because it scans the key columns."""
    partitions = get_shuffle_partitions(rows.sparkSession)
    cache = _skew_cache.setdefault(rows, {})
    if (cache_key := (partitions, *keys)) not in cache:
        cache[cache_key] = _probe(rows, keys, partitions)
    return cache[cache_key]


def _probe(rows: DataFrame, keys: Sequence[str], partitions: int) -> dict[int, int]:
    """Sample the rows and map each skewed key's hash to its salt bucket count, a power of two.

    A skewed key fills over half a partition, so at most two keys per partition are collected. It must also
    be an outlier: either far larger than the average key, or large enough to fill several partitions.
    """
    counts = (
        rows.select(_hash_keys(rows, keys).alias("key"))
        .sample(SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    count = F.col("count")
    stats = counts.agg(
        F.struct(F.sum(count).alias("total"), F.avg(count).alias("mean"))
    ).scalar()
    partition_load = count / stats["total"] * partitions
    is_outlier = (count > _SKEW_FACTOR * stats["mean"]) | (
        partition_load > _SKEW_FACTOR
    )
    skewed = counts.where(
        (count >= MIN_SKEWED_KEY_ROWS * SKEW_SAMPLE_FRACTION)
        & (partition_load > 0.5)
        & is_outlier
    )
    return {
        key_hash: 2 ** math.ceil(math.log2(2 * load))
        for key_hash, load in skewed.select("key", partition_load).collect()
    }


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | Column,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with about one row per key; ``how`` is inner, left, left_semi or left_anti.

    A table within the session's broadcast threshold is broadcast in full. For a larger table, only the entries
    for skewed keys are broadcast (at most two keys per shuffle partition), and the other keys use a shuffle
    join. Rows with skewed keys need no match from that join, so they pass through it salted by ``spread_by``.

    If ``rows`` is the result of earlier joins, pass its source table as ``sample_from`` so that skew
    detection does not execute those joins too.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, how)
    is_skewed = is_skewed_key(rows if sample_from is None else sample_from, keys)
    if is_skewed is None:
        return rows.join(table, keys, how)

    if how in ("left_semi", "left_anti"):
        table = table.select(keys).distinct()
    value_columns = [name for name in table.columns if name not in keys]
    lookup = table.select(*keys, F.struct(F.lit(True), *value_columns).alias(_MATCH))
    joined = (
        rows.join(
            F.broadcast(
                lookup.where(is_skewed).withColumnRenamed(_MATCH, _HEAVY_MATCH)
            ),
            keys,
            "left",
        )
        .withColumn(_SALT, F.when(is_skewed, F.xxhash64(spread_by)).otherwise(0))
        .join(
            lookup.withColumn(_SALT, F.when(~is_skewed, 0).cast("long")),
            [*keys, _SALT],
            "left",
        )
    )
    match = F.coalesce(_HEAVY_MATCH, _MATCH)
    is_matched = match.isNotNull()
    join_filters = {
        "inner": is_matched,
        "left": F.lit(True),
        "left_semi": is_matched,
        "left_anti": ~is_matched,
    }
    left_columns = (name for name in rows.columns if name not in keys)
    return joined.where(join_filters[how]).select(
        *keys, *left_columns, *(match[name].alias(name) for name in value_columns)
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *, spread_by: str | Column
) -> DataFrame:
    """Inner-join two tables that may both have many rows per key.

    Left rows with a skewed key are salted into a number of buckets based on the key's frequency. Only the
    right rows for skewed keys are replicated, once per bucket.
    """
    if fits_broadcast(right):
        return left.join(F.broadcast(right), list(keys))
    if is_skewed_key(left, keys) is None:
        return left.join(right, list(keys))

    num_buckets = salt_buckets_per_key(left, keys)
    return (
        _add_salt(left, num_buckets, spread_by)
        .join(_replicate_per_salt(right, num_buckets), [*keys, _SALT])
        .drop(_SALT)
    )


@contextmanager
def repeated_lookups(
    rows: DataFrame, key: str, *, spread_by: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins ``rows`` to successive lookup tables, each with one row per key.

    The rows are salted, partitioned and cached once, after which only the lookup tables are shuffled. This
    avoids broadcasting many tables, which adds up on the driver even if each is small. Lookup tables are
    broadcast only when ``rows`` is itself small enough to broadcast.
    """
    cached_dfs: list[DataFrame] = []

    def join(table: DataFrame) -> DataFrame:
        if fits_broadcast(rows) and fits_broadcast(table):
            return rows.join(F.broadcast(table), key)
        num_buckets = salt_buckets_per_key(rows, [key])
        if not cached_dfs:
            salted = _add_salt(rows, num_buckets, spread_by).repartition(
                get_shuffle_partitions(rows.sparkSession), key, _SALT
            )
            cached_dfs.append(salted.sortWithinPartitions(key, _SALT).persist())
            # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
            cached_dfs[0].count()
        return (
            cached_dfs[0]
            .join(_replicate_per_salt(table, num_buckets).hint("merge"), [key, _SALT])
            .drop(_SALT)
        )

    try:
        yield join
    finally:
        for cached_df in cached_dfs:
            cached_df.unpersist()


def _add_salt(rows: DataFrame, pieces: Column, spread_by: str | Column) -> DataFrame:
    return rows.withColumn(_SALT, F.pmod(F.xxhash64(spread_by), pieces).cast("int"))


def _replicate_per_salt(rows: DataFrame, pieces: Column) -> DataFrame:
    return rows.withColumn(_SALT, F.explode(F.sequence(F.lit(0), pieces - 1)))
