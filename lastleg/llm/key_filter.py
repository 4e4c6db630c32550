"""A bounded-size Bloom filter over a ``key`` column of 64-bit hashes, implemented with built-in Spark functions.

It prefilters rows map-side, before an exact join shuffles them, and has no false negatives. Beyond ``FILTER_KEYS``
keys the filter stops growing and its false positive rate increases.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.llm.corpus import Stage, bitwise_or_all, bit_mask, record
from lastleg.session import get_shuffle_partitions

# At four keys per word, this takes 32 MB and has a false positive rate of 0.5%.
FILTER_KEYS = 16_000_000
# Words are aggregated in blocks (one column per word) and looked up in pages, which are few enough to stay in cache.
_KEYS_PER_WORD = 4
_BLOCK_WORDS = 16
_PAGE_BLOCKS = 512
# A key's low bits select one word in a block, and the six key bits at each of these offsets select a bit to set.
_HELD = (5, 11, 17, 23, 29)
_REPEATED = (35, 41, 47, 53)
# Probes are bound by memory latency. Probing the keys in these columns of one row together overlaps their reads.
LANES = tuple(f"key_{lane}" for lane in range(4))


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter stored in ``pages``, with one ``filter_words`` array per ``filter_page``."""

    pages: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls,
        keys: DataFrame,
        expected_keys: int,
        stage: Stage,
        repeated: Column | None = None,
    ) -> KeyFilter:
        """Build a filter sized for ``expected_keys`` keys, optionally recording which keys are ``repeated``."""
        # Align the block count with the partition count, so that keys already partitioned by a preceding groupBy
        # fill whole blocks locally and only blocks are shuffled.
        n_partitions = get_shuffle_partitions(keys.sparkSession)
        target_blocks = math.ceil(
            min(max(expected_keys, 1), FILTER_KEYS) / _KEYS_PER_WORD / _BLOCK_WORDS
        )
        n_blocks = target_blocks - target_blocks % n_partitions or target_blocks

        empty_blocks = keys.sparkSession.range(n_blocks).select(
            F.col("id").cast("int"), F.lit(0), F.lit(0)
        )
        masks = (
            keys.select(_block(n_blocks), _word(), _marks(repeated))
            .union(empty_blocks)
            .toDF("block", "word", "marks")
        )
        words = (
            F.bit_or(F.when(F.col("word") == word, F.col("marks")).otherwise(0))
            for word in range(_BLOCK_WORDS)
        )
        blocks = masks.groupBy("block").agg(F.array(*words).alias("words"))
        page_words = F.flatten(
            F.sort_array(F.collect_list(F.struct("block", "words")))["words"]
        )
        pages = blocks.groupBy(_page(F.col("block")).alias("filter_page")).agg(
            page_words.alias("filter_words")
        )
        return cls(stage(pages), n_blocks)

    def thin(self, df: DataFrame, repeated: Column | None = None) -> DataFrame:
        """Return the rows whose key may be in the filter.

        Where ``repeated`` is true, the key must also test positive as a repeated key. If ``df`` has the ``LANES``
        columns instead of ``key``, each row is unpivoted into one row per ``lane`` with that lane's ``key``.
        """
        if "key" not in df.columns:
            return (
                self._lanes_with_a_hit(df)
                .where(_has_all_bits(F.col("word"), _marks(repeated)))
                .drop("word")
            )
        block = _block(self.n_blocks)
        might_contain = _has_all_bits(
            F.get("filter_words", block % _PAGE_BLOCKS * _BLOCK_WORDS + _word()),
            _marks(repeated),
        )
        # Avoid a semi-join: Spark would push it below the key computation and recompute the key for every reference.
        return df.join(
            F.broadcast(self.pages),
            (_page(block) == F.col("filter_page")) & might_contain,
        ).select(df.columns)

    def _lanes_with_a_hit(self, df: DataFrame) -> DataFrame:
        """Explode rows with a possible match in any lane into ``lane``, ``key`` and filter ``word``.

        All lanes reuse the same broadcast.
        """
        # Non-nullable words avoid a second memory access for the null flag.
        pages = self.pages.select(
            "filter_page",
            F.transform("filter_words", lambda word: F.coalesce(word, F.lit(0))),
        )
        joined = df.withColumns(
            {f"{key}_block": _block(self.n_blocks, key) for key in LANES}
        )
        offsets = {}
        words = {}
        for key in LANES:
            block = F.col(f"{key}_block")
            page_col = f"{key}_page"
            offset_col = f"{key}_place"
            joined = joined.join(
                F.broadcast(pages.toDF(f"{page_col}_no", page_col)),
                _page(block) == F.col(f"{page_col}_no"),
                "left",
            )
            offsets[offset_col] = block.bitwiseAND(
                _PAGE_BLOCKS - 1
            ) * _BLOCK_WORDS + _word(key)
            # Spark evaluates expressions that are used twice up front, so the reads for all lanes run back to back.
            words[f"{key}_word"] = F.when(
                F.col(offset_col) < F.array_size(page_col), F.get(page_col, offset_col)
            )
        any_hit = reduce(
            or_,
            (_has_all_bits(F.col(f"{key}_word"), _marks(None, key)) for key in LANES),
        )
        lanes = (
            record(lane=F.lit(lane), key=F.col(key), word=F.col(f"{key}_word"))
            for lane, key in enumerate(LANES)
        )
        return (
            joined.withColumns(offsets)
            .withColumns(words)
            .select(
                *df.drop(*LANES).columns, F.inline(F.when(any_hit, F.array(*lanes)))
            )
        )


def _block(n_blocks: int, key: str = "key") -> Column:
    return F.pmod(F.hash(key), F.lit(n_blocks))


def _page(block: Column) -> Column:
    # A non-nullable join key avoids a null check, which would make Spark compute the key twice.
    return F.coalesce(F.shiftright(block, _PAGE_BLOCKS.bit_length() - 1), F.lit(0))


def _word(key: str = "key") -> Column:
    return F.col(key).bitwiseAND(_BLOCK_WORDS - 1).cast("int")


def _marks(repeated: Column | None, key: str = "key") -> Column:
    def build_mask(shifts: tuple[int, ...]) -> Column:
        return bitwise_or_all(
            *(bit_mask(F.shiftright(key, shift).bitwiseAND(63)) for shift in shifts)
        )

    return (
        build_mask(_HELD)
        if repeated is None
        else build_mask(_HELD).bitwiseOR(
            F.when(repeated, build_mask(_REPEATED)).otherwise(0)
        )
    )


def _has_all_bits(word: Column, mask: Column) -> Column:
    return F.bitwise_not(word).bitwiseAND(mask) == 0
