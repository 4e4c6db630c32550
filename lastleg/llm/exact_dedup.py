"""Exact deduplication using a tree merge of sorted digest runs, implemented with built-in Spark functions.

Texts are hashed map-side, so only their digests are shuffled. Each partition sorts its digests into a run with
one entry per distinct text. In each round, partitions whose ids differ in only a few bits split their runs on
those bits of the digest, exchange the splits and merge what they receive. Each digest is therefore reduced along
its own binomial tree, all partitions do work in every round, and a merge receives at most ``fan_in`` entries
for a text, however many duplicates it has.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.llm.corpus import ascii_lower, deduplicate_by_doc_id, select_texts
from lastleg.operators.joins import lookup_join
from lastleg.session import get_shuffle_partitions
from lastleg.sources.scratch import materialize, releasing_shuffles

# Runs are sorted and routed by a short digest. Entries merge only if these independent columns also match.
_VERIFICATION_COLUMNS = ["sha256", "n_bytes"]
_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    ignore_case: bool = True,
    fan_in: int = 8,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    ``keep_id`` is the id retained from the document's duplicate group, as selected by ``keep``. ``ignore_case``
    applies to A-Z only, and the digest is computed on the normalised text. ``fan_in`` is the number of runs combined
    per merge and must be a power of two.

    Null text is treated as empty. Rows with a null id are dropped, and rows with the same id count once. Texts are
    never truncated, other columns are ignored, and empty input produces an empty result.
    """
    if keep not in _KEEP_AGGREGATES or fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError(
            "keep must be smallest or largest, and fan_in a power of two above 1"
        )
    texts = select_texts(deduplicate_by_doc_id(docs))
    normalised = (
        texts.withColumn("text", ascii_lower(F.col("text"))) if ignore_case else texts
    )
    with releasing_shuffles(docs.sparkSession):
        fingerprints = materialize(_compute_fingerprints(normalised))
        groups = materialize(
            merge_runs(fingerprints, keep, fan_in)
            .where("group_size > 1")
            .drop("node", "digest")
        )

    keep_id = F.coalesce("keep_id", "doc_id")
    return lookup_join(
        fingerprints, groups, _VERIFICATION_COLUMNS, "left", spread_by="doc_id"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def _compute_fingerprints(texts: DataFrame) -> DataFrame:
    return texts.select(
        "doc_id",
        F.xxhash64("text").alias("digest"),
        F.unhex(F.sha2("text", 256)).alias("sha256"),
        F.octet_length("text").alias("n_bytes"),
    )


def merge_runs(fingerprints: DataFrame, keep: str, fan_in: int) -> DataFrame:
    """Merge document fingerprints into one row per distinct text, with its ``keep_id`` and ``group_size``."""
    bits = max(get_shuffle_partitions(fingerprints.sparkSession).bit_length() - 1, 1)
    bits_per_round = fan_in.bit_length() - 1

    def exchange_and_merge(runs: DataFrame, destination: Column) -> DataFrame:
        shuffled = runs.withColumn("node", destination.cast("int")).repartitionById(
            1 << bits, "node"
        )
        # Aggregating over a struct forces a sort-based aggregation, so the output is also a sorted run.
        keep_id = _KEEP_AGGREGATES[keep](F.struct("keep_id"))["keep_id"].alias(
            "keep_id"
        )
        return shuffled.groupBy("node", "digest", *_VERIFICATION_COLUMNS).agg(
            keep_id, F.sum("group_size").alias("group_size")
        )

    singletons = fingerprints.withColumnRenamed("doc_id", "keep_id").withColumn(
        "group_size", F.lit(1).cast("long")
    )
    runs = exchange_and_merge(
        singletons, F.pmod(F.xxhash64("keep_id"), F.lit(1 << bits))
    )
    for bit_offset in range(0, bits, bits_per_round):
        mask = (fan_in - 1) << bit_offset & (1 << bits) - 1
        target_node = (
            F.col("node").bitwiseAND(~mask).bitwiseOR(F.col("digest").bitwiseAND(mask))
        )
        runs = exchange_and_merge(runs, target_node)
    return runs
