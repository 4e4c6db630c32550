"""Shared helpers for the corpus operators: deduplication by document ID, staging tables and column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.sources.scratch import materialize, releasing_shuffles, temporary_workspace

Stage = Callable[[DataFrame], DataFrame]
MAX_BROADCAST_IDS = 1_000_000
_MICROSECOND_TIMESTAMP_OPTIONS = dict.fromkeys(
    ("timestampFormat", "timestampNTZFormat"), "yyyy-MM-dd HH:mm:ss.SSSSSS"
)


@contextmanager
def staging(spark: SparkSession, label: str) -> Iterator[Stage]:
    """Yield a function that materializes intermediate results to shared storage, valid until the context exits.

    If an executor is lost, only its part of the current step has to be recomputed.
    """
    with temporary_workspace(spark, label) as workspace, releasing_shuffles(spark):
        yield partial(materialize, workspace=workspace)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep the row with the lexicographically greatest text for each ID.

    Ties are broken by comparing the full rows as JSON, so the result does not depend on input order.
    IDs are almost always unique, so that is checked first on ``doc_id`` alone to avoid shuffling the text.
    """
    valid_docs = docs.where(F.col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().agg(F.max("count")).first()[0] in (None, 1):
        return valid_docs
    packed = valid_docs.select("doc_id", "text", F.struct("*").alias("row"))
    sort_key = F.struct("text", F.to_json("row", _MICROSECOND_TIMESTAMP_OPTIONS))
    return (
        packed.groupBy("doc_id")
        .agg(F.max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def join_annotations(docs: DataFrame, annotations_df: DataFrame, how: str) -> DataFrame:
    """Join documents to a narrow table with one row per ``doc_id``, using a shuffle hash join to avoid sorting text.

    Annotations are never broadcast: they grow with the corpus, and their arrays use far more memory than
    their size on disk suggests.
    """
    return docs.join(annotations_df.hint("shuffle_hash"), "doc_id", how)


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``excluded_docs`` on ``doc_id``. Up to ``MAX_BROADCAST_IDS`` IDs are broadcast to avoid a shuffle."""
    packed = docs.select("doc_id", F.struct("*").alias("row"))
    ids = excluded_docs.select("doc_id")
    if ids.count() <= MAX_BROADCAST_IDS:
        return packed.join(F.broadcast(ids), "doc_id", "left_anti").select("row.*")
    return join_annotations(packed, ids, "left_anti").select("row.*")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it on each use."""
    # Aggregating an empty array passes the initial value directly to the finish function.
    return F.aggregate(F.array().cast("array<int>"), value, lambda acc, _: acc, body)


def record(**fields: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def bit_mask(bit_index: Column) -> Column:
    """Return a long with only the bit at ``bit_index`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))


def bitwise_or_all(*masks: Column) -> Column:
    """Return the bitwise OR of all the masks."""
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def concat_excluding_positions(
    parts: Column, excluded_positions: Column, separator: str
) -> Column:
    """Concatenate an array of strings with ``separator``, skipping the 0-based ``excluded_positions``."""

    def concat_remaining(strings: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(strings) - 1), excluded_positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: strings[position]),
            separator,
        )

    return let(parts, concat_remaining)
