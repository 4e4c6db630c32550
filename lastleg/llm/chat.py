"""Convert conversations into prefix-target training examples using built-in Spark functions.

Each turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. In the text, every ``<`` followed by zero or more
backslashes and a ``|`` is escaped with one extra backslash, and the role is percent-encoded. Message content can
therefore never be mistaken for a special token, and the encoding is lossless.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastleg.llm.corpus import let
from lastleg.operators.joins import lookup_join
from lastleg.session import get_shuffle_partitions
from lastleg.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
_BYTES_PER_TASK = 32 << 20


def escape(text: Column) -> Column:
    """Escape the text so that it contains no ``<|`` sequence."""
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def expand_conversations(
    turns: DataFrame, trained_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per ``trained_role`` turn from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has ``conv_id``, ``n_turns``, and a ``text`` with all turns up to and including that reply. The loss
    mask covers only the reply body: the 0-based code points from ``loss_start`` to ``loss_end`` (exclusive).
    ``is_whole`` flags examples that contain the entire conversation. With ``keep_unanswered``, a conversation that
    does not end with a reply also gets such an example, with an empty loss mask, so that no turn is dropped.

    Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows count as separate turns. A null
    role or text is treated as empty. Rows with a null ``conv_id`` are dropped. Each example is a single string, so a
    conversation must fit in one row. Long conversations are salted to spread their examples across tasks: ``shares``
    is the number of salt buckets and ``share`` is the bucket index.
    """
    role = F.coalesce("role", F.lit(""))
    text = F.coalesce("text", F.lit(""))
    valid_turns = turns.dropna(subset="conv_id").select(
        "conv_id", "turn", role.alias("role"), text.alias("text")
    )
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    escaped = _salt_long_conversations(valid_turns).withColumn(
        "body", escape(F.col("text"))
    )
    formatted = escaped.withColumn(
        "turn_text", F.concat(header, "body", F.lit(TURN_END))
    )

    turn_window = Window.partitionBy("conv_id", "share").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    end_offset = F.sum(F.length("turn_text")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = formatted.withColumns(
        {"n_turns": F.row_number().over(turn_window), "end": end_offset}
    )
    trainable_length = F.when(F.col("role") == trained_role, F.length("body")).alias(
        "trained"
    )
    conversations = with_offsets.groupBy("conv_id", "share", "shares").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("n_turns", "turn_text")))["turn_text"],
            "",
        ).alias("whole"),
        F.collect_list(F.struct("n_turns", "end", trainable_length)).alias("cuts"),
        F.count("*").alias("all_turns"),
    )

    is_whole = F.col("n_turns") == F.col("all_turns")
    loss_end = F.col("end") - len(TURN_END)
    prefixes = conversations.select("*", F.inline("cuts")).where(
        F.pmod(F.xxhash64("n_turns"), "shares") == F.col("share")
    )
    return prefixes.where(
        F.col("trained").isNotNull() | (is_whole & F.lit(keep_unanswered))
    ).select(
        "conv_id",
        F.col("n_turns").cast("long"),
        F.left("whole", F.col("end").cast("int")).alias("text"),
        (loss_end - F.coalesce("trained", F.lit(0))).alias("loss_start"),
        loss_end.alias("loss_end"),
        is_whole.alias("is_whole"),
        "share",
        "shares",
    )


def _salt_long_conversations(turns: DataFrame) -> DataFrame:
    """Replicate a long conversation's turns per salt bucket (``share``), since its output grows quadratically."""
    estimated_tasks = (
        F.sum(F.octet_length("text") + len(TURN_START + TURN_END))
        / _BYTES_PER_TASK
        * F.count("*")
        / 2
    )
    n_buckets = F.least(
        F.ceil(estimated_tasks), F.lit(get_shuffle_partitions(turns.sparkSession))
    ).alias("shares")
    long_conversations = materialize(
        turns.groupBy("conv_id").agg(n_buckets).where("shares > 1")
    )
    with_bucket_counts = lookup_join(
        turns, long_conversations, "conv_id", "left", spread_by="turn"
    ).fillna({"shares": 1})
    return with_bucket_counts.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into the ``role`` and original ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        body = F.substr(turn, F.instr(turn, "\n") + 1)
        role = F.substr(F.substring_index(turn, "\n", 1), F.lit(len(TURN_START) + 1))
        return F.struct(F.url_decode(role).alias("role"), unescape(body).alias("text"))

    return F.transform(
        F.array_remove(F.split(text, re.escape(TURN_END)), ""), parse_turn
    )


def extract_trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = F.col("loss_start").cast("int")
    end = F.col("loss_end").cast("int")
    return unescape(F.substring("text", start + 1, end - start))


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute checksums of examples built with ``keep_unanswered``, for reconciliation against the source.

    Returns one row per conversation: ``n_turns``, ``turns_sha256`` (over role, newline, text, newline of each turn),
    ``loss_chars`` and ``loss_sha256`` (over all trainable text in order), ``formatted_chars`` and ``n_examples``.
    """
    by_bucket = examples.groupBy("conv_id", "share", "shares").agg(
        F.first(F.when(F.col("is_whole"), F.col("text")), ignorenulls=True).alias(
            "whole"
        ),
        F.collect_list(
            F.struct("n_turns", extract_trainable_text().alias("reply"))
        ).alias("replies"),
        F.sum(F.length("text")).alias("chars"),
        F.count("*").alias("examples"),
    )
    # Examples are already partitioned by salt bucket, so only the replies of salted conversations need a shuffle.
    is_salted = F.col("shares") > 1
    hashed = by_bucket.withColumns(
        {
            "turns": F.when(
                F.col("whole").isNotNull(),
                let(parse_turns(F.col("whole")), _hash_turns),
            ),
            "loss": F.when(~is_salted, _hash_replies(F.col("replies"))),
            "replies": F.when(is_salted, F.col("replies")),
        }
    )
    return (
        hashed.groupBy("conv_id")
        .agg(
            F.first("turns", ignorenulls=True).alias("turns"),
            F.coalesce(
                F.first("loss"), _hash_replies(F.flatten(F.collect_list("replies")))
            ).alias("loss"),
            F.sum("chars").alias("formatted_chars"),
            F.sum("examples").alias("n_examples"),
        )
        .select("conv_id", "turns.*", "loss.*", "formatted_chars", "n_examples")
    )


def _hash_turns(turns: Column) -> Column:
    lines = F.transform(
        turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    digest = F.sha2(F.array_join(lines, ""), 256)
    return F.struct(
        F.size(turns).cast("long").alias("n_turns"), digest.alias("turns_sha256")
    )


def _hash_replies(replies: Column) -> Column:
    def compute_digest(text: Column) -> Column:
        return F.struct(
            F.length(text).cast("long").alias("loss_chars"),
            F.sha2(text, 256).alias("loss_sha256"),
        )

    return let(F.array_join(F.sort_array(replies)["reply"], ""), compute_digest)
