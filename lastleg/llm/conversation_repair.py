"""Repair conversations with blank, duplicate, truncated or out-of-order turns at minimum edit cost.

Faults are detected with Spark functions, so ``repair_search`` only receives one or two characters per row. Rows are
numbered by a distributed sort and searched in blocks, which spreads a very large conversation across many tasks. Each
block yields its cheapest edits for every pair of states, and the same search then chooses among them. Per-conversation
aggregates, including the audit string, take a few bytes per row; a conversation's text is never aggregated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lastleg.llm import repair_search as search
from lastleg.llm.corpus import Stage, staging
from lastleg.llm.repair_search import EditCosts, Move
from lastleg.operators.joins import lookup_join
from lastleg.sources.scratch import materialize

FAULTS = ("blank", "duplicate", "truncated")
_MOVE_TYPE = pa.struct(
    {"edits": pa.string(), "cost": pa.int64(), "before": pa.int8(), "after": pa.int8()}
)
_PART_TYPE = pa.struct({"edits": pa.string(), "turns_before": pa.int64()})
_REPAIR_TYPE = pa.struct({"cost": pa.int64(), "parts": pa.list_(_PART_TYPE)})
_BLOCK_CACHE_SIZE = _DIGESTS_PER_BATCH = 10_000


class RepairResult(NamedTuple):
    """The repaired ``turns`` and a ``report`` with one row per input conversation."""

    turns: DataFrame
    report: DataFrame


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts()
) -> RepairResult:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Rows are ordered by ``turn`` (nulls first), then by role and text. Roles are identified by their first letter. Each
    row is assigned the first fault that applies: ``blank`` if it contains only ASCII whitespace, ``duplicate`` if the
    same role and text appeared earlier, or ``truncated`` if it does not end in ``.``, ``!`` or ``?``. Blank and
    duplicate rows are deleted. A null role or text is treated as empty, rows with a null ``conv_id`` are dropped, and
    empty input produces empty output. There is no limit on text or conversation length.

    The returned ``turns`` has ``conv_id``, a renumbered 0-based ``turn``, ``role``, ``text``, the ``edit`` that
    produced the row and its ``source_turn``; inserted rows have empty text. ``report`` has ``conv_id``, the number of
    missing turn numbers (``gaps``), the three fault counts, the number of ``illegal`` role transitions, and the
    repair's ``cost`` and ``audit``, a string with one letter per edit (Delete, Insert, Keep or Rerole). Ties on cost
    are broken by the lexicographically smallest audit string.
    """
    if min(costs) < 0:
        raise ValueError("no cost may be negative")
    with staging(turns.sparkSession, "repair") as stage:
        rows = stage(_numbered(turns))
        blocks = stage(_with_best_moves(stage(_build_blocks(rows, stage)), costs))
        repairs = stage(_plan_repairs(blocks))
        summary = repairs.select(
            "conv_id",
            *FAULTS,
            "illegal",
            "cost",
            F.array_join("parts.edits", "").alias("audit"),
        )
        return RepairResult(
            materialize(_apply_repairs(repairs, rows)),
            materialize(_count_turn_gaps(rows).join(summary, "conv_id")),
        )


def hash_transcripts(turns: DataFrame) -> DataFrame:
    """Compute a streaming ``sha256`` per ``conv_id`` over its ``role:text`` lines, ordered by ``turn``."""

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for conv_id, lines in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256()
            for index, (_, line) in enumerate(lines):
                digest.update(b"\n" + line if index else line)
            yield {"conv_id": conv_id, "sha256": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)

    sorted_turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    line = F.concat_ws(":", "role", "text").cast("binary").alias("line")
    return sorted_turns.select(F.col("conv_id").cast("long"), line).mapInArrow(
        hash_partition, "conv_id bigint, sha256 string"
    )


def _numbered(turns: DataFrame) -> DataFrame:
    """Deduplicate rows, adding a ``copies`` count and an increasing ``position`` that is contiguous within a block."""
    content_cols = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    )
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").cast("long"), *content_cols
    )
    distinct_rows = (
        rows.groupBy(rows.columns)
        .agg(F.count("*").alias("copies"))
        .orderBy(rows.columns)
    )
    last_char = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    return distinct_rows.withColumns(
        {
            "position": F.monotonically_increasing_id(),
            "said": F.unhex(
                F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
            ),
            "is_blank": last_char == "",
            "is_finished": last_char.isin(*".!?"),
        }
    )


def _build_blocks(rows: DataFrame, stage: Stage) -> DataFrame:
    """Group rows into blocks with a ``first`` position, fault counts, and per-row ``initials`` and ``faults`` codes."""
    dedup_keys = ["conv_id", "said"]
    occurrences = rows.groupBy(dedup_keys).agg(
        F.min("position").alias("first_said"), F.count("*").alias("times")
    )
    annotated = lookup_join(
        rows.drop("text"),
        stage(occurrences.where("times > 1")),
        dedup_keys,
        "left",
        spread_by="position",
    )

    is_blank = F.col("is_blank")
    copies = F.col("copies").cast("int")
    is_usable = ~is_blank & (F.col("position") == F.coalesce("first_said", "position"))
    fault = (
        F.when(~is_usable, search.UNUSABLE)
        .when(F.col("is_finished"), search.SOUND)
        .otherwise(search.TRUNCATED)
    )
    row_codes = F.struct(
        "position",
        F.repeat(F.rpad("role", 1, " "), copies).alias("initials"),
        F.rpad(fault, copies, search.COPY).alias("faults"),
    )
    block_id = F.col("position") - F.col("position") % search.SEARCH_STEPS
    blocks = annotated.groupBy("conv_id", block_id.alias("block")).agg(
        F.min("position").alias("first"),
        F.sum(F.when(is_blank, copies).otherwise(0)).alias("blank"),
        F.sum(F.when(is_blank, 0).otherwise(copies - is_usable.cast("int"))).alias(
            "duplicate"
        ),
        F.count_if(fault == search.TRUNCATED).alias("truncated"),
        F.sort_array(F.collect_list(row_codes)).alias("letters"),
    )
    code_strings = {
        name: F.array_join(F.col("letters")[name], "")
        for name in ("initials", "faults")
    }
    return blocks.withColumns(code_strings).drop("letters", "block")


def _with_best_moves(blocks: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each block's cheapest ``moves``. The first block has a fixed start state and the last a fixed end state."""

    @F.arrow_udf(from_arrow_type(pa.list_(_MOVE_TYPE)))
    def find_best_moves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(_BLOCK_CACHE_SIZE)
        def search_block(
            initials: str, faults: str, opens: bool, closes: bool
        ) -> list[Move]:
            steps = (
                search.build_row_steps(initials, faults, costs)
                + [search.closing_step(costs)] * closes
            )
            starts = [search.EMPTY] if opens else search.STATES
            goals = [search.ANSWERED] if closes else search.STATES
            return search.merge_steps(steps, starts, goals)

        for batch in batches:
            yield pa.array(
                [search_block(**block) for block in batch.to_pylist()],
                pa.list_(_MOVE_TYPE),
            )

    bounds = blocks.groupBy("conv_id").agg(
        F.min("first").alias("opens"), F.max("first").alias("closes")
    )
    block = F.struct(
        "initials",
        "faults",
        *((F.col("first") == F.col(name)).alias(name) for name in ("opens", "closes")),
    )
    return lookup_join(blocks, bounds, "conv_id", spread_by="first").withColumn(
        "moves", find_best_moves(block)
    )


def _plan_repairs(blocks: DataFrame) -> DataFrame:
    """Return one row per conversation with its fault counts, repair ``cost``, and per-block repair ``parts``."""

    @F.arrow_udf(from_arrow_type(_REPAIR_TYPE))
    def select_repair(conversations: pa.Array) -> pa.Array:
        return pa.array(
            map(_find_min_cost_repair, conversations.to_pylist()), _REPAIR_TYPE
        )

    sorted_blocks = F.sort_array(
        F.collect_list(F.struct("first", "initials", "faults", "moves"))
    ).alias("blocks")
    by_conversation = blocks.groupBy("conv_id").agg(
        sorted_blocks, *(F.sum(fault).alias(fault) for fault in FAULTS)
    )
    initials = F.array_join("blocks.initials", "")
    n_illegal = (
        F.length(initials) - 1 - F.regexp_count(initials, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    )
    with_repair = by_conversation.withColumns(
        {"illegal": n_illegal.cast("long"), "repair": select_repair("blocks.moves")}
    )
    parts = F.arrays_zip(
        "blocks.first",
        "blocks.faults",
        "repair.parts.edits",
        "repair.parts.turns_before",
    )
    return with_repair.select(
        "conv_id", *FAULTS, "illegal", "repair.cost", parts.alias("parts")
    )


def _find_min_cost_repair(
    blocks: list[list[dict]],
) -> tuple[int, list[tuple[str, int]]]:
    """Return the minimum cost and, for each block, its edits and the number of repaired turns before it."""
    steps = [[Move(**move) for move in moves] for moves in blocks]
    best = search.find_cheapest_repair(steps)
    parts, state, n_edits, n_turns = [], search.EMPTY, 0, 0
    for step in steps:
        # All moves in a block cover the same rows, so none is a prefix of another.
        selected = next(
            move
            for move in step
            if move.before == state and best.edits.startswith(move.edits, n_edits)
        )
        parts.append((selected.edits, n_turns))
        state, n_edits = selected.after, n_edits + len(selected.edits)
        n_turns += len(selected.edits) - selected.edits.count(search.DELETE)
    return best.cost, parts


def _apply_repairs(repairs: DataFrame, rows: DataFrame) -> DataFrame:
    @F.arrow_udf("array<bigint>")
    def find_source_offsets(edits: pa.Array, faults: pa.Array) -> pa.Array:
        return pa.array(
            map(_sources, edits.to_pylist(), faults.to_pylist()), pa.list_(pa.int64())
        )

    def exclude_deletes(edits: Column) -> Column:
        return F.regexp_extract_all(edits, F.lit(f"[^{search.DELETE}]"), 0)

    last_part = F.element_at("parts", -1)
    n_turns = (
        last_part["turns_before"] + F.size(exclude_deletes(last_part["edits"]))
    ).alias("n_turns")
    by_block = repairs.select("conv_id", n_turns, "parts").select(
        "conv_id", "n_turns", F.inline("parts")
    )
    blocks = by_block.repartition("first").withColumn(
        "source", find_source_offsets("edits", "faults")
    )
    edits_with_sources = F.arrays_zip(
        exclude_deletes(F.col("edits")).alias("edit"), "source"
    )
    turns = blocks.select(
        "*", F.posexplode(edits_with_sources).alias("number", "one")
    ).select(
        "conv_id",
        "n_turns",
        "one.edit",
        (F.col("turns_before") + F.col("number")).alias("turn"),
        (F.col("first") + F.col("one.source")).alias("position"),
    )
    source_rows = rows.select(
        "position", "role", "text", F.col("turn").alias("source_turn")
    )
    # A repaired conversation ends with an assistant turn, and roles alternate backwards from there.
    expected_role = F.when(
        (F.col("n_turns") - F.col("turn")) % 2 == 1, "assistant"
    ).otherwise("user")
    is_inserted = F.col("edit") == search.INSERT
    return source_rows.join(turns.hint("shuffle_hash"), "position").select(
        "conv_id",
        "turn",
        F.when(F.col("edit") == search.KEEP, F.col("role"))
        .otherwise(expected_role)
        .alias("role"),
        F.when(is_inserted, "").otherwise(F.col("text")).alias("text"),
        "edit",
        F.when(~is_inserted, F.col("source_turn")).alias("source_turn"),
    )


def _sources(edits: str, faults: str) -> list[int]:
    """Map each output turn of a block to the offset of its deduplicated source row, or an adjacent row for inserts."""
    fault_codes = iter(faults)
    row_offset = -1
    offsets = []
    for edit in edits:
        row_offset += edit != search.INSERT and next(fault_codes) != search.COPY
        if edit != search.DELETE:
            offsets.append(max(row_offset, 0))
    return offsets


def _count_turn_gaps(rows: DataFrame) -> DataFrame:
    n_missing = (
        F.max("turn").cast("decimal(20, 0)")
        - F.min("turn")
        + 1
        - F.count_distinct("turn")
    )
    return rows.groupBy("conv_id").agg(
        F.coalesce(n_missing, F.lit(0)).try_cast("long").alias("gaps")
    )
