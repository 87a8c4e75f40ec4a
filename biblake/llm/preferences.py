"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of turns is rendered once, as the prompt. The remaining turns on each side form
its completion, with a loss mask over the assistant messages. Conversations are compared by turn
digests, without collecting their texts, and very long conversations are split into parts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bool_or,
    col,
    collect_set,
    concat,
    exists,
    explode,
    expr,
    ifnull,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from biblake.llm.corpus import freeing_shuffles
from biblake.operators.joins import skew_join
from biblake.operators.windows import number_rows
from biblake.sources.scratch import materialize, materialize_step

SIDES = ("chosen", "rejected")
UNKNOWN_ROLE = "unknown"

_ORDER = ["turn", "role", "digest"]
_TURN_KEY_COLUMNS = ["pair", "side", *_ORDER]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: opening, role, separator, text, closing, gap. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    gap: str = "\n"
    trained_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1000,
) -> DataFrame:
    """Render preference pairs, returning one row per ``conv_id`` and ``part``.

    Both inputs must have the columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Concatenating ``prompt`` with ``chosen`` or ``rejected`` gives the full conversation, and
    ``prompt_turns`` counts the shared turns. ``chosen_mask`` and ``rejected_mask`` are the
    half-open character spans of a completion to train on: each assistant text with its closing
    marker. ``usable`` is true if both completions have such a span, and ``has_markers`` if any text
    in the part contains a template marker. A pair has only part 0 unless it is longer than
    ``turns_per_part``; then each column continues across parts, with spans relative to their part.

    Turns are compared by role and text; turn numbers are used only for ordering. Null turn numbers
    sort first, and ties are broken by role and digest. Duplicate rows count once, null text is
    treated as empty, a null role becomes ``unknown``, and null is a valid id. A missing side is
    treated as an empty conversation, identical sides have empty completions, and two empty inputs
    produce no rows. Long texts are never truncated, and extra columns are ignored.
    """
    turns = _prepare_turns(chosen, "chosen").unionByName(
        _prepare_turns(rejected, "rejected")
    )
    with freeing_shuffles(chosen.sparkSession):
        turn_index = materialize_step(
            chosen.sparkSession, _index_turns, turns, turns_per_part
        )
        part_summary = materialize(
            _summarize_parts(turn_index, template, turns_per_part)
        )
        overflow_turns = materialize(
            turn_index.where("part > 0").select(*_TURN_KEY_COLUMNS, "part")
        )

    # Few turns fall beyond the first part, so texts are usually shuffled only for the aggregation.
    message_struct = struct(*_ORDER, "text")
    messages_by_side = (
        sort_array(collect_set(when(col("side") == side, message_struct))).alias(side)
        for side in SIDES
    )
    parts = (
        skew_join(turns, overflow_turns, _TURN_KEY_COLUMNS, "left")
        .groupBy("pair", zeroifnull("part").alias("part"))
        .agg(struct(*messages_by_side).alias("sides"))
        .join(part_summary, ["pair", "part"])
    )

    def slice_messages(section: str) -> Column:
        if section == "prompt":
            return F.slice("sides.chosen", 1, "shared")
        return F.slice(f"sides.{section}", col("shared") + 1, turns_per_part)

    def has_marker(message: Column) -> Column:
        return message["text"].contains(template.opening) | message["text"].contains(
            template.closing
        )

    return parts.select(
        "pair.conv_id",
        "part",
        *(
            _render_messages(slice_messages(name), template).alias(name)
            for name in ("prompt", *SIDES)
        ),
        *(
            _mask(slice_messages(side), template).alias(f"{side}_mask")
            for side in SIDES
        ),
        size(slice_messages("prompt")).alias("prompt_turns"),
        "usable",
        exists(concat("sides.chosen", "sides.rejected"), has_marker).alias(
            "has_markers"
        ),
    )


def _prepare_turns(conversations: DataFrame, side: str) -> DataFrame:
    """Normalize and hash turns, wrapping ids and turn numbers in structs for null-safe joins."""
    return conversations.select(
        struct("conv_id").alias("pair"),
        lit(side).alias("side"),
        struct("turn").alias("turn"),
        ifnull("role", lit(UNKNOWN_ROLE)).alias("role"),
        ifnull("text", lit("")).alias("text"),
    ).withColumn("digest", xxhash64("text"))


def _index_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return the distinct turn keys, without text, adding a 1-based ``position`` and a ``part``."""
    numbered = number_rows(
        turns.select(*_TURN_KEY_COLUMNS).distinct(),
        ["pair", "side"],
        _ORDER,
        "position",
    )
    return numbered.withColumn("part", expr(f"(position - 1) DIV {turns_per_part}"))


def _summarize_parts(
    turn_index: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Count the ``shared`` prompt turns per pair and part, and flag ``usable`` pairs."""

    def last_reply_position(side: str) -> Column:
        is_reply = col(side) & (col("role") == template.trained_role)
        return F.max(when(is_reply, col("position")).otherwise(0))

    aligned_turns = turn_index.groupBy(
        "pair", "part", "position", "role", "digest"
    ).agg(*(bool_or(col("side") == side).alias(side) for side in SIDES))
    first_mismatch = expr(
        "coalesce(min(position) FILTER (WHERE chosen <> rejected), max(position) + 1)"
    )
    pairs = aligned_turns.groupBy("pair").agg(
        first_mismatch.alias("fork"),
        (least(*map(last_reply_position, SIDES)) >= first_mismatch).alias("usable"),
        expr("sequence(0L, max(part)) AS part"),
    )
    shared_count_sql = (
        f"int(least(greatest(fork - 1 - part * {turns_per_part}, 0), {turns_per_part}))"
    )
    return pairs.withColumn("part", explode("part")).withColumn(
        "shared", expr(shared_count_sql)
    )


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    def render(message: Column) -> Column:
        header = lit(template.opening), message["role"], lit(template.separator)
        return concat(*header, message["text"], lit(template.closing + template.gap))

    return array_join(transform(messages, render), "")


def _mask(messages: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        header_length = length(message["role"]) + len(
            template.opening + template.separator
        )
        start = acc["length"] + header_length
        end = start + length(message["text"]) + len(template.closing)
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(
            message["role"] == template.trained_role, extended_spans
        ).otherwise(acc["spans"])
        return struct((end + len(template.gap)).alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_state = struct(lit(0).alias("length"), empty_spans.alias("spans"))
    return aggregate(messages, initial_state, accumulate_spans)["spans"]
