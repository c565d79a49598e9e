"""Format chat logs as training text, dropping conversations that are prefixes of longer ones.

A service that logs every request stores a growing snapshot of the conversation on each exchange.
A rolling hash identifies every prefix of every conversation. If a conversation's final hash matches
a proper prefix of another, it is a partial snapshot and an anti-join removes it before rendering.

Each turn is a row of `conv_id`, `turn` (an integer), `role` and `text`. Turns are partitioned into
parts of consecutive turn numbers, so no task or row has to hold an arbitrarily long conversation.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    floor,
    isnotnull,
    length,
    lit,
    max_by,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from reachpoint.arguments import require_integer
from reachpoint.scale.lineage import materialize

_PART_KEYS = ["conv_id", "part"]
_TURN_ORDER = ["turn", "digest"]
# Two 64-bit hashes make accidental collisions negligible, even with 10^12 prefixes.
_HASH_COLUMNS = ["hash_a", "hash_b"]


@dataclass(frozen=True)
class ChatTemplate:
    """Each turn is rendered as `opening`, role, `after_role`, text, `closing` and `separator`."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"


CHATML = ChatTemplate()


def format_chats(
    turns: DataFrame, template: ChatTemplate = CHATML, turns_per_part: int = 1024
) -> DataFrame:
    """Render the maximal conversations with a chat template.

    Returns `conv_id`, `part`, `n_turns`, `n_copies`, `text` and `loss_spans`. Part p starts at turn
    number p * `turns_per_part`, so a typical conversation fits in one row; for a longer one,
    concatenate its parts in order. `loss_spans` are the code point ranges (end exclusive) of the
    trained role's messages, including their closing markers. Text is copied verbatim. See
    `maximal_conversations` for how nulls, ties and duplicate rows are handled.
    """
    prefixes_df = _prefix_hashes(turns, turns_per_part)
    maximal_df = (
        prefixes_df.select(*_PART_KEYS)
        .distinct()
        .join(_drop_prefix_conversations(prefixes_df), "conv_id")
    )
    sorted_turns = sort_array(collect_set(struct(*_TURN_ORDER, "role", "text")))
    parts_df = (
        _normalize_turns(turns, turns_per_part)
        .join(maximal_df.hint("merge"), _PART_KEYS)
        .groupBy(*_PART_KEYS, "n_copies")
        .agg(sorted_turns.alias("turns"))
    )
    rendered = transform("turns", lambda turn: _render_turn(turn, template))
    return parts_df.select(
        *_PART_KEYS,
        size("turns").cast("bigint").alias("n_turns"),
        "n_copies",
        array_join(rendered, "").alias("text"),
        _loss_spans(col("turns"), template).alias("loss_spans"),
    )


def maximal_conversations(turns: DataFrame, turns_per_part: int = 1024) -> DataFrame:
    """Return `conv_id` and `n_copies` for conversations that are not a proper prefix of another.

    Conversations are compared by their sequence of roles and texts, regardless of turn numbering.
    Identical conversations are deduplicated, keeping the smallest id. Null texts become empty, null
    roles become "unknown", null turn numbers sort just before turn 0, and rows with a null
    `conv_id` are dropped. Duplicate rows count once; distinct turns with the same number are
    ordered by content hash. Other columns are ignored.
    """
    return _drop_prefix_conversations(_prefix_hashes(turns, turns_per_part))


def _normalize_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    require_integer(1, turns_per_part=turns_per_part)
    role = coalesce("role", lit("unknown"))
    text = coalesce("text", lit(""))
    turn_number = coalesce(col("turn").cast("bigint"), lit(0))
    return turns.where(isnotnull("conv_id")).select(
        "conv_id",
        floor(turn_number / turns_per_part).alias("part"),
        struct(turn_number, isnotnull("turn")).alias("turn"),
        unhex(sha2(concat_ws(":", length(role), role, text), 256)).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )


def _prefix_hashes(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Compute each turn's `position` and the hash of the conversation prefix ending at that turn.

    The rolling hash XORs the hashes of (position, turn) pairs, so parts can combine in any order.
    """
    digests_df = (
        _normalize_turns(turns, turns_per_part)
        .select(*_PART_KEYS, *_TURN_ORDER)
        .distinct()
    )
    partitioned_df = digests_df.repartition(*_PART_KEYS).withColumn("position", lit(1))
    numbered_df = _with_running_totals(
        partitioned_df, ["position"], F.sum, lambda a, b: a + b
    )
    turn_hashes = {
        name: xxhash64(lit(name), "position", "digest") for name in _HASH_COLUMNS
    }
    hashed_df = _with_running_totals(
        numbered_df.withColumns(turn_hashes), _HASH_COLUMNS, bit_xor, Column.bitwiseXOR
    )
    return materialize(
        hashed_df.select(
            *_PART_KEYS, "position", struct(*_HASH_COLUMNS).alias("prefix")
        )
    )


def _with_running_totals(
    turns: DataFrame, columns: list[str], agg_fn: Callable, combine_fn: Callable
) -> DataFrame:
    """Replace `columns` with their running totals per conversation, computed part by part."""
    preceding_parts_window = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        turns.groupBy(*_PART_KEYS)
        .agg(*(agg_fn(name).alias(name) for name in columns))
        .select(
            *_PART_KEYS,
            *(
                agg_fn(name).over(preceding_parts_window).alias(f"{name}_in")
                for name in columns
            ),
        )
        .fillna({f"{name}_in": 0 for name in columns})
    )
    part_window = Window.partitionBy(*_PART_KEYS).orderBy(*_TURN_ORDER)
    return turns.join(offsets_df, _PART_KEYS).withColumns(
        {
            name: combine_fn(col(f"{name}_in"), agg_fn(name).over(part_window))
            for name in columns
        }
    )


def _drop_prefix_conversations(prefixes_df: DataFrame) -> DataFrame:
    """Deduplicate conversations, then drop those that are a proper prefix of another.

    A hash marks a proper prefix if more conversations contain it than end with it.
    """
    deduplicated_df = (
        prefixes_df.groupBy("conv_id")
        .agg(max_by("prefix", "position").alias("prefix"))
        .groupBy("prefix")
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
    )
    counts_df = (
        prefixes_df.groupBy(col("prefix").alias("passed")).count().where("count > 1")
    )
    is_prefix = (col("prefix") == col("passed")) & (col("count") > col("n_copies"))
    return deduplicated_df.join(counts_df, is_prefix, "left_anti").select(
        "conv_id", "n_copies"
    )


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.opening), turn["role"], lit(template.after_role))


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    suffix = lit(template.closing + template.separator)
    return concat(_render_header(turn, template), turn["text"], suffix)


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def add_turn(state: Column, turn: Column) -> Column:
        start = state["length"] + length(_render_header(turn, template))
        end = start + length(turn["text"]) + len(template.closing)
        appended = array_append(
            state["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, appended).otherwise(
            state["spans"]
        )
        return struct(
            (end + len(template.separator)).alias("length"), spans.alias("spans")
        )

    initial_state = struct(lit(0), array()).cast(
        "struct<length: bigint, spans: array<struct<start: bigint, end: bigint>>>"
    )
    return aggregate(turns, initial_state, add_turn)["spans"]
