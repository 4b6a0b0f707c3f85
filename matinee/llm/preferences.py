"""Format chosen and rejected conversations as a shared prompt and two completions with loss masks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    floor,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    zip_with,
)

from matinee.llm.arrays import prefix_scan
from matinee.llm.bpe import BytePairVocabulary, encode_text_array
from matinee.llm.tables import unique_column_name
from matinee.operators.joins import lookup_join

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `start`, role, newline, text, `end` and newline. Uses ChatML markers by default.

    The loss covers the text and `end` marker of `trained_role` turns. Everything else is masked.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return array_join(transform(turns, self._render_turn), "")

    def loss_spans(self, turns: Column) -> Column:
        """Return the `start` and exclusive `end` of each loss span, as code point offsets into the rendered turns."""

        def build_span(turn: Column, end: Column) -> Column:
            start = end - 1 - len(self.end) - length(turn["text"])
            return when(
                turn["role"] == self.trained_role,
                struct(start.alias("start"), (end - 1).alias("end")),
            )

        end_offsets = prefix_scan(
            transform(turns, lambda turn: length(self._render_turn(turn)))
        )
        return array_compact(zip_with(turns, end_offsets, build_span))

    def _render_turn(self, turn: Column) -> Column:
        return concat(
            lit(self.start), turn["role"], lit("\n"), turn["text"], lit(f"{self.end}\n")
        )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Pair two tables of turns (`conv_id`, `turn`, `role`, `text`) and split each pair where its sides diverge.

    The longest common prefix of turns is rendered once as `prompt`. The completions are `chosen` and `rejected`,
    with their loss spans in `chosen_spans` and `rejected_spans`. The unrendered turns are in `prompt_turns`,
    `chosen_turns` and `rejected_turns`. `status` is `paired`, `identical` (prompt only) or `one_sided` (no prompt).

    Each row covers `turns_per_row` turn numbers, starting at 0. Longer conversations continue in rows with a higher
    `part`, so no task has to collect one in full; concatenate the parts in order to restore it. Text is shuffled once.

    Turns match on number, role and text. Null text becomes empty, a null role becomes `unknown`, and a null turn
    number sorts first. Rows are deduplicated, and distinct turns with the same number are ordered by role and text.
    Rows with a null `conv_id` are dropped, other columns are ignored, and empty inputs give an empty result.
    """
    turns = _turns(chosen, "chosen", turns_per_row).union(
        _turns(rejected, "rejected", turns_per_row)
    )
    side_aggs = (
        sort_array(collect_set(when(_is_on(side), col("message")))).alias(side)
        for side in SIDES
    )
    parts = (
        turns.groupBy("conv_id", "part")
        .agg(*side_aggs)
        .join(_summarise_parts(turns), ["conv_id", "part"])
    )

    matches = array_append(
        zip_with(*SIDES, lambda left, right: left.eqNullSafe(right)), False
    )
    n_shared = (
        when(col("after_fork"), 0)
        .otherwise(array_position(matches, False) - 1)
        .cast("int")
    )
    split_df = parts.withColumn("n_shared", n_shared).select(
        "conv_id",
        "part",
        "status",
        F.slice("chosen", 1, col("n_shared")).alias("prompt_turns"),
        *(
            F.slice(side, col("n_shared") + 1, size(side)).alias(f"{side}_turns")
            for side in SIDES
        ),
    )
    texts = {
        section: template.render(col(f"{section}_turns"))
        for section in ("prompt", *SIDES)
    }
    return split_df.withColumns(
        texts
        | {f"{side}_spans": template.loss_spans(col(f"{side}_turns")) for side in SIDES}
    )


def tokenize_preferences(
    pairs: DataFrame,
    vocabulary: BytePairVocabulary,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Add `prompt_ids`, plus each side's `_ids` and a `_mask` that is true for tokens included in the loss.

    The template's `start` and `end` are special tokens with the two ids after the vocabulary. Markers inside a message
    are encoded as ordinary text, so a message cannot inject a turn. Existing columns with the output names are replaced.
    """
    start, end = (array(lit(len(vocabulary.tokens) + offset)) for offset in (0, 1))
    newline = array(lit(vocabulary.tokens.index(b"\n")))
    encoded_col = unique_column_name(pairs, "encoded")
    all_turns = concat("prompt_turns", "chosen_turns", "rejected_turns")
    roles_and_texts = flatten(
        transform(all_turns, lambda turn: array(turn["role"], turn["text"]))
    )

    def tokenize(section: str, turn_offset: Column) -> dict[str, Column]:
        def header_ids(i: Column) -> Column:
            return concat(start, col(encoded_col)[2 * (turn_offset + i)], newline)

        def body_ids(i: Column) -> Column:
            return concat(col(encoded_col)[2 * (turn_offset + i) + 1], end)

        def loss_mask(turn: Column, i: Column) -> Column:
            body_mask = array_repeat(
                turn["role"] == template.trained_role, size(body_ids(i))
            )
            return concat(
                array_repeat(lit(False), size(header_ids(i))),
                body_mask,
                array(lit(False)),
            )

        ids = transform(
            f"{section}_turns",
            lambda turn, i: concat(header_ids(i), body_ids(i), newline),
        )
        masks = (
            {}
            if section == "prompt"
            else {f"{section}_mask": flatten(transform(f"{section}_turns", loss_mask))}
        )
        return {f"{section}_ids": flatten(ids)} | masks

    n_prompt = size("prompt_turns")
    n_chosen = size("chosen_turns")
    columns = (
        tokenize("prompt", lit(0))
        | tokenize("chosen", n_prompt)
        | tokenize("rejected", n_prompt + n_chosen)
    )
    encoded = pairs.withColumn(
        encoded_col, encode_text_array(pairs.sparkSession, vocabulary, roles_and_texts)
    )
    return encoded.withColumns(columns).drop(encoded_col)


def _is_on(side: str) -> Column:
    return col("side") == side


def _turns(df: DataFrame, side: str, turns_per_row: int) -> DataFrame:
    turn_number = col("turn").cast("bigint")
    message = struct(
        turn_number.alias("turn"),
        coalesce(col("role").cast("string"), lit("unknown")).alias("role"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    part = floor(greatest(turn_number, lit(0)) / turns_per_row).alias("part")
    valid_df = df.filter(isnotnull("conv_id"))
    return valid_df.select(
        "conv_id", part, lit(side).alias("side"), message.alias("message")
    )


def _summarise_parts(turns: DataFrame) -> DataFrame:
    """Return each part's conversation `status` and whether the sides diverged in an earlier part.

    Shuffles message digests rather than the message text.
    """
    digest = unhex(md5(to_json("message"))).alias("digest")
    messages = turns.groupBy("conv_id", "part", digest).agg(
        *(bool_or(_is_on(side)).alias(side) for side in SIDES)
    )
    side_flags = [bool_or(side).alias(side) for side in SIDES]
    first_divergent_part = F.min(
        when(col("chosen") != col("rejected"), col("part"))
    ).alias("fork")
    conversations = messages.groupBy("conv_id").agg(*side_flags, first_divergent_part)
    has_both_sides = col("chosen") & col("rejected")
    return lookup_join(
        turns.select("conv_id", "part").distinct(), conversations, "conv_id"
    ).select(
        "conv_id",
        "part",
        when(~has_both_sides, "one_sided")
        .when(isnull("fork"), "identical")
        .otherwise("paired")
        .alias("status"),
        coalesce(col("fork") < col("part"), lit(False)).alias("after_fork"),
    )
