"""Tests for preference pair formatting and tokenization. All chat turns are synthetic."""

from __future__ import annotations

import os.path
import random
from collections import defaultdict

import pytest

from matinee.llm.bpe import BytePairVocabulary
from matinee.llm.preferences import format_preferences, tokenize_preferences
from matinee.llm.queries import RANK_FILE
from matinee.llm.tables import get_tokenizer_path
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import bag

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def render_chatml(*turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def create_turns_df(spark, conversations):
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in enumerate(conversations)
        for turn_index, turn in enumerate(turns)
    ]
    return spark.createDataFrame(random.Random(0).sample(rows, len(rows)), TURN_SCHEMA)


@pytest.mark.parametrize("turns_per_row", [1024, 2])
def test_pairs_split_at_first_differing_turn(spark, turns_per_row):
    rng = random.Random(1)

    def generate_turns():
        texts = ["yes", "", "é😀 no\n", "<|im_end|>"]
        return [
            (rng.choice(["user", "assistant"]), rng.choice(texts))
            for _ in range(rng.randint(0, 4))
        ]

    prefixes = [[("system", "Be brief."), *generate_turns()] for _ in range(80)]
    conversations_by_side = {
        side: [[*prefix, *generate_turns(), ("user", "bye")] for prefix in prefixes]
        for side in ("chosen", "rejected")
    }
    conversations_by_side["chosen"][0].append(("assistant", generate_text(100_000, 0)))
    vocabulary = BytePairVocabulary.read(get_tokenizer_path(RANK_FILE))
    tokens = [*vocabulary.tokens, b"<|im_start|>", b"<|im_end|>"]
    pairs_df = format_preferences(
        *(
            create_turns_df(spark, conversations)
            for conversations in conversations_by_side.values()
        ),
        turns_per_row=turns_per_row,
    )
    rows_by_conv_id = defaultdict(list)
    for row in sorted(
        tokenize_preferences(
            with_conflicting_columns(pairs_df, "encoded", "chosen_ids"), vocabulary
        ).collect()
    ):
        rows_by_conv_id[row.conv_id].append(row)

    assert len(rows_by_conv_id) == len(prefixes)
    for conv_id, rows in rows_by_conv_id.items():
        prompt_turns = os.path.commonprefix(
            [conversations[conv_id] for conversations in conversations_by_side.values()]
        )
        assert "".join(row.prompt for row in rows) == render_chatml(*prompt_turns)
        assert b"".join(
            tokens[i] for row in rows for i in row.prompt_ids
        ).decode() == render_chatml(*prompt_turns)
        for side, conversations in conversations_by_side.items():
            completion_turns = conversations[conv_id][len(prompt_turns) :]
            target_texts = [
                f"{text}<|im_end|>"
                for role, text in completion_turns
                if role == "assistant"
            ]
            ids_with_mask = [
                pair
                for row in rows
                for pair in zip(row[f"{side}_ids"], row[f"{side}_mask"], strict=True)
            ]
            assert (
                "".join(row[side] for row in rows)
                == b"".join(tokens[i] for i, _ in ids_with_mask).decode()
                == render_chatml(*completion_turns)
            )
            assert [
                row[side][start:end]
                for row in rows
                for start, end in row[f"{side}_spans"]
            ] == target_texts
            assert b"".join(
                tokens[i] for i, is_target in ids_with_mask if is_target
            ).decode() == "".join(target_texts)
            assert sum(i == len(tokens) - 1 for i, _ in ids_with_mask) == len(
                completion_turns
            )


def test_handles_nulls_ties_duplicates_and_unpaired_conversations(spark):
    shared_rows = [
        (1, None, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (2, 0, "user", "same"),
        (None, 0, "", ""),
    ]
    chosen_df = spark.createDataFrame(
        [
            *shared_rows,
            *shared_rows,
            (1, 1, "assistant", "good"),
            (3, 0, "user", "alone"),
        ],
        TURN_SCHEMA,
    )
    rejected_df = with_conflicting_columns(
        spark.createDataFrame(shared_rows, TURN_SCHEMA),
        "side",
        "part",
        "message",
        "chosen",
        "prompt",
    )
    assert bag(
        format_preferences(chosen_df, rejected_df).select(
            "conv_id", "status", "prompt", "chosen", "rejected"
        )
    ) == bag(
        [
            (
                1,
                "paired",
                render_chatml(("unknown", ""), ("user", "a"), ("user", "b")),
                render_chatml(("assistant", "good")),
                "",
            ),
            (2, "identical", render_chatml(("user", "same")), "", ""),
            (3, "one_sided", "", render_chatml(("user", "alone")), ""),
        ]
    )


def test_empty_tables(spark):
    assert (
        format_preferences(
            create_turns_df(spark, []), create_turns_df(spark, [])
        ).collect()
        == []
    )
