"""Tests for preference formatting against a pure-Python reference. All chat turns are synthetic."""

from __future__ import annotations

import os
import random
from itertools import groupby

import pytest

from biblake.llm.preferences import ChatTemplate, format_preferences
from tests.llm import corpora

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("turns_per_part", [1000, 3])
def test_pairs_match_reference_formatting(spark, turns_per_part):
    rng = random.Random(8)

    def generate_turns(min_turns):
        roles = rng.choices(["user", "assistant"], k=rng.randint(min_turns, 5))
        return [(role, rng.choice(["yes", "nö 😀", ""])) for role in roles]

    def make_turns_df(side):
        rows = [
            (conv_id, i * (side + 1), *turn)
            for conv_id, pair in enumerate(pairs)
            for i, turn in enumerate(pair[side])
        ]
        return spark.createDataFrame(rng.sample(rows, len(rows)), TURNS_SCHEMA)

    pairs = [
        (prefix + generate_turns(1), prefix + generate_turns(0))
        for prefix in map(generate_turns, [0] * 80)
    ]
    formatted_df = format_preferences(
        make_turns_df(0), make_turns_df(1), turns_per_part=turns_per_part
    )
    rows_by_pair = groupby(
        formatted_df.sort("conv_id", "part").collect(), lambda row: row.conv_id
    )
    for pair, parts in zip(
        pairs, [list(rows) for _, rows in rows_by_pair], strict=True
    ):
        common_prefix = os.path.commonprefix(pair)
        assert "".join(part.prompt for part in parts) == render_chatml(common_prefix)
        assert sum(part.prompt_turns for part in parts) == len(common_prefix)
        replies = []
        for side, turns in zip(("chosen", "rejected"), pair):
            completion = turns[len(common_prefix) :]
            replies.append(
                [
                    f"{text}<|im_end|>"
                    for role, text in completion
                    if role == "assistant"
                ]
            )
            assert "".join(part[side] for part in parts) == render_chatml(completion)
            masked = [
                part[side][start:end]
                for part in parts
                for start, end in part[f"{side}_mask"]
            ]
            assert masked == replies[-1]
        assert {part.usable for part in parts} == {all(replies)}


def test_edge_cases(spark):
    long_text = "long " * 400_000
    chosen = [
        (None, None, None, None),
        (None, 1, "b", "[x"),
        (None, 1, "a", "y"),
        (1, 0, "a", long_text),
    ]
    rejected = [(None, 5, None, ""), (None, 6, "a", "z"), (2, 0, "b", "alone")]
    input_dfs = [
        corpora.with_clashing_columns(
            spark.createDataFrame(rows * 2, TURNS_SCHEMA), "side", "position"
        )
        for rows in (chosen, rejected)
    ]
    template = ChatTemplate("[", ":", "]", "", "a")
    results = format_preferences(*input_dfs, template).sort("conv_id").collect()
    assert results == [
        (
            None,
            0,
            "[unknown:]",
            "[a:y][b:[x]",
            "[a:z]",
            [(3, 5)],
            [(3, 5)],
            1,
            True,
            True,
        ),
        (
            1,
            0,
            "",
            f"[a:{long_text}]",
            "",
            [(3, len(long_text) + 4)],
            [],
            0,
            False,
            False,
        ),
        (2, 0, "", "", "[b:alone]", [], [], 0, False, False),
    ]
    assert format_preferences(*(df.limit(0) for df in input_dfs)).collect() == []
