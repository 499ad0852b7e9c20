"""Hand-computed and round-trip tests for preference formatting. All chat turns are synthetic."""

import random
import re

from sparkdocs.llm.preferences import format_preferences
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_same_rows, get_query_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_shared_prefix_is_rendered_once_as_prompt(spark):
    question = (1, 0, "user", "Hi 😀")
    thanks = (1, 2, "user", "Thanks")
    null_turn = (2, None, None, None)
    chosen = [question, question, (1, 1, "assistant", "Yes"), thanks, null_turn]
    chosen += [(3, 0, "user", "<|end|>"), (None, 0, "user", "x")]
    rejected = [question, (1, 1, "assistant", "No"), thanks, null_turn]
    examples = format_preferences(
        *(
            with_clashing_columns(spark.createDataFrame(t, TURNS_SCHEMA))
            for t in (chosen, rejected)
        )
    )
    chosen_text, rejected_text = (
        f"<|assistant|>\n{reply}<|end|>\n<|user|>\nThanks<|end|>\n"
        for reply in ("Yes", "No")
    )
    assert_same_rows(
        examples,
        [
            (
                1,
                0,
                1,
                "<|user|>\nHi 😀<|end|>\n",
                chosen_text,
                [{"start": 35, "end": 46}],
                rejected_text,
                [{"start": 35, "end": 45}],
            ),
            (2, 0, 1, "<|unknown|>\n<|end|>\n", "", [], "", []),
            (3, 0, 0, "", "<|user|>\n< |end|><|end|>\n", [], "", []),
        ],
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(examples))


def test_long_conversations_are_split_losslessly(spark, tiny_pieces):
    rng = random.Random(8)
    turns_by_side = {"chosen": [], "rejected": []}
    prompt_lengths = {}
    for conv_id, n_turns in enumerate([400, *rng.choices(range(1, 9), k=30)]):
        prompt_lengths[conv_id] = rng.randrange(n_turns)
        for turn in range(n_turns):
            role, text = ("user", "assistant")[turn % 2], "word " * rng.choice(
                [0, 3, 20, 900]
            )
            turns_by_side["chosen"].append((conv_id, turn, role, text))
            if turn < prompt_lengths[conv_id] + 3:
                turns_by_side["rejected"].append(
                    (
                        conv_id,
                        turn,
                        role,
                        text + "!" * (turn == prompt_lengths[conv_id]),
                    )
                )
    dfs = (
        spark.createDataFrame(rng.sample(turns, len(turns)), TURNS_SCHEMA)
        for turns in turns_by_side.values()
    )
    rows = sorted(format_preferences(*dfs, part_chars=20_000).collect())
    assert max(len(row.prompt + row.chosen + row.rejected) for row in rows) < 25_000
    for conv_id, prompt_length in prompt_lengths.items():
        parts = [row for row in rows if row.conv_id == conv_id]
        assert sum(part.n_prompt_turns for part in parts) == prompt_length
        for side, turns in turns_by_side.items():
            conv_turns = [
                (role, text)
                for turn_conv_id, _, role, text in turns
                if turn_conv_id == conv_id
            ]
            full_text = "".join(
                part[column] for column in ("prompt", side) for part in parts
            )
            assert full_text == "".join(
                f"<|{role}|>\n{text}<|end|>\n" for role, text in conv_turns
            )
            loss_spans = [
                full_text[start:end]
                for part in parts
                for start, end in part[f"{side}_mask"]
            ]
            assert loss_spans == [
                f"{text}<|end|>\n"
                for role, text in conv_turns[prompt_length:]
                if role == "assistant"
            ]


def test_empty_tables(spark):
    empty_df = spark.createDataFrame([], TURNS_SCHEMA)
    assert format_preferences(empty_df, empty_df).collect() == []
