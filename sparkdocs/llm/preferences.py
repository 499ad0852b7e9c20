"""Format chosen/rejected conversation pairs as training examples, using only built-in Spark functions."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdocs.llm.corpus import store
from sparkdocs.plans.ordered import with_preceding_aggregates

_SIDES = ("chosen", "rejected")


class ChatTemplate(NamedTuple):
    """A template that renders each turn as ``before_role + role + after_role + text + after_text``.

    Any ``marker`` in a role or text is escaped as ``defused``, so that content cannot inject a fake
    turn. The loss mask covers the text and terminator of each ``trained_role`` turn.
    """

    before_role: str = "<|"
    after_role: str = "|>\n"
    after_text: str = "<|end|>\n"
    marker: str = "<|"
    defused: str = "< |"
    trained_role: str = "assistant"


def format_preferences(
    chosen_df: DataFrame,
    rejected_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = 2**24,
) -> DataFrame:
    """Render each pair's longest common prefix as ``prompt``, and each side's remaining turns as its completion.

    Both inputs have ``(conv_id, turn, role, text)`` and use the same turn numbering. The result has
    ``conv_id``, ``part``, ``n_prompt_turns``, ``prompt``, ``chosen``, ``chosen_mask``, ``rejected``
    and ``rejected_mask``. Each loss mask lists the ``(start, end)`` code point offsets in
    ``prompt + completion`` to train on. All spans fall within the completion.

    A pair normally produces one row, with ``part`` 0. If its sides together exceed ``part_chars``, it is
    split into rows at turn boundaries: concatenate each column in ``part`` order to reconstruct it.

    Turns with a null ``conv_id`` belong to no pair and are dropped. Rows are deduplicated. Null turn
    numbers sort last, and ties are broken by role and text. A null role becomes ``unknown`` and a
    null text an empty string. Identical conversations are all prompt, and a conversation found in only
    one input is all completion. Extra columns are ignored, and empty inputs return no rows.
    """
    header = F.concat(F.lit(template.before_role), "role", F.lit(template.after_role))
    rendered_turn = F.concat(header, "text", F.lit(template.after_text))
    order_cols = ["unnumbered", "turn", "role", "text"]
    is_shared = F.col("in_chosen") & F.col("in_rejected")
    length_aggs = {
        side: (F.sum, F.when(F.col(f"in_{side}"), F.length(rendered_turn).cast("long")))
        for side in _SIDES
    }
    turns_df = _merge_sides(chosen_df, rejected_df, template)
    offsets_df = with_preceding_aggregates(
        turns_df, ["conv_id"], order_cols, diverged=(F.max, ~is_shared), **length_aggs
    )
    offsets_df = offsets_df.fillna({"diverged": False} | dict.fromkeys(_SIDES, 0))

    turn_struct = F.struct(
        *order_cols,
        *_SIDES,
        *(f"in_{side}" for side in _SIDES),
        (is_shared & ~F.col("diverged")).alias("in_prompt"),
        header.alias("head"),
        F.length(rendered_turn).alias("length"),
    )
    grouped_turns = offsets_df.groupBy(
        "conv_id", F.expr(f"(chosen + rejected) div {part_chars}").alias("part")
    )
    prompt_turns = F.filter("turns", lambda turn: turn.in_prompt)
    return grouped_turns.agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns")
    ).select(
        "conv_id",
        "part",
        F.size(prompt_turns).alias("n_prompt_turns"),
        _render_turns(prompt_turns, template).alias("prompt"),
        *(
            column
            for side in _SIDES
            for column in _build_completion_columns(side, template)
        ),
    )


def _merge_sides(
    chosen_df: DataFrame, rejected_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Union and deduplicate the turns of both inputs, flagging which sides contain each turn."""

    def escape_marker(col_name: str, default: str) -> Column:
        value = F.coalesce(F.col(col_name).cast("string"), F.lit(default))
        return F.replace(value, F.lit(template.marker), F.lit(template.defused)).alias(
            col_name
        )

    chosen_turns_df, rejected_turns_df = (
        df.select(
            "conv_id",
            "turn",
            escape_marker("role", "unknown"),
            escape_marker("text", ""),
            F.lit(side).alias("side"),
        )
        for side, df in zip(_SIDES, (chosen_df, rejected_df))
    )
    grouped_turns = (
        chosen_turns_df.union(rejected_turns_df)
        .where("conv_id IS NOT NULL")
        .groupBy("conv_id", "turn", "role", "text")
    )
    merged_df = grouped_turns.agg(
        *(F.bool_or(F.col("side") == side).alias(f"in_{side}") for side in _SIDES)
    )
    return store(merged_df).withColumn("unnumbered", F.isnull("turn"))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    return F.array_join(
        F.transform(
            turns,
            lambda turn: F.concat(turn["head"], turn.text, F.lit(template.after_text)),
        ),
        "",
    )


def _build_completion_columns(
    side: str, template: ChatTemplate
) -> tuple[Column, Column]:
    def build_mask_span(turn: Column) -> Column:
        return F.struct(
            (turn[side] + F.length(turn["head"])).alias("start"),
            (turn[side] + turn.length).alias("end"),
        )

    completion_turns = F.filter(
        "turns", lambda turn: turn[f"in_{side}"] & ~turn.in_prompt
    )
    loss_mask = F.transform(
        F.filter(completion_turns, lambda turn: turn.role == template.trained_role),
        build_mask_span,
    )
    return _render_turns(completion_turns, template).alias(side), loss_mask.alias(
        f"{side}_mask"
    )
