"""Formatting and parsing for the chat template and its loss mask.

A turn is ``<|turn|>role<|text|>text<|end|>``. Roles and texts are escaped by doubling backslashes and
inserting one after the first character of every control string, as in ``<\\/s>``. This prevents text
from injecting a turn or a special token, and unescaping restores the original exactly.

Each conversation must fit in a single row. Null roles and texts become empty strings; texts are never truncated.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.llm.corpus import let, text_or_empty

TURN = "<|turn|>"
TEXT = "<|text|>"
END = "<|end|>"

# This template's marker prefix, plus the control strings of other common chat templates.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_ESCAPE_PATTERN = "|".join(
    [r"\\", *(f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in CONTROL_STRINGS)]
)


def escape(text: Column) -> Column:
    """Escape backslashes and control strings."""
    return F.regexp_replace(text, _ESCAPE_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_paths(
    paths: DataFrame, target_role: str = "assistant", learn_end_marker: bool = False
) -> DataFrame:
    """Format each path's texts as one row: ``tree_id``, ``leaf_id``, ``branch_score``, ``text`` and ``loss_mask``.

    The mask has one span for the text of each ``target_role`` turn, in order: ``start`` and ``length`` in code
    points, and ``byte_start`` and ``byte_length`` in UTF-8 bytes. ``learn_end_marker`` includes the end marker.
    """
    branch_cols = ["tree_id", "leaf_id", "branch_score"]
    header = F.concat(F.lit(TURN), escape(text_or_empty("role")), F.lit(TEXT))
    turns = paths.select(
        *branch_cols,
        "position",
        "role",
        header.alias("head"),
        escape(text_or_empty()).alias("body"),
    )

    preceding_window = (
        Window.partitionBy(*branch_cols[:2])
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span_fields = []
    for prefix, length_fn in (("", F.length), ("byte_", F.octet_length)):
        offset = F.coalesce(
            F.sum(length_fn("head") + length_fn("body") + len(END)).over(
                preceding_window
            ),
            F.lit(0),
        )
        span_fields.append(
            (offset + length_fn("head")).cast("int").alias(f"{prefix}start")
        )
        span_fields.append(
            (length_fn("body") + learn_end_marker * len(END)).alias(f"{prefix}length")
        )
    loss_span = F.when(F.col("role") == target_role, F.struct(*span_fields)).alias(
        "span"
    )
    turns = turns.select(
        *branch_cols,
        "position",
        F.concat("head", "body", F.lit(END)).alias("turn"),
        loss_span,
    )

    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "turn")))
    return turns.groupBy(*branch_cols).agg(
        F.array_join(sorted_turns["turn"], "").alias("text"),
        F.sort_array(F.collect_list("span")).alias("loss_mask"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into one unescaped ``(role, text)`` struct per turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(F.substring_index(turn, TEXT, 1), TURN, -1)
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring_index(turn, TEXT, -1)).alias("text"),
        )

    return F.transform(
        F.filter(F.split(text, re.escape(END)), lambda turn: turn != ""), parse_turn
    )


def extract_loss_text(text: Column, loss_mask: Column) -> Column:
    """Extract, unescape and concatenate the spans of a conversation selected by the loss mask."""

    def extract_spans(data: Column) -> Column:
        encoded = F.transform(
            loss_mask,
            lambda span: data.substr(span["byte_start"] + 1, span["byte_length"]),
        )
        return F.transform(
            encoded, lambda span_bytes: unescape(span_bytes.cast("string"))
        )

    return F.array_join(let(text.cast("binary"), extract_spans), "")
