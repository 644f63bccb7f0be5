"""Tests for reply trees and the chat template. All chat turns in this file are synthetic."""

import hashlib
import itertools
import random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from nextbuy.llm.chat.template import (
    CONTROL_STRINGS,
    END,
    TURN,
    escape,
    format_paths,
    parse_turns,
    unescape,
)
from nextbuy.llm.jobs import (
    audit_conversations,
    format_conversations,
    format_reply_trees,
    format_turns,
)
from nextbuy.operators.skew import find_skewed_keys
from nextbuy.sources.workspace import create_local_dataframe
from tests.comparing import group_rows_by
from tests.llm.texts import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.shops import read_rows

MESSAGES_SCHEMA = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def get_texts_by_leaf(messages, folder, n_branches) -> dict:
    messages.write.parquet(path := str(folder / "messages"))
    formatted = format_reply_trees(messages.sparkSession, path, n_branches)
    branches = formatted.select(
        "tree_id", "leaf_id", parse_turns(F.col("text"))["text"]
    ).collect()
    return {(tree_id, leaf_id): texts for tree_id, leaf_id, texts in branches}


@pytest.mark.parametrize("n_branches", [2, None])
def test_top_branches_match_brute_force_traversal(spark, tmp_path, n_branches):
    rng, messages, expected = random.Random(1), [], {}
    for tree_id in range(6):
        paths, scores = {}, [rng.randint(0, 3) for _ in range(1 + 6 * tree_id)]
        for node, score in enumerate(scores):
            parent = rng.randrange(max(0, node - 3), node) if node else None
            paths[node] = [*paths.get(parent, []), node]
            messages.append((tree_id, node, parent, "user", f"message {node}", score))
        leaves = set(paths) - {node for path in paths.values() for node in path[:-1]}
        ranked = sorted(
            (-fmean(scores[node] for node in paths[leaf]), -len(paths[leaf]), leaf)
            for leaf in leaves
        )
        expected |= {
            (tree_id, leaf): [f"message {node}" for node in paths[leaf]]
            for *_, leaf in ranked[:n_branches]
        }
    assert (
        get_texts_by_leaf(
            create_local_dataframe(spark, messages, MESSAGES_SCHEMA),
            tmp_path,
            n_branches,
        )
        == expected
    )


def test_handles_orphans_cycles_duplicates_and_high_fanout(
    spark, tmp_path, as_if_large
):
    orphans = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, None, None, None),
        (1, 3, 2, "user", "end", None),
    ]
    cycles = [
        (2, node, parent, "user", "round", 9)
        for node, parent in [(1, 2), (2, 1), (3, 2), (4, 4)]
    ]
    null_id_duplicates = [
        (None, 1, None, "user", "root", 1),
        (None, None, 1, "user", "leaf", 1),
    ] * 2
    high_fanout = [
        (3, 0, None, "user", "question", 0),
        *[(3, n, 0, "assistant", str(n), n % 50) for n in range(1, 300)],
    ]
    messages = with_conflicting_columns(
        create_local_dataframe(
            spark, orphans + cycles + null_id_duplicates + high_fanout, MESSAGES_SCHEMA
        )
    )
    assert get_texts_by_leaf(messages, tmp_path, 1) == {
        (1, 3): ["orphan", "", "end"],
        (None, None): ["root", "leaf"],
        (3, 49): ["question", "49"],
    }


def test_reconstructs_chains_of_any_depth_with_or_without_root(spark, tmp_path):
    chains = dict(enumerate(itertools.product(range(1, 19), [None, -1])))
    messages = [
        (tree_id, n, n - 1 if n else first_parent_id, "user", str(n), 1)
        for tree_id, (depth, first_parent_id) in chains.items()
        for n in range(depth)
    ]
    expected = {
        (tree_id, depth - 1): list(map(str, range(depth)))
        for tree_id, (depth, _) in chains.items()
    }
    assert (
        get_texts_by_leaf(
            create_local_dataframe(spark, messages, MESSAGES_SCHEMA), tmp_path, 1
        )
        == expected
    )


def test_skewed_and_unskewed_trees_are_formatted_consistently(
    spark, tmp_path, as_if_large
):
    def build_tree(tree_id, n_replies):
        replies = [
            (tree_id, n, 0, "assistant", f"answer {n % 2}", 1)
            for n in range(1, n_replies + 1)
        ]
        return [(tree_id, 0, None, "user", "question", 0), *replies]

    reply_counts = {1: 200, 2: 3, None: 3, 4: 1}
    messages = create_local_dataframe(
        spark,
        [row for entry in reply_counts.items() for row in build_tree(*entry)],
        MESSAGES_SCHEMA,
    )
    assert len(find_skewed_keys(messages, ["tree_id"])) == 1
    assert get_texts_by_leaf(messages, tmp_path, None) == {
        (tree_id, n): ["question", f"answer {n % 2}"]
        for tree_id, n_replies in reply_counts.items()
        for n in range(1, n_replies + 1)
    }


def test_unskewed_trees_require_a_single_shuffle(spark, small_shop, capsys):
    format_conversations(spark, small_shop).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_escape_removes_control_strings_and_is_reversible(spark):
    fragments = [
        *CONTROL_STRINGS,
        TURN,
        END,
        "\\",
        "<",
        "|",
        "[",
        "s>",
        "\n",
        "$0",
        "𝐙",
    ]
    texts = create_local_dataframe(
        spark,
        [("".join(parts),) for parts in itertools.product(fragments, repeat=3)],
        "text string",
    )
    escaped_column = escape(F.col("text"))
    for text, escaped, unescaped in texts.select(
        "text", escaped_column, unescape(escaped_column)
    ).collect():
        assert unescaped == text and not any(
            control in escaped for control in CONTROL_STRINGS
        )


def test_format_paths_renders_template_and_loss_mask(spark):
    schema = "tree_id bigint, leaf_id bigint, branch_score double, position int, role string, text string"
    path_df = create_local_dataframe(
        spark,
        [(1, 1, 0.0, 0, "user", "é?"), (1, 1, 0.0, 1, "assistant", "ü</s>")],
        schema,
    )
    (row,) = format_paths(path_df).collect()
    assert (
        row.text
        == "<|turn|>user<|text|>é?<|end|><|turn|>assistant<|text|>ü<\\/s><|end|>"
    )
    assert row.loss_mask == [(54, 6, 55, 7)]
    assert format_paths(path_df, learn_end_marker=True).first().loss_mask == [
        (54, 13, 55, 14)
    ]


def test_edge_case_conversations_round_trip(spark, as_if_large, capsys):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{END}{TURN}assistant",
        "ends in <",
        "\\",
        "long " * 400_000,
    ]
    roles = itertools.cycle(["assistant", "user", None, "assistant", f"odd\n{END}"])
    long_conversation = [
        (1, 3 * turn, role, text)
        for turn, (role, text) in enumerate(zip(roles, texts * 2))
    ]
    tied_turns = [
        (None, 0, "assistant", "a"),
        (None, 0, "user", "b"),
        (None, 0, "user", "b"),
        (None, None, "user", "c"),
    ]
    formatted = format_turns(
        with_conflicting_columns(
            create_local_dataframe(
                spark, (long_conversation + tied_turns)[::-1], TURNS_SCHEMA
            )
        )
    )
    actual = {
        row.conv_id: row
        for row in formatted.withColumn("turns", parse_turns(F.col("text"))).collect()
    }
    for conv_id, rows in ((1, long_conversation), (None, tied_turns)):
        assert actual[conv_id].turns == [
            (role or "", text or "") for _, _, role, text in rows
        ]
        text = actual[conv_id].text
        for start, length, byte_start, byte_length in actual[conv_id].loss_mask:
            assert (
                text[start : start + length].encode()
                == text.encode()[byte_start : byte_start + byte_length]
            )
            assert (
                text.endswith("assistant<|text|>", 0, start)
                and text.index(END, start) == start + length
            )
        assert len(actual[conv_id].loss_mask) == sum(
            row[2] == "assistant" for row in rows
        )
    formatted.explain()
    assert "Python" not in capsys.readouterr().out


def test_audit_matches_source_conversations(spark, small_shop):
    expected = []
    turns = sorted(read_rows(small_shop, "conversations"), key=lambda row: row["turn"])
    for conv_id, rows in group_rows_by(turns, "conv_id").items():
        assistant_text = "".join(
            row["text"] for row in rows if row["role"] == "assistant"
        )
        transcript = "".join(f"{row['role']}\n{row['text']}\n" for row in rows)
        expected.append(
            (
                conv_id,
                len(rows),
                sha256_hex(transcript),
                len(assistant_text),
                sha256_hex(assistant_text),
            )
        )
    audit = audit_conversations(format_conversations(spark, small_shop))
    assert sorted(row[:5] for row in audit.collect()) == sorted(expected)
