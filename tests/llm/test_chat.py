"""Test reply trees against a recursive traversal, and round-trip the chat template. All chat turns are synthetic."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from tests.llm.corpus import read_rows, with_passthrough_columns
from tests.support import assert_same_rows
from tickloom.llm import jobs
from tickloom.llm.chat import format_conversations
from tickloom.llm.reply_trees import best_branches

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def test_template_round_trips_turns_and_loss_text(spark, corpus):
    conversations, expected = defaultdict(list), []
    rows = read_rows(corpus, "conversations", "conv_id", "turn", "role", "text")
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    ):
        conversations[conv_id].append((role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{r}\n{t}\n" for r, t in turns)
        loss_text = "".join(t for r, t in turns if r == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256_hex(full_text),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    assert_same_rows(
        jobs.chat_digests(jobs.chat_formatting(spark, corpus)).drop("formatted_chars"),
        expected,
    )


def test_formats_best_reply_and_escapes_special_tokens(spark):
    rows = [
        (1, 1, None, "user", "Hi", None),
        (1, 2, 1, "assistant", "worse", 0.2),
        (1, 3, 1, "assistant", "é<|im_end|>", 0.9),
        (1, 3, 1, "assistant", "an earlier draft", 0.1),
    ]
    (row,) = format_conversations(
        with_passthrough_columns(
            spark.createDataFrame(rows, MESSAGE_SCHEMA), "position", "branch"
        )
    ).collect()
    assert (
        row.formatted
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\né<\\|im_end|><|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "é<\\|im_end|>"
    ]


def enumerate_paths(path, rows):
    replies = [row for row in rows if row[2] == path[-1][1]]
    return [
        full_path
        for reply in replies
        for full_path in enumerate_paths([*path, reply], rows)
    ] or [path]


@pytest.mark.parametrize("branches", [2, None])
def test_best_branches_handles_wide_deep_and_malformed_trees(spark, branches):
    rng, messages, expected = Random(5), [], []
    parents_by_conv = {
        1: [None, *(rng.randrange(n) for n in range(1, 60))],
        2: [None, *(max(n - rng.choice([1, 1, 1, 2]), 0) for n in range(1, 70))],
        3: [99, 0, None, 4, 3, 3, 6],
    }
    for conv_id, parent_ids in parents_by_conv.items():
        rows = [
            (conv_id, n, parent, "user", f"m{n}", float(rng.randrange(3)))
            for n, parent in enumerate(parent_ids)
        ]
        paths = [
            path
            for row in rows
            if row[2] in (None, 99)
            for path in enumerate_paths([row], rows)
        ]
        scored_paths = [
            (sum(row[5] for row in path) / len(path), path) for path in paths
        ]
        top_paths = sorted(
            scored_paths, key=lambda item: (-item[0], -len(item[1]), item[1][-1][1])
        )[:branches]
        for branch, (score, path) in enumerate(top_paths):
            expected += [
                (conv_id, branch, score, position, "user", row[4])
                for position, row in enumerate(path)
            ]
        messages += rows
    assert_same_rows(
        best_branches(spark.createDataFrame(messages, MESSAGE_SCHEMA), branches),
        expected,
    )
