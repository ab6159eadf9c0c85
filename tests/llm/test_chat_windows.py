"""Test chat windowing against a sequential reference implementation. All conversations here are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from leadloom.llm import chat_windows as chat
from leadloom.llm.plans import read_table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_no_python_udfs,
    generate_random_strings,
    generate_prose,
    read_sample_rows,
    table,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
INJECTION_FRAGMENTS = [
    "<",
    "\\",
    "/",
    "turn>",
    "role>",
    "</turn>\n",
    "<turn><role>",
    "</role>",
    "assistant",
    "$1",
    "🌿",
    "\n",
]


def compute_expected_digests(rows: list[tuple]) -> list[tuple]:
    normalized = sorted(
        (str(conv), n is None, n or 0, role or "", text or "", conv)
        for conv, n, role, text in rows
    )
    expected = []
    for conv_id, group in groupby(normalized, lambda row: row[-1]):
        turns = [row[3:5] for row in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        targets = "".join(text for role, text in turns if role == "assistant")
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, targets)]
        expected.append((conv_id, len(turns), hashes[0], len(targets), hashes[1]))
    return expected


def build_greedy_windows(
    turns: list[tuple[str, str, int]], budget: int, history_budget: int
) -> list[tuple[list, int]]:
    """Pack turns greedily into windows and return each window's turns and number of repeated context turns."""

    def count_tokens(window_turns: list) -> int:
        return sum(tokens + chat.TEMPLATE_TOKENS for _, _, tokens in window_turns)

    system = (
        turns[:1]
        if turns[0][0] == "system"
        and count_tokens(turns[:1]) + chat.TEMPLATE_TOKENS <= budget
        else []
    )
    dialog = turns[len(system) :]
    windows = [(list(system), 0)]
    prefix = system
    for i, turn in enumerate(dialog):
        omit_system = (
            count_tokens(system) > budget // 2
            and count_tokens([*system, turn]) > budget
        )
        if (
            omit_system
            or prefix != system
            or (i and count_tokens([*windows[-1][0], turn]) > budget)
        ):
            prefix = [] if omit_system else system
            max_overlap = min(history_budget, budget - count_tokens([*prefix, turn]))
            overlap = next(
                dialog[start:i]
                for start in range(i + 1)
                if count_tokens(dialog[start:i]) <= max(max_overlap, 0)
            )
            windows.append((prefix + overlap, len(prefix + overlap)))
        windows[-1][0].append(turn)
    return windows


def test_windows_match_greedy_reference(spark):
    rng, rows, expected = random.Random(0), [], []
    for conv_id in range(150):
        roles = ["system"] * rng.randrange(2) + rng.choices(
            ["user", "assistant"], k=rng.randrange(25)
        )
        turns = [
            (role, f"text {n}", rng.choice([0, 4, 9, 14, 30, 44, 45, 120]))
            for n, role in enumerate(roles)
        ]
        rows += [(conv_id, n, *turn) for n, turn in enumerate(turns)]
        for window_turns, n_repeated in (
            build_greedy_windows(turns, 100, 30) if turns else ()
        ):
            targets = [
                text
                for role, text, _ in window_turns[n_repeated:]
                if role == "assistant"
            ]
            n_tokens = sum(turn[2] + chat.TEMPLATE_TOKENS for turn in window_turns)
            expected.append(
                (
                    conv_id,
                    [turn[:2] for turn in window_turns],
                    n_repeated,
                    targets,
                    n_tokens,
                )
            )
    windows = chat.format_windows(
        table(spark, rows, f"{TURNS_SCHEMA}, counted int"), 100, 30, F.col("counted")
    )
    text = F.col("text")
    targets = chat.target_texts(text, F.col("loss_spans"))
    assert_rows_equal(
        windows.select(
            "conv_id", chat.parse_turns(text), "n_repeated", targets, "n_tokens"
        ),
        expected,
    )


def test_long_system_turn_takes_priority_over_history(spark):
    rows = [
        (1, 0, "system", "rules", 64),
        *((1, n, "assistant", str(n), 44 if n == 4 else 9) for n in range(1, 6)),
    ]
    windows = chat.format_windows(
        table(spark, rows, f"{TURNS_SCHEMA}, counted int"), 100, 30, F.col("counted")
    )
    joined_text = F.array_join(chat.parse_turns(F.col("text"))["text"], " ")
    expected = [
        ("rules 1 2", 0, 100),
        ("rules 2 3", 2, 100),
        ("2 3 4", 2, 80),
        ("rules 5", 1, 85),
    ]
    assert_rows_equal(windows.select(joined_text, "n_repeated", "n_tokens"), expected)


def test_window_has_expected_text_and_loss_spans(spark):
    rows = [(1, 1, "assistant", "a</turn>"), (1, 0, "user", "🌿")]
    (window,) = chat.format_windows(table(spark, rows, TURNS_SCHEMA)).collect()
    assert (
        window.text
        == "<turn><role>user</role>🌿</turn>\n<turn><role>assistant</role>a<\\/turn></turn>\n"
    )
    assert [tuple(span) for span in window.loss_spans] == [(60, 69)]


def test_long_conversation_preserves_context_across_sections(spark):
    rows = [
        (1, n, ["user", "assistant"][n % 2] if n else "system", f"turn {n}")
        for n in range(3000)
    ]
    windows = chat.format_windows(table(spark, rows, TURNS_SCHEMA), 100, 25).cache()
    for window in windows.withColumn(
        "turns", chat.parse_turns(F.col("text"))
    ).collect():
        turn_numbers = [int(turn.text.split()[1]) for turn in window.turns]
        assert window.n_tokens <= 100
        assert turn_numbers == [0, *range(turn_numbers[1], turn_numbers[-1] + 1)]
        assert window.n_repeated in ((0,) if window.first_turn == 1 else (3, 4))
    assert_rows_equal(
        chat.conversation_digests(windows).drop("formatted_chars", "n_windows"),
        compute_expected_digests(rows),
    )
    windows.unpersist()


def test_edge_case_turns_and_injected_tags_round_trip(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        generate_prose(0, 20_000),
        *generate_random_strings(INJECTION_FRAGMENTS, 600),
    ]
    roles = [None, "", "system", "user", "assistant", "assistant", "</role>\n<turn>"]
    conv_ids = [None, *range(40)]
    turn_numbers = [None, *range(9)]
    rows = [(*map(rng.choice, (conv_ids, turn_numbers, roles)), text) for text in texts]
    rows += [
        *rows[::7],
        (99, 0, "system", "alone"),
        (98, 0, "system", generate_prose(1, 9000)),
        (98, 1, "assistant", "hi"),
    ]
    digests = chat.conversation_digests(
        chat.format_windows(table(spark, rows, TURNS_SCHEMA), 120, 40)
    )
    assert_rows_equal(
        digests.drop("formatted_chars", "n_windows"), compute_expected_digests(rows)
    )


def test_sample_conversations_round_trip(spark, sample_dir):
    digests = chat.conversation_digests(
        chat.format_windows(read_table(spark, sample_dir, "conversations"), 512, 128)
    )
    assert_no_python_udfs(digests)
    rows = read_sample_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert_rows_equal(
        digests.drop("formatted_chars", "n_windows"), compute_expected_digests(rows)
    )


def test_empty_input_returns_no_windows_and_oversized_history_raises(spark):
    assert chat.format_windows(table(spark, [], TURNS_SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="history"):
        chat.format_windows(table(spark, [], TURNS_SCHEMA), 100, 100)
