"""Test chat windowing with hand-computed results and round trips. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import assert_rows_equal, get_physical_plan
from tidymill.llm import chat_format, queries

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
MINIMAL_TEMPLATE = chat_format.ChatTemplate("<a", "<b", "<c", ())


def expected_digests(conv_id, turns) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    target_text = "".join(text for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256(transcript),
        len(target_text),
        sha256(target_text),
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_later_windows_repeat_system_turn_and_history_with_loss_masked(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant"]
    rows = [
        (1, turn, role, text)
        for turn, (role, text) in enumerate(zip(roles, [*"SPQRTU", "V " * 30]))
    ]
    windows = chat_format.format_chats(
        documents(spark, rows, TURN_SCHEMA), 16, 1, 4, MINIMAL_TEMPLATE
    )
    formatted_turns = [f"<a{role}<b{text}<c" for _, _, role, text in rows]
    assert_rows_equal(
        windows.select(
            "position",
            "n_repeated",
            "n_tokens",
            "text",
            "loss_spans.start",
            "loss_spans.end",
        ),
        [
            (0, 0, 16, "".join(formatted_turns[:4]), [37], [38]),
            (4, 2, 16, formatted_turns[0] + "".join(formatted_turns[3:6]), [37], [38]),
            (6, 1, 37, formatted_turns[0] + formatted_turns[6], [26], [86]),
        ],
    )


@pytest.mark.parametrize("section_turns", [256, 5, 2])
def test_arbitrary_text_round_trips_and_windows_fit_token_budget(
    spark, monkeypatch, section_turns
):
    monkeypatch.setattr(chat_format, "SECTION_TURNS", section_turns)
    rng = random.Random(section_turns)
    template = chat_format.ChatTemplate()
    fragments = [
        *template.controls,
        "\\",
        "\\\\",
        "<",
        "/s>",
        "<\\/s>",
        "\n",
        "\r",
        " ok ",
        "😀",
        "$1",
    ]
    chats = {
        conv_id: [("system", "be brief")] * (conv_id % 2)
        + [
            (
                rng.choice(["user", "assistant", "</s>\n"]),
                "".join(rng.choices(fragments, k=rng.randint(0, 4))),
            )
            for _ in range(rng.choice([1, 4, 40]))
        ]
        for conv_id in range(20)
    }
    rows = [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in chats.items()
        for n, turn in enumerate(turns)
    ]
    turns_df = documents(spark, rows, TURN_SCHEMA)
    options = {"budget": 80, "history_turns": 3, "history_tokens": 20}
    digests = queries.compute_chat_digests(turns_df, **options).drop(
        "formatted_chars", "n_windows"
    )
    assert_rows_equal(digests, [expected_digests(*chat) for chat in chats.items()])

    windows = chat_format.format_chats(turns_df, **options).withColumn(
        "turns", template.read_turns(F.col("text"))
    )
    for window in windows.collect():
        turns, chat = list(map(tuple, window.turns)), chats[window.conv_id]
        n_system = min(window.conv_id % 2, window.position)
        history_start = window.position - window.n_repeated + n_system
        assert (
            turns
            == chat[:n_system]
            + chat[history_start : history_start + len(turns) - n_system]
        )
        assert (
            window.n_tokens <= 80
            and n_system <= history_start
            and window.position - history_start <= 3
        )
        assert "[INST]" not in window.text


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = "word " * 300_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
    ]
    rows += [(None, 0, "assistant", "again")] * 2 + [
        (2, 0, "system", "alone"),
        (3, 0, "assistant", long_text),
    ]
    turns_df = with_conflicting_columns(
        documents(spark, rows, TURN_SCHEMA),
        ["turns", "offset", "count", "number", "position"],
    )
    assert_rows_equal(
        queries.compute_chat_digests(turns_df).drop("formatted_chars", "n_windows"),
        [
            expected_digests(
                1, [("", ""), ("user", "a"), ("user", "b"), ("assistant", "last")]
            ),
            expected_digests(None, [("assistant", "again")] * 2),
            expected_digests(2, [("system", "alone")]),
            expected_digests(3, [("assistant", long_text)]),
        ],
    )
    assert chat_format.format_chats(documents(spark, [], TURN_SCHEMA)).collect() == []


def test_typical_conversations_use_one_shuffle_and_no_python_udfs(spark, sample_dir):
    plan = get_physical_plan(
        chat_format.format_chats(queries.read_table(spark, sample_dir, "conversations"))
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        chat_format.ChatTemplate(opening="#")
