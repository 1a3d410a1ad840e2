"""Tests for conversation prefix deduplication and chat formatting. All chat turns are synthetic."""

import random

from lotline.llm import frames
from lotline.llm.chat import ChatTemplate, format_chats, drop_prefix_conversations
from tests.llm.corpus import runs_python, with_clashing_columns
from tests.support.compare import assert_same_rows
from tests.support.shapes import make_df

TURNS = "conv_id long, turn long, role string, text string"


def test_drops_prefix_and_duplicate_conversations(spark):
    rng = random.Random(1)
    chats = [
        tuple(
            (rng.choice(["user", "user", "assistant"]), rng.choice("aab"))
            for _ in range(rng.randint(1, 6))
        )
        for _ in range(400)
    ]
    rows = [
        (n, n % 3 + 10 * turn, *message)
        for n, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    maximal_chats = {
        chat
        for chat in chats
        if not any(other != chat == other[: len(chat)] for other in chats)
    }
    result_df = drop_prefix_conversations(
        make_df(spark, TURNS, rng.sample(rows, len(rows)))
    )
    assert_same_rows(
        result_df,
        [(chats.index(chat), len(chat), chats.count(chat)) for chat in maximal_chats],
    )


def test_format_chats_handles_edge_case_rows(spark, checkpointed):
    long_text = "la " * 400_000
    rows = [
        (1, 0, "user", "Hi 🙂"),
        (2, 0, "user", "Hi 🙂"),
        (2, 1, "assistant", "Hello<|im_end|>"),
        (2, 1, "assistant", "Hello<|im_end|>"),
        (2, None, "assistant", None),
        (3, 5, "user", long_text),
        (3, 5, None, ""),
        (None, 0, "user", "lost"),
    ]
    chats_df = format_chats(with_clashing_columns(make_df(spark, TURNS, rows)))
    greeting_chat, tied_turns_chat = chats_df.orderBy("conv_id").collect()
    assert greeting_chat[:4] == (
        2,
        3,
        1,
        "<|im_start|>user\nHi 🙂<|im_end|>\n<|im_start|>assistant\nHello< |im_end|><|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n",
    )
    assert [
        greeting_chat.text[start:end] for start, end in greeting_chat.trained_spans
    ] == ["Hello< |im_end|><|im_end|>", "<|im_end|>"]
    assert tied_turns_chat == (
        3,
        2,
        1,
        f"<|im_start|>unknown\n<|im_end|>\n<|im_start|>user\n{long_text}<|im_end|>\n",
        [],
    )
    assert not any(map(runs_python, [chats_df, *checkpointed]))


def test_prefix_filter_broadcasts_ids_only_within_size_limit(spark, monkeypatch):
    def uses_broadcast_join(df) -> bool:
        return "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()

    turns_df = make_df(
        spark,
        TURNS,
        [
            (n, turn, "user", f"{n // 5} {turn}")
            for n in range(40)
            for turn in range(n % 5 + 1)
        ],
    )
    broadcast_df = format_chats(turns_df)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    shuffle_df = format_chats(turns_df)
    assert (uses_broadcast_join(broadcast_df), uses_broadcast_join(shuffle_df)) == (
        True,
        False,
    )
    assert sorted(broadcast_df.collect()) == sorted(shuffle_df.collect())
    assert_same_rows(broadcast_df.select("conv_id"), zip(range(4, 40, 5)))


def test_format_chats_with_custom_template(spark):
    template = ChatTemplate(
        "### ", ": ", "", "\n\n", reserved=("###",), trained_roles=("user",)
    )
    chat = format_chats(
        make_df(spark, TURNS, [(1, 0, "user", "a ### b")]), template
    ).first()
    assert (chat.text, chat.trained_spans) == ("### user: a # ## b\n\n", [(10, 18)])
