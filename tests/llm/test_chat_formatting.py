"""Tests for chat formatting. All conversations and templates are synthetic."""

import hashlib
import random

import pytest

from tallyhouse.llm.chat_digests import compute_conversation_digests
from tallyhouse.llm.chat_formatting import (
    ChatSettings,
    format_conversations,
    render_turns_with_spans,
)
from tallyhouse.llm.chat_template import (
    CONTROL_STRINGS,
    Turn,
    escape,
    parse_instruct,
    render_instruct,
)
from tests.llm.samples import generate_prose, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONVERSATION = [
    Turn("user", "hi"),
    Turn("assistant", "(hmm) hi"),
    Turn("user", "user: hi"),
    Turn("assistant", "(well) bye"),
]


def get_loss_span_texts(segments: list[dict]) -> list[str]:
    spans = (
        (segment["text"], *span) for segment in segments for span in segment["spans"]
    )
    return [text[start:end] for text, *_, start, end, in_loss in spans if in_loss]


def reference_conversation_stats(conv_id: int | None, turns: list[Turn]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    n_chars = len(render_instruct(turns))
    return (
        conv_id,
        len(turns),
        transcript_digest,
        len(loss_text),
        loss_digest,
        n_chars,
        False,
    )


def test_text_and_roles_cannot_inject_control_strings():
    rng = random.Random(1)
    fragments = [
        *CONTROL_STRINGS,
        "\\",
        "\\\\",
        "[",
        "<",
        "/s>",
        "INST]",
        "[\\INST]",
        "\n",
        "user",
    ]
    for _ in range(3_000):
        texts = ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(4)]
        turns = [Turn("user", texts[0]), Turn(*texts[1:3]), Turn("assistant", texts[3])]
        assert parse_instruct(render_instruct(turns)) == turns
        assert not any(
            control_string in escape(texts[0]) for control_string in CONTROL_STRINGS
        )


def test_locates_spans_in_custom_template_that_transforms_text():
    def render_uppercase(turns):
        return "START" + "".join(f"\n{role}: {text.upper()};" for role, text in turns)

    (segment,) = render_turns_with_spans(
        render_uppercase, CONVERSATION, 0, ["assistant"]
    )
    assert (segment["text"], segment["rewrites_history"]) == (
        render_uppercase(CONVERSATION),
        False,
    )
    assert segment["spans"][0] == ("user", 0, 15, 12, 14, False)
    assert segment["spans"][1] == ("assistant", 15, 36, 27, 35, True)
    assert get_loss_span_texts([segment]) == ["(HMM) HI", "(WELL) BYE"]


def test_flags_rewritten_history_and_includes_each_reply_in_loss_once():
    def render_without_past_reasoning(turns):
        history = [(role, text.rpartition(") ")[2]) for role, text in turns[:-1]]
        return "".join(f"{role}: {text}\n" for role, text in [*history, turns[-1]])

    segments = render_turns_with_spans(
        render_without_past_reasoning, CONVERSATION, 0, ["assistant"]
    )
    assert [(s["first_turn"], s["rewrites_history"], s["text"]) for s in segments] == [
        (0, False, render_without_past_reasoning(CONVERSATION[:2])),
        (2, True, render_without_past_reasoning(CONVERSATION)),
    ]
    assert get_loss_span_texts(segments) == ["(hmm) hi", "(well) bye"]


def test_template_can_defer_prompt_but_cannot_drop_reply():
    def render_qa_pairs(turns):
        return "".join(
            f"Q {q.text} A {a.text}\n" for q, a in zip(turns[::2], turns[1::2])
        )

    assert get_loss_span_texts(
        render_turns_with_spans(render_qa_pairs, CONVERSATION, 0, ["assistant"])
    ) == ["(hmm) hi", "(well) bye"]
    with pytest.raises(ValueError, match="does not show the text"):
        render_turns_with_spans(
            lambda turns: "." * len(turns), CONVERSATION, 0, ["assistant"]
        )


def test_edge_case_and_long_conversations_round_trip(frame):
    long_conversation = [
        Turn(("user", "assistant")[n % 2], f"</s> {n} \\ 😀") for n in range(41)
    ]
    long_text = generate_prose(1, 100_000)
    rows = [(1, 3 * n, *turn) for n, turn in enumerate(long_conversation)]
    rows += [(2, None, "user", "last"), (2, 0, "user", "b"), (2, 0, "assistant", None)]
    rows += [
        (2, 0, "user", "a"),
        (2, 1, None, "[INST]"),
        (3, 0, "assistant", long_text),
    ]
    rows += [(None, 0, "assistant", "again")] * 16
    turns_df = with_conflicting_columns(frame(TURN_SCHEMA, rows[::-1]))
    formatted = format_conversations(turns_df, settings=ChatSettings(segment_turns=8))

    segments = sorted(
        collect_rows(formatted.filter("conv_id = 1"), "first_turn", "text")
    )
    assert [first_turn for first_turn, _ in segments] == [0, 8, 16, 24, 32, 40]
    assert "".join(text for _, text in segments) == render_instruct(long_conversation)
    edge_case_turns = [
        ("assistant", ""),
        ("user", "a"),
        ("user", "b"),
        ("", "[INST]"),
        ("user", "last"),
    ]
    expected = {
        1: long_conversation,
        2: edge_case_turns,
        3: [("assistant", long_text)],
        None: [("assistant", "again")] * 16,
    }
    assert_same_rows(
        collect_rows(compute_conversation_digests(formatted)),
        [reference_conversation_stats(*c) for c in expected.items()],
    )


def test_segmented_rendering_rejects_template_that_numbers_turns(frame):
    def render_numbered(turns):
        return "".join(f"{n}. {turn.text}\n" for n, turn in enumerate(turns))

    turns_df = frame(TURN_SCHEMA, [(1, n, "user", "x") for n in range(9)])
    with pytest.raises(Exception, match="depends on distant turns"):
        format_conversations(
            turns_df, render_numbered, ChatSettings(segment_turns=8)
        ).collect()


@pytest.mark.parametrize("segment_turns", [8, 64])
def test_preserves_full_rewritten_history_in_long_conversations(frame, segment_turns):
    def render_without_past_reasoning(turns):
        history = [(role, text.rpartition(") ")[2]) for role, text in turns[:-1]]
        return "".join(f"{role}: {text}\n" for role, text in [*history, turns[-1]])

    def make_conversation(reasoning_indices) -> list[Turn]:
        roles = ("user", "assistant")
        return [
            Turn(roles[n % 2], "(hmm) " * (n in reasoning_indices) + f"say {n}")
            for n in range(100)
        ]

    # Synthetic cases: history is rewritten throughout, once late, once at a segment boundary, never.
    conversations = {
        1: make_conversation(range(1, 100, 2)),
        None: make_conversation([81]),
        2: make_conversation([63]),
        3: make_conversation([]),
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    settings = ChatSettings(segment_turns=segment_turns)
    formatted = format_conversations(
        frame(TURN_SCHEMA, rows), render_without_past_reasoning, settings
    )
    actual = {conv_id: [] for conv_id in conversations}
    for row in sorted(formatted.collect(), key=lambda row: row.first_turn):
        actual[row.conv_id].append(row)

    for conv_id in (1, None, 2):
        expected = render_turns_with_spans(
            render_without_past_reasoning, conversations[conv_id], 0, ["assistant"]
        )
        assert [
            {name: row[name] for name in expected[0]} for row in actual[conv_id]
        ] == expected
        assert actual[conv_id][-1].text == render_without_past_reasoning(
            conversations[conv_id]
        )
        assert not any(row.is_whole for row in actual[conv_id])
    assert [row.first_turn for row in actual[3]] == list(range(0, 100, segment_turns))
    assert "".join(row.text for row in actual[3]) == render_without_past_reasoning(
        conversations[3]
    )


def test_empty_input_returns_no_rows(frame):
    assert (
        compute_conversation_digests(
            format_conversations(frame(TURN_SCHEMA, []))
        ).count()
        == 0
    )
