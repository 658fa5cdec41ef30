"""Tests for chat templates and conversation formatting. All chat turns are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stopclock.llm.chat import ChatTemplate, format_conversations
from tests.llm.corpus import documents, generate_text

EVENT_SCHEMA = "conv_id bigint, seq int, turn int, message_id string, kind string, role string, text string"
EDITABLE_EVENT_SCHEMA = f"{EVENT_SCHEMA}, edit_start int, edit_end int"

TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("<|im_start|>", "<|im_end|>"),
    ChatTemplate("[T]", "§"),
]
FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<|im_end|>",
    "[T]",
    "§",
    "<",
    "</",
    "turn>",
    "\\",
    "\\{3c}",
    "{a}",
    "\n",
    "😀",
]
adversarial_text = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def collect_conversations(spark, events, ddl=EVENT_SCHEMA, **options):
    """Format the events and parse the resulting parts back into turns, keyed by conversation ID."""
    parts = format_conversations(documents(spark, events, ddl), **options).collect()
    turns_by_conv_id = {}
    for part in sorted(parts, key=lambda row: (row.part is None, row.part or 0)):
        assert part.n_turns == len(ChatTemplate().read(part.formatted))
        turns_by_conv_id.setdefault(part.conv_id, []).extend(
            ChatTemplate().read(part.formatted)
        )
    return turns_by_conv_id


@given(
    st.sampled_from(TEMPLATES),
    st.lists(
        st.tuples(st.just("assistant") | adversarial_text, adversarial_text), max_size=5
    ),
)
def test_render_round_trips_and_escapes_markers(template, turns):
    formatted, loss_spans = template.render(turns)
    assert template.read(formatted) == turns
    assert (
        formatted.count(template.opening)
        == formatted.count(template.closing)
        == len(turns)
    )
    loss_span_texts = [
        template.unescape(formatted[start:end]) for start, end in loss_spans
    ]
    assert loss_span_texts == [text for role, text in turns if role == "assistant"]


@pytest.mark.parametrize(
    "markers", [("", "</t>"), ("###", "</t>"), ("<t>", "\\end"), ("<t>", "end")]
)
def test_rejects_markers_that_cannot_be_escaped(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)


def test_applies_deltas_edits_regenerations_and_deletions_in_log_order(spark):
    events = [
        (1, 1, 0, "q", "message", "user", "Whot is 2+3?", None, None),
        (1, 2, 1, "a", "delta", "assistant", "It is ", None, None),
        (1, 3, 1, "a", "delta", None, "6.", None, None),
        (1, 4, 0, "q", "edit", None, "a", 2, 3),
        (1, 5, 1, "a", "regenerate", None, "That is", None, None),
        (1, 6, 1, "a", "delta", None, " 5", None, None),
        (1, 6, 1, "a", "delta", None, " 5", None, None),
        (1, 7, 2, "x", "message", "user", "oops", None, None),
        (1, 8, 1, "a", "delta", None, ".", None, None),
        (1, 9, 2, "x", "delete", None, None, None, None),
        (1, 10, 2, "x", "delta", None, "late", None, None),
        (1, 11, 1, "a", "rating", "user", "good", None, None),
        (1, 12, 2, "y", "message", "user", "thx", None, None),
        (1, 13, 2, "y", "edit", None, "Thanks", None, None),
        (2, 1, 0, "q", "delete", "user", None, None, None),
    ]
    random.Random(0).shuffle(events)
    expected = [
        ("user", "What is 2+3?"),
        ("assistant", "That is 5."),
        ("user", "Thanks"),
    ]
    assert collect_conversations(spark, events, EDITABLE_EVENT_SCHEMA) == {1: expected}


def test_handles_nulls_ties_and_long_texts(spark):
    long_text = generate_text(1, 200_000)
    events = [
        (None, None, None, None, None, None, None),
        (1, 1, None, "z", "message", "user", "last"),
        (1, 2, 0, "b", "message", "user", "tie"),
        (1, 2, 0, "c", "message", "user", "tie"),
        (1, 3, 0, "a", "delta", "assistant", "y"),
        (1, 3, 0, "a", "delta", "assistant", "x"),
        (1, None, 0, "a", None, "assistant", long_text),
    ]
    expected = [
        ("assistant", f"{long_text}xy"),
        ("user", "tie"),
        ("user", "tie"),
        ("user", "last"),
    ]
    assert collect_conversations(spark, events) == {None: [("", "")], 1: expected}


def test_splits_long_conversation_into_bounded_parts(spark):
    events = [
        (1, turn, turn, str(turn), "message", "user", str(turn))
        for turn in range(-20, 1000)
    ]
    assert collect_conversations(spark, events, turns_per_part=16) == {
        1: [("user", text) for *_, text in events]
    }
    parts = (
        format_conversations(documents(spark, events, EVENT_SCHEMA), turns_per_part=16)
        .filter("part > 0")
        .collect()
    )
    assert max(part.n_turns for part in parts) == 16


def test_empty_log_returns_no_conversations(spark):
    assert collect_conversations(spark, []) == {}
