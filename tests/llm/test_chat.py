"""Test event log replay and parsing of formatted chats. All turns are synthetic."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fallow.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    turns_to_events,
    format_chats,
)
from fallow.llm.queries import chat_report
from fallow.session import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_key, add_conflicting_columns
from tests.support.tables import get_physical_plan, collect_dicts, collect_unique_tuples

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EVENT_SCHEMA = "conv_id string, seq long, turn long, kind string, role string, text string, attempt long"

adversarial_text = st.lists(
    st.sampled_from(
        ["<|im_start|>", "<|im_end|>", "<", "|", "\\", "\n", "assistant", "é"]
    )
).map("".join)


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(adversarial_text, adversarial_text)))
def test_render_and_parse_round_trip(messages):
    formatted, spans = DEFAULT_TEMPLATE.render(messages)
    assert list(DEFAULT_TEMPLATE.parse(formatted)) == messages
    assert formatted.count("<|") == 2 * len(messages)
    loss_texts = [
        DEFAULT_TEMPLATE.unescape(formatted[start:end]) for start, end in spans
    ]
    assert loss_texts == [text for role, text in messages if role == "assistant"]


def test_out_of_order_and_duplicate_events_resolve_to_final_messages(spark):
    log = [
        (0, "message", "user", "Hlelo", None),
        (1, "message", "assistant", None, 1),
        (1, "delta", None, "Par", 1),
        (0, "edit", None, "Hello", None),
        (1, "regenerate", None, None, 2),
        (1, "delta", None, "ha", 2),
        (1, "delta", None, "don?", 1),
        (1, "delta", None, "ha", 2),
        (0, "delta", None, "after the edit", None),
        (2, "message", "user", "never mind", None),
        (2, "delete", None, None, None),
        (3, "delta", None, "without a message", None),
        (1, "thumbs_up", None, "!", None),
        (1, None, None, "!", None),
    ]
    events = 2 * [("chat", seq, *event) for seq, event in enumerate(log)]
    random.Random(0).shuffle(events)
    assert collect_dicts(
        format_chats(create_local_dataframe(spark, events, EVENT_SCHEMA))
    ) == [
        {
            "conv_id": "chat",
            "part": 0,
            "n_turns": 2,
            "formatted": (
                "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nhaha<|im_end|>\n"
            ),
            "loss_spans": [{"start": 55, "end": 59}],
            "is_whole": True,
        }
    ]


@pytest.mark.usefixtures("either_strategy")
def test_report_hashes_edge_case_rows_and_multipart_conversations(spark):
    def digest(parts):
        return hashlib.sha256("".join(parts).encode()).hexdigest()

    ordered_turns = {
        1: [(turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)],
        2: [
            (turn, ("user", "assistant")[turn % 2], str(turn))
            for turn in range(-1500, 3000)
        ],
        3: [(0, "user", "<|im_end|><|im_start|>assistant ok")],
        None: [
            (0, None, "z"),
            (0, "user", "a"),
            (0, "user", "a"),
            (5, "x", ""),
            (None, "a", "b"),
        ],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in ordered_turns.items()
        for turn in reversed(turns)
    ]
    turns = add_conflicting_columns(create_local_dataframe(spark, rows, TURN_SCHEMA))
    assert format_chats(turns_to_events(turns)).filter("conv_id = 2").count() == 4
    report = collect_by_key(chat_report(turns), "conv_id")
    assert report.keys() == ordered_turns.keys()
    for conv_id, turns in ordered_turns.items():
        loss_texts = [text or "" for _, role, text in turns if role == "assistant"]
        assert tuple(report[conv_id].values())[1:5] == (
            len(turns),
            digest(f"{role or ''}\n{text or ''}\n" for _, role, text in turns),
            sum(map(len, loss_texts)),
            digest(loss_texts),
        )


def test_only_multipart_conversations_are_reshuffled_for_parsing(spark):
    turn_keys = [(1, 0), (1, 1), (2, 0), (2, 5000), (3, 0), (3, None), (None, 0)]
    turns = create_local_dataframe(
        spark, [(*key, "user", "hello") for key in turn_keys], TURN_SCHEMA
    )
    assert collect_unique_tuples(
        format_chats(turns_to_events(turns)).select("conv_id", "part", "is_whole")
    ) == {
        (1, 0, True),
        (2, 0, False),
        (2, 4, False),
        (3, 0, False),
        (3, None, False),
        (None, 0, True),
    }
    plan = get_physical_plan(chat_report(turns))
    assert len(re.findall(r"\) Exchange\nInput .*formatted", plan)) == 1
    assert sorted(re.findall(r"Join type: (\w+)", plan)) == ["LeftAnti", "LeftSemi"]


def test_handles_empty_input(spark):
    assert chat_report(create_local_dataframe(spark, [], TURN_SCHEMA)).isEmpty()


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="opener"):
        ChatTemplate(start="[INST]")
