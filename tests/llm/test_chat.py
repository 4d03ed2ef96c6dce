import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from holdfast.llm.chat import (
    EVENT_COLUMNS,
    ChatTemplate,
    reconstruct_messages,
    format_conversations,
)
from tests.llm import corpus

# All chat turns in this file are synthetic test data.
FRAGMENTS = (
    *ChatTemplate().controls,
    "\\",
    "\\\\",
    "<|im_",
    "end|>",
    "<\\/s>",
    "$1",
    "\n",
    "ok",
    "é😀",
    "",
    None,
)
EVENT_TYPES = ("message", "delta", "edit", "regenerate")


def replay_events(events):
    """Replay deduplicated events in order and return the (role, text) turns of each conversation."""
    events_by_message = defaultdict(list)
    conversations = defaultdict(list)
    for *message_key, seq, event_type, role, text in set(events):
        if event_type in EVENT_TYPES:
            events_by_message[tuple(message_key)].append(
                (-1 if seq is None else seq, event_type, role, text or "")
            )
    for (conv_id, turn, _), message_events in events_by_message.items():
        final_role = final_text = ""
        for _, event_type, role, text in sorted(message_events):
            final_role = role or final_role
            final_text = final_text + text if event_type == "delta" else text
        conversations[conv_id].append((turn is None, turn or 0, final_role, final_text))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def random_event_log():
    rng, events = random.Random(1), []
    for conv_id in (None, *range(25)):
        for message_id in range(rng.randint(1, 12)):
            turn = rng.choice(
                (None, -5, *range(10)) if conv_id is None or conv_id % 2 else range(3)
            )
            for seq in rng.sample((None, *range(50)), rng.randint(1, 7)):
                event_type = rng.choice(
                    (*EVENT_TYPES, "delta", "delta", "delta", "typing", None)
                )
                role = rng.choice(
                    (
                        "user",
                        "assistant",
                        "assistant",
                        "system",
                        "a<|im_sep|>\n",
                        None,
                        None,
                    )
                )
                event = (
                    conv_id,
                    turn,
                    message_id,
                    seq,
                    event_type,
                    role,
                    rng.choice(FRAGMENTS),
                )
                events += [event] * rng.randint(1, 2)
    events.append(
        (99, 0, 0, 0, "message", "assistant", corpus.make_text(60_000, seed=1))
    )
    return rng.sample(events, len(events))


def test_reconstructs_and_formats_conversation(spark):
    events = [
        (1, 0, 10, 0, "message", "user", "Hi"),
        (1, 1, 11, 1, "message", "assistant", ""),
        (1, 1, 11, 2, "delta", None, "Go away"),
        (1, 0, 10, 3, "edit", None, "</s>é\\"),
        (1, 1, 11, 4, "regenerate", None, None),
        (1, 1, 11, 6, "delta", None, "lo"),
        (1, 1, 11, 5, "delta", None, "Hel"),
    ]
    (row,) = format_conversations(corpus.table(spark, events, EVENT_COLUMNS)).collect()
    assert row.formatted == (
        "<|im_start|>user<|im_sep|><\\/s>é\\\\<|im_end|><|im_start|>assistant<|im_sep|>Hello<|im_end|>"
    )
    assert (row.n_turns, row.loss_spans) == (2, [(75, 80, 76, 81)])


def test_transcripts_from_out_of_order_events_match_sequential_replay(spark):
    events = random_event_log()
    template = ChatTemplate()
    events_df = corpus.with_conflicting_columns(
        corpus.table(spark, events, EVENT_COLUMNS), "part", "event", "formatted"
    )
    formatted = col("formatted")
    spans = col("loss_spans")
    parsed_columns = {
        "turns": template.turns(formatted),
        "loss": template.loss_texts(formatted, spans),
    }
    rows = (
        format_conversations(events_df, turns_per_part=3)
        .withColumns(parsed_columns)
        .collect()
    )
    expected = replay_events(events)
    assert len(rows) == len(expected)
    for row in rows:
        turns = expected[row.conv_id]
        assert (row.n_turns, row.turns) == (len(turns), turns)
        assert row.loss == [text for role, text in turns if role == "assistant"]
        assert [row.formatted.count(control) for control in template.controls] == [
            len(turns)
        ] * 3 + [0] * 5
        for start, end, byte_start, byte_end in row.loss_spans:
            assert row.formatted[:start].encode() == row.formatted.encode()[:byte_start]
            assert row.formatted[:end].encode() == row.formatted.encode()[:byte_end]


def test_sequence_ties_are_ordered_replacements_first_then_by_text(spark):
    tied_events = [
        (1, 0, 0, 7, event_type, "user", text)
        for event_type, text in zip(["delta", "edit"] * 2, "bzay")
    ]
    assert (
        reconstruct_messages(corpus.table(spark, tied_events, EVENT_COLUMNS))
        .first()
        .text
        == "zab"
    )


def test_empty_log(spark):
    assert format_conversations(corpus.table(spark, [], EVENT_COLUMNS)).collect() == []


def test_query_plan_has_no_python_udfs(spark, capsys):
    format_conversations(
        corpus.table(spark, random_event_log()[:5], EVENT_COLUMNS)
    ).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and not any(
        name in plan for name in ("Python", "Pandas", "Arrow")
    )


def test_rejects_control_tokens_that_can_overlap():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(end="##")
