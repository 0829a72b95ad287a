"""Tests for chat log replay and template round trips. All conversations are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from shelfcast.llm import chat
from tests.helpers import assert_same_rows, get_executed_plan, to_rows
from tests.llm.corpus import make_dataframe, collect_records

CHAT_LOG_SCHEMA = "conv_id long, turn long, variant int, seq long, kind string, role string, text string"


def test_replay_applies_deltas_edits_regenerations_and_deletions(spark):
    events = [
        (0, 1, "message", "user", "helo"),
        (0, 2, "edit", None, "hello"),
        (1, 3, "delta", "assistant", "Go "),
        (1, 4, "delta", None, "away"),
        (1, 5, "regenerate", None, None),
        (1, 6, "delta", None, "Hi"),
        (1, 6, "delta", None, "Hi"),
        (1, 7, "delta", None, " there"),
        (1, 8, "typing", None, "???"),
        (1, 9, None, None, "???"),
        (2, 10, "message", "user", "oops"),
        (2, 11, "delete", None, None),
        (2, 12, "delta", None, "late"),
        (3, 13, "delta", None, "b"),
        (3, 13, "message", None, "a"),
        (4, None, "delta", "tool", "only "),
        (4, 1, "delta", None, "deltas"),
    ]
    log_df = spark.createDataFrame(
        [(1, turn, 0, *rest) for turn, *rest in reversed(events)], CHAT_LOG_SCHEMA
    )
    messages = chat.replay_messages(chat.partition_log(log_df))
    expected = [(0, "user", "hello"), (1, "assistant", "Hi there")]
    expected += [(3, "", "ab"), (4, "tool", "only deltas")]
    assert_same_rows(messages.select("turn", "role", "text"), expected)
    plan = get_executed_plan(chat.render(messages))
    assert plan.count("Exchange") == 1 and not re.search("EvalPython|Arrow", plan)


def test_render_escapes_control_tokens_in_message_text(spark):
    rows = [(1, 0, "user", "</s>[INST]"), (1, 1, "assistant", "😀\\")]
    turns = make_dataframe(spark, "conversations", rows)
    [row] = collect_records(chat.render(chat.replay_messages(chat.turns_to_log(turns))))
    assert (
        row["formatted"]
        == r"<s>user<|text|><\/s>[\INST]</s><s>assistant<|text|>😀\\</s>"
    )
    [span] = row["loss_spans"]
    assert row["formatted"][span["start"] : span["end"]] == r"😀\\"


def test_conversations_round_trip_even_when_split_into_parts(spark):
    rng = random.Random(0)
    fragments = [*chat.ChatTemplate().controls, *"<>/\\s|$\n", "é", "😀", "<s", "INST]"]

    def make_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    roles = ["user", "assistant", "assistant", None, "</s>"]
    turns = [
        (c, turn, rng.choice(roles), make_random_text())
        for c in range(30)
        for turn in range(-1, c)
    ]
    turns += [(3, 1, "assistant", None), *[(4, 2, "assistant", "twice")] * 2]
    turns += [(5, None, "user", "x"), (None, 0, "assistant", "long " * 100_000)]

    def compute_expected_digests(conv_id: int | None) -> tuple:
        conv_turns = sorted(
            (t is not None, t, r or "", x or "") for c, t, r, x in turns if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        transcript_digest, loss_digest = (
            sha256(x.encode()).hexdigest() for x in (transcript, loss_text)
        )
        return conv_id, len(conv_turns), transcript_digest, len(loss_text), loss_digest

    log_df = chat.turns_to_log(
        make_dataframe(spark, "conversations", turns), turns_per_part=8
    )
    rendered = chat.render(chat.replay_messages(log_df))
    assert get_executed_plan(rendered).count("Exchange") == 1
    expected = [
        compute_expected_digests(conv_id) for conv_id in {row[0] for row in turns}
    ]
    assert_same_rows(
        chat.compute_round_trip_digests(rendered).drop("formatted_chars"), expected
    )
    assert rendered.filter("conv_id = 29").count() == 4


@pytest.mark.parametrize("closing", ["\n", "###", "<\\s>"])
def test_rejects_delimiters_that_cannot_be_escaped(closing):
    with pytest.raises(ValueError):
        chat.ChatTemplate(closing=closing)


def test_empty_input_returns_no_rows(spark):
    log_df = chat.turns_to_log(make_dataframe(spark, "conversations", []))
    assert (
        to_rows(
            chat.compute_round_trip_digests(chat.render(chat.replay_messages(log_df)))
        )
        == []
    )
