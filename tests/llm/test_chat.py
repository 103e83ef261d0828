"""Test that chat formatting round-trips every turn and the loss mask covers exactly the assistant text.

All conversations are synthetic.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.frames import create_df
from wordloom.llm.chat import ChatTemplate, format_conversations
from wordloom.llm.chat_audit import audit_conversations
from wordloom.llm.tables import SCHEMAS
from wordloom.plans.reuse import materialize

TURNS_SCHEMA = SCHEMAS["conversations"]


def compute_expected_audit(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    audits = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        audits.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    return audits


def test_formatted_text_and_loss_mask(spark):
    rows = [(1, 1, "assistant", "a\\</turn>"), (1, 0, "user", "é<b>")]
    [(_, part, n_turns, text, spans)] = collect_rows(
        format_conversations(create_df(spark, rows, TURNS_SCHEMA))
    )
    assert text == r"<turn>user<text>é<b></turn><turn>assistant<text>a\\<\/turn></turn>"
    assert (part, n_turns, spans) == (None, 2, [{"start": 49, "length": 11}])


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|sep|>", "<|end|>")]
)
def test_adversarial_malformed_and_oversized_conversations_round_trip(spark, template):
    rng = random.Random(0)
    partial_markers = [
        half for marker in template.markers for half in (marker[:3], marker[3:])
    ]
    fragments = [
        *template.markers,
        *partial_markers,
        "\\",
        "\\\\",
        "\n",
        "$1",
        "\U0001f600",
        "assistant ",
    ]
    roles = ["user", "assistant", "assistant", None, template.role_end]
    rows = [
        (
            rng.choice([0, None, rng.randrange(100)]),
            rng.choice([None, *range(9)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(8))) if i % 9 else None,
        )
        for i in range(900)
    ]
    rows += [*rows[:50], (-1, 0, "assistant", "long\\" * 300_000)]
    turns_df = with_conflicting_columns(create_df(spark, rows, TURNS_SCHEMA))
    formatted_df = materialize(
        format_conversations(turns_df, template, part_bytes=4000)
    )
    audit_df = audit_conversations(formatted_df, template)
    assert_same_rows(audit_df.drop("formatted_chars"), compute_expected_audit(rows))
    for n_turns, text in collect_rows(formatted_df.select("n_turns", "formatted")):
        assert (
            n_turns < 70
            and [text.count(marker) for marker in template.markers] == [n_turns] * 3
        )


def test_empty_input_returns_no_conversations(spark):
    assert audit_conversations(
        format_conversations(create_df(spark, [], TURNS_SCHEMA))
    ).isEmpty()


@pytest.mark.parametrize("turn_end", ["\n", "<turn>", "<<end>", "<\\end>"])
def test_rejects_markers_that_cannot_be_escaped(turn_end):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=turn_end)
