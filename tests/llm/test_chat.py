"""Chat formatting and reading it back. Every turn here is made up for the test."""

from hashlib import sha256
from math import nan
from random import Random

import pytest
from pyspark.sql import functions as F

from linepulse.llm.chat import (
    PART_SCHEMA,
    ChatTemplate,
    PartVisitor,
    conversation_digests,
    format_conversations,
    with_text_parts,
)
from tests.llm.support import table, with_conflicting_columns
from tests.support import explain_plan, collect_rows


def text_turns(spark, rows):
    turns = table(spark, **dict(zip(("conv_id", "turn", "role", "text"), zip(*rows))))
    return with_text_parts(with_conflicting_columns(turns))


def compute_digest(turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(assistant_text),
        sha256(assistant_text.encode()).hexdigest(),
    )


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        {"type": "image", "uri": "tram.png", "width": 449, "height": 448},
        {"type": "text", "text": "\N{TRAM} or <|image|>?"},
        {"type": "audio", "uri": "bell.wav", "seconds": 1.5},
        {"type": "document", "uri": "times.pdf", "pages": 3},
    ]
    assistant_parts = [
        {"text": "</"},
        {"text": "s>"},
        {"type": "audio", "seconds": nan},
        {"type": "video", "uri": "ride.mp4"},
    ]
    rows = [
        (7, 1, "assistant", assistant_parts),
        (7, 0, "user", user_parts),
        (7, 2, "user", None),
        (7, 3, "user", [None]),
    ]
    turns = spark.createDataFrame(
        rows, f"conv_id long, turn long, role string, parts array<{PART_SCHEMA}>"
    )
    [row] = format_conversations(turns).collect()

    assert row.formatted == (
        "<s>[ROLE]user[/ROLE]<|image|>\n\N{TRAM} or <\\|image|>?\n<|audio|>\n<|document|></s>"
        "<s>[ROLE]assistant[/ROLE]</\ns>\n<|audio|>\n<|attachment|></s>"
        + "<s>[ROLE]user[/ROLE]</s>" * 2
    )
    assert [
        (*attachment[:3], row.formatted[attachment.start :][:5])
        for attachment in row.attachments
    ] == [
        ("image", "tram.png", 512, "<|ima"),
        ("audio", "bell.wav", 38, "<|aud"),
        ("document", "times.pdf", 3072, "<|doc"),
        ("audio", None, 1, "<|aud"),
        ("video", "ride.mp4", 1, "<|att"),
    ]
    assert (row.n_turns, row.attachment_tokens) == (4, 3624)
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["</", "s>"]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|a|>", "[$1]", "<|b|>", "[.*]", "[{}]")]
)
def test_adversarial_text_and_multi_segment_conversations_round_trip(
    spark, template, long_text
):
    rng = Random(18)
    fragments = [
        *template.controls,
        *(control[1:] for control in template.controls),
        *"<[\\\n$\N{TRAM}",
    ]
    roles = ["user", "assistant", "assistant", template.role_end]
    conversations = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(12))))
            for _ in range(length)
        ]
        for length in (1, 2, 9, 300)
    ] + [[("assistant", long_text)]]
    rows = [
        (conv_id, turn - 5, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    turns = text_turns(spark, rng.sample(rows, len(rows)))
    formatted = format_conversations(turns, PartVisitor(template), turns_per_segment=16)

    digests = conversation_digests(formatted, template)
    assert collect_rows(digests.drop("formatted_chars")) == [
        (conv_id, *compute_digest(messages))
        for conv_id, messages in enumerate(conversations)
    ]
    assert formatted.agg(F.max("n_turns")).first()[0] == 16
    assert not any(
        node in explain_plan(digests) for node in ("Python", "InArrow", "Pandas")
    )


def test_nulls_ties_and_duplicates_are_ordered_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 10**12, None, None),
    ]
    turns = text_turns(spark, [*rows, (None, 0, "assistant", None)])
    expected_turns = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "last"),
    ]
    digests = collect_rows(conversation_digests(format_conversations(turns)))
    assert digests == [
        (None, *compute_digest([("assistant", "")]), 29),
        (1, *compute_digest(expected_turns), 123),
    ]
    assert conversation_digests(format_conversations(turns.limit(0))).isEmpty()


def test_duplicate_rows_with_null_id_and_turn_are_split_into_segments(spark):
    turns = text_turns(
        spark,
        [(None, None, "user", "again")] * 25
        + [(1, 0, "user", "a"), (1, 999, "user", "b")],
    )
    actual = collect_rows(
        format_conversations(turns, turns_per_segment=10),
        "conv_id",
        "segment",
        "n_turns",
    )
    assert actual == [(None, 0, 10), (None, 1, 10), (None, 2, 5), (1, 0, 2)]


def test_rejects_control_string_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="reversibly"):
        ChatTemplate(turn_end="###")
