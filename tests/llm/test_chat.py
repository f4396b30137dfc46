"""Tests for chat formatting. All chat turns are synthetic."""

import random
from hashlib import sha256
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardwarden.llm.chat import (
    format_conversations,
    formatted_text,
    digest_conversations,
)
from cardwarden.llm.chat_templates import INSTRUCT, Role, Template
from tests.llm.corpus import read_sample_rows
from tests.support.results import assert_same_rows
from tests.support.tables import create_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*INSTRUCT.controls, *"\\<>[]/s\n😀", "INST", "SYS", "user"])
).map("".join)


def reference_digests(rows):
    def sort_key(row):
        return str(row[0]), row[1] is None, row[1] or 0, row[2], row[3]

    sorted_rows = sorted(
        ((conv, turn, role or "", text or "") for conv, turn, role, text in rows),
        key=sort_key,
    )
    for conv_id, turns in groupby(sorted_rows, key=lambda row: row[0]):
        turns = [row[2:] for row in turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(INSTRUCT.roles)) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        ),
        max_size=4,
    )
)
def test_escaping_prevents_turn_injection_via_text_or_role(turns):
    assert not any(
        control in INSTRUCT.escape(text)
        for _, text in turns
        for control in INSTRUCT.controls
    )
    formatted = "".join(
        segment for turn in turns for segment, _ in INSTRUCT.segments(*turn)
    )
    assert list(INSTRUCT.parse(formatted)) == turns


def test_formats_segments_with_loss_flags(spark):
    turns = create_df(
        spark, TURNS_SCHEMA, [(1, 1, "assistant", "a</s>"), (1, 0, "user", "q\\")]
    )
    (part,) = format_conversations(turns).withColumn("text", formatted_text()).collect()
    assert part.text == "[INST]q\\\\[/INST]<s>a<\\/s></s>"
    assert [segment.text for segment in part.segments if segment.loss] == ["a<\\/s>"]
    assert (part.first_turn, part.is_last, part.faults) == (0, True, [])


@pytest.mark.parametrize("part_turns", [1024, 1])
def test_reports_role_sequence_errors_within_and_across_parts(spark, part_turns):
    cases = {
        "system user assistant tool tool assistant": [],
        "assistant": [(0, "bad_start")],
        "user user assistant system user": [
            (1, "out_of_order"),
            (3, "out_of_order"),
            (4, "unfinished"),
        ],
        "user critic assistant": [(1, "unknown_role")],
    }
    rows = [
        (conv_id, 10 * turn, role, "x")
        for conv_id, roles in enumerate(cases)
        for turn, role in enumerate(roles.split())
    ]
    parts = format_conversations(
        create_df(spark, TURNS_SCHEMA, rows), part_turns=part_turns
    )
    errors = parts.selectExpr("conv_id", "inline(faults)")
    assert_same_rows(
        errors,
        [
            (conv_id, *error)
            for conv_id, expected in enumerate(cases.values())
            for error in expected
        ],
    )


def test_edge_case_and_long_conversations_round_trip(spark, sample_dir):
    rows = [
        tuple(row.values()) for row in read_sample_rows(sample_dir, "conversations")
    ]
    rows += [
        (-1, turn, ("user", "assistant")[turn % 2], f"[INST]{turn}")
        for turn in range(-500, 2_500)
    ]
    rows += [(-2, None, "user", "last"), (-2, 0, None, None), (-2, 0, "assistant", "")]
    rows += [(-2, 1, "assistant", "b")] * 2
    rows += [(None, 0, "assistant", "</s>\\" * 100_000), (None, 1, "[TEXT]", "x")]
    random.Random(1).shuffle(rows)
    turns = create_df(spark, TURNS_SCHEMA, rows).selectExpr(
        "*", "0 as range", "0 as before", "0 as is_last"
    )
    parts = format_conversations(turns, part_turns=64, part_chars=5_000)
    assert parts.selectExpr("max(size(segments))").first()[0] <= 3 * 128
    assert_same_rows(
        digest_conversations(parts).drop("formatted_chars", "first_fault"),
        reference_digests(rows),
    )


def test_custom_template_can_include_end_of_turn_token_in_loss(spark):
    roles = {
        "q": Role("<|q|>", "<|end|>", ("a",)),
        "a": Role("<|a|>", "<|end|>", (), loss=True, may_end=True),
    }
    template = Template(
        roles,
        ("q",),
        ("<|role|>", "<|text|>", "<|end|>"),
        reserved=("<|pad|>",),
        loss_on_closer=True,
    )
    (part,) = format_conversations(
        create_df(spark, TURNS_SCHEMA, [(1, 0, "q", "?"), (1, 1, "a", "<|pad|>")]),
        template,
    ).collect()
    assert (
        "".join(segment.text for segment in part.segments if segment.loss)
        == "<\\|pad|><|end|>"
    )


def test_rejects_control_tokens_that_can_overlap():
    with pytest.raises(ValueError, match="can overlap"):
        Template({"q": Role("###", "<end>", ())}, ("q",), INSTRUCT.other)


def test_empty_input_returns_no_rows(spark):
    assert (
        digest_conversations(
            format_conversations(create_df(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )
