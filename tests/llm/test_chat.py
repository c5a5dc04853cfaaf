"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import ODD_TEXTS, index_by_id, create_df
from tillhouse.llm.chat import ChatTemplate, format_conversations
from tillhouse.llm.chat_audit import conversation_digests
from tillhouse.session import temporary_settings

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    "\\",
    "#",
    "### ",
    "### assistant: ",
    ":",
    " ",
    "</turn>",
    "</turn",
    ">",
    "\n",
    "é😀",
]
CONTENTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6).map("".join)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def format_turns(turns, template=ChatTemplate()):
    def escape(content, *extra_delimiters):
        return template.escape(pa.array([content]), *extra_delimiters)[0].as_py()

    return "".join(
        f"### {escape(role, ': ')}: {escape(text)}</turn>\n" for role, text in turns
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.tuples(CONTENTS, CONTENTS), max_size=3))
def test_escaping_prevents_turn_injection(turns):
    assert ChatTemplate().parse(format_turns(turns)) == turns
    assert (
        format_turns(turns).count("### ")
        == format_turns(turns).count("</turn>")
        == len(turns)
    )


def test_loss_mask_covers_assistant_text_with_code_point_offsets(spark):
    rows = [(1, 1, "assistant", "ok </turn>", 7, "k"), (1, 0, "user", "é😀", 8, "k")]
    (row,) = format_conversations(
        create_df(spark, rows, f"{TURNS_SCHEMA}, part int, key string")
    ).collect()
    assert row.text == "### user: é😀</turn>\n### assistant: ok </turn\\></turn>\n"
    assert [row.text[start:end] for start, end in row.loss_spans] == ["ok </turn\\>"]
    assert (row.part, row.n_parts, row.n_turns) == (0, 1, 2)


@pytest.mark.parametrize("turns_per_part", [4096, 16])
def test_turns_round_trip_across_batches_and_parts(spread_spark, turns_per_part):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "a: b", None]
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=5)) for _ in range(400)] + ODD_TEXTS
    ids = [0] * 40 + [None] * 10 + list(range(1, 60))
    rows = [
        (rng.choice(ids), rng.choice([None, *range(9)]), rng.choice(roles), t)
        for t in texts
    ]
    rows += rows[:30]
    expected = defaultdict(list)
    filled_rows = [
        (c, 99 if n is None else n, role or "", text or "") for c, n, role, text in rows
    ]
    for conv_id, _, role, text in sorted(filled_rows, key=lambda row: row[1:]):
        expected[conv_id].append((role, text))

    with temporary_settings(
        spread_spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        turns_df = create_df(spread_spark, rows, TURNS_SCHEMA)
        formatted_df = format_conversations(turns_df, turns_per_part=turns_per_part)
        parts = formatted_df.collect()
        digests = index_by_id(conversation_digests(formatted_df))
    assert max(part.n_turns for part in parts) <= turns_per_part
    assert digests.keys() == expected.keys()
    for conv_id, turns in expected.items():
        conv_parts = sorted(
            (part.part, part.text) for part in parts if part.conv_id == conv_id
        )
        assert "".join(text for _, text in conv_parts) == format_turns(turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        turns_hash = sha256("".join(f"{role}\n{text}\n" for role, text in turns))
        digest = (
            len(turns),
            turns_hash,
            len(assistant_text),
            sha256(assistant_text),
            len(format_turns(turns)),
        )
        assert digests[conv_id][1:] == digest


def test_empty_input_returns_no_conversations(spark):
    assert (
        conversation_digests(
            format_conversations(create_df(spark, [], TURNS_SCHEMA))
        ).count()
        == 0
    )


@pytest.mark.parametrize("closing", ["|", "a\\b", "@@", "### end", " end"])
def test_rejects_unparseable_template(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)
