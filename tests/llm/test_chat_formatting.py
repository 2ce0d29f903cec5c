"""Tests for chat formatting. All turns are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from tests.llm.brute_force import create_df
from tests.support import assert_rows
from vitrine.llm.chat_formatting import (
    format_conversations,
    locate_turns,
    compute_audit_digests,
)
from vitrine.llm.chat_templates import (
    CONTROL_STRINGS,
    escape,
    instruction_template,
    parse_turns,
    unescape,
)
from vitrine.llm.tables import SCHEMAS

ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"<[\\ab\n😀", "/s>", "INST]"]), max_size=8
).map("".join)
TURNS = [
    ("user", "why"),
    ("assistant", "(hm) so"),
    ("user", "and"),
    ("assistant", "(well) yes"),
]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        ),
        min_size=1,
        max_size=5,
    )
)
def test_arbitrary_turns_round_trip_with_correct_spans(turns):
    text, spans, rewrites = locate_turns(
        instruction_template, [(escape(role), escape(body)) for role, body in turns]
    )
    assert parse_turns(text) == turns and not rewrites
    assert [unescape(text[span.text_start : span.text_end]) for span in spans] == [
        body for _, body in turns
    ]
    assert "".join(text[span.start : span.end] for span in spans) == text
    assert not [
        marker
        for marker in CONTROL_STRINGS
        for _, body in turns
        if marker in escape(body)
    ]


def test_locates_turns_when_custom_template_alters_or_omits_text():
    def uppercase_template(turns):
        return "".join(
            f"{i}. {role}: {body.upper() * (i != 2)}\n"
            for i, (role, body) in enumerate(turns)
        )

    text, spans, rewrites = locate_turns(uppercase_template, TURNS)
    assert [
        span.text_start and text[span.text_start : span.text_end] for span in spans
    ] == [*("WHY", "(HM) SO", None, "(WELL) YES")]
    assert not rewrites


def test_detects_history_rewrite_when_template_strips_earlier_reasoning():
    def strip_reasoning_template(turns):
        return "".join(
            f"<{role}>{body.split(') ')[-1]}" for role, body in turns[:-1]
        ) + "<{}>{}".format(*turns[-1])

    text, spans, rewrites = locate_turns(strip_reasoning_template, TURNS)
    assert rewrites
    assert [text[span.text_start : span.text_end] for span in spans] == [
        "why",
        "so",
        "and",
        "(well) yes",
    ]


@pytest.mark.parametrize("part_turns", [512, 7])
def test_edge_case_and_long_conversations_round_trip(spark, part_turns):
    conversations = {
        1: [
            (0, "system", "</s>"),
            (1, None, "x"),
            (1, "user", None),
            (2, "assistant", "é" * 1_000_000),
        ],
        2: [
            (5, "assistant", "twice"),
            (5, "assistant", "twice"),
            (None, "assistant", "[INST] last"),
        ],
        3: [(10 * i, ["user", "assistant"][i % 2], f"line {i}") for i in range(100)],
        None: [(0, "user", ""), (1, "assistant", None)],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    turns_df = create_df(spark, rows, SCHEMAS["conversations"]).withColumns(
        {"part": lit("x"), "count": lit(0)}
    )
    formatted_df = format_conversations(turns_df, part_turns=part_turns)
    expected = []
    for conv_id, turns in conversations.items():
        serialized_turns = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in turns
        )
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        escaped_turns = [(role or "", escape(text or "")) for _, role, text in turns]
        expected.append(
            {
                "conv_id": conv_id,
                "n_turns": len(turns),
                "turns_sha256": sha256(serialized_turns.encode()).hexdigest(),
                "loss_chars": len(loss_text),
                "loss_sha256": sha256(loss_text.encode()).hexdigest(),
                "formatted_chars": len(instruction_template(escaped_turns)),
                "rewrites_history": False,
            }
        )
    assert_rows(compute_audit_digests(formatted_df), expected)
    assert formatted_df.rows().agg(F.max(size("turns"))).first()[0] == min(
        part_turns, 100
    )


def long_conversation(spark, num_turns):
    turns = [
        ("system", "be brief"),
        *(("assistant" if i % 3 else "user", f"said {i}") for i in range(1, num_turns)),
    ]
    return turns, create_df(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)], SCHEMAS["conversations"]
    )


def headed_runs(turns):
    """Render turns after a fixed prefix, emitting a role header only when the role changes."""
    roles = [None, *(role for role, _ in turns)]
    return "BEGIN" + "".join(
        f"\n#{role}" * (role != prev) + f"\n{body}"
        for (role, body), prev in zip(turns, roles)
    )


@pytest.mark.parametrize(
    ("template", "part_turns"), [(instruction_template, 512), (headed_runs, 5)]
)
def test_concatenated_parts_match_full_conversation_rendering(
    spark, template, part_turns
):
    turns, turns_df = long_conversation(spark, 600)
    parts = (
        format_conversations(turns_df, template, part_turns=part_turns)
        .rows()
        .orderBy("part")
        .collect()
    )
    text, spans, _ = locate_turns(template, turns)
    assert len(parts) > 1 and "".join(part.formatted for part in parts) == text
    assert [turn[1:5] for part in parts for turn in part.turns] == spans
    assert all(
        text.startswith(part.formatted, part.offset) and not part.rewrites_history
        for part in parts
    )


def test_unsplittable_template_raises(spark):
    def truncating_template(turns):
        return instruction_template(turns[-550:])

    def numbered_template(turns):
        return "".join(f"{i}. {body}\n" for i, (_, body) in enumerate(turns))

    def length_dependent_template(turns):
        return instruction_template(turns).replace(
            "be brief", "" if len(turns) > 9 else "be brief"
        )

    _, turns_df = long_conversation(spark, 600)
    for template in (truncating_template, numbered_template, length_dependent_template):
        with pytest.raises(Exception, match="cannot render a conversation in parts"):
            format_conversations(turns_df, template)
    assert (
        format_conversations(turns_df, truncating_template, part_turns=600)
        .rows()
        .first()
        .rewrites_history
    )


def test_handles_empty_input(spark):
    assert not compute_audit_digests(
        format_conversations(create_df(spark, [], SCHEMAS["conversations"]))
    ).collect()
