"""All chat turns in these tests are synthetic."""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stockwright.llm.chat import digest_conversations, format_conversations
from stockwright.llm.chat_template import ChatTemplate
from tests.llm.corpus import make_dataframe, add_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
FRAGMENTS = "< [ \\ /s> s> INST] |turn|> <|text|> </s> [/INST] assistant \n é 😀".split(
    " "
)
adversarial_text = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


def assemble(template, conversations):
    batch = pa.array(
        [[("", "")], *conversations],
        pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
    )
    return [array.to_pylist() for array in template.assemble(batch[1:])]


@given(
    st.lists(
        st.lists(
            st.tuples(st.just("assistant") | adversarial_text, adversarial_text),
            max_size=4,
        ),
        min_size=1,
        max_size=4,
    )
)
def test_text_round_trips_without_control_token_injection(conversations):
    for turns, text, spans in zip(
        conversations, *assemble(TEMPLATE, conversations), strict=True
    ):
        assert TEMPLATE.parse(text) == turns
        assert [text.count(token) for token in ("<|turn|>", "<|text|>", "</s>")] == [
            len(turns)
        ] * 3
        assert not any(token in text for token in TEMPLATE.reserved)
        span_texts = [
            TEMPLATE.unescape(text[span["start"] : span["end"]]) for span in spans
        ]
        assert span_texts == [content for role, content in turns if role == "assistant"]


def test_custom_template_includes_closing_token_in_loss_span_and_preserves_other_text():
    template = ChatTemplate(
        "«go»", "«say»", "«end»", (), ("bot",), train_on_turn_close=True
    )
    assert assemble(template, [[("me", "a\\n<s>"), ("bot", "é")]]) == [
        ["«go»me«say»a\\n<s>«end»«go»bot«say»é«end»"],
        [[{"start": 34, "end": 40}]],
    ]


@pytest.mark.parametrize("reserved", ["<", "<|turn|>x", "<a<", "<\\x"])
def test_rejects_ambiguous_control_tokens(reserved):
    with pytest.raises(ValueError):
        ChatTemplate(reserved=(reserved,))


def test_formats_edge_case_rows_and_long_conversations_in_bounded_parts(spread_spark):
    ordered_turns = {
        1: [
            (-1, "system", None),
            (0, None, "?"),
            *[(0, "user", text) for text in "abb"],
            (None, "assistant", "</s>"),
        ],
        2: [(0, "assistant", "é" * 1_500_000), (1, "assistant", "")],
        3: [(n, "assistant", f"turn {n}") for n in range(500)]
        + [(500, "user", "again")] * 100,
        4: [(0, "user", "echo")] * 17,
        None: [(0, "user", "whose?")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in ordered_turns.items()
        for turn in reversed(turns)
    ]
    turns_df = add_conflicting_columns(
        make_dataframe(spread_spark, TURNS_SCHEMA, rows),
        "part",
        "id",
        "block",
        "entry",
        "loss_spans",
    )
    formatted_df = format_conversations(turns_df, part_turns=16)
    parts = formatted_df.collect()
    assert max(part.text.count("<|turn|>") for part in parts) == 16
    assert [part.conv_id for part in parts if part.is_whole] == [2]

    actual = {row.conv_id: row for row in digest_conversations(formatted_df).collect()}
    assert actual.keys() == ordered_turns.keys()
    for conv_id, turns in ordered_turns.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(text for _, role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        assert actual[conv_id][1:5] == (
            len(turns),
            digests[0],
            len(assistant_text),
            digests[1],
        )


def test_empty_input_returns_no_conversations(spark):
    assert (
        digest_conversations(
            format_conversations(make_dataframe(spark, TURNS_SCHEMA, []))
        ).count()
        == 0
    )


def test_splits_parts_by_byte_limit_and_assembles_each_part_once(spark):
    turns_df = make_dataframe(
        spark,
        TURNS_SCHEMA,
        [(1, n, "user", "x" * 600) for n in range(6)] + [(2, 0, "user", "x" * 5000)],
    )
    formatted_df = format_conversations(turns_df, part_bytes=1200)
    parts = [
        (part.conv_id, part.is_whole, part.text.count("<|turn|>"))
        for part in formatted_df.collect()
    ]
    assert sorted(parts) == [(1, False, 2)] * 3 + [(2, True, 1)]
    plan = (
        formatted_df.where("NOT is_whole")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("MapInArrow") == 1 and plan.index("MapInArrow") < plan.index(
        "Filter"
    )
