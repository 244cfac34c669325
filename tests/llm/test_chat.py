"""Tests for chat templates and formatting. All conversations are synthetic."""

import hashlib
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygrid.llm.chat.compiler import Template
from tallygrid.llm.chat.formats import INSTRUCT, parse_instruct
from tallygrid.llm.chat.formatting import audit_instruct, format_conversations
from tallygrid.llm.chat.syntax import Constant, Output, TemplateError
from tests.helpers import collect_sorted_rows

SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING"
MESSAGES = [{"role": "user", "text": " hi "}, {"role": "assistant", "text": "yes"}]
FRAGMENTS = [*INSTRUCT.control_strings, "\\", "<", "[", "/s>", "INST]", " ", "\n", "é"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "{{ messages[0].text | trim | upper }}{{ messages[-1]['role'] }}",
            "HIassistant",
        ),
        (
            "{% for m in messages %}{{ loop.index }}{{ ',' if not loop.last }}{% endfor %}",
            "1,2",
        ),
        (
            "{% if messages | length > 2 %}a{% elif messages %}b{% else %}c{% endif %}",
            "b",
        ),
        (
            "{{ 1 + 5 % 3 - -1 }} {{ 1 ~ 2 == '12' }} {{ 'x' not in ['a', 'b'] }}",
            "4 True True",
        ),
        ("{{ missing or messages[9] or 'none' }}{{ missing and 1 % 0 }}", "none"),
        (" a {{- '}}\\n' -}} \n b {#- note -#} c", " a}}\nbc"),
        ("{% set x = 1 %}{% if messages %}{% set x = 2 %}{% endif %}{{ x }}", "2"),
        ("{% set x = 1 %}{% if not messages %}{% set x = 2 %}{% endif %}{{ x }}", "1"),
        (
            "{% set x = 1 %}{% for x in [7, 8] %}{{ x }}{% set x = 0 %}{% endfor %}{{ x }}",
            "781",
        ),
        ("{{ messages['__class__'] }}{{ 'a'.upper }}{{ messages[0].items }}", ""),
    ],
)
def test_templates_render(source, expected):
    assert Template(source).render(MESSAGES).text == expected


@pytest.mark.parametrize(
    "source",
    [
        "{{ messages.__class__ }}",
        "{{ open('file') }}",
        "{{ 'a' | eval }}",
        "{{ 'a' * 9 }}",
        "{{ '%9s' % 'a' }}",
        "{% import 'os' %}",
        "{% for c in 5 %}{% endfor %}",
        "{% if true %}",
        "{% endif %}",
        "{{ }}",
        "{{ a",
        "{{ " + "(" * 2000 + " }}",
    ],
    ids=lambda source: source[:30],
)
def test_invalid_or_unsupported_syntax_raises_template_error(source):
    with pytest.raises(TemplateError):
        Template(source).render(MESSAGES)


def test_folds_constants_and_eliminates_dead_branches():
    source = "{{ bos ~ 'a' | upper }}{% if 1 + 1 == 3 %}{{ messages }}{% else %}b{% endif %}c"
    assert Template(source, {"bos": "<"}).tree == (Output(Constant("<Abc")),)


def test_generation_spans_use_code_points_and_optionally_include_eos():
    eos_format = replace(
        INSTRUCT, constants={**INSTRUCT.constants, "learn_to_stop": True}
    )
    messages = [{"role": "user", "text": "😀"}, {"role": "assistant", "text": "yes"}]
    default, with_eos = (
        chat_format.compile().render(messages) for chat_format in (INSTRUCT, eos_format)
    )
    assert default.text == with_eos.text == "<s>[INST] 😀 [/INST] yes</s>"
    assert (default.spans, with_eos.spans) == ([(20, 23)], [(20, 27)])


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        )
    )
)
def test_escaping_prevents_turn_injection(turns):
    messages = [
        {"role": INSTRUCT.escape(r), "text": INSTRUCT.escape(t)} for r, t in turns
    ]
    assert not any(
        c in message["text"] for message in messages for c in INSTRUCT.control_strings
    )
    assert parse_instruct(INSTRUCT.compile().render(messages).text) == turns


def test_partial_rendering_requires_single_loop_template():
    template = Template(
        "({% for m in messages %}{{ loop.index }}/{{ loop.length }} {% endfor %})"
    )
    parts = [template.render(MESSAGES, offset, 4).text for offset in (0, 2)]
    assert parts == ["(1/4 2/4 ", "3/4 4/4 )"]
    with pytest.raises(TemplateError, match="at once"):
        Template("{{ messages[0] }}{% for m in messages %}{% endfor %}").render(
            MESSAGES, 0, 4
        )


@pytest.mark.usefixtures("many_partitions")
def test_split_conversation_matches_unsplit_output(spark):
    rows = [
        (1, n // 2, ("user", "assistant")[n // 2 % 2], f"turn {n // 2}")
        for n in range(500)
    ]
    turns_df = spark.createDataFrame([*reversed(rows), (2, 0, "user", "short")], SCHEMA)
    unsplit_df, split_df = (
        format_conversations(turns_df, turns_per_part=size) for size in (500, 64)
    )
    parts = collect_sorted_rows(split_df)
    assert [row[:2] for row in parts] == [*((1, part) for part in range(8)), (2, 0)]
    assert (
        "".join(row[2] for row in parts[:-1]) == collect_sorted_rows(unsplit_df)[0][2]
    )
    assert [row[-1] for row in parts] == [False] * 8 + [True]
    assert collect_sorted_rows(audit_instruct(split_df)) == collect_sorted_rows(
        audit_instruct(unsplit_df)
    )


def test_edge_case_turns_round_trip_in_sort_order(spark):
    ordered_turns = [
        (0, None, None),
        (0, "system", "</s>[INST] ok [/INST]"),
        (1, "assistant", "a<\\/s>"),
        (1, "assistant", "a<\\/s>"),
        (2, "assistant", None),
        (None, "assistant", "long " * 100_000),
    ]
    rows = [
        (conv_id, *turn) for conv_id in (None, 4) for turn in reversed(ordered_turns)
    ]
    turns_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'extra' AS part", "1 AS total"
    )
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    loss_text = "".join(
        text or "" for _, role, text in ordered_turns if role == "assistant"
    )
    turns_hash, loss_hash = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    audit_df = audit_instruct(format_conversations(turns_df)).drop("formatted_chars")
    assert collect_sorted_rows(audit_df) == [
        (i, 6, turns_hash, len(loss_text), loss_hash) for i in (None, 4)
    ]


def test_empty_input_returns_no_conversations(spark):
    assert audit_instruct(
        format_conversations(spark.createDataFrame([], SCHEMA))
    ).isEmpty()
