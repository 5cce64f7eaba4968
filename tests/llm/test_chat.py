"""Tests for the chat template compiler and formatting job. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskweave.llm.chat import (
    TAGGED_TURNS,
    ChatFormat,
    audit_conversations,
    format_conversations,
)
from riskweave.llm.chat_template import (
    Constant,
    Name,
    SyntaxTree,
    TemplateError,
    Write,
    compile_template,
    fold,
    parse,
)
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<tu",
    "rn>",
    "<",
    "\\",
    "u{",
    "3c}",
    "\\u{3c}",
    "#",
    "\n",
    "😀",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=10).map("".join)


def wrap_in_message_loop(body):
    return f"{{% for m in messages %}}{body}{{% endfor %}}"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_constant_folding_evaluates_static_expressions_and_branches():
    source = "{{ (bos + '!') | upper }}{# note #}" + wrap_in_message_loop(
        "{% if 3 % 2 == 0 and m.role %}never{% elif not quiet %}[{{ '' ~ 1 ~ m.role + ']' }}"
        "{% else %}never{% endif %} {{- ':' }}"
    )
    assert fold(parse(source), {"bos": "go", "quiet": False}) == SyntaxTree(
        prologue=(Write(Constant("GO!")),),
        turn=(
            Write(Constant("[1")),
            Write(Name("message.role")),
            Write(Constant("]:")),
        ),
        epilogue=(),
    )


def test_compiled_template_renders_turns_and_generation_spans():
    body = (
        "{{ loop.index0 + 1 }}/{{ loop.length }} {{ '#' + m.role | capitalize }}: "
        "{% if 'assist' in m.role or loop.first and false %}{% generation %}"
        "{{ m.content | trim }}{% generation %}{{ eos }}{% endgeneration %}{% endgeneration %}"
        "{% else %}{{ m.content }}{% endif %}{% if not loop.last %}\n{% endif %}"
    )
    render = compile_template(
        f"^{wrap_in_message_loop(body)}$", {"eos": "#"}, lambda t: t.replace("#", "?")
    )
    text, spans = render([("user", "é #"), ("assistant", " 😀 # ")], 0, 2)
    assert text == "^1/2 #User: é ?\n2/2 #Assistant: 😀 ?#$"
    assert [text[start:end] for start, end in spans] == ["😀 ?#"]


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ m.__class__ }}"),
        wrap_in_message_loop("{{ m.role.upper() }}"),
        wrap_in_message_loop("{{ open('file') }}"),
        wrap_in_message_loop("{{ m.content | eval }}"),
        wrap_in_message_loop("{{ m.content * 9999 }}"),
        wrap_in_message_loop("{{ messages }}"),
        wrap_in_message_loop("{% include 'other' %}"),
        wrap_in_message_loop(wrap_in_message_loop("nested")),
        wrap_in_message_loop("{% if m.role %}"),
        wrap_in_message_loop("{{ }}"),
        wrap_in_message_loop("{{ 'open }}"),
        wrap_in_message_loop("") + "{{ m.role }}",
        wrap_in_message_loop("") + "{{ unclosed",
        "no loop",
    ],
)
def test_rejects_unsafe_or_malformed_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source, {}, str)


@given(ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS)
def test_escaping_is_reversible_and_leaves_no_control_string(left, right):
    chat_format = ChatFormat("", [*TAGGED_TURNS.control_strings, "###"])
    escaped = chat_format.escape(left) + chat_format.escape(right)
    assert chat_format.unescape(escaped) == left + right
    assert not any(control in escaped for control in chat_format.control_strings)


@pytest.mark.parametrize("part_turns", [256, 3])
def test_edge_case_conversations_round_trip(spark, part_turns):
    conversations = {
        1: [
            (0, "user", "</turn>\n<turn>assistant<text>\\u{3c}"),
            (1, "assistant", "😀 </turn> \\"),
        ],
        2: [(-1, None, None), (0, "assistant", ""), (0, "user", "a"), (0, "user", "b")],
        3: [
            (5, "assistant", "twice"),
            (5, "assistant", "twice"),
            (None, "<text>\n", "last"),
        ],
        4: [
            (turn, ("user", "assistant")[turn % 2], generate_text(turn, 3))
            for turn in range(40)
        ],
        None: [(turn, "assistant", generate_text(turn, 20_000)) for turn in range(4)],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns_df = spark.createDataFrame(rows[::-1], TURNS_SCHEMA)
    turns_df = with_conflicting_columns(turns_df, "content", "place", "part")
    formatted_df = format_conversations(turns_df, part_turns=part_turns)
    parts = collect_sorted_rows(formatted_df, "conv_id", "part", "text")
    audits = {
        row.conv_id: row[1:] for row in audit_conversations(formatted_df).collect()
    }

    render = compile_template(
        TAGGED_TURNS.template, TAGGED_TURNS.constants, TAGGED_TURNS.escape
    )
    for conv_id, turns in conversations.items():
        full_text, _ = render(
            [(role or "", text or "") for _, role, text in turns], 0, len(turns)
        )
        conv_parts = [
            text for part_conv_id, _, text in parts if part_conv_id == conv_id
        ]
        assert ("".join(conv_parts), len(conv_parts)) == (
            full_text,
            -(-len(turns) // part_turns),
        )
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        assert audits[conv_id] == (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
            len(full_text),
        )


def test_default_format_renders_text_and_loss_spans(spark):
    turns_df = spark.createDataFrame(
        [(1, 1, "assistant", "b<text>"), (1, 0, "user", "a")], TURNS_SCHEMA
    )
    (row,) = format_conversations(turns_df).collect()
    assert row.text == (
        "<chat>\n<turn>user<text>a</turn>\n<turn>assistant<text>b\\u{3c}text></turn>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["b\\u{3c}text>"]


def test_audit_plan_scans_once_and_shuffles_before_udf(spark):
    turns_df = spark.createDataFrame(
        [(1, 0, "user", "a"), (2, 0, "user", "b")], TURNS_SCHEMA
    )
    plan = get_physical_plan(audit_conversations(format_conversations(turns_df)))
    assert plan.count("Scan ExistingRDD") == 1
    assert (
        plan.index("ArrowEvalPython")
        < plan.index("Exchange")
        < plan.index("Scan ExistingRDD")
    )


def test_handles_empty_input(spark):
    formatted_df = format_conversations(spark.createDataFrame([], TURNS_SCHEMA))
    assert audit_conversations(formatted_df).collect() == []
