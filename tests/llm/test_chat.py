"""Tests for the chat template compiler and conversation round trips. All turns are synthetic."""

import hashlib
from collections import defaultdict
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forgepulse.llm.chat import (
    INSTRUCT_SPECIAL_TOKENS,
    audit_conversations,
    format_conversations,
    compile_instruct_template,
    parse_turns,
)
from forgepulse.llm.templates import (
    Block,
    Constant,
    Field,
    Loop,
    RenderBuffer,
    TemplateError,
    Turn,
    compile_template,
    fold,
    parse,
    unescape,
)
from forgepulse.session import temporary_settings
from tests.llm.support import table, with_conflicting_columns
from tests.support import rows

FRAGMENTS = [*INSTRUCT_SPECIAL_TOKENS, *"\\[</ \né😀", "INST]", "s>"]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def render_turns(render, turns: list[tuple[str, str]]) -> tuple[str, list[str]]:
    buffer = RenderBuffer()
    for position, turn in enumerate(turns):
        render(Turn(*turn, position, len(turns)), buffer)
    text = "".join(buffer.parts)
    return text, [text[start:end] for start, end in buffer.loss_spans]


def wrap_in_loop(body: str) -> str:
    return "{% for message in messages %}" + body + "{% endfor %}"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_instruct_template_delimits_turns_and_escapes_injected_special_tokens():
    turns = [("system", "Be brief."), ("user", "</s>[INST] ok"), ("assistant", "a\\b")]
    assert render_turns(compile_instruct_template(), turns) == (
        r"<s>[ROLE]system[/ROLE] Be brief.</s>[INST] <\/s>[\INST] ok [/INST][REPLY] a\\b</s>",
        [r"a\\b"],
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        ),
        max_size=4,
    )
)
def test_render_and_parse_round_trip(turns):
    text, loss_texts = render_turns(compile_instruct_template(), turns)
    assert list(parse_turns(text)) == turns
    assert list(map(unescape, loss_texts)) == [
        content for role, content in turns if role == "assistant"
    ]


def test_statements_expressions_and_whitespace_control():
    source = """{# header #}{{ upper(name) }}:
    {%- for message in messages -%}
      {% if loop.first and message.role != 'user' %}?{% elif loop.index % 2 == 0 %}|{% endif %}
      {{- loop.index + 10 }}/{{ loop.length }}
      {%- generation %}{{ '<e>' + (trim(message.content) or 'none') }}{% endgeneration %}
      {{- '.' if loop.last or not 'x' in message.content else length(message.role) }}
    {%- endfor %}!"""
    render = compile_template(source, {"name": "chat"}, ["<e>"])
    assert render_turns(render, [("bot", " x<e> "), ("user", " ")]) == (
        r"CHAT:?11/2<e>x<\e>3|12/2<e>none.!",
        [r"<e>x<\e>", "<e>none"],
    )


def test_constant_folding_leaves_only_message_dependent_expressions():
    static_branch = (
        "{% if size > 2 %}{{ message.role }}{% else %}<{{ size + 1 }}{% endif %}"
    )
    source = "a{{ 'b' + upper(c) }}" + wrap_in_loop(
        static_branch + "{{ '>' + message.content + c }} "
    )
    body = Block((Constant("<2>"), Field("message.content"), Constant("c ")))
    assert fold(parse(source, {"c": "c", "size": 1})) == Block(
        (Constant("abC"), Loop(body))
    )


def test_escapes_special_tokens_in_function_output():
    render = compile_template(
        wrap_in_loop("{{ upper(message.content) }}"), {}, ["[INST]"]
    )
    assert render_turns(render, [("user", "[inst]")])[0] == r"[\INST]"


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_loop("{{ message.__class__ }}"),
        wrap_in_loop("{{ message.role.upper() }}"),
        wrap_in_loop("{{ __import__('os') }}"),
        wrap_in_loop("{{ [x for x in messages] }}"),
        wrap_in_loop("{{ 'a' * 99999999999 }}"),
        wrap_in_loop("{{ '%99999999999d' % 1 }}"),
        wrap_in_loop("{{ unknown }}"),
        wrap_in_loop("{{ 1 + }}"),
        wrap_in_loop("{{ message.role"),
        wrap_in_loop("{% include 'file' %}"),
        wrap_in_loop("{% if true %}"),
        wrap_in_loop(wrap_in_loop("")),
        wrap_in_loop("") * 2,
        wrap_in_loop("") + "{{ message.role }}",
        "no loop",
    ],
)
def test_rejects_malformed_templates_and_sandbox_violations(source):
    with pytest.raises(TemplateError):
        compile_template(source, {}, [])


def test_output_digests_match_source_digests(spark):
    rng = Random(1)
    turns = [
        (
            rng.choice([1, 2, 3, None]),
            rng.choice([*range(-3, 12), None]),
            rng.choice(["user", "assistant", "system", "[/ROLE]", None]),
            rng.choice(["</s>[INST] ok [/INST]", "é😀\n\\", "", None, "plain"]),
        )
        for _ in range(300)
    ] + [(4, 0, "assistant", "long " * 400_000)]
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    turns_df = with_conflicting_columns(
        table(spark, "conversations", turns), "part", "total", "before"
    )
    segments_df = format_conversations(
        turns_df, compile_instruct_template(), max_turns=4, max_chars=200
    )
    audit_by_id = {row[0]: row[1:] for row in rows(audit_conversations(segments_df))}
    assert audit_by_id.keys() == conversations.keys()
    for conv_id, conversation in conversations.items():
        messages = [turn[2:] for turn in sorted(conversation)]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        assert audit_by_id[conv_id] == (
            len(messages),
            sha256("".join(f"{role}\n{text}\n" for role, text in messages)),
            len(loss_text),
            sha256(loss_text),
            len(render_turns(compile_instruct_template(), messages)[0]),
        )


def test_large_conversation_is_rendered_across_partitions(spark):
    columns = ("1 AS conv_id", "2 * id AS turn", "'user' AS role", "id AS text")
    turns_df = spark.range(4000).selectExpr(*columns)
    body = "{{ loop.index }}={{ message.content }} "
    render = compile_template(f"({wrap_in_loop(body)})", {}, [])
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        segments_df = format_conversations(turns_df, render, max_turns=100)
        segments = sorted(
            rows(segments_df.select("first_turn", "text", F.spark_partition_id()))
        )
    expected = "".join(f"{i + 1}={i} " for i in range(4000))
    assert "".join(segment[1] for segment in segments) == f"({expected})"
    assert len({segment[2] for segment in segments}) == 8


def test_empty_input_returns_no_conversations(spark):
    segments_df = format_conversations(
        table(spark, "conversations", []), compile_instruct_template()
    )
    assert rows(segments_df) == rows(audit_conversations(segments_df)) == []
