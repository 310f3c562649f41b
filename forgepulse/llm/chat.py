"""Chat formatting: render conversations through a compiled template, with their loss masks."""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from forgepulse.llm.templates import (
    RenderBuffer,
    Renderer,
    Turn,
    compile_template,
    unescape,
)

INSTRUCT_TEMPLATE = """
{{- bos }}
{%- for message in messages %}
  {%- if message.role == "user" %}
    {{- "[INST] " + message.content + " [/INST]" }}
  {%- elif message.role == "assistant" %}
    {{- "[REPLY] " }}{% generation %}{{ message.content }}{% endgeneration %}{{ eos }}
  {%- else %}
    {{- "[ROLE]" + message.role + "[/ROLE] " + message.content + eos }}
  {%- endif %}
{%- endfor -%}
"""
INSTRUCT_SPECIAL_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[REPLY]",
    "[ROLE]",
    "[/ROLE]",
)

_INSTRUCT_TURN_PATTERN = re.compile(
    r"(?:\[(INST|REPLY)\]|\[ROLE\](.*?)\[/ROLE\]) (.*?)(?: \[/INST\]|</s>)", re.DOTALL
)
_ROLE_BY_MARKER = {"INST": "user", "REPLY": "assistant"}
_SEGMENT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_ROWS_PER_BATCH = 64


def compile_instruct_template() -> Renderer:
    """Compile the built-in template, whose loss mask covers only assistant content."""
    return compile_template(
        INSTRUCT_TEMPLATE, {"bos": "<s>", "eos": "</s>"}, INSTRUCT_SPECIAL_TOKENS
    )


def format_conversations(
    conversations: DataFrame,
    render: Renderer,
    max_turns: int = 1024,
    max_chars: int = 1 << 20,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` with a compiled template.

    Each output row is a conversation segment with its ``text``, its ``loss_spans`` as code point
    offsets, and the position of its ``first_turn``. A typical conversation fits in one segment.
    A new segment starts every ``max_turns`` turn numbers, possibly on another executor, and after
    the turn that reaches ``max_chars``. Concatenating them in order gives the full rendering.

    Null roles and texts become empty strings, and long texts are never split or truncated. Null
    turns sort last, ties are broken by role and text, and duplicate rows render as repeated turns.
    Rows with a null id form one conversation. Empty input gives empty output, and other columns
    are ignored.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long"),
        F.expr(f"CAST(turn AS long) DIV {max_turns}").alias("part"),
        F.col("turn").cast("long"),
        F.coalesce(F.make_valid_utf8("role"), F.lit("")).alias("role"),
        F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text"),
    )
    conv_window = Window.partitionBy("conv_id")
    running_count = F.sum("count").over(conv_window.orderBy(F.asc_nulls_last("part")))
    headers = (
        turns.groupBy("conv_id", "part")
        .count()
        .withColumns(
            {
                "before": running_count - F.col("count"),
                "total": F.sum("count").over(conv_window),
            }
        )
        .drop("count")
    )

    def render_segments(rows: Iterable[tuple]) -> Iterator[tuple]:
        # Each part starts with a header row: its turn offset and the conversation's turn count.
        for (conv_id, _), part_rows in groupby(rows, itemgetter(0, 1)):
            *_, first_turn, total_turns = next(part_rows)
            buffer = RenderBuffer()
            for position, (_, _, _, role, text, _, _) in enumerate(
                part_rows, first_turn
            ):
                if buffer.length >= max_chars:
                    yield conv_id, first_turn, "".join(buffer.parts), buffer.loss_spans
                    buffer, first_turn = RenderBuffer(), position
                render(Turn(role, text, position, total_turns), buffer)
            yield conv_id, first_turn, "".join(buffer.parts), buffer.loss_spans

    sort_keys = [F.asc_nulls_last(name) for name in ("total", "turn", "role", "text")]
    parts = (
        turns.unionByName(headers, allowMissingColumns=True)
        .repartition("conv_id", "part")
        .sortWithinPartitions("conv_id", "part", *sort_keys)
    )
    return _stream_rows(parts, render_segments, _SEGMENT_SCHEMA)


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and original text of each turn rendered by the built-in template."""
    for marker, role, content in _INSTRUCT_TURN_PATTERN.findall(text):
        yield _ROLE_BY_MARKER.get(marker) or unescape(role), unescape(content)


def audit_conversations(segments: DataFrame) -> DataFrame:
    """Parse the built-in template's output and compute digests to validate it against the source.

    Returns one row per conversation: ``n_turns``; ``turns_sha256`` over each role and text, both
    newline-terminated; ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans;
    and ``formatted_chars``. Hashing is sequential, so segments are streamed one at a time.
    """

    def summarize_conversations(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, conversation in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = n_chars = 0
            for _, _, text, spans in conversation:
                n_chars += len(text)
                for role, content in parse_turns(text):
                    n_turns += 1
                    turns_hash.update(f"{role}\n{content}\n".encode())
                for span in spans:
                    target = unescape(text[span["start"] : span["end"]])
                    loss_chars += len(target)
                    loss_hash.update(target.encode())
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars

    partitioned = segments.select(_SEGMENT_SCHEMA.names).repartition("conv_id")
    return _stream_rows(
        partitioned.sortWithinPartitions("conv_id", "first_turn"),
        summarize_conversations,
        _SUMMARY_SCHEMA,
    )


def _stream_rows(
    df: DataFrame,
    transform: Callable[[Iterable[tuple]], Iterator[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition's rows through a generator, keeping one batch in memory at a time."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_rows = transform(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        while rows := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    return df.mapInArrow(transform_batches, from_arrow_schema(schema))
