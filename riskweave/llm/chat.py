"""Render conversations as training text, with character spans for loss masking."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from riskweave.llm.chat_template import compile_template
from riskweave.llm.corpus import sanitize_text, with_struct_fields
from riskweave.llm.ragged import split_batches_by_bytes
from riskweave.operators.ordering import ROW_NUMBER, sort_rows
from riskweave.storage import checkpoint_columnar

_ESCAPE_PREFIX = "\\u{"
_ESCAPE_PATTERN = re.compile(r"\\u\{([0-9a-f]+)\}")
_TURN_ORDER = ["is_unnumbered", "turn", "role", "content"]

_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_RENDERED_TYPE = pa.struct({"text": pa.string(), "loss_spans": pa.list_(_SPAN_TYPE)})
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatFormat:
    """A chat template (see `chat_template`) and the control strings reserved for it.

    Attributes:
        turn_pattern: Regex with two groups that capture the role and content of a formatted
            turn. Only required by `audit_conversations`.
    """

    template: str
    control_strings: Sequence[str]
    constants: Mapping[str, str | int | bool] = field(default_factory=dict)
    turn_pattern: str | None = None

    def escape(self, text: str) -> str:
        r"""Escape the first character of every control string, e.g. `<` becomes `\u{3c}`.

        A trailing partial control string is also escaped, since the template might complete it.
        """
        return self._dangerous.sub(
            lambda match: f"{_ESCAPE_PREFIX}{ord(match[0]):x}}}", text
        )

    @staticmethod
    def unescape(text: str) -> str:
        """Decode the escape sequences produced by `escape`."""
        return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)

    @cached_property
    def _dangerous(self) -> re.Pattern:
        def build_pattern(control: str) -> str:
            partials = [
                rf"{re.escape(control[1:stop])}\Z" for stop in range(1, len(control))
            ]
            return f"{re.escape(control[0])}(?={'|'.join([re.escape(control[1:]), *partials])})"

        return re.compile(
            "|".join(map(build_pattern, [*self.control_strings, _ESCAPE_PREFIX]))
        )


TAGGED_TURNS = ChatFormat(
    template="""
        {{- begin_token -}}
        {%- for message in messages -%}
            {{- '<turn>' + message.role + '<text>' -}}
            {%- if message.role == learned_role -%}
                {% generation %}{{ message.content }}{% endgeneration %}
            {%- else -%}
                {{ message.content }}
            {%- endif -%}
            {{- '</turn>\\n' -}}
        {%- endfor -%}
        {%- if add_generation_prompt %}<turn>{{ learned_role }}<text>{% endif -%}
    """,
    control_strings=("<chat>", "<turn>", "<text>", "</turn>"),
    constants={
        "begin_token": "<chat>\n",
        "learned_role": "assistant",
        "add_generation_prompt": False,
    },
    turn_pattern="<turn>(.*?)<text>(.*?)</turn>",
)


def format_conversations(
    turns: DataFrame, chat_format: ChatFormat = TAGGED_TURNS, part_turns: int = 256
) -> DataFrame:
    """Render conversations from `conv_id`, `turn`, `role` and `text`, ignoring other columns.

    Turns are sorted by `turn` (nulls last), then by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and rows with a null `conv_id` form
    one conversation. Empty input yields empty output.

    Args:
        part_turns: Maximum turns per part. Longer conversations use distributed row numbering and
            are rendered in parts that concatenate to the full text.

    Returns:
        A DataFrame with `conv_id`, zero-based `part`, `is_whole` (true for single-part
        conversations), `text` and `loss_spans` (`start` and `end` offsets in code points).
    """
    render = compile_template(
        chat_format.template, chat_format.constants, chat_format.escape
    )

    def render_parts(messages, offsets, turn_counts):
        rendered = [
            render(
                map(itemgetter("role", "content"), part.as_py()),
                offset.as_py(),
                count.as_py(),
            )
            for part, offset, count in zip(messages, offsets, turn_counts, strict=True)
        ]
        return pa.array(rendered, _RENDERED_TYPE)

    render_udf = F.arrow_udf(render_parts, from_arrow_type(_RENDERED_TYPE))
    parts = _split_conversations(turns, part_turns)
    rendered = with_struct_fields(
        parts, render_udf("messages", F.col("part") * part_turns, "n_turns")
    )
    return rendered.drop("messages", "n_turns")


def audit_conversations(
    formatted: DataFrame, chat_format: ChatFormat = TAGGED_TURNS
) -> DataFrame:
    """Parse formatted conversations and compute checksums to reconcile against the source.

    Single-part conversations are processed without a shuffle. Hashing is sequential, so multi-part
    conversations are repartitioned by `conv_id` and their parts stream through one task in order.

    Returns:
        A DataFrame with `conv_id`, `n_turns`, `turns_sha256` (over each newline-terminated role
        and content), `loss_chars` and `loss_sha256` (over the unescaped text in the loss spans),
        and `formatted_chars`.
    """
    turn_pattern = re.compile(chat_format.turn_pattern, re.DOTALL)

    def compute_digest(conv_id: int | None, parts: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = n_chars = 0
        for part in parts:
            text = part["text"]
            turns = turn_pattern.findall(text)
            turns_hash.update(
                chat_format.unescape("".join(f"{r}\n{c}\n" for r, c in turns)).encode()
            )
            loss_text = "".join(
                text[span["start"] : span["end"]] for span in part["loss_spans"]
            )
            loss_text = chat_format.unescape(loss_text)
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            n_chars += len(text)
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            n_chars,
        )
        return dict(zip(_AUDIT_SCHEMA.names, values, strict=True))

    def audit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in split_batches_by_bytes(batches, "text")
            for part in batch.to_pylist()
        )
        digests = (
            compute_digest(*group) for group in groupby(parts, itemgetter("conv_id"))
        )
        for rows in batched(digests, 10_000):
            yield pa.RecordBatch.from_pylist(rows, _AUDIT_SCHEMA)

    multi_part = formatted.where("NOT is_whole").repartition("conv_id")
    ordered = formatted.where("is_whole").union(
        multi_part.sortWithinPartitions("conv_id", "part")
    )
    return ordered.mapInArrow(audit_partition, from_arrow_schema(_AUDIT_SCHEMA))


def _split_conversations(turns: DataFrame, part_turns: int) -> DataFrame:
    """Group turns into rows of `conv_id`, `part`, sorted `messages`, total `n_turns`, `is_whole`."""
    turns = turns.select(
        F.col("conv_id").cast("long"),
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("content"),
    )
    turn_counts = turns.groupBy(F.col("conv_id").alias("long_id")).count()
    long_convs = checkpoint_columnar(turn_counts.where(F.col("count") > part_turns))
    join_cond = F.expr("conv_id <=> long_id")
    single_part = (
        turns.join(long_convs, join_cond, "left_anti")
        .groupBy("conv_id", F.lit(0).cast("long").alias("part"))
        .agg(_collect_sorted_messages(), F.count("*").alias("n_turns"))
        .withColumn("is_whole", F.lit(True))
    )
    if long_convs.isEmpty():
        return single_part

    numbered = sort_rows(
        turns.join(long_convs, join_cond, "left_semi"), ["conv_id", *_TURN_ORDER]
    )
    conv_offsets = numbered.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.min(ROW_NUMBER).alias("first_place"), F.count("*").alias("n_turns")
    )
    return single_part.unionByName(
        numbered.join(checkpoint_columnar(conv_offsets), join_cond)
        .withColumn("part", F.expr(f"({ROW_NUMBER} - first_place) div {part_turns}"))
        .groupBy("conv_id", "part", "n_turns")
        .agg(_collect_sorted_messages())
        .withColumn("is_whole", F.lit(False))
    )


def _collect_sorted_messages() -> Column:
    return F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("messages")
