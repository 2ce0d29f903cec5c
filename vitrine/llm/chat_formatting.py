"""Format conversations with an arbitrary chat template and locate each turn in the rendered output.

The template is treated as a black box. The span of turn ``k`` is what rendering the first ``k`` turns appends to the
output for the first ``k - 1``. Re-rendering the turn with two different placeholders locates its text within that
span. If an output does not start with the previous output, the template is considered to rewrite history.

Long conversations are split into parts and distributed across tasks. Each part is rendered with some preceding turns
as context, whose output is then stripped. This matches a full rendering as long as the template's lookback does not
exceed the context.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    expr,
    length,
    lit,
    struct,
)

from vitrine.llm import chat_templates
from vitrine.llm.frames import (
    map_batches,
    checkpoint,
    checkpoint_with_metrics,
    sanitize_text,
)
from vitrine.operators.layout import prepare_lookup
from vitrine.operators.ranking import number_rows, running_total

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

_ROWS_PER_BATCH = 256
_CONTEXT_TURNS = 16
_MAX_VALIDATION_TURNS = 1 << 20
_FORMATTED_SCHEMA = """
    conv_id bigint, part bigint, parts bigint, offset bigint, formatted string,
    turns array<struct<role string, start bigint, end bigint, text_start bigint, text_end bigint, loss boolean>>,
    rewrites_history boolean"""
_DIGESTS_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint,
    rewrites_history boolean"""


class TurnSpan(NamedTuple):
    """End-exclusive code point offsets of a turn (including its markers) and of its text."""

    start: int | None
    end: int | None
    text_start: int | None
    text_end: int | None


class FormattedConversations(NamedTuple):
    """Rows with columns ``conv_id``, ``part``, ``parts``, ``offset``, ``formatted``, ``turns`` and ``rewrites_history``.

    Spans are relative to the start of the full conversation, and ``offset`` is where the part's text begins in it.
    """

    whole: DataFrame
    """Conversations that fit in a single part."""
    cut: DataFrame
    """The parts of conversations that were split."""

    def rows(self) -> DataFrame:
        """Return the union of single-part and split conversations."""
        return self.whole.unionByName(self.cut)


def _common_prefix_length(first: str, second: str) -> int:
    return bisect_left(
        range(min(len(first), len(second))),
        True,
        key=lambda n: first[: n + 1] != second[: n + 1],
    )


def _text_span(
    template: Template, turns: Sequence[Turn], index: int, rendered: str, start: int
) -> tuple[Any, Any]:
    """Locate the text of ``turns[index]`` in ``rendered``, assuming nothing before ``start`` depends on it."""
    first, second = (
        template([*turns[:index], (turns[index][0], placeholder), *turns[index + 1 :]])[
            start:
        ]
        for placeholder in "ab"
    )
    prefix = first[: _common_prefix_length(first, second)]
    suffix = first[len(first) - _common_prefix_length(first[::-1], second[::-1]) :]
    low = start + len(prefix)
    high = len(rendered) - len(suffix)
    found = (
        first != second
        and low <= high
        and rendered.startswith(prefix, start)
        and rendered.endswith(suffix)
    )
    return (low, high) if found else (None, None)


def locate_turns(
    template: Template, turns: Sequence[Turn]
) -> tuple[str, list[TurnSpan], bool]:
    """Render ``turns`` and return the output, each turn's span, and whether the template rewrote history.

    If history is rewritten, offsets from the prefixes do not apply to the final output. Texts are then located directly
    in the final output, leaving only ``start`` and ``end`` unknown. Text omitted by the template has no span.
    """
    spans, previous = [], ""
    for index in range(len(turns)):
        prefix = turns[: index + 1]
        rendered = template(prefix)
        if not rendered.startswith(previous):
            full_output = template(turns)
            text_spans = (
                _text_span(template, turns, position, full_output, 0)
                for position in range(len(turns))
            )
            return (
                full_output,
                [TurnSpan(None, None, *text_span) for text_span in text_spans],
                True,
            )
        start = len(previous)
        spans.append(
            TurnSpan(
                start,
                len(rendered),
                *_text_span(template, prefix, index, rendered, start),
            )
        )
        previous = rendered
    return previous, spans, False


def _unsplittable_template_error() -> ValueError:
    return ValueError(
        "this template cannot render a conversation in parts; raise part_turns to the greatest length"
    )


def _locate_turns_after_context(
    template: Template, turns: Sequence[Turn], n_context: int
) -> tuple[str, list[TurnSpan]]:
    """Return the output that follows the first ``n_context`` turns, with turn spans relative to that output."""
    text, spans, rewrites_history = locate_turns(template, turns)
    if rewrites_history:
        raise _unsplittable_template_error()
    offset = spans[n_context].start
    return text[offset:], [
        TurnSpan(*(None if pos is None else pos - offset for pos in span))
        for span in spans[n_context:]
    ]


def _validate_splitting(
    template: Template, n_turns: int, part_turns: int, n_context: int
) -> None:
    """Raise if a synthetic conversation of ``n_turns`` turns renders differently in parts than in full."""
    turns = [
        (("user", "assistant")[index % 2], str(index))
        for index in range(min(n_turns, _MAX_VALIDATION_TURNS))
    ]
    parts = [template(turns[:part_turns])]
    for start in range(part_turns, len(turns), part_turns):
        parts.append(
            template(turns[start - n_context : start + part_turns])[
                len(template(turns[start - n_context : start])) :
            ]
        )
    if "".join(parts) != template(turns):
        raise _unsplittable_template_error()


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch[start : start + _ROWS_PER_BATCH].to_pylist()


def _iter_column_batches(rows: Iterator[Sequence[Any]]) -> Iterator[list[Any]]:
    return (list(zip(*batch, strict=True)) for batch in batched(rows, _ROWS_PER_BATCH))


def format_conversations(
    conversations: DataFrame,
    template: Template = chat_templates.instruction_template,
    escape: Callable[[str], str] = chat_templates.escape,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = 512,
) -> FormattedConversations:
    """Render the rows of each ``conv_id`` in ``turn`` order, marking text from ``loss_roles`` for the training loss.

    A null ``text`` or ``role`` is treated as empty. Rows with a null ``turn`` sort last, ties are broken by role and
    then text, and duplicate rows become repeated turns. Rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and empty input produces no rows.

    Conversations longer than ``part_turns`` rows are split into consecutive parts of that size, with the same text and
    spans as a full rendering. Splitting fails if the template rewrites history, or if its split and full renderings
    differ for a synthetic conversation as long as the longest input (capped at about a million turns).
    """
    context_turns = min(_CONTEXT_TURNS, part_turns)

    def render_part(
        key: tuple[Any, ...], rows: Iterator[dict[str, Any]]
    ) -> tuple[Any, ...]:
        (_, part, n_parts), turns = key, [(row["role"], row["text"]) for row in rows]
        escaped = [(escape(role), escape(content)) for role, content in turns]
        n_context = context_turns if part else 0
        text, spans, rewrites_history = (
            locate_turns(template, escaped)
            if n_parts == 1
            else (*_locate_turns_after_context(template, escaped, n_context), False)
        )
        turn_records = [
            (role, *span, role in loss_roles and span.text_start is not None)
            for (role, _), span in zip(turns[n_context:], spans, strict=True)
        ]
        return *key, 0, text, turn_records, rewrites_history

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Any]]:
        return _iter_column_batches(
            render_part(*group)
            for group in groupby(
                _iter_rows(batches), itemgetter("conv_id", "part", "parts")
            )
        )

    def format_parts(parts: DataFrame) -> DataFrame:
        parts = parts.select(
            "conversation.conv_id", "part", "parts", "turn", "role", "text"
        )
        sorted_turns = parts.repartition("conv_id", "part").sortWithinPartitions(
            "conv_id", "part", *sort_keys
        )
        return map_batches(
            sorted_turns.drop("turn"), render_partition, _FORMATTED_SCHEMA
        )

    sort_keys = [asc_nulls_last("turn"), "role", "text"]
    turns = conversations.select(
        struct("conv_id").alias("conversation"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    turn_counts = turns.groupBy("conversation").count()
    long_convs, metrics = checkpoint_with_metrics(
        turn_counts.filter(f"count > {part_turns}"), longest=F.max("count")
    )
    single_part_cols = {"part": lit(0), "parts": lit(1)}
    if metrics["longest"] is None:
        unsplit = format_parts(turns.withColumns(single_part_cols))
        return FormattedConversations(unsplit, unsplit.limit(0))
    _validate_splitting(template, metrics["longest"], part_turns, context_turns)
    long_convs = prepare_lookup(long_convs.drop("count"))
    part_ids_sql = f"sequence(position div {part_turns}, least((position + {context_turns}) div {part_turns}, parts - 1))"
    split_turns = (
        number_rows(
            turns.join(long_convs, "conversation", "left_semi"),
            sort_keys,
            ["conversation"],
        )
        .withColumn("parts", expr(f"ceil(total / {part_turns})"))
        .withColumn("part", explode(expr(part_ids_sql)))
    )
    unsplit = format_parts(
        turns.join(long_convs, "conversation", "left_anti").withColumns(
            single_part_cols
        )
    )
    return FormattedConversations(
        unsplit, _apply_part_offsets(checkpoint(format_parts(split_turns)))
    )


def _apply_part_offsets(parts: DataFrame) -> DataFrame:
    """Shift each part's offset and spans by the total length of the preceding parts."""
    with_length = parts.withColumn("length", length("formatted").cast("bigint"))
    shifted_fields = ", ".join(
        f"turn.{name} + before AS {name}" for name in TurnSpan._fields
    )
    turns = expr(
        f"transform(turns, turn -> struct(turn.role, {shifted_fields}, turn.loss))"
    )
    updates = {"offset": col("before"), "turns": turns}
    return (
        running_total(with_length, "length", ["part"], ["conv_id"])
        .withColumns(updates)
        .select(*parts.columns)
    )


def _digest(conv_id: int | None, parts: Iterator[dict[str, Any]]) -> tuple[Any, ...]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    rewrites_history = False
    for part in parts:
        for role, text in chat_templates.parse_turns(part["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for turn in filter(itemgetter("loss"), part["turns"]):
            start = turn["text_start"] - part["offset"]
            end = turn["text_end"] - part["offset"]
            text = chat_templates.unescape(part["formatted"][start:end])
            loss_hash.update(text.encode())
            loss_chars += len(text)
        formatted_chars += len(part["formatted"])
        rewrites_history |= part["rewrites_history"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        rewrites_history,
    )


def compute_audit_digests(formatted: FormattedConversations) -> DataFrame:
    """Hash each conversation's parsed turns and training-loss text to audit the default template's output."""

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Any]]:
        return _iter_column_batches(
            _digest(*group)
            for group in groupby(_iter_rows(batches), itemgetter("conv_id"))
        )

    # Hashing is sequential, so the parts of a split conversation are streamed in order, one at a time.
    sorted_parts = formatted.cut.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return map_batches(formatted.whole, digest_partition, _DIGESTS_SCHEMA).unionByName(
        map_batches(sorted_parts, digest_partition, _DIGESTS_SCHEMA)
    )
