"""Reconstruct chat transcripts for training from an event log, using only DataFrame functions.

The log schema is :data:`EVENT_COLUMNS`. A message is keyed by its conversation, its ``turn`` and its
``message_id``, and its events are ordered by ``seq``:

* ``message`` creates it with a role and a text, which may be empty.
* ``delta`` appends streamed text.
* ``edit`` replaces its text.
* ``regenerate`` discards its text and starts again, usually followed by deltas.

The log is partitioned by conversation, sorted by sequence, reduced to final messages and rendered, all with a single
shuffle. A long conversation is split by turn into parts that are reduced and rendered in separate tasks. Only the
rendered parts are then combined, because a transcript is one row.
"""

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    flatten,
    isnotnull,
    length,
    lit,
    octet_length,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from holdfast.llm.expressions import slice_by_byte_offsets, let
from holdfast.runtime import broadcast_if_small

EVENT_COLUMNS = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
TURNS_PER_PART = 256

_PART_KEYS = ("conv_id", "part")
_MESSAGE_KEYS = (*_PART_KEYS, "turn", "message_id")


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``start``, the role, ``separator``, the text and ``end``.

    Roles and texts are escaped by inserting a backslash after the first character of every control string and
    doubling existing backslashes. No control string remains inside a turn, and the escaping is reversible.

    Attributes:
        reserved: Additional control strings from other templates, which a tokenizer may also treat as special.
        trained_roles: The roles whose texts are included in the loss mask.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        markers = self.start, self.separator, self.end
        if len(set(markers)) < len(markers) or any(
            len(control) < 2 or "\\" in control for control in self.controls
        ):
            raise ValueError(
                "Markers must differ, and control strings need two characters and no backslash."
            )
        for marker, other in product(markers, markers):
            if (
                other in marker
                and marker != other
                or any(other.startswith(marker[i:]) for i in range(1, len(marker)))
            ):
                raise ValueError(
                    f"The markers {marker!r} and {other!r} can overlap, so turns could be misread."
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def escaped(self, text: Column) -> Column:
        prefix_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *prefix_patterns]), r"$0\\")

    def unescaped(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def turns(self, transcript: Column) -> Column:
        """Parse a transcript into an array of ``role`` and ``text`` structs."""

        def parse_turn(turn: Column) -> Column:
            role = substr(
                substring_index(turn, self.separator, 1), lit(len(self.start) + 1)
            )
            text = substring_index(turn, self.separator, -1)
            return struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            )

        return transform(
            array_remove(split(transcript, re.escape(self.end)), ""), parse_turn
        )

    def loss_texts(self, transcript: Column, spans: Column) -> Column:
        """Extract and unescape the texts covered by a transcript's loss mask."""

        def extract_texts(encoded: Column) -> Column:
            return transform(
                spans,
                lambda span: self.unescaped(
                    slice_by_byte_offsets(encoded, span.byte_start, span.byte_end)
                ),
            )

        return let(transcript.cast("binary"), extract_texts)


def reconstruct_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the final ``role`` and ``text`` of each message, partitioned by ``conv_id`` and ``part``.

    Events are deduplicated, and those with an unknown or null kind are ignored. A null ``seq`` sorts first. On ties,
    replacements sort before deltas, then by ascending text. A null text is treated as empty. The role is the latest
    non-null role, or empty if there is none.
    """
    is_delta = (col("kind") == DELTA).alias("is_delta")
    event = struct("seq", is_delta, coalesce("text", lit("")).alias("text")).alias(
        "event"
    )
    log_df = (
        _filter_known_events(events, turns_per_part)
        .select(*_MESSAGE_KEYS, "role", event)
        .repartition(*_PART_KEYS)
    )
    later_window = (
        W.partitionBy(*_MESSAGE_KEYS)
        .orderBy(desc("event"))
        .rowsBetween(W.unboundedPreceding, -1)
    )
    flagged_df = log_df.withColumn(
        "survives", count_if(~col("event.is_delta")).over(later_window) == 0
    )
    effective_events = sort_array(collect_set(when(col("survives"), col("event"))))
    latest_role = F.max(when(isnotnull("role"), struct("event.seq", "role")))["role"]
    return flagged_df.groupBy(*_MESSAGE_KEYS).agg(
        coalesce(latest_role, lit("")).alias("role"),
        array_join(effective_events["text"], "").alias("text"),
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return ``conv_id``, ``n_turns``, the ``formatted`` transcript and its ``loss_spans`` for each conversation.

    A span covers the text of one trained turn as the half-open range ``[start, end)``, in both code points and bytes.
    Messages come from :func:`reconstruct_messages`, ordered by turn (nulls last), role and text. Events with a null
    ``conv_id`` form one conversation. An empty log produces an empty result. Other columns are ignored.
    """
    parts = _render_parts(reconstruct_messages(events, turns_per_part), template)
    long_ids = (
        _filter_known_events(events, turns_per_part)
        .where(~col("part").eqNullSafe(0))
        .select("conv_id")
        .distinct()
    )
    long_ids = broadcast_if_small(long_ids.toDF("long_id"))
    is_long = col("conv_id").eqNullSafe(col("long_id"))
    single_part_df = parts.join(long_ids, is_long, "left_anti").drop("part")
    return single_part_df.unionByName(
        _concat_rendered(
            parts.join(long_ids, is_long, "left_semi"),
            ["conv_id"],
            asc_nulls_last("part"),
        )
    )


def _filter_known_events(events: DataFrame, turns_per_part: int) -> DataFrame:
    known_df = events.where(col("kind").isin(MESSAGE, DELTA, EDIT, REGENERATE))
    return known_df.withColumn(
        "part", call_function("div", col("turn").cast("long"), lit(turns_per_part))
    )


def _render_parts(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    header = concat(
        lit(template.start), template.escaped(col("role")), lit(template.separator)
    )
    escaped_df = messages.withColumns(
        {"head": header, "body": template.escaped(col("text"))}
    )
    span = _shift_span(
        _make_span(lit(0), length("body"), lit(0), octet_length("body")),
        length("head"),
        octet_length("head"),
    )
    turns = escaped_df.withColumns(
        {
            "n_turns": lit(1),
            "formatted": concat("head", "body", lit(template.end)),
            "loss_spans": when(
                col("role").isin(*template.trained_roles), array(span)
            ).otherwise(array()),
        }
    )
    return _concat_rendered(
        turns, list(_PART_KEYS), asc_nulls_last("turn"), col("role"), col("text")
    )


def _concat_rendered(
    segments: DataFrame, keys: list[str], *order_by: Column
) -> DataFrame:
    """Concatenate rendered segments and offset their spans. Combines turns into parts, and parts into transcripts."""
    window = W.partitionBy(*keys).orderBy(*order_by)
    preceding_window = window.rowsBetween(W.unboundedPreceding, -1)
    offsets_df = segments.withColumns(
        {
            "place": row_number().over(window),
            "chars": coalesce(
                F.sum(length("formatted")).over(preceding_window), lit(0)
            ),
            "bytes": coalesce(
                F.sum(octet_length("formatted")).over(preceding_window), lit(0)
            ),
        }
    )
    spans = transform(
        "loss_spans", lambda span: _shift_span(span, col("chars"), col("bytes"))
    ).alias("spans")
    sorted_segments = sort_array(
        collect_list(struct("place", "formatted", spans))
    ).alias("pieces")
    grouped_df = offsets_df.groupBy(*keys).agg(
        F.sum("n_turns").alias("n_turns"), sorted_segments
    )
    formatted = array_join("pieces.formatted", "").alias("formatted")
    return grouped_df.select(
        *keys, "n_turns", formatted, flatten("pieces.spans").alias("loss_spans")
    )


def _make_span(*offsets: Column) -> Column:
    names = "start", "end", "byte_start", "byte_end"
    return struct(
        *(
            offset.cast("long").alias(name)
            for offset, name in zip(offsets, names, strict=True)
        )
    )


def _shift_span(span: Column, n_chars: Column, n_bytes: Column) -> Column:
    return _make_span(
        span.start + n_chars,
        span.end + n_chars,
        span.byte_start + n_bytes,
        span.byte_end + n_bytes,
    )
