"""Convert chat event logs into training text with a loss mask.

A log has one row per event: ``conv_id``, ``message_id``, ``seq`` (any orderable type, increasing
within a conversation), ``kind``, ``role`` and ``text``. The event kinds are

- ``message``, which creates a message with its role and initial text;
- ``delta``, which appends a streamed chunk;
- ``edit`` and ``regenerate``, which replace the accumulated text with their own;
- ``delete``, which removes the message unless a later event recreates it.

A turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Within roles and texts, a backslash
is doubled and ``<|`` becomes ``<\\|``. This escaping is reversible and prevents turn injection.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_sort,
    col,
    collect_list,
    collect_set,
    concat,
    floor,
    format_string,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from trialframe.functions.basics import make_struct
from trialframe.llm.tasks import ship_library, text_or_empty
from trialframe.operators.ordering import running_sum, apply_window
from trialframe.operators.skew import find_hot_keys

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Listed in the order in which events with the same ``seq`` are applied.
EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")

_TURN_PATTERN = f"(?s){re.escape(TURN_START)}.*?{re.escape(TURN_END)}"
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def replay_events(events: DataFrame) -> DataFrame:
    """Replay a log into rows of ``conv_id``, ``message_id``, ``seq``, ``role`` and ``text``.

    A message keeps the ``seq`` of its first event and its latest non-null role. A null text or
    role is treated as empty, a null ``seq`` sorts first, and a null id is a regular grouping key.
    Duplicate events are applied once, and events with a null or unknown kind are dropped. Ties in
    ``seq`` are broken by :data:`EVENT_KINDS` order and then by text. Messages are aggregated
    independently, so a long conversation is distributed across all tasks.
    """
    precedence = array_position(lit(list(EVENT_KINDS)), col("kind").cast("string"))
    event = make_struct(
        seq=col("seq"),
        precedence=precedence,
        kind=col("kind").cast("string"),
        text=text_or_empty("text"),
        role=col("role").cast("string"),
    )
    valid_events = events.where(precedence > 0).select(
        "conv_id", "message_id", event.alias("event")
    )

    event = col("event")
    message_window = Window.partitionBy("conv_id", "message_id")
    last_reset = F.max(when(event["kind"] != "delta", event)).over(message_window)
    is_current = col("restart").isNull() | (event >= col("restart"))
    messages = (
        valid_events.withColumn("restart", last_reset)
        .groupBy("conv_id", "message_id")
        .agg(
            F.min(event)["seq"].alias("seq"),
            text_or_empty(F.max(when(event["role"].isNotNull(), event))["role"]).alias(
                "role"
            ),
            array_sort(collect_set(when(is_current, event))).alias("standing"),
        )
    )
    return messages.where(col("standing")[0]["kind"] != "delete").select(
        "conv_id",
        "message_id",
        "seq",
        "role",
        array_join("standing.text", "").alias("text"),
    )


def format_chats(
    events: DataFrame,
    trained_role: str = "assistant",
    train_on_end: bool = False,
    part_chars: int = 1 << 18,
) -> DataFrame:
    """Replay a log with :func:`replay_events` and render each conversation's turns in order.

    Returns ``conv_id``, ``part``, ``formatted`` and ``loss_spans``: the half-open code point
    spans in ``formatted`` that cover the texts of ``trained_role``, including the end marker if
    ``train_on_end``. A conversation is a single row (part 0) unless it exceeds ``part_chars``, in
    which case it is split at turn boundaries into further parts. Ties in ``seq`` are broken by
    message id. Other columns are ignored, and a conversation without messages produces no row.
    """
    role = replace(_escape(col("role")), lit("\n"), lit("\\n"))
    turn = concat(lit(TURN_START), role, lit("\n"), _escape(col("text")), lit(TURN_END))
    header_chars = when(col("role") == trained_role, len(TURN_START) + length(role) + 1)
    turns = replay_events(events).select(
        "conv_id",
        "seq",
        "message_id",
        turn.alias("turn"),
        header_chars.alias("head_chars"),
    )
    turns_with_offsets = apply_window(
        turns,
        ["conv_id"],
        ["seq", "message_id"],
        {"end": running_sum(length("turn"))},
        hot=find_hot_keys(events, ["conv_id"]),
    ).withColumn("start", col("end") - length("turn"))
    parts = turns_with_offsets.groupBy(
        "conv_id", floor(col("start") / part_chars).alias("part")
    ).agg(
        array_sort(collect_list(struct("start", "end", "head_chars", "turn"))).alias(
            "turns"
        ),
        F.min("start").alias("origin"),
    )

    def build_loss_span(turn: Column) -> Column:
        start = turn["start"] + turn["head_chars"]
        end = turn["end"] - (1 if train_on_end else len(TURN_END))
        return make_struct(start=start - col("origin"), end=end - col("origin"))

    trained_turns = F.filter("turns", lambda turn: turn["head_chars"].isNotNull())
    return parts.select(
        "conv_id",
        "part",
        array_join("turns.turn", "").alias("formatted"),
        transform(trained_turns, build_loss_span).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse rendered text into an array of turns with ``role`` and ``text`` fields."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        text_chars = length(turn) - length(header) - 1 - len(TURN_END)
        role = substr(header, lit(len(TURN_START) + 1))
        text = substr(turn, length(header) + 2, text_chars)
        return make_struct(role=_unescape(role), text=_unescape(text))

    return transform(regexp_extract_all(formatted, lit(_TURN_PATTERN), 0), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return _unescape(
            substr(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return array_join(transform(loss_spans, extract_span), "")


def audit_chats(chats: DataFrame) -> DataFrame:
    """Parse the output of :func:`format_chats` and return one summary row per conversation.

    ``turns_sha256`` hashes the role, newline, text and newline of each of the ``n_turns`` turns.
    ``loss_sha256`` hashes the ``loss_chars`` code points in the loss spans. Hashing is sequential,
    so a conversation's parts stream through a single task, which holds one batch at a time.
    """
    ship_library(chats.sparkSession)
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    parts = chats.withColumn("turns", parse_turns(col("formatted"))).select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        array_join(lines, "").alias("transcript"),
        extract_loss_text(col("formatted"), col("loss_spans")).alias("masked"),
        length("formatted").alias("formatted_chars"),
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(
        _digest_batches, f"conv_id {dict(chats.dtypes)['conv_id']}, {_DIGEST_SCHEMA}"
    )


def _escape(text: Column) -> Column:
    return replace(replace(text, lit("\\"), lit("\\\\")), lit("<|"), lit("<\\|"))


def _unescape(text: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        return replace(replace(segment, lit("\\|"), lit("|")), lit("\\n"), lit("\n"))

    return array_join(transform(split(text, r"\\\\"), unescape_segment), "\\")


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        pair for batch in batches for pair in zip(batch["conv_id"], batch.to_pylist())
    )
    digests = (
        _digest_conversation(conv_id, group)
        for conv_id, group in groupby(parts, itemgetter(0))
    )
    while rows := list(islice(digests, 1000)):
        yield pa.RecordBatch.from_pylist(rows)


def _digest_conversation(
    conv_id: pa.Scalar, parts: Iterator[tuple[pa.Scalar, dict]]
) -> dict:
    transcript_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, part in parts:
        transcript_hash.update(part["transcript"].encode())
        loss_hash.update(part["masked"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["masked"])
        formatted_chars += part["formatted_chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": transcript_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
