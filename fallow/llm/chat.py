"""Reconstruct conversations from event logs and render them for training.

A serving log holds events rather than final messages: message starts, streamed deltas, edits,
regenerations and deletions, possibly out of order or duplicated. The log is partitioned by
conversation and sorted, and each task replays the events in a streaming pass and renders the final
messages with a template. Very long conversations are split into *parts*, which spreads them across
tasks and keeps row size independent of conversation length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fallow.llm.frames import null_safe_key, build_lookup

EVENT_COLUMNS = {
    "turn": "bigint",
    "seq": "bigint",
    "kind": "string",
    "role": "string",
    "text": "string",
    "attempt": "bigint",
}

_FORMATTED_SCHEMA = (
    "part bigint, n_turns bigint, formatted string,"
    " loss_spans array<struct<start: bigint, end: bigint>>"
)
_BATCH_ROWS = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, role, newline, text, ``end`` and newline.

    Every control token begins with ``opener``. Roles and texts are escaped by doubling backslashes
    and inserting one after the opener's first character, which prevents turn injection and is
    reversible. Newlines in a role are also escaped with a backslash.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    opener: str = "<|"
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self):
        is_valid_opener = len(set(self.opener) - {"\\"}) == len(self.opener) >= 2
        if not (
            is_valid_opener
            and all(marker.startswith(self.opener) for marker in (self.start, self.end))
        ):
            raise ValueError(
                "the markers must begin with an opener of several distinct characters"
            )

    def escape(self, text: str) -> str:
        escaped_opener = f"{self.opener[0]}\\{self.opener[1:]}"
        return text.replace("\\", "\\\\").replace(self.opener, escaped_opener)

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(
        self, messages: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted text and its loss spans as code point offsets."""
        turns, spans, offset = [], [], 0
        for role, text in messages:
            header = self.start + self.escape(role).replace("\n", "\\\n") + "\n"
            body = self.escape(text)
            if role in self.trained_roles:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            turns.append(f"{header}{body}{self.end}\n")
            offset += len(turns[-1])
        return "".join(turns), spans

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text into ``(role, text)`` pairs."""
        for turn in formatted.split(self.start)[1:]:
            role = re.match(r"(?:\\.|[^\n])*", turn, re.DOTALL).group()
            text = turn[len(role) + 1 :].removesuffix(f"{self.end}\n")
            yield self.unescape(role), self.unescape(text)


DEFAULT_TEMPLATE = ChatTemplate()


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to an event log.

    Every row becomes a message, including duplicates. Rows in the same turn are replayed in order
    of role and text.
    """
    return turns.select("conv_id", "turn", "role", "text", lit("message").alias("kind"))


def format_chats(
    events: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE, part_turns: int = 1024
) -> DataFrame:
    """Replay an event log and render each conversation's final messages in turn order.

    Events for each ``conv_id`` and ``turn`` are applied in ``seq`` order, according to ``kind``:

    - ``message`` starts a message with ``role`` and ``text``. The other kinds modify the turn's
      latest message and are ignored if there is none. Unknown kinds are also ignored.
    - ``delta`` appends ``text``, unless it specifies an ``attempt`` other than the current one.
    - ``edit`` replaces the text and ends the stream, so that later deltas are dropped.
    - ``regenerate`` starts a new ``attempt`` from ``text``.
    - ``delete`` removes the message.

    Events with a non-null ``seq`` are deduplicated. Ties are broken by kind, role and text, with
    messages first. Null turns and sequence numbers sort last, a null role or text is treated as
    empty, and a null ``conv_id`` forms its own conversation. Missing columns default to null and
    extra columns are ignored.

    Returns:
        ``conv_id``, ``part``, ``n_turns``, ``formatted`` and ``loss_spans`` (end-exclusive code
        point offsets into ``formatted``). Each part covers ``part_turns`` turn numbers;
        concatenating the parts in order, nulls last, gives the full conversation. ``is_whole`` is
        true when part 0 is the only part, so the row can be used without reassembly.
    """
    input_columns = {name.lower() for name in events.columns}
    typed_columns = (
        (col(name) if name in input_columns else lit(None)).cast(dtype).alias(name)
        for name, dtype in EVENT_COLUMNS.items()
    )
    sort_keys = (
        "conv_id",
        "part",
        "turn",
        "seq",
        col("kind") != "message",
        "kind",
        "role",
        "text",
    )
    log_df = (
        events.select("conv_id", *typed_columns)
        .fillna("", ["role", "text"])
        .withColumn("part", expr(f"turn DIV {part_turns}"))
        .withColumn("key", null_safe_key("conv_id"))
    )
    multipart_lookup = build_lookup(
        log_df.where("NOT part <=> 0").select("key").distinct(), "key"
    )

    def render_parts(rows: Iterator[dict]) -> Iterator[tuple]:
        for key, part_events in groupby(rows, itemgetter("conv_id", "part")):
            turns = groupby(part_events, itemgetter("turn"))
            messages = [
                message
                for _, turn_events in turns
                for message in _replay_events(turn_events)
            ]
            yield *key, len(messages), *template.render(messages)

    def format_branch(is_whole: bool) -> DataFrame:
        sorted_df = (
            multipart_lookup.join(
                log_df, "key", how="left_anti" if is_whole else "left_semi"
            )
            .drop("key")
            .repartition("conv_id", "part")
            .sortWithinPartitions(*map(asc_nulls_last, (*sort_keys, "attempt")))
        )
        return _map_rows(sorted_df, render_parts, _FORMATTED_SCHEMA).withColumn(
            "is_whole", lit(is_whole)
        )

    # is_whole is a literal in each union branch, so filtering on it prunes the other branch.
    return format_branch(is_whole=True).union(format_branch(is_whole=False))


def summarize_chats(
    formatted_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse the output of :func:`format_chats` and compute counts and checksums per conversation.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text in the loss spans. Rows with ``is_whole`` need no
    shuffle. Hashing is sequential, so all parts of any other conversation stream through one task.
    """

    def summarize_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for part in parts:
                formatted_chars += len(part["formatted"])
                for role, text in template.parse(part["formatted"]):
                    turns_hash.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for span in part["loss_spans"]:
                    loss_text = template.unescape(
                        part["formatted"][span["start"] : span["end"]]
                    )
                    loss_hash.update(loss_text.encode())
                    loss_chars += len(loss_text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    multipart_df = (
        formatted_df.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("part"))
    )
    return _map_rows(
        formatted_df.where("is_whole").union(multipart_df),
        summarize_partition,
        "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
        " formatted_chars bigint",
    )


def _replay_events(events: Iterable[dict]) -> list[tuple[str, str]]:
    """Replay one turn's events and return the role and final text of each message."""
    messages, chunks, attempt, is_streaming, previous = [], None, None, False, None
    for event in events:
        if event == previous and event["seq"] is not None:
            continue
        previous, kind = event, event["kind"]
        if kind == "message":
            chunks = []
            messages.append((event["role"], chunks))
        if chunks is None:
            continue
        if kind in ("message", "regenerate", "edit"):
            chunks[:] = [event["text"]]
            attempt = event["attempt"]
            is_streaming = kind != "edit"
        elif kind == "delta" and is_streaming:
            if attempt is None or event["attempt"] in (None, attempt):
                chunks.append(event["text"])
        elif kind == "delete":
            messages.pop()
            chunks = None
    return [(role, "".join(chunks)) for role, chunks in messages]


def _map_rows(df: DataFrame, transform, columns_ddl: str) -> DataFrame:
    """Stream each partition through ``transform``, which yields ``conv_id`` and the DDL columns."""
    schema = StructType.fromDDL(f"conv_id {dict(df.dtypes)['conv_id']}, {columns_ddl}")
    row_type = pa.struct(to_arrow_schema(schema))

    def map_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in record_batches
            for start in range(0, len(batch), _BATCH_ROWS)
            for row in batch.slice(start, _BATCH_ROWS).to_pylist()
        )
        for _, chunk in groupby(
            enumerate(transform(rows)), lambda item: item[0] // _BATCH_ROWS
        ):
            yield pa.RecordBatch.from_struct_array(
                pa.array([row for _, row in chunk], row_type)
            )

    return df.mapInArrow(map_partition, schema)
