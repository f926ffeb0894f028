"""Conversations as training text, with marks for what a model is to learn.

A conversation can be very long, so its turns pass through the template as a
sorted stream, and its text comes out in parts of bounded size.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatstats.llm.chat_template import compile_template, unescape

TURN_TEMPLATE = (
    "{% for message in messages %}"
    "<|{{ message.role | escape }}|>\n"
    "{% if message.role == 'assistant' %}"
    "{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}"
    "<|end|>\n"
    "{% endfor %}"
)
TURN = re.compile(r"<\|((?:[^\\|]|\\.)*)\|>\n((?:[^\\|]|\\.)*)<\|end\|>\n", re.DOTALL)
PART_CHARS = 1 << 16
BATCH_ROWS = 512


def streamed_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), BATCH_ROWS):
            yield from batch.slice(start, BATCH_ROWS).to_pylist()


def batches_of(rows: Iterable[tuple], schema: pa.Schema, max_rows: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) >= max_rows:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*held), schema.types)], schema=schema)


def format_conversations(conversations: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """The text of each conversation in parts: ``conv_id``, ``part``, ``text``, ``learned``.

    Takes a row per turn: ``conv_id``, ``turn``, ``role``, ``text``. Turns are
    in the order of ``turn``, null ones first, equal ones by role and text;
    repeated rows are turns of their own. Null roles and texts are empty. The
    template gets them as ``messages``. ``learned`` holds the start and end, in
    characters of the part, of each piece under the template's generation
    mark. A part ends after the first piece that fills it.
    """
    compile_template(template)  # reports errors before the job starts
    schema = pa.schema(
        [("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()), ("learned", pa.list_(pa.list_(pa.int64())))]
    )

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        render = compile_template(template)
        for conv_id, rows in groupby(streamed_rows(batches), itemgetter("conv_id")):
            part, size, texts, learned = 0, 0, [], []
            messages = ({"role": row["role"] or "", "text": row["text"] or ""} for row in rows)
            for text, learn in render({"messages": messages}):
                if learn:
                    learned.append([size, size + len(text)])
                texts.append(text)
                size += len(text)
                if size >= PART_CHARS:
                    yield conv_id, part, "".join(texts), learned
                    part, size, texts, learned = part + 1, 0, [], []
            if texts or not part:
                yield conv_id, part, "".join(texts), learned

    turns = conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(
        lambda batches: batches_of(parts(batches), schema, 32),
        "conv_id long, part long, text string, learned array<array<long>>",
    )


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from texts made with ``TURN_TEMPLATE``, a row per conversation.

    ``n_turns``; ``turns_sha256`` of each turn's role and text, each followed
    by a line feed; ``loss_chars`` and ``loss_sha256`` of the learned texts;
    and ``formatted_chars``. Fails on a text that is not wholly made of turns.
    """
    schema = pa.schema(
        [
            ("conv_id", pa.int64()),
            ("n_turns", pa.int64()),
            ("turns_sha256", pa.string()),
            ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()),
            ("formatted_chars", pa.int64()),
        ]
    )

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(streamed_rows(batches), itemgetter("conv_id")):
            turns, learned = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            rest = ""  # a turn can go on in the next part
            for row in rows:
                formatted_chars += len(row["text"])
                for start, end in row["learned"]:
                    text = unescape(row["text"][start:end])
                    loss_chars += len(text)
                    learned.update(text.encode())
                rest, read = rest + row["text"], 0
                while turn := TURN.match(rest, read):
                    turns.update("".join(f"{unescape(part)}\n" for part in turn.groups()).encode())
                    n_turns, read = n_turns + 1, turn.end()
                rest = rest[read:]
            if rest:
                raise ValueError(f"conversation {conv_id} ends inside a turn")
            yield conv_id, n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), formatted_chars

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    kinds = [T.LongType(), T.LongType(), T.StringType(), T.LongType(), T.StringType(), T.LongType()]
    return ordered.mapInArrow(
        lambda batches: batches_of(digests(batches), schema),
        T.StructType([T.StructField(name, kind) for name, kind in zip(schema.names, kinds)]),
    )
