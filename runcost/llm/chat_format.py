r"""Format conversations as training examples, one per assistant reply.

An example is the text of all turns up to a reply, and only the reply is trained on: ``loss_start``
and ``loss_end`` bound it. A turn reads ``<turn>role``, a new line, the text and ``</turn>``. Marks
inside a text are escaped by a backslash, and so are backslashes, so every text can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from runcost.llm.text_columns import map_batches
from runcost.llm.turns import record_batch, turn_order

OPEN, CLOSE = "<turn>", "</turn>\n"
REPLY_ROLE = "assistant"
#: Examples are passed on when they hold this many characters together.
BATCH_CHARS = 4 << 20
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without marks of turns; :func:`unescape` restores it."""
    return text.replace("\\", "\\\\").replace("<turn>", "<\\turn>").replace("</turn>", "<\\/turn>")


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], text) if "\\" in text else text


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """The parts of a formatted turn before, in and after its text."""
    line = escape(role).replace("\n", "\\n")
    return f"{OPEN}{line}\n", escape(text), CLOSE


def read_turns(example: str) -> Iterator[tuple[str, str]]:
    """The role and text of every turn of a formatted example."""
    at = 0
    while at < len(example):
        line, end = example.index("\n", at), example.index(CLOSE, at)
        yield unescape(example[at + len(OPEN) : line]), unescape(example[line + 1 : end])
        at = end + len(CLOSE)


def format_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One training example per assistant turn, with all turns before it as context.

    Columns: the conversation, ``example`` (from 1), ``text``, ``loss_start`` and ``loss_end`` (in code
    points, end exclusive) and ``is_last``. Turns after the last reply, or a conversation without one,
    make a last example with nothing to train on, so no turn is lost. Turns are in the order of their
    numbers, null first. A null role or text counts as empty. Conversations stay whole and in order
    within a partition; a task holds one conversation's context at a time.
    """
    own_role, body = F.coalesce(F.col(f"`{role}`"), F.lit("")), F.coalesce(F.col(f"`{text}`"), F.lit(""))
    turns = rows.select(F.col(f"`{conversation}`").alias("conversation"), F.col(f"`{turn}`").alias("turn"), own_role.alias("role"), body.alias("text"))
    turns = turns.repartition("conversation").sortWithinPartitions("conversation", *turn_order(F.col("turn"), F.col("role"), F.col("text")))
    schema = StructType(
        [
            StructField(conversation, turns.schema["conversation"].dataType),
            StructField("example", LongType()),
            StructField("text", StringType()),
            StructField("loss_start", LongType()),
            StructField("loss_end", LongType()),
            StructField("is_last", BooleanType()),
        ]
    )

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Each example is held back until the next row tells whether it is the last one."""
        current, context, number, held = None, "", 0, None
        for batch in batches:
            for own, role, body in zip(*(batch.column(c).to_pylist() for c in ("conversation", "role")), batch.column("text"), strict=True):
                if number == 0 or own != current:
                    if number:
                        yield (*(held or (current, number, context, len(context), len(context))), True)
                    current, context, number, held = own, "", 1, None
                elif held:
                    yield (*held, False)
                    number, held = number + 1, None
                head, inner, tail = format_turn(role, body.as_py())
                start = len(context) + len(head)
                context += head + inner + tail
                if role == REPLY_ROLE:
                    held = (current, number, context, start, start + len(inner))
        if number:
            yield (*(held or (current, number, context, len(context), len(context))), True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, chars = [], 0
        for example in examples(batches):
            done.append(example)
            chars += len(example[2])
            if chars > BATCH_CHARS:
                yield record_batch(done, schema)
                done, chars = [], 0
        if done:
            yield record_batch(done, schema)

    return map_batches(turns, run, schema)


def read_back(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What formatted examples hold, read from their text: one row per conversation.

    ``n_turns`` and ``turns_sha256`` (of each role, a new line, the text and a new line) describe the
    turns of the last example. ``loss_chars`` and ``loss_sha256`` describe the unescaped texts to train
    on, in order, and ``formatted_chars`` is the length of all examples. ``examples`` must be in the
    order in which :func:`format_conversations` returns them.
    """
    schema = StructType(
        [examples.schema[conversation], StructField("n_turns", LongType()), StructField("turns_sha256", StringType())]
        + [StructField("loss_chars", LongType()), StructField("loss_sha256", StringType()), StructField("formatted_chars", LongType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, loss_chars, chars = hashlib.sha256(), 0, 0
        for batch in batches:
            done = []
            for i, (own, start, end, is_last) in enumerate(zip(*(batch.column(c).to_pylist() for c in (0, 2, 3, 4)), strict=True)):
                text = batch.column(1)[i].as_py()
                reply = unescape(text[start:end])
                loss.update(reply.encode())
                loss_chars, chars = loss_chars + len(reply), chars + len(text)
                if is_last:
                    turns, count = hashlib.sha256(), 0
                    for count, (role, body) in enumerate(read_turns(text), 1):
                        turns.update(f"{role}\n{body}\n".encode())
                    done.append((own, count, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
                    loss, loss_chars, chars = hashlib.sha256(), 0, 0
            if done:
                yield record_batch(done, schema)

    return map_batches(examples.select(f"`{conversation}`", "text", "loss_start", "loss_end", "is_last"), run, schema)
