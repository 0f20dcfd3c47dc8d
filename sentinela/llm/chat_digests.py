"""Digests of formatted conversations, read back from the formatted text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.llm.chat import format_conversations, read_turn, unescape

_RESULT = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash sorted turns as they stream by; only one conversation's running digests are held."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    current, state, done = object(), None, []

    def flush() -> pa.RecordBatch:
        rows = [(conv, n, turns.hexdigest(), chars, loss.hexdigest(), size) for conv, n, turns, chars, loss, size in done]
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [[]] * 6, kinds)], names)

    for batch in batches:
        for conv, role, text, loss, size in zip(*(batch.column(i).to_pylist() for i in range(5))):
            if state is None or conv != current:
                if state is not None:
                    done.append(state)
                current, state = conv, [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            state[1] += 1
            state[2].update(f"{role}\n{text}\n".encode())
            state[3] += len(loss)
            state[4].update(loss.encode())
            state[5] += size
        yield flush()
    if state is not None:
        done.append(state)
    yield flush()


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text), read them back, and digest what was read.

    Per conversation: its number of turns, the SHA-256 of all roles and texts, the
    length and SHA-256 of all text under the loss spans, and the formatted length.
    Turns go by number, null ones last, and equal numbers by role and text. Rows
    without a conv_id form a conversation of their own. Null texts and roles are empty.
    """
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    read = format_conversations(turns.select("conv_id", "turn", record.alias("record"))).select("*", read_turn(F.col("formatted")).alias("read"))
    loss = F.substring("formatted", F.col("loss_start"), F.col("loss_length"))
    rows = read.select(
        "conv_id", "read.role", "read.text", unescape(loss).alias("loss"), F.char_length("formatted").cast("long").alias("size"), "turn"
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
    return ordered.mapInArrow(_digests, _RESULT)
