"""Chat formatting: records of many layouts become one marked-up training text.

A record's layout is recognised by the hash of its nested field paths, without those
that the layout doesn't need. Each known hash selects a declarative mapping from the
record's fields to canonical turns of a role and a text. Turns are then written with control strings around them; control strings
inside roles and texts are escaped so that reading the output gives every turn back
exactly. A loss span marks the assistant's text in each formatted turn.
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN = T.ArrayType(T.StructType().add("role", "string").add("text", "string"))


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    `fields` are its paths. `turns` lists (role, field names) pairs; several fields are
    joined by an empty line, and such a turn without any text is left out. Behind these,
    `each` names a list whose items have `role` and `text`; with `parts`, a text may also
    be a list of parts, whose texts are joined likewise. A record that has `role` and
    `text` itself is one turn.
    """

    fields: tuple[str, ...]
    each: str = ""
    role: str = ""
    text: str = ""
    parts: bool = False
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()


LAYOUTS = (
    Layout(("role", "text"), role="role", text="text"),
    Layout(("messages[].role", "messages[].content"), each="messages", role="role", text="content"),
    Layout(("messages[].role", "messages[].content[].text"), each="messages", role="role", text="content", parts=True),
    Layout(("system", "messages[].role", "messages[].content"), turns=(("system", ("system",)),), each="messages", role="role", text="content"),
    Layout(("system", "messages[].role", "messages[].content[].text"), turns=(("system", ("system",)),), each="messages", role="role", text="content", parts=True),
    Layout(("conversations[].from", "conversations[].value"), each="conversations", role="from", text="value"),
    Layout(("turns[].role", "turns[].text"), each="turns", role="role", text="text"),
    Layout(("prompt", "response"), turns=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(("prompt", "completion"), turns=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(("instruction", "output"), turns=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(("instruction", "response"), turns=(("user", ("instruction",)), ("assistant", ("response",)))),
    Layout(("instruction", "input", "response"), turns=(("user", ("instruction", "input")), ("assistant", ("response",)))),
    Layout(("instruction", "input", "output"), turns=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(("system", "prompt", "response"), turns=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
)
# Other names of roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint_paths(paths: set[str]) -> str:
    """The hash of a set of nested field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


# Layouts that name more fields come first, then those whose texts are in parts, then lists of turns.
_BY_DETAIL = sorted(LAYOUTS, key=lambda layout: (len(layout.fields), layout.parts, bool(layout.each)), reverse=True)


def _paths(value: object, at: str = "") -> set[str]:
    if isinstance(value, dict):
        return set().union(*(_paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(_paths(v, f"{at}[]") for v in value))
    return {at}


def _schema(record: str | None) -> str | None:
    try:
        value = json.loads(record or "")
        paths = _paths(value) if isinstance(value, dict) else None
    except (ValueError, RecursionError):
        return None
    if paths is None:
        return None
    return fingerprint_paths(next((set(layout.fields) for layout in _BY_DETAIL if paths.issuperset(layout.fields)), paths))


@F.arrow_udf(T.StringType())
def schema_fingerprint(column: pa.Array) -> pa.Array:
    """The fingerprint of the fields of the most detailed layout that each JSON record has, or of all its fields. Null if it is no object."""
    return pa.array(map(_schema, column.to_pylist()), pa.string())


def _role(name: Column) -> Column:
    known = F.lower(F.trim(name))
    return F.coalesce(F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))[known], known)


def _listed(record: Column, layout: Layout) -> Column:
    """The turns in a record's list."""

    def items(text: T.DataType) -> Column:
        item = T.StructType().add(layout.role, "string").add(layout.text, text)
        return F.from_json(record, T.StructType().add(layout.each, T.ArrayType(item)))[layout.each]

    plain = items(T.StringType())
    if not layout.parts:
        return F.transform(plain, lambda x: F.struct(_role(x[layout.role]).alias("role"), x[layout.text].alias("text")))

    def joined(x: Column, other: Column) -> Column:
        parts = other[layout.text]
        text = F.when(parts.isNotNull(), F.concat_ws("\n\n", parts["text"])).otherwise(x[layout.text])
        return F.struct(_role(x[layout.role]).alias("role"), text.alias("text"))

    return F.zip_with(plain, items(T.ArrayType(T.StructType().add("text", "string"))), joined)


def _mapped(record: Column, layout: Layout) -> Column:
    """The turns of JSON records that have the layout."""
    if layout.role and not layout.each:
        turn = F.from_json(record, T.StructType().add(layout.role, "string").add(layout.text, "string"))
        return F.array(F.struct(turn[layout.role].alias("role"), turn[layout.text].alias("text")))
    if not layout.turns:
        return _listed(record, layout)
    fields = {name: F.get_json_object(record, f"$.{name}") for _, names in layout.turns for name in names}
    turns = []
    for role, names in layout.turns:
        text = F.concat_ws("\n\n", *(F.when(fields[name] != "", fields[name]) for name in names))
        turns.append(F.struct(F.lit(role).alias("role"), text.alias("text")))
    first = F.filter(F.array(*turns), lambda turn: turn["text"] != "")
    return F.concat(first, _listed(record, layout)) if layout.each else first


def canonical_turns(record: Column | str, schema: Column | None = None) -> Column:
    """The turns of a JSON record of any known layout; null for records of unknown layout and for text that is no record.

    `schema` is the record's fingerprint, if it is known already.
    """
    record = F.col(record) if isinstance(record, str) else record
    found, turns = schema_fingerprint(record) if schema is None else schema, F.lit(None).cast(TURN)
    for layout in LAYOUTS:
        turns = F.when(found == fingerprint_paths(set(layout.fields)), _mapped(record, layout)).otherwise(turns)
    return turns


# The strings that mark turns, and those that other chat templates use.
BEGIN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
CONTROL = (BEGIN, BODY, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")


def escape(text: Column) -> Column:
    r"""Put a backslash before every backslash and behind the first character of every control string."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for first in sorted({c[0] for c in CONTROL}):
        rest = "|".join(re.escape(c[1:]) for c in CONTROL if c[0] == first)
        text = F.regexp_replace(text, f"{re.escape(first)}(?={rest})", re.sub(r"([\\$])", r"\\\1", first + "\\"))
    return text


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turn(role: Column, text: Column) -> Column:
    """A struct of the formatted turn and its loss span (start from 1, length), of length 0 unless an assistant speaks.

    Null roles and texts count as empty.
    """
    role, body = F.coalesce(role, F.lit("")), escape(F.coalesce(text, F.lit("")))
    head = F.concat(F.lit(BEGIN), escape(role), F.lit(BODY))
    return F.struct(
        F.concat(head, body, F.lit(f"{END}\n")).alias("formatted"),
        (F.char_length(head) + 1).alias("loss_start"),
        F.when(role == "assistant", F.char_length(body)).otherwise(0).alias("loss_length"),
    )


def read_turn(formatted: Column) -> Column:
    """The struct of role and text that `format_turn` was given."""
    inner = F.substring(formatted, F.lit(len(BEGIN) + 1), F.char_length(formatted) - len(BEGIN + END) - 1)
    cut = F.instr(inner, BODY)
    role, text = F.substring(inner, F.lit(1), cut - 1), F.substring(inner, cut + len(BODY), F.char_length(inner))
    return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per turn of (conv_id, turn, record): conv_id, turn, schema, formatted, loss_start and loss_length.

    A record without turns gives one row as well, whose `formatted` is null: it has an unknown
    layout, which `schema` identifies, or no text, or is no JSON object and has no schema.
    A conversation's training text is its formatted turns in order of turn. They stay
    rows, so a conversation of any length is never held whole.
    """
    known = turns.select("conv_id", "turn", "record", schema_fingerprint("record").alias("schema"))
    canonical = known.select("conv_id", "turn", "schema", F.explode_outer(canonical_turns("record", F.col("schema"))).alias("said"))
    out = F.when(F.col("said").isNotNull(), format_turn(F.col("said.role"), F.col("said.text"))).alias("out")
    return canonical.select("conv_id", "turn", "schema", out).select("conv_id", "turn", "schema", "out.*")
