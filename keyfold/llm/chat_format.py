"""Chat records of different layouts, as one training text with a loss mask.

The nested field names of a record, hashed, identify its layout.  Each known layout
has a declarative mapping to turns of a role and a text.  A template then marks the
turns; its control strings are escaped where a text holds them, so the output can be
read back exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.llm.common import column


class Layout(NamedTuple):
    """How a layout's fields become turns: either a list of turn records with
    role and text fields, or single fields that each have a fixed role."""
    turns: str | None
    role: str | None
    text: str | None
    fixed: tuple[tuple[str, str], ...] = ()

    def paths(self) -> set[str]:
        if self.fixed:
            return {field for field, _ in self.fixed}
        prefix = f"{self.turns}[]." if self.turns else ""
        return {prefix + self.role, prefix + self.text}


LAYOUTS = [
    Layout(None, "role", "text"),
    Layout("messages", "role", "content"),
    Layout("conversations", "from", "value"),
    Layout("turns", "role", "text"),
    Layout(None, None, None, (("prompt", "user"), ("completion", "assistant"))),
    Layout(None, None, None, (("prompt", "user"), ("response", "assistant"))),
    Layout(None, None, None, (("question", "user"), ("answer", "assistant"))),
    Layout(None, None, None, (("instruction", "user"), ("output", "assistant"))),
    Layout(None, None, None, (("instruction", "user"), ("input", "user"), ("output", "assistant"))),
    Layout(None, None, None, (("system", "system"), ("prompt", "user"), ("response", "assistant"))),
]
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
_KNOWN = set().union(*(layout.paths() for layout in LAYOUTS))


def fingerprint(paths: Iterable[str]) -> int:
    """A hash of the field paths that any layout uses; other fields don't count."""
    return xxhash.xxh3_64_intdigest("\n".join(sorted(_KNOWN & set(paths))))


BY_FINGERPRINT = {fingerprint(layout.paths()): layout for layout in LAYOUTS}


def layout_of(paths: Iterable[str]) -> Layout | None:
    """The layout with exactly these fields.  If there is none, as when a table of turns has
    a column called ``prompt``, the first of those that use most of them; None if no
    layout finds all its fields."""
    paths = set(paths)
    key = fingerprint(paths)
    if key not in BY_FINGERPRINT:
        BY_FINGERPRINT[key] = max((layout for layout in LAYOUTS if layout.paths() <= paths),
                                  key=lambda layout: (not layout.fixed, len(layout.paths())), default=None)
    return BY_FINGERPRINT[key]


def _schema_paths(kind: T.DataType, at: str = "") -> Iterable[str]:
    if isinstance(kind, T.StructType):
        for field in kind.fields:
            yield from _schema_paths(field.dataType, f"{at}.{field.name}" if at else field.name)
    elif isinstance(kind, T.ArrayType):
        yield from _schema_paths(kind.elementType, at + "[]")
    else:
        yield at


def _value_paths(value: object, at: str = "") -> Iterable[str]:
    if isinstance(value, dict):
        for key, inner in value.items():
            yield from _value_paths(inner, f"{at}.{key}" if at else key)
    elif isinstance(value, list):
        for inner in value:
            yield from _value_paths(inner, at + "[]")
    else:
        yield at


def _role(name):
    return F.coalesce(F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])[name], name, F.lit(""))


def turns_of(records: DataFrame, id_column: str, order_column: str | None = None) -> DataFrame:
    """Rows (conv_id, turn, role, text) of records with typed columns.

    The table's field paths select the layout; other columns are ignored.  A table
    of single turns needs ``order_column``.  Null texts and roles count as empty.
    """
    layout = layout_of(_schema_paths(records.schema))
    if layout is None:
        raise ValueError(f"no layout has the fields of {records.schema.simpleString()}")
    conv = column(records, id_column).alias("conv_id")
    if layout.turns:
        rows = records.select(conv, F.posexplode(column(records, layout.turns)).alias("turn", "one"))
        role, text = F.col("one")[layout.role], F.col("one")[layout.text]
    elif layout.fixed:
        fields = [F.struct(F.lit(role).alias("role"), column(records, name).alias("text")) for name, role in layout.fixed]
        rows = records.select(conv, F.posexplode(F.array(*fields)).alias("turn", "one"))
        role, text = F.col("one.role"), F.col("one.text")
    else:
        rows = records.select(conv, column(records, order_column).alias("turn"),
                              column(records, layout.role).alias("role"), column(records, layout.text).alias("text"))
        role, text = F.col("role"), F.col("text")
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), _role(role).alias("role"),
                       F.coalesce(text, F.lit("")).alias("text"))


def turns_of_json(records: DataFrame, id_column: str, json_column: str) -> DataFrame:
    """Rows (conv_id, turn, role, text) of JSON records, each of its own layout.

    A record that is no JSON object, or of no known layout, gives one row with a
    null turn and role and its JSON text; so does one whose list of turns holds
    anything but objects.
    """
    def turns(text: str):
        try:
            record = json.loads(text)
        except (TypeError, ValueError):
            record = None
        layout = layout_of(_value_paths(record)) if isinstance(record, dict) else None
        if layout and layout.turns and not all(isinstance(one, dict) for one in record[layout.turns]):
            layout = None
        if layout is None:
            yield None, None, text
            return
        if layout.fixed:
            found = [(role, record.get(name)) for name, role in layout.fixed]
        else:
            found = [(one.get(layout.role), one.get(layout.text))
                     for one in (record[layout.turns] if layout.turns else [record])]
        for i, (role, said) in enumerate(found):
            role = "" if role is None else str(role)
            yield i, ROLES.get(role, role), "" if said is None else str(said)

    def each(batches):
        for batch in batches:
            rows = [(i, *turn) for i, text in zip(*(c.to_pylist() for c in batch.columns)) for turn in turns(text)]
            yield pa.RecordBatch.from_pylist([dict(zip(("conv_id", "turn", "role", "text"), r)) for r in rows],
                                             pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()),
                                                        ("role", pa.string()), ("text", pa.string())]))

    return records.select(column(records, id_column).cast("long"), column(records, json_column)).mapInArrow(
        each, "conv_id long, turn long, role string, text string")


# A turn reads "### role: text</turn>", then a line end.
_CONTROL = r"(\\|### |</turn>|: )"
_ESCAPED = re.compile(r"\\(\\|### |</turn>|: )")
_TURN = re.compile(r"### ((?:\\.|[^\\:]|:(?! ))*): ((?:[^\\<]|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)


def format_turns(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, formatted, loss_start, loss_end), one per turn.

    A conversation's training text is its ``formatted`` parts in order.  The loss
    applies to the characters from ``loss_start`` to before ``loss_end`` of a part:
    what an assistant says.  For other turns both are 0.
    """
    safe = {c: F.regexp_replace(c, _CONTROL, r"\\$1") for c in ("role", "text")}
    head = F.concat(F.lit("### "), safe["role"], F.lit(": "))
    learned = F.col("role") == "assistant"
    return turns.select(
        "conv_id", "turn", F.concat(head, safe["text"], F.lit("</turn>\n")).alias("formatted"),
        F.when(learned, F.length(head)).otherwise(0).alias("loss_start"),
        F.when(learned, F.length(head) + F.length(safe["text"])).otherwise(0).alias("loss_end"))


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    found = _TURN.fullmatch(formatted)
    if not found:
        raise ValueError("not a formatted turn")
    return _ESCAPED.sub(r"\1", found[1]), _ESCAPED.sub(r"\1", found[2])


def digest_chats(formatted: DataFrame) -> DataFrame:
    """Rows (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars), one per conversation, read back from formatted turns.

    Turns are read in order, equal ones by their content, and streamed through
    running digests, so a conversation may have any number of them.  Turns without
    a conversation id form one conversation.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digest(batches):
        conv, n, chars, total = None, 0, 0, 0
        said, learned = hashlib.sha256(), hashlib.sha256()
        for batch in batches:
            done = []
            for one, _, text, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if n and one != conv:
                    done.append((conv, n, said.hexdigest(), chars, learned.hexdigest(), total))
                    n, chars, total = 0, 0, 0
                    said, learned = hashlib.sha256(), hashlib.sha256()
                role, plain = read_turn(text)
                said.update(f"{role}\n{plain}\n".encode())
                loss = _ESCAPED.sub(r"\1", text[start:end])
                learned.update(loss.encode())
                conv, n, chars, total = one, n + 1, chars + len(loss), total + len(text)
            yield rows(done)
        if n:
            yield rows([(conv, n, said.hexdigest(), chars, learned.hexdigest(), total)])

    def rows(done):
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in done], schema)

    ordered = (formatted.select(F.col("conv_id").cast("long"), "turn", "formatted", "loss_start", "loss_end")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted"))
    return ordered.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
