"""Formatting conversations for training.

Chat data comes in many layouts. A table's nested field names are hashed to a
fingerprint, which selects a declarative mapping to canonical turns: one row
per conversation with an array of (role, text). The turns are then written
with a template whose marks cannot be forged: a control string inside a text
or role gets a backslash behind its first character, and loses it again when
the format is read back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROLE_MARK, TEXT_MARK, END_MARK = "<|turn|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"

# Strings with a meaning for common chat templates, without their first
# character, which is "<" or "[".
_TAILS = (
    r"(?:\|[A-Za-z0-9_]{1,40}\|>|/?s>|/?INST\]|<SYS>>|</SYS>>|(?:unk|pad|bos|eos|mask)>|/?(?:TOOL_CALLS|TOOL_RESULTS|AVAILABLE_TOOLS|SYSTEM_PROMPT)\])"
)
_ESCAPE = r"([<\[])(\\*)(?=" + _TAILS + ")"
_UNESCAPE = r"([<\[])\\(\\*)(?=" + _TAILS + ")"


@dataclass(frozen=True)
class Layout:
    """How a table's columns give turns. ``fields`` are the nested paths that
    identify the layout; the rest says where roles and texts are."""

    name: str
    fields: tuple[str, ...]
    messages: str | None = None
    role: str | None = None
    text: str | None = None
    order: str | None = None
    single: tuple[tuple[str, tuple[str, ...]], ...] = ()


LAYOUTS = (
    Layout("turn rows", ("conv_id", "turn", "role", "text"), role="role", text="text", order="turn"),
    Layout("messages", ("messages.role", "messages.content"), "messages", "role", "content"),
    Layout("conversations", ("conversations.from", "conversations.value"), "conversations", "from", "value"),
    Layout("instruction with input", ("instruction", "input", "output"),
           single=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout("instruction", ("instruction", "output"), single=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("prompt and completion", ("prompt", "completion"), single=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("prompt and response", ("prompt", "response"), single=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("question and answer", ("question", "answer"), single=(("user", ("question",)), ("assistant", ("answer",)))),
)

# Other names for the canonical roles.
ROLE_NAMES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(schema: T.StructType, prefix: str = "") -> set[str]:
    """Nested field paths of a schema; arrays are seen through."""
    paths = set()
    for field in schema.fields:
        kind = field.dataType
        while isinstance(kind, T.ArrayType):
            kind = kind.elementType
        path = f"{prefix}{field.name}"
        paths |= field_paths(kind, f"{path}.") if isinstance(kind, T.StructType) else {path}
    return paths


def fingerprint(paths: Iterable[str]) -> str:
    """Hash of a set of field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


_BY_FINGERPRINT = {fingerprint(layout.fields): layout for layout in LAYOUTS}


def find_layout(schema: T.StructType) -> Layout:
    """The layout whose fields the schema has, the one with most fields if
    several fit. Other columns do not matter."""
    paths = field_paths(schema)
    fitting = [
        fingerprint(path for path in layout.fields if path in paths)
        for layout in sorted(LAYOUTS, key=lambda x: -len(x.fields))
    ]
    for found in fitting:
        if found in _BY_FINGERPRINT and set(_BY_FINGERPRINT[found].fields) <= paths:
            return _BY_FINGERPRINT[found]
    raise ValueError(f"no chat layout has the fields {sorted(paths)}")


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def canonical_turns(chats: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """``conv_id`` and ``turns`` (array of role and text) of every
    conversation. Null roles and texts are empty ones. Turn rows are ordered
    by turn (null first), then role and text; repeated rows stay."""
    layout = find_layout(chats.schema)
    if layout.order:
        rows = F.struct(F.col(layout.order).alias("order"), _turn(F.col(layout.role), F.col(layout.text)).alias("turn"))
        return chats.groupBy(id_column).agg(
            F.transform(F.sort_array(F.collect_list(rows)), lambda r: r["turn"]).alias("turns")
        )
    if layout.messages:
        names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
        turns = F.transform(
            F.coalesce(layout.messages, F.array().cast(chats.schema[layout.messages].dataType)),
            lambda m: _turn(F.coalesce(names[m[layout.role]], m[layout.role]), m[layout.text]),
        )
    else:
        turns = F.array(*[
            _turn(F.lit(role), F.concat_ws("\n\n", *[F.nullif(F.col(c), F.lit("")) for c in columns]))
            for role, columns in layout.single
        ])
    return chats.select(id_column, turns.alias("turns"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_ESCAPE), F.lit(r"$1\\$2"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_UNESCAPE), F.lit("$1$2"))


def format_chats(chats: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """``formatted`` text of every conversation, and ``loss_spans``: where the
    texts to learn from lie in it (code points, end exclusive)."""
    turns = canonical_turns(chats, id_column)
    written = F.transform("turns", lambda t: F.struct(
        (t["role"] == TRAINED_ROLE).alias("trained"),
        F.concat(F.lit(ROLE_MARK), escape(t["role"]), F.lit(TEXT_MARK)).alias("head"),
        escape(t["text"]).alias("body"),
    ))
    spans = F.aggregate(
        "written",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda s, t: F.struct(
            (s["at"] + F.length(t["head"]) + F.length(t["body"]) + len(END_MARK)).alias("at"),
            F.when(t["trained"], F.array_append(s["spans"], F.struct(
                (s["at"] + F.length(t["head"])).alias("start"),
                (s["at"] + F.length(t["head"]) + F.length(t["body"])).alias("end"),
            ))).otherwise(s["spans"]).alias("spans"),
        ),
        lambda s: s["spans"],
    )
    text = F.array_join(F.transform("written", lambda t: F.concat(t["head"], t["body"], F.lit(END_MARK))), "")
    return turns.select(id_column, written.alias("written")).select(
        id_column, text.alias("formatted"), spans.alias("loss_spans")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as they were before."""
    written = F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != "")
    return F.transform(written, lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, len(ROLE_MARK) + 1, 2**31 - 1), TEXT_MARK, 1)).alias("role"),
        unescape(F.substring_index(t, TEXT_MARK, -1)).alias("text"),
    ))


def format_report(chats: DataFrame) -> DataFrame:
    """Digests of every formatted conversation, read back from the format:
    its turns, the texts under the loss mask, and its length."""
    turns = read_turns(F.col("formatted"))
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"])
    )), "")
    return (
        format_chats(chats)
        .select("conv_id", turns.alias("turns"), learned.alias("learned"), F.length("formatted").alias("size"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
            .alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.col("size").cast("long").alias("formatted_chars"),
        )
    )
