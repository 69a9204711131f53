"""Conversations as marked-up text for training, with a mask for the parts to learn.

A message consists of typed parts.  ``PartVisitor`` has one method per type and turns each
part into text or a placeholder, with the tokens that the model will put in its place.  The
template then marks who speaks.  Strings in a message that look like marks are escaped, and
``read_turns`` gets the original messages back.

The result has one row per message, so that a conversation of any length is spread over
rows; put together in order, they are the formatted conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A message's content: text parts have ``text``; the others refer to a file and say how large it is.
CONTENT = "array<struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"

#: Strings that mean something to the template or the model.  Each starts with [ or <, and
#: none has another of them further on.  So they can't overlap, and escaping is reversible.
OPEN, SAYS, CLOSE = "[TURN]", "[SAYS]", "</s>"
PLACEHOLDERS = {"image": "<image>", "audio": "<audio>", "document": "<document>"}
CONTROL = (OPEN, SAYS, CLOSE, "[INST]", "[/INST]", "<s>", *PLACEHOLDERS.values())
_LOOKALIKE = r"([\[<])(\\*)(" + "|".join(re.escape(c[1:]) for c in CONTROL) + ")"
_ESCAPED = re.compile(r"([\[<])\\(\\*)(" + "|".join(re.escape(c[1:]) for c in CONTROL) + ")")
_TURN = re.compile(re.escape(OPEN) + "(.*?)" + re.escape(SAYS) + "(.*?)" + re.escape(CLOSE), re.DOTALL)


def escape(text: Column) -> Column:
    """``text`` with a backslash after the first character of all that looks like a mark."""
    return F.regexp_replace(text, _LOOKALIKE, r"$1\\$2$3")


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return _ESCAPED.sub(r"\1\2\3", text)


@dataclass(frozen=True)
class PartVisitor:
    """How each type of part appears in the text, and how many tokens a placeholder expands to.

    Override a method to treat a type differently.
    """

    patch: int = 14
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        return self._made(escape(F.coalesce(part["text"], F.lit(""))))

    def image(self, part: Column) -> Column:
        across, down = (F.ceil(F.coalesce(part[side], F.lit(0)) / self.patch) for side in ("width", "height"))
        return self._made(F.lit(PLACEHOLDERS["image"]), part["ref"], across * down)

    def audio(self, part: Column) -> Column:
        return self._made(F.lit(PLACEHOLDERS["audio"]), part["ref"], F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * self.tokens_per_second))

    def document(self, part: Column) -> Column:
        return self._made(F.lit(PLACEHOLDERS["document"]), part["ref"], F.coalesce(part["pages"], F.lit(0)) * self.tokens_per_page)

    def visit(self, part: Column) -> Column:
        """Dispatch on the type; a part of another or no type counts as text."""
        return (
            F.when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @staticmethod
    def _made(shown: Column, ref: Column | None = None, tokens: Column | None = None) -> Column:
        return F.struct(
            shown.alias("shown"),
            F.lit(tokens is not None).alias("attached"),
            (F.lit(None) if ref is None else ref).cast("string").alias("ref"),
            F.greatest(F.lit(0), F.lit(0) if tokens is None else tokens).cast("long").alias("tokens"),
        )


def text_content(text: str = "text") -> Column:
    """Content of a message that consists of one text."""
    part = F.struct(F.lit("text").alias("type"), F.col(text).alias("text"), *(F.lit(None).alias(f) for f in ("ref", "width", "height", "seconds", "pages")))
    return F.array(part).cast(CONTENT)


def format_messages(
    messages: DataFrame,
    content: Column,
    visitor: PartVisitor = PartVisitor(),
    learned_roles: tuple[str, ...] = ("assistant",),
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
) -> DataFrame:
    """One row per message: conversation, turn, ``formatted`` text, and

    * ``loss_start``, ``loss_end``: the span of ``formatted`` to learn from (characters, end
      exclusive), which is what a learned role says, without marks; else NULL;
    * ``attachments``: place among the message's placeholders, reference and tokens of each;
    * ``attached_tokens``: their sum.

    ``content`` has the type ``CONTENT``.  NULL content, texts and roles count as empty.
    Repeated rows are repeated messages.  Other columns are not read.
    """
    role = F.coalesce(F.col(role_col), F.lit(""))
    parts = F.transform(F.coalesce(content, F.array().cast(CONTENT)), visitor.visit)
    rows = messages.select(
        F.col(conversation_col).alias("conversation"), F.col(turn_col).alias("turn"), role.alias("role"), parts.alias("parts")
    )
    rows = rows.withColumns(
        {
            "said": F.array_join(F.transform("parts", lambda p: p["shown"]), ""),
            "lead": F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(SAYS)),
            "attached": F.filter("parts", lambda p: p["attached"]),
        }
    )
    learned = F.col("role").isin(*learned_roles)
    attachments = F.transform("attached", lambda p, i: F.struct(i.alias("place"), p["ref"].alias("ref"), p["tokens"].alias("tokens")))
    return rows.select(
        F.col("conversation").alias(conversation_col),
        F.col("turn").alias(turn_col),
        F.concat("lead", "said", F.lit(CLOSE)).alias("formatted"),
        F.when(learned, F.length("lead")).alias("loss_start"),
        F.when(learned, F.length("lead") + F.length("said")).alias("loss_end"),
        attachments.alias("attachments"),
        F.aggregate("attached", F.lit(0).cast("long"), lambda total, p: total + p["tokens"]).alias("attached_tokens"),
    )


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a formatted text, as they were before formatting.

    Placeholders stand for themselves.
    """
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(formatted)]


class _Digest:
    """What one conversation says, taken in message by message."""

    def __init__(self, conversation: object) -> None:
        self.conversation, self.turns, self.learned, self.length = conversation, 0, 0, 0
        self.said, self.loss = hashlib.sha256(), hashlib.sha256()

    def take(self, formatted: str, start: int | None, end: int | None) -> None:
        self.length += len(formatted)
        for role, text in read_turns(formatted):
            self.turns += 1
            self.said.update(f"{role}\n{text}\n".encode())
        if start is not None:
            text = unescape(formatted[start:end])
            self.learned += len(text)
            self.loss.update(text.encode())

    def row(self) -> tuple:
        return self.conversation, self.turns, self.said.hexdigest(), self.learned, self.loss.hexdigest(), self.length


def conversation_digests(formatted: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Per conversation, what can be read back from its formatted messages.

    Columns: conversation, ``n_turns``, ``turns_sha256`` (role and text of each turn, each
    followed by a line break), ``loss_chars`` and ``loss_sha256`` (the text to learn from,
    unescaped), ``formatted_chars``.  Messages are taken in the order of their turn, NULL
    first; equal turns in the order of their formatted text.

    Messages stream through, so a long conversation is never held in memory.
    """
    kind = formatted.schema[conversation_col].dataType.simpleString()
    names = ["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [None, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conversation, *message in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or current.conversation != conversation:
                    done += [current.row()] if current else []
                    current = _Digest(conversation)
                current.take(*message)
            yield table(done, batch.schema.field(0).type)
            last = batch.schema.field(0).type
        if current:
            yield table([current.row()], last)

    def table(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(list(c), t or id_type) for c, t in zip(columns, types, strict=True)], names)

    ordered = formatted.select(F.col(conversation_col).alias("conversation"), F.col(turn_col).alias("turn"), "formatted", "loss_start", "loss_end")
    ordered = ordered.repartition("conversation").sortWithinPartitions("conversation", "turn", "formatted").drop("turn")
    made = ordered.mapInArrow(
        digest, f"conversation {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
    return made.withColumnRenamed("conversation", conversation_col)
