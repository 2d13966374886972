"""Chat formatting: turns become marked text with a loss flag for every segment.

A template declares the marks around a turn, the order in which roles may follow each other
and the roles whose texts are learned. Marks that occur inside a text are escaped, so the
formatted text can be read back without loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = "conv_id bigint, position bigint, text string, loss boolean, in_order boolean"
DIGESTS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint, in_order boolean"
)


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written.

    A turn is `opening`, the role, `after_role`, the text and `closing`. `order` names the roles
    that may follow a role; the empty role stands for the beginning. Texts of `learned` roles
    carry the loss flag. Both marks begin with the same character, which they hold only once.
    """

    opening: str = "<turn "
    after_role: str = ">\n"
    closing: str = "</turn>\n"
    order: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    learned: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first = self.opening[:1]
        marks = (self.opening, self.closing)
        if not first.strip() or first == "\\" or any(m[:1] != first or m.count(first) > 1 for m in marks):
            raise ValueError("opening and closing must begin with the same character and hold it only once")

    def escape(self, text: str) -> str:
        """The text with a backslash code in place of the first character of any mark."""
        text = text.replace("\\", "\\\\")
        for mark in (self.opening.strip(), self.closing.strip()):
            text = text.replace(mark, "\\m" + mark[1:])
        return text

    def escape_role(self, role: str) -> str:
        """A role that holds neither the marks' first character nor that of `after_role`."""
        role = role.replace("\\", "\\\\").replace(self.opening[0], "\\m")
        return role.replace(self.after_role[0], "\\r")

    def unescape(self, text: str) -> str:
        codes = {"\\": "\\", "m": self.opening[0], "r": self.after_role[0]}
        return re.sub(r"\\([\\mr])", lambda code: codes[code[1]], text)

    def read_turn(self, turn: str) -> tuple[str, str]:
        """Role and text of a formatted turn without its closing mark."""
        role, text = turn.removeprefix(self.opening).split(self.after_role, 1)
        return self.unescape(role), self.unescape(text)


def _batches(rows: Iterator[tuple], names: str, size: int = 1000) -> Iterator[pa.RecordBatch]:
    kinds = {"bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [part.split() for part in names.split(", ")]
    schema = pa.schema([(name, kinds[kind]) for name, kind in fields])
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in held], schema=schema)

    for row in rows:
        held.append(row)
        if len(held) >= size:
            yield batch()
            held.clear()
    if held:
        yield batch()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, 1000).columns), strict=True)


def format_chat(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Formatted conversations as text segments: conv_id, position, text, loss, in_order.

    Takes conv_id, turn, role and text; other columns are ignored. The segments of a conversation
    put together in order of position are its formatted text, and `loss` marks those to learn.
    `in_order` turns false at the first turn whose role the template does not allow there; such
    turns are formatted all the same.

    Turns are ordered by number, equal numbers by role and text; repeated rows are turns of their
    own. A null text or role counts as empty. Turns without a conv_id form one conversation. Turns
    pass through a task one by one, so a conversation may be larger than memory.
    """
    chosen = template or ChatTemplate()

    def segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        current, position, state, in_order = object(), 0, "", True
        for conversation, role, text in rows:
            if conversation != current:
                current, position, state, in_order = conversation, 0, "", True
            in_order = in_order and role in chosen.order.get(state, ())
            state = role
            head = chosen.opening + chosen.escape_role(role) + chosen.after_role
            for part, loss in ((head, False), (chosen.escape(text), role in chosen.learned), (chosen.closing, False)):
                if part:
                    yield conversation, position, part, loss, in_order
                    position += 1

    ordered = (
        turns.select(
            F.col("conv_id").cast("long").alias("conv_id"),
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
    )
    return ordered.mapInArrow(lambda batches: _batches(segments(_rows(batches)), SEGMENTS), SEGMENTS)


def digest_chat(segments: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """What formatted conversations say, read back from their text: one row per conversation.

    `turns_sha256` covers role, line feed, text and line feed of every turn; `loss_chars` and
    `loss_sha256` cover the unescaped text under the loss flags; `formatted_chars` counts the
    code points of the formatted text.
    """
    chosen = template or ChatTemplate()

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        current, started = None, False
        for conversation, text, loss, in_order in rows:
            if not started or conversation != current:
                if started:
                    yield current, n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), chars, valid
                current, started, unread = conversation, True, ""
                turns, learned, n_turns, loss_chars, chars, valid = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, True
            chars, valid = chars + len(text), valid and in_order
            if loss:
                plain = chosen.unescape(text)
                learned.update(plain.encode("utf-8", "surrogatepass"))
                loss_chars += len(plain)
            unread += text
            while chosen.closing in unread:
                turn, unread = unread.split(chosen.closing, 1)
                turns.update("{}\n{}\n".format(*chosen.read_turn(turn)).encode("utf-8", "surrogatepass"))
                n_turns += 1
        if started:
            yield current, n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), chars, valid

    ordered = (
        segments.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .select("conv_id", "text", "loss", "in_order")
    )
    return ordered.mapInArrow(lambda batches: _batches(digests(_rows(batches)), DIGESTS), DIGESTS)
