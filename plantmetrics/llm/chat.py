"""Chat formatting: a declarative template renders turns as text segments with loss flags."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = ""


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which roles are trained on, and which role may follow which.

    ``marks`` has the opening and closing marks of each role; ``other`` has those of any further
    role, whose name stands between its first two marks.  Every mark starts with a character of
    ``reserved`` or is blank, and ``codes`` replaces those characters inside texts, so a text can
    never contain a mark.  ``follows`` is the transition table of the turn order: the roles allowed
    after each role, with ``""`` for the start; ``ends`` are the roles a conversation may end on.
    """

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>\n", "\n<</SYS>>\n\n"),
        "user": ("[INST] ", " [/INST] "),
        "assistant": ("", "</s>"),
    })
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    # The escape character comes first, so that the codes of the others stay as they are.
    codes: dict[str, str] = field(default_factory=lambda: {"\\": "\\\\", "<": "\\l", "[": "\\b"})
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: tuple[str, ...] = ("assistant",)

    def escape(self, text: Column) -> Column:
        for char, code in self.codes.items():
            text = F.replace(text, F.lit(char), F.lit(code))
        return text

    def unescape(self, text: str) -> str:
        back = {code: char for char, code in self.codes.items()}
        return re.sub(r"\\.", lambda m: back[m[0]], text, flags=re.S)

    def read_turn(self, turn: str) -> tuple[str, str]:
        """Role and text of a formatted turn."""
        first, second, close = self.other
        if turn.startswith(first):
            role, _, rest = turn[len(first):].partition(second)
            return self.unescape(role), self.unescape(rest[:-len(close)])
        # An empty opening mark fits any turn, so the longest mark that fits is the one.
        role = max((r for r, m in self.marks.items() if turn.startswith(m[0])), key=lambda r: len(self.marks[r][0]))
        opening, closing = self.marks[role]
        return role, self.unescape(turn[len(opening):len(turn) - len(closing)])


def format_turns(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per turn of ``turns`` (conv_id, turn, role, text) with its formatted segments.

    Adds ``segments``, an array of (text, loss) whose texts, in order of the turns, concatenate to
    the formatted conversation, and ``in_order``, whether the role may stand where it does (for the
    last turn also: whether the conversation may end there).  Null roles and texts count as empty;
    turns with the same number stand in order of role and text, and repeated rows are all kept.
    Turns out of order are formatted like any other.  Rows leave sorted within each
    partition, and all turns of a conversation are in one partition.  Other columns are dropped.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    order = ["turn", "role", "text"]
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)
    by_conv = Window.partitionBy("conv_id").orderBy(*order)

    allowed = F.lit(False)
    before, after = F.lag("role", 1, START).over(by_conv), F.lead("role").over(by_conv)
    for role, following in template.follows.items():
        allowed = allowed | ((before == role) & F.col("role").isin(*following))
    in_order = allowed & (after.isNotNull() | F.col("role").isin(*template.ends))

    first, second, close = template.other
    opening = F.concat(F.lit(first), template.escape(F.col("role")), F.lit(second))
    closing = F.lit(close)
    for role, (left, right) in template.marks.items():
        opening = F.when(F.col("role") == role, left).otherwise(opening)
        closing = F.when(F.col("role") == role, right).otherwise(closing)

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.array(segment(opening, F.lit(False)),
                       segment(template.escape(F.col("text")), F.col("role").isin(*template.trained)),
                       segment(closing, F.lit(False)))
    return rows.select("conv_id", "turn", segments.alias("segments"), in_order.alias("in_order"))


class _Digest:
    """Running totals of one conversation; holds hashes, never its turns."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.n_turns, self.loss_chars, self.formatted_chars = conv_id, 0, 0, 0
        self.turns, self.loss, self.in_order = hashlib.sha256(), hashlib.sha256(), True

    def add(self, template: ChatTemplate, segments: list[dict], in_order: bool) -> None:
        formatted = "".join(s["text"] for s in segments)
        role, text = template.read_turn(formatted)
        trained = template.unescape("".join(s["text"] for s in segments if s["loss"]))
        self.turns.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
        self.loss.update(trained.encode("utf-8", "surrogatepass"))
        self.n_turns += 1
        self.loss_chars += len(trained)
        self.formatted_chars += len(formatted)
        self.in_order &= bool(in_order)

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(),
                self.formatted_chars, self.in_order)


DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long, valid_order boolean")


def read_back(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation with digests of what its formatted segments say.

    Takes the rows of :func:`format_turns`, parses each formatted turn, and hashes roles and texts
    and the unescaped text under the loss mask.  Turns stream through one by one, so a
    conversation of any length needs constant memory.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in DIGESTS.split(", ")]
        current: _Digest | None = None
        for batch in batches:
            done = []
            for conv, segments, ok in zip(batch["conv_id"], batch["segments"], batch["in_order"]):
                conv = None if pd.isna(conv) else int(conv)
                if current is None or conv != current.conv_id:
                    done += [current.row()] if current else []
                    current = _Digest(conv)
                current.add(template, segments, ok)
            if done:
                yield _frame(done, names)
        if current:
            yield _frame([current.row()], names)

    return formatted.select("conv_id", "segments", "in_order").mapInPandas(digest, DIGESTS)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})


def chat_report(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format all conversations of ``turns`` and digest what the formatted output says."""
    return read_back(format_turns(turns, template), template)
