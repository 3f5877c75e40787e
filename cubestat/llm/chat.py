"""Format conversations for training from a declarative template.

A ``Template`` lists the marks around each role's turns, which roles carry
loss, and which role may follow which.  A finite-state machine over the roles
checks the order of turns; each turn becomes text segments with a loss flag.
Marks that occur inside a text are escaped, so the formatted string can be read
back exactly.  Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"
INVALID = "invalid"


@dataclass(frozen=True)
class Turn:
    """What stands before and after a turn, and whether its text is learned."""

    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """A chat format.  The first character of a mark must stand nowhere else in
    any mark: this keeps a mark from appearing where two texts meet."""

    turns: dict[str, Turn]
    #: For each state (``start`` or the last role), the roles that may follow.
    order: dict[str, tuple[str, ...]]
    #: Roles a conversation may end with.
    final: tuple[str, ...]
    #: Marks of a role that ``turns`` doesn't list: before its name, between
    #: name and text, and after the text.
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    marks: tuple[str, ...] = field(init=False)

    def __post_init__(self) -> None:
        marks = tuple(m.strip() for t in self.turns.values() for m in (t.opening, t.closing)) + self.other
        object.__setattr__(self, "marks", marks)
        firsts = {m[:1] for m in marks}
        if any(not m or "&" in m or firsts & set(m[1:]) for m in marks) or firsts & set("&#;0123456789"):
            raise ValueError(f"ambiguous marks in the template: {marks}")


INSTRUCTIONS = Template(
    turns={
        "system": Turn("[SYS] ", " [/SYS]\n"),
        "user": Turn("[INST] ", " [/INST]"),
        "assistant": Turn("<s>", "</s>", loss=True),
    },
    order={START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    final=("assistant",),
)


def escape(text: Column, template: Template) -> Column:
    """``text`` without any mark of the template; ``unescape`` restores it."""
    text = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for mark in sorted(set(template.marks)):
        text = F.replace(text, F.lit(mark), F.lit(f"&#{ord(mark[0])};{mark[1:]}"))
    return text


def unescape(text: Column, template: Template) -> Column:
    for first in sorted({mark[0] for mark in template.marks}):
        text = F.replace(text, F.lit(f"&#{ord(first)};"), F.lit(first))
    return F.replace(text, F.lit("&amp;"), F.lit("&"))


def _segment(text: Column, loss: bool) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def format_conversations(conversations: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """One row per ``conv_id`` of ``conversations`` (``conv_id``, ``turn``,
    ``role``, ``text``): its ``segments`` (``text``, ``loss``) in order,
    ``n_turns``, and ``valid``, whether the template allows its order of roles.

    Rows with equal ``turn`` follow each other by role and text, and rows with a
    null one come first; repeated rows are repeated turns.  A null text or role
    counts as empty, and rows with a null ``conv_id`` form one conversation.  An
    invalid conversation is formatted all the same.  A conversation must fit
    into one row."""
    empty = F.lit("")
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")))).alias("turns"))

    def segments(turn: Column) -> Column:
        text = escape(turn["text"], template)
        before, between, after = template.other
        out = F.array(_segment(F.concat(F.lit(before), escape(turn["role"], template), F.lit(between)), False),
                      _segment(text, False), _segment(F.lit(after), False))
        for role, marks in template.turns.items():
            out = F.when(turn["role"] == role, F.array(
                _segment(F.lit(marks.opening), False), _segment(text, marks.loss),
                _segment(F.lit(marks.closing), False))).otherwise(out)
        return out

    allowed = F.array(*[F.lit(f"{state}>{role}") for state, roles in template.order.items() for role in roles])
    state = F.aggregate("turns", F.lit(START), lambda last, turn: F.when(
        F.array_contains(allowed, F.concat(last, F.lit(">"), turn["role"])), turn["role"]).otherwise(F.lit(INVALID)))
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), state.isin(*template.final).alias("valid"),
        F.flatten(F.transform("turns", segments)).alias("segments"))


def formatted_text(segments: str | Column = "segments") -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: str | Column = "segments", template: Template = INSTRUCTIONS) -> Column:
    """All text under the loss mask as it was before formatting."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"], template)), "")


def read_turns(formatted: Column, template: Template = INSTRUCTIONS) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation."""
    openings = [t.opening for t in template.turns.values()] + [template.other[0]]
    pieces = F.split(formatted, "(?=" + "|".join(re.escape(o) for o in openings) + ")")

    def turn(piece: Column) -> Column:
        before, between, after = template.other
        inner = F.substring(piece, F.lit(len(before) + 1), F.length(piece) - len(before) - len(after))
        name = F.substring_index(inner, between, 1)
        out = F.struct(unescape(name, template).alias("role"), unescape(F.substring(
            inner, F.length(name) + len(between) + 1, F.length(inner)), template).alias("text"))
        for role, marks in template.turns.items():
            text = F.substring(piece, F.lit(len(marks.opening) + 1),
                               F.length(piece) - len(marks.opening) - len(marks.closing))
            out = F.when(F.startswith(piece, F.lit(marks.opening)), F.struct(
                F.lit(role).alias("role"), unescape(text, template).alias("text"))).otherwise(out)
        return out
    return F.transform(F.filter(pieces, lambda p: p != ""), turn)
