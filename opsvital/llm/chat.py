"""Chat formatting: turns of conversations to training text with a loss mask.

A declarative template says how the turns of each role are marked, which role
may follow which, and which text is learned.  A finite-state machine over the
roles walks each conversation in order and emits its text in segments, each
with a loss flag and a flag that tells whether the turn came in its place.

Texts may hold anything, the template's own marks included.  Inside a mark that
occurs in a text, an escape character is inserted after the first character
(one more if there are some already); taking one away restores the text, so
the formatted text can be read back exactly.

Conversations are sorted in Spark's shuffle and streamed, so neither a
conversation nor a partition is ever held whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"


@dataclass(frozen=True)
class Marks:
    """What stands before and after a turn's text, and whether the text is learned."""

    before: str
    after: str
    learn: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Marks by role, and the machine: the roles that may follow each role (``None``: the start).

    Roles without marks are written between ``role`` and ``body`` before their text.
    All marks must begin with a character that occurs in none of them later on.
    """

    roles: dict[str, Marks]
    follows: dict[str | None, tuple[str, ...]]
    role: str = "[ROLE]"
    body: str = "[TEXT]"
    end: str = "[/TEXT]"
    marks: re.Pattern = field(init=False, repr=False)

    def __post_init__(self) -> None:
        all_marks = {m for r in self.roles.values() for m in (r.before, r.after)} | {self.role, self.body, self.end}
        firsts = {m[0] for m in all_marks}
        if any(c in firsts for m in all_marks for c in m[1:]):
            raise ValueError("a mark's first character may not occur later in a mark")
        escaped = "|".join(
            f"{re.escape(m[0])}{re.escape(ESCAPE)}*{re.escape(m[1:])}" for m in sorted(all_marks, key=len, reverse=True)
        )
        object.__setattr__(self, "marks", re.compile(escaped))

    def escape(self, text: str) -> str:
        return self.marks.sub(lambda m: m[0][0] + ESCAPE + m[0][1:], text)

    def unescape(self, text: str) -> str:
        return self.marks.sub(lambda m: m[0][0] + m[0][2:], text)

    def turn(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The segments of one turn: text and loss flag."""
        known = self.roles.get(role)
        if known:
            return [(known.before, False), (self.escape(text), known.learn), (known.after, False)]
        return [(self.role + self.escape(role) + self.body, False), (self.escape(text), False), (self.end, False)]


INSTRUCTIONS = ChatTemplate(
    roles={
        "system": Marks("[SYS]", "[/SYS]"),
        "user": Marks("[INST]", "[/INST]"),
        "assistant": Marks("<s>", "</s>", learn=True),
    },
    follows={None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
)

SEGMENTS = "conv_id long, turn long, segment long, text string, loss boolean, in_order boolean"


def format_conversations(turns: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """Segments of every conversation, in order within each partition.

    Turns are taken by ``turn`` (NULL first), ties by role and text; repeated rows
    are turns of their own.  NULL text and NULL role count as empty.  A turn whose
    role may not follow the one before is formatted too, with ``in_order`` false.
    """

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, state, count = object(), None, 0
        for batch in batches:
            rows = []
            for conv, turn, role, text in batch.itertuples(index=False, name=None):
                if conv != conversation:
                    conversation, state, count = conv, None, 0
                in_order = role in template.follows.get(state, ())
                for part, loss in template.turn(role, text):
                    rows.append((conv, turn, count, part, loss, in_order))
                    count += 1
                state = role
            yield pd.DataFrame(rows, columns=["conv_id", "turn", "segment", "text", "loss", "in_order"])

    sorted_turns = (
        turns.where(F.col("conv_id").isNotNull())
        .select(
            F.col("conv_id").cast("long"),
            F.col("turn").cast("long"),
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return sorted_turns.mapInPandas(walk, SEGMENTS)


def read_turns(template: ChatTemplate, text: str) -> tuple[list[tuple[str, str]], str]:
    """Role and text of the complete turns that a formatted text begins with, and the rest of it."""
    openings = {m.before: (role, m.after) for role, m in template.roles.items()}
    turns, at, opened, role, start = [], 0, None, "", 0
    for mark in template.marks.finditer(text):
        if ESCAPE in mark[0]:
            continue
        if opened is None:
            role, opened = openings.get(mark[0], ("", template.end))
            start = mark.end()
        elif mark[0] == template.body:
            role, start = template.unescape(text[start : mark.start()]), mark.end()
        elif mark[0] == opened:
            turns.append((role, template.unescape(text[start : mark.start()])))
            opened, at = None, mark.end()
    return turns, text[at:]


DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, in_order boolean"
)


def conversation_digests(segments: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """One row for each conversation, read back from its formatted text.

    Digests cover the roles and texts of all turns, and all text under the loss
    mask.  ``segments`` must come from :func:`format_conversations`, whose order it relies on.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None

        def row() -> tuple:
            c = current
            return c["id"], c["n"], c["turns"].hexdigest(), c["chars"], c["loss"].hexdigest(), c["all"], c["in_order"]

        for batch in batches:
            done = []
            for conv, text, loss, in_order in batch[["conv_id", "text", "loss", "in_order"]].itertuples(index=False):
                if current is None or conv != current["id"]:
                    if current is not None:
                        done.append(row())
                    current = dict(
                        id=conv, n=0, turns=hashlib.sha256(), loss=hashlib.sha256(), chars=0, all=0, rest="", in_order=True
                    )
                current["all"] += len(text)
                current["in_order"] &= bool(in_order)
                if loss:
                    learned = template.unescape(text)
                    current["chars"] += len(learned)
                    current["loss"].update(learned.encode())
                turns, current["rest"] = read_turns(template, current["rest"] + text)
                current["n"] += len(turns)
                for role, body in turns:
                    current["turns"].update(f"{role}\n{body}\n".encode())
            yield pd.DataFrame(done, columns=[c.split()[0] for c in DIGESTS.split(", ")])
        if current is not None:
            yield pd.DataFrame([row()], columns=[c.split()[0] for c in DIGESTS.split(", ")])

    return segments.mapInPandas(read, DIGESTS)
