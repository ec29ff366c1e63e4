"""Format conversations as training text with loss flags.

A template says how turns are marked, which roles follow each other and whose
text is learned. A state machine walks each conversation's turns in order and
writes text segments; a segment's ``loss`` says whether a model learns from
it. Marks that occur inside texts are escaped, so the text reads back exactly.

Rows of a conversation stream through one task in order, turn by turn: memory
holds one turn, however long the conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """``{role}`` in ``opens`` is the turn's role. ``follows`` has the roles
    allowed after each role, with "" before the first turn; ``ends`` the roles
    that may come last."""

    opens: str = "### {role}: "
    closes: str = "</turn>\n"
    finish: str = "</chat>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(
        default_factory=lambda: {
            "": frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user"}),
        }
    )
    ends: frozenset[str] = frozenset({"assistant"})

    def escape(self, text: str) -> str:
        """Put a backslash before every backslash, colon of a role, and mark."""
        marks = sorted({self.opens.split("{role}")[0].strip(), self.closes.strip(), self.finish.strip()} - {""}, key=len)
        return re.sub("|".join([r"\\", *map(re.escape, marks[::-1])]), lambda m: "\\" + m[0], text)

    def escape_role(self, role: str) -> str:
        return self.escape(role).replace(":", "\\:")

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def read_turn(self, text: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        before, after = self.opens.split("{role}")
        if not text.startswith(before) or not text.endswith(self.closes):
            raise ValueError("not a formatted turn")
        inner = text[len(before) : len(text) - len(self.closes)]
        role = re.match(r"(?:\\.|[^\\:])*", inner, re.DOTALL)[0]
        if not inner.startswith(after, len(role)):
            raise ValueError("not a formatted turn")
        return self.unescape(role), self.unescape(inner[len(role) + len(after) :])


TEMPLATE = Template()


def chat_segments(conversations: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """Segments of formatted text, in order, for each conversation.

    ``conversations`` has conv_id, turn, role and text, one row per turn; other
    columns are ignored. Turns are ordered by turn, then role and text, nulls
    first; repeated rows are turns of their own; null roles and texts are
    empty. Returns conv_id, segment (from 0), text, loss, and in_order: false
    for a turn whose role may not come there, and for the finish of a
    conversation that may not end there. No conversation is left out.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_id, before, number = None, None, 0

        def finish() -> tuple:
            return open_id, number, template.finish, False, before in template.ends

        for frame in frames:
            rows = []
            for conv_id, role, text in zip(frame["conv_id"], frame["role"].fillna(""), frame["text"].fillna(""), strict=True):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if before is None or conv_id != open_id:
                    if before is not None:
                        rows.append(finish())
                    open_id, before, number = conv_id, "", 0
                ok = role in template.follows.get(before, ())
                opens = template.opens.replace("{role}", template.escape_role(role))
                inner = template.escape(text)
                if role in template.learned:
                    parts = [(opens, False), (inner, True), (template.closes, False)]
                else:
                    parts = [(opens + inner + template.closes, False)]
                for part, loss in parts:
                    rows.append((conv_id, number, part, loss, ok))
                    number += 1
                before = role
            yield _frame(rows)
        if before is not None:
            yield _frame([finish()])

    def _frame(rows: list[tuple]) -> pd.DataFrame:
        frame = pd.DataFrame(rows, columns=["conv_id", "segment", "text", "loss", "in_order"])
        return frame.astype({"conv_id": "Int64"})

    return (
        conversations.select(F.col("conv_id").cast("long"), "turn", F.col("role").cast("string"), F.col("text").cast("string"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInPandas(write, "conv_id long, segment int, text string, loss boolean, in_order boolean")
    )


def read_back(segments: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """Digest each conversation from its formatted text alone.

    ``segments`` come as ``chat_segments`` gives them. Returns conv_id,
    n_turns, turns_sha256 (role, line feed, text, line feed of each turn),
    loss_chars, loss_sha256 (all learned text), formatted_chars, in_order.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turns, learned, seen, lost, chars, ok, turn = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, True, ""
        for frame in frames:
            rows = []
            for conv_id, text, loss, in_order in zip(frame["conv_id"], frame["text"], frame["loss"], frame["in_order"], strict=True):
                chars += len(text)
                ok = ok and bool(in_order)
                if loss:
                    plain = template.unescape(text)
                    learned.update(plain.encode())
                    lost += len(plain)
                elif not turn and text == template.finish:
                    rows.append((conv_id, seen, turns.hexdigest(), lost, learned.hexdigest(), chars, ok))
                    turns, learned, seen, lost, chars, ok = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, True
                    continue
                turn += text
                if not loss and turn.endswith(template.closes):
                    role, said = template.read_turn(turn)
                    turns.update(f"{role}\n{said}\n".encode())
                    seen, turn = seen + 1, ""
            columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
            yield pd.DataFrame(rows, columns=columns).astype({"conv_id": "Int64"})

    return segments.mapInPandas(
        read,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean",
    )
