"""Chat formatting: conversations as training text with a loss mask.

A turn's content is a text, or typed parts: text, image, audio and document.  A visitor flattens the parts in
order: texts are escaped, attachments become numbered placeholders whose reference and expanded token count
are recorded.  Marks of turns and placeholders start a line and are never preceded by a backslash; a text that
holds such a string gets one backslash more before it, which reading back removes.

Turns stream through a task in order, and the text of a conversation is cut into pieces of bounded
length between turns, so that a conversation of any length needs little memory.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters after which a conversation continues in a further piece.
PIECE_CHARS = 1 << 20
#: Tokens that stand for an attachment: per image patch of 28 x 28 pixels, second of audio, document page.
PATCH_PIXELS, TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 1000

_MARK = r"</?(?:turn|image|audio|document)\b"
_ESCAPE, _UNESCAPE = re.compile(rf"(\\*{_MARK})"), re.compile(rf"\\(\\*{_MARK})")
_TURN = re.compile(r'<turn ("(?:[^"\\]|\\.)*")>\n(.*?)\n</turn>\n', re.DOTALL)
_PLACEHOLDER = re.compile(r"\n<(?:image|audio|document) \d+>\n")
_FORMATTED = (
    "conv_id long, piece int, text string, loss array<struct<start:int,end:int>>, "
    "attachments array<struct<number:int,kind:string,ref:string,tokens:int>>"
)


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


class Flattener:
    """Visits the parts of one turn and writes them one after the other from position ``at``."""

    def __init__(self, at: int, attachments: list[dict]):
        self.at, self.written, self.text_spans, self.attachments = at, [], [], attachments

    def write(self, text: str) -> None:
        self.written.append(text)
        self.at += len(text)

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type']}")(part)

    def visit_text(self, part: dict) -> None:
        start = self.at
        self.write(escape(part.get("text") or ""))
        self.text_spans.append({"start": start, "end": self.at})

    def visit_image(self, part: dict) -> None:
        self._attach(part, ceil((part.get("width") or 0) / PATCH_PIXELS) * ceil((part.get("height") or 0) / PATCH_PIXELS))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, ceil((part.get("seconds") or 0) * TOKENS_PER_SECOND))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part.get("pages") or 0) * TOKENS_PER_PAGE)

    def _attach(self, part: dict, tokens: int) -> None:
        number = len(self.attachments)
        self.attachments.append({"number": number, "kind": part["type"], "ref": part.get("ref"), "tokens": tokens})
        self.write(f"\n<{part['type']} {number}>\n")


def _parts(content) -> list[dict]:
    if content is None or isinstance(content, str):
        return [{"type": "text", "text": content}]
    return [p.asDict() if hasattr(p, "asDict") else dict(p) for p in content]


def format_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", content_col: str = "text", trained_role: str = "assistant"
) -> DataFrame:
    """Formatted pieces of every conversation: the id, ``piece`` from 0, ``text``, ``loss`` (spans of the
    trained role's texts, in characters) and ``attachments``, numbered within the piece.

    Turns are ordered by number; equal numbers, then repeated rows, by role and content.  A null text or role
    counts as empty; rows without an id form one conversation.  An empty table gives no pieces.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, piece, text, at, loss, attachments, done = None, 0, [], 0, [], [], []
        frame_of = lambda rows: pd.DataFrame(rows, columns=["conv_id", "piece", "text", "loss", "attachments"]).astype({"conv_id": "Int64"})

        for frame in frames:
            for conv_id, role, content in zip(frame["conv_id"], frame["role"], frame["content"], strict=True):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if text and (conv_id != now or at >= PIECE_CHARS):
                    done.append((now, piece, "".join(text), loss, attachments))
                    piece = piece + 1 if conv_id == now else 0
                    text, at, loss, attachments = [], 0, [], []
                now, role = conv_id, role or ""
                turn = Flattener(at, attachments)
                turn.write(f"<turn {json.dumps(role, ensure_ascii=False)}>\n")
                for part in _parts(content):
                    turn.visit(part)
                turn.write("\n</turn>\n")
                text += turn.written
                at = turn.at
                if role == trained_role:
                    loss += turn.text_spans
            yield frame_of(done)
            done = []
        if text:
            yield frame_of([(now, piece, "".join(text), loss, attachments)])

    rows = turns.select(F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(content_col).alias("content"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "content")
    return ordered.select("conv_id", "role", "content").mapInPandas(run, _FORMATTED)


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted piece, without its placeholders."""
    at = 0
    while at < len(text):
        turn = _TURN.match(text, at)
        if turn is None:
            raise ValueError(f"no turn at character {at}")
        yield json.loads(turn[1]), "".join(map(unescape, _PLACEHOLDER.split(turn[2])))
        at = turn.end()


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of every conversation, read from its formatted pieces alone: ``n_turns``; ``turns_sha256`` over role
    and text of each turn, each followed by a line feed; ``loss_chars`` and ``loss_sha256`` over the unescaped text
    under the loss mask; and ``formatted_chars``."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        now, turns, loss, done = None, None, None, []
        n_turns = loss_chars = chars = 0
        frame_of = lambda rows: pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})
        digests = lambda: (now, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)

        for frame in frames:
            for conv_id, text, spans in zip(frame["conv_id"], frame["text"], frame["loss"], strict=True):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if turns is None or conv_id != now:
                    if turns is not None:
                        done.append(digests())
                    now, turns, loss, n_turns, loss_chars, chars = conv_id, hashlib.sha256(), hashlib.sha256(), 0, 0, 0
                for role, own in read_turns(text):
                    turns.update(f"{role}\n{own}\n".encode())
                    n_turns += 1
                for span in spans:
                    trained = unescape(text[span["start"] : span["end"]])
                    loss.update(trained.encode())
                    loss_chars += len(trained)
                chars += len(text)
            yield frame_of(done)
            done = []
        if turns is not None:
            yield frame_of([digests()])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return ordered.select("conv_id", "text", "loss").mapInPandas(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
