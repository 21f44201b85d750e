"""Format conversations for training, and read them back.

Grammar of the formatted text::

    conversation := turn*
    turn         := "<s>" role "[INST]" text "[/INST]" "</s>"

A control string inside a role or text is escaped by a backslash after its
first character; one that has backslashes there already gets one more, so
reading takes exactly one away and every text can be told apart.

Each turn is formatted plainly first and parsed again.  Only if the parser does
not return the turn as it was, its content is escaped, until it does.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN = "<s>{}[INST]{}[/INST]</s>"
PARSER = re.compile(r"<s>(.*?)\[INST\](.*?)\[/INST\]</s>", re.DOTALL)
CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\])")
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\])")


def parse(formatted: str) -> list[tuple[str, str]] | None:
    """The ``(role, text)`` turns of formatted text; None if it does not follow the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        match = PARSER.match(formatted, at)
        if not match:
            return None
        turns.append(tuple(ESCAPED.sub(r"\1\2\3", part) for part in match.groups()))
        at = match.end()
    return turns


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn, and where its text starts and ends there."""
    own_role, own_text = role, text
    while parse(formatted := TURN.format(own_role, own_text)) != [(role, text)]:
        own_role, own_text = (CONTROL.sub(r"\1\\\2\3", part) for part in (role, text))
    start = len(TURN.format(own_role, "")) - len("[/INST]</s>")
    return formatted, start, start + len(own_text)


def format_conversations(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """``id, turn, role, text, formatted, loss_start, loss_end`` of each row.

    A conversation's formatted text is its rows' ``formatted`` by ``turn``, then
    role and text.  Code points ``loss_start`` to ``loss_end`` (exclusive) of a row
    count for the training loss: the text of ``trained_role``, and nothing of others.

    A null role or text is empty.  Rows are formatted one by one, so a
    conversation of any length is spread over all tasks.  Repeated rows are
    turns of their own.  Other columns play no part.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = batch["role"].to_pylist(), batch["text"].to_pylist()
            made = [format_turn(role, text) for role, text in zip(roles, texts, strict=True)]
            spans = [(s, e) if r == trained_role else (0, 0) for (_, s, e), r in zip(made, roles, strict=True)]
            yield (
                batch.append_column("formatted", pa.array([f for f, _, _ in made], pa.string()))
                .append_column("loss_start", pa.array([s for s, _ in spans], pa.int64()))
                .append_column("loss_end", pa.array([e for _, e in spans], pa.int64()))
            )

    rows = turns.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    return rows.mapInArrow(
        render, "id long, turn long, role string, text string, formatted string, loss_start long, loss_end long"
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back; one row of counts and checksums for each.

    ``turns_sha256`` is over role, line feed, text and line feed of all turns in
    order, ``loss_sha256`` over the text that counts for the loss; both are over
    parsed and unescaped text.  A checksum needs its turns in order, so each
    conversation passes through one task, as a stream of which one row is held.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, current, done = None, None, []
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("id", "formatted", "loss_start", "loss_end"))
            for own, text, start, end in zip(*columns, strict=True):
                if current is None or own != last:
                    if current:
                        done.append((last, *current.row()))
                    last, current = own, _Digest()
                current.add(text, start, end)
            yield _digest_rows(done)
            done = []
        if current:
            yield _digest_rows([(last, *current.row())])

    order = ["id", "turn", "role", "text"]
    return (
        formatted.repartition("id")
        .sortWithinPartitions(*order)
        .select("id", "formatted", "loss_start", "loss_end")
        .mapInArrow(
            read,
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )


class _Digest:
    def __init__(self):
        self.turns = self.loss_chars = self.chars = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, end: int) -> None:
        for role, text in parse(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        trained = ESCAPED.sub(r"\1\2\3", formatted[start:end])
        self.loss_chars += len(trained)
        self.loss.update(trained.encode())
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.string() if name.endswith("sha256") else pa.int64() for name in names]
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
