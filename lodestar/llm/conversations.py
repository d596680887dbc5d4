"""Conversations as training text, rebuilt from their event logs.

A log holds what happened to a conversation, in any order of arrival: whole
messages, pieces of streamed messages, edits and regenerations.  Folding the
events gives the final messages, and a template writes these as one text with
a mask of the parts that a model should learn to produce.

Events of a conversation are sorted by message and then by sequence number, so
the fold holds one message at a time, however long a conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A formatted conversation continues in another row beyond this length.
PART_CHARS = 4_000_000
#: Rows and characters that a task writes at once.
BATCH_ROWS, BATCH_CHARS = 2_000, 8_000_000

FORMATTED = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()),
    ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

#: [INST] [/INST] [ROLE] [/ROLE] <s> </s> open and close turns.  Within texts they are escaped.
_CONTROL = re.compile(r"([\[<])(\\*)(?=/?(?:INST\]|ROLE\]|s>))")
_TURN = re.compile(r"\[INST\] (?:\[ROLE\](?P<role>.*?)\[/ROLE\] )?(?P<text>.*?) \[/INST\]|<s>(?P<reply>.*?)</s>", re.S)


def escape(text: str) -> str:
    """Put a backslash after the first character of each control string.

    One that has backslashes there already gets one more, so ``unescape``
    gives back every text.
    """
    return _CONTROL.sub(lambda found: found[0] + "\\", text)


def unescape(text: str) -> str:
    return _CONTROL.sub(lambda found: found[1] + found[2][1:], text)


def write_turn(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and where the part to learn starts and ends in it (0, 0: nothing to learn)."""
    text = escape(text)
    if role == "assistant":
        return f"<s>{text}</s>", 3, 3 + len(text)
    name = "" if role == "user" else f"[ROLE]{escape(role)}[/ROLE] "
    return f"[INST] {name}{text} [/INST]", 0, 0


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of the turns in a formatted text."""
    for found in _TURN.finditer(text):
        if found["reply"] is not None:
            yield "assistant", unescape(found["reply"])
        else:
            yield "user" if found["role"] is None else unescape(found["role"]), unescape(found["text"])


def fold_events(events: Iterable[tuple]) -> Iterator[tuple]:
    """``conv_id, role, text`` of the final messages.

    Events are ``conv_id, message, seq, kind, role, text``, sorted by all of
    these; ``format_conversations`` says what they mean.
    """
    for conversation, own in groupby(events, lambda event: event[0]):
        cut = None  # the last regeneration of this or an earlier message
        for _, changes in groupby(own, lambda event: event[1]):
            role, pieces, before = "", None, None
            for event in changes:
                _, _, seq, kind, by, text = event
                if event == before or (cut is not None and seq <= cut):
                    continue
                before = event
                role = by or role
                if kind == "regenerate":
                    cut, pieces = seq, [text or ""]
                elif kind == "delta" and pieces is not None:
                    pieces.append(text or "")
                else:
                    pieces = [text or ""]
            if pieces is not None:
                yield conversation, role, "".join(pieces)


def turn_events(turns: DataFrame) -> DataFrame:
    """A table of finished turns (``conv_id``, ``turn``, ``role``, ``text``) as an event log.

    Every row is one message, repeated rows included; rows of the same turn
    follow each other by role and text, and rows without a turn come last.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    return turns.select("conv_id", F.row_number().over(order).alias("message"), F.lit(0).alias("seq"),
                        F.lit("message").alias("kind"), "role", "text")


def format_conversations(events: DataFrame) -> DataFrame:
    """``conv_id, part, text, loss``: conversations as formatted text with the spans to learn.

    ``events`` has ``conv_id``, ``message`` (its place in the conversation),
    ``seq`` (the event's place in the conversation's log), ``kind``, ``role``
    and ``text``.  Kinds: ``message`` and ``edit`` give a message's whole text,
    ``delta`` adds to it, and ``regenerate`` starts a message anew and removes
    all later ones.  An event that arrives twice counts once.

    Only assistant texts are learned: ``loss`` holds their spans in code points.
    A conversation beyond ``PART_CHARS`` continues in more rows, numbered by
    ``part``, which end between turns.  Null texts and roles are empty, events
    without an id form one conversation, and those without a place come first.
    """
    first = F.lit(-(1 << 63)).cast("bigint")
    columns = [F.col("conv_id").cast("bigint").alias("conv_id"),
               *[F.coalesce(F.col(c).cast("bigint"), first).alias(c) for c in ("message", "seq")],
               *[F.col(c).cast("string").alias(c) for c in ("kind", "role", "text")]]
    rows = events.select(*columns).repartition("conv_id")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log = (event for batch in batches for event in zip(*(column.to_pylist() for column in batch.columns)))
        rows, held = [], 0
        for row in _parts(fold_events(log)):
            rows.append(row)
            held += len(row["text"])
            if len(rows) >= BATCH_ROWS or held >= BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(rows, FORMATTED)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, FORMATTED)

    return rows.sortWithinPartitions(*rows.columns).mapInArrow(
        write, "conv_id bigint, part bigint, text string, loss array<struct<start: bigint, end: bigint>>")


def _parts(messages: Iterable[tuple]) -> Iterator[dict]:
    for conversation, own in groupby(messages, lambda message: message[0]):
        part, size, turns, loss = 0, 0, [], []
        for _, role, text in own:
            if size > PART_CHARS:
                yield {"conv_id": conversation, "part": part, "text": "".join(turns), "loss": loss}
                part, size, turns, loss = part + 1, 0, [], []
            turn, start, end = write_turn(role, text)
            if end:
                loss.append({"start": size + start, "end": size + end})
            turns.append(turn)
            size += len(turn)
        yield {"conv_id": conversation, "part": part, "text": "".join(turns), "loss": loss}


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, to compare them with their source.

    Turns are read back from the text: their number and a digest of role, line
    feed, text, line feed for each.  ``loss_chars`` and ``loss_sha256`` cover
    the unescaped text under the mask, ``formatted_chars`` the text as written.
    """
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = []
        for conversation, parts in groupby(rows, lambda row: row[0]):
            turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, _, text, spans in parts:
                for role, said in read_turns(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for span in spans:
                    learned = unescape(text[span["start"]:span["end"]])
                    loss.update(learned.encode())
                    loss_chars += len(learned)
                chars += len(text)
            found.append((conversation, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
            if len(found) == BATCH_ROWS:
                yield _digests(found)
                found = []
        yield _digests(found)

    rows = formatted.select("conv_id", "part", "text", "loss").repartition("conv_id")
    return rows.sortWithinPartitions("conv_id", "part").mapInArrow(
        digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    number, text = pa.int64(), pa.string()
    kinds = {"conv_id": number, "n_turns": number, "turns_sha256": text, "loss_chars": number, "loss_sha256": text,
             "formatted_chars": number}
    return pa.RecordBatch.from_arrays([pa.array([row[at] for row in rows], kind)
                                       for at, kind in enumerate(kinds.values())], names=list(kinds))
