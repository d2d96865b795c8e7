"""Formatting conversations for training, verified by reading them back.

A turn is written as its role and text between control strings. The written form is
parsed by a deterministic grammar and compared with the source; where a text
holds control strings itself, or looks like an escaped one, the two differ and the
text is escaped. What is written can therefore always be read back exactly, and no
text can pretend to be a turn. The control strings of other common templates are
escaped too, as some tokenizers act on them wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, MIDDLE, STOP = "<|turn|>", "<|text|>", "<|end|>"
CONTROLS = (START, MIDDLE, STOP, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|startoftext|>",
            "<s>", "</s>", "<unk>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TRAINED_ROLE = "assistant"

# Backslashes after a control string's first character mark it as text; one more or fewer is one level.
_TAILS = "|".join(re.escape(c[1:]) for c in sorted(CONTROLS, key=len, reverse=True))
_MARKED = re.compile(rf"([<\[])(\\*)(?={_TAILS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_TAILS})")
_CONTROL = re.compile("|".join(re.escape(c) for c in sorted(CONTROLS, key=len, reverse=True)))


def escape(text: str) -> str:
    return _MARKED.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


@dataclass(frozen=True)
class Turn:
    role: str
    text: str


def read_turn(written: str) -> tuple[Turn, int, int]:
    """The turn, and where its text starts and ends in ``written``. Fails unless
    the controls are exactly those of one turn."""
    controls = [(m[0], *m.span()) for m in _CONTROL.finditer(written)]
    if [c[0] for c in controls] != [START, MIDDLE, STOP] or controls[0][1] or controls[2][2] != len(written):
        raise ValueError("not one turn")
    (_, _, role), (_, role_end, start), (_, end, _) = controls
    return Turn(unescape(written[role:role_end]), unescape(written[start:end])), start, end


def write_turn(turn: Turn) -> str:
    """``turn`` in the template, escaped only where it could not be read back otherwise."""
    role, text = turn.role, turn.text
    while True:
        written = f"{START}{role}{MIDDLE}{text}{STOP}"
        try:
            read = read_turn(written)[0]
        except ValueError:
            read = None
        if read == turn:
            return written
        again = escape(turn.role), escape(turn.text)
        if again == (role, text):
            raise ValueError("this turn cannot be written")
        role, text = again


def format_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, written, loss_start, loss_end``, one row per row.

    A conversation's training text is ``written`` of its turns, one after another.
    The model learns from the characters from ``loss_start`` to ``loss_end`` of each;
    both are 0 for turns that the assistant didn't write. NULL roles and texts are empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            written, starts, ends = [], [], []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True):
                written.append(write_turn(Turn(role, text)))
                _, start, end = read_turn(written[-1]) if role == TRAINED_ROLE else (None, 0, 0)
                starts.append(start)
                ends.append(end)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(written, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                names=[*batch.schema.names, "written", "loss_start", "loss_end"])

    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "conv_id long, turn long, role string, text string, written string, "
                                "loss_start int, loss_end int")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a reader of the formatted conversations gets, one row per conversation.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    Turns are read in the order of ``turn`` (then role and text) as a stream, so a
    conversation may have any number of them.
    """
    import hashlib

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, out = None, []

        def close():
            if current:
                key, n, turns, loss_chars, loss, chars = current
                out.append((key, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))

        def flush():
            names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
            types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            columns = list(zip(*out, strict=True)) or [()] * 6
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        for batch in batches:
            for key, written, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or current[0] != key:
                    close()
                    current = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                turn, _, _ = read_turn(written)
                learnt = unescape(written[start:end])
                current[1] += 1
                current[2].update(f"{turn.role}\n{turn.text}\n".encode())
                current[3] += len(learnt)
                current[4].update(learnt.encode())
                current[5] += len(written)
            yield flush()
        close()
        yield flush()

    rows = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.select("conv_id", "written", "loss_start", "loss_end").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
