"""Conversations as single training texts with a loss mask.

A turn is written as a header line ``<turn ROLE>``, its text, and a closing
line ``</turn>``.  Control strings inside a text get one more backslash in
front than they had, which ``unescape`` takes away again; a real control string
has none.  Only assistant texts count for the loss.

Headers, texts and closings of a whole batch are copied into one preallocated
Arrow buffer by a single gather: segment lengths give the offsets, and the
offsets give each byte its source.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundhum.llm.words import blocks, text_bytes

FORMATTED = "conv_id long, formatted string, loss array<struct<start: long, length: long>>"
TURN = re.compile(r"<turn ([^\n]*)>\n(.*?)\n</turn>\n", re.DOTALL)
CONTROL = r"(\\*</?turn)"


def unescape(text: str) -> str:
    return re.sub(r"\\(\\*</?turn)", r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    role = {"\\\\": "\\", "\\n": "\n"}
    return [(re.sub(r"\\[\\n]", lambda m: role[m[0]], header), unescape(text)) for header, text in TURN.findall(formatted)]


def _assemble(turns: pa.RecordBatch) -> pa.RecordBatch:
    """One formatted row per conversation of whole, adjacent conversations."""
    roles = pc.replace_substring(pc.replace_substring(pc.fill_null(turns["role"], ""), "\\", "\\\\"), "\n", "\\n")
    heads, head_at = text_bytes(pc.binary_join_element_wise("<turn ", roles, ">\n", ""))
    texts, text_at = text_bytes(pc.replace_substring_regex(pc.fill_null(turns["text"], ""), CONTROL, r"\\\1"))
    close = np.frombuffer(b"\n</turn>\n", np.uint8)
    source = np.concatenate((heads, texts, close))
    n = turns.num_rows
    lengths = np.stack((np.diff(head_at), np.diff(text_at), np.full(n, len(close))), 1)
    first = np.stack((head_at[:-1], text_at[:-1] + len(heads), np.full(n, len(source) - len(close))), 1).ravel()
    borders = np.concatenate(([0], np.cumsum(lengths)))
    buffer = pa.allocate_buffer(int(borders[-1]))
    np.take(source, np.repeat(first - borders[:-1], lengths.ravel()) + np.arange(borders[-1]),
            out=np.frombuffer(buffer, np.uint8), mode="clip")

    ids = turns["conv_id"]
    new = np.ones(n, bool)
    if n > 1:
        number, null = pc.fill_null(ids, 0).to_numpy(zero_copy_only=False), ids.is_null().to_numpy(zero_copy_only=False)
        new[1:] = (number[1:] != number[:-1]) | (null[1:] != null[:-1])
    head = np.flatnonzero(new)
    rows = np.append(borders[:-1:3][head], borders[-1])
    formatted = pa.LargeStringArray.from_buffers(len(head), pa.py_buffer(rows.astype(np.int64)), buffer)

    # spans of assistant texts, in characters from the start of the conversation
    chars = np.cumsum(np.stack([pc.utf8_length(x).to_numpy(zero_copy_only=False) for x in (
        pc.binary_join_element_wise("<turn ", roles, ">\n", ""),
        pc.replace_substring_regex(pc.fill_null(turns["text"], ""), CONTROL, r"\\\1"))] + [np.full(n, len(close))], 1)
    ).reshape(n, 3)
    conv = np.cumsum(new) - 1
    begin = np.concatenate(([0], chars[:-1, 2]))[head][conv]
    lossy = pc.fill_null(pc.equal(turns["role"], "assistant"), False).to_numpy(zero_copy_only=False)
    spans = pa.StructArray.from_arrays([pa.array((chars[:, 0] - begin)[lossy]), pa.array((chars[:, 1] - chars[:, 0])[lossy])],
                                       ["start", "length"])
    per = np.concatenate(([0], np.cumsum(np.bincount(conv[lossy], minlength=len(head))))).astype(np.int32)
    return pa.RecordBatch.from_arrays([ids.take(pa.array(head)), formatted.cast(pa.string()),
                                       pa.ListArray.from_arrays(pa.array(per), spans)], ["conv_id", "formatted", "loss"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted text, and the character spans that count for the loss.

    Turns are ordered by turn number, equal numbers by role and text.  A null
    text or role is empty; repeated rows stay; turns without a conv_id form one
    conversation.  A conversation is one value and so must fit into a task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in blocks(batches, "text"):
            ids = batch["conv_id"]
            same = pc.equal(ids, ids[-1]) if ids[-1].is_valid else ids.is_null()
            whole = pc.index(pc.fill_null(same, False), True).as_py()
            if whole or (rest and rest[-1]["conv_id"][-1] != ids[0]):
                ready = pa.concat_batches([*rest, batch.slice(0, whole)])
                rest = []
                if ready.num_rows:
                    yield _assemble(ready)
            rest.append(batch.slice(whole))
        if rest:
            yield _assemble(pa.concat_batches(rest))

    ordered = (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
                            F.col("text").cast("string"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(run, FORMATTED)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Turns and loss text read back from formatted conversations, as counts and SHA-256 digests."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for frame in frames:
            turns = [read_turns(t) for t in frame.formatted]
            loss = ["".join(unescape(t[s["start"]: s["start"] + s["length"]]) for s in spans)
                    for t, spans in zip(frame.formatted, frame.loss, strict=True)]
            yield pd.DataFrame({
                "conv_id": frame.conv_id, "n_turns": [len(t) for t in turns],
                "turns_sha256": [sha("".join(f"{role}\n{text}\n" for role, text in t)) for t in turns],
                "loss_chars": [len(t) for t in loss], "loss_sha256": [sha(t) for t in loss],
                "formatted_chars": [len(t) for t in frame.formatted]})

    return formatted.mapInPandas(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
