"""Packing tokenised documents into fixed-length training sequences.

Each document becomes its token ids and one end id.  A document longer than a
sequence is first cut into full sequences; what remains is placed by best-fit
decreasing: longest pieces first, each into the open sequence with the least
room that still holds it.  A segment tree over the possible amounts of room
finds that sequence.  Every task packs its own rows in pools of about
``pool_tokens`` tokens, which bounds its memory; at this pool size the unfilled
ends of the last sequences of a pool are negligible.

Text is encoded word by word, each distinct word once, because the tokenizer
never joins characters across white space.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundhum.llm.words import blocks, word_column
from groundhum.sources.tables import table

AT_ONCE = 10_000  # words encoded in one call; the tokenizer's result for a word takes far more memory than its ids
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


class Room:
    """Open sequences by remaining room, under a segment tree that counts them."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]

    def add(self, room: int, sequence: tuple[int, int]) -> None:
        self.open[room].append(sequence)
        self._count(room, 1)

    def take(self, need: int) -> tuple[int, tuple[int, int]] | None:
        """The open sequence with the least room of at least ``need``, and that room."""
        node = self.leaves + need
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node *= 2
                node += not self.counts[node]
        room = node - self.leaves
        self._count(room, -1)
        return room, self.open[room].pop()

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += change
            node >>= 1


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, none longer than ``size``."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room, opened = Room(size), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        found = room.take(need)
        if found is None:
            left, number, opened = size, opened, opened + 1
        else:
            left, (number, _) = found
        sequence[i], offset[i] = number, size - left
        if left > need:
            room.add(left - need, (number, 0))
    return sequence, offset


class WordEncoder:
    """Token ids of text columns; keeps the ids of up to ``remember`` distinct words between calls."""

    def __init__(self, tokenizer_file: str, remember: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.remember = remember
        self.known: dict[str, bytes] = {}

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows end to end, and the number of ids before each row."""
        words, firsts = word_column(column)
        if not len(words):
            return np.zeros(0, np.uint32), np.zeros(len(firsts), np.int64)
        words = words.dictionary_encode()
        distinct, which = words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy()
        if len(self.known) > self.remember:
            self.known.clear()
        parts = list(map(self.known.get, distinct))
        if None in parts:
            new = [word for word, part in zip(distinct, parts) if part is None]
            for i in range(0, len(new), AT_ONCE):
                made = self.tokenizer.encode_batch_fast(new[i: i + AT_ONCE], add_special_tokens=False)
                self.known.update((word, array("I", one.ids).tobytes())
                                  for word, one in zip(new[i: i + AT_ONCE], made, strict=True))
            parts = list(map(self.known.get, distinct))
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        flat, at = np.frombuffer(b"".join(parts), np.uint32), np.cumsum(sizes) - sizes
        counts = sizes[which]
        before = np.concatenate(([0], np.cumsum(counts)))
        ids = flat[np.repeat(at[which] - before[:-1], counts) + np.arange(before[-1])]
        return ids, before[firsts]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks of a worker process."""
    return WordEncoder(tokenizer_file)


def pack(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 1,
         pool_tokens: int = 4_000_000) -> DataFrame:
    """One row per piece of a document, with its place in a sequence and its ids (little-endian, 32 bits each).

    A null or empty text is its end id alone.  Repeated rows and ids are packed
    like any others.  Sequences are numbered uniquely over the whole result;
    the part of a sequence after its last piece is padding.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from groundhum.llm import packing
        encoder = packing.word_encoder(tokenizer_file)
        number = TaskContext.get().partitionId() << 36
        pool: list[tuple] = []
        held = 0

        def place():
            nonlocal number
            ids = np.concatenate([p[2] for p in pool])
            counts = np.concatenate([p[1] for p in pool])
            docs_ = pa.concat_arrays([p[0] for p in pool])
            pieces = -(-counts // size)
            doc = np.repeat(np.arange(len(counts)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
            length = np.minimum(size, counts[doc] - start)
            sequence, offset = best_fit(length, size)
            first = (np.cumsum(counts) - counts)[doc] + start
            borders = np.append(first, len(ids)) * 4
            columns = [docs_.take(pa.array(doc)), start, length, counts[doc], sequence + number, offset]
            raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [
                None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))])
            number += int(sequence.max()) + 1
            out = pa.RecordBatch.from_arrays([pa.array(c) for c in columns] + [raw],
                                             ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            for i in range(0, len(doc), 2_000):
                part = out.slice(i, 2_000)
                yield part.set_column(6, "ids", part["ids"].cast(pa.binary()))

        for batch in blocks(batches, "text", max_bytes=3_000_000, max_rows=6_000):
            ids, before = encoder.encode(batch["text"])
            pool.append((batch["doc_id"], np.diff(before) + 1, np.insert(ids, before[1:], end_id)))
            held += len(pool[-1][2])
            if held >= pool_tokens:
                yield from place()
                pool, held = [], 0
        if pool:
            yield from place()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(packed, PIECES)


def document_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Pieces of the ``documents`` table with the CRC-32 of their ids; ``tokenizers`` defaults to TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return (pack(table(spark, root, "documents"), os.path.join(folder, "word_bpe_49k.json"))
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                    "offset"))
