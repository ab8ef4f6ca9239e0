"""The words of a corpus, counted over all documents and numbered, without a table that one machine must hold.

Documents are encoded block by block: each block keeps its own list of distinct
words, and its text as positions in that list.  The lists, far shorter than the
text, meet in Spark by word, where counts over the corpus and numbers are given,
and every block gets back the entries of its own words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundhum.llm.exchange import pack_planes, parts_of
from groundhum.llm.memory import give_back
from groundhum.llm.words import blocks, lower_ascii, text_bytes

BLOCKS = ("block long, lang string, doc_ids array<long>, counted array<boolean>, firsts binary, tokens binary, "
          "words array<string>, counts array<long>")
PIECE_END = -1


def _flags(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


def encode_words(column: pa.Array, word_breaks: bytes, piece_breaks: bytes) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of all rows as positions in a list of distinct words, the count before each row, and the list.

    A to Z count as a to z.  With ``piece_breaks``, ``PIECE_END`` stands between
    words that such a character or the end of a row keeps apart.
    """
    data, offsets = text_bytes(column)
    data = lower_ascii(data)
    outside = _flags(word_breaks + piece_breaks)[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(~outside & (edge[:-1] | np.concatenate(([True], outside[:-1]))[: len(data)]))
    ends = np.flatnonzero(~outside & (edge[1:] | np.concatenate((outside[1:], [True]))[: len(data)])) + 1
    firsts = np.searchsorted(starts, offsets)
    borders = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(borders),
                                             pa.py_buffer(np.ascontiguousarray(data[~outside]))).dictionary_encode()
    tokens = words.indices.to_numpy().astype(np.int32)
    if piece_breaks and len(tokens):
        piece = np.cumsum(_flags(piece_breaks)[data], dtype=np.int64)[starts]
        apart = np.append(piece[1:] != piece[:-1], True)
        apart[firsts[firsts > 0] - 1] = True
        at = np.flatnonzero(apart) + 1
        tokens = np.insert(tokens, at, np.int32(PIECE_END))
        firsts = firsts + np.searchsorted(at, firsts, side="right")
    return tokens, firsts, words.dictionary


def word_blocks(docs: DataFrame, word_breaks: bytes, piece_breaks: bytes = b"", block_bytes: int = 16_000_000
                ) -> DataFrame:
    """Encoded blocks of ``docs`` (doc_id, lang, text, counted); each block holds documents of one language.

    ``counts`` has the occurrences of each word in the documents marked ``counted``.
    Write the result before using it: blocks are numbered as the tasks run.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in blocks(batches, "text", max_bytes=block_bytes, max_rows=200_000):
            for lang in pc.unique(batch["lang"]).to_pylist():
                part = batch.filter(pc.equal(batch["lang"], lang))
                tokens, firsts, words = encode_words(part["text"], word_breaks, piece_breaks)
                counted = part["counted"].to_numpy(zero_copy_only=False)
                used = tokens[np.repeat(counted, np.diff(firsts))]
                counts = np.bincount(used[used >= 0], minlength=len(words))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), pa.array([lang]), pa.array([part["doc_id"].to_pylist()], pa.list_(pa.int64())),
                     pa.array([counted], pa.list_(pa.bool_())), pa.array([firsts.astype(np.int64).tobytes()], pa.binary()),
                     pa.array([pack_planes(tokens) if len(tokens) else b""], pa.binary()),
                     pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words.cast(pa.string())),
                     pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), pa.array(counts, pa.int64()))],
                    ["block", "lang", "doc_ids", "counted", "firsts", "tokens", "words", "counts"])
                number += 1
            del part, tokens, used
            give_back()

    return docs.select("doc_id", "lang", "text", "counted").mapInArrow(run, BLOCKS)


def numbered_words(encoded: DataFrame) -> DataFrame:
    """For each word of each block (``block``, ``at``) its occurrences in the corpus and its number.

    Columns: block, at, lang, word, total, number, leads.  Equal words of a language
    have one number; numbers are dense enough for 32 bits up to some billion words.
    One row of each word ``leads``, so that words can be counted without a distinct.
    """
    parts = 2 * parts_of(encoded)
    entries = encoded.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "entry")).select(
        "block", "at", "lang", F.col("entry.words").alias("word"), F.col("entry.counts").alias("n"))
    placed = entries.withColumn("part", F.pmod(F.xxhash64("lang", "word"), F.lit(parts)))
    in_order = Window.partitionBy("part").orderBy("lang", "word")
    rank = F.dense_rank().over(in_order)
    before = F.lag(F.struct("lang", "word")).over(in_order)
    return placed.select("block", "at", "lang", "word",
                         F.sum("n").over(Window.partitionBy("part", "lang", "word")).alias("total"),
                         ((rank - 1).cast("long") * parts + F.col("part")).alias("number"),
                         (before.isNull() | (before != F.struct("lang", "word"))).alias("leads"))
