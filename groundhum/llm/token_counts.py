"""Token counts of the sections of each document.

A document is encoded once, as a whole.  The byte spans of its tokens are then
interval-joined to the spans of its sections, here its lines: a token belongs
to the section that holds its first byte.  A token that crosses a border is
thus counted once, for the section it starts in, and the counts of a document
add up to its total.  A line break belongs to the line that it ends.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundhum.llm.words import blocks, text_bytes
from groundhum.sources.tables import table

# How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COUNTS = "doc_id long, n_tokens long, sections array<struct<start: long, length: long, n_tokens: long>>"


def load_ranks(path: str):
    """The tiktoken encoding of a rank file."""
    import tiktoken
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), ranks


def section_tokens(docs: DataFrame, rank_file: str) -> DataFrame:
    """One row per document: doc_id, n_tokens, and start byte, byte length and token count of every line.

    Null and empty texts have no tokens and no sections.  Repeated rows are
    counted one by one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, ranks = load_ranks(rank_file)
        width = np.zeros(max(ranks.values()) + 1, np.int64)
        width[list(ranks.values())] = [len(token) for token in ranks]
        for batch in blocks(batches, "text"):
            data, offsets = text_bytes(batch["text"])
            ids = [encoding.encode_to_numpy(text) if text else np.zeros(0, np.uint32)
                   for text in batch["text"].to_pylist()]
            sizes = width[np.concatenate(ids)]
            token_at = np.cumsum(sizes) - sizes
            filled = offsets[:-1][np.diff(offsets) > 0]
            line_at = np.union1d(filled, np.setdiff1d(np.flatnonzero(data == 10) + 1, [len(data)]))
            counts = np.diff(np.append(np.searchsorted(token_at, line_at), len(token_at)))
            borders = np.searchsorted(line_at, offsets)
            begin = np.repeat(offsets[:-1], np.diff(borders))
            sections = pa.StructArray.from_arrays(
                [pa.array(line_at - begin), pa.array(np.diff(np.append(line_at, len(data)))), pa.array(counts)],
                ["start", "length", "n_tokens"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(i) for i in ids], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), sections)],
                ["doc_id", "n_tokens", "sections"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, COUNTS)


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens per line of the ``documents`` table; ``tokenizers`` defaults to TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return section_tokens(table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"))
